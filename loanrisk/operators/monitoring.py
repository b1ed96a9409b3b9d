"""Checks whether fitted models still hold: each later cohort of loans against the
population that the models were developed on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from . import validation as V
from .quantiles import attach_one_row

COHORT = "vintage_quarter"


def _score_drift(scored: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Population stability index of each cohort's scores."""
    names = [r[0] for r in cohorts.collect()]
    parted = scored.withColumn("part", F.when(F.col("data_split") == "train", F.lit("train")).otherwise(F.col(COHORT)))
    total = V.population_stability(parted, split="part", current=names).where("bin = 0")
    return total.select(F.col("current_split").alias(COHORT), F.col("psi_term").alias("value"))


def _auc_drop(scored: DataFrame, later: DataFrame) -> DataFrame:
    """How much worse the score ranks a cohort's loans than those of the development."""
    before = V.rank_statistics(scored.where("data_split = 'train'"), by=()).select(F.col("auc").alias("developed"))
    return attach_one_row(V.rank_statistics(later, by=(COHORT,)), before).select(COHORT, (F.col("developed") - F.col("auc")).alias("value"))


def _unemployment_change(cohorts: DataFrame, macro: DataFrame) -> DataFrame:
    """Change over the six months up to the end of a cohort's quarter, up or down."""
    parts = F.regexp_extract(COHORT, "^([0-9]{4})Q[1-4]$", 1), F.regexp_extract(COHORT, "^[0-9]{4}Q([1-4])$", 1)
    end = F.make_date(parts[0].try_cast("int"), 3 * parts[1].try_cast("int"), F.lit(1))
    rate = lambda name: macro.select(F.col("month").alias(name), F.col("unemployment_rate").alias(f"{name}_rate"))
    return (cohorts.withColumns({"now": end, "then": F.add_months(end, -6)}).join(rate("now"), "now", "left").join(rate("then"), "then", "left")
            .select(COHORT, F.abs(F.col("now_rate") - F.col("then_rate")).alias("value")))


def recalibration_triggers(scored: DataFrame, macro: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Every trigger of each cohort: its value, limit, and whether it is breached.

    ``scored`` holds one row per loan with ``vintage_quarter``, ``data_split``, ``pd_12m``,
    ``default_flag``, ``lgd`` and ``lgd_predicted``.  Training loans are the development
    population, all others are monitored by origination quarter.  A value is NULL where
    it can't be computed, which breaches nothing.
    """
    limits = C.MONITORING_LIMITS if limits is None else limits
    later = scored.where("data_split != 'train'")
    cohorts = later.select(COHORT).distinct()
    resolved = later.where("default_flag = 1 AND lgd IS NOT NULL")
    off = F.abs(F.col("ratio") - 1)
    values = {
        "psi": _score_drift(scored, cohorts),
        "calibration": V.calibration_table(later, by=(COHORT,)).groupBy(COHORT).agg(F.max(off).alias("value")),
        "auc_drop": _auc_drop(scored, later),
        "lgd_bias": V.regression_metrics(resolved, by=(COHORT,)).select(COHORT, off.alias("value")),
        "unemployment_change": _unemployment_change(cohorts, macro),
    }
    found = reduce(DataFrame.unionByName, (v.withColumn("trigger", F.lit(name)) for name, v in values.items()))
    wanted = cohorts.select(COHORT, F.explode(F.expr("map(" + ", ".join(f"'{n}', {float(v)!r}D" for n, v in limits.items()) + ")")).alias("trigger", "limit"))
    return wanted.join(found, [COHORT, "trigger"], "left").select(
        COHORT, "trigger", "value", "limit", F.coalesce((F.col("value") > F.col("limit")).cast("int"), F.lit(0)).alias("breached"))
