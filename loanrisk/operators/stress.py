"""Stress testing against supervisory-style quarterly macro paths.

Scenario tables are small (scenarios × quarters, a few hundred rows).
Where the stressed loss is capped per loan, each scenario quarter becomes
a column of one wide aggregation over the loans, so the loans are scanned
once with partial aggregation and no loan × scenario rows are emitted;
where it is not (multipliers on portfolio means), the loans are
aggregated first and the scenarios applied to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import lgd_multiplier, pd_multiplier
from .segments import segment_table

# Scenario quarters that one pass over the loans aggregates side by side.
QUARTERS_PER_PASS = 120


def numbered_paths(paths: DataFrame) -> DataFrame:
    """Number each scenario's quarters 1, 2, … in quarter order."""
    w = Window.partitionBy("scenario").orderBy("quarter")
    return paths.withColumn("step", F.row_number().over(w).cast("int"))


def stress_multipliers(paths: DataFrame, baseline: str = "baseline",
                       p: C.MultiplierParams = C.WHAT_IF_MULTIPLIERS) -> DataFrame:
    """PD and LGD multipliers of each scenario quarter against the baseline
    path; step k pairs with baseline step min(k, last baseline step)."""
    x = numbered_paths(paths)
    base = (x.filter(F.col("scenario") == baseline)
            .select(F.col("step").alias("_bstep"),
                    F.col("unemployment_rate").alias("_bu"),
                    F.col("house_price_index").alias("_bh")))
    last = base.agg(F.max("_bstep").alias("_last"))
    x = _with_last(x, last)
    x = x.withColumn("_bstep", F.least(F.col("step"), F.col("_last")))
    x = x.join(base, "_bstep", "left")
    du = F.col("unemployment_rate") - F.col("_bu")
    dh = F.lit(100.0) * (F.try_divide(F.col("house_price_index"), F.col("_bh")) - 1)
    g = F.col("real_gdp_growth")
    return x.withColumns({"pd_multiplier": pd_multiplier(du, g, p),
                          "lgd_multiplier": lgd_multiplier(dh, p)}).drop(
        "_bstep", "_bu", "_bh", "_last")


def _with_last(x: DataFrame, last: DataFrame) -> DataFrame:
    return (x.withColumn("_j", F.lit(0))
            .join(F.broadcast(last.withColumn("_j", F.lit(0))), "_j", "left").drop("_j"))


def scenario_highlights(paths: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Start and peak unemployment, start and lowest HPI per scenario, and
    that low against the baseline's first-quarter HPI."""
    x = paths.groupBy("scenario").agg(
        F.min_by("unemployment_rate", "quarter").alias("start_unemployment"),
        F.max("unemployment_rate").alias("peak_unemployment"),
        F.min_by("house_price_index", "quarter").alias("start_hpi"),
        F.min("house_price_index").alias("min_hpi"),
        F.count(F.lit(1)).cast("int").alias("quarters"))
    base = (paths.filter(F.col("scenario") == baseline)
            .agg(F.min_by("house_price_index", "quarter").alias("_b0")))
    x = _with_last(x, base)
    return x.withColumn("hpi_decline_pct",
                        F.lit(100.0) * (F.try_divide(F.col("min_hpi"), F.col("_b0")) - 1)).select(
        "scenario", "start_unemployment", "peak_unemployment", "start_hpi", "min_hpi",
        "hpi_decline_pct", "quarters")


def peak_quarter(multipliers: DataFrame) -> DataFrame:
    """The quarter with the highest PD multiplier per scenario (earliest on ties)."""
    w = Window.partitionBy("scenario").orderBy(F.col("pd_multiplier").desc(), F.col("quarter"))
    return (multipliers.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("scenario", "quarter", "pd_multiplier", "lgd_multiplier"))


def by_quarters(paths: DataFrame, aggregate: Callable[[list], DataFrame], columns: str) -> DataFrame:
    """Union of ``aggregate(rows)`` over groups of scenario quarters, so that
    each pass has a bounded number of expressions however many there are.
    Without quarters there are no rows, but the ``columns`` of the result."""
    rows = paths.collect()
    groups = [rows[i:i + QUARTERS_PER_PASS] for i in range(0, len(rows), QUARTERS_PER_PASS)]
    if not groups:
        return paths.sparkSession.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, map(aggregate, groups))


def _num(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _stressed_sql(pd_mult: float, lgd_mult: float, pd_cap: float, lgd_cap: float,
                  balance: str) -> tuple[str, str, str]:
    """Per-loan stressed PD, LGD and expected loss as SQL text.  The terms
    are text because a path has hundreds of them and each Column built
    through the Python API is a round trip to the JVM."""
    spd = f"least(pd_12m * {_num(pd_mult)}, {_num(pd_cap)})"
    slgd = f"least(lgd_predicted * {_num(lgd_mult)}, {_num(lgd_cap)})"
    return spd, slgd, f"{spd} * {slgd} * coalesce({balance}, 0D)"


def stress_loss_path(scored: DataFrame, multipliers: DataFrame,
                     pd_cap: float = C.STRESS_PD_CAP, lgd_cap: float = C.STRESS_LGD_CAP,
                     balance: str = "original_upb") -> DataFrame:
    """Per scenario quarter: mean stressed PD and LGD (capped per loan),
    quarterly loss Σ PD·LGD·balance / 4 and the running total over the
    scenario's quarters.

    The scenario quarters become wide aggregations over the loans — three sums
    per quarter, many quarters per pass — so no loan × quarter rows are
    materialised.
    """
    def stressed(rows: list) -> DataFrame:
        aggs = ["count(1) AS _n"]
        for k, r in enumerate(rows):
            spd, slgd, el = _stressed_sql(r["pd_multiplier"], r["lgd_multiplier"], pd_cap, lgd_cap,
                                          balance)
            aggs += [f"sum({spd}) AS _p{k}", f"sum({slgd}) AS _l{k}", f"sum({el}) AS _e{k}"]
        wide = scored.agg(*[F.expr(a) for a in aggs])
        items = ", ".join(
            f"named_struct('scenario', {_text(r['scenario'])}, 'quarter', {_text(r['quarter'])}, "
            f"'step', {int(r['step'])}, 'mean_pd', _p{k} / _n, 'mean_lgd', _l{k} / _n, "
            f"'quarterly_loss', _e{k} / 4D)"
            for k, r in enumerate(rows))
        return wide.selectExpr(f"explode(array({items})) AS r").select("r.*")

    long = by_quarters(multipliers.select("scenario", "quarter", "step", "pd_multiplier",
                                          "lgd_multiplier"), stressed,
                       "scenario string, quarter string, step int, mean_pd double, mean_lgd double, quarterly_loss double")
    w = (Window.partitionBy("scenario").orderBy("step")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return long.withColumn("cumulative_loss", F.sum("quarterly_loss").over(w))


def _text(v) -> str:
    """A SQL string literal."""
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def stress_summary(path: DataFrame, scored: DataFrame, horizon: int = C.STRESS_HORIZON_QUARTERS,
                   balance: str = "original_upb") -> DataFrame:
    """Total stressed loss per scenario against the unstressed baseline
    (quarterly EL × ``horizon``)."""
    bal = F.coalesce(F.col(balance), F.lit(0.0))
    port = scored.agg(F.sum(bal).alias("_bal"),
                      (F.sum(F.col("pd_12m") * F.col("lgd_predicted") * bal) / 4.0 * horizon)
                      .alias("base_loss"))
    tot = path.groupBy("scenario").agg(F.max_by("cumulative_loss", "step").alias("total_loss"))
    x = _with_last(tot, port)
    return x.select("scenario", "total_loss",
                    F.try_divide(F.col("total_loss"), F.col("_bal")).alias("loss_rate"),
                    "base_loss", (F.col("total_loss") - F.col("base_loss")).alias("increment"),
                    F.try_divide(F.col("total_loss"), F.col("base_loss")).alias("multiple"))


def segment_stress(scored: DataFrame, peak: DataFrame,
                   dims: Sequence[str] = ("fico_bucket", "ltv_bucket", "origination_quarter"),
                   pd_cap: float = C.STRESS_PD_CAP, lgd_cap: float = C.STRESS_LGD_CAP,
                   balance: str = "original_upb") -> DataFrame:
    """Per scenario and segment: annual baseline and peak-quarter stressed EL,
    their rates over balance, the rate change and the EL ratio.

    One grouping-sets pass over the loans computes the stressed EL of every
    scenario's peak quarter side by side.
    """
    def stressed(rows: list) -> DataFrame:
        bal = f"coalesce({balance}, 0D)"
        aggs = ["count(1) AS loans", f"sum({bal}) AS balance",
                f"sum(pd_12m * lgd_predicted * {bal}) AS base_el"]
        for k, r in enumerate(rows):
            _, _, el = _stressed_sql(r["pd_multiplier"], r["lgd_multiplier"], pd_cap, lgd_cap,
                                     balance)
            aggs.append(f"sum({el}) AS _e{k}")
        seg = segment_table(scored, dims, [F.expr(a) for a in aggs])
        items = ", ".join(f"named_struct('scenario', {_text(r['scenario'])}, 'stressed_el', _e{k})"
                          for k, r in enumerate(rows))
        return seg.selectExpr("dimension", "segment", "loans", "balance", "base_el",
                              f"explode(array({items})) AS r").select(
            "r.scenario", "dimension", "segment", "loans", "balance", "base_el", "r.stressed_el")

    out = by_quarters(peak, stressed, "scenario string, dimension string, segment string, loans long, balance double, "
                                      "base_el double, stressed_el double")
    out = out.withColumns({
        "base_rate": F.try_divide(F.col("base_el"), F.col("balance")),
        "stressed_rate": F.try_divide(F.col("stressed_el"), F.col("balance"))})
    return out.select(
        "scenario", "dimension", "segment", F.col("loans").cast("long"), "balance", "base_el",
        "stressed_el", "base_rate", "stressed_rate",
        (F.col("stressed_rate") - F.col("base_rate")).alias("rate_change"),
        F.when(F.col("base_el") != 0, F.col("stressed_el") / F.col("base_el")).alias("el_ratio"))


def what_if_grid(scored: DataFrame, shocks: DataFrame,
                 p: C.MultiplierParams = C.WHAT_IF_MULTIPLIERS,
                 balance: str = "original_upb") -> DataFrame:
    """Annual EL under each (unemployment, hpi_change, gdp_growth) shock row,
    from portfolio means: rate = mean PD × mean LGD × both multipliers."""
    port = scored.agg(F.avg("pd_12m").alias("_pd"), F.avg("lgd_predicted").alias("_lgd"),
                      F.sum(F.coalesce(F.col(balance), F.lit(0.0))).alias("_bal"))
    x = _with_last(shocks, port)
    x = x.withColumns({
        "pd_mult": pd_multiplier(F.col("unemployment") - F.lit(p.base_unemployment),
                                 F.col("gdp_growth"), p),
        "lgd_mult": lgd_multiplier(F.col("hpi_change"), p)})
    rate = F.col("_pd") * F.col("_lgd") * F.col("pd_mult") * F.col("lgd_mult")
    x = x.withColumn("rate", rate).withColumn("annual_el", F.col("rate") * F.col("_bal"))
    return x.select("unemployment", "hpi_change", "gdp_growth", "pd_mult", "lgd_mult", "rate",
                    "annual_el",
                    (F.col("annual_el") - F.col("_pd") * F.col("_lgd") * F.col("_bal"))
                    .alias("change"))
