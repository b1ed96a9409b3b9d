"""Validation jobs: discrimination, calibration, stability and accuracy of
the PD and LGD scores per data split.

The score validated here is the fixed rule PD and LGD; the same operators
validate fitted models (see :mod:`.models`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import validation as V
from ..operators.monitoring import recalibration_triggers
from ..session import fresh_path, materialize
from ..sources.csv_files import write_csv
from . import inputs
from .loans import (DEFAULT_LABELS_SQL, REALISED_LGD_SQL, RISK_BANDS_FLAGS_SQL,
                    RULE_SCORES_LOANS_SQL, VINTAGE_SPLIT_SQL)

# Reference SQL (DuckDB, over the stored tables as views) stating what the
# discrimination job returns; the tests compare the job with it.
PD_DISCRIMINATION_SQL = f"""
WITH rule AS ({RULE_SCORES_LOANS_SQL}),
split AS ({VINTAGE_SPLIT_SQL}),
labels AS ({DEFAULT_LABELS_SQL}),
x AS (
    SELECT s.data_split, r.pd_12m AS score, l.default_flag AS y
    FROM rule r JOIN split s ON s.loan_id = r.loan_id JOIN labels l ON l.loan_id = r.loan_id),
counts AS (
    SELECT data_split, score, SUM(y) AS pos, SUM(1 - y) AS neg FROM x GROUP BY data_split, score),
cum AS (
    SELECT *,
           COALESCE(SUM(pos) OVER w, 0) AS pos_below, COALESCE(SUM(neg) OVER w, 0) AS neg_below,
           SUM(pos) OVER (PARTITION BY data_split) AS p_all,
           SUM(neg) OVER (PARTITION BY data_split) AS n_all
    FROM counts
    WINDOW w AS (PARTITION BY data_split ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
ranks AS (
    SELECT data_split, MAX(p_all) AS p_all, MAX(n_all) AS n_all,
           SUM(pos * (neg_below + 0.5 * neg)) AS auc_num,
           MAX(CASE WHEN p_all > 0 AND n_all > 0
                    THEN (p_all - pos_below) / p_all - (n_all - neg_below) / n_all END) AS ks_max
    FROM cum GROUP BY data_split),
brier AS (SELECT data_split, AVG(pow(score - y, 2)) AS brier FROM x GROUP BY data_split),
metrics AS (
    SELECT r.data_split, CAST(r.p_all + r.n_all AS BIGINT) AS loans,
           CASE WHEN r.p_all > 0 AND r.n_all > 0 THEN r.auc_num / (r.p_all * r.n_all) END AS auc,
           CASE WHEN r.p_all > 0 AND r.n_all > 0 THEN GREATEST(r.ks_max, 0) END AS ks,
           b.brier
    FROM ranks r JOIN brier b ON b.data_split = r.data_split)
SELECT data_split, loans, auc, 2 * auc - 1 AS gini, ks, brier,
       CASE WHEN auc IS NULL THEN NULL WHEN auc > 0.75 THEN 'GOOD' WHEN auc > 0.50 THEN 'ACCEPTABLE'
            ELSE 'POOR' END AS auc_status,
       CASE WHEN ks IS NULL THEN NULL WHEN ks > 0.30 THEN 'GOOD' ELSE 'WEAK' END AS ks_status
FROM metrics
"""

CALIBRATION_TABLE_SQL = f"""
WITH rule AS ({RULE_SCORES_LOANS_SQL}),
split AS ({VINTAGE_SPLIT_SQL}),
labels AS ({DEFAULT_LABELS_SQL}),
x AS (
    SELECT s.data_split, r.pd_12m AS score, l.default_flag AS y
    FROM rule r JOIN split s ON s.loan_id = r.loan_id JOIN labels l ON l.loan_id = r.loan_id),
edges AS (
    SELECT data_split,
           list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9,
                                               1.0])) AS e
    FROM x GROUP BY data_split),
binned AS (
    SELECT x.*, CAST(GREATEST(1, len(list_filter(edges.e, lambda v: v < x.score))) AS INTEGER) AS bin
    FROM x JOIN edges ON edges.data_split = x.data_split)
SELECT data_split, bin, COUNT(*) AS loans, SUM(y) AS defaults, AVG(score) AS mean_pd,
       SUM(y) / COUNT(*) AS actual_rate, SUM(y) / COUNT(*) / AVG(score) AS ratio
FROM binned GROUP BY data_split, bin
"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and outcome of every loan, stored once because each metric reads them several times."""
    return materialize(inputs.rule_scored_loans(spark, data_dir).select("data_split", "default_flag", "pd_12m"))


def model_monitoring_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The monitoring job: every later origination quarter against the development
    population, with the triggers for recalibration.  Stored under ``output`` as a table
    and as ``triggers.csv``."""
    root = output or fresh_path(spark, "monitoring")
    scored = materialize(inputs.rule_scored_loans(spark, data_dir).select(
        F.col("origination_quarter").alias("vintage_quarter"), "data_split", "pd_12m", "default_flag", "lgd", "lgd_predicted"), "monitored_loans")
    recalibration_triggers(scored, inputs.macro(spark, data_dir)).coalesce(1).write.parquet(f"{root}/triggers")
    found = spark.read.parquet(f"{root}/triggers")
    write_csv(found.orderBy("vintage_quarter", "trigger"), f"{root}/triggers.csv")
    return found


def pd_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Gini, KS and Brier score of the PD per split."""
    return V.pd_discrimination(_scored(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual default rate per score decile and split."""
    return V.calibration_table(_scored(spark, data_dir))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the score of validation and test loans against training loans."""
    return V.population_stability(_scored(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the PD score per split."""
    return V.score_distribution(_scored(spark, data_dir))


def rank_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-decile lift and rank correlation of decile rates per split."""
    return V.rank_ordering(V.calibration_table(_scored(spark, data_dir)))


def _defaults_with_lgd(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.rule_scored_loans(spark, data_dir).filter((F.col("default_flag") == 1) & F.col("lgd").isNotNull())


def lgd_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicted against realised LGD on defaulted loans per split."""
    return V.regression_metrics(_defaults_with_lgd(spark, data_dir))


def lgd_segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised against predicted LGD by LTV band, FICO band and insurance."""
    return V.lgd_segment_backtest(_defaults_with_lgd(spark, data_dir))


SCORE_DISTRIBUTION_SQL = f"""
WITH rule AS ({RULE_SCORES_LOANS_SQL}),
split AS ({VINTAGE_SPLIT_SQL})
SELECT s.data_split, AVG(r.pd_12m) AS mean, quantile_cont(r.pd_12m, 0.5) AS median,
       stddev_pop(r.pd_12m) AS std, MIN(r.pd_12m) AS min, MAX(r.pd_12m) AS max
FROM rule r JOIN split s ON s.loan_id = r.loan_id
GROUP BY s.data_split
"""


POPULATION_STABILITY_SQL = f"""
WITH rule AS ({RULE_SCORES_LOANS_SQL}),
split AS ({VINTAGE_SPLIT_SQL}),
x AS (SELECT s.data_split, r.pd_12m AS score
      FROM rule r JOIN split s ON s.loan_id = r.loan_id),
edges AS (
    SELECT list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6,
                                                        0.7, 0.8, 0.9, 1.0]))) AS e
    FROM x WHERE data_split = 'train'),
inner_edges AS (SELECT e[2:len(e) - 1] AS inner_e, GREATEST(len(e) - 1, 1) AS m FROM edges),
binned AS (
    SELECT x.data_split, 1 + len(list_filter(i.inner_e, lambda v: v <= x.score)) AS bin
    FROM x CROSS JOIN inner_edges i WHERE x.data_split IN ('train', 'validation', 'test')),
counts AS (SELECT data_split, bin, COUNT(*) AS c FROM binned GROUP BY data_split, bin),
sizes AS (SELECT data_split, COUNT(*) AS n FROM binned GROUP BY data_split),
shares AS (SELECT c.data_split, c.bin, c.c / s.n AS share
           FROM counts c JOIN sizes s ON s.data_split = c.data_split),
grid AS (SELECT t.split, CAST(r.range AS INTEGER) AS bin
         FROM (VALUES ('validation'), ('test')) AS t(split), inner_edges i, range(1, i.m + 1) AS r),
terms AS (
    SELECT g.split AS current_split, g.bin,
           GREATEST(COALESCE(b.share, 0.0), 0.0001) AS base_share,
           GREATEST(COALESCE(k.share, 0.0), 0.0001) AS current_share
    FROM grid g
    LEFT JOIN shares b ON b.data_split = 'train' AND b.bin = g.bin
    LEFT JOIN shares k ON k.data_split = g.split AND k.bin = g.bin),
rows AS (SELECT *, (current_share - base_share) * ln(current_share / base_share) AS psi_term
         FROM terms)
SELECT current_split, bin, base_share, current_share, psi_term, CAST(NULL AS VARCHAR) AS status
FROM rows
UNION ALL
SELECT current_split, 0, NULL, NULL, SUM(psi_term),
       CASE WHEN SUM(psi_term) < 0.10 THEN 'STABLE' WHEN SUM(psi_term) < 0.25 THEN 'MONITOR'
            ELSE 'UNSTABLE' END
FROM rows GROUP BY current_split
"""

RANK_ORDERING_SQL = f"""
WITH cal AS ({CALIBRATION_TABLE_SQL}),
ranked AS (
    SELECT *,
           RANK() OVER (PARTITION BY data_split ORDER BY mean_pd)
             + (COUNT(*) OVER (PARTITION BY data_split, mean_pd) - 1) / 2.0 AS r_pred,
           RANK() OVER (PARTITION BY data_split ORDER BY actual_rate)
             + (COUNT(*) OVER (PARTITION BY data_split, actual_rate) - 1) / 2.0 AS r_act
    FROM cal)
SELECT data_split,
       arg_max(actual_rate, bin) / GREATEST(arg_min(actual_rate, bin), 0.001) AS lift,
       CASE WHEN COUNT(*) >= 2 THEN corr(r_pred, r_act) END AS spearman
FROM ranked GROUP BY data_split
"""


_LGD_ROWS_SQL = f"""
WITH realised AS ({REALISED_LGD_SQL}),
rule AS ({RULE_SCORES_LOANS_SQL}),
split AS ({VINTAGE_SPLIT_SQL}),
bands AS ({RISK_BANDS_FLAGS_SQL})
SELECT s.data_split, b.ltv_bucket, b.fico_bucket, b.has_mortgage_insurance,
       x.lgd AS actual, r.lgd_predicted AS predicted
FROM realised x JOIN rule r ON r.loan_id = x.loan_id JOIN split s ON s.loan_id = x.loan_id
JOIN bands b ON b.loan_id = x.loan_id
WHERE x.lgd IS NOT NULL
"""

LGD_REGRESSION_METRICS_SQL = f"""
WITH x AS (
    SELECT data_split, LEAST(GREATEST(actual, 0.0), 1.5) AS a,
           LEAST(GREATEST(predicted, 0.0), 1.5) AS p
    FROM ({_LGD_ROWS_SQL}))
SELECT data_split, COUNT(*) AS loans,
       1 - AVG(pow(p - a, 2)) / NULLIF(var_pop(a), 0) AS r2,
       sqrt(AVG(pow(p - a, 2))) AS rmse, AVG(abs(p - a)) AS mae,
       AVG(a) AS mean_actual, AVG(p) AS mean_predicted, AVG(p) / NULLIF(AVG(a), 0) AS ratio
FROM x GROUP BY data_split
"""

LGD_SEGMENT_BACKTEST_SQL = (
    f"WITH x AS ({_LGD_ROWS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, COUNT(*) AS loans, "
        "AVG(actual) AS mean_actual, AVG(predicted) AS mean_predicted, "
        "AVG(predicted) / NULLIF(AVG(actual), 0) AS ratio "
        f"FROM x WHERE {d} IS NOT NULL GROUP BY {d}"
        for d in ("ltv_bucket", "fico_bucket", "has_mortgage_insurance")))
