"""Stress-test jobs over the stored scenario paths.

Loans carry the fixed rule PD and LGD; the quarterly paths are overlays of
macro multipliers on those scores, with per-loan caps.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import stress as St
from ..operators.scoring import rule_based_score
from ..session import fresh_path, materialize
from ..sources.csv_files import write_csv
from ..sources.scenarios import read_scenario_files
from ..sources.tables import TABLE_SCHEMAS, read_table
from . import inputs
from .loans import ORIGINATION_SNAPSHOT_SQL, RISK_BANDS_FLAGS_SQL, RULE_SCORES_LOANS_SQL

# Reference SQL (DuckDB, over the stored tables as views) stating what a job
# returns; the tests compare the job with its statement.

STRESS_MULTIPLIERS_SQL = """
WITH steps AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY scenario ORDER BY quarter) AS INTEGER) AS step
    FROM stress_scenarios),
base AS (
    SELECT step AS base_step, unemployment_rate AS base_u, house_price_index AS base_h
    FROM steps WHERE scenario = 'baseline'),
last_step AS (SELECT MAX(base_step) AS m FROM base)
SELECT s.scenario, s.quarter, s.step,
       1 + 0.25 * GREATEST(s.unemployment_rate - b.base_u, 0)
         + 0.05 * GREATEST(COALESCE(-s.real_gdp_growth, 0), 0) AS pd_multiplier,
       1 + 0.015 * GREATEST(-(100 * (s.house_price_index / b.base_h - 1)), 0) AS lgd_multiplier
FROM steps s CROSS JOIN last_step
JOIN base b ON b.base_step = LEAST(s.step, last_step.m)
"""


def paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stress_scenarios")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_based_score(inputs.loans(spark, data_dir))


def stress_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly PD and LGD multipliers of each scenario against the baseline."""
    return St.stress_multipliers(paths(spark, data_dir)).select(
        "scenario", "quarter", "step", "pd_multiplier", "lgd_multiplier")


def scenario_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and peak unemployment, start and lowest HPI per scenario."""
    return St.scenario_highlights(paths(spark, data_dir))


def peak_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter with the highest PD multiplier in each scenario."""
    return St.peak_quarter(St.stress_multipliers(paths(spark, data_dir)))


PATH_COLUMNS = ("scenario", "quarter", "mean_pd", "mean_lgd", "quarterly_loss",
                "cumulative_loss")


def stress_loss_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly stressed loss path per scenario, with per-loan caps."""
    m = St.stress_multipliers(paths(spark, data_dir))
    return St.stress_loss_path(_scored(spark, data_dir), m).select(*PATH_COLUMNS)


def stress_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Total stressed loss per scenario against the unstressed baseline;
    written as a summary table."""
    scored = materialize(_scored(spark, data_dir).select("original_upb", "pd_12m", "lgd_predicted"))
    path = St.stress_loss_path(scored, St.stress_multipliers(paths(spark, data_dir)))
    out = St.stress_summary(path, scored)
    target = output or fresh_path(spark, "stress_summary")
    out.coalesce(1).write.parquet(target)
    return spark.read.parquet(target)


def segment_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual baseline and peak-quarter stressed EL by segment and scenario."""
    peak = St.peak_quarter(St.stress_multipliers(paths(spark, data_dir)))
    return St.segment_stress(_scored(spark, data_dir), peak)


def default_shocks(spark: SparkSession) -> DataFrame:
    g = C.WHAT_IF_GRID
    rows = list(itertools.product(g["unemployment"], g["hpi_change"], g["gdp_growth"]))
    return spark.createDataFrame(rows, "unemployment double, hpi_change double, gdp_growth double")


def what_if_grid(spark: SparkSession, data_dir: str, shocks: DataFrame | None = None) -> DataFrame:
    """Annual expected loss under a grid of macro shocks."""
    shocks = default_shocks(spark) if shocks is None else shocks
    return St.what_if_grid(_scored(spark, data_dir), shocks)


def load_scenario_files(spark: SparkSession, files: Sequence[tuple[str, str]], output: str | None = None) -> DataFrame:
    """Scenarios from named CSV files (pairs of scenario and path) as one stored table.

    Writes the table (``scenarios``) and what it holds per scenario (``loaded.csv``: quarters,
    first and last quarter) under ``output``."""
    root = output or fresh_path(spark, "scenarios")
    read_scenario_files(spark, files).write.parquet(f"{root}/scenarios")
    stored = spark.read.schema(TABLE_SCHEMAS["stress_scenarios"]).parquet(f"{root}/scenarios")
    loaded = stored.groupBy("scenario").agg(F.count("*").alias("quarters"), F.min("quarter").alias("first_quarter"),
                                            F.max("quarter").alias("last_quarter"))
    write_csv(loaded.orderBy("scenario"), f"{root}/loaded.csv")
    return stored


def stress_test_run(spark: SparkSession, data_dir: str, output: str | None = None,
                    scenarios: DataFrame | None = None) -> DataFrame:
    """The whole stress-test job: scenarios → multipliers → quarterly paths,
    summary, peak quarters and segment results, all written under
    ``output``, the summary also as ``summary.csv``.  ``scenarios``, such as
    :func:`load_scenario_files` returns, replaces the stored ones.  Returns the summary."""
    root = output or fresh_path(spark, "stress_test")
    scenarios = paths(spark, data_dir) if scenarios is None else scenarios
    scored = _scored(spark, data_dir)
    scored.write.parquet(f"{root}/scored_loans")
    scored = spark.read.parquet(f"{root}/scored_loans")
    m = St.stress_multipliers(scenarios)
    m.coalesce(1).write.parquet(f"{root}/multipliers")
    m = spark.read.parquet(f"{root}/multipliers")
    St.scenario_highlights(scenarios).coalesce(1).write.parquet(f"{root}/highlights")
    path = St.stress_loss_path(scored, m)
    path.coalesce(1).write.parquet(f"{root}/loss_path")
    path = spark.read.parquet(f"{root}/loss_path")
    St.stress_summary(path, scored).coalesce(1).write.parquet(f"{root}/summary")
    write_csv(spark.read.parquet(f"{root}/summary").orderBy("scenario"), f"{root}/summary.csv")
    peak = St.peak_quarter(m)
    peak.coalesce(1).write.parquet(f"{root}/peak_quarter")
    St.segment_stress(scored, spark.read.parquet(f"{root}/peak_quarter")) \
        .write.parquet(f"{root}/segment_stress")
    return spark.read.parquet(f"{root}/summary").withColumn(
        "peak_quarter", F.lit(None).cast("string")).join(
        spark.read.parquet(f"{root}/peak_quarter").select(
            "scenario", F.col("quarter").alias("_pq")), "scenario", "left").withColumn(
        "peak_quarter", F.col("_pq")).drop("_pq")


_STRESSED_LOANS_SQL = f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
rule AS ({RULE_SCORES_LOANS_SQL})
SELECT r.pd_12m, r.lgd_predicted, COALESCE(s.original_upb, 0) AS balance
FROM snapshot s JOIN rule r ON r.loan_id = s.loan_id
"""

STRESS_LOSS_PATH_SQL = f"""
WITH loans AS ({_STRESSED_LOANS_SQL}),
m AS ({STRESS_MULTIPLIERS_SQL}),
q AS (
    SELECT m.scenario, m.quarter,
           AVG(LEAST(l.pd_12m * m.pd_multiplier, 0.99)) AS mean_pd,
           AVG(LEAST(l.lgd_predicted * m.lgd_multiplier, 1.0)) AS mean_lgd,
           SUM(LEAST(l.pd_12m * m.pd_multiplier, 0.99)
               * LEAST(l.lgd_predicted * m.lgd_multiplier, 1.0) * l.balance) / 4 AS quarterly_loss
    FROM m CROSS JOIN loans l GROUP BY m.scenario, m.quarter)
SELECT scenario, quarter, mean_pd, mean_lgd, quarterly_loss,
       SUM(quarterly_loss) OVER (PARTITION BY scenario ORDER BY quarter
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_loss
FROM q
"""

STRESS_SUMMARY_SQL = f"""
WITH path AS ({STRESS_LOSS_PATH_SQL}),
loans AS ({_STRESSED_LOANS_SQL}),
totals AS (
    SELECT SUM(balance) AS balance, SUM(pd_12m * lgd_predicted * balance) / 4 * 13 AS base_loss
    FROM loans),
final AS (SELECT scenario, arg_max(cumulative_loss, quarter) AS total_loss FROM path
          GROUP BY scenario)
SELECT f.scenario, f.total_loss, f.total_loss / t.balance AS loss_rate, t.base_loss,
       f.total_loss - t.base_loss AS increment, f.total_loss / t.base_loss AS multiple
FROM final f CROSS JOIN totals t
"""


PEAK_QUARTER_SQL = f"""
WITH m AS ({STRESS_MULTIPLIERS_SQL}),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY scenario ORDER BY pd_multiplier DESC, quarter) AS r
    FROM m)
SELECT scenario, quarter, pd_multiplier, lgd_multiplier FROM ranked WHERE r = 1
"""

SCENARIO_HIGHLIGHTS_SQL = """
WITH base AS (SELECT arg_min(house_price_index, quarter) AS b0 FROM stress_scenarios
              WHERE scenario = 'baseline')
SELECT scenario, arg_min(unemployment_rate, quarter) AS start_unemployment,
       MAX(unemployment_rate) AS peak_unemployment,
       arg_min(house_price_index, quarter) AS start_hpi, MIN(house_price_index) AS min_hpi,
       100 * (MIN(house_price_index) / MAX(base.b0) - 1) AS hpi_decline_pct,
       CAST(COUNT(*) AS INTEGER) AS quarters
FROM stress_scenarios CROSS JOIN base
GROUP BY scenario
"""


_WHAT_IF_ROWS = ", ".join(
    f"({u!r}, {h!r}, {g!r})" for u, h, g in itertools.product(
        C.WHAT_IF_GRID["unemployment"], C.WHAT_IF_GRID["hpi_change"],
        C.WHAT_IF_GRID["gdp_growth"]))
WHAT_IF_GRID_SQL = f"""
WITH loans AS ({_STRESSED_LOANS_SQL}),
port AS (SELECT AVG(pd_12m) AS pd, AVG(lgd_predicted) AS lgd, SUM(balance) AS bal FROM loans),
grid AS (SELECT CAST(u AS DOUBLE) AS unemployment, CAST(h AS DOUBLE) AS hpi_change,
                CAST(g AS DOUBLE) AS gdp_growth
         FROM (VALUES {_WHAT_IF_ROWS}) AS t(u, h, g)),
mult AS (
    SELECT *, 1 + 0.25 * GREATEST(unemployment - 4.3, 0)
                + 0.05 * GREATEST(COALESCE(-gdp_growth, 0), 0) AS pd_mult,
           1 + 0.015 * GREATEST(-hpi_change, 0) AS lgd_mult
    FROM grid)
SELECT unemployment, hpi_change, gdp_growth, pd_mult, lgd_mult,
       pd * lgd * pd_mult * lgd_mult AS rate, pd * lgd * pd_mult * lgd_mult * bal AS annual_el,
       pd * lgd * pd_mult * lgd_mult * bal - pd * lgd * bal AS change
FROM mult CROSS JOIN port
"""

SEGMENT_STRESS_SQL = (
    f"WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}), rule AS ({RULE_SCORES_LOANS_SQL}), "
    f"bands AS ({RISK_BANDS_FLAGS_SQL}), peak AS ({PEAK_QUARTER_SQL}), "
    "loans AS (SELECT r.pd_12m, r.lgd_predicted, COALESCE(s.original_upb, 0) AS balance, "
    "b.fico_bucket, b.ltv_bucket, s.origination_quarter FROM snapshot s "
    "JOIN rule r ON r.loan_id = s.loan_id JOIN bands b ON b.loan_id = s.loan_id), "
    "x AS (SELECT p.scenario, l.*, LEAST(l.pd_12m * p.pd_multiplier, 0.99) "
    "* LEAST(l.lgd_predicted * p.lgd_multiplier, 1.0) * l.balance AS sel "
    "FROM loans l CROSS JOIN peak p), seg AS ("
    + " UNION ALL ".join(
        f"SELECT scenario, '{d}' AS dimension, {d} AS segment, COUNT(*) AS loans, "
        "SUM(balance) AS balance, SUM(pd_12m * lgd_predicted * balance) AS base_el, "
        f"SUM(sel) AS stressed_el FROM x WHERE {d} IS NOT NULL GROUP BY scenario, {d}"
        for d in ("fico_bucket", "ltv_bucket", "origination_quarter"))
    + ") SELECT scenario, dimension, segment, loans, balance, base_el, stressed_el, "
    "base_el / NULLIF(balance, 0) AS base_rate, stressed_el / NULLIF(balance, 0) AS stressed_rate, "
    "stressed_el / NULLIF(balance, 0) - base_el / NULLIF(balance, 0) AS rate_change, "
    "CASE WHEN base_el <> 0 THEN stressed_el / base_el END AS el_ratio FROM seg")
