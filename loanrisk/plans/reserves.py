"""Reserve jobs: exposure schedule, PD term structure, lifetime ECL per loan,
scenario-weighted portfolio ECL, segment reports and the whole reserve run.

Loans are scored with the fixed rule PD and LGD; :func:`reserve_run` scores them
with stored models.  Loans are valued at age 0, from their
origination terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import ecl as E
from ..operators.models import score_lgd_model, score_pd_model
from ..operators.panel import origination_snapshot
from ..operators.scoring import rule_based_score
from ..operators.segments import segment_table
from ..session import fresh_path, materialize
from ..sources.csv_files import write_csv
from . import inputs
from .loans import (DEFAULT_LABELS_SQL, ORIGINATION_SNAPSHOT_SQL, RISK_BANDS_FLAGS_SQL,
                    RULE_SCORES_LOANS_SQL, VINTAGE_SPLIT_SQL, stored_seasoning)
from .models import model_loans, stored_lgd_model, stored_pd_model

# Reference SQL (DuckDB, over the stored tables as views) stating what the
# exposure schedule returns; the tests compare the job with it.
EXPOSURE_SCHEDULE_SQL = f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
terms AS (
    SELECT loan_id, COALESCE(original_upb, 0) AS p,
           LEAST(GREATEST(COALESCE(original_interest_rate, 6), 0.1), 20) / 1200 AS r,
           trunc(LEAST(GREATEST(COALESCE(original_loan_term, 360), 12), 480)) AS n
    FROM snapshot),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT loan_id, month,
       CASE WHEN month >= n THEN 0.0
            WHEN r = 0 THEN p * (1 - month / n)
            ELSE GREATEST(p * (pow(1 + r, n) - pow(1 + r, month)) / (pow(1 + r, n) - 1), 0.0)
       END AS balance
FROM terms CROSS JOIN months
"""


_SEASONING_ROWS = ", ".join(f"({t}, {w})" for t, w in enumerate(C.SEASONING_FIRST_60, 1))
_YEAR_ONE = sum(C.SEASONING_FIRST_60[:12])

# Per loan and month 1..min(term, 360): valuation inputs at age 0, hazard,
# survival (a product, taken as the exponential of a running sum of logs)
# and scheduled balance, over the stored tables.
def _monthly_terms_sql(pd: str = "r.pd_12m", lgd: str = "r.lgd_predicted") -> str:
    """Monthly valuation terms with the loan's PD and LGD given as SQL over
    the rule scores ``r`` (a scenario scales them before the input bounds)."""
    return f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
rule AS ({RULE_SCORES_LOANS_SQL}),
inputs AS (
    SELECT s.loan_id, COALESCE(s.original_upb, 0) AS p,
           LEAST(GREATEST(COALESCE(s.original_interest_rate, 6), 0.1), 20) AS rate,
           trunc(LEAST(GREATEST(COALESCE(s.original_loan_term, 360), 12), 480)) AS n,
           {pd} AS scenario_pd, {lgd} AS scenario_lgd,
           LEAST(GREATEST(COALESCE({pd}, 0), 0), 1) AS pd,
           LEAST(GREATEST(COALESCE({lgd}, 0), 0), 1.5) AS lgd
    FROM snapshot s JOIN rule r ON r.loan_id = s.loan_id),
first_years AS (SELECT * FROM (VALUES {_SEASONING_ROWS}) AS v(t, w)),
seasoning AS (
    SELECT CAST(g.range AS INTEGER) AS t,
           COALESCE(f.w, GREATEST(0.35 * exp(-0.005 * (g.range - 60)), 0.05)) AS w
    FROM range(1, 361) AS g LEFT JOIN first_years f ON f.t = g.range),
hazards AS (
    SELECT i.*, se.t AS month, LEAST(i.pd * se.w / {_YEAR_ONE!r}, 0.05) AS hazard
    FROM inputs i JOIN seasoning se ON se.t <= LEAST(i.n, 360))
SELECT *,
       exp(COALESCE(SUM(ln(1 - hazard)) OVER (PARTITION BY loan_id ORDER BY month
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS survival,
       CASE WHEN month >= n THEN 0.0
            ELSE GREATEST(p * (pow(1 + rate / 1200, n) - pow(1 + rate / 1200, month))
                          / (pow(1 + rate / 1200, n) - 1), 0.0) END AS balance
FROM hazards
"""


_MONTHLY_TERMS_SQL = _monthly_terms_sql()

# Reference SQL (DuckDB, over the stored tables as views) stating what the
# reserve jobs return; the tests compare each job with its statement.
PD_TERM_STRUCTURE_SQL = f"""
SELECT loan_id, month, hazard, survival, hazard * survival AS marginal_pd
FROM ({_MONTHLY_TERMS_SQL})
"""

LIFETIME_ECL_SQL = f"""
WITH terms AS ({_MONTHLY_TERMS_SQL}),
per_loan AS (
    SELECT loan_id, MAX(p) AS p,
           SUM(hazard * survival * lgd * balance / pow(1 + rate / 1200, month)) AS ecl
    FROM terms GROUP BY loan_id),
rule AS ({RULE_SCORES_LOANS_SQL}),
labels AS ({DEFAULT_LABELS_SQL})
SELECT e.loan_id, r.pd_12m, r.lgd_predicted, GREATEST(e.p, 0.0) AS current_balance,
       e.ecl AS ecl_dollars,
       CASE WHEN GREATEST(e.p, 0.0) = 0 THEN 0.0 ELSE e.ecl / GREATEST(e.p, 0.0) END AS ecl_rate,
       l.default_flag
FROM per_loan e JOIN rule r ON r.loan_id = e.loan_id JOIN labels l ON l.loan_id = e.loan_id
"""

ECL_BY_SEGMENT_SQL = (
    f"WITH ecl AS ({LIFETIME_ECL_SQL}), bands AS ({RISK_BANDS_FLAGS_SQL}), "
    f"split AS ({VINTAGE_SPLIT_SQL}), x AS (SELECT e.*, b.fico_bucket, b.ltv_bucket, "
    "CASE WHEN s.origination_year >= 2004 THEN s.origination_year END AS origination_year "
    "FROM ecl e JOIN bands b ON b.loan_id = e.loan_id JOIN split s ON s.loan_id = e.loan_id) "
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, COUNT(*) AS loans, "
        "SUM(default_flag) AS defaults, SUM(current_balance) AS total_balance, "
        "SUM(ecl_dollars) AS total_ecl, AVG(pd_12m) AS mean_pd, AVG(lgd_predicted) AS mean_lgd, "
        "SUM(default_flag) / COUNT(*) AS default_rate, "
        "SUM(ecl_dollars) / NULLIF(SUM(current_balance), 0) AS ecl_rate "
        f"FROM x WHERE {d} IS NOT NULL GROUP BY {d}"
        for d in ("fico_bucket", "ltv_bucket", "origination_year")))

PORTFOLIO_TOTALS_SQL = f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
rule AS ({RULE_SCORES_LOANS_SQL}),
labels AS ({DEFAULT_LABELS_SQL})
SELECT COUNT(*) AS loans, SUM(COALESCE(s.original_upb, 0)) AS total_balance,
       AVG(l.default_flag) AS default_rate, AVG(s.borrower_credit_score) AS mean_fico,
       AVG(r.pd_12m) AS mean_pd, AVG(r.lgd_predicted) AS mean_lgd
FROM snapshot s JOIN rule r ON r.loan_id = s.loan_id JOIN labels l ON l.loan_id = s.loan_id
"""


def _rule_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_based_score(origination_snapshot(inputs.panel(spark, data_dir)))


def exposure_schedule(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Scheduled balance of every loan for each of the next ``horizon`` months."""
    return E.exposure_schedule(_rule_snapshot(spark, data_dir), horizon=horizon)


def pd_term_structure(spark: SparkSession, data_dir: str, seasoning_path: str | None = None) -> DataFrame:
    """Monthly hazard, survival and marginal PD per loan over its remaining term, by the fixed
    seasoning curve or one that ``fit_seasoning_curve`` stored at ``seasoning_path``."""
    seasoning = stored_seasoning(spark, seasoning_path) if seasoning_path else None
    return E.pd_term_structure(_rule_snapshot(spark, data_dir), seasoning=seasoning)


LOAN_ECL_COLUMNS = ("loan_id", "pd_12m", "lgd_predicted", "current_balance", "ecl_dollars",
                    "ecl_rate", "default_flag")


def loan_ecl(scored_loans: DataFrame) -> DataFrame:
    """Lifetime ECL per loan (baseline inputs) with the loan's other columns."""
    return E.lifetime_ecl(scored_loans)


def lifetime_ecl(spark: SparkSession, data_dir: str, output: str | None = None,
                 seasoning_path: str | None = None) -> DataFrame:
    """Discounted lifetime ECL per loan; written as the loan-level ECL table.  The seasoning
    curve is as in :func:`pd_term_structure`."""
    seasoning = stored_seasoning(spark, seasoning_path) if seasoning_path else None
    scored = inputs.rule_scored_loans(spark, data_dir).select(
        "loan_id", "original_upb", "original_interest_rate", "original_loan_term", "pd_12m", "lgd_predicted", "default_flag")
    out = E.lifetime_ecl(scored, seasoning=seasoning).select(*LOAN_ECL_COLUMNS)
    path = output or fresh_path(spark, "loan_ecl")
    out.write.parquet(path)
    return spark.read.parquet(path)


def scenario_summary(scored_loans: DataFrame, weights=None) -> DataFrame:
    """Portfolio ECL per scenario (baseline, adverse) plus the weighted row."""
    needed = ("original_upb", "original_interest_rate", "original_loan_term", "pd_12m", "lgd_predicted")
    both = E.scenario_inputs(scored_loans.select(*needed))
    # valued once and stored: the summary reads it for the totals and for the median
    valued = materialize(E.lifetime_ecl(both).select(
        "scenario", "pd_12m", "lgd_predicted", "current_balance", "ecl_dollars"), "valued_loans")
    summary = E.portfolio_ecl(valued, ["scenario"]).select(
        "scenario", F.col("loans").cast("long"), "total_balance", "total_ecl", "ecl_rate",
        "mean_pd", "mean_lgd", "mean_ecl", "median_ecl")
    return E.weighted_ecl(summary, weights)


def scenario_weighted_ecl(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Baseline, adverse and 60/40-weighted portfolio ECL; written as a table."""
    out = scenario_summary(inputs.rule_scored_loans(spark, data_dir))
    path = output or fresh_path(spark, "ecl_summary")
    out.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def ecl_segments(loan_ecl_df: DataFrame, dims=("fico_bucket", "ltv_bucket", "origination_year"),
                 min_year: int = 2004) -> DataFrame:
    """Reserve, balance, default and ECL rates per segment of each dimension."""
    aggs = [F.count(F.lit(1)).alias("loans"),
            F.sum("default_flag").cast("long").alias("defaults"),
            F.sum("current_balance").alias("total_balance"),
            F.sum("ecl_dollars").alias("total_ecl"),
            F.avg("pd_12m").alias("mean_pd"), F.avg("lgd_predicted").alias("mean_lgd")]
    src = loan_ecl_df
    if "origination_year" in dims and min_year is not None:
        src = src.withColumn("origination_year", F.when(
            F.col("origination_year") >= min_year, F.col("origination_year")))
    seg = segment_table(src, dims, aggs)
    return seg.withColumns({
        "default_rate": F.col("defaults") / F.col("loans"),
        "ecl_rate": F.try_divide(F.col("total_ecl"), F.col("total_balance")),
    })


def ecl_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve by FICO band, LTV band and origination year (2004 on)."""
    return ecl_segments(loan_ecl(report_columns(inputs.rule_scored_loans(spark, data_dir))))


def defaulted_lgd_segments(scored: DataFrame, dims=("fico_bucket", "ltv_bucket")) -> DataFrame:
    return segment_table(scored.filter(F.col("default_flag") == 1), dims,
                         [F.count(F.lit(1)).alias("loans"),
                          F.avg("lgd_predicted").alias("mean_lgd")])


def defaulted_lgd_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean predicted LGD of defaulted loans by FICO and LTV band."""
    return defaulted_lgd_segments(inputs.rule_scored_loans(spark, data_dir))


def totals(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("original_upb"), F.lit(0.0)).alias("total_balance"),
        F.avg("default_flag").alias("default_rate"),
        F.avg("borrower_credit_score").alias("mean_fico"),
        F.avg("pd_12m").alias("mean_pd"), F.avg("lgd_predicted").alias("mean_lgd"))


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline portfolio figures."""
    return totals(inputs.rule_scored_loans(spark, data_dir))


def report_columns(scored: DataFrame, *more: str) -> DataFrame:
    """The columns that valuation and reports read, of a scored loan table."""
    return scored.select(*more, "original_upb", "original_interest_rate", "original_loan_term", "pd_12m", "lgd_predicted",
                         "default_flag", "borrower_credit_score", "fico_bucket", "ltv_bucket", "origination_year")


def dashboard_tables(loan_ecl_df: DataFrame) -> dict[str, DataFrame]:
    """Pre-aggregated report tables from loan-level ECL results."""
    seg = ecl_segments(loan_ecl_df, min_year=2004)
    return {
        "fico_summary": seg.filter(F.col("dimension") == "fico_bucket"),
        "ltv_summary": seg.filter(F.col("dimension") == "ltv_bucket"),
        "vintage_summary": seg.filter(F.col("dimension") == "origination_year"),
        "lgd_by_segment": defaulted_lgd_segments(loan_ecl_df),
        "portfolio_totals": totals(loan_ecl_df),
    }


def dashboard_extracts(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Writes the report tables and returns them stacked as
    (table, dimension, segment, metric, value) rows."""
    loans = materialize(loan_ecl(report_columns(inputs.rule_scored_loans(spark, data_dir))), "valued_loans")
    root = output or fresh_path(spark, "dashboard")
    parts = []
    for name, df in dashboard_tables(loans).items():
        path = f"{root}/{name}"
        df.coalesce(1).write.parquet(path)
        stored = spark.read.parquet(path)
        dims = [c for c in ("dimension", "segment") if c in stored.columns]
        metrics = [c for c in stored.columns if c not in dims]
        long = stored.select(*[F.col(c) for c in dims] or [],
                             F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                          F.col(m).cast("double").alias("value"))
                                                 for m in metrics])).alias("m"))
        if not dims:
            long = long.withColumns({"dimension": F.lit(None).cast("string"),
                                     "segment": F.lit(None).cast("string")})
        parts.append(long.select(F.lit(name).alias("table"), "dimension", "segment",
                                 "m.metric", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reserve_run(spark: SparkSession, data_dir: str, output: str | None = None,
                pd_path: str | None = None, lgd_path: str | None = None) -> DataFrame:
    """The whole reserve job: score every loan with the PD and LGD models stored at the
    paths (a model without a path is fitted and stored first), value it under baseline
    and adverse inputs, weight, segment, and save loan-level and summary outputs, the
    scenario summary also as ``ecl_summary.csv``.
    Returns the scenario summary."""
    root = output or fresh_path(spark, "reserve_run")
    loans = model_loans(spark, data_dir)
    scored = score_pd_model(loans, stored_pd_model(spark, loans, pd_path))
    scored = score_lgd_model(scored, stored_lgd_model(spark, loans, lgd_path))
    scored.write.parquet(f"{root}/scored_loans")
    scored = spark.read.parquet(f"{root}/scored_loans")
    loan_level = loan_ecl(report_columns(scored, "loan_id"))
    loan_level.select(*LOAN_ECL_COLUMNS, "fico_bucket", "ltv_bucket", "origination_year") \
        .write.parquet(f"{root}/loan_ecl")
    stored = spark.read.parquet(f"{root}/loan_ecl")
    ecl_segments(stored).coalesce(1).write.parquet(f"{root}/ecl_by_segment")
    scenario_summary(scored).coalesce(1).write.parquet(f"{root}/ecl_summary")
    write_csv(spark.read.parquet(f"{root}/ecl_summary"), f"{root}/ecl_summary.csv")
    return spark.read.parquet(f"{root}/ecl_summary")


DEFAULTED_LGD_BY_SEGMENT_SQL = (
    f"WITH bands AS ({RISK_BANDS_FLAGS_SQL}), rule AS ({RULE_SCORES_LOANS_SQL}), "
    f"labels AS ({DEFAULT_LABELS_SQL}), x AS (SELECT b.fico_bucket, b.ltv_bucket, "
    "r.lgd_predicted FROM bands b JOIN rule r ON r.loan_id = b.loan_id "
    "JOIN labels l ON l.loan_id = b.loan_id WHERE l.default_flag = 1) "
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS segment, COUNT(*) AS loans, "
        f"AVG(lgd_predicted) AS mean_lgd FROM x WHERE {d} IS NOT NULL GROUP BY {d}"
        for d in ("fico_bucket", "ltv_bucket")))


def _scenario_row_sql(name: str, pd: str, lgd: str) -> str:
    return f"""
SELECT '{name}' AS scenario, COUNT(*) AS loans, SUM(balance) AS total_balance,
       SUM(ecl) AS total_ecl, SUM(ecl) / NULLIF(SUM(balance), 0) AS ecl_rate,
       AVG(scenario_pd) AS mean_pd, AVG(scenario_lgd) AS mean_lgd, AVG(ecl) AS mean_ecl,
       quantile_cont(ecl, 0.5) AS median_ecl
FROM (SELECT loan_id, MAX(scenario_pd) AS scenario_pd, MAX(scenario_lgd) AS scenario_lgd,
             GREATEST(MAX(p), 0.0) AS balance,
             SUM(hazard * survival * lgd * balance / pow(1 + rate / 1200, month)) AS ecl
      FROM ({_monthly_terms_sql(pd, lgd)}) GROUP BY loan_id)
"""


SCENARIO_WEIGHTED_ECL_SQL = f"""
WITH scenarios AS (
    {_scenario_row_sql("baseline", "r.pd_12m", "r.lgd_predicted")}
    UNION ALL
    {_scenario_row_sql("adverse", f"LEAST(r.pd_12m * {C.ADVERSE_PD_SCALE}, {C.ADVERSE_PD_CAP})",
                       f"LEAST(r.lgd_predicted * {C.ADVERSE_LGD_SCALE}, {C.ADVERSE_LGD_CAP})")})
SELECT * FROM scenarios
UNION ALL
SELECT 'weighted', NULL, NULL,
       {C.SCENARIO_WEIGHTS["baseline"]} * MAX(CASE WHEN scenario = 'baseline' THEN total_ecl END)
       + {C.SCENARIO_WEIGHTS["adverse"]} * MAX(CASE WHEN scenario = 'adverse' THEN total_ecl END),
       ({C.SCENARIO_WEIGHTS["baseline"]} * MAX(CASE WHEN scenario = 'baseline' THEN total_ecl END)
        + {C.SCENARIO_WEIGHTS["adverse"]} * MAX(CASE WHEN scenario = 'adverse' THEN total_ecl END))
       / MAX(CASE WHEN scenario = 'baseline' THEN total_balance END),
       NULL, NULL, NULL, NULL
FROM scenarios
"""
