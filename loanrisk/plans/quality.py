"""Data-quality jobs over the ingested panel and the loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import profile as Pr
from ..operators.features import FLAG_COLUMNS
from ..operators.panel import fold_panel, origination_snapshot, realised_lgd
from ..operators.segments import segment_table
from ..session import fresh_path, materialize
from ..sources.tables import PANEL_COLUMNS
from . import inputs
from .loans import (DEFAULT_EXIT_CODES_SQL, DEFAULT_LABELS_SQL, ORIGINATION_SNAPSHOT_SQL,
                    REALISED_LGD_SQL, RISK_BANDS_FLAGS_SQL, VINTAGE_SPLIT_SQL)

NUMERIC_PROFILE_COLUMNS = ("borrower_credit_score", "original_ltv", "original_cltv", "dti",
                           "original_interest_rate", "original_upb", "original_loan_term")
CODE_COLUMNS = ("channel", "occupancy_status", "loan_purpose", "property_type",
                "first_time_home_buyer")

# Reference SQL (DuckDB, over the stored tables as views) stating what some
# of these jobs return; the tests compare each job with its statement.

INGEST_SUMMARY_SQL = """
SELECT vintage_quarter, COUNT(*) AS "rows", COUNT(DISTINCT loan_id) AS loans
FROM loan_months GROUP BY vintage_quarter
UNION ALL
SELECT 'TOTAL', COUNT(*), COUNT(DISTINCT loan_id) FROM loan_months
"""

MISSING_PROFILE_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count, "
                         "COUNT(*) AS n FROM loan_months" for c in PANEL_COLUMNS)
    + ") SELECT column_name, null_count, 100.0 * null_count / n AS null_pct, "
      "CAST(ROW_NUMBER() OVER (ORDER BY 100.0 * null_count / n DESC, column_name) AS INTEGER)"
      " AS rank FROM counts")

DEFAULT_RECONCILIATION_SQL = f"""
WITH per_loan AS (
    SELECT loan_id,
           MAX(CASE WHEN current_loan_delinquency_status >= 3 THEN 1 ELSE 0 END) AS by_status,
           MAX(CASE WHEN zero_balance_code IN {DEFAULT_EXIT_CODES_SQL} THEN 1 ELSE 0 END)
               AS by_code
    FROM loan_months GROUP BY loan_id)
SELECT COUNT(*) AS loans, SUM(by_status) AS by_delinquency, SUM(by_code) AS by_exit_code,
       SUM(GREATEST(by_status, by_code)) AS by_either,
       SUM(GREATEST(by_status, by_code)) / COUNT(*) AS default_rate
FROM per_loan
"""

TERMINATION_DISTRIBUTION_SQL = """
WITH latest AS (
    SELECT loan_id, COALESCE(zero_balance_code, 'ACTIVE') AS code,
           ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY monthly_reporting_period DESC) AS r
    FROM loan_months),
codes AS (SELECT code FROM latest WHERE r = 1)
SELECT code, COUNT(*) AS loans, COUNT(*) / (SELECT COUNT(*) FROM codes) AS share
FROM codes GROUP BY code ORDER BY loans DESC, code LIMIT 10
"""

def _label_sql(column: str) -> str:
    labels = C.CODE_LABELS.get(column, {})
    if not labels:
        return column
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    return f"CASE {column} {arms} ELSE {column} END"


CODE_FREQUENCIES_SQL = (
    f"WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS code, {_label_sql(c)} AS label, "
        f"COUNT(*) AS count, COUNT(*) / (SELECT COUNT(*) FROM snapshot) AS share "
        f"FROM snapshot GROUP BY {c}" for c in CODE_COLUMNS))

BAND_DISTRIBUTION_SQL = (
    f"WITH bands AS ({RISK_BANDS_FLAGS_SQL}), "
    "labels AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{b.name}', '{lab}')" for b in C.ALL_BANDS for lab in b.labels)
    + ") AS t(band_column, band)), counts AS ("
    + " UNION ALL ".join(f"SELECT '{b.name}' AS band_column, {b.name} AS band, COUNT(*) AS n "
                         f"FROM bands WHERE {b.name} IS NOT NULL GROUP BY {b.name}"
                         for b in C.ALL_BANDS)
    + "), totals AS (SELECT band_column, SUM(n) AS total FROM counts GROUP BY band_column) "
    "SELECT l.band_column, l.band, COALESCE(c.n, 0) AS count, COALESCE(c.n, 0) / t.total AS share "
    "FROM labels l LEFT JOIN counts c ON c.band_column = l.band_column AND c.band = l.band "
    "LEFT JOIN totals t ON t.band_column = l.band_column")

DEFAULT_RATE_BY_SEGMENT_SQL = (
    f"WITH bands AS ({RISK_BANDS_FLAGS_SQL}), split AS ({VINTAGE_SPLIT_SQL}), "
    f"labels AS ({DEFAULT_LABELS_SQL}), x AS (SELECT b.fico_bucket, b.ltv_bucket, "
    "s.origination_year, s.data_split, l.default_flag FROM bands b "
    "JOIN split s ON s.loan_id = b.loan_id JOIN labels l ON l.loan_id = b.loan_id) "
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS segment, COUNT(*) AS loans, "
        f"AVG(default_flag) AS default_rate FROM x WHERE {d} IS NOT NULL GROUP BY {d}"
        for d in ("fico_bucket", "ltv_bucket", "origination_year", "data_split")))

DELINQUENCY_DISTRIBUTION_SQL = """
SELECT CAST(current_loan_delinquency_status AS INTEGER) AS status,
       CAST(30 * current_loan_delinquency_status AS INTEGER) AS days_past_due,
       COUNT(*) AS "rows",
       COUNT(*) / (SELECT COUNT(*) FROM loan_months) AS share
FROM loan_months
WHERE current_loan_delinquency_status IS NOT NULL
GROUP BY current_loan_delinquency_status
ORDER BY status LIMIT 10
"""



def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every panel column, worst first."""
    return Pr.missing_profile(inputs.panel(spark, data_dir), PANEL_COLUMNS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of key origination numbers, one value per loan."""
    snap = origination_snapshot(inputs.panel(spark, data_dir))
    return Pr.numeric_profile(materialize(snap.select(*NUMERIC_PROFILE_COLUMNS)), NUMERIC_PROFILE_COLUMNS)


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each categorical origination code, per loan."""
    snap = origination_snapshot(inputs.panel(spark, data_dir))
    return Pr.frequency_table(snap, CODE_COLUMNS)


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan counts and shares per FICO, LTV and DTI band, empty bands listed."""
    return Pr.bucket_distribution(inputs.loans(spark, data_dir))


def default_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaults by delinquency, by exit code and by either."""
    return Pr.default_reconciliation(fold_panel(inputs.panel(spark, data_dir)))


def termination_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top exit codes on each loan's latest row (no code: ACTIVE)."""
    return Pr.termination_distribution(fold_panel(inputs.panel(spark, data_dir)))


def delinquency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the ten lowest delinquency statuses."""
    return Pr.delinquency_distribution(
        inputs.panel(spark, data_dir, ["current_loan_delinquency_status"]))


def default_rates(loans: DataFrame) -> DataFrame:
    dims = ("fico_bucket", "ltv_bucket", "origination_year", "data_split")
    return segment_table(loans, dims, [F.count(F.lit(1)).alias("loans"),
                                       F.avg("default_flag").alias("default_rate")])


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and default rate by FICO band, LTV band, year and split."""
    return default_rates(inputs.loans(spark, data_dir))


def lgd_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable realised LGD among defaults, and its distribution."""
    realised = realised_lgd(fold_panel(inputs.panel(spark, data_dir)))
    return Pr.lgd_coverage(materialize(realised.select("ead", "total_recovery", "lgd")))


def loan_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity checks on the loan table."""
    flags = ("default_flag",) + FLAG_COLUMNS
    return Pr.check_loan_table(materialize(inputs.loans(spark, data_dir).select("loan_id", "lgd", "fico_bucket", *flags)), flags)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct loans per vintage, with a grand total."""
    return Pr.ingest_summary(inputs.panel(spark, data_dir, ["vintage_quarter", "loan_id"]))


def data_quality_report(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """The whole data-quality job: writes each report table under ``output``
    and returns them stacked as (report, item, metric, value) rows."""
    root = output or fresh_path(spark, "data_quality")
    panel = inputs.panel(spark, data_dir)
    loans = inputs.loans(spark, data_dir)
    loans.write.parquet(f"{root}/_loan_table")
    loans = spark.read.parquet(f"{root}/_loan_table")
    reports = {
        "missing_profile": (Pr.missing_profile(panel, PANEL_COLUMNS), "column_name"),
        "numeric_profile": (Pr.numeric_profile(loans, NUMERIC_PROFILE_COLUMNS), "column_name"),
        "code_frequencies": (Pr.frequency_table(loans, CODE_COLUMNS)
                             .withColumn("item", F.concat_ws("=", "column_name",
                                                             F.coalesce("code", F.lit("NULL"))))
                             .drop("column_name", "code", "label"), "item"),
        "band_distribution": (Pr.bucket_distribution(loans).withColumn(
            "item", F.concat_ws("=", "band_column", "band")).drop("band_column", "band"), "item"),
        "default_reconciliation": (Pr.default_reconciliation(loans)
                                   .withColumn("item", F.lit("all")), "item"),
        "termination_distribution": (Pr.termination_distribution(loans), "code"),
        "delinquency_distribution": (Pr.delinquency_distribution(panel)
                                     .withColumn("status", F.col("status").cast("string")),
                                     "status"),
        "default_rate_by_segment": (default_rates(loans).withColumn(
            "item", F.concat_ws("=", "dimension", "segment")).drop("dimension", "segment"),
            "item"),
        "lgd_coverage": (Pr.lgd_coverage(realised_lgd(loans)).withColumn("item", F.lit("all")),
                         "item"),
    }
    parts = []
    for name, (df, item) in reports.items():
        path = f"{root}/{name}"
        df.coalesce(1).write.parquet(path)
        stored = spark.read.parquet(path)
        metrics = [c for c in stored.columns if c != item]
        long = stored.select(F.col(item).cast("string").alias("item"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics])).alias("m"))
        parts.append(long.select(F.lit(name).alias("report"), "item", "m.metric", "m.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NUMERIC_PROFILE_SQL = (
    f"WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, "
        f"quantile_cont({c}, 0.5) AS median, stddev_samp({c}) AS std, "
        f"MIN({c}) AS min, MAX({c}) AS max FROM snapshot" for c in NUMERIC_PROFILE_COLUMNS))

LGD_COVERAGE_SQL = f"""
WITH r AS ({REALISED_LGD_SQL})
SELECT COUNT(*) AS defaults, COUNT(lgd) AS lgd_valid, COUNT(*) - COUNT(lgd) AS lgd_null,
       COUNT(*) FILTER (WHERE ead = 0) AS ead_zero,
       COUNT(*) FILTER (WHERE total_recovery IS NULL) AS recovery_missing,
       AVG(lgd) AS lgd_mean, quantile_cont(lgd, 0.5) AS lgd_median, stddev_samp(lgd) AS lgd_std,
       AVG(ead) AS ead_mean
FROM r
"""


_FICO_ORDER_SQL = ("CASE fico_bucket " + " ".join(
    f"WHEN '{lab}' THEN {i}" for i, lab in enumerate(C.FICO_BANDS.labels)) + " END")
LOAN_TABLE_CHECKS_SQL = f"""
WITH bands AS ({RISK_BANDS_FLAGS_SQL}),
labels AS ({DEFAULT_LABELS_SQL}),
realised AS ({REALISED_LGD_SQL}),
t AS (
    SELECT b.*, l.default_flag, x.lgd
    FROM bands b JOIN labels l ON l.loan_id = b.loan_id
    LEFT JOIN realised x ON x.loan_id = b.loan_id),
rates AS (SELECT {_FICO_ORDER_SQL} AS o, AVG(default_flag) AS rate FROM t
          WHERE fico_bucket IS NOT NULL GROUP BY fico_bucket),
steps AS (SELECT rate, lag(rate) OVER (ORDER BY o) AS prev FROM rates),
checks AS (
    SELECT 'duplicate_ids' AS name, COUNT(*) - COUNT(DISTINCT loan_id) AS value FROM t
    UNION ALL
    SELECT 'nonbinary_flags', {" + ".join(
        f"COUNT(*) FILTER (WHERE NOT COALESCE({f} IN (0, 1), false))"
        for f in ("default_flag",) + FLAG_COLUMNS)} FROM t
    UNION ALL
    SELECT 'lgd_out_of_range', COUNT(*) FILTER (WHERE lgd IS NOT NULL AND NOT lgd BETWEEN 0 AND 1.5)
    FROM t
    UNION ALL
    SELECT 'fico_rate_increases', COUNT(*) FILTER (WHERE rate > prev) FROM steps)
SELECT name AS "check", CAST(value AS BIGINT) AS value, CAST(value = 0 AS INTEGER) AS passed
FROM checks
"""
