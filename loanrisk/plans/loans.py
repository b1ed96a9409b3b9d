"""Loan-level jobs: the panel fold and its parts, features and rule scores.

Each function takes a Spark session and the folder of stored tables and
returns a DataFrame with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import panel as P
from ..operators.features import BAND_COLUMNS, FLAG_COLUMNS
from ..operators.macro import join_macro
from ..operators.sampling import stratified_sample as sample_op
from ..operators.vintage import FIRST_YEAR
from ..operators.vintage import seasoning_curve as seasoning_op
from ..operators.vintage import vintage_default_curve as vintage_curve_op
from ..session import fresh_path
from ..operators.scoring import rule_scores
from ..sources.tables import COST_COLUMNS, LOSS_COLUMNS, PROCEEDS_COLUMNS, STATIC_COLUMNS
from . import inputs

# Reference SQL (DuckDB, over the stored tables as views) stating what some
# of these jobs return; the tests compare each job with its statement.

DEFAULT_EXIT_CODES_SQL = "('02', '03', '06', '09', '15')"

DEFAULT_LABELS_SQL = f"""
SELECT loan_id,
       CAST(COALESCE(MAX(current_loan_delinquency_status), 0) AS INTEGER) AS max_delinquency_status,
       CAST(MAX(CASE WHEN current_loan_delinquency_status >= 3
                       OR zero_balance_code IN {DEFAULT_EXIT_CODES_SQL} THEN 1 ELSE 0 END)
            AS INTEGER) AS default_flag
FROM loan_months
GROUP BY loan_id
"""

ORIGINATION_SNAPSHOT_SQL = (
    "SELECT loan_id, "
    + ", ".join(f"arg_min({c}, monthly_reporting_period) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                for c in STATIC_COLUMNS)
    + ", MIN(vintage_quarter) AS origination_quarter FROM loan_months GROUP BY loan_id")

LOAN_LIFETIME_SQL = """
SELECT loan_id,
       MAX(loan_age) AS max_loan_age,
       COUNT(DISTINCT monthly_reporting_period) AS months_observed,
       CAST(MAX(CASE WHEN net_sale_proceeds IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER)
           AS has_sale_proceeds
FROM loan_months
GROUP BY loan_id
"""

def _band_sql(spec: C.BandSpec, value: str) -> str:
    e, lab = spec.edges, spec.labels
    arms = [f"WHEN {value} >= {e[0]} AND {value} <= {e[1]} THEN '{lab[0]}'"]
    arms += [f"WHEN {value} > {e[i]} AND {value} <= {e[i + 1]} THEN '{lab[i]}'"
             for i in range(1, len(lab))]
    return "CASE " + " ".join(arms) + " END"


def _flag_sql(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INTEGER)"


def rating_sql(pd: str) -> tuple[str, str]:
    """Grade and label of a PD expression, as SQL."""
    grade = " ".join(f"WHEN {pd} < {b} THEN {g}" for b, g, _ in C.RATING_BOUNDS)
    label = " ".join(f"WHEN {pd} < {b} THEN '{n}'" for b, _, n in C.RATING_BOUNDS)
    return (f"CAST(CASE {grade} ELSE {C.RATING_FLOOR[0]} END AS INTEGER)",
            f"CASE {label} ELSE '{C.RATING_FLOOR[1]}' END")


RISK_BANDS_FLAGS_SQL = f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL})
SELECT loan_id,
       {_band_sql(C.FICO_BANDS, "borrower_credit_score")} AS fico_bucket,
       {_band_sql(C.LTV_BANDS, "original_ltv")} AS ltv_bucket,
       {_band_sql(C.DTI_BANDS, "dti")} AS dti_bucket,
       {_flag_sql("coborrower_credit_score IS NOT NULL")} AS has_coborrower,
       {_flag_sql("mortgage_insurance_pct IS NOT NULL")} AS has_mortgage_insurance,
       {_flag_sql("dti IS NULL")} AS dti_missing,
       {_flag_sql("borrower_credit_score IS NULL")} AS fico_missing,
       {_flag_sql("first_time_home_buyer = 'Y'")} AS is_first_time_buyer,
       {_flag_sql("occupancy_status = 'I'")} AS is_investment_property,
       {_flag_sql("occupancy_status = 'S'")} AS is_second_home,
       {_flag_sql("loan_purpose = 'C'")} AS is_cashout_refi,
       {_flag_sql("loan_purpose = 'N'")} AS is_refi_nocashout,
       {_flag_sql("channel = 'B'")} AS channel_broker,
       {_flag_sql("channel = 'C'")} AS channel_correspondent,
       {_flag_sql("channel = 'R'")} AS channel_retail,
       {_flag_sql("property_type = 'CO'")} AS is_condo,
       {_flag_sql("property_type = 'MH'")} AS is_manufactured_housing,
       {_flag_sql("number_of_units > 1")} AS is_multi_unit,
       borrower_credit_score * original_ltv AS fico_x_ltv,
       borrower_credit_score * dti AS fico_x_dti
FROM snapshot
"""

VINTAGE_SPLIT_SQL = f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL})
SELECT loan_id,
       CAST(year(origination_date) AS INTEGER) AS origination_year,
       CAST(month(origination_date) AS INTEGER) AS origination_month,
       CASE year(origination_date) WHEN 2006 THEN 'validation' WHEN 2007 THEN 'test'
            ELSE 'train' END AS data_split
FROM snapshot
"""

_RULE_GRADE, _RULE_LABEL = rating_sql("pd_12m")
RULE_SCORES_LOANS_SQL = f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
scored AS (
    SELECT loan_id,
           LEAST(GREATEST(0.12 + 0.002 * (720 - COALESCE(borrower_credit_score, 720))
                          + 0.001 * (COALESCE(original_ltv, 75) - 75)
                          + 0.001 * (COALESCE(dti, 35) - 35)
                          + 0.02 * (4.3 - 4.3)
                          + CASE WHEN occupancy_status = 'I' THEN 0.04 ELSE 0 END
                          + CASE WHEN loan_purpose = 'C' THEN 0.02 ELSE 0 END, 0.005), 0.95)
               AS pd_12m,
           LEAST(GREATEST(0.35 + 0.003 * (COALESCE(original_ltv, 75) - 75)
                          - CASE WHEN mortgage_insurance_pct > 0 THEN 0.12 ELSE 0 END, 0.05),
                 0.95) AS lgd_predicted
    FROM snapshot)
SELECT loan_id, pd_12m, lgd_predicted, {_RULE_GRADE} AS grade, {_RULE_LABEL} AS rating_label
FROM scored
"""

def loan_macro_join_sql() -> str:
    """Origination-month macro values per loan, as SQL over the stored tables."""
    from .tail import MACRO_MONTHLY_SQL
    cols = ", ".join(f"m.{c}" for c in C.MACRO_COLUMNS)
    return (f"WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}), macro AS ({MACRO_MONTHLY_SQL}) "
            f"SELECT s.loan_id, {cols}, s.borrower_credit_score * m.unemployment_rate "
            "AS fico_x_unemployment FROM snapshot s LEFT JOIN macro m "
            "ON m.month = CAST(date_trunc('month', s.origination_date) AS DATE)")


VINTAGE_DEFAULT_CURVE_SQL = f"""
WITH per_loan AS (
    SELECT loan_id, vintage_quarter,
           arg_min(origination_date, monthly_reporting_period)
               FILTER (WHERE origination_date IS NOT NULL) AS orig,
           MIN(CASE WHEN current_loan_delinquency_status >= 3
                      OR zero_balance_code IN {DEFAULT_EXIT_CODES_SQL}
                    THEN monthly_reporting_period END) AS first_default,
           MAX(monthly_reporting_period) AS last_seen
    FROM loan_months GROUP BY loan_id, vintage_quarter),
timing AS (
    SELECT vintage_quarter,
           CASE WHEN first_default IS NOT NULL
                THEN GREATEST(0, date_diff('month', date_trunc('month', orig),
                                           date_trunc('month', first_default))) END
               AS default_month,
           GREATEST(0, date_diff('month', date_trunc('month', orig),
                                 date_trunc('month', last_seen))) AS observed_months
    FROM per_loan WHERE orig IS NOT NULL),
sizes AS (SELECT vintage_quarter, COUNT(*) AS loans, MAX(observed_months) AS last_month
          FROM timing GROUP BY vintage_quarter),
grid AS (SELECT s.vintage_quarter, s.loans, CAST(g.range AS INTEGER) AS months_on_book
         FROM sizes s, range(0, s.last_month + 1) AS g),
new AS (SELECT vintage_quarter, default_month, COUNT(*) AS n FROM timing
        WHERE default_month IS NOT NULL GROUP BY vintage_quarter, default_month),
curve AS (
    SELECT g.vintage_quarter, g.months_on_book, g.loans, COALESCE(n.n, 0) AS new_defaults,
           SUM(COALESCE(n.n, 0)) OVER (PARTITION BY g.vintage_quarter ORDER BY g.months_on_book
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS cumulative_defaults
    FROM grid g LEFT JOIN new n
      ON n.vintage_quarter = g.vintage_quarter AND n.default_month = g.months_on_book)
SELECT vintage_quarter, months_on_book, loans, new_defaults, cumulative_defaults,
       cumulative_defaults / loans AS cumulative_default_rate
FROM curve
"""

REALISED_LGD_SQL = f"""
WITH rows_once AS (SELECT DISTINCT * FROM loan_months),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_id
                                 ORDER BY monthly_reporting_period DESC) AS recency
    FROM rows_once),
per_loan AS (
    SELECT loan_id,
           MAX(CASE WHEN current_loan_delinquency_status >= 3
                      OR zero_balance_code IN {DEFAULT_EXIT_CODES_SQL} THEN 1 ELSE 0 END)
               AS default_flag,
           MAX(CASE WHEN recency = 2 THEN current_actual_upb END) AS ead,
           {", ".join(f"arg_max({c}, monthly_reporting_period) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                      for c in LOSS_COLUMNS)},
           arg_max(loan_age, monthly_reporting_period) FILTER (WHERE loan_age IS NOT NULL)
               AS loan_age_at_default,
           MAX(CASE WHEN modification_flag = 'Y' THEN 1 ELSE 0 END) AS was_modified
    FROM ranked
    GROUP BY loan_id),
amounts AS (
    SELECT *,
           {" + ".join(f"COALESCE({c}, 0)" for c in COST_COLUMNS)} AS total_costs,
           CASE WHEN net_sale_proceeds IS NOT NULL
                THEN {" + ".join([PROCEEDS_COLUMNS[0]] + [f"COALESCE({c}, 0)"
                                                          for c in PROCEEDS_COLUMNS[1:]])}
           END AS total_recovery
    FROM per_loan WHERE default_flag = 1),
losses AS (
    SELECT *, ead - total_recovery + total_costs AS total_loss,
           CASE WHEN ead > 0 AND total_recovery IS NOT NULL
                THEN (ead - total_recovery + total_costs) / ead END AS lgd_raw
    FROM amounts)
SELECT loan_id, ead, total_costs, total_recovery, total_loss, lgd_raw,
       CASE WHEN lgd_raw IS NOT NULL THEN LEAST(GREATEST(lgd_raw, 0.0), 1.5) END AS lgd, loan_age_at_default,
       CAST(was_modified AS INTEGER) AS was_modified
FROM losses
"""


def origination_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, the earliest known value of each static origination field."""
    return P.origination_snapshot(inputs.panel(spark, data_dir)).select(*P.SNAPSHOT_COLUMNS)


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, worst delinquency and the ever-defaulted flag (PD target)."""
    return P.default_labels(inputs.panel(spark, data_dir))


def realised_lgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted loans: exposure at default, costs, recoveries, realised LGD."""
    return P.realised_lgd(P.fold_panel(inputs.panel(spark, data_dir)))


def loan_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: highest loan age, distinct months observed, sale proceeds seen."""
    return P.loan_lifetime(P.fold_panel(inputs.panel(spark, data_dir)))


def risk_bands_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: FICO/LTV/DTI bands, 15 indicator flags and interactions."""
    return inputs.loans(spark, data_dir).select(
        "loan_id", *BAND_COLUMNS, *FLAG_COLUMNS, "fico_x_ltv", "fico_x_dti")


def vintage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: origination year and month and the train/validation/test split."""
    return inputs.loans(spark, data_dir).select(
        "loan_id", "origination_year", "origination_month", "data_split")


def build_loan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full loan table with origination-month macro values."""
    return inputs.loans(spark, data_dir, with_macro=True)


def loan_macro_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origination-month macro values and FICO × unemployment per loan."""
    snap = P.origination_snapshot(inputs.panel(spark, data_dir))
    joined = join_macro(snap, inputs.macro(spark, data_dir))
    return joined.select("loan_id", *C.MACRO_COLUMNS, "fico_x_unemployment")


def rule_scores_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed rule PD, LGD and risk grade per loan."""
    snap = P.origination_snapshot(inputs.panel(spark, data_dir))
    return rule_scores(snap)


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 50_000,
                      strata=("default_flag",), seed: int = 42) -> DataFrame:
    """Exact-size sample of loans keeping the default-flag mix."""
    labels = P.default_labels(inputs.panel(spark, data_dir))
    out = sample_op(labels, n=n, by=list(strata), key="loan_id", seed=seed)
    return out.select("loan_id", *[F.col(s) for s in strata])


def vintage_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default rate of each origination quarter by months on book."""
    return vintage_curve_op(inputs.panel(spark, data_dir))


def fit_seasoning_curve(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Estimates the seasoning curve of defaults from the panel and stores it as a table,
    which :func:`stored_seasoning` reads for lifetime valuations."""
    path = output or fresh_path(spark, "seasoning_curve")
    seasoning_op(inputs.panel(spark, data_dir)).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def stored_seasoning(spark: SparkSession, path: str) -> dict[int, float]:
    """Multiplier by month (at most one row per calendar month) of a stored curve."""
    return {r["month"]: r["multiplier"] for r in spark.read.parquet(path).where("multiplier IS NOT NULL").collect()}


# The stored curve, as SQL (DuckDB) over the stored tables.
SEASONING_CURVE_SQL = f"""
WITH orig AS (
    SELECT loan_id, arg_min(origination_date, monthly_reporting_period)
               FILTER (WHERE origination_date IS NOT NULL) AS o
    FROM loan_months GROUP BY loan_id),
months AS (
    SELECT p.loan_id, date_diff('month', date_trunc('month', o), monthly_reporting_period) AS month,
           MAX(CASE WHEN current_loan_delinquency_status >= 3 OR zero_balance_code IN {DEFAULT_EXIT_CODES_SQL}
                    THEN 1 ELSE 0 END) AS bad
    FROM loan_months p JOIN orig ON orig.loan_id = p.loan_id WHERE o IS NOT NULL GROUP BY ALL),
firsts AS (
    SELECT *, MIN(CASE WHEN bad = 1 THEN month END) OVER (PARTITION BY loan_id) AS default_month
    FROM months WHERE month >= 1),
curve AS (
    SELECT CAST(month AS INTEGER) AS month, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE month = default_month) AS defaults
    FROM firsts WHERE default_month IS NULL OR month <= default_month GROUP BY month)
SELECT *, defaults / at_risk AS hazard,
       {FIRST_YEAR} * (defaults / at_risk) / NULLIF(SUM(defaults / at_risk) FILTER (WHERE month <= 12) OVER (), 0)
           AS multiplier
FROM curve
"""
