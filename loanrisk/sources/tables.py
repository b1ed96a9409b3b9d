"""Readers for the stored tables, with explicit schemas.

A required column that is missing raises before any job starts; a reader
only selects the columns it is asked for, so Parquet scans stay pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import is_folder

S, D, DT, I = T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType()

# The typed loan-month panel: 44 fields of the performance layout plus the vintage.
PANEL_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("loan_id", S), ("monthly_reporting_period", DT), ("channel", S),
    ("original_interest_rate", D), ("current_interest_rate", D), ("original_upb", D),
    ("current_actual_upb", D), ("original_loan_term", D), ("origination_date", DT),
    ("first_payment_date", DT), ("loan_age", D), ("remaining_months_legal_maturity", D),
    ("original_ltv", D), ("original_cltv", D), ("number_of_borrowers", D), ("dti", D),
    ("borrower_credit_score", D), ("coborrower_credit_score", D),
    ("first_time_home_buyer", S), ("loan_purpose", S), ("property_type", S),
    ("number_of_units", D), ("occupancy_status", S), ("property_state", S), ("msa", S),
    ("zip_code_short", S), ("mortgage_insurance_pct", D), ("amortization_type", S),
    ("current_loan_delinquency_status", I), ("modification_flag", S),
    ("zero_balance_code", S), ("zero_balance_effective_date", DT), ("foreclosure_date", DT),
    ("disposition_date", DT), ("foreclosure_costs", D), ("property_preservation_costs", D),
    ("asset_recovery_costs", D), ("misc_holding_expenses", D), ("holding_taxes", D),
    ("net_sale_proceeds", D), ("credit_enhancement_proceeds", D),
    ("repurchase_make_whole_proceeds", D), ("other_foreclosure_proceeds", D),
    ("borrower_assistance_plan", S), ("vintage_quarter", S),
)
PANEL_COLUMNS = tuple(n for n, _ in PANEL_FIELDS)
PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])

# The 22 origination fields repeated on every row of a loan.
STATIC_DOUBLES = (
    "original_interest_rate", "original_upb", "original_loan_term", "original_ltv",
    "original_cltv", "number_of_borrowers", "dti", "borrower_credit_score",
    "coborrower_credit_score", "number_of_units", "mortgage_insurance_pct",
)
STATIC_DATES = ("origination_date", "first_payment_date")
STATIC_STRINGS = (
    "channel", "first_time_home_buyer", "loan_purpose", "property_type",
    "occupancy_status", "property_state", "msa", "zip_code_short", "amortization_type",
)
STATIC_COLUMNS = STATIC_DOUBLES + STATIC_DATES + STATIC_STRINGS

COST_COLUMNS = ("foreclosure_costs", "property_preservation_costs", "asset_recovery_costs",
                "misc_holding_expenses", "holding_taxes")
PROCEEDS_COLUMNS = ("net_sale_proceeds", "credit_enhancement_proceeds",
                    "repurchase_make_whole_proceeds", "other_foreclosure_proceeds")
LOSS_COLUMNS = COST_COLUMNS + PROCEEDS_COLUMNS

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "loan_months": PANEL_SCHEMA,
    "perf_lines": T.StructType([T.StructField("source_file", S), T.StructField("line", S)]),
    "macro_observations": T.StructType([
        T.StructField("series_id", S), T.StructField("observation_date", DT),
        T.StructField("value", D)]),
    "stress_scenarios": T.StructType(
        [T.StructField("scenario", S), T.StructField("quarter", S)]
        + [T.StructField(c, D) for c in (
            "unemployment_rate", "house_price_index", "real_gdp_growth", "treasury_rate_3m",
            "mortgage_rate_30y", "treasury_yield_10y", "bbb_corporate_yield")]),
    "loan_applications": T.StructType([
        T.StructField("app_id", T.LongType()), T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()), T.StructField("channel", S),
        T.StructField("property_state", S), T.StructField("fico", D), T.StructField("dti", D),
        T.StructField("amount", D), T.StructField("property_value", D),
        T.StructField("rate", D), T.StructField("term", I),
        T.StructField("unemployment_rate", D), T.StructField("occupancy", S),
        T.StructField("purpose", S), T.StructField("has_coborrower", I),
        T.StructField("has_mortgage_insurance", I)]),
    "macro_draws": T.StructType([
        T.StructField("scenario_id", T.LongType()), T.StructField("unemployment_rate", D),
        T.StructField("hpi_change_annual", D), T.StructField("gdp_growth_annual", D)]),
}


#: A loan repeats most fields every month, so the panel packs into a few bytes a row.  Spark's
#: usual parts of 128 MB would give a task tens of millions of rows to fold.
PANEL_PART_BYTES = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table, check it has the columns of its schema, and
    select ``columns`` (all schema columns by default)."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    wanted = list(columns) if columns is not None else (
        [f.name for f in schema.fields] if schema else df.columns)
    require_columns(df, wanted, name)
    return df.select(*wanted)


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream: a folder of part files, in which later files
    are picked up as they arrive, or a single file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, file = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file).parquet(folder)


def read_panel(spark: SparkSession, data_dir: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The loan-month panel, scanned in parts of at most ``PANEL_PART_BYTES``.

    The part size is a setting of the session that opens a table, so a session of its own
    opens the panel and the caller's settings stay as they are.  The union with no rows
    gives the panel back to the caller's session, which plans and runs the query.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(PANEL_PART_BYTES))
    panel = read_table(reader, data_dir, "loan_months", columns)
    return read_table(spark, data_dir, "loan_months", columns).where("false").union(panel)
