"""Current status of every loan, kept up to date as monthly rows arrive.

Each batch is folded to one state per loan and merged with the stored states.  All
parts of a state are maxima, minima or sets, so late rows count, and copies, replays
and restarts change nothing.  Loans are stored in buckets of their id; a batch writes
only the buckets that it touches, as a new version beside the old one, so readers
always find a whole table.  One stream writes to a table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.panel import PERIOD, default_sql
from ..session import fresh_path, matching_paths
from ..sources.tables import stream_table

BUCKETS = 64
STATE = ("loan_id string, latest struct<month: date, status: int, balance: double, code: string>, months array<date>, "
         "max_delinquency_status int, default_flag int, first_default_month date, version long, bucket int")

# Reference SQL (DuckDB) for the table after all rows have arrived.
LOAN_STATUS_SQL = f"""
WITH latest AS (
    SELECT loan_id, monthly_reporting_period AS latest_month, current_loan_delinquency_status AS delinquency_status,
           current_actual_upb AS balance, zero_balance_code
    FROM loan_months
    QUALIFY ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY monthly_reporting_period DESC NULLS LAST) = 1),
history AS (
    SELECT loan_id, COUNT(DISTINCT monthly_reporting_period) AS months_reported,
           COALESCE(MAX(current_loan_delinquency_status), 0) AS max_delinquency_status,
           CAST(COALESCE(bool_or({default_sql()}), false) AS INTEGER) AS default_flag,
           MIN(monthly_reporting_period) FILTER ({default_sql()}) AS first_default_month
    FROM loan_months GROUP BY loan_id)
SELECT l.*, h.* EXCLUDE (loan_id) FROM latest l JOIN history h ON l.loan_id IS NOT DISTINCT FROM h.loan_id
"""


def loan_states(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One state per loan from panel rows in any order."""
    return rows.groupBy("loan_id").agg(
        F.expr(f"max(struct({PERIOD} AS month, current_loan_delinquency_status AS status, current_actual_upb AS balance, "
               "zero_balance_code AS code)) AS latest"),
        F.collect_set(PERIOD).alias("months"),
        F.expr("coalesce(max(current_loan_delinquency_status), 0) AS max_delinquency_status"),
        F.expr(f"CAST(coalesce(bool_or({default_sql()}), false) AS INT) AS default_flag"),
        F.expr(f"min(CASE WHEN {default_sql()} THEN {PERIOD} END) AS first_default_month"),
    ).withColumn("bucket", F.expr(f"CAST(pmod(xxhash64(loan_id), {buckets}) AS INT)"))


def merged(states: DataFrame) -> DataFrame:
    """One state per loan from several."""
    return states.repartition("bucket").groupBy("bucket", "loan_id").agg(
        F.max("latest").alias("latest"), F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"),
        F.max("max_delinquency_status").alias("max_delinquency_status"), F.max("default_flag").alias("default_flag"),
        F.min("first_default_month").alias("first_default_month"))


def _versions(spark: SparkSession, table: str) -> tuple[int, dict[int, str]]:
    """The next free version, and the folder of each bucket's newest finished one."""
    def number(path: str) -> int:
        return int(path.split("/version=")[-1].split("/")[0])

    used = [number(p) for p in matching_paths(spark, f"{table}/version=*")]
    finished = {number(p) for p in matching_paths(spark, f"{table}/version=*/_SUCCESS")}
    folders = sorted(matching_paths(spark, f"{table}/version=*/bucket=*"), key=number)
    return max(used, default=-1) + 1, {int(p.rsplit("=", 1)[1]): p for p in folders if number(p) in finished}


def _stored(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).option("basePath", table).parquet(*folders)


def update_status(spark: SparkSession, batch: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of panel rows into the stored states of its loans."""
    new = loan_states(batch, buckets).persist()
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if touched:
        version, newest = _versions(spark, table)
        old = _stored(spark, table, [newest[b] for b in touched if b in newest]).select(new.columns)
        merged(old.unionByName(new)).write.partitionBy("bucket").parquet(f"{table}/version={version}")
    new.unpersist()


def run_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> None:
    """Process every available file of ``source`` (a folder, or one file), then stop.

    ``buckets`` must stay the same for the life of a table.
    """
    q = (stream_table(spark, source, "loan_months", max_files_per_trigger)
         .writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, _: update_status(spark, df, table, buckets))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """One row per loan: its latest month as reported, and the worst of its whole history."""
    return _stored(spark, table, list(_versions(spark, table)[1].values())).select(
        "loan_id", F.col("latest.month").alias("latest_month"), F.col("latest.status").alias("delinquency_status"),
        F.col("latest.balance").alias("balance"), F.col("latest.code").alias("zero_balance_code"),
        F.size("months").cast("long").alias("months_reported"), "max_delinquency_status", "default_flag",
        "first_default_month")


def loan_status_stream(spark: SparkSession, data_dir: str, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream the panel of ``data_dir`` into a table of current loan status and return it."""
    table = table or fresh_path(spark, "loan_status")
    run_status_stream(spark, f"{data_dir}/loan_months.parquet", table, checkpoint or f"{table}_checkpoint")
    return read_status(spark, table)
