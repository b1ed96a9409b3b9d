"""Continuous application scoring with late and repeated deliveries.

Applications arrive as files; each micro-batch is scored with the rule PD
and LGD and upserted by ``app_id`` into a scores table partitioned by
submission day.  The upsert is insert-if-absent: a batch's applications
are anti-joined with the stored rows of the days it touches (partition
pruning keeps that read small), so a repeated delivery, a replayed batch
after a restart, or a late row never creates a second row.  Checkpointed
offsets make the stream resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scoring import score_applications_rule
from ..session import fresh_path, path_exists, read_stored
from ..sources.tables import stream_table
from ..plans.applications import SCORE_APPLICATIONS_RULE_SQL

# Reference SQL (DuckDB, over the stored tables as views) stating the final
# result of each stream over the whole table, whatever the batching; the
# tests compare the streams with it.
SCORES_TABLE_SQL = f"""
WITH scored AS ({SCORE_APPLICATIONS_RULE_SQL}),
apps AS (SELECT DISTINCT app_id, submitted_at FROM loan_applications)
SELECT s.app_id, CAST(a.submitted_at AS DATE) AS submitted_day, s.pd, s.lgd, s.grade, s.quick_ecl
FROM scored s JOIN apps a ON a.app_id = s.app_id
"""

DAILY_VOLUME_SQL = f"""
WITH scored AS ({SCORE_APPLICATIONS_RULE_SQL}),
apps AS (SELECT DISTINCT app_id, submitted_at, upper(trim(channel)) AS channel, amount
         FROM loan_applications)
SELECT CAST(a.submitted_at AS DATE) AS submitted_day, a.channel, COUNT(*) AS applications,
       AVG(s.pd) AS mean_pd, SUM(a.amount) AS total_amount
FROM scored s JOIN apps a ON a.app_id = s.app_id
GROUP BY CAST(a.submitted_at AS DATE), a.channel
"""

SCORE_COLUMNS = ("app_id", "submitted_day", "pd", "lgd", "grade", "quick_ecl")
STORED_COLUMNS = SCORE_COLUMNS + ("channel", "amount", "rating_label", "ltv")


def _days(batch: DataFrame) -> list:
    # A micro-batch touches a handful of submission days.
    return [r[0] for r in batch.select("submitted_day").distinct().collect()]


def insert_new(spark: SparkSession, batch: DataFrame, target: str, key: str,
               partition: str) -> DataFrame:
    """Rows of ``batch`` whose key is not yet stored in the touched partitions."""
    if not path_exists(spark, target):
        return batch
    days = _days(batch)
    stored = spark.read.parquet(target).filter(F.col(partition).isin(days)).select(key)
    return batch.join(stored, key, "left_anti")


def upsert_scores(spark: SparkSession, batch: DataFrame, target: str) -> None:
    scored = score_applications_rule(batch).withColumn(
        "submitted_day", F.to_date("submitted_at")).select(*STORED_COLUMNS)
    new = insert_new(spark, scored, target, "app_id", "submitted_day")
    new.write.mode("append").partitionBy("submitted_day").parquet(target)


def run_scoring_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every available file, then stop (restartable from ``checkpoint``)."""
    stream = stream_table(spark, source, "loan_applications", max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, _: upsert_scores(spark, df, target))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, target, "app_id long, submitted_day date, pd double, lgd double, grade int, quick_ecl double")


def application_scoring_stream(spark: SparkSession, data_dir: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Stream the applications of ``data_dir`` into an upserted scores table
    and return the table."""
    target = target or fresh_path(spark, "application_scores")
    checkpoint = checkpoint or f"{target}_checkpoint"
    run_scoring_stream(spark, f"{data_dir}/loan_applications.parquet", target, checkpoint)
    return read_scores(spark, target)


# ---------------------------------------------------------------------------
# Daily volumes kept correct under late rows
# ---------------------------------------------------------------------------

def update_daily(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                 daily: str) -> None:
    """Insert the batch's new applications, then recompute the volumes of
    the days it touched from the stored applications and append them as
    version ``batch_id`` (readers take the latest version per key)."""
    upsert_scores(spark, batch, store)
    days = _days(batch.withColumn("submitted_day", F.to_date("submitted_at")))
    if not days:
        return
    apps = spark.read.parquet(store).filter(F.col("submitted_day").isin(days))
    vol = apps.groupBy("submitted_day", "channel").agg(
        F.count(F.lit(1)).alias("applications"), F.avg("pd").alias("mean_pd"),
        F.sum("amount").alias("total_amount"))
    vol.withColumn("version", F.lit(int(batch_id))).write.mode("append").parquet(daily)


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    v = read_stored(spark, daily, "submitted_day date, channel string, applications long, mean_pd double, total_amount double, version int")
    latest = v.groupBy("submitted_day", "channel").agg(
        F.max_by(F.struct("applications", "mean_pd", "total_amount"), "version").alias("r"))
    return latest.select(F.col("submitted_day").cast("date"), "channel",
                         F.col("r.applications").cast("long").alias("applications"),
                         "r.mean_pd", "r.total_amount")


def run_daily_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    stream = stream_table(spark, source, "loan_applications", max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: update_daily(spark, df, bid, f"{root}/applications",
                                                    f"{root}/daily"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def application_daily_volume_stream(spark: SparkSession, data_dir: str,
                                    root: str | None = None,
                                    checkpoint: str | None = None) -> DataFrame:
    """Daily application counts, mean rule PD and amounts by submission day
    and channel, maintained from the application stream."""
    root = root or fresh_path(spark, "application_volume")
    checkpoint = checkpoint or f"{root}/_checkpoint"
    run_daily_stream(spark, f"{data_dir}/loan_applications.parquet", root, checkpoint)
    return read_daily(spark, f"{root}/daily")
