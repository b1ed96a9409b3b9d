"""Incremental ingest of raw performance files as they arrive.

Each micro-batch of raw lines is parsed like the batch ingest and appended
to the panel partitioned by vintage, insert-if-absent on a SHA-256 of the
raw line within its vintage: lines already stored in the touched vintages
are anti-joined away, so replays, restarts and repeated lines add nothing.
Over-long lines go, also insert-if-absent, to a rejects table keyed by
(source file, line hash), so each is counted once in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path, path_exists, read_stored
from ..sources import performance as perf
from ..sources.tables import PANEL_SCHEMA, stream_table


def ingest_batch(spark: SparkSession, batch: DataFrame, panel: str, rejects: str) -> None:
    rows = perf.parse_lines(batch, line_hash=True)
    # equal lines have equal vintages and reporting periods: only those are looked up
    touched = path_exists(spark, panel) and (
        perf.parse_lines(batch, dedupe=False).select("vintage_quarter", "monthly_reporting_period").distinct().collect())
    if touched:
        periods = {r[1] for r in touched}
        period = F.col("monthly_reporting_period")
        known = period.isin([p for p in periods if p is not None])
        stored = (spark.read.parquet(panel).filter(F.col("vintage_quarter").isin(list({r[0] for r in touched})))
                  .filter(known | period.isNull() if None in periods else known).select("vintage_quarter", "line_sha"))
        rows = rows.join(stored, ["vintage_quarter", "line_sha"], "left_anti")
    rows.write.mode("append").partitionBy("vintage_quarter").parquet(panel)
    long = (perf.with_fields(batch.select("source_file", "line"))
            .filter(F.col("n_fields") > perf.MAX_FIELDS)
            .select("source_file", F.sha2("line", 256).alias("line_sha")).distinct())
    if path_exists(spark, rejects):
        long = long.join(spark.read.parquet(rejects), ["source_file", "line_sha"], "left_anti")
    long.write.mode("append").parquet(rejects)


def run_ingest_stream(spark: SparkSession, source: str, panel: str, rejects: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every available file of ``source`` (a folder, or one file), then stop."""
    stream = stream_table(spark, source, "perf_lines", max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, _: ingest_batch(spark, df, panel, rejects))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_panel_store(spark: SparkSession, panel: str) -> DataFrame:
    return read_stored(spark, panel, PANEL_SCHEMA)


def rejected_counts(spark: SparkSession, rejects: str) -> DataFrame:
    if not path_exists(spark, rejects):
        return spark.createDataFrame([], "source_file string, dropped_over_long long")
    return spark.read.parquet(rejects).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("dropped_over_long"))


def performance_file_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream the raw lines of ``data_dir`` into the vintage-partitioned
    panel and return it."""
    root = root or fresh_path(spark, "panel_stream")
    checkpoint = checkpoint or f"{root}/_checkpoint"
    run_ingest_stream(spark, f"{data_dir}/perf_lines.parquet", f"{root}/panel", f"{root}/rejects", checkpoint)
    return read_panel_store(spark, f"{root}/panel")
