"""Ingest jobs: raw performance lines → typed panel partitioned by vintage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import build_loan_table
from ..operators.panel import default_labels
from ..operators.quantiles import attach_one_row
from ..session import fresh_path
from ..sources import performance as perf
from ..sources.tables import PANEL_COLUMNS, read_table
from . import inputs

# Reference SQL (DuckDB, over the stored tables as views) stating what the
# layout check returns; the tests compare the job with it.  Field k of a line
# is element k + 1 of its split (the line starts with a delimiter).
_LAYOUT_FIELDS = "\n".join(f"COALESCE(f[{pos + 1}], '') AS {rule}," for rule, pos, _ in perf.LAYOUT_RULES)
_LAYOUT_OK = {
    "loan_id_digits": "regexp_full_match(loan_id_digits, '[0-9]{8,}')",
    "channel_code": "channel_code IN ('R', 'C', 'B')",
    "property_type_code": "property_type_code IN ('SF', 'CO', 'PU', 'MH', 'CP')",
    "occupancy_code": "occupancy_code IN ('P', 'S', 'I', 'U')",
    "purpose_code": "purpose_code IN ('P', 'R', 'C', 'U')",
    "loan_term_value": "COALESCE(TRY_CAST(loan_term_value AS DOUBLE) IN (120, 180, 240, 360), false)",
    "fico_range": "fico_range = '' OR COALESCE(TRY_CAST(fico_range AS DOUBLE) BETWEEN 300 AND 850, false)",
    "ltv_range": "COALESCE(TRY_CAST(ltv_range AS DOUBLE) BETWEEN 1 AND 200, false)",
    "state_letters": "regexp_full_match(state_letters, '[A-Z]{2}')",
}
LAYOUT_VIOLATIONS_SQL = (
    "WITH fields AS (SELECT " + _LAYOUT_FIELDS.rstrip(",")
    + " FROM (SELECT string_split(line, '|') AS f FROM perf_lines)) "
    + " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, COUNT(*) AS checked, "
        f"COUNT(*) FILTER (WHERE NOT ({ok})) AS violations, "
        f"COUNT(*) FILTER (WHERE NOT ({ok})) / COUNT(*) AS share FROM fields"
        for rule, ok in _LAYOUT_OK.items()))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "perf_lines")


def ingest_performance(spark: SparkSession, data_dir: str, target: str | None = None,
                       lines: DataFrame | None = None) -> DataFrame:
    """Parse raw lines into the typed panel and write it partitioned by
    ``vintage_quarter``.  Over-long lines are dropped and their counts per
    source file written to ``<target>_rejects``.  Returns the stored panel."""
    lines = raw_lines(spark, data_dir) if lines is None else lines
    target = target or fresh_path(spark, "panel")
    panel = perf.parse_lines(lines, gather=True)
    perf.write_by_vintage(panel, target)
    perf.over_long_counts(lines).coalesce(1).write.parquet(f"{target}_rejects")
    return perf.read_vintages(spark, target)


def ingest_text_files(spark: SparkSession, paths: Sequence[str], target: str | None = None) -> DataFrame:
    """The ingest over raw text files, which lie in ``performance/<vintage>/`` folders."""
    return ingest_performance(spark, "", target, perf.read_performance_text(spark, paths))


def load_raw_files(spark: SparkSession, paths: Sequence[str], data_dir: str, output: str | None = None) -> DataFrame:
    """From raw text files in ``performance/<vintage>/`` folders to the loan table, with
    the counts that reconcile them.

    Writes under ``output``: what each file holds (``files``: lines, over-long ones that are
    dropped, violations of the layout), the violations over all files (``layout``), the typed
    panel by vintage (``panel``), the loan table (``loans``) with macro values from
    ``data_dir`` and the counts of each vintage (``vintages``).  Returns, for each vintage and
    for all (``TOTAL``), files, lines, over-long lines, panel rows, loans and defaults; a loan
    in two vintages counts once in the total.
    """
    root = output or fresh_path(spark, "raw_files")
    lines = perf.read_performance_text(spark, paths)
    perf.file_report(lines).coalesce(1).write.parquet(f"{root}/files")
    files = spark.read.parquet(f"{root}/files")
    perf.violations_in_all(files).coalesce(1).write.parquet(f"{root}/layout")
    perf.write_by_vintage(perf.parse_lines(lines, gather=True), f"{root}/panel")
    panel = perf.read_vintages(spark, f"{root}/panel")
    build_loan_table(panel, inputs.macro(spark, data_dir)).write.parquet(f"{root}/loans")

    read = files.groupBy("vintage_quarter").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"), F.sum("dropped_over_long").alias("overlong_lines"))
    # One pass over the panel counts its rows, loans and defaults; rows without a loan id are no loan.
    labelled = default_labels(panel, by=("vintage_quarter", "loan_id"), also=[F.count("*").alias("panel_rows")])
    outcome = [F.count("loan_id").alias("loans"),
               F.expr("count_if(loan_id IS NOT NULL AND default_flag = 1)").alias("defaults")]
    stored = labelled.groupBy("vintage_quarter").agg(F.sum("panel_rows").alias("panel_rows"), *outcome)
    read.join(stored, "vintage_quarter", "left").na.fill(0).write.parquet(f"{root}/vintages")
    by_vintage = spark.read.parquet(f"{root}/vintages")
    sums = by_vintage.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("files", "lines", "overlong_lines", "panel_rows")))
    once = spark.read.parquet(f"{root}/loans").agg(*outcome).na.fill(0)
    total = attach_one_row(sums, once).select(F.lit("TOTAL").alias("vintage_quarter"), "*")
    return by_vintage.unionByName(total)


def resume_ingest_vintages(spark: SparkSession, data_dir: str, target: str | None = None,
                           lines: DataFrame | None = None,
                           vintages: Iterable[str] | None = None) -> DataFrame:
    """Restartable ingest: only vintages not yet complete in ``target`` are
    written, each atomically; a second run writes nothing."""
    lines = raw_lines(spark, data_dir) if lines is None else lines
    target = target or fresh_path(spark, "panel_resumable")
    return perf.ingest_vintages(spark, lines, target, vintages)


def layout_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of layout-rule violations over all raw lines."""
    return perf.layout_violations(raw_lines(spark, data_dir))


def combine_vintages(spark: SparkSession, data_dir: str,
                     columns: Sequence[str] = PANEL_COLUMNS,
                     output: str | None = None) -> DataFrame:
    """All vintages of the panel unioned into one table with the chosen
    columns (plus ``vintage_quarter``); unknown names fail before any work."""
    unknown = [c for c in columns if c not in PANEL_COLUMNS]
    if unknown:
        raise ValueError(f"unknown panel columns: {unknown}")
    wanted = list(dict.fromkeys(list(columns) + ["vintage_quarter"]))
    panel = read_table(spark, data_dir, "loan_months", wanted)
    path = output or fresh_path(spark, "combined_panel")
    panel.write.parquet(path)
    return spark.read.parquet(path).select(*wanted)
