"""Raw performance files: layout, parsing, domain checks and vintage ingest.

A raw record is one pipe-delimited line of 110 fields (the first and last
empty).  The layout below names the 44 kept positions; everything else is
ignored.  Parsing is one ``select`` of JVM expressions over ``split``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import PANEL_COLUMNS, PANEL_FIELDS, PANEL_SCHEMA

MAX_FIELDS = 110

# Kept positions of the vendor layout (0-based index after splitting on '|').
LAYOUT: dict[str, int] = {
    "loan_id": 1, "monthly_reporting_period": 2, "channel": 3,
    "original_interest_rate": 7, "current_interest_rate": 8, "original_upb": 9,
    "current_actual_upb": 11, "original_loan_term": 12, "origination_date": 13,
    "first_payment_date": 14, "loan_age": 15, "remaining_months_legal_maturity": 16,
    "original_ltv": 19, "original_cltv": 20, "number_of_borrowers": 21, "dti": 22,
    "borrower_credit_score": 23, "coborrower_credit_score": 24,
    "first_time_home_buyer": 25, "loan_purpose": 26, "property_type": 27,
    "number_of_units": 28, "occupancy_status": 29, "property_state": 30, "msa": 31,
    "zip_code_short": 32, "mortgage_insurance_pct": 33, "amortization_type": 34,
    "current_loan_delinquency_status": 39, "modification_flag": 41,
    "zero_balance_code": 43, "zero_balance_effective_date": 44, "foreclosure_date": 51,
    "disposition_date": 52, "foreclosure_costs": 53, "property_preservation_costs": 54,
    "asset_recovery_costs": 55, "misc_holding_expenses": 56, "holding_taxes": 57,
    "net_sale_proceeds": 58, "credit_enhancement_proceeds": 59,
    "repurchase_make_whole_proceeds": 60, "other_foreclosure_proceeds": 61,
    "borrower_assistance_plan": 101,
}

DATE_FORMAT = "MMyyyy"
VINTAGE_PATTERN = r".*performance/([^/]+)/"  # the innermost such folder


def _field(fields: Column, i: int) -> Column:
    """Field i of the split line; NULL when the line is shorter or the text empty."""
    v = F.get(fields, i)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def _field_count(line: Column) -> Column:
    """Fields of a line, counted by its delimiters: much cheaper than splitting it."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit("|"), F.lit(""))) + 1


def _month(raw: Column) -> Column:
    """Exactly six digits MMyyyy; anything else (132005, 12006) is unknown."""
    return F.when(raw.rlike(r"^(0[1-9]|1[0-2])[0-9]{4}$"), F.try_to_date(raw, DATE_FORMAT))


def _typed(name: str, dtype, raw: Column) -> Column:
    t = dtype.simpleString()
    if t == "int":
        # Delinquency months: digits only; 'XX' and other text are unknown.
        return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("int")).alias(name)
    if t == "double":
        return raw.try_cast("double").alias(name)
    return raw.alias(name)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line), ``n_fields`` and ``vintage_quarter``."""
    return (lines
            .withColumn("fields", F.split(F.col("line"), r"\|", -1))
            .withColumn("n_fields", _field_count(F.col("line")))
            .withColumn("vintage_quarter",
                        F.regexp_extract("source_file", VINTAGE_PATTERN, 1)))


def parse_lines(lines: DataFrame, dedupe: bool = True, line_hash: bool = False, gather: bool = False) -> DataFrame:
    """Typed panel rows from raw lines (``source_file``, ``line``).

    One row per distinct line within its vintage; short lines are padded
    with NULL; lines with more than 110 fields are dropped (see
    :func:`over_long_counts`).  Strings are kept as written.  ``gather`` brings the
    rows of a vintage together, those of a loan side by side, to be written by vintage.
    """
    x = lines.select(
        "line", F.regexp_extract("source_file", VINTAGE_PATTERN, 1).alias("vintage_quarter"))
    if dedupe:
        # Deduplicate the raw text before splitting it: the shuffle carries
        # two strings per line, and partial aggregation collapses repeats
        # inside each map task first.
        x = x.dropDuplicates(["vintage_quarter", "line"])
    if gather:
        # Move and sort lines while they are text, which takes less room than typed rows.  Rebalancing
        # splits large vintages over several tasks; side by side, the months of a loan take little space.
        x = x.hint("rebalance", "vintage_quarter").sortWithinPartitions("vintage_quarter", "line")
    x = (x.filter(_field_count(F.col("line")) <= MAX_FIELDS)
         .withColumn("fields", F.split(F.col("line"), r"\|", -1)))
    # One function converts all dates of a row.  Written out for each column, the code that
    # Spark generates for a row exceeds the 8,000 bytes up to which the JVM compiles a method.
    dates = [name for name, dtype in PANEL_FIELDS if dtype.simpleString() == "date"]
    cols = [F.transform(F.array(*(F.get("fields", LAYOUT[name]) for name in dates)), _month).alias("dates")]
    for name, dtype in PANEL_FIELDS:
        if name == "vintage_quarter":
            cols.append(F.col("vintage_quarter"))
        elif name not in dates:
            cols.append(_typed(name, dtype, _field(F.col("fields"), LAYOUT[name])))
    if line_hash:
        cols.append(F.sha2(F.col("line"), 256).alias("line_sha"))
    panel = [F.get("dates", dates.index(name)).alias(name) if name in dates else name for name in PANEL_COLUMNS]
    return x.select(*cols).select(*panel, *(["line_sha"] if line_hash else []))


def _line_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"), F.count_if(F.col("n_fields") > MAX_FIELDS).alias("dropped_over_long"),
            F.count_if(F.col("n_fields") < MAX_FIELDS).alias("padded_short")]


def over_long_counts(lines: DataFrame) -> DataFrame:
    """Per source file: lines checked and over-long lines dropped."""
    return with_fields(lines.select("source_file", "line")).groupBy("source_file").agg(*_line_counts())


# Domain rules checked on the raw text, by field position.
LAYOUT_RULES: tuple[tuple[str, int, str], ...] = (
    ("loan_id_digits", 1, "digits"),
    ("channel_code", 3, "R,C,B"),
    ("property_type_code", 27, "SF,CO,PU,MH,CP"),
    ("occupancy_code", 29, "P,S,I,U"),
    ("purpose_code", 26, "P,R,C,U"),
    ("loan_term_value", 12, "term"),
    ("fico_range", 23, "fico"),
    ("ltv_range", 19, "ltv"),
    ("state_letters", 30, "state"),
)
ACCEPTED_TERMS = (120.0, 180.0, 240.0, 360.0)


def _rule_ok(kind: str, raw: Column) -> Column:
    s = F.coalesce(raw, F.lit(""))
    num = s.try_cast("double")
    if kind == "digits":
        return s.rlike(r"^[0-9]{8,}$")
    if kind == "term":
        return F.coalesce(num.isin(list(ACCEPTED_TERMS)), F.lit(False))
    if kind == "fico":
        return (s == "") | F.coalesce(num.between(300, 850), F.lit(False))
    if kind == "ltv":
        return F.coalesce(num.between(1, 200), F.lit(False))
    if kind == "state":
        return s.rlike(r"^[A-Z]{2}$")
    return s.isin(kind.split(","))


def layout_violations(lines: DataFrame) -> DataFrame:
    """Violations of each layout rule over all raw lines, in one pass.

    Comparisons are exact, so stray blanks and lower case count as
    violations; a field missing from a short line is empty.
    """
    wide = with_fields(lines.select("source_file", "line")).agg(F.count(F.lit(1)).alias("checked"), *_violations())
    return _by_rule(wide)


def _violations() -> list[Column]:
    return [F.count_if(~_rule_ok(kind, F.get("fields", pos))).alias(rule) for rule, pos, kind in LAYOUT_RULES]


def _by_rule(wide: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{r}', `{r}`" for r, _, _ in LAYOUT_RULES)
    return (wide.selectExpr("checked", f"stack({len(LAYOUT_RULES)}, {stack}) as (rule, violations)")
            .select("rule", "checked", F.col("violations").cast("long"),
                    F.try_divide("violations", "checked").alias("share")))


def file_report(lines: DataFrame) -> DataFrame:
    """Per source file: vintage, line counts and violations of each layout rule, in one pass."""
    return (with_fields(lines.select("source_file", "line")).groupBy("vintage_quarter", "source_file")
            .agg(*_line_counts(), *_violations()))


def violations_in_all(report: DataFrame) -> DataFrame:
    """The result of :func:`layout_violations` from a :func:`file_report`."""
    return _by_rule(report.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("checked"),
                               *(F.coalesce(F.sum(r), F.lit(0)).alias(r) for r, _, _ in LAYOUT_RULES)))


def read_performance_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw text files, given themselves or by their folders, as (``source_file``, ``line``)."""
    return (spark.read.option("recursiveFileLookup", True).text(list(paths))
            .select(F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("line")))


# ---------------------------------------------------------------------------
# Restartable, atomic ingest by vintage
# ---------------------------------------------------------------------------

COMPLETE_MARKER = "_VINTAGE_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def completed_vintages(spark: SparkSession, target: str) -> set[str]:
    """Vintages whose folder in ``target`` was committed whole."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return set()
    done = set()
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("vintage_quarter="):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), COMPLETE_MARKER)
            if fs.exists(marker):
                done.add(name.split("=", 1)[1])
    return done


def write_by_vintage(panel: DataFrame, path: str) -> None:
    """Write the panel in one folder per vintage.  Its rows should be gathered by vintage,
    or every task writes a file for each."""
    panel.write.partitionBy("vintage_quarter").parquet(path)


def ingest_vintages(spark: SparkSession, lines: DataFrame, target: str,
                    vintages: Iterable[str] | None = None) -> DataFrame:
    """Parse and write each vintage of the raw ``lines`` not yet complete in ``target``.

    Vintages are listed from the source files' folders, so lines of complete ones are
    not parsed again.  All pending vintages are written in one Spark job into a staging
    folder of this run; each vintage folder is then moved into place with one
    rename, so a vintage is either absent or whole.  A folder left by some
    other, unfinished writer (no completion marker) is moved aside into
    ``_incomplete/`` rather than appended to.  Returns one row per vintage
    with its action and rows written.
    """
    done = completed_vintages(spark, target)
    vintage = F.regexp_extract("source_file", VINTAGE_PATTERN, 1)
    found = {r[0] for r in lines.select(vintage).distinct().collect()}
    if vintages is not None:
        found &= set(vintages)
    pending = sorted(found - done)
    written: dict[str, int] = {}
    run = uuid.uuid4().hex[:12]
    if pending:
        staging = f"{target.rstrip('/')}/_staging/{run}"
        panel = parse_lines(lines.filter(vintage.isin(pending)), gather=True)
        write_by_vintage(panel, staging)
        stored = spark.read.schema(panel.schema).parquet(staging).groupBy("vintage_quarter").count()
        written = {r[0]: r[1] for r in stored.collect()}
        fs, _, jvm = _fs(spark, target)
        Path = jvm.org.apache.hadoop.fs.Path
        for v in pending:
            src = Path(f"{staging}/vintage_quarter={v}")
            dst = Path(f"{target.rstrip('/')}/vintage_quarter={v}")
            if not fs.exists(src):
                fs.mkdirs(src)
            fs.create(Path(src, COMPLETE_MARKER)).close()
            if fs.exists(dst):
                aside = Path(f"{target.rstrip('/')}/_incomplete/{run}")
                fs.mkdirs(aside)
                fs.rename(dst, Path(aside, f"vintage_quarter={v}"))
            if not fs.rename(src, dst):
                raise OSError(f"could not move vintage {v} into {target}")
    rows = [(v, "skipped" if v in done else "written", written.get(v, 0)) for v in sorted(found)]
    return spark.createDataFrame(rows, "vintage_quarter string, action string, rows_written long")


def read_vintages(spark: SparkSession, paths: str | Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Column-pruned scan of stored vintages (all quarters unioned).

    An unknown column name fails before any job starts.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(PANEL_SCHEMA).parquet(*paths)  # a stored panel without rows has no files
    wanted = list(columns) if columns is not None else list(PANEL_COLUMNS)
    if "vintage_quarter" not in wanted:
        wanted.append("vintage_quarter")
    unknown = [c for c in wanted if c not in PANEL_COLUMNS]
    if unknown:
        raise ValueError(f"unknown panel columns: {unknown}")
    return df.select(*wanted)
