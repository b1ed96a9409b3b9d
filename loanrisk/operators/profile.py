"""Data-quality profiles of the panel and the loan table.

Each profile is one or two aggregations: wide ``agg``s are unpivoted with
``stack`` rather than computed column by column, so every profile scans its
input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import map_lookup
from .quantiles import exact_median


def _stack(names: Sequence[str], value_alias: str = "value", name_alias: str = "column_name",
           cast: str | None = None) -> str:
    parts = ", ".join(
        f"'{n}', {'CAST(' if cast else ''}`{n}`{(' AS ' + cast + ')') if cast else ''}"
        for n in names)
    return f"stack({len(names)}, {parts}) as ({name_alias}, {value_alias})"


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and percentage per column over all rows, worst first."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.selectExpr("_rows", _stack(cols, "null_count"))
    long = long.withColumn("null_pct", F.try_divide(F.lit(100.0) * F.col("null_count"), "_rows"))
    w = Window.orderBy(F.col("null_pct").desc(), F.col("column_name").asc())
    return long.select("column_name", F.col("null_count").cast("long"), "null_pct",
                       F.row_number().over(w).cast("int").alias("rank"))


def unpivot(df: DataFrame, columns: Sequence[str], cast: str = "double",
            name: str = "column_name", value: str = "value") -> DataFrame:
    return df.selectExpr(_stack(columns, value, name, cast))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, median, sample std, min and max of non-NULL values."""
    long = unpivot(df, columns).filter(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    med = exact_median(long, "value", ["column_name"]).drop("n")
    return stats.join(med, "column_name", "left").select(
        "column_name", "count", "mean", "median", "std", "min", "max")


def frequency_table(loans: DataFrame, columns: Sequence[str], labels=None) -> DataFrame:
    """Count and share of each code per column (NULL is its own code), with
    readable labels; unknown codes are labelled by themselves."""
    labels = C.CODE_LABELS if labels is None else labels
    long = loans.selectExpr(_stack(columns, "code", cast="string"))
    counts = long.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    label = None
    for c in columns:
        expr = map_lookup(F.col("code"), labels.get(c, {}))
        label = (F.when(F.col("column_name") == c, expr) if label is None
                 else label.when(F.col("column_name") == c, expr))
    return counts.select("column_name", "code",
                         F.coalesce(label, F.col("code")).alias("label"),
                         F.col("count").cast("long"), (F.col("count") / total).alias("share"))


def bucket_distribution(loans: DataFrame, specs=C.ALL_BANDS) -> DataFrame:
    """Count and share per band label (empty bands listed with 0); shares
    are over loans whose band is not NULL."""
    spark = loans.sparkSession
    names = [s.name for s in specs]
    long = loans.selectExpr(_stack(names, "band", "band_column", "string")).filter(
        F.col("band").isNotNull())
    counts = long.groupBy("band_column", "band").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(s.name, lab, i) for s in specs for i, lab in
                                  enumerate(s.labels)], "band_column string, band string, _o int")
    out = grid.join(counts, ["band_column", "band"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    tot = F.sum("count").over(Window.partitionBy("band_column"))
    return out.select("band_column", "band", "count",
                      F.coalesce(F.try_divide(F.col("count"), tot), F.lit(0.0)).alias("share"))


def default_reconciliation(loans: DataFrame) -> DataFrame:
    """Loans defaulting by delinquency, by exit code, by either; default rate."""
    return loans.agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("defaulted_by_delinquency").cast("long").alias("by_delinquency"),
        F.sum("defaulted_by_exit_code").cast("long").alias("by_exit_code"),
        F.count_if((F.col("defaulted_by_delinquency") == 1) | (F.col("defaulted_by_exit_code") == 1))
        .cast("long").alias("by_either"),
    ).withColumn("default_rate", F.try_divide(F.col("by_either"), F.col("loans")))


def termination_distribution(loans: DataFrame, k: int = 10) -> DataFrame:
    """Most common exit codes on each loan's latest row (NULL → ACTIVE)."""
    codes = loans.select(F.coalesce("last_zero_balance_code", F.lit("ACTIVE")).alias("code"))
    counts = codes.groupBy("code").agg(F.count(F.lit(1)).alias("loans"))
    share = F.col("loans") / F.sum("loans").over(Window.partitionBy())
    ranked = counts.withColumn("share", share).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("loans").desc(), F.col("code").asc())))
    return ranked.filter(F.col("_r") <= k).select("code", F.col("loans").cast("long"), "share")


def delinquency_distribution(panel: DataFrame, k: int = 10) -> DataFrame:
    """Rows of the k lowest delinquency statuses, with days past due; the
    share's denominator counts rows with unknown status too."""
    s = F.col("current_loan_delinquency_status")
    counts = panel.groupBy(s.alias("status")).agg(F.count(F.lit(1)).alias("rows"))
    all_rows = F.sum("rows").over(Window.partitionBy())
    x = counts.withColumn("share", F.col("rows") / all_rows).filter(F.col("status").isNotNull())
    x = x.withColumn("_r", F.row_number().over(Window.orderBy("status")))
    return x.filter(F.col("_r") <= k).select(
        F.col("status").cast("int"), (F.col("status") * 30).cast("int").alias("days_past_due"),
        F.col("rows").cast("long"), "share")


def lgd_coverage(realised: DataFrame) -> DataFrame:
    """Among defaults: usable LGD counts and the LGD distribution."""
    base = realised.agg(
        F.count(F.lit(1)).alias("defaults"),
        F.count("lgd").alias("lgd_valid"),
        F.count_if(F.col("lgd").isNull()).alias("lgd_null"),
        F.count_if(F.col("ead") == 0).alias("ead_zero"),
        F.count_if(F.col("total_recovery").isNull()).alias("recovery_missing"),
        F.avg("lgd").alias("lgd_mean"), F.stddev_samp("lgd").alias("lgd_std"),
        F.avg("ead").alias("ead_mean"))
    med = exact_median(realised, "lgd", name="lgd_median").drop("n")
    out = base.withColumn("_j", F.lit(0)).join(med.withColumn("_j", F.lit(0)), "_j", "left")
    return out.select(*[F.col(c).cast("long") for c in
                        ("defaults", "lgd_valid", "lgd_null", "ead_zero", "recovery_missing")],
                      "lgd_mean", "lgd_median", "lgd_std", "ead_mean")


def check_loan_table(loans: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Sanity checks: duplicate ids, non-binary flags, LGD out of range, and
    default rate rising from one FICO band to the next."""
    flag_bad = sum((F.count_if(~F.coalesce(F.col(f).isin(0, 1), F.lit(False))) for f in flags),
                   F.lit(0))
    wide = loans.agg(
        (F.count(F.lit(1)) - F.count_distinct("loan_id")).alias("duplicate_ids"),
        flag_bad.alias("nonbinary_flags"),
        F.count_if(F.col("lgd").isNotNull() & ~F.col("lgd").between(0.0, 1.5))
        .alias("lgd_out_of_range"))
    order = {lab: i for i, lab in enumerate(C.FICO_BANDS.labels)}
    band_order = F.element_at(F.create_map(*[x for k, v in order.items()
                                             for x in (F.lit(k), F.lit(v))]),
                              F.col("fico_bucket"))
    rates = (loans.filter(F.col("fico_bucket").isNotNull())
             .groupBy("fico_bucket").agg(F.avg("default_flag").alias("rate"))
             .withColumn("_o", band_order))
    w = Window.orderBy("_o")
    inc = (rates.withColumn("_prev", F.lag("rate").over(w))
           .agg(F.count_if(F.col("rate") > F.col("_prev")).alias("fico_rate_increases")))
    both = wide.withColumn("_j", F.lit(0)).join(inc.withColumn("_j", F.lit(0)), "_j", "left")
    checks = ["duplicate_ids", "nonbinary_flags", "lgd_out_of_range", "fico_rate_increases"]
    long = both.selectExpr(_stack(checks, "value", "check", "bigint"))
    return long.select("check", F.coalesce("value", F.lit(0)).cast("long").alias("value"),
                       (F.coalesce("value", F.lit(0)) == 0).cast("int").alias("passed"))


def ingest_summary(panel: DataFrame) -> DataFrame:
    """Rows and distinct loans per vintage, and a TOTAL row whose loan count
    is distinct over all vintages."""
    per_loan = panel.groupBy("vintage_quarter", "loan_id").agg(F.count(F.lit(1)).alias("n"))
    by_v = per_loan.groupBy("vintage_quarter").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("loans"))
    total = (per_loan.groupBy("loan_id").agg(F.sum("n").alias("n"))
             .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long")
                  .alias("loans"))
             .select(F.lit("TOTAL").alias("vintage_quarter"), "rows", "loans"))
    return by_v.unionByName(total)
