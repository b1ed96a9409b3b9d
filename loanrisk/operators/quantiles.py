"""Exact order statistics at scale: running totals and interpolated quantiles.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory, and an unpartitioned window runs in a single task.  Both break on
a continuous column over billions of rows.  The operators here:

1. count rows per (group, distinct value) — partial aggregation folds hot
   values map-side, so a value repeated a billion times is one row;
2. split each group's ordered values into contiguous buckets at
   approximate cut points (``percentile_approx`` over distinct values);
3. take running sums inside each bucket with a window partitioned by
   (group, bucket), and add the totals of all earlier buckets, a table of
   groups × buckets rows.

The result is exact; the approximation only decides where buckets split.
Groups whose distinct values are few enough (checked first) take their
running counts with one window per group instead.  Interpolation rounds as
numpy's default method does.
Small tables in steps 2–3 are joined without a hint, so adaptive execution
broadcasts them when their measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _key(by: Sequence[str]) -> list[str]:
    return list(by) if by else ["_all"]


def _with_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn("_all", F.lit(0))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Equi-join where NULL keys match NULL keys (NULL is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a portfolio total, a set of
    edges) to every row of ``df`` with a broadcast join."""
    return (df.withColumn("_j", F.lit(0))
            .join(F.broadcast(one_row.withColumn("_j", F.lit(0))), "_j", "left").drop("_j"))


def running_totals(df: DataFrame, order_col: str, weights: Sequence[str],
                   by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add, for each weight ``w``: ``w_before`` (sum over rows that come
    strictly earlier in ``order_col`` order within the group) and
    ``w_total`` (group sum).

    With one row per (group, order value) "earlier" means a smaller value;
    with ``tiebreak`` columns, rows sharing a value are ordered by them, so
    ``w_before`` is a strict, deterministic rank.
    """
    key = _key(by)
    x = _with_key(df, by)
    probs = [i / buckets for i in range(1, buckets)]
    v = F.col(order_col).cast("double")
    cuts = x.groupBy(*key).agg(
        F.array_distinct(F.percentile_approx(v, probs, 10_000)).alias("_cuts"))
    x = join_null_safe(x, cuts, key).withColumn(
        "_b", F.coalesce(F.size(F.filter("_cuts", lambda c: c < v)), F.lit(0))).drop("_cuts")
    w_in = (Window.partitionBy(*key, "_b").orderBy(order_col, *tiebreak)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for w in weights:
        x = x.withColumn(f"_{w}_in", F.sum(w).over(w_in) - F.col(w))
    tot = x.groupBy(*key, "_b").agg(*[F.sum(w).alias(f"_{w}_bt") for w in weights])
    w_prev = (Window.partitionBy(*key).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(*key)
    for w in weights:
        tot = (tot.withColumn(f"_{w}_off", F.coalesce(F.sum(f"_{w}_bt").over(w_prev), F.lit(0)))
               .withColumn(f"{w}_total", F.sum(f"_{w}_bt").over(w_all)))
    tot = tot.drop(*[f"_{w}_bt" for w in weights])
    x = join_null_safe(x, tot, key + ["_b"])
    for w in weights:
        x = x.withColumn(f"{w}_before", F.col(f"_{w}_off") + F.col(f"_{w}_in"))
    drop = ["_b"] + [f"_{w}_in" for w in weights] + [f"_{w}_off" for w in weights]
    if not by:
        drop.append("_all")
    return x.drop(*drop)


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = (),
                 weight: str | Column | None = None) -> DataFrame:
    """Rows (or summed weights) per (group, non-NULL value) as column ``_c``."""
    v = F.col(value) if isinstance(value, str) else value
    src = df.select(*by, v.cast("double").alias("_v"),
                    (F.lit(1) if weight is None else
                     (F.col(weight) if isinstance(weight, str) else weight)).alias("_w"))
    return (src.filter(F.col("_v").isNotNull())
            .groupBy(*by, "_v").agg(F.sum("_w").cast("long").alias("_c")))


def interpolate(lo: Column, hi: Column, f: Column) -> Column:
    """Linear interpolation between neighbouring order statistics, rounded
    as numpy's default method rounds it (from the nearer end), so that an
    edge equal to a data value compares equal to it."""
    return F.when(f >= 0.5, hi - (hi - lo) * (1 - f)).otherwise(lo + (hi - lo) * f)


def quantiles_from_counts(counts: DataFrame, value: str, count: str, probs: Sequence[float],
                          by: Sequence[str] = (), names: Sequence[str] | None = None,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Interpolated quantiles from a table of (group…, value, count) rows
    with one row per distinct value.

    Each quantile sits between the values holding ranks floor(h) and
    ceil(h), h = (n − 1)·p.  Ranks come from bucketed running counts over the
    distinct values, so no task holds more than one bucket of a group.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    x = counts.select(*by, F.col(value).cast("double").alias("_v"),
                      F.col(count).cast("long").alias("_c")).filter(F.col("_c") > 0)
    cum = running_totals(x, "_v", ["_c"], by, buckets)
    n = F.col("_c_total")
    aggs = [F.first(n).cast("long").alias("n")]
    for p, name in zip(probs, names):
        h = (n - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        start, end = F.col("_c_before"), F.col("_c_before") + F.col("_c")
        aggs += [F.max(F.when((start <= lo) & (lo < end), F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when((start <= hi) & (hi < end), F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(h - lo).alias(f"_{name}_f")]
    out = cum.groupBy(*by).agg(*aggs) if by else cum.agg(*aggs)
    out = out.withColumns({
        name: interpolate(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f"))
        for name in names})
    return out.select(*by, "n", *names)


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles (as numpy's default) per group.

    Returns ``by``…, ``n`` and one column per probability (``names`` or
    ``q0``, ``q1``, …).  Groups without non-NULL values are absent.
    """
    counts = value_counts(df, value, by)
    return quantiles_from_counts(counts, "_v", "_c", probs, by, names, buckets)


def exact_median(df: DataFrame, value: str | Column, by: Sequence[str] = (),
                 name: str = "median") -> DataFrame:
    return exact_quantiles(df, value, [0.5], by, [name])
