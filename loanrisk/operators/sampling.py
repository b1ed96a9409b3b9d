"""Exact-size stratified sampling.

Each stratum keeps exactly floor(n × its share) rows (all of them if it has
fewer): the rows with the smallest seeded hash of the key.  The hash makes
the choice the same for the same seed and input whatever the partitioning;
the k smallest are found with bucketed running counts, so a stratum
holding most rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import join_null_safe, running_totals


def stratified_sample(df: DataFrame, n: int, by: Sequence[str] = (), key: str = "loan_id",
                      seed: int = 42) -> DataFrame:
    """Rows of ``df`` sampled to floor(n × count(s) / count(all)) per stratum
    ``s`` of ``by`` (NULL is a stratum); a plain sample of n when ``by`` is
    empty."""
    by = list(by)
    x = df.withColumns({"_h": F.xxhash64(F.lit(seed), F.col(key)), "_one": F.lit(1)})
    gkey = by or ["_all"]
    if not by:
        x = x.withColumn("_all", F.lit(0))
    sizes = x.groupBy(*gkey).agg(F.count(F.lit(1)).alias("_size"))
    # One row per stratum: a window over the whole (small) strata table.
    sizes = sizes.withColumn("_n_all", F.sum("_size").over(Window.partitionBy()))
    sizes = sizes.withColumn(
        "_take", F.floor(F.lit(float(n)) * F.col("_size") / F.col("_n_all")))
    ranked = running_totals(x, "_h", ["_one"], gkey, tiebreak=[key])
    picked = join_null_safe(ranked, sizes.select(*gkey, "_take"), gkey, "inner")
    out = picked.filter(F.col("_one_before") < F.col("_take"))
    return out.drop("_h", "_one", "_one_before", "_one_total", "_take",
                    *(["_all"] if not by else []))
