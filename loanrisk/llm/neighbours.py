"""Approximate nearest neighbours: a small-world graph per shard of vectors.

Every row is indexed.  Equal vectors are one node that carries its smallest ids, so
any number of copies costs nothing and ties are exact.  A shard's graph is one row of
flat arrays in a table, built once; blocks of queries then visit every shard, and
the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.small_world import SmallWorld
from loanrisk.session import materialize, ship_package

#: Distinct vectors in a shard, and queries in a block, on average.
SHARD_ROWS = 8192
#: Near nodes kept in each shard while searching: more finds more, and takes longer.
SEARCH_WIDTH = 100

_GRAPH = ("size int, shard int, ids array<array<long>>, vectors array<double>, "
          "layers array<array<int>>, top int")


def _build(group: pa.Table) -> pa.Table:
    size = group["size"][0].as_py()
    vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    graph = SmallWorld(vectors)
    return pa.table({"size": group["size"][:1], "shard": group["shard"][:1],
                     "ids": pa.array([group["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                     "vectors": pa.array([vectors.ravel()], pa.list_(pa.float64())),
                     "layers": pa.array([[x.ravel() for x in graph.layers]], pa.list_(pa.list_(pa.int32()))),
                     "top": pa.array([graph.top], pa.int32())})


def _search(k: int, width: int):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch["size"][row].as_py()
                vectors = batch["vectors"][row].values.to_numpy().reshape(-1, size)
                layers = [x.values.to_numpy().reshape(len(vectors), -1) for x in batch["layers"][row]]
                asked = batch["asked"][row].values
                query = asked.field("vector").flatten().to_numpy().reshape(-1, size)
                ids = batch["ids"][row].as_py()
                out = []
                found = SmallWorld(vectors, layers, batch["top"][row].as_py()).search(query, max(width, 2 * k))
                for own, vector, nodes in zip(asked.field("id").to_pylist(), query, found):
                    nodes = nodes[nodes >= 0]
                    score = np.sqrt(((vectors[nodes] - vector) ** 2).sum(axis=1))
                    near = [(s, i) for s, node in zip(score.tolist(), nodes.tolist()) for i in ids[node] if i != own]
                    out += [(own, i, s) for s, i in sorted(near)[:k]]
                query_id, vec_id, score = zip(*out) if out else ((), (), ())
                yield pa.record_batch([pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()),
                                       pa.array(score, pa.float64())], names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 10, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact distance
    in double precision; ties go to the smaller id, and a query never finds its
    own id.  Vectors that are null, empty or all zero, or hold a null or non-finite
    component, take no part; vectors of different lengths are not compared.  Rows
    with a null id are ignored, as are other columns, whatever their names.
    """
    ship_package(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)).withColumn(
            "size", F.size("vector"))

    rows = usable(vectors)
    # the k + 1 smallest ids of equal vectors suffice: one may be the query's own
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = materialize(rows.withColumn("place", place).where(F.col("place") <= k + 1)
                        .groupBy("size", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = nodes.groupBy("size").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    graphs = materialize(
        nodes.join(F.broadcast(shards), "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))
        .groupBy("size", "shard").applyInArrow(_build, _GRAPH), "graphs")

    asked = usable(queries)
    blocks = asked.groupBy("size").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("blocks"))
    asked = (asked.join(F.broadcast(blocks), "size").groupBy("size", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
             .agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
             .join(F.broadcast(shards), "size")
             .select("size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "asked"))
    found = graphs.join(asked, ["size", "shard"]).repartition("shard").mapInArrow(
        _search(k, width), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
