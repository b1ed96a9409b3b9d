"""Mines hard negatives for contrastive training: rows of another label that score almost
as high against an anchor as its best rows of the same label.

Scores are exact inner products of vectors rounded to whole numbers.  Rows and anchors are
packed into tiles, and each pair of tiles is one matrix product and a selection, so no task
holds more than two tiles and one block of scores, whatever a label's share of the rows.
A first pass finds each anchor's positives, a second one the negatives within their range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.residue import ResidueMatrix, inner_products
from loanrisk.session import materialize, ship_package

#: Components in a tile, on average, and scores in a block.
TILE_VALUES = 1 << 20
BLOCK_SCORES = 1 << 22

_TILE = "size int, tile int, id array<long>, label array<long>, vector array<double>, positives array<array<long>>"


def _pack(group: pa.Table) -> pa.Table:
    """One tile: its rows by id; of rows with the same id, one counts."""
    order = group.sort_by([("id", "ascending"), ("label", "ascending")])
    ids = order["id"].to_numpy()
    order = order.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))
    whole = lambda name, kind: pa.array([order[name].combine_chunks()], pa.list_(kind))
    vector = order["vector"].combine_chunks().flatten()
    return pa.table({"size": order["size"][:1], "tile": order["tile"][:1], "id": whole("id", pa.int64()),
                     "label": whole("label", pa.int64()), "vector": pa.array([vector], pa.list_(pa.float64())),
                     "positives": whole("positives", pa.list_(pa.int64()))})


class Tile:
    """Rows of one tile, in the order of their ids."""

    def __init__(self, batch: pa.RecordBatch, row: int, prefix: str):
        column = lambda name: batch[prefix + name][row]
        self.id = column("id").values.to_numpy()
        self.label = column("label").values.to_numpy()
        self.vector = column("vector").values.to_numpy().reshape(len(self.id), -1)
        self.positives = column("positives").as_py()

    def blocks(self, rows: int) -> Iterator[slice]:
        """Slices of this tile, each with at most ``BLOCK_SCORES`` scores against ``rows`` others."""
        step = max(1, BLOCK_SCORES // max(rows, 1))
        return (slice(at, at + step) for at in range(0, len(self.id), step))


def _best_of_label(rows: Tile, anchors: Tile, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, row, score) of each anchor's k best other rows of its own label."""
    lowest = np.iinfo(np.int64).min
    for label in np.intersect1d(rows.label, anchors.label):
        mine, asked = np.flatnonzero(rows.label == label), np.flatnonzero(anchors.label == label)
        matrix = ResidueMatrix(rows.vector[mine])
        step = max(1, BLOCK_SCORES // len(mine))
        for at in range(0, len(asked), step):
            part = asked[at:at + step]
            score = inner_products(ResidueMatrix(anchors.vector[part]), matrix)
            own = np.searchsorted(rows.id[mine], anchors.id[part])
            own_row = np.flatnonzero(rows.id[mine][np.minimum(own, len(mine) - 1)] == anchors.id[part])
            score[own_row, own[own_row]] = lowest
            every = np.arange(len(part))
            for _ in range(min(k, len(mine))):
                best = score.argmax(axis=1)  # the first of equal scores has the smallest id
                value = score[every, best]
                found = value > lowest
                yield anchors.id[part][found], rows.id[mine][best[found]], value[found]
                score[every, best] = lowest


def _best_in_range(rows: Tile, anchors: Tile, k: int, share: tuple[int, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, positive's score, row, score) of the k best rows of other labels that score
    at most as high as the positive and at least its share."""
    over, under = share
    matrix = ResidueMatrix(rows.vector)
    for block in anchors.blocks(len(rows.id)):
        # the least whole score that keeps the share, in whole numbers of any size
        wanted = [[(high, -(-over * high // under)) for high in p if high >= 0] for p in anchors.positives[block]]
        asked = np.array([i for i, w in enumerate(wanted) if w], np.int64)
        if not len(asked):
            continue
        high = np.array([max(h for h, _ in wanted[i]) for i in asked])
        low = np.array([min(l for _, l in wanted[i]) for i in asked])
        score = inner_products(ResidueMatrix(anchors.vector[block][asked]), matrix)
        near = (score <= high[:, None]) & (score >= low[:, None]) & (rows.label != anchors.label[block][asked][:, None])
        anchor, row = np.nonzero(near)
        value = score[anchor, row]
        order = np.lexsort((-value, anchor))  # stable: equal scores stay in the order of their ids
        anchor, row, value = anchor[order], row[order], value[order]
        first = np.searchsorted(anchor, np.arange(len(asked) + 1))
        for i, at in enumerate(asked):
            mine = slice(first[i], first[i + 1])
            for top, least in wanted[at]:
                start = np.searchsorted(-value[mine], -top)
                chosen = slice(mine.start + start, min(mine.start + start + k, mine.stop))
                keep = value[chosen] >= least
                n = int(keep.sum())
                yield (np.full(n, anchors.id[block][at]), np.full(n, top), rows.id[row[chosen][keep]], value[chosen][keep])


def _select(choose, names: list[str]):
    """Runs one selection over pairs of tiles."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(choose(Tile(batch, row, ""), Tile(batch, row, "asked_")))
                columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)
    return run


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: float = 256.0, positives: int = 5, negatives: int = 5,
                        share: tuple[int, int] = (80, 100)) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Each component becomes ``floor(scale * x)``; a score is the exact inner product of two
    such vectors.  An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, returned are the ``negatives`` best rows of other labels that score no
    higher than the positive and at least ``share`` (a fraction) of it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Higher scores come first, then smaller ids; all, if fewer.

    ``anchors`` are rows of the same form, usually a part of ``rows``.  Rows with a null id,
    label or vector, or a null or non-finite component, take no part; vectors of different
    lengths are not compared.  Ids and labels are whole numbers; of rows with the same id,
    one counts.  Other columns are ignored, whatever their names.  Raises OverflowError if
    a score could pass 2^62.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector")).dropna()
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return table.where(~bad).withColumn("size", F.size("vector")).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    def tiles(table: DataFrame) -> tuple[DataFrame, dict[int, int]]:
        """The table in tiles, and the number of tiles for each length of vectors."""
        count = {r["size"]: -(-r["n"] * max(r["size"], 1) // TILE_VALUES) for r in table.groupBy("size").agg(F.count("*").alias("n")).collect()}
        sizes = spark.createDataFrame(list(count.items()), "size int, tiles int")
        placed = table.join(F.broadcast(sizes), "size").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
        if "positives" not in table.columns:
            placed = placed.withColumn("positives", F.array().cast("array<long>"))
        return materialize(placed.drop("tiles").groupBy("size", "tile").applyInArrow(_pack, _TILE), "tiles"), count

    def select(asked: DataFrame, choose, names: list[str]) -> DataFrame:
        """One selection over every pair of a tile of rows and one of anchors."""
        asked, blocks = tiles(asked)
        sizes = spark.createDataFrame(list(count.items()), "size int, tiles int")
        asked = asked.select("size", *(F.col(c).alias(f"asked_{c}") for c in asked.columns if c != "size"))
        asked = asked.join(F.broadcast(sizes), "size").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        pairs = sum(n * blocks.get(size, 0) for size, n in count.items())
        return (stored.join(asked, ["size", "tile"]).repartition(min(max(pairs, 1), 10_000), "tile", "asked_tile")
                .mapInArrow(_select(choose, names), ", ".join(f"{n} long" for n in names)))

    stored, count = tiles(usable(rows))
    asked = usable(anchors)
    found = select(asked, lambda r, a: _best_of_label(r, a, positives), ["anchor_id", "positive_id", "positive_score"])
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = materialize(found.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives"))
    found = select(asked.join(scores, "id"), lambda r, a: _best_in_range(r, a, negatives, share),
                   ["anchor_id", "positive_score", "negative_id", "negative_score"])
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return best.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
