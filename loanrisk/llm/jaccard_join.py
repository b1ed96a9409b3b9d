"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; the result names each document's group of transitively linked
documents.  Three steps keep the join exact without comparing all pairs:

1. *Families.*  A set is cut into parts by hash range.  Linked sets differ in at
   most K elements, so of any K + 1 non-empty parts of one, the other has one
   unchanged.  Each set keeps its K + 1 rarest parts, so that common passages do
   not count.  Documents that share a kept part form a family; only members of one
   family can link.
2. *Hub.*  Each distinct set of a family is compared with one member, its hub.
   Members linked to the hub are connected already and need no further pairs.
3. *T-occurrence search.*  Each member that the hub does not reach searches the
   inverted lists of its family with DivideSkip: a heap merges the short lists,
   the long ones are probed by binary search, and documents that reach the
   required overlap are kept.  Large families are searched block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.bitmap import split_by_ids
from loanrisk.llm.graph import components
from loanrisk.llm.text import mix, pieces, shingle_sets, words
from loanrisk.session import materialize, ship_package

#: Shingles that one search block holds at most, give or take one document.
BLOCK_SHINGLES = 1_000_000


def _part_count(size: int, num: int, den: int) -> int:
    """Parts for sets of up to ``size`` elements: a power of two above the
    number of elements in which linked sets can differ."""
    need = 5 * ((den - num) * size // num) // 4 + 1
    return 1 << (need - 1).bit_length()


def part_keys(items: np.ndarray, num: int, den: int) -> list[tuple[int, np.ndarray]]:
    """Keys of the parts of a sorted set of hashes, and how many of them it can spare.

    If sets with Jaccard >= num/den both leave out as many keys as they can spare, the
    last ones in an order that is the same for all sets, they still share a key.  There is
    one entry per number of parts, since linked sets can differ in size.  A set with
    too few non-empty parts spares none and adds its K + 1 smallest elements as keys, which
    linked sets share as well.
    """
    size = len(items)
    if not size:
        return []
    differ = (den - num) * size // num
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(items + np.uint64(1)), out=sums[1:])
    keys = []
    for parts in sorted({_part_count(size, num, den), _part_count(size * den // num, num, den)}):
        width = 64 - (parts.bit_length() - 1)
        cuts = (np.arange(1, parts, dtype=np.uint64) << np.uint64(width)) if parts > 1 else items[:0]
        at = np.concatenate(([0], np.searchsorted(items, cuts), [size]))
        full = np.flatnonzero(np.diff(at))
        key = mix(sums[at[full + 1]] - sums[at[full]] + mix(full.astype(np.uint64) + np.uint64(parts << 32)))
        if len(full) <= differ:
            key = np.concatenate([key, mix(items[:differ + 1] ^ np.uint64(parts))])
        keys.append((max(0, len(full) - differ - 1), np.unique(key)))
    return keys


def _scan(n_words: int, num: int, den: int):
    """Per document: set size, hash of the set, and its part keys.

    Of the documents of a batch with equal sets only the first has keys; the others
    point to it, so copies leave a batch once.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            size, whole, near, spare, keys, at = [], [], [], [], [], [0]
            first: dict[tuple[int, int], int] = {}
            for _, data, offsets in pieces(batch.column(1)):
                for items in shingle_sets(words(data, offsets), n_words):
                    doc = ids[len(size)]
                    size.append(len(items))
                    whole.append(int(mix(items + np.uint64(3)).sum(dtype=np.uint64).view(np.int64)))
                    same = first.setdefault((size[-1], whole[-1]), doc) if len(items) else doc
                    near.append(None if same == doc else same)
                    for left_out, key in part_keys(items, num, den) if same == doc else ():
                        spare.append(left_out)
                        keys.append(key.view(np.int64))
                    at.append(len(keys))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            parts = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*keys, np.empty(0, np.int64)])))
            levels = pa.StructArray.from_arrays([pa.array(spare, pa.int32()), parts], ["spare", "keys"])
            yield pa.record_batch([
                batch.column(0), pa.array(size, pa.int64()), pa.array(whole, pa.int64()), pa.array(near, pa.int64()),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), levels)],
                names=["doc", "n_shingles", "whole", "near", "levels"])
    return run


def _family_edges(scan: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the documents which share a part after each has left
    out the most frequent parts it can spare."""
    parts = (scan.select("doc", F.posexplode("levels").alias("level", "l"))
             .select("doc", "level", "l.spare", F.explode("l.keys").alias("part")))
    shared = parts.withColumn("docs", F.count("*").over(Window.partitionBy("part"))).where("docs > 1")
    place = F.row_number().over(Window.partitionBy("doc", "level").orderBy(F.desc("docs"), "part"))
    kept = shared.withColumn("place", place).where("place > spare")
    first = F.min("doc").over(Window.partitionBy("part"))
    return (kept.select(F.col("doc").alias("a"), first.alias("b")).where("a != b")
            .union(scan.where("near is not null").select("doc", "near")).distinct())


def _sets(n_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(2)):
                sets = [s.view(np.int64) for s in shingle_sets(words(data, offsets), n_words)]
                at = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).slice(first, len(sets)), batch.column(1).slice(first, len(sets)),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(sets)))],
                    names=["doc", "family", "items"])
    return run


class InvertedIndex:
    """Shingle -> sorted list of documents, searched by required overlap."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        item = np.concatenate(sets)
        doc = np.repeat(np.arange(len(sets)), self.size)
        order = np.argsort(item, kind="stable")
        self.doc, item = doc[order], item[order]
        self.item, first = np.unique(item, return_index=True)
        self.at = np.append(first, len(item))

    def search(self, query: np.ndarray, num: int, den: int) -> np.ndarray:
        """Documents whose Jaccard similarity with ``query`` is >= num/den."""
        required = -(-num * len(query) // den)  # the overlap with any linked set
        place = np.searchsorted(self.item, query)
        inside = place < len(self.item)
        place = place[inside][self.item[place[inside]] == query[inside]]  # others are in no indexed set
        if len(place) < required:
            return place[:0]
        lists = sorted((self.doc[self.at[p]:self.at[p + 1]] for p in place), key=len)
        # DivideSkip: the longest lists are left out of the merge and only probed
        n_long = min(required - 1, int(required / (0.01 * np.log(len(lists[-1]) + 1) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        merged = heapq.merge(*(s.tolist() for s in short))
        found = [(doc, n) for doc, same in groupby(merged) if (n := sum(1 for _ in same)) >= required - n_long]
        if not found:
            return place[:0]
        doc, overlap = np.array(found).T
        for docs in long:
            at = np.minimum(np.searchsorted(docs, doc), len(docs) - 1)
            overlap = overlap + (docs[at] == doc)
        return doc[den * overlap >= num * (len(query) + self.size[doc] - overlap)]


def _search_block(num: int, den: int):
    """Links of one block that connect documents not connected before."""
    def run(block: pa.Table) -> pa.Table:
        doc, role = block["doc"].to_numpy(), block["role"].to_numpy()
        at = np.cumsum([0, *block["n"].to_pylist()])
        item = block["items"].combine_chunks().flatten().to_numpy()
        sets = [item[a:b] for a, b in zip(at[:-1], at[1:])]
        indexed = np.flatnonzero(role != 1)
        root = {int(d): int(d) for d in doc}
        reached = doc[role == 2]  # linked to the hub, so connected already
        root |= dict.fromkeys(reached.tolist(), int(reached[0])) if len(reached) else {}

        def find(d: int) -> int:
            while root[d] != d:
                root[d] = d = root[root[d]]
            return d

        links = []
        if len(indexed):
            index = InvertedIndex([sets[i] for i in indexed])
            for q in np.flatnonzero(role == 1):
                for other in doc[indexed[index.search(sets[q], num, den)]].tolist():
                    a, b = find(int(doc[q])), find(other)
                    if a != b:
                        root[a] = b
                        links.append((int(doc[q]), other))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([y for _, y in links], pa.int64())})
    return run


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5,
                   similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their shingles.

    Words are lower-cased (A-Z) and split at white space; a text with fewer than
    ``n_words`` words is one shingle.  ``similarity`` is a fraction (at least
    1/2).  Returns one row per input row: ``id_col``, ``n_shingles`` (long) and
    ``component_id``, the smallest id that links reach.  A null or empty text
    has no shingles and is alone; equal texts are linked; rows with a null id
    keep a null component; an empty table gives an empty result.  Other columns
    of ``docs`` are ignored, whatever their names.
    """
    num, den = similarity
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    known = texts.where("doc is not null")
    scan = materialize(known.mapInArrow(
        _scan(n_words, num, den),
        "doc long, n_shingles long, whole long, near long, levels array<struct<spare: int, keys: array<long>>>"), "shingles")
    families = components(_family_edges(scan))

    member = scan.select("doc", "n_shingles", "whole").join(families.withColumnRenamed("node", "doc"), "doc")
    first = member.groupBy("whole", "n_shingles").agg(F.min("doc").alias("rep"), F.first("component").alias("family"))
    member = materialize(member.join(first, ["whole", "n_shingles"]).select("doc", "rep", "family"), "members")
    reps = member.where("doc = rep").select("doc", "family")
    several = reps.groupBy("family").agg(F.min("doc").alias("hub"), F.count("*").alias("reps")).where("reps > 1")
    wanted = materialize(reps.join(several.select("family"), "family"), "candidates")
    sets = materialize(split_by_ids(texts, "doc", wanted.select("doc"))[0].join(wanted, "doc")
                       .select("doc", "family", "text").dropDuplicates(["doc"])
                       .mapInArrow(_sets(n_words), "doc long, family long, items array<long>"), "sets")

    hubs = (several.join(sets.select(F.col("doc").alias("hub"), F.col("items").alias("hub_items")), "hub")
            .select("family", "hub", "hub_items"))
    both = F.size(F.array_intersect("items", "hub_items"))
    near_hub = materialize(
        sets.join(hubs, "family").withColumn("n", F.size("items"))
        .withColumn("linked", den * both >= num * (F.col("n") + F.size("hub_items") - both))
        .select("doc", "family", "hub", "n", "linked"), "hubs")

    # families of three and more in which the hub leaves a member out
    open_ = (near_hub.groupBy("family")
             .agg(F.sum("n").alias("total"), F.count("*").alias("reps"), F.sum((~F.col("linked")).cast("int")).alias("out"))
             .where("reps > 2 and out > 0")
             .select("family", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    rows = (sets.join(near_hub.select("doc", "n", "linked"), "doc").join(open_, "family")
            .withColumn("own", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
            .withColumn("all", F.sequence(F.lit(0), F.col("blocks") - 1)))
    index = rows.select("family", F.col("own").alias("block"), F.explode("all").alias("asking"),
                        F.when(F.col("linked"), 2).otherwise(0).alias("role"), "doc", "n", "items")
    asking = rows.where("not linked").select("family", F.explode("all").alias("block"), F.col("own").alias("asking"),
                                             F.lit(1).alias("role"), "doc", "n", "items")
    found = (index.union(asking).groupBy("family", "block", "asking")
             .applyInArrow(_search_block(num, den), "a long, b long"))

    links = (member.select(F.col("doc").alias("a"), F.col("rep").alias("b"))
             .union(near_hub.where("linked").select("doc", "hub")).union(found))
    groups = components(links).select(F.col("node").alias("doc"), "component")
    return (texts.select("doc").join(scan.select("doc", "n_shingles").distinct(), "doc", "left")
            .join(groups, "doc", "left")
            .select(F.col("doc").alias(id_col), F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to nine tenths."""
    return jaccard_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n_words=3, similarity=(9, 10))
