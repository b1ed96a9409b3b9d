"""Bit maps of fixed size that tell which codes may be in a large set.

Every task can hold one, however large the set: a code that is in the set is always found,
some others are found by chance, so a map saves work and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in a map, and the blocks that it is put together from.
MAP_BITS = 1 << 27
BLOCKS = 64
#: Words of 64 bits in a map of ids, at most.
ID_WORDS = 1 << 20
#: Bits for each id that a smaller map keeps, at least.
BITS_AN_ID = 32
#: Counts by bit, in one row for each block.
BY_BLOCK = "block int, bit array<int>, n array<int>"


def by_block(code: np.ndarray, n: np.ndarray, bits: int) -> pa.RecordBatch:
    """Counts by bit of the map, split into its blocks."""
    bit, place = np.unique(code % np.uint64(bits), return_inverse=True)
    n = np.bincount(place, n, len(bit)).astype(np.int64)
    bit = bit.astype(np.int64)
    block, first = np.unique(bit // (bits // BLOCKS), return_index=True)
    at = pa.array(np.append(first, len(bit)), pa.int32())
    return pa.record_batch([pa.array(block, pa.int32()), pa.ListArray.from_arrays(at, pa.array((bit % (bits // BLOCKS)).astype(np.int32))),
                            pa.ListArray.from_arrays(at, pa.array(np.minimum(n, 2**31 - 1).astype(np.int32)))], names=["block", "bit", "n"])


def _frequent_bits(least: int, bits: int):
    """Maps of the bits that counts of ``least`` fall on; rows come sorted by block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(bits // BLOCKS, np.int64)
        row = lambda: pa.record_batch({"block": pa.array([last], pa.int32()), "map": pa.array([np.packbits(total >= least).tobytes()])})
        for batch in batches:
            for block, bit, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if last not in (None, block):
                    yield row()
                    total[:] = 0
                last = block
                total[bit.values.to_numpy()] += n.values.to_numpy()
        if last is not None:
            yield row()
    return run


def frequent_map(parts: DataFrame, least: int, bits: int) -> np.ndarray:
    """The map of all codes whose counts, given as ``BY_BLOCK`` rows, sum to ``least``."""
    found = np.zeros((BLOCKS, bits // BLOCKS // 8), np.uint8)
    blocks = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_frequent_bits(least, bits), "block int, map binary")
    for r in blocks.toLocalIterator():
        found[r.block] = np.frombuffer(r.map, np.uint8)
    return found.ravel()


def is_in(found: np.ndarray, code: np.ndarray) -> np.ndarray:
    bit = (code % np.uint64(8 * len(found))).astype(np.int64)
    return found[bit >> 3] << (bit & 7) & 0x80 != 0


def fold_words(words: np.ndarray) -> np.ndarray:
    """The map of few ids in as few words as they need: word i then stands for all words whose
    number has the remainder i.  Spark's driver holds several copies of a map."""
    n = int(np.bitwise_count(words.view(np.uint64)).sum())
    while len(words) > 1 and 64 * (len(words) // 2) >= BITS_AN_ID * n:
        words = words[:len(words) // 2] | words[len(words) // 2:]
    return words


def split_by_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose id may be in the only column of ``ids``, and rows whose id is not.

    It spares a join of long rows with few others the shuffle of all that would drop out.
    Every task gets the map as one row and looks up its bits with built-in functions.  Rows
    with a null id are not found.
    """
    spark = rows.sparkSession
    word, bit = (f"CAST(pmod(xxhash64({{0}}), {ID_WORDS}) AS INT)", "CAST(pmod(shiftrightunsigned(xxhash64({0}), 40), 64) AS INT)")
    known = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).where("id IS NOT NULL")
    known = known.groupBy(F.expr(word.format("id")).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit.format('id')}))").alias("bits")).toArrow()
    words = np.zeros(ID_WORDS, np.int64)
    words[known["word"].to_numpy()] = known["bits"].to_numpy()
    words = fold_words(words)
    shared = F.broadcast(spark.createDataFrame(pa.table({"words": pa.array([words])})))
    place = f"CAST({id_col} AS BIGINT)"
    found = F.expr(f"{id_col} IS NOT NULL AND getbit(words[{word.format(place)} % {len(words)}], {bit.format(place)}) = 1")
    return rows.join(shared, found, "left_semi"), rows.join(shared, found, "left_anti")
