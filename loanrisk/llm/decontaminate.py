"""Finds benchmark questions and answers inside training texts.

Items and texts are normalised alike: ASCII letters in lower case, words
between ASCII bytes that are neither letters nor digits.  All windows of an
item's words go into one Aho-Corasick automaton, which reads each text once;
found words are mapped back to their place in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.text import LOWER, words
from loanrisk.session import ship_package

#: Item text that one automaton takes; a larger benchmark is read in several passes.
AUTOMATON_BYTES = 16 << 20

#: ASCII bytes other than letters and digits.
SYMBOLS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_NORMAL = np.where(SYMBOLS, 0x20, LOWER).astype(np.uint8).tobytes()


def normalise(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    # only spaces are left as ASCII white space; split() would also cut at none of the bytes above 0x7F
    return text.translate(_NORMAL).split()


def _line(found: list[bytes]) -> str:
    """Words between single spaces, one letter per byte."""
    return (b" " + b" ".join(found) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[int, bytes]], window: int) -> ahocorasick.Automaton:
    """Automaton of all windows; a match tells its word count and its items."""
    owners = defaultdict(set)
    for item, text in items:
        found = normalise(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            owners[size, _line(found[i:i + size])].add(item)
    automaton = ahocorasick.Automaton()
    for (size, line), who in owners.items():
        automaton.add_word(line, (size, tuple(who)))
    automaton.make_automaton()
    return automaton


_AUTOMATA: dict[str, ahocorasick.Automaton] = {}


def _automaton(key: str, benchmark, window: int) -> ahocorasick.Automaton:
    """The automaton of a shared list of items, built once in each Python worker."""
    if key not in _AUTOMATA:
        _AUTOMATA.clear()
        _AUTOMATA[key] = build_automaton(benchmark.value, window)
    return _AUTOMATA[key]


def _runs(hit: np.ndarray) -> list[list[int]]:
    edge = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return edge.reshape(-1, 2).tolist()


def _spans(text: bytes, runs: list[list[int]]) -> list[list[int]]:
    """Character offsets of runs of words in the original text."""
    data = np.frombuffer(text, np.uint8)
    place = words(data, np.array([0, len(data)]), SYMBOLS)
    char = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [[int(char[place.start[a]]), int(char[place.end[b - 1]])] for a, b in runs]


def _scan(benchmark, window: int):
    """Adds one automaton's hits to those that earlier passes found."""
    key = uuid4().hex  # one automaton for all tasks of a worker

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, benchmark, window)
        for batch in batches:
            counts, runs, spans, items = [], [], [], []
            for text, old_runs, old_items in zip(batch["text"].cast(pa.binary()), batch["runs"], batch["items"]):
                text = text.as_py() or b""
                found = normalise(text)
                line = _line(found)
                matches = list(automaton.iter(line)) if len(automaton) else []
                counts.append(len(found))
                old = old_runs.as_py()
                if not matches and not old:
                    runs.append([]), spans.append([]), items.append([])
                    continue
                hit = np.zeros(len(found) + 1, np.int64)
                for a, b in old:
                    hit[a] += 1
                    hit[b] -= 1
                if matches:
                    ends, told = zip(*matches)
                    last = np.searchsorted(np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32), ends)
                    np.add.at(hit, last, -1)
                    np.add.at(hit, last - [size for size, _ in told], 1)
                    who = {i for _, some in told for i in some}
                else:
                    who = set()
                runs.append(_runs(np.cumsum(hit)[:-1] > 0))
                spans.append(_spans(text, runs[-1]))
                items.append(sorted(who.union(old_items.as_py())))
            pairs = pa.list_(pa.list_(pa.int64()))
            yield pa.record_batch(
                [batch["id"], batch["text"], pa.array(counts, pa.int64()), pa.array(runs, pairs),
                 pa.array(spans, pairs), pa.array(items, pa.list_(pa.int64()))],
                names=["id", "text", "n_words", "runs", "spans", "items"])
    return run


def _repeats_item(text: bytes, automaton: ahocorasick.Automaton, window: int, short_share: float) -> bool:
    """Whether a text holds a full window, or a shorter item as more than a share of its words."""
    found = normalise(text)
    line, short = _line(found), defaultdict(list)
    for end, (size, who) in automaton.iter(line):
        if size == window:
            return True
        short[size, who].append(end)
    if short:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        for (size, _), ends in short.items():
            if size + np.minimum(np.diff(np.searchsorted(spaces, ends)), size).sum() > short_share * len(found):
                return True
    return False


def _drop(benchmark, window: int, text_at: int, short_share: float):
    """Rows whose text repeats no item of one automaton."""
    key = uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(key, benchmark, window)
        for batch in batches:
            clean = [not len(automaton) or not _repeats_item(text.as_py() or b"", automaton, window, short_share)
                     for text in batch.column(text_at).cast(pa.binary())]
            yield batch.filter(pa.array(clean, pa.bool_()))
    return run


def _shards(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator:
    """The benchmark's items in shared lists, each for one automaton."""
    known = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("binary").alias("text"))
    known = known.where("item is not null and text is not null")
    shards = (known.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_BYTES + 1
    for shard in range(shards):
        part = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard)
        yield benchmark.sparkSession.sparkContext.broadcast([(r.item, bytes(r.text)) for r in part.toLocalIterator()])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 10, short_share: float = 0.0) -> DataFrame:
    """Rows of ``docs``, with all their columns, that repeat no window of a benchmark item.

    An item of fewer words than a window counts only where it makes up more than
    ``short_share`` of a text's words.
    """
    ship_package(docs.sparkSession)
    for items in _shards(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(_drop(items, window, docs.columns.index(text_col), short_share), docs.schema)
    return docs


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Occurrences of benchmark items in whole texts, one row per input row.

    ``n_words``; ``n_hit``, words inside any occurrence of a window of
    ``window`` consecutive item words (an item with fewer words is one window);
    ``spans``, the character offsets [start, end) of the runs of such words in
    the original text; ``items``, the sorted ids (long) of the items found.  Null or
    empty texts have no words; items without words or with a null id are never
    found; other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<array<long>>)").alias("runs"),
                        F.expr("cast(array() as array<array<long>>)").alias("spans"),
                        F.expr("cast(array() as array<long>)").alias("items"))
    kind = docs.schema[id_col].dataType.simpleString()
    for items in _shards(benchmark, item_col, item_text_col):
        found = found.mapInArrow(
            _scan(items, window), f"id {kind}, text string, n_words long, runs array<array<long>>, "
                                  "spans array<array<long>>, items array<long>")
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return found.select(F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), "spans", "items")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
