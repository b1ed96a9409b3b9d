"""Removes long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is judged by where else it starts.  Sorting all
suffixes of a corpus is not needed for that:

1. *Anchors.*  Each window of ``length`` bytes picks the place inside it whose
   ``GRAM`` bytes hash lowest, so equal windows pick the same place.  Consecutive
   windows mostly share their anchor; an anchor and the text under its windows
   are one row.
2. *Equal surroundings.*  Anchors with equal text under all their windows repeat
   as a whole; anchors whose gram occurs once do not repeat at all.  Both are
   settled by counting hashes.
3. *Suffix sort.*  The rest is shared in part.  Texts around equal grams meet in
   one partition, are aligned at the gram and sorted by induction from right to
   left in external memory (``suffix_sort``); a common prefix of ``length`` bytes
   with a neighbour marks a repeated window.

Passages can also be judged by their words: each word then stands as ``CODE``
bytes of its hash, and the same steps run over those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.llm.bitmap import split_by_ids
from loanrisk.llm.suffix_sort import Columns, repeated_starts
from loanrisk.llm.text import mix, pieces, words
from loanrisk.session import materialize, ship_package

#: Bytes hashed to choose the anchor of a window, a third of the window at most.
GRAM = 128

#: Bytes that stand for a word where repeats are judged by words.
CODE = 8

_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def _least_in_window(key: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive keys."""
    padded = np.full(-(-len(key) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(key)] = key
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(key) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of all windows of some rows: row, first byte of the first window
    (from the row's start), bytes before the gram, bytes under the windows, and
    hashes of the gram and of all bytes under the windows."""
    gram = min(GRAM, max(1, length // 3))
    n = len(data)
    if np.diff(offsets).max(initial=0) < length:
        none = np.empty(0, np.int64)
        return dict(row=none, start=none, before=none, size=none, gram=none, around=none)
    power, inverse = _powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(7)) * power[:n], out=sums[1:])
    hashes = mix((sums[gram:] - sums[:-gram]) * inverse[:n - gram + 1])
    place = np.uint64(0xFFFFFFFF)
    chosen = _least_in_window((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & place
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
    start = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[rows + 1])
    chosen = chosen[start].astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(start) != 1)
    at = np.flatnonzero(new)
    first, last = start[at], start[np.append(at[1:], len(start)) - 1]
    anchor, size = chosen[at], last - first + length
    around = (sums[first + size] - sums[first]) * inverse[first]
    around = mix(around ^ mix(((anchor - first) << 32 | size).astype(np.uint64)))
    row = rows[first]
    return dict(row=row, start=first - offsets[row], before=anchor - first, size=size,
                gram=hashes[anchor].view(np.int64), around=around.view(np.int64))


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some rows as ``CODE`` bytes each, and the rows' offsets in them."""
    found = words(data, offsets)
    return found.hash.view(np.uint8), found.first * CODE


def _scan(length: int, by_words: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1)):
                if by_words:
                    data, offsets = _codes(data, offsets)
                found = anchors(data, offsets, length)
                ids = batch.column(0).take(pa.array(first + found.pop("row")))
                yield pa.record_batch([ids, *map(pa.array, found.values())], names=["doc", *found])
    return run


def _surroundings(by_words: bool):
    """Cuts the asked-for bytes out of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, asked in zip(batch["doc"], batch["text"].cast(pa.binary()), batch["asked"]):
                text, asked = text.as_buffer().to_pybytes(), asked.as_py()
                if by_words:
                    text = _codes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0].tobytes()
                yield pa.record_batch({
                    "doc": pa.array([doc.as_py()] * len(asked), pa.int64()),
                    "start": pa.array([a["start"] for a in asked], pa.int64()),
                    "before": pa.array([a["before"] for a in asked], pa.int64()),
                    "gram": pa.array([a["gram"] for a in asked], pa.int64()),
                    "text": pa.array([text[a["start"]:a["start"] + a["size"]] for a in asked], pa.binary())})
    return run


def _compare(length: int):
    """Repeated windows among the texts of one partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, docs, starts = Columns(), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            for first, data, offsets in pieces(batch["text"]):
                part = batch.slice(first, len(offsets) - 1)
                strings.add(data, offsets, part["before"].to_numpy())
                docs.append(part["doc"].to_numpy())
                starts.append(part["start"].to_numpy())
        doc, start = np.concatenate(docs), np.concatenate(starts)
        for who, a, b in repeated_starts(strings, length):
            yield pa.record_batch([pa.array(doc[who]), pa.array(start[who] + a), pa.array(start[who] + b + length)],
                                  names=["doc", "first", "last"])
    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   by_words: bool = False) -> DataFrame:
    """Byte spans [first, last) of strings of ``length`` bytes that also start
    elsewhere, in the same text or another.  Spans of one text can overlap.
    With ``by_words``, ``length`` and the spans count words, lower-cased (A-Z)
    and split at white space.

    Texts are UTF-8 bytes; null, empty and shorter texts have no spans.  Ids are
    whole numbers and name one row each.
    """
    ship_package(docs.sparkSession)
    length *= CODE if by_words else 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = materialize(texts.mapInArrow(
        _scan(length, by_words), "doc long, start long, before long, size long, gram long, around long"), "anchors")
    grams = (found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed"))
             .where("n > 1").select("gram", "mixed"))
    shared = materialize(found.join(grams, "gram"), "shared")
    # one row for each distinct text around a gram
    kinds = shared.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"), F.min(F.struct("doc", "start", "before", "size")).alias("one"))
    whole = (shared.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"])
             .select("doc", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("last")))
    asked = materialize(kinds.where("mixed").select("gram", "one.*").groupBy("doc")
                        .agg(F.collect_list(F.struct("start", "before", "size", "gram")).alias("asked")), "asked")
    partly = (split_by_ids(texts, "doc", asked.select("doc"))[0].join(asked, "doc")
              .mapInArrow(_surroundings(by_words), "doc long, start long, before long, gram long, text binary")
              .repartition("gram").mapInArrow(_compare(length), "doc long, first long, last long"))
    spans = whole.union(partly)
    if by_words:  # an end of a span can lie inside a word's code
        spans = spans.selectExpr("doc", f"(first + {CODE - 1}) div {CODE} as first", f"last div {CODE} as last")
    return spans


def _in_bytes(text: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """Spans of bytes and of words as sorted spans of bytes."""
    place = None
    out = []
    for s in spans:
        first, last = s["first"], s["last"]
        if s["by_words"]:
            place = place or words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            first, last = int(place.start[first]), int(place.end[last - 1])
        out.append((first, last))
    return sorted(out)


def _covered(spans: list[tuple[int, int]]) -> int:
    """Bytes under sorted spans."""
    at = n = 0
    for first, last in spans:
        n += max(last, at) - max(first, at)
        at = max(at, last)
    return n


def _cut(whole_characters: bool, cut_runs: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, size, runs, passages = [], [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
                text = (text.as_buffer() or pa.py_buffer(b"")).to_pybytes()
                spans = spans.as_py() or []
                of_words = _in_bytes(text, [s for s in spans if s["by_words"]])
                of_bytes = _in_bytes(text, [s for s in spans if not s["by_words"]])
                passages.append(_covered(of_words))
                at, parts, n = 0, [], 0
                for first, last in sorted(of_bytes + of_words) if cut_runs else of_bytes:
                    while whole_characters and first and text[first] & 0xC0 == 0x80:
                        first -= 1
                    while whole_characters and last < len(text) and text[last] & 0xC0 == 0x80:
                        last += 1
                    n += first > at or not n
                    parts.append(text[at:max(at, first)])
                    at = max(at, last)
                kept.append(b"".join([*parts, text[at:]]))
                size.append(len(text))
                runs.append(n)
            gone = np.array(size, np.int64) - [len(k) for k in kept] if kept else []
            yield pa.record_batch([batch["carried"], pa.array(size, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(runs, pa.int64()), pa.array(passages, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["carried", "n_bytes", "n_removed", "n_spans", "n_passages", "kept"])
    return run


def _without_repeats(docs: DataFrame, id_col: str, text_col: str, length: int, n_words: int | None, carry: tuple[str, ...],
                     whole_characters: bool, cut_runs: bool) -> DataFrame:
    """What is left of each text, with the row's columns in a struct, where no name can clash."""
    spans = repeated_spans(docs, id_col, text_col, length).withColumn("by_words", F.lit(False))
    if n_words:
        runs = repeated_spans(docs, id_col, text_col, n_words, by_words=True)
        spans = spans.union(runs.withColumn("by_words", F.lit(True)))
    spans = materialize(spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "by_words")).alias("spans")), "spans")
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("carried"), F.col(id_col).cast("long").alias("doc"),
                        F.col(text_col).alias("text"))
    counts = (T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans", "n_passages"))
    kind = T.StructType([texts.schema["carried"], *counts, T.StructField("kept", T.BinaryType())])
    # texts without spans need no shuffle
    touched, others = split_by_ids(texts, "doc", spans.select("doc"))
    rows = (touched.join(spans, "doc", "left").select("carried", "text", "spans")
            .union(others.select("carried", "text", F.lit(None).cast(spans.schema["spans"].dataType))))
    return rows.mapInArrow(_cut(whole_characters, cut_runs), kind)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   passage_words: int | None = None) -> DataFrame:
    """Texts without the bytes of any string of ``length`` bytes that occurs twice.

    Every occurrence is removed, judged on the input.  One row per input row: ``id_col``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``n_passages`` (bytes in runs of
    ``passage_words`` words that occur twice, which are only counted; 0 without that number) and
    ``kept``, the remaining bytes joined (binary).  A cut can fall inside a character.
    Null texts count as empty; other columns are ignored, whatever their names.
    """
    return _without_repeats(docs, id_col, text_col, length, passage_words, (id_col,), False, False).select(
        "carried.*", "n_bytes", "n_removed", "n_spans", "n_passages", "kept")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, n_words: int = 51) -> DataFrame:
    """``docs`` without the parts of texts that occur twice: strings of ``length`` bytes,
    widened to whole characters, and runs of ``n_words`` words.

    Every occurrence is cut, judged on the input.  All rows and columns stay, whatever
    their names; null texts become empty.
    """
    cut = _without_repeats(docs, id_col, text_col, length, n_words, tuple(c for c in docs.columns if c != text_col), True, True)
    return cut.select(*(F.col("kept").cast("string").alias(c) if c == text_col else F.col("carried")[c].alias(c) for c in docs.columns))


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated strings of 400 bytes, and how much of it
    lies in passages of over 50 words that occur twice."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), passage_words=51)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_passages")
