"""Identifies the languages of a text, which may mix several.

Each language has a distribution of short letter sequences, counted over all labelled
texts.  A text is taken as a mixture of these distributions: expectation-maximisation finds
the proportions under which its sequences are most likely, and a language joins the set only
if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.text import LOWER, mix, pieces
from loanrisk.llm.totals import add_counts
from loanrisk.session import ship_package

#: Bytes in a letter sequence.
GRAM = 4
#: Cells that hashed sequences are counted in: for one language, and for all at most,
#: so that the model's size is bounded whatever the corpus holds.
CELLS = 1 << 18
MODEL_CELLS = 1 << 24
#: Rounds of expectation-maximisation.
ROUNDS = 20
#: Natural-log likelihood that a further language must add, for each unit of the log of
#: the text's number of sequences.  Neighbouring sequences share bytes, so they count less
#: than independent evidence would.
PENALTY = float(GRAM)
#: What stands for a text without letters.
UNDETERMINED = "und"

#: Letters: a-z and all bytes of characters beyond ASCII. Everything else parts words.
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[0x80:] = True
_BLOCK = 1 << 12
#: Bytes of a text that are looked at in one go.
_STEP = 1 << 21


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, uses) of the distinct letter sequences of each row, sorted by row.

    A run of other characters counts as one space; sequences reach over it, so word
    beginnings and ends are evidence too.
    """
    low = LOWER[data]
    low[~_LETTER[low]] = 0x20
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != 0x20) | (low[:-1] != 0x20)
    keep[offsets[offsets < len(low)]] = True
    at = np.append(np.int32(0), np.cumsum(keep, dtype=np.int32))[offsets]
    low = low[keep]
    keys, uses = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(low) - GRAM + 1, _STEP):
        n = min(_STEP, len(low) - GRAM + 1 - start)
        code = np.zeros(n, np.uint64)
        for i in range(GRAM):
            code = code << np.uint64(8) | low[start + i:start + i + n]
        place = np.arange(start, start + n)
        row = np.searchsorted(at, place, "right") - 1
        inside = place + GRAM <= at[row + 1]
        key, count = np.unique(row[inside] * CELLS + (mix(code[inside]) % np.uint64(CELLS)).astype(np.int64), return_counts=True)
        keys.append(key)
        uses.append(count)
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    return key // CELLS, key % CELLS, np.bincount(place, np.concatenate(uses), len(key)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each cell per language, in blocks; a task holds few languages at once."""
    held: dict[str, np.ndarray] = {}

    def blocks() -> Iterator[pa.RecordBatch]:
        for lang, total in held.items():
            parts = [(i, part) for i, part in enumerate(total.reshape(-1, _BLOCK)) if part.any()]
            yield pa.record_batch({"name": pa.array([lang] * len(parts), pa.string()),
                                   "block": pa.array([i for i, _ in parts], pa.int32()),
                                   "counts": pa.array([part for _, part in parts], pa.list_(pa.int64()))})
        held.clear()

    for batch in batches:
        for first, data, offsets in pieces(batch.column(1)):
            row, cell, uses = sequences(data, offsets)
            langs = batch.column(0).slice(first, len(offsets) - 1).dictionary_encode()
            code = langs.indices.to_numpy()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                mine = code[row] == i
                if lang not in held and len(held) == 32:
                    yield from blocks()
                held.setdefault(lang, np.zeros(CELLS, np.int64))
                held[lang] += np.bincount(cell[mine], uses[mine], CELLS).astype(np.int64)
    yield from blocks()


class LanguageMixture:
    """Languages, the log chances of each cell under each, and the most used language."""

    def __init__(self, names: list[str], uses: np.ndarray):
        self.names, self.cells = names, uses.shape[1]
        smooth = uses + 0.5
        self.chance = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.usual = int(uses.sum(axis=1).argmax()) if names else 0

    def proportions(self, row: np.ndarray, cell: np.ndarray, uses: np.ndarray, rows: int) -> np.ndarray:
        """Each row's share of each language, 0 outside its set.

        A row without sequences is taken to be in the most used language.
        """
        share = np.zeros((rows, len(self.names)), np.float32)
        if not self.names:
            return share
        known = np.unique(row)
        share[np.setdiff1d(np.arange(rows), known), self.usual] = 1
        if not len(known):
            return share
        log = self.chance[cell % self.cells]
        peak = log.max(axis=1, keepdims=True)
        text = _Evidence(np.searchsorted(known, row), uses.astype(np.float32), np.exp(log - peak))
        alone = np.add.reduceat((log - peak) * text.uses[:, None], text.first, axis=0)
        best = np.zeros(alone.shape, np.float32)
        best[np.arange(len(known)), alone.argmax(axis=1)] = 1
        value = alone.max(axis=1)  # log likelihood, less the price of further languages
        price = PENALTY * np.log(text.total + 1)
        everything, height = text.mixture(np.full(alone.shape, 1 / len(self.names), np.float32))
        order = np.argsort(-everything, axis=1, kind="stable")
        for size in range(2, len(self.names) + 1):
            # a smaller set is never more likely than all languages together
            open_ = np.flatnonzero(height - (size - 1) * price > value)
            if not len(open_):
                break
            start = np.zeros((len(open_), alone.shape[1]), np.float32)
            np.put_along_axis(start, order[open_, :size], 1 / size, axis=1)
            part, found = text.of_rows(open_).mixture(start)
            found -= (size - 1) * price[open_]
            better = found > value[open_]
            best[open_[better]], value[open_[better]] = part[better], found[better]
        share[known] = best
        return share


class _Evidence:
    """Sequences of consecutive rows, each with its chance under every language relative to the largest."""

    def __init__(self, row: np.ndarray, uses: np.ndarray, ratio: np.ndarray):
        self.row, self.uses, self.ratio = row, uses, ratio
        self.first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        self.total = np.add.reduceat(uses, self.first)

    def of_rows(self, rows: np.ndarray) -> _Evidence:
        place = np.full(self.row[-1] + 1, -1)
        place[rows] = np.arange(len(rows))
        at = np.flatnonzero(place[self.row] >= 0)
        return _Evidence(place[self.row[at]], self.uses[at], self.ratio[at])

    def mixture(self, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely proportions of the languages that ``share`` starts with, and their log likelihood."""
        chance = lambda: np.maximum(np.einsum("ij,ij->i", self.ratio, share[self.row]), 1e-30)
        for _ in range(ROUNDS):
            weight = (self.uses / chance())[:, None]
            share = share * np.add.reduceat(self.ratio * weight, self.first, axis=0) / self.total[:, None]
        return share, np.add.reduceat(self.uses * np.log(chance()), self.first)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageMixture:
    """Counts letter sequences over all whole texts with a known language.

    Rows with a null text or language are left out; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counts = add_counts(known.mapInArrow(_count, "name string, block int, counts array<long>"))
    names = sorted(r.lang for r in known.select("lang").distinct().collect())
    cells = CELLS
    while cells * len(names) > MODEL_CELLS and cells > 1:
        cells //= 2
    uses = np.zeros((len(names), cells), np.int64)
    place = {name: i for i, name in enumerate(names)}
    for r in counts.toLocalIterator():
        np.add.at(uses[place[r.name]], np.arange(r.block * _BLOCK, (r.block + 1) * _BLOCK) % cells, r.counts)
    return LanguageMixture(names, uses)


def identify_languages(docs: DataFrame, model: LanguageMixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every whole text, one row per input row.

    Returns ``id_col``, ``lang_pred`` (the language with the largest share), ``score`` (that
    share) and ``languages`` (all languages of the set with their shares, largest first).
    A text that is null or holds no letter, or a model without languages, gives ``und``, 0 and
    no languages; of equal shares the first name counts.  Other columns are ignored,
    whatever their names.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.names
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1)):
                rows = len(offsets) - 1
                share = shared.value.proportions(*sequences(data, offsets), rows)
                share *= batch.column(2).slice(first, rows).to_numpy(zero_copy_only=False)[:, None]
                order = np.argsort(-share, axis=1, kind="stable")
                found = [[{"lang": names[i], "share": float(s[i])} for i in o[:np.count_nonzero(s)]] for o, s in zip(order, share)]
                yield pa.record_batch([
                    batch.column(0).slice(first, rows), pa.array([f[0]["lang"] if f else UNDETERMINED for f in found], pa.string()),
                    pa.array([min(f[0]["share"], 1.0) if f else 0.0 for f in found], pa.float64()),
                    pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                    names=[id_col, "lang_pred", "score", "languages"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col), text.alias("text_"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters_"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, "
                                "languages array<struct<lang: string, share: double>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents; a fifth of them, chosen by id, is held out of the counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
