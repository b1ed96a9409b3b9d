"""Toxicity as ordered severity grades, predicted from the words of a text.

Labels say only whether a text is toxic.  Words and word
beginnings that are over-represented in toxic texts are found first; a toxic text's
grade is then how often it uses them.  One
cumulative-link regression with shared weights predicts all grades.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontaminate import SYMBOLS
from loanrisk.llm.ordinal import OrdinalModel, fit_ordinal
from loanrisk.llm.text import LOWER, Words, mix, pieces, shingle_sets, words
from loanrisk.session import materialize, ship_package

#: Labelled texts that the model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 16_000
#: Features kept at most, and the least likelihood-ratio statistic of each.
FEATURES = 2_000
LEAST_RATIO = 25.0
#: Uses of marked features from which a toxic text gets grade 2, 3.
GRADE_FROM = (6, 15)
#: Bytes of the word beginnings that are features beside whole words: they
#: catch inflected forms.
BEGINNINGS = (4, 5)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """Hashes of all words and word beginnings, the row of each, and the words."""
    found = words(data, offsets, SYMBOLS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    codes, rows = [found.hash], [row]
    for size in BEGINNINGS:
        at = np.flatnonzero(found.end - found.start >= size)
        code = np.full(len(at), np.uint64(size))
        for i in range(size):
            code = code << np.uint64(8) | LOWER[data[found.start[at] + i]]
        codes.append(mix(code))
        rows.append(row[at])
    return np.concatenate(codes), np.concatenate(rows), found


def _sample_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text with their counts, and a key that near copies share."""
    for batch in batches:
        for first, data, offsets in pieces(batch.column(1)):
            code, row, found = text_features(data, offsets)
            key = [s[:1].view(np.int64) for s in shingle_sets(found, 3)]
            code = code[np.argsort(row, kind="stable")]
            at = np.cumsum([0, *np.bincount(row, minlength=len(key))])
            own = [np.unique(code[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
            at = pa.array(np.cumsum([0, *(len(w) for w, _ in own)]), pa.int32())
            yield pa.record_batch([
                batch.column(0).slice(first, len(own)), pa.array([int(k[0]) if len(k) else 0 for k in key], pa.int64()),
                pa.ListArray.from_arrays(at, pa.array(np.concatenate([w for w, _ in own]).view(np.int64))),
                pa.ListArray.from_arrays(at, pa.array(np.concatenate([n for _, n in own]), pa.int64()))],
                names=["toxic", "copy", "word", "uses"])


def _marked_words(sample: DataFrame, toxic: int, clean: int) -> list[int]:
    """Features that toxic texts use more often than chance allows."""
    found = sample.select("toxic", F.explode("word").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    total, n = toxic + clean, F.col("a") + F.col("b")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (n * share))).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), toxic / total) + part(F.col("b"), clean / total))
    return [r.word for r in found.withColumn("ratio", ratio).where(F.col("a") * clean > F.col("b") * toxic)
            .where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "word").limit(FEATURES).select("word").collect()]


class SeverityModel:
    """Weights of marked features (sorted hashes) and the grades' cuts."""

    def __init__(self, marked: np.ndarray, model: OrdinalModel):
        self.marked, self.model = marked, model

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of each text."""
        rows, k = len(offsets) - 1, len(self.marked)
        if not k:
            return self.model.at_least(np.zeros((rows, 0)))
        code, row, _ = text_features(data, offsets)
        place = np.minimum(np.searchsorted(self.marked, code), k - 1)
        at = np.flatnonzero(self.marked[place] == code)
        cell, uses = np.unique(row[at] * k + place[at], return_counts=True)
        # one sparse dot product per text
        x = np.bincount(cell // k, np.log1p(uses) * self.model.weights[cell % k], rows)
        return OrdinalModel(np.ones(1), self.model.cuts).at_least(x[:, None])


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic") -> SeverityModel:
    """Fits the model on at most ``SAMPLE_ROWS`` labelled texts, one of each set of copies."""
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")).dropna()
    known = known.orderBy(F.xxhash64("id"), "toxic").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = materialize(
        texts.join(F.broadcast(known), "id").select("toxic", "text")
        .mapInArrow(_sample_words, "toxic int, copy long, word array<long>, uses array<long>")
        .dropDuplicates(["copy"]), "toxicity-sample")
    toxic, total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    marked = np.sort(np.array(_marked_words(sample, toxic, total - toxic) if 0 < toxic < total else [], np.int64).view(np.uint64))
    names = F.array(*(F.lit(int(w)) for w in marked.view(np.int64).tolist())).cast("array<long>")
    rows = sample.select("toxic", F.filter(F.arrays_zip("word", "uses"), lambda w: F.array_contains(names, w["word"])).alias("used"))
    rows = rows.collect() if len(marked) else []
    x, grade = np.zeros((len(rows), len(marked))), np.zeros(len(rows), int)
    for i, row in enumerate(rows):
        used = [u["uses"] for u in row.used]
        x[i, np.searchsorted(marked, np.array([u["word"] for u in row.used], np.int64).view(np.uint64))] = np.log1p(used)
        grade[i] = row.toxic and 1 + sum(sum(used) >= least for least in GRADE_FROM)
    return SeverityModel(marked, fit_ordinal(x, grade))


def score_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``severity`` (expected grade, 0 to 3), ``p_toxic`` (of grade 1 or more) and
    ``toxic`` (more likely than not) of every whole text, one row per input row.

    Null and empty texts are scored as texts without marked words.  Other columns
    are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1)):
                chance = shared.value.score(data, offsets)
                yield pa.record_batch([batch.column(0).slice(first, len(chance)), pa.array(chance.sum(axis=1)),
                                       pa.array(chance[:, 0]), pa.array(chance[:, 0] > 0.5)],
                                      names=[id_col, "severity", "p_toxic", "toxic"])

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_"))
    return kept.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, severity double, "
                                "p_toxic double, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text is not toxic."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = [shared.value.score(data, offsets)[:, 0] > 0.5 for _, data, offsets in pieces(batch.column(at))]
            yield batch.filter(pa.array(~np.concatenate([np.zeros(0, bool), *toxic])))

    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(docs, fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
