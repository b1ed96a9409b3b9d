"""Quality of documents from their text and from the site they come from.

A classifier turns each text into log odds of being good.  Sites and their sections
get a posterior share of good documents by empirical Bayes: a section shrinks toward
its site and a site toward the whole corpus, the more the fewer documents it has.  A
document's final odds combine both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontaminate import SYMBOLS
from loanrisk.llm.ordinal import fit_ordinal
from loanrisk.llm.text import pieces, words
from loanrisk.session import materialize, ship_package

#: Labelled texts that the classifier is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 16_000
_MEASURES = 8


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: log words, shares of distinct words, of the commonest word, of
    symbols, digits, capitals and line ends among the bytes, and mean word length."""
    found = words(data, offsets)
    n, size = np.diff(found.first), np.maximum(np.diff(offsets), 1)
    share = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]) / size
    # runs of equal words, by text
    row = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((found.hash, row))
    h, r = found.hash[order], row[order]
    at = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (r[1:] != r[:-1])])) if len(h) else order
    uses = np.diff(np.append(at, len(h)))
    most = np.zeros(len(n))
    np.maximum.at(most, r[at], uses)
    letters = np.bincount(row, found.end - found.start, len(n))
    words_ = np.maximum(n, 1)
    return np.column_stack([
        np.log1p(n), np.bincount(r[at], minlength=len(n)) / words_, most / words_,
        share(SYMBOLS[data] & (data > 0x20)), share((data >= 0x30) & (data <= 0x39)),
        share((data >= 0x41) & (data <= 0x5A)), share(data == 0x0A), letters / words_])


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in pieces(batch.column(1)):
            found = text_measures(data, offsets)
            at = pa.array(np.arange(len(found) + 1) * _MEASURES, pa.int32())
            yield pa.record_batch([batch.column(0).slice(first, len(found)),
                                   pa.ListArray.from_arrays(at, pa.array(found.ravel()))], names=["good", "measures"])


class QualityModel:
    """Logistic regression on standardised measures and their squares."""

    def __init__(self, measures: np.ndarray, good: np.ndarray):
        self.mean = measures.mean(axis=0) if len(good) else np.zeros(_MEASURES)
        self.scale = measures.std(axis=0) + 1e-6 if len(good) else np.ones(_MEASURES)
        self.rate = float(np.clip(good.mean(), 0.001, 0.999)) if len(good) else 0.5
        one_kind = len(good) == 0 or good.min() == good.max()
        self.model = None if one_kind else fit_ordinal(self._inputs(measures), good)

    def _inputs(self, measures: np.ndarray) -> np.ndarray:
        z = np.clip((measures - self.mean) / self.scale, -6, 6)
        return np.hstack([z, z**2])

    def log_odds(self, measures: np.ndarray) -> np.ndarray:
        if self.model is None:
            return np.full(len(measures), np.log(self.rate / (1 - self.rate)))
        return np.clip(self._inputs(measures) @ self.model.weights - self.model.cuts[0], -12, 12)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                good_col: str = "quality") -> QualityModel:
    """Fits the text classifier on at most ``SAMPLE_ROWS`` labelled texts."""
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(good_col).cast("int").alias("good")).dropna()
    known = known.orderBy(F.xxhash64("id"), "good").limit(SAMPLE_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(known), "id").select("good", "text")
            .mapInArrow(_measure, "good int, measures array<double>").collect())
    return QualityModel(np.array([r.measures for r in rows]).reshape(-1, _MEASURES), np.array([r.good for r in rows], int))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posterior(groups: DataFrame, prior: str, name: str) -> DataFrame:
    """Adds the posterior share of good documents of each group.

    The prior's weight, in documents, follows from how far the groups' means
    spread beyond what their sizes explain.  ``groups`` has ``n``, ``good`` (expected
    number) and the column ``prior``.
    """
    mean, spread = F.col("good") / F.col("n"), F.col(prior) * (1 - F.col(prior))
    excess = F.sum(F.col("n") * (mean - F.col(prior)) ** 2 - spread) / F.sum("n")
    within, between = groups.agg(F.sum(F.col("n") * spread) / F.sum("n"), excess).first()
    weight = min(max((within or 0.25) / max(between or 0.0, 1e-6) - 1, 1.0), 1e4)
    return groups.withColumn(name, (F.col("good") + weight * F.col(prior)) / (F.col("n") + weight))


def rate_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                 site_col: str = "source", section_col: str = "lang") -> DataFrame:
    """Quality of every document from its text, site and section of the site.

    One row per input row: ``text_score`` (classifier's probability of good),
    ``site_share`` and ``section_share`` (posterior shares of good documents),
    ``quality`` (combined probability) and ``keep`` (at least 0.5).  Null sites and
    sections are groups of their own; null texts count as empty; other columns
    are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(3)):
                odds = shared.value.log_odds(text_measures(data, offsets))
                yield pa.record_batch([*(batch.column(i).slice(first, len(odds)) for i in range(3)), pa.array(odds)],
                                      names=["id", "site", "section", "odds"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = materialize(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                    F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"),
                    F.col(text_col).cast("string").alias("text"))
        .mapInArrow(run, f"id {kind}, site string, section string, odds double"), "quality")
    score = 1 / (1 + F.exp(-F.col("odds")))
    sections = materialize(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(score).alias("good")), "sections")
    total, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = min(max((good or 0.0) / (total or 1), 0.001), 0.999)
    sites = _posterior(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                       .withColumn("overall", F.lit(overall)), "overall", "site_share")
    sections = _posterior(sections.join(sites.select("site", "site_share"), "site"), "site_share", "section_share")
    odds = F.col("odds") + _log_odds(F.col("section_share")) - _log_odds(F.lit(overall))
    return (scored.join(sections.select("site", "section", "site_share", "section_share"), ["site", "section"])
            .select(F.col("id").alias(id_col), score.alias("text_score"), "site_share", "section_share",
                    (1 / (1 + F.exp(-odds))).alias("quality")).withColumn("keep", F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as site and language as section."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rate_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
