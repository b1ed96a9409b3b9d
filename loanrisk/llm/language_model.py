"""Scores texts by a language model that is trained on the same corpus.

Counts, training and scoring are passes over whole texts.  The most frequent words are
shared with all tasks, at most ``SHARED_WORDS`` of them; the counts of all others are
joined by shuffle, where no word is frequent enough to be a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.maxent import CLASS_WORDS, CLASSES, MaxentModel, Trainer, tokens
from loanrisk.llm.text import pieces, words
from loanrisk.session import materialize, ship_package

#: Most frequent words whose counts every task holds.
SHARED_WORDS = 1 << 18
#: Rounds of training; each uses its own share of the texts.
ROUNDS = 2
#: Tokens from which one task learns at least, so that the weights' changes
#: stay small beside the corpus however many files it has.
TASK_TOKENS = 2_000_000
_BLOCK = 1 << 10


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(words(data, offsets)).code for _, data, offsets in pieces(batch.column(0))]
        if found:
            code, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(code.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])


class Vocabulary:
    """Counts and ranks of the shared words, found by hash."""

    def __init__(self, words_: np.ndarray, counts: np.ndarray):
        order = np.argsort(words_)
        self.code, self.count, self.order = words_[order], counts[order], order

    def find(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, count); rank SHARED_WORDS and count 0 where a word is not shared."""
        if not len(self.code):
            return np.full(len(code), SHARED_WORDS), np.zeros(len(code), np.int64)
        at = np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)
        known = self.code[at] == code
        return np.where(known, self.order[at], SHARED_WORDS), np.where(known, self.count[at], 0)


def _train(shared):
    """Learns from one partition's texts; yields the weights' changes in blocks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        trainer, learned = Trainer(model), False
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                found = tokens(words(data, offsets))
                trainer.learn(found.history, vocabulary.find(found.code)[0])
                learned = True
        if learned:
            change = trainer.change().astype(np.float32)
            model.weights = trainer.start
            blocks = range(0, len(change), _BLOCK)
            yield pa.record_batch({"block": pa.array([i // _BLOCK for i in blocks], pa.int32()),
                                   "change": pa.array([change[i:i + _BLOCK].tobytes() for i in blocks], pa.binary())})
    return run


def _add(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), np.float32) for c in group["change"])
    return pa.table({"block": group["block"][:1], "change": pa.array([total.tobytes()], pa.binary())})


def _score(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        frequent = CLASSES * CLASS_WORDS
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1)):
                found = tokens(words(data, offsets))
                rank, count = vocabulary.find(found.code)
                rows = len(offsets) - 1
                total = lambda value: np.bincount(found.row, value, rows)
                logs = np.log10(count + 1.0)
                rare = np.flatnonzero(count == 0)
                pair, uses = np.unique(np.stack([found.row[rare].astype(np.uint64), found.code[rare]]), axis=1, return_counts=True) \
                    if len(rare) else (np.zeros((2, 0), np.uint64), np.zeros(0, int))
                at = pa.array(np.searchsorted(pair[0], np.arange(rows + 1, dtype=np.uint64)), pa.int32())
                yield pa.record_batch([
                    batch.column(0).slice(first, rows), pa.array(np.bincount(found.row, minlength=rows), pa.int64()),
                    pa.array(total(count > 0)), pa.array(total(logs)),
                    pa.array(total(np.where(rank >= frequent, logs, 0))), pa.array(total(rank >= frequent)),
                    pa.array(total(model.log_chance(found.history, rank) / np.log(10))),
                    pa.ListArray.from_arrays(at, pa.array(pair[1].view(np.int64))),
                    pa.ListArray.from_arrays(at, pa.array(uses, pa.int64()))],
                    names=["doc", "n_tokens", "known", "logs", "other_logs", "others", "chance", "word", "uses"])
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under two models.

    Both learn from the rows where ``held_out`` is false.  Tokens are the words of a
    text, lower-cased (A-Z) and split at white space, and one end.  Returns
    ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (counts plus one) and ``score`` (the maximum-entropy
    model).  A null or empty text is one end; a null ``held_out`` counts as false;
    other columns are ignored, whatever their names.  Ids are whole numbers and name one
    row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_col).cast("string").alias("text"))
    train = texts.where("not held_out")
    counts = materialize(train.select("text").mapInArrow(_count, "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    top_count = top["n"].to_numpy()
    vocabulary = Vocabulary(top["word"].to_numpy().view(np.uint64), top_count)
    frequent = top_count[:CLASSES * CLASS_WORDS]
    others = total - int(frequent.sum())

    model = MaxentModel(frequent, others)
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((vocabulary, model))
        part = train.where(F.pmod(F.xxhash64("doc"), F.lit(ROUNDS)) == turn).select("text")
        part = part.coalesce(int(total) // (ROUNDS * TASK_TOKENS) + 1)
        # summed in two levels, so that no task adds up the changes of all others
        change = (part.mapInArrow(_train(shared), "block int, change binary")
                  .groupBy("block", F.pmod(F.spark_partition_id(), F.lit(64)).alias("some")).applyInArrow(_add, "block int, change binary")
                  .groupBy("block").applyInArrow(_add, "block int, change binary"))
        for row in change.toLocalIterator():
            new = np.frombuffer(row.change, np.float32).reshape(-1, CLASSES + 2)
            model.weights[row.block * _BLOCK:(row.block + 1) * _BLOCK] += new[:, :-1] / np.maximum(new[:, -1:], 1)

    shared = spark.sparkContext.broadcast((vocabulary, model))
    scored = materialize(texts.select("doc", "text").mapInArrow(
        _score(shared), "doc long, n_tokens long, known double, logs double, other_logs double, others double, "
                        "chance double, word array<long>, uses array<long>"), "scores")
    rare = scored.select("doc", F.explode(F.arrays_zip("word", "uses")).alias("w")).select("doc", "w.word", "w.uses")
    rare = (rare.join(counts, "word").groupBy("doc")
            .agg(F.sum("uses").alias("rare_known"), F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    # one more type stands for all words that training has not seen
    inside = float(np.log10(others + max(distinct - len(frequent), 0) + 1))
    return (scored.drop("word", "uses").join(rare, "doc", "left").join(texts.select("doc", "held_out"), "doc")
            .select(F.col("doc").alias(id_col), "held_out", "n_tokens",
                    (F.col("known") + zero("rare_known")).cast("long").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                    (F.col("logs") + zero("rare_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    (F.col("chance") + F.col("other_logs") + zero("rare_logs") - F.col("others") * inside).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, held_out)
