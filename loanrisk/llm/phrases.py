"""Finds phrases: words that occur together more often than apart, per language.

Each task counts the word sequences of its texts in a weighted automaton for each range of
their first two words; automata of one range are then added up, and the parts of a phrase
are looked up by reading them in the automaton of their own range.

A phrase is no more frequent than its words and neighbouring pairs, so sequences are first
cut where a word or pair is rare.  Which ones are not is noted in bit maps of fixed size: a
rare pair that shares a bit with a frequent one costs time, but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.bitmap import BY_BLOCK, MAP_BITS, by_block, frequent_map, is_in
from loanrisk.llm.count_automaton import DEPTH, CountAutomaton, sum_grams
from loanrisk.llm.text import LOWER, mix, pieces, words
from loanrisk.session import materialize, ship_package

#: Word sequences that a task counts before it hands on their automata.
TASK_GRAMS = 1 << 21
#: Tokens of the corpus for each range of first words, and the least number of ranges.
RANGE_TOKENS = 1 << 28
LEAST_RANGES = 32

#: Characters between words; all but space and tab also end a piece of text.
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[0x20, 0x09]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(data: np.ndarray, offsets: np.ndarray, lang: np.ndarray):
    """Codes of all words (each language has its own), the words' places and their pieces of text."""
    found = words(data, offsets, _BETWEEN)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    piece = np.cumsum(_ENDS[data], dtype=np.int32)[found.start] + row if len(row) else row
    return np.maximum(mix(found.hash + lang[row]), np.uint64(1)), found, piece, row


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _FACTOR + right)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in pieces(batch.column(2)):
            langs = batch.column(0).slice(first, len(offsets) - 1)
            code, found, _, row = _tokens(data, offsets, batch.column(1).slice(first, len(offsets) - 1).to_numpy().view(np.uint64))
            code, at, n = np.unique(code, return_index=True, return_counts=True)
            size = found.end[at] - found.start[at]
            end = np.cumsum(size)
            text = LOWER[data[np.arange(end[-1] if len(end) else 0) + np.repeat(found.start[at] - (end - size), size)]]
            spelt = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(0, end)), pa.py_buffer(text)])
            yield pa.record_batch([langs.take(pa.array(row[at])), spelt.cast(pa.binary()), pa.array(code.view(np.int64)), pa.array(n, pa.int64())],
                                  names=["lang", "word", "code", "n"])


def _words_by_block(bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield by_block(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), bits)
    return run


def _frequent_pairs(data, offsets, lang, frequent) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and of the pairs of frequent words that follow each other (else 0)."""
    code, _, piece, _ = _tokens(data, offsets, lang)
    known = is_in(frequent, code)
    together = known[:-1] & known[1:] & (piece[:-1] == piece[1:])
    return code, np.where(together, np.maximum(_pair(code[:-1], code[1:]), np.uint64(1)), np.uint64(0))


def _count_pairs(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, data, offsets in pieces(batch.column(1)):
                lang = batch.column(0).slice(first, len(offsets) - 1).to_numpy().view(np.uint64)
                pair = _frequent_pairs(data, offsets, lang, shared.value)[1]
                found.append(pair[pair != 0])
            if found:
                pair = np.concatenate(found)
                yield by_block(pair, np.ones(len(pair), np.int64), 8 * len(shared.value))
    return run


def _automata(grams: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    place = (_pair(grams[:, 0], grams[:, 1]) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(place, kind="stable")  # n-grams stay sorted within their range
    cut = np.searchsorted(place[order], np.arange(ranges + 1))
    for i in np.flatnonzero(np.diff(cut)).tolist():
        mine = order[cut[i]:cut[i + 1]]
        yield pa.record_batch({"range": pa.array([i], pa.int32()),
                               "automaton": pa.array([CountAutomaton.of_grams(grams[mine], counts[mine]).to_bytes()], pa.binary())})


def _count_grams(shared, ranges: int):
    """Automata of the texts' word sequences, each as long as its pairs are frequent."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, pairs = shared.value
        held, size = [], 0
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1)):
                lang = batch.column(0).slice(first, len(offsets) - 1).to_numpy().view(np.uint64)
                code, pair = _frequent_pairs(data, offsets, lang, frequent)
                follows = np.append((pair != 0) & is_in(pairs, pair), np.zeros(DEPTH, bool))[:len(code) + DEPTH - 1]
                at = np.flatnonzero(follows)
                grams = np.zeros((len(at), DEPTH), np.uint64)
                grams[:, 0], inside = code[at], np.ones(len(at), bool)
                for k in range(1, DEPTH):
                    inside &= follows[at + k - 1]
                    grams[inside, k] = code[at[inside] + k]
                held.append(grams)
                size += len(grams)
                if size >= TASK_GRAMS:
                    yield from _automata(*sum_grams(np.concatenate(held), np.ones(size, np.int64)), ranges)
                    held, size = [], 0
        if size:
            yield from _automata(*sum_grams(np.concatenate(held), np.ones(size, np.int64)), ranges)
    return run


def _add_automata(least: int):
    """One automaton for each range, without what occurs less often than ``least``; rows come sorted by range."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []

        def add() -> None:
            held[:] = [sum_grams(*(np.concatenate(x) for x in zip(*held)))]

        def row() -> pa.RecordBatch:
            add()
            kept = sum_grams(*CountAutomaton.of_grams(*held[0]).grams(least))
            return pa.record_batch({"range": pa.array([last], pa.int32()),
                                    "automaton": pa.array([CountAutomaton.of_grams(*kept).to_bytes()], pa.binary())})

        for batch in batches:
            for place, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if last not in (None, place):
                    yield row()
                    held = []
                last = place
                held.append(CountAutomaton.from_bytes(data.as_py()).grams())
                # adding up whenever the new part outgrows the sum keeps the work in proportion
                if sum(len(n) for _, n in held[1:]) > max(len(held[0][1]), TASK_GRAMS):
                    add()
        if last is not None:
            yield row()
    return run


def _phrases(least: int):
    """All sequences of two and more words that an automaton accepts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(1):
                automaton = CountAutomaton.from_bytes(data.as_py())
                grams, a = automaton.grams(least, prefixes=True)
                grams, a = grams[grams[:, 1] != 0], a[grams[:, 1] != 0]
                yield _rows(grams, a)
    return run


def _rows(grams: np.ndarray, a: np.ndarray) -> pa.RecordBatch:
    end = np.cumsum(np.append(0, (grams != 0).sum(axis=1)))
    return pa.record_batch([pa.ListArray.from_arrays(pa.array(end, pa.int32()), pa.array(grams[grams != 0].view(np.int64))),
                            pa.array(a, pa.int64())], names=["words", "a"])


def _look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads parts in the automaton of their range, which comes before them."""
    automaton = None
    for batch in batches:
        loaded = np.flatnonzero(batch["automaton"].is_valid().to_numpy(zero_copy_only=False))
        for start, end in zip([0, *loaded], [*loaded, batch.num_rows]):
            if start in loaded:
                automaton = CountAutomaton.from_bytes(batch["automaton"][int(start)].as_py())
                start += 1
            asked = batch.take(pa.array(np.arange(start, end)))  # a copy: pyarrow can't pass on a slice of a column with nulls
            if not asked.num_rows:
                continue
            size = asked["part"].value_lengths().to_numpy()
            part = np.zeros((len(size), DEPTH), np.uint64)
            part[np.arange(DEPTH) < size[:, None]] = asked["part"].flatten().to_numpy().view(np.uint64)
            yield pa.record_batch([asked["words"], asked["cut"], asked["side"], pa.array(automaton.counts(part))],
                                  names=["words", "cut", "side", "n"])


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000,
                 contained: tuple[int, int] = (80, 100)) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends, and
    those into words at spaces and tabs.  A candidate occurs ``a`` times, at least ``least``.
    Cut after one of its words, its parts occur ``l`` and ``r`` times; its ``score`` is
    2,000,000 a / (l + r), rounded down, for the cut where that is lowest (then the first):
    1,000,000 if the words never occur apart.  Candidates inside a longer one that occurs
    nearly as often (``contained``, a fraction) are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; higher scores come first, then more frequent phrases, then
    phrases in the order of their bytes.  A null language counts as ``und``; null and
    empty texts hold no words; repeated rows count each time; other columns are ignored,
    whatever their names.  Words stand as 64-bit hashes until the result is spelt out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    texts = texts.select("lang", F.xxhash64("lang").alias("lang_code"), "text")
    spelt = materialize(texts.mapInArrow(_count_words, "lang string, word binary, code long, n long")
                        .groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
                        .select("lang", F.col("word").cast("string").alias("word"), "code", "n"), "phrase-words")
    common = spelt.where(F.col("n") >= least)

    coded = texts.select("lang_code", "text")
    frequent = spark.sparkContext.broadcast(
        frequent_map(common.select("code", "n").mapInArrow(_words_by_block(MAP_BITS), BY_BLOCK), least, MAP_BITS))
    pairs = frequent_map(coded.mapInArrow(_count_pairs(frequent), BY_BLOCK), least, MAP_BITS)
    shared = spark.sparkContext.broadcast((frequent.value, pairs))
    ranges = LEAST_RANGES + int(spelt.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // RANGE_TOKENS
    automata = materialize(coded.mapInArrow(_count_grams(shared, ranges), "range int, automaton binary")
                           .repartition("range").sortWithinPartitions("range")
                           .mapInArrow(_add_automata(least), "range int, automaton binary"), "phrase-automata")
    phrases = materialize(automata.mapInArrow(_phrases(least), "words array<long>, a long"), "phrases")

    # every cut gives two parts; single words are counted already, longer parts are looked up
    parts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "words", "cut", F.explode(F.expr("array(struct('l' as side, slice(words, 1, cut) as part), "
                                         "struct('r' as side, slice(words, cut + 1, size(words)) as part))")).alias("p")).select("words", "cut", "p.*")
    single = (parts.where("size(part) = 1").withColumn("code", F.col("part")[0]).join(common.select("code", "n"), "code")
              .select("words", "cut", "side", "n"))
    asked = parts.where("size(part) > 1").mapInArrow(_with_range(ranges), "range int, automaton binary, words array<long>, cut int, side string, part array<long>")
    kept = automata.selectExpr("range", "automaton", "cast(null as array<long>) words", "cast(null as int) cut", "cast(null as string) side",
                               "cast(null as array<long>) part")
    longer = (kept.unionByName(asked).repartition("range").sortWithinPartitions("range", F.col("automaton").isNull())
              .mapInArrow(_look_up, "words array<long>, cut int, side string, n long"))
    cuts = single.unionByName(longer).groupBy("words", "cut").agg(
        F.max(F.expr("if(side = 'l', n, null)")).alias("l"), F.max(F.expr("if(side = 'r', n, null)")).alias("r"))
    scored = (cuts.join(phrases, "words").withColumn("score", F.expr("(2000000 * cast(a as decimal(20))) div (l + r)"))
              .groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("words", "a", "best.*"))

    inside = phrases.where("size(words) > 2").select(F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")).alias("words"))
    inside = inside.groupBy("words").agg(F.max("longer").alias("longer"))
    over, under = contained
    scored = scored.join(inside, "words", "left").where(F.expr(
        f"longer is null or {under} * cast(longer as decimal(20)) < {over} * cast(a as decimal(20))"))

    totals = spelt.groupBy("lang").agg(F.sum("n").alias("n"))
    named = scored.withColumn("code", F.col("words")[0]).join(common.select("code", "lang"), "code").drop("code", "cut", "longer")
    ahead = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    named = named.withColumn("place", F.rank().over(ahead)).where(F.col("place") <= top)  # with all that tie at the end
    phrase = (named.select("words", F.posexplode("words").alias("i", "code")).join(common.select("code", "word"), "code")
              .groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    return (named.join(phrase, "words").withColumn("rank", F.row_number().over(ahead.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _with_range(ranges: int):
    """Adds the range of each part's automaton."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["part"]
            start = part.offsets.to_numpy()[:-1] - (part.offsets[0].as_py() if len(part) else 0)
            code = part.flatten().to_numpy().view(np.uint64)
            place = _pair(code[start], code[start + 1]) % np.uint64(ranges)
            yield pa.record_batch([pa.array(place.astype(np.int32)), pa.nulls(len(part), pa.binary()), batch["words"], batch["cut"], batch["side"], part],
                                  names=["range", "automaton", "words", "cut", "side", "part"])
    return run


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all documents, per language."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
