"""Operators on whole texts against plain versions of the same definitions.

All texts are made up for the tests; some are corrupted on purpose."""

import hashlib
import math
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loanrisk.llm import jaccard_join, suffix_sort
from loanrisk.llm.bitmap import ID_WORDS, fold_words, split_by_ids
from loanrisk.llm.bpe import Codec, character_blocks, default_vocabulary, encode_texts, round_trip_digests
from loanrisk.llm.decontaminate import drop_contaminated, find_benchmark_text
from loanrisk.llm.jaccard_join import InvertedIndex, jaccard_groups
from loanrisk.llm.language_model import score_texts
from loanrisk.llm.repeats import cut_repeats, remove_repeats
from loanrisk.llm.site_quality import fit_quality, rate_quality
from loanrisk.llm.toxicity import drop_toxic, fit_severity, score_toxicity
from loanrisk.session import materialize

#: Other columns carry the names that operators use themselves.
KIND = "doc_id long, text string, family string, n_words string, items string"


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], KIND)


def _words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", low) if w]


@pytest.fixture(scope="module")
def texts():
    """Near copies of growing distance, exact copies, odd and very long texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("the", "ou", "é", "na", "zu", "X") for b in ("r", "st", "ing", "o", "")]
    out = []
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 60, 300]))
        for copy in range(rng.randint(1, 8)):
            words = base[:]
            for _ in range(copy):
                words[rng.randrange(len(words))] = rng.choice(vocabulary) + str(rng.randint(0, 99))
            out.append(" ".join(words))
    out += [None, "", " \n ", "a", "a", "A b", "a b", "same " * 50, "same " * 70, "x" * 5000, out[0], " ".join(vocabulary * 200)]
    return list(enumerate(out))


def _groups(texts, n, num, den):
    sets = {}
    for i, t in texts:
        w = _words(t)
        sets[i] = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, num, den", [(3, 9, 10), (5, 8, 10), (1, 1, 2)])
def test_similarity_groups(spark, texts, n, num, den):
    found = jaccard_groups(_frame(spark, texts), n_words=n, similarity=(num, den))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(texts, n, num, den)


def test_a_common_passage_makes_no_family(spark, monkeypatch):
    """Texts that share one passage but are not similar are never compared."""
    common = " ".join(f"common{i}" for i in range(60))
    texts = [(i, " ".join(f"own{i}n{j}" for j in range(200)) + " " + common) for i in range(40)]
    stored = {}

    def keep(df, name="stored"):
        stored[name] = materialize(df, name)
        return stored[name]

    monkeypatch.setattr(jaccard_join, "materialize", keep)
    found = jaccard_groups(_frame(spark, texts), n_words=5, similarity=(8, 10))
    assert all(r.doc_id == r.component_id for r in found.collect())
    assert stored["candidates"].count() == 0


def test_similarity_of_an_empty_table(spark):
    assert jaccard_groups(_frame(spark, [])).count() == 0


def test_inverted_index_search():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.choice(60, 40)) for _ in range(80)]
    index = InvertedIndex(sets)
    for query in sets[:20]:
        want = {i for i, s in enumerate(sets) if 10 * len(np.intersect1d(s, query)) >= 6 * len(np.union1d(s, query))}
        assert set(index.search(query, 6, 10).tolist()) == want


def test_inverted_index_search_with_other_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.choice(200, 150)) for _ in range(80)]
    index = InvertedIndex(sets[:2])
    for query in sets[2:]:
        want = {i for i, s in enumerate(sets[:2]) if 10 * len(np.intersect1d(s, query)) >= 4 * len(np.union1d(s, query))}
        assert set(index.search(query, 4, 10).tolist()) == want


def test_similarity_groups_do_not_depend_on_the_block_size(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(400)]
    near = []
    for copy in range(24):  # pairs lie on both sides of the threshold
        words = base[:]
        for at in rng.sample(range(400), 7 + copy % 4):
            words[at] = f"c{copy}n{at}"
        near.append((copy, " ".join(words)))
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1000)
    found = jaccard_groups(_frame(spark, near), n_words=3, similarity=(8, 10))
    want = _groups(near, 3, 8, 10)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want
    assert 2 < len({group for _, group in want.values()}) < 24


def _without_repeats(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for key, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[key] = (len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("length", [20, 90])
def test_repeats_are_cut_everywhere(spark, texts, length):
    texts = [(i, t) for i, t in texts if len(t or "") < 9000]
    found = remove_repeats(_frame(spark, texts), length=length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == _without_repeats(texts, length)


def test_cuts_can_keep_characters_whole(spark):
    rows = _frame(spark, [(1, "é" * 30 + "a"), (2, "bé" + "é" * 30), (3, None)])
    found = cut_repeats(rows, length=21).collect()
    assert sorted((r.doc_id, r.text, r.family) for r in found) == [(1, "a", "x"), (2, "b", "x"), (3, "", "x")]


def test_passages_of_over_fifty_short_words_are_cut(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, wide = words("p", 51), words("q", 50), "語" * 140
    assert len(long) < 400 and len(short) < 400
    rows = [(1, f"one {long} two {short} three"), (2, f"four\n{long.upper().replace(' ', '  ')} é {short}"), (3, f"a{wide}"),
            (4, f"b{wide} {words('r', 90)}"), (5, None), (6, "")]
    clashing = ("kept", "n_bytes", "n_removed", "carried", "spans", "doc", "a.b")
    docs = _frame(spark, rows).withColumns({"n_chars": F.length("text").cast("long"), **{c: F.lit(c) for c in clashing}})
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    left = {1: f"one  two {short} three", 2: f"four\n é {short}", 3: "a", 4: f"b {words('r', 90)}", 5: "", 6: ""}
    assert found == {i: (t, len(t)) for i, t in left.items()}
    counted = {r.doc_id: (r.n_removed, r.n_passages) for r in remove_repeats(_frame(spark, rows), passage_words=51).collect()}
    cut = {3: 420, 4: 420}
    assert counted == {i: (cut.get(i, 0), len(long) + 50 * (i == 2) if i < 3 else 0) for i in left}


def test_suffix_queue_on_disk_gives_the_same_result():
    rng = np.random.default_rng(1)
    strings = [bytes(rng.choice(list(b"ab"), rng.integers(8, 30)).tolist()) for _ in range(60)]

    def run(block):
        columns = suffix_sort.Columns(block)
        at = np.cumsum([0, *map(len, strings)])
        columns.add(np.frombuffer(b"".join(strings), np.uint8), at, np.minimum(np.diff(at) // 2, 5))
        spans = [np.stack(x, axis=1).tolist() for x in suffix_sort.repeated_starts(columns, 6, block)]
        return sorted(sum(spans, []))

    assert run(1 << 19) == run(7) != []


def test_benchmark_text(spark, texts):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = next(t for _, t in texts if t and len(t.split()) > 250)
    items = [(7, " ".join(long.split()[5:25]).upper()), (11, "a, B!"), (10, None), (12, "..."), (13, "naïve text that is nowhere")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    want = {}
    for i, t in texts:
        w, hit, who = words(t), set(), set()
        for window, owners in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    who |= owners
        want[i] = (len(w), len(hit), sorted(who))
    rows = find_benchmark_text(_frame(spark, texts), bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    original = dict(texts)
    assert all(sum(len(words(original[r.doc_id][a:b])) for a, b in r.spans) == r.n_hit for r in rows)
    clean = {r.doc_id for r in drop_contaminated(_frame(spark, texts), bench).collect()}
    assert clean == {i for i, (_, n, _) in want.items() if not n}


def test_short_benchmark_items_drop_only_texts_that_they_fill(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, "Yes."), (2, "so it is so"), (3, long)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(1, "yes, that is a clean text"), (2, "Yes!"), (3, "yes yes no"), (4, "so it is so it is so, they all said again"),
            (5, "so it is so it is so it was then now here"), (6, "a " * 50 + long[:-4]), (7, " ".join(long.split()[:9])), (8, None)]
    clean = corpus_pipeline.drop_benchmark_text(spark, _frame(spark, rows), str(tmp_path)).collect()
    assert sorted(r.doc_id for r in clean) == [1, 7, 8]


def test_encoding_equals_the_tokenizers_library(spark, texts):
    rng = random.Random(3)
    more = ["<|endoftext|> a<|startoftext|>b", "I'll don't ' 123", "ΑΣ ΣΑΣ", "a\x1cb \x85 c", "é"] + [
        "".join(rng.choice("ab 'sΣ1.\n<|é") for _ in range(60)) for _ in range(200)]
    texts = texts + list(enumerate(more, 1000))
    library = Tokenizer.from_file(default_vocabulary())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    assert {r.doc_id: r.ids for r in encode_texts(_frame(spark, texts)).collect()} == want
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in round_trip_digests(_frame(spark, texts)).collect():
        ids = want[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_every_character_is_encoded_as_by_the_library():
    with open(default_vocabulary(), encoding="utf-8") as f:
        codec = Codec(f.read())
    library = Tokenizer.from_file(default_vocabulary())
    blocks = [b for b in character_blocks() if b[0] < "\U00033800" or "\U000e0000" <= b[0] < "\U000e1000"]
    marks = [c for b in blocks for c in b if unicodedata.combining(c) or unicodedata.decomposition(c)]
    made_up = [" ".join(f"a{c}1{c}" for c in b) for b in blocks] + [
        f"a{c}\u0323 a\u0301{c} a{c}\u0301 {unicodedata.normalize('NFD', c)}" for c in marks]
    for text, want in zip(made_up, library.encode_batch(made_up, add_special_tokens=False)):
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == want.ids, ascii(text[:40])


def test_merges_of_a_long_word():
    with open(default_vocabulary(), encoding="utf-8") as f:
        codec = Codec(f.read())
    word = "abracadabra" * 400
    assert codec.merge(word) == Tokenizer.from_file(default_vocabulary()).encode(word, add_special_tokens=False).ids


def test_language_model(spark, texts):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = {r.doc_id: r for r in score_texts(_frame(spark, texts), held).collect()}
    out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = {i: [*_words(t), None] for i, t in texts}
    count = Counter(w for i, t in tokens.items() if not out(i) for w in t)
    total, distinct = sum(count.values()), len(count)
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in t)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out(i), len(t), sum(w in count for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    learned = [r for r in rows.values() if not r.held_out]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; the toxic ones use an invented insult, the poor ones repeat a word."""
    rng = random.Random(8)
    syllables = ["ba", "ko", "ri", "tu", "me", "lo"]
    rows = []
    for i in range(600):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 60))]
        toxic, poor = i % 5 == 0, i % 4 == 1
        words = words[:5] * 8 if poor else words
        for _ in range(rng.randint(1, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), "Gruzzle" + rng.choice(["", "d", "rs"]))
        rows.append((i, " ".join(words), f"site{i % 3}", "en", int(toxic), int(not poor)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int, quality int")


def test_toxicity_on_texts_held_out(spark, labelled):
    docs, labels = labelled.drop("toxic", "quality"), labelled.where("doc_id < 400").select("doc_id", "toxic")
    odd = spark.createDataFrame([(9001, None, None, None), (9002, "", None, None)], docs.schema)
    model = fit_severity(docs, labels)
    found = score_toxicity(docs.union(odd), model).where("doc_id >= 400").collect()
    assert all(r.toxic == (r.doc_id % 5 == 0 and r.doc_id < 9000) for r in found) and len(found) == 202
    assert drop_toxic(docs.union(odd), model).count() == 600 - 120 + 2
    nothing = fit_severity(docs, labels.where("toxic = 0"))
    assert score_toxicity(docs, nothing).where("toxic").count() == 0


def test_quality_on_texts_held_out(spark, labelled):
    docs, labels = labelled.drop("toxic", "quality"), labelled.where("doc_id < 400").select("doc_id", "quality")
    odd = spark.createDataFrame([(9001, None, None, None)], docs.schema)
    found = rate_quality(docs.union(odd), fit_quality(docs, labels)).collect()
    held_out = [r for r in found if 400 <= r.doc_id < 9000]
    assert len(found) == 601 and sum(r.keep == (r.doc_id % 4 != 1) for r in held_out) >= 0.97 * len(held_out)
    assert rate_quality(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0


def test_environment_names_the_vocabulary():
    assert os.path.exists(default_vocabulary())


def test_few_ids_need_a_small_map(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    known = rows.where("doc % 20 = 0")
    found, others = (sorted(r.doc for r in part.where("doc IS NOT NULL").collect()) for part in split_by_ids(rows, "doc", known))
    assert sorted(found + others) == list(range(20_000))
    assert set(range(0, 20_000, 20)) <= set(found) and len(found) < 2_500
    words = np.zeros(ID_WORDS, np.int64)
    words[::1024] = 1
    assert len(fold_words(words)) <= 1024
    assert len(fold_words(np.full(ID_WORDS, -1))) == ID_WORDS
