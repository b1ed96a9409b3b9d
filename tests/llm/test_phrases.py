"""Phrases and their counts against plain versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from loanrisk.llm import phrases
from loanrisk.llm.count_automaton import CountAutomaton, sum_grams
from loanrisk.llm.phrases import mine_phrases

KIND = "doc_id long, text string, lang string, words string, code string, n string, range string"


def _mine(rows, least, top):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            w = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(w)
            for k in range(1, 5):
                count.update((lang or "und", *w[i:i + k]) for i in range(len(w) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *w), a in candidates.items():
        if any(q[0] == lang and len(q) - 1 > len(w) and 100 * b >= 80 * a and any(list(q[i:i + len(w)]) == w for i in range(1, len(q)))
               for q, b in candidates.items()):
            continue
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(w))
                             for l, r in [(count[lang, *w[:k]], count[lang, *w[k:]])])
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return [(lang, i, p.decode(), -a, l, r, total[lang], -s) for lang, found in out.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("top, bits", [(2000, 1 << 12), (7, 1 << 27)])
def test_phrases(spark, monkeypatch, top, bits):
    # few bits, so that rare pairs share them with frequent ones; small ranges and tasks
    for name, value in {"MAP_BITS": bits, "TASK_GRAMS": 500, "RANGE_TOKENS": 2000}.items():
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(4)
    common = ["New york", "as well as", "é", "ß the", "of the", "in spite of the", "the", "of", "a", "United states of america"]
    rows = []
    for i in range(300):
        said = rng.choices(common + [f"word{i % 40}", "x" * (i % 30 + 1)], k=rng.randint(1, 60))
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for w in said), rng.choice(["en", "en", "fr", None])))
    rows += [(900, None, "en"), (901, "", None), (902, " . , ", "xx"), (903, "of the " * 30_000, "fr"), (904, "of the", "one")]
    found = mine_phrases(spark.createDataFrame([(*r, "x", "y", "z", "r") for r in rows], KIND), least=10, top=top)
    want = _mine(rows, 10, top)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 20


def test_phrases_of_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], KIND)).count() == 0


def test_automaton_counts_and_shares_states():
    rng = np.random.default_rng(0)
    for size, kinds in [(0, 1), (1, 1), (300, 3), (400, 9)]:
        grams = rng.integers(1, kinds + 1, (size, 4)).astype(np.uint64) * np.uint64(2**60 + 7)
        grams[np.arange(4) >= rng.integers(1, 5, size)[:, None]] = 0
        n = rng.integers(1, 4, size)
        whole, starts = Counter(), Counter()
        for gram, count in zip(grams.tolist(), n.tolist()):
            whole[tuple(gram)] += count
            for k in range(1, 5):
                if gram[k - 1]:
                    starts[(*gram[:k], *[0] * (4 - k))] += count
        automaton = CountAutomaton.from_bytes(CountAutomaton.of_grams(*sum_grams(grams, n)).to_bytes())
        as_counts = lambda found: dict(zip(map(tuple, found[0].tolist()), found[1].tolist()))
        assert as_counts(automaton.grams()) == whole
        assert as_counts(automaton.grams(3, prefixes=True)) == {g: c for g, c in starts.items() if c >= 3}
        asked = np.array([*starts, (5, 0, 0, 0), (2**60 + 7, 5, 0, 0)], np.uint64)
        assert automaton.counts(asked).tolist() == [*starts.values(), 0, 0]
    alike = np.array([[a, b, 9, 0] for a in range(1, 50) for b in (7, 8)], np.uint64)
    assert len(CountAutomaton.of_grams(alike, np.ones(len(alike), np.int64)).levels[1].word) == 2
