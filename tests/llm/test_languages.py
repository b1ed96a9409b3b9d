"""Language identification on made-up languages: words of syllables that only partly differ."""

import random

import numpy as np
import pytest

from loanrisk.llm import languages
from loanrisk.llm.languages import fit_languages, identify_languages, sequences

KIND = "doc_id long, text string, lang string, text_ string, letters_ string, score string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ré", "su"], "bb": ["ka", "to", "lün", "gor", "eb"], "cc": ["ка", "то", "mi", "во", "ш"]}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))).capitalize() for _ in range(n))


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], KIND)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang, 80), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    return fit_languages(_frame(spark, rows + [(900, None, "aa"), (901, "lost", None), (902, "", "bb")]))


def test_held_out_texts_and_mixtures(spark, model):
    rng = random.Random(8)
    rows = [(i, _text(rng, lang, n), lang) for i, (lang, n) in enumerate((x, n) for x in SYLLABLES for n in (15, 60, 2000))]
    mixed = [(100 + i, _text(rng, a, 300) + "\n" + _text(rng, b, 150), a) for i, (a, b) in enumerate([("aa", "bb"), ("cc", "aa"), ("bb", "cc")])]
    found = {r.doc_id: r for r in identify_languages(_frame(spark, rows + mixed), model).collect()}
    for i, _, lang in rows:
        assert found[i].lang_pred == lang and [x.lang for x in found[i].languages] == [lang]
    for (i, text, lang), other in zip(mixed, ["bb", "aa", "cc"]):
        assert [x.lang for x in found[i].languages] == [lang, other]
        assert found[i].score == pytest.approx(len(text.split("\n")[0].encode()) / len(text.encode()), abs=0.05)
        assert sum(x.share for x in found[i].languages) == pytest.approx(1, abs=1e-3)


def test_odd_texts_and_a_model_without_languages(spark, model):
    rows = [(0, None, "aa"), (1, "", None), (2, "12 — 34!", "aa"), (3, "m", "aa"), (4, "кавото " * 400_000, None), (5, None, "aa")]
    found = {r.doc_id: (r.lang_pred, len(r.languages)) for r in identify_languages(_frame(spark, rows), model).collect()}
    assert found.pop(3)[0] in SYLLABLES  # too short to tell, but not undetermined
    assert found == {0: ("und", 0), 1: ("und", 0), 2: ("und", 0), 4: ("cc", 1), 5: ("und", 0)}
    none = fit_languages(_frame(spark, []))
    assert [tuple(r)[1:3] for r in identify_languages(_frame(spark, [(1, "some text", None)]), none).collect()] == [("und", 0.0)]
    assert identify_languages(_frame(spark, []), model).count() == 0


def test_sequences_do_not_depend_on_neighbours_or_steps(monkeypatch):
    texts = ["Ab, cd!  ", "", " xé yz", "a", "the  end of it"]
    raw = [t.encode() for t in texts]
    at = np.cumsum([0, *map(len, raw)])
    whole = sequences(np.frombuffer(b"".join(raw), np.uint8), at)
    monkeypatch.setattr(languages, "_STEP", 3)
    for i, t in enumerate(raw):
        row, cell, uses = sequences(np.frombuffer(t, np.uint8), np.array([0, len(t)]))
        mine = whole[0] == i
        assert cell.tolist() == whole[1][mine].tolist() and uses.tolist() == whole[2][mine].tolist()
