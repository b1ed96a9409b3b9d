"""Vector operators against plain versions over all pairs. All vectors are made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest

from loanrisk.llm import hard_negatives
from loanrisk.llm.hard_negatives import mine_hard_negatives
from loanrisk.llm.residue import ResidueMatrix, inner_products

KIND = "vec_id long, embedding array<double>, label int, size string, tile string, score string"


@pytest.mark.parametrize("high, terms", [(1, 3), (300, 64), (2**20, 700), (2**28, 9), (5, 0)])
def test_products_modulo_primes_are_exact(high, terms):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-high, high + 1, (20, terms)), rng.integers(-high, high + 1, (30, terms))
    a[0], b[0] = high, -high
    found = inner_products(ResidueMatrix(a.astype(float)), ResidueMatrix(b.astype(float)))
    assert (found == a @ b.T).all()


def test_products_beyond_64_bits_are_refused():
    big = ResidueMatrix(np.full((1, 4), 2.0**31))
    with pytest.raises(OverflowError):
        inner_products(big, big)


def _mine(rows, asked, k=5):
    """All pairs, in whole numbers of any size."""
    q = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
         if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i in asked & q.keys():
        mine, label = q[i]
        score = sorted((-sum(a * b for a, b in zip(mine, v)), j) for j, (v, _) in q.items() if j != i and len(v) == len(mine))
        for top, j in [x for x in score if q[x[1]][1] == label][:k]:
            near = [(-s, n) for s, n in score if q[n][1] != label and 80 * -top <= 100 * -s <= 100 * -top][:k]
            out |= {(i, j, r, n, -top, s) for r, (s, n) in enumerate(near, 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 400)
    monkeypatch.setattr(hard_negatives, "BLOCK_SCORES", 300)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) / 2 + (i % 3)).round(2).tolist(), int(rng.integers(0, 3))) for i in range(240)]
    rows += [(300 + i, rows[5][1], i % 2) for i in range(60)]  # copies in a third of the rows of two labels
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0]]
    rows += [(400 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (510, [1.5, 2.0], 2), (511, [1.0, 2.5], 1)]
    asked = {i for i, _, _ in rows if i % 10 == 0}
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], KIND)
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0"))
    got = Counter(map(tuple, found.collect()))
    want = _mine(rows, asked)
    assert max(got.values()) == 1 and set(got) == want and len(want) > 100


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], KIND)
    assert mine_hard_negatives(table, table).count() == 0
