"""Exact quantiles and running totals against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators.quantiles import exact_quantiles, running_totals
from loanrisk.operators.sampling import stratified_sample

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=500), np.full(300, 2.5), rng.integers(0, 5, 200)])
    groups = ["a"] * 600 + ["b"] * 399 + [None]
    rows = [(g, float(v)) for g, v in zip(groups, vals)] + [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    out = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, ["g"], buckets=7).collect()}
    assert set(out) == {"a", "b", None}                       # no values: absent
    for g, sel in (("a", slice(0, 600)), ("b", slice(600, 999))):
        expect = np.quantile(vals[sel], PROBS)
        got = [out[g][f"q{i}"] for i in range(len(PROBS))]
        assert got == pytest.approx(list(expect), rel=1e-12, abs=1e-12)
        assert out[g]["n"] == len(vals[sel])


def test_running_totals_strict_rank(spark):
    rows = [(k, float(v), 1) for k, v in [("x", 3), ("x", 1), ("x", 2), ("y", 5), ("x", 2)]]
    df = spark.createDataFrame([(k, v, w, i) for i, (k, v, w) in enumerate(rows)],
                               "k string, v double, w int, id int")
    out = running_totals(df, "v", ["w"], ["k"], buckets=3, tiebreak=["id"]).collect()
    ranks = sorted((r["k"], r["v"], r["w_before"], r["w_total"]) for r in out)
    assert ranks == [("x", 1.0, 0, 4), ("x", 2.0, 1, 4), ("x", 2.0, 2, 4), ("x", 3.0, 3, 4),
                     ("y", 5.0, 0, 1)]


def test_stratified_sample_exact_and_stable(spark):
    rows = [(f"{i:06d}", 1 if i % 7 == 0 else (None if i % 50 == 1 else 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "loan_id string, default_flag int")
    a = stratified_sample(df, 300, ["default_flag"], "loan_id", seed=3)
    b = stratified_sample(df.repartition(11), 300, ["default_flag"], "loan_id", seed=3)
    counts = {r[0]: r[1] for r in a.groupBy("default_flag").count().collect()}
    sizes = {r[0]: r[1] for r in df.groupBy("default_flag").count().collect()}
    assert counts == {k: (300 * v) // 3000 for k, v in sizes.items()}
    assert sorted(r[0] for r in a.select("loan_id").collect()) == \
        sorted(r[0] for r in b.select("loan_id").collect())
    plain = stratified_sample(df, 123, [], "loan_id", seed=1)
    assert plain.count() == 123
    allrows = stratified_sample(df, 10_000, ["default_flag"], "loan_id")
    assert allrows.count() == 3000
    assert allrows.select(F.countDistinct("loan_id")).first()[0] == 3000
