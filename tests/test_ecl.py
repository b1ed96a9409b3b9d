"""Lifetime ECL, exposure schedule and PD term structure."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanrisk import config as C
from loanrisk.operators import ecl as E

COLS = ("loan_id string, original_upb double, original_interest_rate double, "
        "original_loan_term double, pd_12m double, lgd_predicted double")


def _loans(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_known_values(spark):
    rows = [("a", 200000.0, 6.0, 360.0, 0.10, 0.40), ("b", 200000.0, 6.0, 360.0, 0.20, 0.40),
            ("c", 200000.0, 6.0, 360.0, 0.10, 0.60), ("d", 200000.0, 6.0, 360.0, 0.90, 0.40),
            ("e", 200000.0, 6.0, 360.0, 0.0, 0.40)]
    got = {r["loan_id"]: r["ecl_dollars"] for r in E.lifetime_ecl(_loans(spark, rows)).collect()}
    assert got["a"] == pytest.approx(36769.53, abs=0.01)
    assert got["b"] == pytest.approx(54155.27, abs=0.01)
    assert got["c"] == pytest.approx(55154.30, abs=0.01)
    assert got["d"] == pytest.approx(70878.86, abs=0.01)
    assert got["e"] == 0.0


def test_age_and_kernel_matches_fold(spark):
    rows = [("a", 200000.0, 6.0, 360.0, 0.10, 0.40, 300.0), ("b", 150000.0, 0.0, 180.0, 0.05, 0.3, 0.0),
            ("c", None, None, None, None, None, None), ("d", 90000.0, 7.5, 120.0, 0.3, 1.2, 119.0),
            ("e", 90000.0, 7.5, 240.0, 0.3, 0.5, 400.0)]
    df = spark.createDataFrame(rows, COLS + ", loan_age double")
    kern = {r["loan_id"]: r for r in E.lifetime_ecl(df, age="loan_age").collect()}
    fold = {r["loan_id"]: r for r in E.lifetime_ecl_fold(df, age="loan_age").collect()}
    assert kern["a"]["ecl_dollars"] == pytest.approx(5803.73, abs=0.01)
    for k in kern:
        assert kern[k]["ecl_dollars"] == pytest.approx(fold[k]["ecl_dollars"], rel=1e-9, abs=1e-6)
        assert kern[k]["current_balance"] == pytest.approx(fold[k]["current_balance"], abs=1e-6)
    assert kern["c"]["ecl_dollars"] == 0.0          # NULL balance and PD
    assert kern["e"]["ecl_dollars"] == 0.0          # matured


def test_linear_in_lgd(spark):
    rows = [("a", 250000.0, 5.0, 360.0, 0.07, 0.2), ("b", 250000.0, 5.0, 360.0, 0.07, 0.4)]
    got = {r["loan_id"]: r["ecl_dollars"] for r in E.lifetime_ecl(_loans(spark, rows)).collect()}
    assert got["b"] == pytest.approx(2 * got["a"], rel=1e-12)


def test_exposure_schedule(spark):
    df = _loans(spark, [("a", 200000.0, 6.0, 360.0, 0.1, 0.4), ("z", 1000.0, 6.0, 12.0, 0.1, 0.4)])
    rows = {(r["loan_id"], r["month"]): r["balance"] for r in E.exposure_schedule(df).collect()}
    assert rows[("a", 1)] == pytest.approx(199800.90, abs=0.01)
    assert rows[("a", 12)] == pytest.approx(197543.98, abs=0.01)
    assert rows[("z", 12)] == 0.0
    assert len(rows) == 24


def test_term_structure(spark):
    df = _loans(spark, [("a", 200000.0, 6.0, 360.0, 0.1, 0.4), ("b", 1.0, 6.0, 480.0, 0.99, 0.4)])
    ts = E.pd_term_structure(df)
    a = ts.filter("loan_id = 'a'").orderBy("month").collect()
    assert len(a) == 360
    assert a[0]["survival"] == 1.0
    assert sum(r["marginal_pd"] for r in a[:12]) == pytest.approx(0.095566, abs=1e-6)
    assert sum(r["marginal_pd"] for r in a) == pytest.approx(0.672842, abs=1e-6)
    b = ts.filter("loan_id = 'b'").collect()
    assert len(b) == 360                          # curve stops at 360
    assert max(r["hazard"] for r in b) == C.ECL.hazard_cap
    assert sum(r["marginal_pd"] for r in b) <= 1.0


def test_curve():
    s = C.seasoning_curve()
    assert len(s) == 360
    assert sum(s[:12]) == pytest.approx(9.7)
    assert sum(s[:60]) == pytest.approx(53.8)
    assert s[60] == pytest.approx(max(0.35 * math.exp(-0.005), 0.05))
    assert s[-1] == pytest.approx(max(0.35 * math.exp(-0.005 * 300), 0.05))


def test_weighted_ecl(spark):
    summary = spark.createDataFrame(
        [("baseline", 10, 1000.0, 115562224303.61, 0.1, 0.1, 0.1, 1.0, 1.0),
         ("adverse", 10, 1000.0, 221864575943.30, 0.2, 0.1, 0.1, 1.0, 1.0)],
        "scenario string, loans long, total_balance double, total_ecl double, ecl_rate double, "
        "mean_pd double, mean_lgd double, mean_ecl double, median_ecl double")
    w = E.weighted_ecl(summary).filter(F.col("scenario") == "weighted").first()
    assert w["total_ecl"] == pytest.approx(158083164959.49, abs=0.01)


def test_a_month_of_valuation_costs_no_powers(monkeypatch):
    """Growth and discounts advance month by month; powers are taken once per batch."""
    calls, power = [], np.power
    monkeypatch.setattr(np, "power", lambda *a, **k: calls.append(1) or power(*a, **k))

    def run(terms):
        calls.clear()
        n = len(terms)
        batch = pa.record_batch({"_bal": [1000.0] * n, "_rate": [6.0] * n, "_term": terms, "_age": [0.0] * n,
                                 "_pd": [0.1] * n, "_lgd": [0.4] * n})
        (out,) = E._ecl_batches(iter([batch]), np.asarray(C.seasoning_curve(360)), 0.05, None)
        return len(calls), out["ecl_dollars"].to_pylist()

    short, _ = run([12.0])
    long, mixed = run([24.0, 480.0, 361.0, 360.0, 1.0])
    assert long == short
    assert mixed == pytest.approx([run([t])[1][0] for t in (24.0, 480.0, 361.0, 360.0, 1.0)])


def test_loans_with_equal_pds_share_their_curves_in_order(spark):
    pds = [0.03, 0.01, 0.02, 0.01, 0.03, 0.02] * 20
    loans = _loans(spark, [(f"l{i}", 1000.0, 6.0, 24.0, p, 0.4) for i, p in enumerate(pds)])
    rows = E.pd_term_structure(loans.repartition(4)).where("month = 1").collect()
    assert len(rows) == len(pds)
    assert [r.hazard for r in rows] == sorted(r.hazard for r in rows)
