"""Recalibration triggers against plain versions of each measure on made-up scores."""

from datetime import date

import numpy as np
import pytest

from loanrisk.operators.monitoring import recalibration_triggers

KIND = "vintage_quarter string, data_split string, pd_12m double, default_flag int, lgd double, lgd_predicted double"


def _auc(rows):
    good, bad = [r[2] for r in rows if not r[3]], [r[2] for r in rows if r[3]]
    return np.mean([(b > g) + (b == g) / 2 for b in bad for g in good]) if good and bad else None


def _psi(base, current):
    edges = np.unique(np.quantile(base, np.linspace(0, 1, 11)))
    share = lambda x: np.maximum(np.bincount(np.searchsorted(edges[1:-1], x, "right"), minlength=len(edges) - 1) / len(x), 0.0001)
    b, c = share(base), share(current)
    return ((c - b) * np.log(c / b)).sum()


def _calibration(rows):
    score, bad = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    edges = np.unique(np.quantile(score, np.linspace(0, 1, 11)))
    bins = np.searchsorted(edges[1:-1], score, "left")
    return max(abs(bad[bins == b].mean() / score[bins == b].mean() - 1) for b in set(bins))


def test_triggers_per_quarter(spark):
    rng = np.random.default_rng(4)
    loans = lambda quarter, split, n, low: [
        (quarter, split, round(low + rng.uniform(0, 0.3), 2), int(rng.uniform() < 0.3), float(rng.uniform(0.2, 0.6)), 0.4) for _ in range(n)]
    train = loans("2004Q1", "train", 60, 0.0) + loans("2005Q4", "train", 40, 0.1)
    later = {"2006Q1": loans("2006Q1", "validation", 50, 0.2),
             "2007Q2": [r[:4] + (None, 0.4) for r in loans("2007Q2", "test", 30, 0.0)],
             "2007Q4": [("2007Q4", "test", 0.1, 0, None, 0.4)] * 3}  # one class, no known loss
    macro = spark.createDataFrame([(date(2005, 9, 1), 4.0), (date(2006, 3, 1), 6.5), (date(2006, 12, 1), 5.0), (date(2007, 6, 1), 3.0)],
                                  "month date, unemployment_rate double")
    scored = spark.createDataFrame(train + sum(later.values(), []), KIND)
    found = {(r.vintage_quarter, r.trigger): r for r in recalibration_triggers(scored, macro).collect()}
    assert len(found) == 5 * len(later)
    change = {"2006Q1": 2.5, "2007Q2": 2.0, "2007Q4": None}
    for quarter, rows in later.items():
        known = [r[4] for r in rows if r[3] and r[4] is not None]
        auc = _auc(rows)
        want = {"psi": _psi([r[2] for r in train], [r[2] for r in rows]), "calibration": _calibration(rows),
                "auc_drop": None if auc is None else _auc(train) - auc,
                "lgd_bias": abs(0.4 / np.mean(known) - 1) if known else None, "unemployment_change": change[quarter]}
        limits = {"psi": 0.25, "calibration": 0.2, "auc_drop": 0.03, "lgd_bias": 0.1, "unemployment_change": 2.0}
        for trigger, value in want.items():
            r = found[quarter, trigger]
            assert r.value == (None if value is None else pytest.approx(value, abs=1e-9)), (quarter, trigger)
            assert (r.limit, r.breached) == (limits[trigger], int(value is not None and value > limits[trigger]))
    assert found["2006Q1", "unemployment_change"].breached and not found["2007Q2", "unemployment_change"].breached


def test_no_later_loans_give_no_rows(spark):
    macro = spark.createDataFrame([], "month date, unemployment_rate double")
    assert recalibration_triggers(spark.createDataFrame([("2004Q1", "train", 0.1, 0, None, 0.2)], KIND), macro).count() == 0
    assert recalibration_triggers(spark.createDataFrame([], KIND), macro).count() == 0
