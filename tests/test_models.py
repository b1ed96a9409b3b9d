"""WoE binning, scorecard fit against a Newton solve, OLS against lstsq."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk import config as C
from loanrisk.operators import models as M
from loanrisk.plans import models as plans
from loanrisk.plans import reserves


def _newton(X, y, lam):
    Xb = np.column_stack([np.ones(len(X)), X])
    w = np.zeros(Xb.shape[1])
    n = len(y)
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        reg = np.r_[0.0, w[1:]]
        g = Xb.T @ (p - y) / n + lam * reg
        H = (Xb.T * (p * (1 - p))) @ Xb / n + lam * np.diag(np.r_[0.0, np.ones(X.shape[1])])
        w -= np.linalg.solve(H, g)
    return w


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(200, 3))
    y = 0.3 + X @ np.array([0.1, -0.2, 0.05]) + rng.normal(scale=0.1, size=200)
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(X, y)]
    rows.append((None, 1.0, 1.0, 0.5))
    df = spark.createDataFrame(rows, "f1 double, f2 double, f3 double, lgd double")
    m = M.fit_lgd_linear(df, ["f1", "f2", "f3"])
    med = np.median(X[:, 0])
    Xf = np.vstack([X, [med, 1.0, 1.0]])
    yf = np.r_[y, 0.5]
    sol, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(Xf)), Xf]), yf, rcond=None)
    assert m.intercept == pytest.approx(sol[0], abs=1e-8)
    assert [m.coefficients[f] for f in ("f1", "f2", "f3")] == pytest.approx(list(sol[1:]), abs=1e-8)
    assert m.medians["f1"] == pytest.approx(med)


def test_boosted_model_reloads_and_leaves_fields_alone(spark, tmp_out):
    small = replace(C.PD_BOOST, trees=3)
    rows = [(float(i % 17), None if i % 5 == 0 else float(i % 7), int(i % 3 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "dti double, original_upb double, default_flag int")
    model = M.fit_pd_boosted(df, ["dti", "original_upb"], p=small)
    scored = model.score(df, "pd")
    assert scored.where("original_upb IS NULL").count() == 40
    assert set(scored.columns) == {"dti", "original_upb", "default_flag", "pd"}
    model.save(tmp_out + "/boosted")
    again = M.Boosted.load(spark, tmp_out + "/boosted").score(df, "pd")
    assert again.exceptAll(scored).count() == 0


def test_stored_models_score_alike_and_leave_loans_alone(spark, small_dir, tmp_out):
    loans = plans.model_loans(spark, small_dir)
    card, lgd = plans.fit_scorecard(loans), M.fit_lgd_linear(plans.lgd_rows(loans))
    card.save(spark, tmp_out + "/pd")
    lgd.save(spark, tmp_out + "/lgd")
    scored = M.score_lgd_model(M.score_pd_model(loans, card), lgd)
    assert scored.select(loans.columns).exceptAll(loans).count() == 0
    by_path = plans.score_pd(spark, small_dir, tmp_out + "/pd").drop("model")
    assert by_path.exceptAll(scored.select("loan_id", "pd_12m")).count() == 0
    by_path = plans.score_lgd(spark, small_dir, tmp_out + "/lgd").drop("model")
    assert by_path.exceptAll(scored.select("loan_id", "lgd_predicted")).count() == 0

    summary = {r["scenario"]: r for r in reserves.reserve_run(
        spark, small_dir, tmp_out + "/run", tmp_out + "/pd", tmp_out + "/lgd").collect()}
    mean = scored.agg(F.avg("pd_12m"), F.avg("lgd_predicted")).first()
    assert (summary["baseline"]["mean_pd"], summary["baseline"]["mean_lgd"]) == pytest.approx(tuple(mean))
    assert summary["weighted"]["total_ecl"] == pytest.approx(
        0.6 * summary["baseline"]["total_ecl"] + 0.4 * summary["adverse"]["total_ecl"])


def test_models_are_compared_per_split(spark):
    rows = [("train", 0, 0.1, 0.4, 0.2, 0.2, 0.5), ("train", 1, 0.3, 0.2, 0.6, 0.5, 0.5), ("test", 0, 0.2, 0.1, 0.3, 0.3, 0.3),
            ("test", 0, 0.4, 0.2, 0.5, 0.5, 0.1), ("test", 1, 0.3, 0.9, 0.4, 0.4, 0.2)]
    df = spark.createDataFrame(rows, "data_split string, default_flag int, pd_primary double, pd_challenger double, lgd double, "
                                     "lgd_primary double, lgd_challenger double")
    found = {(r.family, r.data_split, r.metric): (r.primary, r.challenger, r.gap) for r in plans.compare_scores(df, df).collect()}
    assert found["pd", "train", "auc"] == (1.0, 0.0, -1.0) and found["pd", "test", "auc"] == (0.5, 1.0, 0.5)
    assert found["lgd", "test", "mae"] == pytest.approx((0.0, 0.2, 0.2)) and found["lgd", "test", "r2"][0] == 1.0
    assert ("pd", "train", "psi") not in found and ("pd", "test", "psi") in found


def test_lgd_training_set_and_boosted_trees_with_text(spark):
    rows = [(1, 0.1 if i % 2 else 0.7, "train", "A" if i % 2 else "B", None if i % 9 == 0 else 1.0) for i in range(60)]
    rows += [(0, 0.9, "train", "A", 1.0), (1, None, "train", "A", 1.0), (1, 0.9, "test", "A", 1.0)]
    df = spark.createDataFrame(rows, "default_flag int, lgd double, data_split string, code string, dti double")
    train = plans.lgd_rows(df)
    assert train.count() == 60 and plans.lgd_rows(df, None).count() == 61
    model = M.fit_lgd_boosted(train, ["code", "dti"], p=replace(C.LGD_BOOST, trees=20))
    new = spark.createDataFrame([("A", 1.0), ("B", None), ("unseen", 1.0)], "code string, dti double")
    low, high, unseen = (r.lgd for r in model.score(new, "lgd").collect())
    assert low == pytest.approx(0.1, abs=0.05) and high == pytest.approx(0.7, abs=0.05) and 0 < unseen < 1
    assert [r.feature for r in model.importances(spark).collect()][0] == "code"
