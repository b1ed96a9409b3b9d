"""Stress multipliers and paths, scenario multipliers, tail risk, simulation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import stress as St
from loanrisk.operators import tail as Tl

PATH_COLS = ("scenario string, quarter string, unemployment_rate double, house_price_index double, "
             "real_gdp_growth double")


def _paths(spark):
    rows = [("baseline", "2025Q1", 4.0, 100.0, 2.0), ("baseline", "2025Q2", 4.0, 101.0, 2.0),
            ("adverse", "2025Q1", 5.0, 95.0, -2.0), ("adverse", "2025Q2", 6.0, 90.0, None),
            ("adverse", "2025Q3", 6.0, 90.0, -1.0)]
    return spark.createDataFrame(rows, PATH_COLS)


def test_multipliers_pair_with_last_baseline_step(spark):
    m = {(r["scenario"], r["quarter"]): r for r in St.stress_multipliers(_paths(spark)).collect()}
    a3 = m[("adverse", "2025Q3")]
    assert a3["step"] == 3
    assert a3["pd_multiplier"] == pytest.approx(1 + 0.25 * 2 + 0.05 * 1)
    assert a3["lgd_multiplier"] == pytest.approx(1 + 0.015 * (100 * (1 - 90 / 101)))
    assert m[("adverse", "2025Q2")]["pd_multiplier"] == pytest.approx(1.5)     # NULL GDP adds nothing
    assert m[("baseline", "2025Q1")]["pd_multiplier"] == 1.0
    peak = {r["scenario"]: r["quarter"] for r in St.peak_quarter(St.stress_multipliers(_paths(spark))).collect()}
    assert peak["adverse"] == "2025Q3" and peak["baseline"] == "2025Q1"      # ties: earliest


def test_loss_path_matches_per_loan_loop(spark):
    rng = np.random.default_rng(2)
    loans = [(float(p), float(l), float(b)) for p, l, b in
             zip(rng.uniform(0, 0.6, 50), rng.uniform(0.1, 0.9, 50), rng.uniform(1e5, 5e5, 50))]
    loans.append((0.5, 0.9, None))
    scored = spark.createDataFrame(loans, "pd_12m double, lgd_predicted double, original_upb double")
    mult = St.stress_multipliers(_paths(spark))
    path = {(r["scenario"], r["quarter"]): r for r in St.stress_loss_path(scored, mult).collect()}
    for r in mult.collect():
        el = sum(min(p * r["pd_multiplier"], 0.99) * min(l * r["lgd_multiplier"], 1.0) * (b or 0.0)
                 for p, l, b in loans) / 4
        assert path[(r["scenario"], r["quarter"])]["quarterly_loss"] == pytest.approx(el, rel=1e-12)
    cum = [path[("adverse", q)]["cumulative_loss"] for q in ("2025Q1", "2025Q2", "2025Q3")]
    q = [path[("adverse", q)]["quarterly_loss"] for q in ("2025Q1", "2025Q2", "2025Q3")]
    assert cum == pytest.approx(list(np.cumsum(q)))


def test_scenario_multipliers_known_values(spark):
    draws = spark.createDataFrame([(1, 12.0, 0.0, None), (2, 4.3, -30.0, 1.0), (3, 40.0, -300.0, -50.0)],
                                  "scenario_id long, unemployment_rate double, hpi_change_annual double, "
                                  "gdp_growth_annual double")
    m = {r["scenario_id"]: r for r in Tl.scenario_multipliers(draws).collect()}
    assert m[1]["pd_multiplier"] == pytest.approx(2.925)
    assert m[2]["lgd_multiplier"] == pytest.approx(1.45)
    assert m[3]["pd_multiplier"] == 5.0 and m[3]["lgd_multiplier"] == 3.0


def test_tail_risk_matches_numpy(spark):
    rng = np.random.default_rng(4)
    losses = rng.lognormal(size=1000)
    df = spark.createDataFrame([(float(v), 1e4) for v in losses],
                               "portfolio_loss double, total_balance double")
    r = Tl.tail_risk(df).first()
    var99 = np.quantile(losses, 0.99)
    assert r["var_99"] == pytest.approx(var99)
    assert r["var_999"] == pytest.approx(np.quantile(losses, 0.999))
    assert r["es_99"] == pytest.approx(losses[losses >= var99].mean())
    assert r["std"] == pytest.approx(losses.std())
    assert r["p50"] == pytest.approx(np.median(losses))
    assert r["mean_rate"] == pytest.approx(losses.mean() / 1e4)


def test_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "portfolio_loss double")
    h = {r["bin"]: r for r in Tl.loss_histogram(df, bins=5).collect()}
    assert [h[i]["count"] for i in range(1, 6)] == [2, 2, 1, 0, 1]
    assert h[5]["upper"] == 10.0
    flat = Tl.loss_histogram(spark.createDataFrame([(3.0,)] * 4, "portfolio_loss double")).collect()
    assert len(flat) == 1 and flat[0]["count"] == 4


def test_simulation_is_deterministic_and_moments_match(spark):
    moments = spark.createDataFrame(
        [(a, b, c, m, s, 100) for a, b, c, m, s in [
            ("unemployment_rate", "unemployment_rate", 1.0, 6.0, 2.0),
            ("unemployment_rate", "hpi_change_annual", -0.6, 6.0, 2.0),
            ("unemployment_rate", "gdp_growth_annual", -0.5, 6.0, 2.0),
            ("hpi_change_annual", "unemployment_rate", -0.6, 1.0, 5.0),
            ("hpi_change_annual", "hpi_change_annual", 1.0, 1.0, 5.0),
            ("hpi_change_annual", "gdp_growth_annual", 0.4, 1.0, 5.0),
            ("gdp_growth_annual", "unemployment_rate", -0.5, 2.0, 1.5),
            ("gdp_growth_annual", "hpi_change_annual", 0.4, 2.0, 1.5),
            ("gdp_growth_annual", "gdp_growth_annual", 1.0, 2.0, 1.5)]],
        "var_a string, var_b string, corr double, mean_a double, std_a double, n long")
    n = 20000
    a = Tl.simulate_scenarios(spark, moments, n, seed=9)
    b = Tl.simulate_scenarios(spark, moments, n, seed=9).repartition(13)
    assert a.exceptAll(b).count() == 0
    x = np.array([[r[1], r[2], r[3]] for r in a.orderBy("scenario_id").collect()])
    assert abs(x[:, 0].mean() - 6.0) < 4 * 2.0 / np.sqrt(n)
    assert abs(np.corrcoef(x[:, 0], x[:, 2])[0, 1] + 0.5) < 4 / np.sqrt(n) + 0.01
    assert x[:, 0].min() >= 2.0 and x[:, 1].max() <= 30.0
