"""Whole jobs on the small tables, against models and totals worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from loanrisk.operators.ecl import weighted_ecl
from loanrisk.operators.models import LinearLgd, Scorecard
from loanrisk.plans import inputs, loans, models, publish, reserves, stress, tail


def _pd(score):
    z = -3.0 if score is None else -2.5 if score <= 700 else -3.5
    return 1 / (1 + math.exp(-z))


def test_dashboard_totals_count_every_loan(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/loan_months.parquet").select("loan_id").distinct().count()
    out = reserves.dashboard_extracts(spark, small_dir)
    assert out.where("table = 'portfolio_totals' AND metric = 'loans'").first()["value"] == n
    bands = out.where("table = 'fico_summary' AND metric = 'loans'").agg(F.sum("value")).first()[0]
    assert 0 < bands <= n


def test_stress_run_and_simulated_losses(spark, small_dir):
    run = {r.scenario: r for r in stress.stress_test_run(spark, small_dir).collect()}
    alone = {r.scenario: r for r in stress.stress_summary(spark, small_dir).collect()}
    assert {s: r.total_loss for s, r in run.items()} == pytest.approx({s: r.total_loss for s, r in alone.items()})
    assert all(r.peak_quarter for r in run.values())
    risk = tail.simulated_tail_risk(spark, small_dir, n=500).first()
    assert 0 < risk["mean"] < risk["var_99"] <= risk["var_999"] and risk["es_99"] >= risk["var_99"]


def test_valuation_by_a_stored_seasoning_curve(spark, small_dir, tmp_out):
    loans.fit_seasoning_curve(spark, small_dir, tmp_out + "/curve")
    curve = loans.stored_seasoning(spark, tmp_out + "/curve")
    rows = reserves.pd_term_structure(spark, small_dir, tmp_out + "/curve").where("month IN (1, 2, 30) AND hazard < 0.05").collect()
    scores = {r.loan_id: r.pd_12m for r in loans.rule_scores_loans(spark, small_dir).collect()}
    assert len(rows) > 100 and all(r.hazard == pytest.approx(scores[r.loan_id] * curve[r.month] / 9.7) for r in rows)
    fixed, fitted = (reserves.lifetime_ecl(spark, small_dir, seasoning_path=p).agg(F.sum("ecl_dollars")).first()[0]
                     for p in (None, tmp_out + "/curve"))
    assert fitted > 0 and fitted != pytest.approx(fixed, rel=1e-3)


def test_published_files_hold_the_single_results_from_one_read_of_the_panel(spark, small_dir, monkeypatch):
    reads, read = [], inputs.panel
    monkeypatch.setattr(inputs, "panel", lambda *args: reads.append(args) or read(*args))
    files = {r.file_name: (r.data_rows, r.total) for r in publish.publish_result_files(spark, small_dir).collect()}
    assert len(reads) == 1
    path = stress.stress_loss_path(spark, small_dir)
    alone = {"ecl_summary.csv": (reserves.scenario_weighted_ecl(spark, small_dir), "total_ecl"),
             "stress_test_summary.csv": (stress.stress_summary(spark, small_dir), "total_loss"),
             "mc_risk_metrics.csv": (tail.tail_risk(spark, small_dir), "mean"),
             "mc_sensitivity.csv": (tail.macro_sensitivity(spark, small_dir), "loss"),
             "stress_baseline_quarterly.csv": (path.where("scenario = 'baseline'"), "quarterly_loss")}
    for name, (result, figure) in alone.items():
        assert files[name] == pytest.approx(tuple(result.agg(F.count("*"), F.sum(figure)).first())), name
    assert len(files) == 4 + path.select("scenario").distinct().count()


def test_weights_that_do_not_sum_to_one_warn(spark):
    summary = spark.createDataFrame([("baseline", 1, 10.0, 2.0, 0.2, 0.1, 0.1, 2.0, 2.0)],
                                    "scenario string, loans long, total_balance double, total_ecl double, ecl_rate double, mean_pd double, "
                                    "mean_lgd double, mean_ecl double, median_ecl double")
    with pytest.warns(UserWarning, match="sum to 0.5"):
        assert weighted_ecl(summary, {"baseline": 0.5}).where("scenario = 'weighted'").first().total_ecl == 1.0
