"""How loans end or recover, on a few loans whose figures are worked out by hand."""

from datetime import date

import pytest

from loanrisk.operators import models as M
from loanrisk.operators.month_end import current_ltv, underwater_share
from loanrisk.operators.movement import cure_rates, delinquency_forecast
from loanrisk.operators.vintage import competing_risk_curves
from loanrisk.plans.tail import load_macro_file
from loanrisk.sources.tables import PANEL_SCHEMA, TABLE_SCHEMAS


def _month(i):
    return date(2006 + i // 12, i % 12 + 1, 1)


def _panel(spark, rows):
    """Rows of (loan, month number from 2006-01 on, status, exit code, other fields), each stored twice."""
    blank = dict.fromkeys(PANEL_SCHEMA.names)
    full = [tuple({**blank, "loan_id": loan, "monthly_reporting_period": _month(m), "current_loan_delinquency_status": status,
                   "zero_balance_code": code, "vintage_quarter": "2006Q1", "origination_date": _month(0), **more}.values())
            for loan, m, status, code, more in rows]
    return spark.createDataFrame(full[::-1] + full, PANEL_SCHEMA)


def test_cures_within_each_horizon(spark):
    rows = [("four", 1, 3, None, {}), ("four", 2, 4, None, {}), ("four", 5, 0, None, {}), ("four", 6, 3, None, {}),
            ("gone", 1, 5, None, {}), ("gone", 2, None, None, {}),                          # vanishes: observed, never cured
            ("paid", 0, 0, None, {}), ("paid", 1, 3, None, {}), ("paid", 2, 0, "01", {}),   # a payoff is no cure
            ("late", 10, 3, None, {}), ("late", 11, 0, None, {}),                           # watched for three months only
            ("fine", 13, 2, None, {}), ("next", 1, 3, None, {"vintage_quarter": "2006Q2"})]
    found = {(r.vintage_quarter, r.horizon_months): tuple(r)[2:] for r in cure_rates(_panel(spark, rows)).collect()}
    assert found == {("2006Q1", 3): (4, 4, 1, 0.25), ("2006Q1", 6): (4, 3, 1, 1 / 3), ("2006Q1", 12): (4, 3, 1, 1 / 3),
                     **{("2006Q2", h): (1, 1, 0, 0.0) for h in (3, 6, 12)}}
    unwatched = {r.horizon_months: (r.observed, r.cure_rate) for r in cure_rates(_panel(spark, rows[9:11])).collect()}
    assert unwatched == {3: (0, None), 6: (0, None), 12: (0, None)}


def test_competing_risks_of_five_loans(spark):
    good, none = {"borrower_credit_score": 790.0}, {}
    rows = [("default", 1, 0, None, good), ("default", 2, 3, None, good), ("default", 3, 0, "01", good),
            ("paid", 1, 0, None, good), ("paid", 3, 0, "01", good),         # a month without a row counts as at risk
            ("both", 1, 0, None, none), ("both", 3, 3, "01", none),         # both in one month: a default
            ("censored", 0, 0, None, good), ("censored", 1, 0, None, good), ("censored", 2, 0, None, good),
            ("late", 2, 0, None, none), ("late", 5, 0, None, none),
            ("undated", 1, 3, None, {"origination_date": None})]
    found = {(r.fico_bucket, r.month): tuple(r)[2:] for r in competing_risk_curves(_panel(spark, rows)).collect()}
    after2, after3 = 4 / 5, 4 / 5 * (1 - 2 / 3)
    want = {1: (4, 0, 0, 0, 0, 1), 2: (5, 1, 0, 1 / 5, 0, after2), 3: (3, 1, 1, 1 / 5 + after2 / 3, after2 / 3, after3),
            4: (1, 0, 0, 1 / 5 + after2 / 3, after2 / 3, after3), 5: (1, 0, 0, 1 / 5 + after2 / 3, after2 / 3, after3)}
    assert {m: v for (b, m), v in found.items() if b == "ALL"} == {m: pytest.approx(v) for m, v in want.items()}
    (band,) = {b for b, _ in found} - {"ALL"}
    assert found[band, 2] == pytest.approx((3, 1, 0, 1 / 3, 0, 2 / 3)) and found[band, 3] == pytest.approx((1, 0, 1, 1 / 3, 2 / 3, 0))
    assert len(found) == 8


def test_forecast_multiplies_the_latest_rates(spark):
    upb = {"current_actual_upb": 100.0}
    rows = [("a", 12, 0, None, upb), ("a", 13, 1, None, upb), ("b", 12, 0, None, upb), ("b", 13, 0, None, upb),
            ("c", 12, 1, None, upb), ("c", 13, 0, "01", {}), ("d", 12, 1, None, upb), ("d", 13, 3, None, {}),
            ("old", 0, 0, None, upb), ("old", 1, 0, "02", {}),                       # a year too old to count
            ("gap", 11, 0, None, upb), ("gap", 13, None, None, upb)]                 # no pair of months, no state
    found = {(r.forecast_month, r.state): tuple(r)[2:] for r in delinquency_forecast(_panel(spark, rows)).collect()}
    # current: half stay, half fall behind; 30: half prepay, half reach 90+; 90+ keeps its loan
    want = {0: {"current": 1, "30": 1, "90+": 1, "prepaid": 0}, 1: {"current": .5, "30": .5, "90+": 1.5, "prepaid": .5},
            2: {"current": .25, "30": .25, "90+": 1.75, "prepaid": .75}}
    for ahead, loans in want.items():
        for state in ("current", "30", "60", "90+", "prepaid", "default_exit", "other_exit"):
            n, balance, share = found[_month(13 + ahead), state]
            held_unpaid = 100 * (n - (state == "90+"))  # the loan in 90+ has no known balance
            assert (n, balance, share) == pytest.approx((loans.get(state, 0), held_unpaid, loans.get(state, 0) / 3))
    assert len(found) == 13 * 7 and sum(v[0] for (m, _), v in found.items() if m == _month(25)) == pytest.approx(3)
    assert delinquency_forecast(_panel(spark, [])).count() == 0


def test_current_loan_to_value_follows_the_index(spark):
    home = {"original_upb": 80.0, "original_ltv": 80.0}
    rows = [("a", 0, 0, None, {**home, "current_actual_upb": 80.0}), ("a", 1, 0, None, {"current_actual_upb": 78.0}),
            ("b", 1, 0, None, {**home, "current_actual_upb": 20.0}), ("b", 2, 0, "01", {}),
            ("c", 1, 0, None, {**home, "original_ltv": 0.0, "current_actual_upb": 5.0}), ("d", 1, 0, None, home),
            ("e", 1, 0, None, {**home, "current_actual_upb": 5.0, "origination_date": date(1990, 1, 1)})]
    macro = spark.createDataFrame([(_month(0), 200.0), (_month(1), 150.0)], "month date, hpi_national double")
    found = [tuple(r) for r in underwater_share(current_ltv(_panel(spark, rows), macro)).orderBy("monthly_reporting_period").collect()]
    assert found == [(_month(0), 1, 1, 80.0, pytest.approx(80), 0, 0.0),
                     (_month(1), 5, 2, 98.0, pytest.approx((104 + 20 / 0.75) / 2), 1, pytest.approx(78 / 98))]


def test_effect_of_a_step_is_the_difference_of_two_predictions(spark):
    model = M.LinearLgd(("original_ltv", "borrower_credit_score", "is_condo"), 0.3,
                        {"original_ltv": 0.004, "borrower_credit_score": -0.0005, "is_condo": 0.02})
    found = {r.feature: tuple(r)[2:] for r in model.effects(spark).collect()}
    loan = {"original_ltv": 80.0, "borrower_credit_score": 700.0, "is_condo": 1.0}
    raised = [loan, {**loan, "original_ltv": 81.0}, {**loan, "borrower_credit_score": 710.0}]
    own, ltv, score = (r[0] for r in spark.createDataFrame([tuple(x.values()) for x in raised], list(loan)).select(model.predictor()).collect())
    assert found == {"is_condo": (1, None, None), "original_ltv": (2, 1.0, pytest.approx(ltv - own)),
                     "borrower_credit_score": (3, 10.0, pytest.approx(score - own))}


def test_macro_history_is_saved_once_and_then_read(spark, tmp_out):
    kind, table = TABLE_SCHEMAS["macro_observations"], tmp_out + "/{}/macro_observations.parquet"
    spark.createDataFrame([("gdp", _month(0), 0.1 + 0.2), ("unemployment_rate", _month(2), 5.0)], kind).write.parquet(table.format("full"))
    spark.createDataFrame([], kind).write.parquet(table.format("none"))
    path = tmp_out + "/history.csv"
    with pytest.warns(UserWarning, match="no macro file"):
        assert load_macro_file(spark, tmp_out + "/none", path).count() == 0
    first = load_macro_file(spark, tmp_out + "/full", path).collect()
    assert len(first) == 3 and load_macro_file(spark, tmp_out + "/none", path).collect() == first
    with open(tmp_out + "/own.csv", "w") as f:
        f.write("gdp,other,unemployment_rate,gdp\n2006-01-01,x,high,7.5\n")
    row = load_macro_file(spark, tmp_out + "/none", tmp_out + "/own.csv").first()
    assert (row.month, row.unemployment_rate, row.gdp, row.cpi_index) == (_month(0), None, 7.5, None)
