"""Portfolio reports against values worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loanrisk.operators.attribution import ecl_attribution
from loanrisk.operators.ecl import lifetime_ecl
from loanrisk.operators.movement import prepayment_speed, roll_rates
from loanrisk.plans import portfolio

PANEL = ("loan_id string, monthly_reporting_period date, current_loan_delinquency_status int, zero_balance_code string, "
         "vintage_quarter string, original_upb double, current_actual_upb double, current_interest_rate double, "
         "remaining_months_legal_maturity double")


def _row(loan, month, status, code=None, balance=None, rate=0.0, left=10.0):
    return loan, date(2006, month, 1), status, code, "2006Q1", 1000.0, balance, rate, left


def test_roll_rates(spark):
    rows = [_row("a", 1, 0), _row("a", 2, 1), _row("a", 2, 1), _row("a", 3, 2), _row("a", 5, 0),  # a gap at month 4
            _row("b", 1, 0), _row("b", 2, 0), _row("b", 3, None), _row("b", 4, 0),                # no state in month 3
            _row("c", 1, 0), _row("c", 2, 3, "01"), _row("c", 3, 0)]                              # nothing follows an exit
    got = {(r.reporting_month.month, r.from_state, r.to_state): (r.transitions, r.from_total, r.rate)
           for r in roll_rates(spark.createDataFrame(rows, PANEL)).collect()}
    third = pytest.approx(1 / 3)
    assert got == {(2, "current", "30"): (1, 3, third), (2, "current", "current"): (1, 3, third),
                   (2, "current", "exit"): (1, 3, third), (3, "30", "60"): (1, 1, 1.0)}


def test_prepayment_speed(spark):
    rows = [_row("a", 1, 0, balance=1000.0), _row("a", 2, 0, "01"), _row("a", 2, 0, "01"),
            _row("b", 1, 0), _row("b", 2, 0, balance=900.0),      # the original balance stands in
            _row("c", 1, 0, balance=0.0), _row("c", 2, 0, "01"),  # nothing left to prepay
            _row("d", 1, 0, balance=500.0, rate=None), _row("d", 2, 0, "09")]
    row, = prepayment_speed(spark.createDataFrame(rows, PANEL)).collect()
    assert (row.loans, row.prepaid_loans) == (3, 1)
    # a tenth of the first two balances is due in any case
    assert (row.balance, row.prepaid_balance) == pytest.approx((900 + 900 + 500, 900))
    assert row.smm == pytest.approx(900 / 2300) and row.cpr == pytest.approx(1 - (1400 / 2300) ** 12)


def test_ecl_attribution_splits_the_change(spark):
    kind = ("loan_key long, origination_date date, borrower_credit_score double, original_ltv double, original_upb double, "
            "interest_rate double, original_loan_term double, loan_age double, pd_12m double, lgd_predicted double")
    loan = lambda key, upb, pd, lgd: (key, date(2020, 1, 1), 700.0, 80.0, upb, 5.0, 360.0, None, pd, lgd)
    old = spark.createDataFrame([loan(1, 100.0, 0.01, 0.2), loan(1, 100.0, 0.01, 0.2), loan(2, 100.0, 0.01, 0.2)], kind)
    new = spark.createDataFrame([loan(1, 200.0, 0.02, 0.4), loan(3, 100.0, 0.01, 0.2)], kind)
    got = {r.dimension: r for r in ecl_attribution(old, new).collect()}
    value = lambda df: [r.ecl_dollars for r in lifetime_ecl(df, rate="interest_rate", age="loan_age").orderBy("pd_12m").collect()]
    unit, pd_up = value(spark.createDataFrame([loan(1, 100.0, 0.01, 0.2), loan(1, 100.0, 0.02, 0.2)], kind))
    total = got["total"]
    assert set(got) == {"total", "fico_bucket", "ltv_bucket", "origination_year"} and total.segment == "ALL"
    assert total.ecl_from == pytest.approx(2 * unit) and total.volume_effect == pytest.approx(0, abs=1e-9)
    assert total.pd_effect == pytest.approx(pd_up - unit) and total.lgd_effect == pytest.approx(pd_up)
    assert total.exposure_effect == pytest.approx(2 * pd_up)
    assert total.change == pytest.approx(total.ecl_to - total.ecl_from)


def test_coverage_and_backtest_add_up(spark, small_dir):
    cover = portfolio.macro_coverage(spark, small_dir).collect()
    assert len(cover) == 11 and all(r.missing_share == r.missing / r.loans for r in cover)
    rows = portfolio.reserve_backtest(spark, small_dir)
    parts = rows.where("vintage_quarter != 'TOTAL'").agg(F.sum("loans"), F.sum("realised_loss"), F.sum("defaults")).first()
    total = rows.where("vintage_quarter = 'TOTAL'").first()
    assert tuple(parts) == (total.loans, pytest.approx(total.realised_loss), total.defaults)
    assert portfolio.ecl_attribution(spark, small_dir).where("dimension = 'total'").count() == 1
