"""Vintage default curve on a few hand-built loans, against counts worked
out by hand: repeated rows, unknown statuses, rows out of order, a default
dated before origination and a loan without an origination date."""

import datetime as dt

from loanrisk.operators.ecl import lifetime_ecl, pd_term_structure
from loanrisk.operators.vintage import seasoning_curve, vintage_default_curve
from loanrisk.sources.tables import PANEL_SCHEMA


def _row(loan, period, orig, status=0, code=None, vintage="2006Q1"):
    r = {f.name: None for f in PANEL_SCHEMA.fields}
    r.update(loan_id=loan, monthly_reporting_period=period, origination_date=orig,
             current_loan_delinquency_status=status, zero_balance_code=code,
             vintage_quarter=vintage)
    return r


def test_curve_counts_first_default_month(spark):
    d = dt.date
    o = d(2006, 1, 1)
    rows = [
        # a: 90 days late in its 3rd month on book, repeated row, out of order
        _row("a", d(2006, 4, 1), o, 3), _row("a", d(2006, 2, 1), o, 1),
        _row("a", d(2006, 4, 1), o, 3), _row("a", d(2006, 3, 1), o, None),
        # b: exits by short sale (code 03) in month 2; origination date known only later
        _row("b", d(2006, 2, 1), None, 0), _row("b", d(2006, 3, 1), o, 0, "03"),
        # c: never defaults, seen up to month 5
        _row("c", d(2006, 6, 1), o, 0), _row("c", d(2006, 2, 1), o, None),
        # d: no origination date at all, left out of the vintage
        _row("d", d(2006, 2, 1), None, 5),
        # e: another vintage, defaulted on a row dated before its origination
        _row("e", d(2006, 3, 1), d(2006, 4, 15), 4, vintage="2006Q2"),
    ]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    out = {(r.vintage_quarter, r.months_on_book): r
           for r in vintage_default_curve(panel).collect()}
    q1 = [out[("2006Q1", m)] for m in range(6)]
    assert ("2006Q1", 6) not in out
    assert [r.loans for r in q1] == [3] * 6
    assert [r.new_defaults for r in q1] == [0, 0, 1, 1, 0, 0]
    assert [r.cumulative_defaults for r in q1] == [0, 0, 1, 2, 2, 2]
    assert abs(q1[5].cumulative_default_rate - 2 / 3) < 1e-12
    q2 = [r for k, r in out.items() if k[0] == "2006Q2"]
    assert [(r.months_on_book, r.loans, r.cumulative_defaults) for r in q2] == [(0, 1, 1)]


def test_seasoning_counts_loans_up_to_their_default(spark):
    d, o = dt.date, dt.date(2006, 1, 15)
    rows = [_row("a", d(2006, 2, 1), o), _row("a", d(2006, 3, 1), o, 3), _row("a", d(2006, 3, 1), o, 3),
            _row("a", d(2006, 4, 1), o, 4),
            _row("b", d(2006, 1, 1), o, 5), _row("b", d(2006, 2, 1), o), _row("b", d(2006, 3, 1), o),
            _row("b", d(2006, 4, 1), o, None, "09"), _row("c", d(2006, 2, 1), None, 3)]
    curve = {r.month: tuple(r)[1:] for r in seasoning_curve(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()}
    assert {m: c[:3] for m, c in curve.items()} == {1: (2, 0, 0.0), 2: (2, 1, 0.5), 3: (1, 1, 1.0)}
    assert [round(curve[m][3], 9) for m in (1, 2, 3)] == [0.0, round(9.7 / 3, 9), round(9.7 * 2 / 3, 9)]


def test_estimated_seasoning_moves_the_term_structure(spark):
    loan = spark.createDataFrame([("a", 1000.0, 6.0, 24.0, 0.02, 0.4)], "loan_id string, original_upb double, "
                                 "original_interest_rate double, original_loan_term double, pd_12m double, lgd_predicted double")
    late = {m: 9.7 * (m == 12) for m in range(1, 13)}
    hazard = {r.month: r.hazard for r in pd_term_structure(loan, seasoning=late).collect()}
    assert hazard[1] == 0 and abs(hazard[12] - 0.02) < 1e-12
    assert lifetime_ecl(loan, seasoning=late).first().ecl_dollars < lifetime_ecl(loan).first().ecl_dollars
