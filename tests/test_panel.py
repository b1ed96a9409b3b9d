"""Panel fold: origination snapshot, default label, exposure at default, LGD."""

import datetime as dt

import pytest

from loanrisk.operators import panel as P
from loanrisk.operators.features import loan_features
from loanrisk.plans import loans, quality
from loanrisk.sources import tables
from loanrisk.sources.tables import PANEL_SCHEMA


def _row(loan, month, **kw):
    base = {f.name: None for f in PANEL_SCHEMA.fields}
    base.update(loan_id=loan, monthly_reporting_period=dt.date(2006, month, 1),
                vintage_quarter="2006Q1")
    base.update(kw)
    return tuple(base[f.name] for f in PANEL_SCHEMA.fields)


def _panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_snapshot_takes_earliest_known(spark):
    rows = [_row("1", 3, borrower_credit_score=710.0), _row("1", 1),
            _row("1", 2, borrower_credit_score=700.0, channel="R"), _row("2", 1)]
    snap = {r["loan_id"]: r for r in P.origination_snapshot(_panel(spark, rows)).collect()}
    assert snap["1"]["borrower_credit_score"] == 700.0
    assert snap["1"]["channel"] == "R"
    assert snap["2"]["borrower_credit_score"] is None


def test_default_labels(spark):
    rows = [_row("a", 1, current_loan_delinquency_status=0),
            _row("a", 2, current_loan_delinquency_status=3),
            _row("a", 3, current_loan_delinquency_status=0),
            _row("b", 1), _row("b", 2),
            _row("c", 1, zero_balance_code="09"), _row("d", 1, zero_balance_code="01"),
            _row("e", 1, zero_balance_code="9")]
    got = {r["loan_id"]: (r["max_delinquency_status"], r["default_flag"])
           for r in P.default_labels(_panel(spark, rows)).collect()}
    assert got == {"a": (3, 1), "b": (0, 0), "c": (0, 1), "d": (0, 0), "e": (0, 0)}


def test_exposure_and_lgd(spark):
    rows = [_row("a", 1, current_actual_upb=101000.0),
            _row("a", 2, current_actual_upb=100000.0),
            _row("a", 2, current_actual_upb=100000.0),     # exact copy counts once
            _row("a", 3, current_actual_upb=0.0, zero_balance_code="09",
                 net_sale_proceeds=70000.0, foreclosure_costs=5000.0, loan_age=30.0,
                 modification_flag="N"),
            _row("b", 1, zero_balance_code="03", current_actual_upb=5.0),
            _row("c", 1, current_actual_upb=1000.0), _row("c", 2, current_actual_upb=900.0,
                                                           current_loan_delinquency_status=3),
            _row("d", 1, current_actual_upb=None), _row("d", 2, zero_balance_code="02",
                                                        net_sale_proceeds=10.0),
            _row("e", 1, current_actual_upb=100.0), _row("e", 2, zero_balance_code="02",
                                                         net_sale_proceeds=280.0),
            _row("f", 1, current_actual_upb=100.0), _row("f", 2, zero_balance_code="02",
                                                         net_sale_proceeds=-20.0,
                                                         modification_flag="Y")]
    loans = P.fold_panel(_panel(spark, rows))
    got = {r["loan_id"]: r for r in P.realised_lgd(loans).collect()}
    assert set(got) == {"a", "b", "c", "d", "e", "f"}
    a = got["a"]
    assert a["ead"] == 100000.0 and a["total_costs"] == 5000.0
    assert a["total_recovery"] == 70000.0 and a["lgd"] == pytest.approx(0.35)
    assert a["loan_age_at_default"] == 30.0 and a["was_modified"] == 0
    assert got["b"]["ead"] is None and got["b"]["lgd"] is None       # one period only
    assert got["c"]["total_recovery"] is None and got["c"]["lgd"] is None
    assert got["d"]["ead"] is None
    assert got["e"]["lgd_raw"] == pytest.approx(-1.8) and got["e"]["lgd"] == 0.0
    assert got["f"]["lgd_raw"] == pytest.approx(1.2) and got["f"]["was_modified"] == 1
    life = {r["loan_id"]: r for r in P.loan_lifetime(loans).collect()}
    assert life["a"]["months_observed"] == 3 and life["a"]["has_sale_proceeds"] == 1
    assert life["b"]["max_loan_age"] is None


def test_non_defaults_have_no_loss_columns(spark):
    rows = [_row("x", 1, current_actual_upb=10.0), _row("x", 2, current_actual_upb=9.0,
                                                         net_sale_proceeds=5.0)]
    r = P.fold_panel(_panel(spark, rows)).first()
    assert r["default_flag"] == 0 and r["ead"] is None and r["lgd"] is None


def test_bands_and_flags(spark):
    rows = [_row(str(i), 1, borrower_credit_score=v, original_ltv=60.0, dti=None,
                 occupancy_status=occ, loan_purpose="C", number_of_units=u)
            for i, (v, occ, u) in enumerate([(0.0, "I", 2.0), (620.0, None, 1.0), (621.0, "S", None),
                                             (850.0, "P", 1.0), (851.0, "i", 1.0), (None, "P", 1.0)])]
    feats = {r["loan_id"]: r for r in loan_features(P.fold_panel(_panel(spark, rows))).collect()}
    assert [feats[str(i)]["fico_bucket"] for i in range(6)] == [
        "<620", "<620", "620-660", "740+", None, None]
    assert feats["0"]["ltv_bucket"] == "<60"
    assert feats["0"]["dti_missing"] == 1 and feats["0"]["is_investment_property"] == 1
    assert feats["4"]["is_investment_property"] == 0          # codes compare exactly
    assert feats["1"]["is_second_home"] == 0 and feats["2"]["is_second_home"] == 1
    assert feats["0"]["is_multi_unit"] == 1 and feats["2"]["is_multi_unit"] == 0
    assert feats["5"]["fico_missing"] == 1 and feats["5"]["fico_x_ltv"] is None
    assert feats["0"]["data_split"] == "train"


def test_panel_is_scanned_and_shuffled_once(spark, small_dir):
    for job in (loans.build_loan_table, loans.vintage_split, quality.default_reconciliation):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("loan_months.parquet") == 1, job
        assert plan.count("hashpartitioning(loan_id") == 1, job


def test_panel_is_scanned_in_small_parts(spark, tmp_out, monkeypatch):
    """The part size bounds the rows that one task folds; the caller's own setting stays."""
    rows = [_row(str(i), 1 + i % 3, channel="R") for i in range(160)]
    _panel(spark, rows).repartition(16).write.parquet(f"{tmp_out}/loan_months.parquet")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(tables, "PANEL_PART_BYTES", 2**20)
    panel = tables.read_panel(spark, tmp_out)
    assert panel.rdd.getNumPartitions() == 16
    assert sorted(map(str, panel.collect())) == sorted(map(str, _panel(spark, rows).collect()))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual
