"""Jobs against their reference SQL: each job's output must equal what its
DuckDB statement returns over the same stored tables, on the small clean
tables and on the dirty copy (nulls, repeated rows, repeated keys)."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from loanrisk.plans import (applications, ingest, loans, models, quality, reserves, stress,
                            tail, validation)
from loanrisk.streaming import applications as app_stream

CASES = {
    "default_labels": (loans.default_labels, loans.DEFAULT_LABELS_SQL, ["loan_id"]),
    "origination_snapshot": (loans.origination_snapshot, loans.ORIGINATION_SNAPSHOT_SQL,
                             ["loan_id"]),
    "loan_lifetime": (loans.loan_lifetime, loans.LOAN_LIFETIME_SQL, ["loan_id"]),
    "realised_lgd": (loans.realised_lgd, loans.REALISED_LGD_SQL, ["loan_id"]),
    "risk_bands_flags": (loans.risk_bands_flags, loans.RISK_BANDS_FLAGS_SQL, ["loan_id"]),
    "vintage_split": (loans.vintage_split, loans.VINTAGE_SPLIT_SQL, ["loan_id"]),
    "rule_scores_loans": (loans.rule_scores_loans, loans.RULE_SCORES_LOANS_SQL, ["loan_id"]),
    "loan_macro_join": (loans.loan_macro_join, loans.loan_macro_join_sql(), ["loan_id"]),
    "ingest_summary": (quality.ingest_summary, quality.INGEST_SUMMARY_SQL,
                       ["vintage_quarter"]),
    "missing_profile": (quality.missing_profile, quality.MISSING_PROFILE_SQL, ["column_name"]),
    "default_reconciliation": (quality.default_reconciliation,
                               quality.DEFAULT_RECONCILIATION_SQL, []),
    "termination_distribution": (quality.termination_distribution,
                                 quality.TERMINATION_DISTRIBUTION_SQL, ["code"]),
    "delinquency_distribution": (quality.delinquency_distribution,
                                 quality.DELINQUENCY_DISTRIBUTION_SQL, ["status"]),
    "code_frequencies": (quality.code_frequencies, quality.CODE_FREQUENCIES_SQL,
                         ["column_name", "code"]),
    "band_distribution": (quality.band_distribution, quality.BAND_DISTRIBUTION_SQL,
                          ["band_column", "band"]),
    "exposure_schedule": (reserves.exposure_schedule, reserves.EXPOSURE_SCHEDULE_SQL,
                          ["loan_id", "month"]),
    "macro_monthly": (tail.macro_monthly, tail.MACRO_MONTHLY_SQL, ["month"]),
    "scenario_multipliers": (tail.scenario_multipliers, tail.SCENARIO_MULTIPLIERS_SQL,
                             ["scenario_id"]),
    "stress_multipliers": (stress.stress_multipliers, stress.STRESS_MULTIPLIERS_SQL,
                           ["scenario", "quarter"]),
    "score_applications_rule": (applications.score_applications_rule,
                                applications.SCORE_APPLICATIONS_RULE_SQL, ["app_id"]),
    "layout_violations": (ingest.layout_violations, ingest.LAYOUT_VIOLATIONS_SQL, ["rule"]),
    "application_scoring_stream": (app_stream.application_scoring_stream,
                                   app_stream.SCORES_TABLE_SQL, ["app_id"]),
    "application_daily_volume_stream": (app_stream.application_daily_volume_stream,
                                        app_stream.DAILY_VOLUME_SQL,
                                        ["submitted_day", "channel"]),
    "pd_term_structure": (reserves.pd_term_structure, reserves.PD_TERM_STRUCTURE_SQL,
                          ["loan_id", "month"]),
    "lifetime_ecl": (reserves.lifetime_ecl, reserves.LIFETIME_ECL_SQL, ["loan_id"]),
    "scenario_weighted_ecl": (reserves.scenario_weighted_ecl, reserves.SCENARIO_WEIGHTED_ECL_SQL,
                              ["scenario"]),
    "portfolio_totals": (reserves.portfolio_totals, reserves.PORTFOLIO_TOTALS_SQL, []),
    "scenario_losses": (tail.scenario_losses, tail.scenario_losses_sql(), ["scenario_id"]),
    "default_rate_by_segment": (quality.default_rate_by_segment,
                                quality.DEFAULT_RATE_BY_SEGMENT_SQL, ["dimension", "segment"]),
    "pd_discrimination": (validation.pd_discrimination, validation.PD_DISCRIMINATION_SQL,
                          ["data_split"]),
    "calibration_table": (validation.calibration_table, validation.CALIBRATION_TABLE_SQL,
                          ["data_split", "bin"]),
    "ecl_by_segment": (reserves.ecl_by_segment, reserves.ECL_BY_SEGMENT_SQL,
                       ["dimension", "segment"]),
    "tail_risk": (tail.tail_risk, tail.tail_risk_sql(), []),
    "stress_loss_path": (stress.stress_loss_path, stress.STRESS_LOSS_PATH_SQL,
                         ["scenario", "quarter"]),
    "stress_summary": (stress.stress_summary, stress.STRESS_SUMMARY_SQL, ["scenario"]),
    "woe_bins": (models.woe_bins, models.WOE_BINS_SQL, ["feature", "bin_id"]),
    "peak_quarter": (stress.peak_quarter, stress.PEAK_QUARTER_SQL, ["scenario"]),
    "scenario_highlights": (stress.scenario_highlights, stress.SCENARIO_HIGHLIGHTS_SQL,
                            ["scenario"]),
    "defaulted_lgd_by_segment": (reserves.defaulted_lgd_by_segment,
                                 reserves.DEFAULTED_LGD_BY_SEGMENT_SQL, ["dimension", "segment"]),
    "numeric_profile": (quality.numeric_profile, quality.NUMERIC_PROFILE_SQL, ["column_name"]),
    "lgd_coverage": (quality.lgd_coverage, quality.LGD_COVERAGE_SQL, []),
    "loan_table_checks": (quality.loan_table_checks, quality.LOAN_TABLE_CHECKS_SQL, ["check"]),
    "macro_moments": (tail.macro_moments, tail.MACRO_MOMENTS_SQL, ["var_a", "var_b"]),
    "loss_histogram": (tail.loss_histogram, tail.loss_histogram_sql(), ["bin"]),
    "score_distribution": (validation.score_distribution, validation.SCORE_DISTRIBUTION_SQL,
                           ["data_split"]),
    "what_if_grid": (stress.what_if_grid, stress.WHAT_IF_GRID_SQL,
                     ["unemployment", "hpi_change", "gdp_growth"]),
    "segment_stress": (stress.segment_stress, stress.SEGMENT_STRESS_SQL,
                       ["scenario", "dimension", "segment"]),
    "macro_sensitivity": (tail.macro_sensitivity, tail.macro_sensitivity_sql(),
                          ["variable", "value"]),
    "sensitivity_ranges": (tail.sensitivity_ranges, tail.sensitivity_ranges_sql(), ["variable"]),
    "population_stability": (validation.population_stability,
                             validation.POPULATION_STABILITY_SQL, ["current_split", "bin"]),
    "rank_ordering": (validation.rank_ordering, validation.RANK_ORDERING_SQL, ["data_split"]),
    "lgd_regression_metrics": (validation.lgd_regression_metrics,
                               validation.LGD_REGRESSION_METRICS_SQL, ["data_split"]),
    "lgd_segment_backtest": (validation.lgd_segment_backtest, validation.LGD_SEGMENT_BACKTEST_SQL,
                             ["dimension", "segment"]),
    "vintage_default_curve": (loans.vintage_default_curve, loans.VINTAGE_DEFAULT_CURVE_SQL,
                              ["vintage_quarter", "months_on_book"]),
    "fit_seasoning_curve": (loans.fit_seasoning_curve, loans.SEASONING_CURVE_SQL, ["month"]),
    "information_value": (models.information_value, models.INFORMATION_VALUE_SQL, ["feature"]),
}

# Absolute tolerance in dollars where a result is a difference of two large
# sums (the baseline's increment over itself is float noise around zero).
ABS_TOL = {"stress_summary": 1e-2}


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].dt.strftime("%Y-%m-%d").astype(object)
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                              else str(v))
    return df


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], atol: float = 1e-9):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got, want = _normalise(got), _normalise(want)
    order = key or list(got.columns)
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    want = want.sort_values(order, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=1e-9, atol=atol, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, name):
    job, sql, key = CASES[name]
    got = job(spark, data_dir).toPandas()
    want = _duck(data_dir).execute(sql).df()
    assert len(got) > 0
    assert_same(got, want, key, ABS_TOL.get(name, 1e-9))
