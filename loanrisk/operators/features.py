"""Loan-level features: bands, indicator flags, interactions and the
vintage split, and the assembled loan table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.columns import band_sql, code_is_sql, flag_sql
from .macro import join_macro
from .panel import fold_panel

FLAG_COLUMNS = (
    "has_coborrower", "has_mortgage_insurance", "dti_missing", "fico_missing",
    "is_first_time_buyer", "is_investment_property", "is_second_home", "is_cashout_refi",
    "is_refi_nocashout", "channel_broker", "channel_correspondent", "channel_retail",
    "is_condo", "is_manufactured_housing", "is_multi_unit",
)
BAND_COLUMNS = tuple(b.name for b in C.ALL_BANDS)


def band_columns(specs=C.ALL_BANDS) -> dict[str, Column]:
    """FICO, LTV and DTI bands; right-closed, lowest edge included."""
    return {s.name: F.expr(band_sql(s.column, s)) for s in specs}


def flag_columns(refi_no_cashout_codes=C.REFI_NO_CASHOUT_CODES) -> dict[str, Column]:
    """Fifteen 0/1 flags from codes and missingness; NULL compares as 0."""
    sql = {
        "has_coborrower": flag_sql("coborrower_credit_score IS NOT NULL"),
        "has_mortgage_insurance": flag_sql("mortgage_insurance_pct IS NOT NULL"),
        "dti_missing": flag_sql("dti IS NULL"),
        "fico_missing": flag_sql("borrower_credit_score IS NULL"),
        "is_first_time_buyer": code_is_sql("first_time_home_buyer", "Y"),
        "is_investment_property": code_is_sql("occupancy_status", "I"),
        "is_second_home": code_is_sql("occupancy_status", "S"),
        "is_cashout_refi": code_is_sql("loan_purpose", "C"),
        "is_refi_nocashout": code_is_sql("loan_purpose", refi_no_cashout_codes),
        "channel_broker": code_is_sql("channel", "B"),
        "channel_correspondent": code_is_sql("channel", "C"),
        "channel_retail": code_is_sql("channel", "R"),
        "is_condo": code_is_sql("property_type", "CO"),
        "is_manufactured_housing": code_is_sql("property_type", "MH"),
        "is_multi_unit": flag_sql("number_of_units > 1"),
    }
    return {c: F.expr(e) for c, e in sql.items()}


def interaction_columns() -> dict[str, Column]:
    """Credit score times LTV and times DTI (NULL if either is NULL)."""
    return {"fico_x_ltv": F.expr("borrower_credit_score * original_ltv"),
            "fico_x_dti": F.expr("borrower_credit_score * dti")}


def split_columns(years=None, unknown_to: str = C.UNKNOWN_SPLIT) -> dict[str, Column]:
    """Origination year and month, and the train/validation/test split.

    Years outside the mapping, and unknown dates, go to ``unknown_to``
    (train by default, as the models are fitted).
    """
    years = C.SPLIT_BY_YEAR if years is None else years
    y = F.year("origination_date")
    expr = None
    for yr, name in years.items():
        expr = (F.when(y == yr, F.lit(name)) if expr is None
                else expr.when(y == yr, F.lit(name)))
    split = expr.otherwise(F.lit(unknown_to)) if expr is not None else F.lit(unknown_to)
    return {"origination_year": y.cast("int"),
            "origination_month": F.month("origination_date").cast("int"),
            "data_split": split}


def loan_features(loans: DataFrame) -> DataFrame:
    """Bands, flags, interactions and split on per-loan origination fields.

    All of them read origination columns only, so they are added in one
    projection (the plan is analysed once, not once per step)."""
    return loans.withColumns({**band_columns(), **flag_columns(), **interaction_columns(),
                              **split_columns()})


def build_loan_table(panel: DataFrame, macro: DataFrame | None = None) -> DataFrame:
    """One row per loan: origination fields, outcome, realised loss, bands,
    flags, interactions, split and (with ``macro``) origination-month macro
    values with ``fico_x_unemployment``.

    The panel is scanned and shuffled once, on ``loan_id``; everything after the
    fold is row-local except the join to the (month-sized) macro table.
    """
    loans = loan_features(fold_panel(panel))
    if macro is not None:
        loans = join_macro(loans, macro)
    return loans
