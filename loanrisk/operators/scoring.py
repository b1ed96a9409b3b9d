"""Rule-based scores, risk grades and application scoring.

All scores are projections: a loan's score depends on its own row only, so
scoring runs without a shuffle and gives the same value alone or in a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import code_is, rating_grade, rating_label, rule_lgd, rule_pd


def risk_rating(scored: DataFrame, pd_col: str = "pd_12m") -> DataFrame:
    """PD → grade 1–10 and its label."""
    return scored.withColumns({"grade": rating_grade(pd_col).cast("int"),
                               "rating_label": rating_label(pd_col)})


def rule_based_score(loans: DataFrame, p: C.RuleScoreParams = C.RULE,
                     unemployment: str | None = None) -> DataFrame:
    """Fixed linear PD and LGD per loan (no fitted model needed).

    Missing FICO, DTI and LTV take neutral values; unemployment is the
    reference level unless a column is named.
    """
    fico = F.coalesce(F.col("borrower_credit_score"), F.lit(p.fico_default))
    dti = F.coalesce(F.col("dti"), F.lit(p.dti_default))
    ltv = F.coalesce(F.col("original_ltv"), F.lit(p.ltv_default))
    u = (F.coalesce(F.col(unemployment), F.lit(p.unemployment_default)) if unemployment
         else F.lit(p.unemployment_default))
    inv = code_is("occupancy_status", "I")
    cash = code_is("loan_purpose", "C")
    insured = F.when(F.col("mortgage_insurance_pct") > 0, 1).otherwise(0)
    return loans.withColumns({
        "pd_12m": rule_pd(fico, ltv, dti, u, inv, cash, p),
        "lgd_predicted": rule_lgd(ltv, insured, p),
    })


def rule_scores(loans: DataFrame) -> DataFrame:
    """Rule PD, LGD and grade per loan."""
    return risk_rating(rule_based_score(loans)).select(
        "loan_id", "pd_12m", "lgd_predicted", "grade", "rating_label")


def clean_applications(apps: DataFrame) -> DataFrame:
    """One row per application with codes trimmed and upper-cased.

    Exact repeated deliveries share ``app_id`` and collapse to one row.
    """
    cleaned = apps.withColumns({
        "channel": F.upper(F.trim("channel")),
        "occupancy": F.upper(F.trim("occupancy")),
        "purpose": F.upper(F.trim("purpose")),
    })
    return cleaned.dropDuplicates(["app_id"])


def application_ltv(amount: str = "amount", value: str = "property_value"):
    v = F.col(value)
    return F.when(v.isNull() | (v <= 0), F.lit(100.0)).otherwise(
        F.least(F.lit(100.0) * F.col(amount) / v, F.lit(200.0)))


def quick_ecl(pd_col: str, lgd_col: str, amount: str = "amount", term: str = "term"):
    """PD × LGD × amount × min(term / 12, 5) — a quick expected loss, not lifetime ECL."""
    return (F.col(pd_col) * F.col(lgd_col) * F.col(amount)
            * F.least(F.col(term) / F.lit(12.0), F.lit(C.QUICK_ECL_MAX_YEARS)))


def score_applications_rule(apps: DataFrame, p: C.RuleScoreParams = C.RULE,
                            dedupe: bool = True) -> DataFrame:
    """Rule PD, LGD, grade and quick expected loss per application."""
    x = clean_applications(apps) if dedupe else apps.withColumns({
        "occupancy": F.upper(F.trim("occupancy")), "purpose": F.upper(F.trim("purpose")),
        "channel": F.upper(F.trim("channel"))})
    x = x.withColumn("ltv", application_ltv())
    fico = F.coalesce(F.col("fico"), F.lit(p.fico_default))
    dti = F.coalesce(F.col("dti"), F.lit(p.dti_default))
    u = F.coalesce(F.col("unemployment_rate"), F.lit(p.unemployment_default))
    x = x.withColumns({
        "pd": rule_pd(fico, F.col("ltv"), dti, u, code_is("occupancy", "I"),
                      code_is("purpose", "C"), p),
        "lgd": rule_lgd(F.col("ltv"),
                        F.when(F.col("has_mortgage_insurance") == 1, 1).otherwise(0), p),
    })
    x = x.withColumns({"grade": rating_grade("pd").cast("int"),
                       "rating_label": rating_label("pd"),
                       "quick_ecl": quick_ecl("pd", "lgd")})
    return x


def application_features(apps: DataFrame) -> DataFrame:
    """Loan-table features derived from application fields, for model scoring."""
    x = clean_applications(apps).withColumn("ltv", application_ltv())
    feats = {
        "borrower_credit_score": F.col("fico"),
        "original_ltv": F.col("ltv"),
        "original_cltv": F.col("ltv"),
        "original_interest_rate": F.col("rate"),
        "original_loan_term": F.col("term").cast("double"),
        "original_upb": F.col("amount"),
        "has_coborrower": F.col("has_coborrower").cast("int"),
        "has_mortgage_insurance": F.col("has_mortgage_insurance").cast("int"),
        "is_cashout_refi": code_is("purpose", "C"),
        "is_investment_property": code_is("occupancy", "I"),
        "fico_x_unemployment": F.col("fico") * F.col("unemployment_rate"),
        "default_flag": F.lit(0),
    }
    for k, v in C.APPLICATION_FIXED.items():
        feats[k] = F.lit(v)
    return x.withColumns(feats)
