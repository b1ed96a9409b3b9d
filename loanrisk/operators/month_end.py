"""Loans as they stand at each month's end: open balances scored with that month's economy."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .panel import PERIOD

_MONTHLY = ("current_actual_upb", "current_interest_rate", "remaining_months_legal_maturity")


def open_loan_months(panel: DataFrame, loans: DataFrame, macro: DataFrame, features: Iterable[str]) -> DataFrame:
    """One row per loan and month in which it was open, with the ``features`` that models read.

    Origination fields come from ``loans``, macro values from the reporting month.  Fields
    that only a loan's later life tells are unknown: no loan counts as defaulted.
    A loan's months are gathered in one aggregation, which also drops copies; the
    calendar bounds their number, and the join with ``loans`` needs no second shuffle.
    """
    known = [c for c in dict.fromkeys(("original_upb", "borrower_credit_score", *features))
             if c in loans.columns and c not in (*C.MACRO_COLUMNS, "fico_x_unemployment", *C.LGD_SCORING_FILL)]
    months = (panel.where("zero_balance_code IS NULL").groupBy("loan_id")
              .agg(F.collect_set(F.struct(F.trunc(PERIOD, "month").alias("reporting_month"), *_MONTHLY)).alias("seen")))
    rows = (months.join(loans.select("loan_id", *known), "loan_id")
            .select("loan_id", *known, F.explode("seen").alias("m")).select("loan_id", *known, "m.*"))
    rows = rows.join(macro.withColumnRenamed("month", "reporting_month"), "reporting_month", "left")
    return rows.withColumns({
        "balance": F.coalesce("current_actual_upb", "original_upb"),
        "fico_x_unemployment": F.col("borrower_credit_score") * F.col("unemployment_rate"),
        "default_flag": F.lit(0), **{c: F.lit(None).cast("double") for c in C.LGD_SCORING_FILL}})


def reserve_by_month(valued: DataFrame) -> DataFrame:
    """Loans, balance, expected loss, its rate and mean scores per reporting month."""
    return valued.groupBy("reporting_month").agg(
        F.count("*").alias("loans"), F.sum(F.coalesce("balance", F.lit(0.0))).alias("total_balance"),
        F.sum("ecl_dollars").alias("total_ecl"), F.avg("pd_12m").alias("mean_pd"), F.avg("lgd_predicted").alias("mean_lgd")
    ).select("reporting_month", "loans", "total_balance", "total_ecl",
             F.try_divide("total_ecl", "total_balance").alias("ecl_rate"), "mean_pd", "mean_lgd")


def current_ltv(panel: DataFrame, macro: DataFrame) -> DataFrame:
    """Current loan-to-value (percent) of each open loan and month.

    The home's value at origination, from the loan and its original loan-to-value, moves
    with the national house-price index.  NULL where a part is unknown or no value is left.
    """
    earliest = lambda c: F.expr(f"min_by({c}, CASE WHEN {c} IS NOT NULL THEN {PERIOD} END) AS {c}")
    seen = F.struct(PERIOD, "current_actual_upb")
    loans = panel.groupBy("loan_id").agg(
        *map(earliest, ("original_upb", "original_ltv", "origination_date")),
        F.collect_set(F.when(F.col("zero_balance_code").isNull(), seen)).alias("open"))
    index = lambda month, name: macro.select(F.col("month").alias(month), F.col("hpi_national").alias(name))
    loans = loans.withColumn("bought", F.trunc("origination_date", "month")).join(index("bought", "hpi_then"), "bought", "left")
    rows = loans.select("loan_id", "original_upb", "original_ltv", "hpi_then", F.explode("open").alias("m")).select("*", "m.*")
    rows = rows.withColumn("now", F.trunc(PERIOD, "month")).join(index("now", "hpi_now"), "now", "left")
    paid = F.when(F.col("original_ltv") > 0, F.try_divide(F.col("original_upb"), F.col("original_ltv") / 100))
    value = F.try_divide(paid * F.col("hpi_now"), "hpi_then")
    return rows.select("loan_id", PERIOD, F.col("current_actual_upb").alias("balance"),
                       F.when(value > 0, 100 * F.col("current_actual_upb") / value).alias("current_ltv"))


def underwater_share(loan_months: DataFrame) -> DataFrame:
    """Loans and balance whose loan-to-value is above 100, per month."""
    known, under = F.col("current_ltv").isNotNull(), F.col("current_ltv") > 100
    balance = lambda which: F.coalesce(F.sum(F.when(which, F.col("balance"))), F.lit(0.0))
    return loan_months.groupBy(PERIOD).agg(
        F.count("*").alias("open_loans"), F.count_if(known).alias("known_loans"), balance(known).alias("balance"),
        F.avg("current_ltv").alias("mean_ltv"), F.count_if(under).alias("underwater_loans"), balance(under).alias("under")
    ).withColumn("underwater_share", F.try_divide("under", "balance")).drop("under")
