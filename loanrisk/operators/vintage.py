"""Vintage analysis: cumulative default rate by origination quarter and
months on book, the standard view of how fast each cohort of loans goes bad.

The panel is reduced once per loan (first default month, origination month,
last month seen) with a hash aggregate keyed by loan and vintage; everything
after that runs on a table of vintages × months on book, whose size is set
by the calendar (a few hundred months per vintage), not by the loan count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .features import band_columns
from .panel import PERIOD, default_sql

#: Sum of the fixed seasoning curve's first twelve months.
FIRST_YEAR = round(sum(C.SEASONING_FIRST_60[:12]), 9)


def loan_default_timing(panel: DataFrame) -> DataFrame:
    """Per loan: vintage, months on book at the first defaulted row (NULL if
    never defaulted) and at the last row seen.  Months on book count from
    the month of the earliest known origination date; loans without one are
    left out, and a default dated before origination counts at month 0."""
    per_loan = panel.groupBy("loan_id", "vintage_quarter").agg(
        F.expr(f"min_by(origination_date, CASE WHEN origination_date IS NOT NULL "
               f"THEN {PERIOD} END) AS _orig"),
        F.expr(f"min(CASE WHEN {default_sql()} THEN {PERIOD} END) AS _first_default"),
        F.expr(f"max({PERIOD}) AS _last_seen"))
    # greatest() skips NULL, so a never-defaulted loan is kept NULL explicitly
    mob = ("CASE WHEN {0} IS NOT NULL THEN CAST(greatest(0, round(months_between("
           "trunc({0}, 'MM'), trunc(_orig, 'MM')))) AS INT) END")
    return (per_loan.filter(F.col("_orig").isNotNull())
            .selectExpr("loan_id", "vintage_quarter",
                        f"{mob.format('_first_default')} AS default_month",
                        f"{mob.format('_last_seen')} AS observed_months"))


def vintage_default_curve(panel: DataFrame) -> DataFrame:
    """One row per vintage and month on book from 0 to the vintage's longest
    observation: loans in the vintage, defaults first seen in that month,
    cumulative defaults and the cumulative default rate."""
    timing = loan_default_timing(panel)
    sizes = timing.groupBy("vintage_quarter").agg(
        F.count(F.lit(1)).alias("loans"), F.max("observed_months").alias("_last"))
    new = (timing.filter(F.col("default_month").isNotNull())
           .groupBy("vintage_quarter", F.col("default_month").alias("months_on_book"))
           .agg(F.count(F.lit(1)).alias("new_defaults")))
    grid = sizes.select("vintage_quarter", "loans",
                        F.explode(F.sequence(F.lit(0), F.greatest("_last", F.lit(0))))
                        .alias("months_on_book"))
    w = (Window.partitionBy("vintage_quarter").orderBy("months_on_book")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = (grid.join(new, ["vintage_quarter", "months_on_book"], "left")
             .withColumn("new_defaults", F.coalesce("new_defaults", F.lit(0)).cast("long"))
             .withColumn("cumulative_defaults", F.sum("new_defaults").over(w).cast("long")))
    return curve.select(
        "vintage_quarter", F.col("months_on_book").cast("int"), F.col("loans").cast("long"),
        "new_defaults", "cumulative_defaults",
        (F.col("cumulative_defaults") / F.col("loans")).alias("cumulative_default_rate"))


def _months_on_book(panel: DataFrame, **conditions: str) -> DataFrame:
    """Per loan with an origination date, its distinct months on book from 1 on: all that were
    ``seen``, and for each named condition those of rows that meet it."""
    sets = {"seen": "true", **conditions}
    per_loan = panel.groupBy("loan_id").agg(
        *(F.expr(f"min_by({c}, CASE WHEN {c} IS NOT NULL THEN {PERIOD} END) AS {c}") for c in ("origination_date", "borrower_credit_score")),
        *(F.expr(f"collect_set(CASE WHEN {met} THEN {PERIOD} END) AS {name}") for name, met in sets.items()))
    month = "CAST(12 * (year(d) - year(origination_date)) + month(d) - month(origination_date) AS INT)"
    return per_loan.where("origination_date IS NOT NULL").selectExpr(
        "borrower_credit_score", *(f"filter(array_distinct(transform({name}, d -> {month})), m -> m >= 1) AS {name}" for name in sets))


def seasoning_curve(panel: DataFrame) -> DataFrame:
    """Default hazard by month on book, and its multiplier.

    Months count from the month of the earliest known origination date, from 1 on.  A
    loan is at risk in each month in which it has a row, up to its first default.  The
    multipliers of the first twelve months sum to what they do in the fixed curve.  One
    aggregation on the loan keeps its distinct months, which the calendar bounds.
    """
    at_risk = (_months_on_book(panel, bad=default_sql())
               .selectExpr("seen AS months", "array_min(bad) AS default_month")
               .selectExpr("explode(months) AS month", "default_month")
               .where("default_month IS NULL OR month <= default_month"))
    hazard = at_risk.groupBy("month").agg(
        F.count(F.lit(1)).alias("at_risk"), F.count_if(F.col("month") == F.col("default_month")).alias("defaults")
    ).withColumn("hazard", F.col("defaults") / F.col("at_risk"))
    first_year = F.sum(F.when(F.col("month") <= 12, F.col("hazard"))).over(Window.partitionBy())
    return hazard.withColumn("multiplier", F.try_divide(F.lit(FIRST_YEAR) * F.col("hazard"), first_year))


def competing_risk_curves(panel: DataFrame) -> DataFrame:
    """Cumulative share of loans that default or prepay by months on book.

    A loan leaves at its first default or prepayment (with both in one month, a default), or
    is censored at its last row.  Each month's defaults and prepayments are shares of the
    loans still at risk, weighted by the share that survived until then, so loans that
    could not be watched to their end bias neither curve.  Per credit-score band, and for
    ``ALL`` loans.
    """
    loans = _months_on_book(panel, bad=default_sql(), paid="zero_balance_code = '01'").where("size(seen) > 0")
    loans = loans.withColumns(band_columns([C.FICO_BANDS])).selectExpr(
        "explode(array(fico_bucket, 'ALL')) AS fico_bucket", "array_min(seen) AS start", "array_max(seen) AS last",
        "array_min(bad) AS default_month", "array_min(paid) AS paid_month").where("fico_bucket IS NOT NULL")
    # least() skips NULL: the event, if there is one
    spans = loans.selectExpr("fico_bucket", "start", "coalesce(least(default_month, paid_month), last) AS end",
                             "coalesce(default_month <= coalesce(paid_month, default_month), false) AS defaulted",
                             "default_month IS NOT NULL OR paid_month IS NOT NULL AS left")
    # loans enter and leave in few distinct months, so only these counts meet the months between
    spans = spans.groupBy("fico_bucket", "start", "end", "defaulted", "left").agg(F.count("*").alias("n"))
    months = spans.selectExpr("*", "explode(sequence(start, end)) AS month").groupBy("fico_bucket", "month").agg(
        F.sum("n").alias("at_risk"), F.expr("coalesce(sum(n) FILTER (WHERE month = end AND defaulted), 0) AS defaults"),
        F.expr("coalesce(sum(n) FILTER (WHERE month = end AND left AND NOT defaulted), 0) AS prepayments"))
    so_far = Window.partitionBy("fico_bucket").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    stay = 1 - (F.col("defaults") + F.col("prepayments")) / F.col("at_risk")
    alive = F.coalesce(F.product(stay).over(before), F.lit(1.0))
    share = lambda of: F.sum(F.col("alive") * F.col(of) / F.col("at_risk")).over(so_far)
    return months.withColumns({"alive": alive, "surviving": F.product(stay).over(so_far)}).select(
        "fico_bucket", "month", "at_risk", "defaults", "prepayments", share("defaults").alias("cumulative_default"),
        share("prepayments").alias("cumulative_prepayment"), "surviving")
