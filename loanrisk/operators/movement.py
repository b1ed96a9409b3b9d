"""How loans move from month to month: between delinquency states, out
of the pool by prepayment, and back to current after a long delinquency.

Transitions pair a loan's row with its row of the calendar month before.  One
window per loan finds the pairs; exact copies of a row sort next to each other
and pair with nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .quantiles import attach_one_row

OPEN_STATES = ("current", "30", "60", "90+")
EXIT_STATES = ("prepaid", "default_exit", "other_exit")


def _with_month_before(panel: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Rows that follow a row of the month before, whose ``fields`` are added as
    ``before.<field>``."""
    month = F.trunc("monthly_reporting_period", "month")
    x = panel.withColumn("reporting_month", month)
    w = Window.partitionBy("loan_id").orderBy("reporting_month")
    return (x.withColumn("before", F.lag(F.struct("reporting_month", *fields)).over(w))
            .where(F.col("before.reporting_month") == F.add_months("reporting_month", -1)))


def _state(exit_state: Column) -> Column:
    """Delinquency state of a row, NULL if unknown; loans with an exit code are in ``exit_state``."""
    status = F.col("current_loan_delinquency_status")
    return (F.when(F.col("zero_balance_code").isNotNull(), exit_state).when(status == 0, "current")
            .when(status == 1, "30").when(status == 2, "60").when(status >= 3, "90+"))


def _transitions(panel: DataFrame, state: Column) -> DataFrame:
    """Moves of loans out of open states per reporting month."""
    x = _with_month_before(panel.select("loan_id", "monthly_reporting_period", state.alias("to_state")), ("to_state",))
    return (x.withColumn("from_state", F.col("before.to_state"))
            .where(F.col("to_state").isNotNull() & F.col("from_state").isin(*OPEN_STATES))
            .groupBy("reporting_month", "from_state", "to_state").agg(F.count("*").alias("transitions")))


def roll_rates(panel: DataFrame) -> DataFrame:
    """Transitions between the states current, 30, 60, 90+ and exit per
    reporting month, with their share of all transitions out of the state."""
    moves = _transitions(panel, _state(F.lit("exit")))
    out = F.sum("transitions").over(Window.partitionBy("reporting_month", "from_state"))
    return moves.withColumn("from_total", out).withColumn("rate", F.col("transitions") / F.col("from_total"))


def scheduled_principal(balance: str, rate: str, months: str) -> Column:
    """Principal due next month on a level-payment loan; ``rate`` is monthly.
    0 if rate or remaining months are unknown."""
    b, r, n = F.col(balance), F.col(rate), F.col(months)
    return (F.when(r.isNull() | n.isNull(), 0.0).when(n < 1, b).when(r == 0, b / n)
            .otherwise(b * r / (F.pow(1 + r, n) - 1)))


def prepayment_speed(panel: DataFrame) -> DataFrame:
    """Single-month mortality and conditional prepayment rate per vintage and
    reporting month, from loans that were open the month before."""
    first_known = F.first("original_upb", ignorenulls=True).over(
        Window.partitionBy("loan_id").orderBy("monthly_reporting_period")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    fields = ("balance", "rate", "months", "zero_balance_code")
    x = panel.select("loan_id", "vintage_quarter", "monthly_reporting_period", "zero_balance_code",
                     F.coalesce("current_actual_upb", first_known).alias("balance"),
                     (F.col("current_interest_rate") / 1200).alias("rate"),
                     F.col("remaining_months_legal_maturity").alias("months"))
    x = (_with_month_before(x, fields).where("before.zero_balance_code IS NULL AND before.balance > 0")
         .select("vintage_quarter", "reporting_month", F.coalesce(F.col("zero_balance_code") == "01", F.lit(False)).alias("prepaid"),
                 "before.balance", "before.rate", "before.months"))
    due = F.col("balance") - scheduled_principal("balance", "rate", "months")
    out = x.groupBy("vintage_quarter", "reporting_month").agg(
        F.count("*").alias("loans"), F.count_if("prepaid").alias("prepaid_loans"), F.sum(due).alias("balance"),
        F.sum(F.when(F.col("prepaid"), due).otherwise(0.0)).alias("prepaid_balance"))
    return (out.withColumn("smm", F.when(F.col("balance") != 0, F.col("prepaid_balance") / F.col("balance")))
            .withColumn("cpr", 1 - F.pow(1 - F.col("smm"), 12)))


def delinquency_forecast(panel: DataFrame, months: int = 12, history: int = 12) -> DataFrame:
    """Expected loans and balance in each state, from the latest month to ``months`` later.

    The open loans of the latest month move by the rates at which loans moved in the last
    ``history`` calendar months.  Exits, and states that no loan was seen to leave or stay
    in, keep what they hold.  Spark counts loans and moves; what is multiplied is one
    matrix of states.
    """
    spark = panel.sparkSession
    columns = "forecast_month date, state string, expected_loans double, expected_balance double, share double"
    month = F.trunc("monthly_reporting_period", "month")
    latest = panel.agg(F.max(month)).first()[0]
    if latest is None:
        return spark.createDataFrame([], columns)
    code = F.col("zero_balance_code")
    state = _state(F.when(code == "01", "prepaid").when(code.isin(*C.DEFAULT_EXIT_CODES), "default_exit").otherwise("other_exit"))
    end = F.lit(latest)
    states = OPEN_STATES + EXIT_STATES
    place = {s: i for i, s in enumerate(states)}

    moves = np.zeros((len(states), len(states)))
    recent = panel.where(month >= F.add_months(end, -history))  # with the month before the first
    for r in (_transitions(recent, state).where(F.col("reporting_month") > F.add_months(end, -history))
              .groupBy("from_state", "to_state").agg(F.sum("transitions").alias("n")).collect()):
        moves[place[r.from_state], place[r.to_state]] = r.n
    total = moves.sum(axis=1, keepdims=True)
    rates = np.where(total > 0, moves / np.maximum(total, 1), np.eye(len(states)))

    held = np.zeros((2, len(states)))  # loans and balance
    now = panel.where(month == end).select("loan_id", state.alias("state"), "current_actual_upb").dropDuplicates(["loan_id"])
    for r in (now.where(F.col("state").isin(*OPEN_STATES)).groupBy("state")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("current_actual_upb"), F.lit(0.0)).alias("balance")).collect()):
        held[:, place[r.state]] = r.n, r.balance
    loans, rows = held[0].sum(), []
    for ahead in range(months + 1):
        rows += [(ahead, s, float(n), float(b), float(n / loans) if loans else None) for s, n, b in zip(states, *held)]
        held = held @ rates
    return spark.createDataFrame(rows, "ahead int, state string, expected_loans double, expected_balance double, share double").select(
        F.add_months(F.trunc(end, "month"), F.col("ahead")).alias("forecast_month"), "state", "expected_loans", "expected_balance", "share")


def _months(day: str) -> str:
    return f"(12 * year({day}) + month({day}))"


def cure_rates(panel: DataFrame, horizons: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Share of loans back to current within some months of first reaching 90 days past due.

    A loan cures at its first later row that is current and no payoff.  A horizon counts
    only loans that entered early enough to be watched for so long, whether they stayed
    or not.  One aggregation keeps a loan's current months, which the calendar bounds.
    """
    period = "monthly_reporting_period"
    loans = panel.groupBy("loan_id").agg(
        F.expr(f"min(CASE WHEN current_loan_delinquency_status >= 3 THEN struct({period} AS month, vintage_quarter) END) AS entry"),
        F.expr(f"collect_set(CASE WHEN current_loan_delinquency_status = 0 AND zero_balance_code IS NULL THEN {period} END) AS current"))
    entered = attach_one_row(loans.where("entry IS NOT NULL"), panel.agg(F.max(period).alias("latest"))).selectExpr(
        "entry.vintage_quarter", f"{_months('latest')} - {_months('entry.month')} AS watched",
        f"{_months('array_min(filter(current, m -> m > entry.month))')} - {_months('entry.month')} AS taken",
        f"explode(array({', '.join(map(str, horizons))})) AS horizon_months")
    return entered.groupBy("vintage_quarter", "horizon_months").agg(
        F.count("*").alias("entered"), F.count_if(F.expr("watched >= horizon_months")).alias("observed"),
        F.count_if(F.expr("watched >= horizon_months AND taken <= horizon_months")).alias("cured")
    ).withColumn("cure_rate", F.try_divide("cured", "observed"))
