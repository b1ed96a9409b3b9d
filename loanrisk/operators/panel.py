"""Fold the loan-month panel into one row per loan.

The fold is one aggregation on ``loan_id``: one scan of the panel and one
exchange.  Each map task first folds its own rows, so repeated rows and a hot
group of copies are gone before the shuffle.  Catalyst drops the aggregates
that a query does not read, and the panel columns behind them: a query of
numbers and dates keeps a hash aggregate, one that reads codes or the balance
history sorts the rows of each task.

The balance on the second-latest period (exposure at default) and the months
observed come from the set of a loan's distinct (period, balance) pairs.  The
calendar bounds that set, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..sources.tables import (COST_COLUMNS, LOSS_COLUMNS, PROCEEDS_COLUMNS, STATIC_COLUMNS,
                              STATIC_DOUBLES, STATIC_STRINGS)

PERIOD = "monthly_reporting_period"

# The aggregates are written as SQL expressions: a fold has about sixty of
# them, and building each through the Column API costs a round trip to the
# JVM, which on small inputs took longer than the aggregation itself.
_EXIT_CODES_SQL = ", ".join(f"'{c}'" for c in C.DEFAULT_EXIT_CODES)


VINTAGE_SQL = "MIN(vintage_quarter) AS origination_quarter"


def _flag_sql(cond: str) -> str:
    return f"CAST(COALESCE({cond}, false) AS INT)"


def default_sql(threshold: int = C.DEFAULT_DELINQUENCY_THRESHOLD,
                 codes=C.DEFAULT_EXIT_CODES) -> str:
    listed = ", ".join(f"'{c}'" for c in codes)
    return (f"(current_loan_delinquency_status >= {threshold} "
            f"OR zero_balance_code IN ({listed}))")


def _earliest_known(c: str) -> Column:
    return F.expr(f"min_by({c}, CASE WHEN {c} IS NOT NULL THEN {PERIOD} END) AS {c}")


def _latest_known(c: str, alias: str | None = None) -> Column:
    return F.expr(f"max_by({c}, CASE WHEN {c} IS NOT NULL THEN {PERIOD} END) AS {alias or c}")


def origination_snapshot(panel: DataFrame) -> DataFrame:
    """Per loan, the earliest known value of each of the 22 static fields, and its vintage."""
    return panel.groupBy("loan_id").agg(*[_earliest_known(c) for c in STATIC_COLUMNS], F.expr(VINTAGE_SQL))


def default_labels(panel: DataFrame, threshold: int = C.DEFAULT_DELINQUENCY_THRESHOLD,
                   codes=C.DEFAULT_EXIT_CODES, by: Sequence[str] = ("loan_id",),
                   also: Sequence[Column] = ()) -> DataFrame:
    """Worst delinquency (0 when always unknown) and the ever-defaulted flag; ``also``
    names further aggregates to take in the same pass."""
    return panel.groupBy(*by).agg(
        F.expr("CAST(COALESCE(MAX(current_loan_delinquency_status), 0) AS INT) "
               "AS max_delinquency_status"),
        F.expr(f"CAST(MAX({_flag_sql(default_sql(threshold, codes))}) AS INT) AS default_flag"), *also)


def _loan_aggregates() -> list[Column]:
    aggs = [_earliest_known(c) for c in STATIC_COLUMNS if c not in STATIC_STRINGS]
    status = "current_loan_delinquency_status"
    aggs += [F.expr(e) for e in (
        f"CAST(COALESCE(MAX({status}), 0) AS INT) AS max_delinquency_status",
        f"CAST(MAX({_flag_sql(default_sql())}) AS INT) AS default_flag",
        f"CAST(MAX({_flag_sql(f'{status} >= {C.DEFAULT_DELINQUENCY_THRESHOLD}')}) AS INT) "
        "AS defaulted_by_delinquency",
        f"CAST(MAX({_flag_sql(f'zero_balance_code IN ({_EXIT_CODES_SQL})')}) AS INT) "
        "AS defaulted_by_exit_code",
    )]
    aggs += [_latest_known(c) for c in LOSS_COLUMNS]
    aggs.append(_latest_known("loan_age", "loan_age_at_default"))
    aggs += [F.expr(e) for e in (
        "CAST(MAX(CAST(COALESCE(modification_flag = 'Y', false) AS INT)) AS INT) AS was_modified",
        "MAX(loan_age) AS max_loan_age",
        f"CAST(MAX({_flag_sql('net_sale_proceeds IS NOT NULL')}) AS INT) AS has_sale_proceeds",
        f"MAX({PERIOD}) AS last_period",
        f"collect_set(named_struct('period', {PERIOD}, 'upb', current_actual_upb)) AS history",
    )]
    aggs += [_earliest_known(c) for c in STATIC_STRINGS]
    return aggs + [F.expr(VINTAGE_SQL), F.expr(f"max_by(zero_balance_code, {PERIOD}) AS last_zero_balance_code")]


def loss_sql(ead: str = "ead") -> dict[str, str]:
    """Realised loss arithmetic on per-loan workout fields, as SQL
    expressions over the workout columns and the ``ead`` expression.

    Costs treat NULL as 0.  Recovery is NULL when net sale proceeds are
    unknown, otherwise the other NULL proceeds count as 0.  LGD is defined
    only for a positive EAD and a known recovery, then clipped to
    [0, 1.5] keeping NULL.
    """
    lo, hi = C.LGD_CLIP_FIT
    costs = " + ".join(f"COALESCE({c}, 0D)" for c in COST_COLUMNS)
    others = " + ".join(f"COALESCE({c}, 0D)" for c in PROCEEDS_COLUMNS[1:])
    recovery = f"CASE WHEN net_sale_proceeds IS NOT NULL THEN net_sale_proceeds + {others} END"
    loss = f"(({ead}) - ({recovery}) + ({costs}))"
    lgd_raw = f"CASE WHEN ({ead}) > 0 AND ({recovery}) IS NOT NULL THEN {loss} / ({ead}) END"
    lgd = (f"CAST(CASE WHEN ({lgd_raw}) < {lo} THEN {lo} WHEN ({lgd_raw}) > {hi} THEN {hi} "
           f"ELSE ({lgd_raw}) END AS DOUBLE)")
    return {"total_costs": f"CAST({costs} AS DOUBLE)", "total_recovery": recovery,
            "total_loss": loss, "lgd_raw": lgd_raw, "lgd": lgd}


def fold_panel(panel: DataFrame) -> DataFrame:
    """One row per loan with origination, outcome, workout and lifetime facts.

    Loss columns (ead … was_modified) are kept for defaulted loans only and
    NULL for the others.
    """
    loans = panel.groupBy("loan_id").agg(*_loan_aggregates())
    changed = {c: f"CASE WHEN default_flag = 1 THEN {c} END AS {c}" for c in ("loan_age_at_default", "was_modified")}
    changed["history"] = "CAST(size(array_distinct(history.period)) AS BIGINT) AS months_observed"
    kept = [changed.get(c, f"`{c}`") for c in loans.columns if c != "last_period"]
    # the largest pair before the latest period: that period's known balance
    before = "array_max(filter(history, x -> x.period < last_period)).upb AS ead_candidate"
    losses = [f"CASE WHEN default_flag = 1 THEN {e} END AS {c}" for c, e in
              {"ead": "ead_candidate", **loss_sql("ead_candidate")}.items()]
    return loans.selectExpr("*", before).selectExpr(*kept, *losses)


def realised_lgd(loans: DataFrame) -> DataFrame:
    """Defaulted loans with exposure, costs, recoveries and realised LGD."""
    return (loans.filter(F.col("default_flag") == 1)
            .select("loan_id", "ead", "total_costs", "total_recovery", "total_loss",
                    "lgd_raw", "lgd", "loan_age_at_default",
                    F.col("was_modified").cast("int").alias("was_modified")))


def loan_lifetime(loans: DataFrame) -> DataFrame:
    """How long each loan was observed and whether sale proceeds were reported."""
    return loans.select("loan_id", "max_loan_age", F.col("months_observed").cast("long"),
                        F.col("has_sale_proceeds").cast("int"))


SNAPSHOT_COLUMNS = ("loan_id",) + STATIC_DOUBLES + tuple(
    c for c in STATIC_COLUMNS if c not in STATIC_DOUBLES) + ("origination_quarter",)
