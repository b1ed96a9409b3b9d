"""Standard reports on how a portfolio moves and whether its reserve holds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import attribution, movement, vintage
from ..operators.ecl import lifetime_ecl
from ..operators.month_end import current_ltv, underwater_share
from ..operators.scoring import rule_based_score
from ..session import fresh_path, materialize
from ..sources.tables import read_panel
from . import inputs, loans


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transition rates between delinquency states."""
    return movement.roll_rates(read_panel(spark, data_dir))


def _servicing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/servicing_months.parquet").withColumnRenamed("loan_key", "loan_id")


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of seriously late loans back to current within 3, 6 and 12 months, per origination quarter."""
    return movement.cure_rates(_servicing(spark, data_dir))


def delinquency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and balance in each delinquency state over the next twelve months."""
    return movement.delinquency_forecast(_servicing(spark, data_dir))


def competing_risk_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default and prepayment by months on book, per credit-score band."""
    return vintage.competing_risk_curves(read_panel(spark, data_dir))


def negative_equity(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Open loans and balance under water per month, from the house-price index; the current
    loan-to-value of each loan and month is stored under ``output``."""
    path = output or fresh_path(spark, "current_ltv")
    current_ltv(inputs.panel(spark, data_dir), inputs.macro(spark, data_dir)).write.parquet(path)
    return underwater_share(spark.read.parquet(path))


def prepayment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMM and CPR per vintage and reporting month."""
    return movement.prepayment_speed(read_panel(spark, data_dir))


def macro_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans without a value of each macro series in their origination month."""
    joined = loans.loan_macro_join(spark, data_dir)
    counts = joined.agg(F.count("*").alias("loans"), *(F.count_if(F.col(c).isNull()).alias(c) for c in C.MACRO_COLUMNS))
    return (counts.unpivot("loans", list(C.MACRO_COLUMNS), "column_name", "missing")
            .select("column_name", "loans", "missing", F.try_divide(F.col("missing"), F.col("loans")).alias("missing_share")))


def ecl_attribution(spark: SparkSession, data_dir: str, run_from: date | None = None,
                    run_to: date | None = None) -> DataFrame:
    """Change in ECL between two stored reserve runs, by default the two latest;
    without two runs there are no rows."""
    runs = spark.read.parquet(f"{data_dir}/reserve_runs.parquet")
    if run_from is None or run_to is None:
        latest = [r.run_date for r in runs.select("run_date").distinct().orderBy(F.desc("run_date")).limit(2).collect()]
        run_to, run_from = latest if len(latest) == 2 else (None, None)
    return attribution.ecl_attribution(runs.where(F.col("run_date") == F.lit(run_from)), runs.where(F.col("run_date") == F.lit(run_to)))


def reserve_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime loss expected at origination against the loss realised so far."""
    scored = rule_based_score(inputs.loans(spark, data_dir)).select(
        F.col("origination_quarter").alias("vintage_quarter"), "original_upb", "original_interest_rate",
        "original_loan_term", "pd_12m", "lgd_predicted", "default_flag", "total_loss", "ead")
    defaulted, known = F.col("default_flag") == 1, F.col("total_loss").isNotNull()
    zero = F.lit(0.0)
    sums = materialize(lifetime_ecl(scored).groupBy("vintage_quarter").agg(
        F.count("*").alias("loans"), F.sum(F.coalesce("original_upb", zero)).alias("balance"),
        F.sum("ecl_dollars").alias("expected_loss"), F.count_if(defaulted).alias("defaults"),
        F.count_if(defaulted & known).alias("resolved"),
        F.sum(F.when(defaulted & known, F.col("total_loss")).otherwise(zero)).alias("realised_loss"),
        F.sum(F.when(defaulted & ~known, F.coalesce("ead", zero)).otherwise(zero)).alias("open_exposure")), "backtest")
    total = sums.groupBy(F.lit("TOTAL").alias("vintage_quarter")).agg(
        *(F.sum(c).alias(c) for c in sums.columns if c != "vintage_quarter"))
    balance = F.when(F.col("balance") != 0, F.col("balance"))
    return sums.unionByName(total).withColumns({
        "expected_rate": F.col("expected_loss") / balance, "realised_rate": F.col("realised_loss") / balance,
        "coverage": F.when(F.col("realised_loss") > 0, F.col("expected_loss") / F.col("realised_loss"))})
