"""Publishes results as CSV files that reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stress import stress_loss_path, stress_multipliers, stress_summary
from ..operators.tail import macro_sensitivity, portfolio_base, scenario_losses, tail_risk
from ..session import fresh_path, materialize
from ..sources.csv_files import read_csv, write_csv
from ..sources.tables import read_table
from . import inputs, reserves, stress, tail


def publish_result_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the reserve, stress and tail-risk summaries as one CSV file each into ``folder``,
    with one file of quarterly losses per scenario, and list what the files hold.

    A later run replaces the files.  Returns for each, read back, its name, the rows below
    its header and the sum of its main figure.
    """
    folder = folder or fresh_path(spark, "published")
    # every summary reads these loans
    loans = materialize(inputs.rule_scored_loans(spark, data_dir).select(
        "original_upb", "original_interest_rate", "original_loan_term", "pd_12m", "lgd_predicted"), "scored_loans")
    path = materialize(stress_loss_path(loans, stress_multipliers(stress.paths(spark, data_dir))), "loss_path")
    base = materialize(portfolio_base(loans), "portfolio_base")
    draws = read_table(spark, data_dir, "macro_draws")
    files = {"ecl_summary.csv": (reserves.scenario_summary(loans), "total_ecl"),
             "stress_test_summary.csv": (stress_summary(path, loans).orderBy("scenario"), "total_loss"),
             "mc_risk_metrics.csv": (tail_risk(scenario_losses(draws, base)), "mean"),
             "mc_sensitivity.csv": (macro_sensitivity(spark, tail.macro_moments(spark, data_dir), base)
                                    .orderBy("variable", "value"), "loss")}
    for scenario in sorted(r[0] for r in path.select("scenario").distinct().collect()):
        files[f"stress_{scenario.replace('/', '_')}_quarterly.csv"] = (
            path.where(F.col("scenario") == scenario).select(*stress.PATH_COLUMNS).orderBy("quarter"), "quarterly_loss")
    held = []
    for name, (result, figure) in files.items():
        write_csv(result, f"{folder}/{name}")
        rows = read_csv(spark, f"{folder}/{name}", result.schema)
        held.append((name, *rows.agg(F.count("*"), F.sum(figure)).first()))
    return spark.createDataFrame(held, "file_name string, data_rows long, total double")
