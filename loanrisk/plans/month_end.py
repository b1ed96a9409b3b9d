"""The month-end reserve over the whole history of a portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models as M
from ..operators.ecl import lifetime_ecl
from ..operators.month_end import open_loan_months, reserve_by_month
from ..session import fresh_path
from ..sources.csv_files import write_csv
from . import inputs
from .models import model_loans, stored_lgd_model, stored_pd_model


def monthly_reserve_run(spark: SparkSession, data_dir: str, output: str | None = None,
                        pd_path: str | None = None, lgd_path: str | None = None) -> DataFrame:
    """Reserve of each reporting month, as it would have been set then.

    Every open loan is scored with that month's macro values by the models stored at the
    paths (a model without a path is fitted and stored first) and valued over its
    remaining term.  Writes the loans of each month (``loan_months``) and the monthly
    summary (``monthly_reserve.csv``) under ``output``; returns the summary.
    """
    root = output or fresh_path(spark, "monthly_reserve")
    loans = model_loans(spark, data_dir)
    card, lgd = stored_pd_model(spark, loans, pd_path), stored_lgd_model(spark, loans, lgd_path)
    rows = open_loan_months(inputs.panel(spark, data_dir), loans, inputs.macro(spark, data_dir), {*card.features, *lgd.features})
    scored = M.score_lgd_model(M.score_pd_model(rows, card), lgd).select(
        "loan_id", "reporting_month", "balance", "current_interest_rate", "remaining_months_legal_maturity", "pd_12m", "lgd_predicted")
    valued = lifetime_ecl(scored, balance="balance", rate="current_interest_rate", term="remaining_months_legal_maturity")
    (valued.drop("current_balance", "ecl_rate").hint("rebalance", "reporting_month")
     .write.partitionBy("reporting_month").parquet(f"{root}/loan_months"))
    stored = spark.read.schema("loan_id string, balance double, pd_12m double, lgd_predicted double, ecl_dollars double, "
                               "reporting_month date").parquet(f"{root}/loan_months")
    reserve_by_month(stored).coalesce(1).write.parquet(f"{root}/summary")
    summary = spark.read.parquet(f"{root}/summary")
    write_csv(summary.orderBy("reporting_month"), f"{root}/monthly_reserve.csv")
    return summary
