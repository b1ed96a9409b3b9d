"""Shared inputs of the jobs: the loan table and the monthly macro table,
built from the stored tables under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import build_loan_table, loan_features
from ..operators.macro import macro_monthly
from ..operators.panel import fold_panel
from ..operators.scoring import rule_based_score
from ..sources.tables import read_panel, read_table


def panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_panel(spark, data_dir, columns)


def macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_monthly(read_table(spark, data_dir, "macro_observations"))


def loans(spark: SparkSession, data_dir: str, with_macro: bool = False) -> DataFrame:
    """The loan table (one row per loan), with origination-month macro
    values when ``with_macro``."""
    if with_macro:
        return build_loan_table(panel(spark, data_dir), macro(spark, data_dir))
    return loan_features(fold_panel(panel(spark, data_dir)))


def rule_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan table with rule PD and LGD (``pd_12m``, ``lgd_predicted``)."""
    return rule_based_score(loans(spark, data_dir))
