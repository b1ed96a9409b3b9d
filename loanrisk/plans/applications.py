"""Application scoring jobs (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.scoring import score_applications_rule as score_rule
from ..sources.tables import read_table
from .loans import rating_sql

_GRADE, _LABEL = rating_sql("pd")

# Reference SQL (DuckDB, over the stored tables as views) stating what the
# rule scoring job returns; the tests compare the job with it.
SCORE_APPLICATIONS_RULE_SQL = f"""
WITH apps AS (SELECT DISTINCT * FROM loan_applications),
inputs AS (
    SELECT app_id, amount, term, has_mortgage_insurance,
           upper(trim(occupancy)) AS occupancy, upper(trim(purpose)) AS purpose,
           CASE WHEN property_value > 0 THEN LEAST(100.0 * amount / property_value, 200.0)
                ELSE 100.0 END AS ltv,
           COALESCE(fico, 720) AS fico, COALESCE(dti, 35) AS dti,
           COALESCE(unemployment_rate, 4.3) AS u
    FROM apps),
scored AS (
    SELECT *,
           LEAST(GREATEST(0.12 + 0.002 * (720 - fico) + 0.001 * (ltv - 75) + 0.001 * (dti - 35)
                          + 0.02 * (u - 4.3)
                          + CASE WHEN occupancy = 'I' THEN 0.04 ELSE 0 END
                          + CASE WHEN purpose = 'C' THEN 0.02 ELSE 0 END, 0.005), 0.95) AS pd,
           LEAST(GREATEST(0.35 + 0.003 * (ltv - 75)
                          - CASE WHEN has_mortgage_insurance = 1 THEN 0.12 ELSE 0 END, 0.05),
                 0.95) AS lgd
    FROM inputs)
SELECT app_id, ltv, pd, lgd, {_GRADE} AS grade, {_LABEL} AS rating_label,
       pd * lgd * amount * LEAST(term / 12.0, 5.0) AS quick_ecl
FROM scored
"""

RULE_COLUMNS = ("app_id", "ltv", "pd", "lgd", "grade", "rating_label", "quick_ecl")


def score_applications_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule PD, LGD, grade and quick expected loss of every distinct application."""
    return score_rule(read_table(spark, data_dir, "loan_applications")).select(*RULE_COLUMNS)
