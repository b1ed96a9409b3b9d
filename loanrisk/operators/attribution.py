"""Why the reserve changed between two runs: loans that joined or left, and
new PDs, LGDs and exposures of the loans in both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ecl import lifetime_ecl
from .features import band_columns
from .segments import segment_table

EXPOSURE = ("original_upb", "interest_rate", "original_loan_term", "loan_age")
_FIELDS = ("origination_date", "borrower_credit_score", "original_ltv", *EXPOSURE, "pd_12m", "lgd_predicted")


def ecl_attribution(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Change in lifetime ECL between two runs by segment.

    Loans in both runs are valued four times while the later run's PD, then LGD,
    then exposure replace the earlier ones; each step's change is that input's
    effect.  Segments come from the later run where a loan is in it.
    """
    def side(run: DataFrame, name: str) -> DataFrame:
        return run.dropDuplicates(["loan_key"]).select("loan_key", F.struct(*_FIELDS).alias(name))

    both = side(earlier, "old").join(side(later, "new"), "loan_key", "full")
    # step 0 has the earlier run's inputs, step 3 the later run's
    joined, left = F.col("old").isNull(), F.col("new").isNull()
    steps = (F.when(joined, F.array(F.lit(3))).when(left, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, range(4)))))
    now = F.when(left, F.col("old")).otherwise(F.col("new"))
    x = both.select("old", "new", now.alias("now"), (~joined & ~left).alias("stays"), F.explode(steps).alias("step"))

    def taken(field: str, step: int):
        return F.when(F.col("step") >= step, F.col(f"new.{field}")).otherwise(F.col(f"old.{field}")).alias(field)

    valued = lifetime_ecl(
        x.select("stays", "step", taken("pd_12m", 1), taken("lgd_predicted", 2), *(taken(f, 3) for f in EXPOSURE),
                 F.col("now.borrower_credit_score").alias("borrower_credit_score"),
                 F.col("now.original_ltv").alias("original_ltv"), F.lit(None).cast("double").alias("dti"),
                 F.year("now.origination_date").alias("origination_year"), F.lit("ALL").alias("total"))
        .withColumns(band_columns())
        .select("stays", "step", "pd_12m", "lgd_predicted", *EXPOSURE, "fico_bucket", "ltv_bucket",
                "origination_year", "total"),
        rate="interest_rate", age="loan_age")

    def change(stays: bool, step: int):
        """ECL of a step less that of the step before."""
        kept = F.col("stays") if stays else ~F.col("stays")
        before = step - 1 if stays else 0
        return F.sum(F.when(kept & (F.col("step") == step), F.col("ecl_dollars"))
                     .when(kept & (F.col("step") == before), -F.col("ecl_dollars")).otherwise(0.0))

    at = lambda step: F.sum(F.when(F.col("step") == step, F.col("ecl_dollars")).otherwise(0.0))
    out = segment_table(valued, ("fico_bucket", "ltv_bucket", "origination_year", "total"), [
        at(0).alias("ecl_from"), at(3).alias("ecl_to"), change(False, 3).alias("volume_effect"),
        change(True, 1).alias("pd_effect"), change(True, 2).alias("lgd_effect"), change(True, 3).alias("exposure_effect")])
    return out.withColumn("change", F.col("ecl_to") - F.col("ecl_from")).select(
        "dimension", "segment", "ecl_from", "ecl_to", "change", "volume_effect", "pd_effect", "lgd_effect", "exposure_effect")
