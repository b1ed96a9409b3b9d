"""Macro-economic series: monthly alignment, forward fill, change series,
the origination-month join and historical moments.

The monthly table has one row per calendar month of the observed range, so
its size is fixed by the calendar (about 170 rows for 2000–2013) whatever
the portfolio size; Spark broadcasts it to the loan table by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C


def resample_monthly(obs: DataFrame, series=C.MACRO_SERIES) -> DataFrame:
    """Mixed-frequency observations (series_id, observation_date, value) →
    one row per month of the observed range with each series' last non-NULL
    value in that month (NULL where a month has none)."""
    x = obs.withColumn("month", F.trunc("observation_date", "month"))
    bounds = x.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("month"))
    last_in_month = (x.filter(F.col("value").isNotNull())
                     .groupBy("series_id", "month")
                     .agg(F.max_by("value", "observation_date").alias("value")))
    wide = (last_in_month.groupBy("month").pivot("series_id", list(series))
            .agg(F.first("value")))
    return grid.join(wide, "month", "left")


def forward_fill(monthly: DataFrame, columns=C.MACRO_SERIES) -> DataFrame:
    """Carry each series' last value forward without limit; leading gaps stay
    NULL.  The window spans the month grid, a calendar-bounded table."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def macro_changes(monthly: DataFrame, unemployment_lag: int = C.UNEMPLOYMENT_CHANGE_LAG,
                  hpi_lag: int = C.HPI_CHANGE_LAG, gdp_lag: int = C.GDP_GROWTH_LAG) -> DataFrame:
    """12-month unemployment change, 12-month HPI % change and GDP % change
    over ``gdp_lag`` monthly rows; NULL inputs or zero divisors give NULL."""
    w = Window.orderBy("month")
    u, h, g = F.col("unemployment_rate"), F.col("hpi_national"), F.col("gdp")
    return monthly.withColumns({
        "unemployment_change_12m": u - F.lag(u, unemployment_lag).over(w),
        "hpi_change_12m_pct": F.lit(100.0) * (F.try_divide(h, F.lag(h, hpi_lag).over(w)) - 1),
        "gdp_growth_pct": F.lit(100.0) * (F.try_divide(g, F.lag(g, gdp_lag).over(w)) - 1),
    })


def macro_monthly(obs: DataFrame) -> DataFrame:
    """Gap-free monthly macro table with forward fill and derived changes."""
    m = macro_changes(forward_fill(resample_monthly(obs)))
    return m.select("month", *C.MACRO_COLUMNS)


def join_macro(loans: DataFrame, macro: DataFrame) -> DataFrame:
    """Attach the origination month's macro values to every loan (left join:
    loans outside the grid or without a date keep NULLs) and
    ``fico_x_unemployment``."""
    small = macro.select("month", *C.MACRO_COLUMNS)
    drop = [c for c in C.MACRO_COLUMNS if c in loans.columns]
    out = (loans.drop(*drop)
           .withColumn("_month", F.trunc("origination_date", "month"))
           .join(small.withColumnRenamed("month", "_month"), "_month", "left")
           .drop("_month"))
    return out.withColumn("fico_x_unemployment",
                          F.col("borrower_credit_score") * F.col("unemployment_rate"))


def macro_moments(monthly: DataFrame, variables=C.SIMULATED_VARIABLES) -> DataFrame:
    """Means, sample stds and Pearson correlations over months complete in
    all variables: one row per ordered pair (var_a, var_b)."""
    names = [n for n, _ in variables]
    src = monthly.select(*[F.col(c).alias(n) for n, c in variables]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")]
    for n in names:
        aggs += [F.avg(n).alias(f"mean__{n}"), F.stddev_samp(n).alias(f"std__{n}")]
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            aggs.append(F.corr(a, b).alias(f"corr__{a}__{b}"))
    wide = src.agg(*aggs)
    rows = []
    for a in names:
        for b in names:
            if a == b:
                corr = F.when(F.col("n") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if names.index(a) < names.index(b) else (b, a)
                corr = F.col(f"corr__{x}__{y}")
            rows.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                 corr.cast("double").alias("corr"),
                                 F.col(f"mean__{a}").alias("mean_a"),
                                 F.col(f"std__{a}").alias("std_a"),
                                 F.col("n").cast("long").alias("n")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
