"""Loss distribution and tail risk over tables of macro scenarios.

Scenarios are rows of a DataFrame (user-supplied, or drawn by
:func:`simulate_scenarios`), valued against a portfolio aggregate.  The
portfolio is reduced to its baseline expected loss once; each scenario then
scales it by its multipliers, a row-local projection, so the work grows
with the number of scenarios, not scenarios × loans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import lgd_multiplier, pd_multiplier
from .quantiles import attach_one_row, exact_quantiles


def scenario_multipliers(scenarios: DataFrame,
                         p: C.MultiplierParams = C.SCENARIO_MULTIPLIERS) -> DataFrame:
    """Bounded PD and LGD multipliers per scenario row; a NULL variable adds nothing."""
    du = F.col("unemployment_rate") - F.lit(p.base_unemployment)
    dh = F.col("hpi_change_annual") - F.lit(p.base_hpi_change)
    g = (F.col("gdp_growth_annual") if "gdp_growth_annual" in scenarios.columns
         else F.lit(None).cast("double"))
    return scenarios.withColumns({"pd_multiplier": pd_multiplier(du, g, p),
                                  "lgd_multiplier": lgd_multiplier(dh, p)})


def portfolio_base(scored: DataFrame, balance: str = "original_upb") -> DataFrame:
    """One row: baseline expected loss Σ PD × LGD × balance and Σ balance."""
    bal = F.coalesce(F.col(balance), F.lit(0.0))
    return scored.agg(F.sum(F.col("pd_12m") * F.col("lgd_predicted") * bal).alias("base_el"),
                      F.sum(bal).alias("total_balance"))


def scenario_losses(scenarios: DataFrame, base: DataFrame) -> DataFrame:
    """Portfolio loss = PD multiplier × LGD multiplier × base EL, and its rate.
    Multipliers are applied to the aggregate, so no per-loan caps apply."""
    x = attach_one_row(scenario_multipliers(scenarios), base)
    loss = F.col("pd_multiplier") * F.col("lgd_multiplier") * F.col("base_el")
    return x.withColumns({"portfolio_loss": loss,
                          "loss_rate": F.try_divide(loss, F.col("total_balance"))})


TAIL_PROBS = (0.99, 0.999, 0.05, 0.25, 0.50, 0.75, 0.95)
TAIL_NAMES = ("var_99", "var_999", "p5", "p25", "p50", "p75", "p95")


def tail_risk(losses: DataFrame, by: Sequence[str] = (), loss: str = "portfolio_loss",
              total_balance: str = "total_balance") -> DataFrame:
    """Mean, population std, VaR 99 and 99.9, ES 99 (mean of losses at or
    beyond VaR 99), percentiles and min/max, with rates over the balance."""
    q = exact_quantiles(losses, loss, TAIL_PROBS, by, TAIL_NAMES)
    key = list(by) or ["_all"]
    x = losses if by else losses.withColumn("_all", F.lit(0))
    q = q if by else q.withColumn("_all", F.lit(0))
    joined = x.join(q.select(*key, "var_99"), key, "left")
    stats = joined.groupBy(*key).agg(
        F.avg(loss).alias("mean"), F.stddev_pop(loss).alias("std"),
        F.avg(F.when(F.col(loss) >= F.col("var_99"), F.col(loss))).alias("es_99"),
        F.min(loss).alias("min"), F.max(loss).alias("max"),
        F.first(total_balance).alias("_bal"))
    out = stats.join(q.drop("n"), key, "left")
    out = out.withColumns({
        "mean_rate": F.try_divide(F.col("mean"), F.col("_bal")),
        "var_99_rate": F.try_divide(F.col("var_99"), F.col("_bal")),
        "es_99_rate": F.try_divide(F.col("es_99"), F.col("_bal")),
    })
    cols = ["mean", "std", "var_99", "var_999", "es_99", "p5", "p25", "p50", "p75", "p95",
            "min", "max", "mean_rate", "var_99_rate", "es_99_rate"]
    return out.select(*by, *cols)


def sensitivity_grid(spark: SparkSession, moments: DataFrame, grid=None) -> DataFrame:
    """One scenario per (variable, value): that variable set, the others at
    their historical means."""
    grid = C.SENSITIVITY_GRID if grid is None else grid
    rows = [(var, float(v), i) for var, vals in grid.items() for i, v in enumerate(vals)]
    shocks = spark.createDataFrame(rows, "variable string, value double, _pos int")
    means = (moments.filter(F.col("var_a") == F.col("var_b"))
             .groupBy().pivot("var_a", list(grid.keys())).agg(F.first("mean_a")))
    x = attach_one_row(shocks, means)
    return x.withColumns({v: F.when(F.col("variable") == v, F.col("value")).otherwise(F.col(v))
                          for v in grid.keys()})


def macro_sensitivity(spark: SparkSession, moments: DataFrame, base: DataFrame,
                      grid=None) -> DataFrame:
    """Loss when one macro variable is shocked and the others sit at their means."""
    sc = sensitivity_grid(spark, moments, grid)
    valued = scenario_losses(sc, base)
    return valued.select("variable", "value", "pd_multiplier", "lgd_multiplier",
                         F.col("portfolio_loss").alias("loss"), "loss_rate")


def sensitivity_ranges(sensitivity: DataFrame) -> DataFrame:
    """Min, max and range of loss per variable, ranked by range."""
    from pyspark.sql import Window
    r = sensitivity.groupBy("variable").agg(F.min("loss").alias("min_loss"),
                                            F.max("loss").alias("max_loss"))
    r = r.withColumn("range", F.col("max_loss") - F.col("min_loss"))
    w = Window.orderBy(F.col("range").desc(), F.col("variable").asc())
    return r.withColumn("rank", F.row_number().over(w).cast("int"))


def loss_histogram(losses: DataFrame, bins: int = 80, loss: str = "portfolio_loss") -> DataFrame:
    """Equal-width histogram from min to max; the maximum falls in the last
    bin; empty bins are listed; equal losses give one full bin."""
    spark = losses.sparkSession
    rng = losses.agg(F.min(loss).alias("lo"), F.max(loss).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    x = attach_one_row(losses.select(loss), rng)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(loss) - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = attach_one_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")),
                          rng)
    grid = grid.filter((F.col("hi") != F.col("lo")) | (F.col("bin") == 1))
    out = grid.join(counts, "bin", "left")
    lower = F.col("lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * width)
    return out.select("bin", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_factor(moments_rows: list) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Means, stds and a lower-triangular factor L with L Lᵀ = R (R made
    positive definite by adding |λmin| + 0.01 to the diagonal if needed)."""
    names = []
    for r in moments_rows:
        if r["var_a"] not in names:
            names.append(r["var_a"])
    k = len(names)
    R = np.eye(k)
    mean = np.zeros(k)
    std = np.zeros(k)
    for r in moments_rows:
        i, j = names.index(r["var_a"]), names.index(r["var_b"])
        R[i, j] = r["corr"] if r["corr"] is not None else (1.0 if i == j else 0.0)
        mean[i], std[i] = r["mean_a"], r["std_a"]
    lam = float(np.linalg.eigvalsh(R).min())
    if lam < 0:
        R = R + np.eye(k) * (abs(lam) + 0.01)
    L = np.linalg.cholesky(R)
    return names, mean, std, L


def _uniform(seed: int, var: int, draw: int):
    """A uniform in (0, 1) from a 64-bit hash of (seed, scenario, variable, draw)."""
    h = F.xxhash64(F.lit(seed), F.col("scenario_id"), F.lit(var), F.lit(draw))
    # 53 random bits from the hash → (0, 1)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def simulate_scenarios(spark: SparkSession, moments: DataFrame, n: int, seed: int = 42,
                       bounds=None) -> DataFrame:
    """n correlated, bounded macro scenarios: mean + std × (L z), z standard
    normal from Box–Muller on hashed uniforms, so the same seed gives the
    same rows whatever the partitioning.  Only the 3 × 3 moment table is
    collected; the draws are column expressions over ``spark.range(n)``."""
    bounds = C.SIMULATION_BOUNDS if bounds is None else bounds
    names, mean, std, L = correlation_factor(moments.collect())
    x = spark.range(n).withColumnRenamed("id", "scenario_id")
    z = []
    for i in range(len(names)):
        u1, u2 = _uniform(seed, i, 0), _uniform(seed, i, 1)
        z.append(F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2))
    zc = [f"_z{i}" for i in range(len(names))]
    x = x.select("scenario_id", *[zi.alias(c) for zi, c in zip(z, zc)])
    cols = [F.col("scenario_id")]
    for i, name in enumerate(names):
        mix = sum((F.lit(float(L[i, j])) * F.col(zc[j]) for j in range(i + 1)), F.lit(0.0))
        v = F.lit(float(mean[i])) + F.lit(float(std[i])) * mix
        lo, hi = bounds.get(name, (None, None))
        if lo is not None:
            v = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
        cols.append(v.alias(name))
    return x.select(*cols)
