"""Macro history, scenario generation, loss distribution and tail-risk jobs."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import tail as Tl
from ..operators.macro import macro_moments as moments_op
from ..operators.panel import origination_snapshot
from ..operators.scoring import rule_based_score
from ..session import fresh_path, materialize, path_exists
from ..sources.csv_files import read_csv, write_csv
from ..sources.tables import read_table
from . import inputs
from .. import config as C

# Reference SQL (DuckDB, over the stored tables as views) stating what some
# of these jobs return; the tests compare each job with its statement.

MACRO_MONTHLY_SQL = f"""
WITH bounds AS (
    SELECT date_trunc('month', MIN(observation_date)) AS lo,
           date_trunc('month', MAX(observation_date)) AS hi
    FROM macro_observations),
grid AS (
    SELECT CAST(g.generate_series AS DATE) AS month
    FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 MONTH) AS g),
last_in_month AS (
    SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
           arg_max(value, observation_date) AS value
    FROM macro_observations WHERE value IS NOT NULL
    GROUP BY series_id, date_trunc('month', observation_date)),
filled AS (
    SELECT grid.month,
           {", ".join(f"last_value(m_{c}.value IGNORE NULLS) OVER (ORDER BY grid.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in C.MACRO_SERIES)}
    FROM grid
    {" ".join(f"LEFT JOIN last_in_month m_{c} ON m_{c}.month = grid.month AND m_{c}.series_id = '{c}'" for c in C.MACRO_SERIES)})
SELECT *,
       unemployment_rate - lag(unemployment_rate, 12) OVER (ORDER BY month)
           AS unemployment_change_12m,
       100.0 * (hpi_national / NULLIF(lag(hpi_national, 12) OVER (ORDER BY month), 0) - 1)
           AS hpi_change_12m_pct,
       100.0 * (gdp / NULLIF(lag(gdp, 4) OVER (ORDER BY month), 0) - 1) AS gdp_growth_pct
FROM filled
"""

def scenario_losses_sql() -> str:
    """Portfolio loss per macro draw, as SQL over the stored tables."""
    from .loans import ORIGINATION_SNAPSHOT_SQL, RULE_SCORES_LOANS_SQL
    return f"""
WITH snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
rule AS ({RULE_SCORES_LOANS_SQL}),
base AS (
    SELECT SUM(r.pd_12m * r.lgd_predicted * COALESCE(s.original_upb, 0)) AS el,
           SUM(COALESCE(s.original_upb, 0)) AS upb
    FROM snapshot s JOIN rule r ON r.loan_id = s.loan_id),
m AS ({SCENARIO_MULTIPLIERS_SQL})
SELECT m.scenario_id, m.pd_multiplier, m.lgd_multiplier,
       m.pd_multiplier * m.lgd_multiplier * base.el AS portfolio_loss,
       m.pd_multiplier * m.lgd_multiplier * base.el / base.upb AS loss_rate
FROM m CROSS JOIN base
"""


def tail_risk_sql() -> str:
    """Loss-distribution summary of the macro draws, as SQL over the stored tables."""
    from .loans import ORIGINATION_SNAPSHOT_SQL
    qs = {"var_99": 0.99, "var_999": 0.999, "p5": 0.05, "p25": 0.25, "p50": 0.5,
          "p75": 0.75, "p95": 0.95}
    quantiles = ", ".join(f"quantile_cont(portfolio_loss, {p}) AS {n}" for n, p in qs.items())
    return f"""
WITH losses AS ({scenario_losses_sql()}),
upb AS (SELECT SUM(COALESCE(original_upb, 0)) AS upb FROM ({ORIGINATION_SNAPSHOT_SQL})),
q AS (
    SELECT AVG(portfolio_loss) AS mean, stddev_pop(portfolio_loss) AS std, {quantiles},
           MIN(portfolio_loss) AS min, MAX(portfolio_loss) AS max
    FROM losses),
es AS (SELECT AVG(l.portfolio_loss) AS es_99 FROM losses l, q WHERE l.portfolio_loss >= q.var_99)
SELECT q.mean, q.std, q.var_99, q.var_999, es.es_99, q.p5, q.p25, q.p50, q.p75, q.p95,
       q.min, q.max, q.mean / upb.upb AS mean_rate, q.var_99 / upb.upb AS var_99_rate,
       es.es_99 / upb.upb AS es_99_rate
FROM q, es, upb
"""


SCENARIO_MULTIPLIERS_SQL = """
SELECT scenario_id,
       LEAST(GREATEST(1 + 0.25 * GREATEST(COALESCE(unemployment_rate - 4.3, 0), 0)
                        + 0.05 * GREATEST(COALESCE(-gdp_growth_annual, 0), 0), 0.5), 5.0)
           AS pd_multiplier,
       LEAST(GREATEST(1 + 0.015 * GREATEST(COALESCE(-(hpi_change_annual - 0), 0), 0), 0.5), 3.0)
           AS lgd_multiplier
FROM macro_draws
"""


def macro_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly macro table, forward-filled, with change series."""
    return inputs.macro(spark, data_dir)


def load_macro_file(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The monthly macro history from the CSV file at ``path``, so that all jobs share one.

    Its first column is the month; the others are found by name.  If there is no file, the
    history is built from the observations in ``data_dir`` and saved there.  With neither, it
    warns and returns no rows.
    """
    if path_exists(spark, path):
        kind = T.StructType([T.StructField("month", T.DateType()), *(T.StructField(c, T.DoubleType()) for c in C.MACRO_COLUMNS)])
        return read_csv(spark, path, kind, first="month")
    history = materialize(inputs.macro(spark, data_dir), "macro_history")
    if history.isEmpty():
        warnings.warn(f"there is no macro file {path} and there are no observations", stacklevel=2)
    else:
        write_csv(history.orderBy("month"), path)
    return history


def macro_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical means, sample stds and correlations of the three scenario variables."""
    return moments_op(inputs.macro(spark, data_dir))


def simulate_macro_scenarios(spark: SparkSession, data_dir: str, n: int = 10_000,
                             seed: int = 42) -> DataFrame:
    """n correlated, bounded random macro scenarios from the history's moments."""
    return Tl.simulate_scenarios(spark, macro_moments(spark, data_dir), n, seed)


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio's one-row total, stored because every branch of a loss report reads it."""
    snap = origination_snapshot(inputs.panel(spark, data_dir))
    return materialize(Tl.portfolio_base(rule_based_score(snap)), "portfolio_base")


def _draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "macro_draws")


def scenario_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded PD and LGD multipliers for each supplied macro scenario."""
    return Tl.scenario_multipliers(_draws(spark, data_dir)).select(
        "scenario_id", "pd_multiplier", "lgd_multiplier")


LOSS_COLUMNS = ("scenario_id", "pd_multiplier", "lgd_multiplier", "portfolio_loss", "loss_rate")


def scenario_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio loss under each supplied macro scenario."""
    return Tl.scenario_losses(_draws(spark, data_dir), _base(spark, data_dir)).select(
        *LOSS_COLUMNS)


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, VaR and expected shortfall of the scenario losses."""
    return Tl.tail_risk(Tl.scenario_losses(_draws(spark, data_dir), _base(spark, data_dir)))


def macro_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss with one macro variable shocked, the others at their means."""
    return Tl.macro_sensitivity(spark, macro_moments(spark, data_dir), _base(spark, data_dir))


def sensitivity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of loss per shocked macro variable, ordered by range."""
    return Tl.sensitivity_ranges(macro_sensitivity(spark, data_dir))


def loss_histogram(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Equal-width histogram of the scenario losses."""
    losses = Tl.scenario_losses(_draws(spark, data_dir), _base(spark, data_dir))
    return Tl.loss_histogram(losses, bins)


def simulated_tail_risk(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42,
                        output: str | None = None) -> DataFrame:
    """The whole tail-risk job: simulate n scenarios, value the portfolio
    under each, write the losses, risk metrics and sensitivities, and return
    the risk metrics."""
    root = output or fresh_path(spark, "tail_risk")
    moments = macro_moments(spark, data_dir)
    moments.write.parquet(f"{root}/macro_moments")
    moments = spark.read.parquet(f"{root}/macro_moments")
    base = _base(spark, data_dir)
    scenarios = Tl.simulate_scenarios(spark, moments, n, seed)
    losses = Tl.scenario_losses(scenarios, base)
    losses.write.parquet(f"{root}/scenario_losses")
    losses = spark.read.parquet(f"{root}/scenario_losses")
    Tl.tail_risk(losses).write.parquet(f"{root}/risk_metrics")
    Tl.macro_sensitivity(spark, moments, base).write.parquet(f"{root}/sensitivity")
    return spark.read.parquet(f"{root}/risk_metrics").select(
        "mean", "std", "var_99", "var_999", "es_99")


_MOMENT_VARIABLES = (("unemployment_rate", "unemployment_rate"),
                     ("hpi_change_annual", "hpi_change_12m_pct"),
                     ("gdp_growth_annual", "gdp_growth_pct"))
MACRO_MOMENTS_SQL = (
    f"WITH m AS ({MACRO_MONTHLY_SQL}), complete AS (SELECT "
    + ", ".join(f"{src} AS {name}" for name, src in _MOMENT_VARIABLES)
    + " FROM m WHERE " + " AND ".join(f"{src} IS NOT NULL" for _, src in _MOMENT_VARIABLES)
    + ") " + " UNION ALL ".join(
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, "
        + ("CASE WHEN COUNT(*) > 0 THEN 1.0 END" if a == b else f"corr({a}, {b})")
        + f" AS corr, AVG({a}) AS mean_a, stddev_samp({a}) AS std_a, COUNT(*) AS n FROM complete"
        for a, _ in _MOMENT_VARIABLES for b, _ in _MOMENT_VARIABLES))


def loss_histogram_sql(bins: int = 80) -> str:
    """Equal-width histogram of the scenario losses, as SQL over the stored tables."""
    return f"""
WITH losses AS ({scenario_losses_sql()}),
rng AS (SELECT MIN(portfolio_loss) AS lo, MAX(portfolio_loss) AS hi FROM losses),
binned AS (
    SELECT CASE WHEN rng.hi = rng.lo THEN 1
                ELSE LEAST(CAST(floor((l.portfolio_loss - rng.lo) / ((rng.hi - rng.lo) / {bins}))
                                AS INTEGER) + 1, {bins}) END AS bin
    FROM losses l CROSS JOIN rng),
counts AS (SELECT bin, COUNT(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(g.range AS INTEGER) AS bin, rng.lo, rng.hi
         FROM rng, range(1, {bins + 1}) AS g WHERE rng.hi <> rng.lo OR g.range = 1)
SELECT g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / {bins}) AS lower,
       CASE WHEN g.hi = g.lo THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / {bins}) END AS upper,
       COALESCE(c.n, 0) AS count
FROM grid g LEFT JOIN counts c ON c.bin = g.bin
"""


def macro_sensitivity_sql() -> str:
    """Loss with one macro variable shocked and the others at their historical
    means, as SQL over the stored tables."""
    from .loans import ORIGINATION_SNAPSHOT_SQL, RULE_SCORES_LOANS_SQL
    shocks = ", ".join(f"('{v}', CAST({x!r} AS DOUBLE))"
                       for v, xs in C.SENSITIVITY_GRID.items() for x in xs)
    return f"""
WITH moments AS ({MACRO_MOMENTS_SQL}),
means AS (
    SELECT MAX(CASE WHEN var_a = 'unemployment_rate' THEN mean_a END) AS u,
           MAX(CASE WHEN var_a = 'hpi_change_annual' THEN mean_a END) AS h,
           MAX(CASE WHEN var_a = 'gdp_growth_annual' THEN mean_a END) AS g
    FROM moments WHERE var_a = var_b),
snapshot AS ({ORIGINATION_SNAPSHOT_SQL}),
rule AS ({RULE_SCORES_LOANS_SQL}),
base AS (
    SELECT SUM(r.pd_12m * r.lgd_predicted * COALESCE(s.original_upb, 0)) AS el,
           SUM(COALESCE(s.original_upb, 0)) AS upb
    FROM snapshot s JOIN rule r ON r.loan_id = s.loan_id),
shocks AS (SELECT * FROM (VALUES {shocks}) AS t(variable, value)),
x AS (
    SELECT variable, value,
           CASE WHEN variable = 'unemployment_rate' THEN value ELSE u END AS u,
           CASE WHEN variable = 'hpi_change_annual' THEN value ELSE h END AS h,
           CASE WHEN variable = 'gdp_growth_annual' THEN value ELSE g END AS g
    FROM shocks CROSS JOIN means),
m AS (
    SELECT variable, value,
           LEAST(GREATEST(1 + 0.25 * GREATEST(COALESCE(u - 4.3, 0), 0)
                            + 0.05 * GREATEST(COALESCE(-g, 0), 0), 0.5), 5.0) AS pd_multiplier,
           LEAST(GREATEST(1 + 0.015 * GREATEST(COALESCE(-(h - 0), 0), 0), 0.5), 3.0)
               AS lgd_multiplier
    FROM x)
SELECT variable, value, pd_multiplier, lgd_multiplier,
       pd_multiplier * lgd_multiplier * base.el AS loss,
       pd_multiplier * lgd_multiplier * base.el / base.upb AS loss_rate
FROM m CROSS JOIN base
"""


def sensitivity_ranges_sql() -> str:
    """Range of loss per shocked variable, as SQL over the stored tables."""
    return f"""
WITH s AS ({macro_sensitivity_sql()}),
r AS (SELECT variable, MIN(loss) AS min_loss, MAX(loss) AS max_loss,
             MAX(loss) - MIN(loss) AS range FROM s GROUP BY variable)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY range DESC, variable) AS INTEGER) AS rank FROM r
"""
