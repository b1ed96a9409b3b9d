"""Exposure, PD term structure and discounted lifetime expected credit loss.

Lifetime ECL costs loans × up to 360 monthly steps.  The kernel runs in
``mapInArrow``: each Arrow batch of loans is one NumPy vector, and the
month loop updates survival, balance and discount factors for the whole
batch at once, so Python work is per month, never per loan.  The same
formula is also available as a JVM-only ``aggregate`` fold
(:func:`lifetime_ecl_fold`) used to cross-check the kernel.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions import clip, scheduled_balance
from ..session import ship_package
from .quantiles import exact_median


def sanitize_ecl_inputs(loans: DataFrame, balance: str = "original_upb",
                        rate: str = "original_interest_rate", term: str = "original_loan_term",
                        age: str | None = None, pd_col: str = "pd_12m",
                        lgd_col: str = "lgd_predicted", p: C.EclParams = C.ECL) -> DataFrame:
    """Default values and bounds for the ECL inputs.

    Adds ``_bal``, ``_rate`` (percent), ``_term``, ``_age``, ``_pd``,
    ``_lgd``; term and age are truncated to whole months.
    """
    def fill(c, v):
        x = F.col(c).cast("double")
        return F.when(x.isNull() | F.isnan(x), F.lit(v)).otherwise(x)
    age_col = fill(age, p.age_default) if age else F.lit(p.age_default)
    return loans.withColumns({
        "_bal": fill(balance, p.balance_default),
        "_rate": clip(fill(rate, p.rate_default), *p.rate_bounds),
        "_term": F.floor(clip(fill(term, p.term_default), *p.term_bounds)).cast("double"),
        "_age": F.floor(clip(age_col, *p.age_bounds)).cast("double"),
        "_pd": clip(fill(pd_col, 0.0), *p.pd_bounds),
        "_lgd": clip(fill(lgd_col, 0.0), *p.lgd_bounds),
    })


def exposure_schedule(loans: DataFrame, horizon: int = 12, **inputs) -> DataFrame:
    """Scheduled balance of each loan for months 1..horizon after its age
    (0 after maturity).  A JVM projection over ``explode(sequence)``."""
    x = sanitize_ecl_inputs(loans, **inputs)
    x = x.select("loan_id", "_bal", "_rate", "_term", "_age",
                 F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("month"))
    t = F.col("_age") + F.col("month")
    return x.select("loan_id", F.col("month").cast("int"),
                    scheduled_balance(F.col("_bal"), F.col("_rate"), F.col("_term"), t)
                    .alias("balance"))


def _curve(horizon: int, estimated: Mapping[int, float] | None = None) -> np.ndarray:
    """Seasoning of months 1 to ``horizon``: the fixed curve, with the months of an
    ``estimated`` one in their place."""
    curve = np.asarray(C.seasoning_curve(horizon), dtype=np.float64)
    for month, multiplier in (estimated or {}).items():
        if month <= horizon:
            curve[month - 1] = multiplier
    return curve


def _first_year_sum(curve: np.ndarray) -> float:
    return float(curve[:12].sum())


def _np_balance(P, r, n, t):
    """Vectorised scheduled balance (r monthly, n and t in months)."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        gn = np.power(1.0 + r, n)
        gt = np.power(1.0 + r, t)
        amort = P * (gn - gt) / (gn - 1.0)
        straight = P * (1.0 - t / n)
    b = np.where(r == 0.0, straight, amort)
    b = np.where(t >= n, 0.0, b)
    return np.maximum(b, 0.0)


def _discounted_losses(P, r, n, age, pd_, lgd, d, seasoning, cap) -> np.ndarray:
    """Σ h·S·LGD·B·discount over the months in which a loan still has a balance.

    Loans run in order of their remaining months, so a month costs only the loans that
    reach it.  The growth and discount factors advance by one product a month, in place.
    """
    ecl = np.zeros_like(P)
    months = np.minimum(n - age - 1.0, len(seasoning))
    live = np.flatnonzero((months > 0) & (pd_ > 0) & (lgd > 0) & (P > 0))
    live = live[np.argsort(-months[live], kind="stable")]
    if not len(live):
        return ecl
    P, r, n, age, pd_, lgd, d, months = (x[live] for x in (P, r, n, age, pd_, lgd, d, months))
    straight = r == 0.0  # such a balance falls by the same amount every month
    growth = 1.0 + r
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        end = np.where(straight, n, np.power(growth, n))
        now = np.where(straight, age, np.power(growth, age))
        share = P / np.where(straight, n, end - 1.0)  # B(t) = share · (end − now(t))
    step, disc_step = straight.astype(np.float64), 1.0 / (1.0 + d)
    surv, disc, total = np.ones_like(P), np.ones_like(P), np.zeros_like(P)
    loss, left = np.empty_like(P), np.empty_like(P)
    reach = np.searchsorted(-months, -np.arange(1.0, months[0] + 1.0), side="right")
    some_straight = straight.any()
    for k, s in zip(reach, seasoning):
        h, w, alive, at, dt = loss[:k], left[:k], surv[:k], now[:k], disc[:k]
        np.multiply(pd_[:k], s, out=h)
        np.minimum(h, cap, out=h)
        h *= alive
        alive -= h
        at *= growth[:k]
        if some_straight:
            at += step[:k]
        dt *= disc_step[:k]
        np.subtract(end[:k], at, out=w)
        w *= dt
        w *= h
        total[:k] += w
    ecl[live] = total * share * lgd
    return ecl


def _ecl_batches(batches: Iterator[pa.RecordBatch], curve: np.ndarray, cap: float,
                 discount: str | None) -> Iterator[pa.RecordBatch]:
    seasoning = curve / _first_year_sum(curve)
    for rb in batches:
        def arr(name):
            return rb.column(rb.schema.get_field_index(name)).to_numpy(
                zero_copy_only=False).astype(np.float64)
        P, rate, n, age, pd_, lgd = (arr(c) for c in
                                     ("_bal", "_rate", "_term", "_age", "_pd", "_lgd"))
        d = arr(discount) if discount else rate
        r = rate / 1200.0
        ecl = _discounted_losses(P, r, n, age, pd_, lgd, d / 1200.0, seasoning, cap)
        current = _np_balance(P, r, n, age)
        with np.errstate(divide="ignore", invalid="ignore"):
            rate_out = np.where(current > 0, ecl / current, 0.0)
        yield pa.RecordBatch.from_arrays(
            list(rb.columns) + [pa.array(current), pa.array(ecl), pa.array(rate_out)],
            names=list(rb.schema.names) + ["current_balance", "ecl_dollars", "ecl_rate"])


def lifetime_ecl(loans: DataFrame, horizon: int = C.ECL.horizon, discount: str | None = None,
                 hazard_cap: float = C.ECL.hazard_cap, seasoning: Mapping[int, float] | None = None,
                 **inputs) -> DataFrame:
    """Discounted lifetime ECL per row of ``loans``.

    ECL = Σ_{t=1..min(term−age, horizon)} h(t)·S(t)·LGD·B(age+t)/(1+d/1200)^t,
    with h(t) = min(PD·s(t)/Σs(1..12), cap) and S(t) = Π_{u<t}(1−h(u)); d is the
    loan rate unless ``discount`` names a column (percent).  Adds
    ``current_balance`` = B(age), ``ecl_dollars`` and ``ecl_rate``; all input
    columns pass through the Arrow batches unchanged, so no join is needed.
    The PD is a 12-month PD spread over the life by the seasoning curve,
    restarting at month 1 whatever the loan's age.  ``seasoning`` replaces months of the
    fixed curve s.
    """
    x = sanitize_ecl_inputs(loans, **inputs)
    out_schema = T.StructType(list(x.schema.fields) + [
        T.StructField(c, T.DoubleType()) for c in
        ("current_balance", "ecl_dollars", "ecl_rate")])

    curve = _curve(horizon, seasoning)

    def run(it):
        return _ecl_batches(it, curve, hazard_cap, discount)

    ship_package(loans.sparkSession)
    return x.mapInArrow(run, out_schema).drop("_bal", "_rate", "_term", "_age", "_pd", "_lgd")


def lifetime_ecl_fold(loans: DataFrame, horizon: int = C.ECL.horizon,
                      hazard_cap: float = C.ECL.hazard_cap, **inputs) -> DataFrame:
    """The same ECL as a JVM-only ``aggregate`` over ``sequence(1, T)``."""
    curve = _curve(horizon)
    norm = _first_year_sum(curve)
    x = sanitize_ecl_inputs(loans, **inputs)
    s = F.array(*[F.lit(float(v)) for v in curve])
    steps = F.least(F.col("_term") - F.col("_age"), F.lit(float(horizon))).cast("int")
    r = F.col("_rate") / 1200.0

    def step(acc, t):
        h = F.least(F.col("_pd") * F.element_at(s, t) / F.lit(norm), F.lit(hazard_cap))
        bal = scheduled_balance(F.col("_bal"), F.col("_rate"), F.col("_term"),
                                F.col("_age") + t)
        disc = F.pow(F.lit(1.0) + r, -t.cast("double"))
        return F.struct(
            (acc["ecl"] + h * acc["surv"] * F.col("_lgd") * bal * disc).alias("ecl"),
            (acc["surv"] * (F.lit(1.0) - h)).alias("surv"))

    init = F.struct(F.lit(0.0).alias("ecl"), F.lit(1.0).alias("surv"))
    folded = F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), init, step)
    ecl = F.when((steps <= 0) | (F.col("_pd") <= 0) | (F.col("_lgd") <= 0), F.lit(0.0)) \
        .otherwise(folded["ecl"])
    cur = scheduled_balance(F.col("_bal"), F.col("_rate"), F.col("_term"), F.col("_age"))
    return x.withColumns({"current_balance": cur, "ecl_dollars": ecl}).withColumn(
        "ecl_rate", F.when(F.col("current_balance") > 0,
                           F.col("ecl_dollars") / F.col("current_balance")).otherwise(0.0))


def _term_structure_batches(batches, curve: np.ndarray, cap: float):
    horizon = len(curve)
    norm = _first_year_sum(curve)
    for rb in batches:
        names = rb.schema.names
        ids = rb.column(names.index("loan_id"))
        pd_ = rb.column(names.index("_pd")).to_numpy(zero_copy_only=False).astype(np.float64)
        n = rb.column(names.index("_term")).to_numpy(zero_copy_only=False).astype(np.float64)
        age = rb.column(names.index("_age")).to_numpy(zero_copy_only=False).astype(np.float64)
        steps = np.clip(np.minimum(n - age, horizon), 0, horizon).astype(np.int64)
        h = np.minimum(pd_[:, None] * curve[None, :] / norm, cap)
        surv = np.cumprod(np.concatenate([np.ones((len(pd_), 1)), 1.0 - h[:, :-1]], axis=1),
                          axis=1)
        months = np.arange(1, horizon + 1)
        mask = months[None, :] <= steps[:, None]
        rows = np.nonzero(mask)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows[0])), pa.array(months[rows[1]].astype(np.int32)),
             pa.array(h[rows]), pa.array(surv[rows]), pa.array((h * surv)[rows])],
            names=["loan_id", "month", "hazard", "survival", "marginal_pd"])


def pd_term_structure(loans: DataFrame, horizon: int = C.ECL.horizon,
                      hazard_cap: float = C.ECL.hazard_cap, seasoning: Mapping[int, float] | None = None,
                      **inputs) -> DataFrame:
    """Per loan and remaining month: hazard, survival and marginal PD.  ``seasoning``
    replaces months of the fixed seasoning curve.

    Loans come in order of their PD: those with the same PD share their curves, which
    columnar files then store once, not once for each loan.
    """
    x = sanitize_ecl_inputs(loans, **inputs).select("loan_id", "_pd", "_term", "_age")
    # a fixed number of parts, since each grows by up to ``horizon`` rows a loan
    parts = int(loans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("_pd", "_term", "loan_id")
    x = x.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = "loan_id string, month int, hazard double, survival double, marginal_pd double"
    ship_package(loans.sparkSession)
    curve = _curve(horizon, seasoning)
    return x.mapInArrow(lambda it: _term_structure_batches(it, curve, hazard_cap), schema)


def portfolio_ecl(loan_ecl: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Loans, balance, ECL, ECL rate, mean PD and LGD, mean and median loan ECL."""
    aggs = [F.count(F.lit(1)).alias("loans"),
            F.sum("current_balance").alias("total_balance"),
            F.sum("ecl_dollars").alias("total_ecl"),
            F.avg("pd_12m").alias("mean_pd"), F.avg("lgd_predicted").alias("mean_lgd"),
            F.avg("ecl_dollars").alias("mean_ecl")]
    base = loan_ecl.groupBy(*by).agg(*aggs) if by else loan_ecl.agg(*aggs)
    med = exact_median(loan_ecl, "ecl_dollars", by, "median_ecl").drop("n")
    key = list(by) or ["_all"]
    if not by:
        base, med = base.withColumn("_all", F.lit(0)), med.withColumn("_all", F.lit(0))
    out = base.join(med, key, "left")
    if not by:
        out = out.drop("_all")
    return out.withColumn("ecl_rate", F.try_divide(F.col("total_ecl"), F.col("total_balance")))


def scenario_inputs(scored: DataFrame) -> DataFrame:
    """Baseline and adverse copies of each loan's PD and LGD (two rows per loan).

    Adverse scales PD by 2.5 (cap 0.99) and LGD by 1.3 (cap 1) before the
    ECL input bounds.
    """
    base = scored.withColumn("scenario", F.lit("baseline"))
    adv = scored.withColumns({
        "scenario": F.lit("adverse"),
        "pd_12m": F.least(F.col("pd_12m") * C.ADVERSE_PD_SCALE, F.lit(C.ADVERSE_PD_CAP)),
        "lgd_predicted": F.least(F.col("lgd_predicted") * C.ADVERSE_LGD_SCALE,
                                 F.lit(C.ADVERSE_LGD_CAP)),
    })
    return base.unionByName(adv)


def weighted_ecl(summary: DataFrame, weights=None) -> DataFrame:
    """Append a ``weighted`` row: Σ weight × scenario ECL, its rate over the
    baseline balance.  Unlisted scenarios weigh 0; weights are not
    renormalised, so a sum that is not 1 gives a warning."""
    weights = C.SCENARIO_WEIGHTS if weights is None else weights
    if abs(sum(weights.values()) - 1) > 0.01:
        warnings.warn(f"the scenario weights sum to {sum(weights.values()):g}, not to 1", stacklevel=2)
    w = F.coalesce(F.element_at(F.create_map(*[x for k, v in weights.items()
                                               for x in (F.lit(k), F.lit(float(v)))]),
                                F.col("scenario")), F.lit(0.0))
    agg = summary.agg(
        F.sum(w * F.col("total_ecl")).alias("total_ecl"),
        F.max(F.when(F.col("scenario") == "baseline", F.col("total_balance")))
        .alias("_base_balance"))
    row = agg.select(
        F.lit("weighted").alias("scenario"), F.lit(None).cast("long").alias("loans"),
        F.lit(None).cast("double").alias("total_balance"), "total_ecl",
        F.try_divide(F.col("total_ecl"), F.col("_base_balance")).alias("ecl_rate"),
        *[F.lit(None).cast("double").alias(c) for c in
          ("mean_pd", "mean_lgd", "mean_ecl", "median_ecl")])
    return summary.select(row.columns).unionByName(row)
