"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they run inside
whole-stage code generation; none calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL.

    ``least``/``greatest`` skip NULL arguments, so a plain clip would turn an
    unknown value into a bound; the ``when`` keeps it unknown.
    """
    x = col(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def code_is(c: str | Column, codes: str | Iterable[str]) -> Column:
    """Exact code comparison, NULL-safe (a NULL code never matches)."""
    values = [codes] if isinstance(codes, str) else list(codes)
    return flag(col(c).isin(values))


def band(c: str | Column, spec: C.BandSpec) -> Column:
    """Right-closed band label; the lowest edge is included; NULL outside."""
    x = col(c)
    e, labels = spec.edges, spec.labels
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    expr = expr.when((x >= e[0]) & (x <= e[1]), F.lit(labels[0]))
    for i in range(1, len(labels)):
        expr = expr.when((x > e[i]) & (x <= e[i + 1]), F.lit(labels[i]))
    return expr.otherwise(F.lit(None).cast("string"))


def band_sql(c: str, spec: C.BandSpec) -> str:
    """SQL text of :func:`band` for a column name."""
    e, labels = spec.edges, spec.labels
    arms = [f"WHEN {c} >= {e[0]} AND {c} <= {e[1]} THEN '{labels[0]}'"]
    arms += [f"WHEN {c} > {e[i]} AND {c} <= {e[i + 1]} THEN '{labels[i]}'"
             for i in range(1, len(labels))]
    return "CASE " + " ".join(arms) + " END"


def flag_sql(cond: str) -> str:
    """SQL text of :func:`flag`: 1 when the condition holds, else 0."""
    return f"CAST(COALESCE({cond}, false) AS INT)"


def code_is_sql(c: str, codes: str | Iterable[str]) -> str:
    """SQL text of :func:`code_is`."""
    values = [codes] if isinstance(codes, str) else list(codes)
    return flag_sql(f"{c} IN ({', '.join(repr(v) for v in values)})")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def rating_grade(pd_col: str | Column) -> Column:
    x = col(pd_col)
    expr = F.when(x.isNull(), F.lit(None).cast("int"))
    for bound, grade, _ in C.RATING_BOUNDS:
        expr = expr.when(x < F.lit(bound), F.lit(grade))
    return expr.otherwise(F.lit(C.RATING_FLOOR[0]))


def rating_label(pd_col: str | Column) -> Column:
    x = col(pd_col)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for bound, _, label in C.RATING_BOUNDS:
        expr = expr.when(x < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(C.RATING_FLOOR[1]))


def rule_pd(fico: Column, ltv: Column, dti: Column, unemployment: Column,
            is_investment: Column, is_cashout: Column,
            p: C.RuleScoreParams = C.RULE) -> Column:
    """Fixed linear PD; inputs must already carry their neutral fills."""
    raw = (F.lit(p.pd_base)
           + F.lit(p.fico_slope) * (F.lit(p.fico_ref) - fico)
           + F.lit(p.ltv_slope) * (ltv - F.lit(p.ltv_ref))
           + F.lit(p.dti_slope) * (dti - F.lit(p.dti_ref))
           + F.lit(p.unemployment_slope) * (unemployment - F.lit(p.unemployment_ref))
           + F.when(is_investment == 1, F.lit(p.investment_add)).otherwise(F.lit(0.0))
           + F.when(is_cashout == 1, F.lit(p.cashout_add)).otherwise(F.lit(0.0)))
    return clip(raw, *p.pd_bounds)


def rule_lgd(ltv: Column, insured: Column, p: C.RuleScoreParams = C.RULE) -> Column:
    raw = (F.lit(p.lgd_base) + F.lit(p.lgd_ltv_slope) * (ltv - F.lit(p.ltv_ref))
           - F.when(insured == 1, F.lit(p.insured_relief)).otherwise(F.lit(0.0)))
    return clip(raw, *p.lgd_bounds)


def pd_multiplier(unemployment_gap: Column, gdp_growth: Column,
                  p: C.MultiplierParams) -> Column:
    """1 + a·max(Δu, 0) + b·max(−g, 0); a NULL input adds nothing."""
    u_term = F.coalesce(F.greatest(unemployment_gap, F.lit(0.0)), F.lit(0.0))
    g_term = F.coalesce(F.greatest(-gdp_growth, F.lit(0.0)), F.lit(0.0))
    out = F.lit(1.0) + F.lit(p.unemployment_slope) * u_term + F.lit(p.gdp_slope) * g_term
    if p.pd_bounds:
        out = F.least(F.greatest(out, F.lit(p.pd_bounds[0])), F.lit(p.pd_bounds[1]))
    return out


def lgd_multiplier(hpi_gap: Column, p: C.MultiplierParams) -> Column:
    """1 + c·max(−Δh, 0); a NULL input adds nothing."""
    h_term = F.coalesce(F.greatest(-hpi_gap, F.lit(0.0)), F.lit(0.0))
    out = F.lit(1.0) + F.lit(p.hpi_slope) * h_term
    if p.lgd_bounds:
        out = F.least(F.greatest(out, F.lit(p.lgd_bounds[0])), F.lit(p.lgd_bounds[1]))
    return out


def scheduled_balance(principal: Column, annual_rate_pct: Column, term: Column,
                      month: Column) -> Column:
    """Fixed-rate amortised balance after ``month`` payments, floored at 0.

    B(t) = P((1+r)^n − (1+r)^t) / ((1+r)^n − 1) with r = rate/1200; at r = 0
    the balance falls in a straight line; 0 once t ≥ n.
    """
    r = annual_rate_pct / F.lit(1200.0)
    growth_n = F.pow(F.lit(1.0) + r, term)
    growth_t = F.pow(F.lit(1.0) + r, month)
    amortised = principal * (growth_n - growth_t) / (growth_n - F.lit(1.0))
    straight = principal * (F.lit(1.0) - month / term)
    bal = F.when(month >= term, F.lit(0.0)).when(r == 0, straight).otherwise(amortised)
    return F.greatest(bal, F.lit(0.0))


def map_lookup(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Look a code up in a literal map; NULL when absent."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), col(c))


def status_label(value: Column, bounds: Iterable[tuple[float, str]], top: str) -> Column:
    """First label whose bound the value is strictly below, else ``top``."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in bounds:
        expr = expr.when(value < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(top))
