"""Fixed business constants of the credit-loss engine.

Every value that decides a result lives here, in one place, so that a run
can be reproduced and a policy change is a one-line edit.  Operators take
these as defaults and accept overrides as arguments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Exit codes that mark a loan as defaulted (short sale, third-party sale,
# repurchase, REO disposition, note sale).
DEFAULT_EXIT_CODES: tuple[str, ...] = ("02", "03", "06", "09", "15")

# A loan is in default once it is this many months behind.
DEFAULT_DELINQUENCY_THRESHOLD = 3


@dataclass(frozen=True)
class BandSpec:
    """Right-closed bands: edges e0 < e1 < ... ; band i holds (e_i, e_{i+1}],
    the first band also holding e0.  Values outside [e0, e_last] get NULL."""

    column: str
    name: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]


# Credit score, loan-to-value and debt-to-income bands used in reports and models.
FICO_BANDS = BandSpec(
    "borrower_credit_score", "fico_bucket",
    (0, 620, 660, 700, 740, 850),
    ("<620", "620-660", "660-700", "700-740", "740+"),
)
LTV_BANDS = BandSpec(
    "original_ltv", "ltv_bucket",
    (0, 60, 70, 80, 90, 200),
    ("<60", "60-70", "70-80", "80-90", "90+"),
)
DTI_BANDS = BandSpec(
    "dti", "dti_bucket",
    (0, 20, 30, 40, 50, 100),
    ("<20", "20-30", "30-40", "40-50", "50+"),
)
ALL_BANDS = (FICO_BANDS, LTV_BANDS, DTI_BANDS)

# Origination year -> modelling split.  Years not listed go to UNKNOWN_SPLIT.
SPLIT_BY_YEAR = {2005: "train", 2006: "validation", 2007: "test"}
UNKNOWN_SPLIT = "train"
SPLITS = ("train", "validation", "test")

# Readable labels of the categorical origination codes.
CODE_LABELS = {
    "channel": {"R": "Retail", "C": "Correspondent", "B": "Broker"},
    "occupancy_status": {"P": "Primary", "S": "Second home", "I": "Investment", "U": "Unknown"},
    "loan_purpose": {"P": "Purchase", "C": "Cash-out refinance", "R": "Refinance", "U": "Unknown"},
    "property_type": {"SF": "Single family", "CO": "Condo", "PU": "Planned unit",
                      "MH": "Manufactured", "CP": "Co-op"},
    "first_time_home_buyer": {},
}

# Purpose code(s) that mark a refinance without cash out.
REFI_NO_CASHOUT_CODES: tuple[str, ...] = ("N",)

# Risk grades: PD strictly below the bound gets the grade; otherwise grade 10.
RATING_BOUNDS: tuple[tuple[float, int, str], ...] = (
    (0.01, 1, "Minimal"),
    (0.03, 2, "Low"),
    (0.05, 3, "Low-Mod"),
    (0.08, 4, "Moderate"),
    (0.12, 5, "Mod-High"),
    (0.18, 6, "High"),
    (0.25, 7, "Very High"),
    (0.35, 8, "Substandard"),
    (0.50, 9, "Doubtful"),
)
RATING_FLOOR = (10, "Loss")


@dataclass(frozen=True)
class RuleScoreParams:
    """Fixed linear PD and LGD used when no fitted model is given."""

    pd_base: float = 0.12
    fico_ref: float = 720.0
    fico_slope: float = 0.002
    ltv_ref: float = 75.0
    ltv_slope: float = 0.001
    dti_ref: float = 35.0
    dti_slope: float = 0.001
    unemployment_ref: float = 4.3
    unemployment_slope: float = 0.02
    investment_add: float = 0.04
    cashout_add: float = 0.02
    pd_bounds: tuple[float, float] = (0.005, 0.95)
    lgd_base: float = 0.35
    lgd_ltv_slope: float = 0.003
    insured_relief: float = 0.12
    lgd_bounds: tuple[float, float] = (0.05, 0.95)
    # Neutral values for missing inputs.
    fico_default: float = 720.0
    dti_default: float = 35.0
    ltv_default: float = 75.0
    unemployment_default: float = 4.3


RULE = RuleScoreParams()


@dataclass(frozen=True)
class EclParams:
    """Input defaults and bounds applied before lifetime ECL."""

    balance_default: float = 0.0
    rate_default: float = 6.0
    term_default: float = 360.0
    age_default: float = 0.0
    pd_bounds: tuple[float, float] = (0.0, 1.0)
    lgd_bounds: tuple[float, float] = (0.0, 1.5)
    rate_bounds: tuple[float, float] = (0.1, 20.0)
    term_bounds: tuple[float, float] = (12.0, 480.0)
    age_bounds: tuple[float, float] = (0.0, 480.0)
    hazard_cap: float = 0.05
    horizon: int = 360


ECL = EclParams()

# Monthly default-timing weights for the first five years of a loan's life
# (a seasoning curve); year one sums to 9.7.
SEASONING_FIRST_60 = (
    0.40, 0.50, 0.60, 0.70, 0.80, 0.85, 0.90, 0.95, 1.00, 1.00, 1.00, 1.00,
    1.05, 1.10, 1.15, 1.20, 1.25, 1.30, 1.30, 1.30, 1.30, 1.30, 1.25, 1.20,
    1.15, 1.10, 1.10, 1.10, 1.10, 1.10, 1.10, 1.10, 1.05, 1.05, 1.05, 1.00,
    1.00, 1.00, 0.95, 0.95, 0.90, 0.90, 0.85, 0.85, 0.80, 0.80, 0.75, 0.75,
    0.70, 0.65, 0.60, 0.55, 0.50, 0.50, 0.45, 0.45, 0.40, 0.40, 0.35, 0.35,
)
# After month 60 the weight decays: max(0.35 * exp(-0.005 (t - 60)), 0.05).
SEASONING_TAIL_LEVEL = 0.35
SEASONING_TAIL_DECAY = 0.005
SEASONING_TAIL_FLOOR = 0.05


def seasoning_curve(horizon: int = ECL.horizon) -> list[float]:
    """Seasoning weights s(1..horizon)."""
    out = list(SEASONING_FIRST_60[:horizon])
    for t in range(len(SEASONING_FIRST_60) + 1, horizon + 1):
        out.append(max(SEASONING_TAIL_LEVEL * math.exp(-SEASONING_TAIL_DECAY * (t - 60)),
                       SEASONING_TAIL_FLOOR))
    return out


@dataclass(frozen=True)
class MultiplierParams:
    """Macro stress multipliers: PD rises with unemployment above its
    reference and with negative GDP growth; LGD rises with falling house prices."""

    unemployment_slope: float = 0.25
    gdp_slope: float = 0.05
    hpi_slope: float = 0.015
    base_unemployment: float = 4.3
    base_hpi_change: float = 0.0
    pd_bounds: tuple[float, float] | None = None
    lgd_bounds: tuple[float, float] | None = None


# Bounded multipliers for simulated macro scenarios.
SCENARIO_MULTIPLIERS = MultiplierParams(pd_bounds=(0.5, 5.0), lgd_bounds=(0.5, 3.0))
# Unbounded multipliers for what-if shocks.
WHAT_IF_MULTIPLIERS = MultiplierParams()

# Stressed PD and LGD caps applied per loan on the quarterly stress path.
STRESS_PD_CAP = 0.99
STRESS_LGD_CAP = 1.0
STRESS_HORIZON_QUARTERS = 13

# Adverse lifetime-ECL scenario: scale inputs and cap them.
ADVERSE_PD_SCALE, ADVERSE_PD_CAP = 2.5, 0.99
ADVERSE_LGD_SCALE, ADVERSE_LGD_CAP = 1.3, 1.0
SCENARIO_WEIGHTS = {"baseline": 0.6, "adverse": 0.4}

# Macro series of the monthly table, in column order.
MACRO_SERIES = (
    "unemployment_rate", "fed_funds_rate", "cpi_index", "mortgage_rate_30y",
    "hpi_national", "treasury_10y", "baa_spread", "gdp",
)
MACRO_DERIVED = ("unemployment_change_12m", "hpi_change_12m_pct", "gdp_growth_pct")
MACRO_COLUMNS = MACRO_SERIES + MACRO_DERIVED
# Lags (in months) of the derived change series.
UNEMPLOYMENT_CHANGE_LAG = 12
HPI_CHANGE_LAG = 12
GDP_GROWTH_LAG = 4

# Names of the three simulated macro variables and the monthly columns they come from.
SIMULATED_VARIABLES = (
    ("unemployment_rate", "unemployment_rate"),
    ("hpi_change_annual", "hpi_change_12m_pct"),
    ("gdp_growth_annual", "gdp_growth_pct"),
)
SIMULATION_BOUNDS = {
    "unemployment_rate": (2.0, 15.0),
    "hpi_change_annual": (-40.0, 30.0),
    "gdp_growth_annual": (-15.0, 15.0),
}

# One-at-a-time macro shock grid for loss sensitivity.
SENSITIVITY_GRID = {
    "unemployment_rate": (4.0, 5.0, 6.0, 7.0, 8.0, 10.0, 12.0),
    "hpi_change_annual": (10.0, 5.0, 0.0, -5.0, -10.0, -20.0, -30.0),
    "gdp_growth_annual": (4.0, 2.0, 0.0, -2.0, -4.0, -6.0, -8.0),
}

# Default what-if grid: all combinations of these shocks.
WHAT_IF_GRID = {
    "unemployment": (4.0, 6.0, 8.0, 10.0),
    "hpi_change": (0.0, -10.0, -20.0),
    "gdp_growth": (2.0, 0.0, -4.0),
}

# Scenario path column -> loan-table macro feature it overrides.
SCENARIO_FEATURE_MAP = {
    "unemployment_rate": "unemployment_rate",
    "mortgage_rate_30y": "mortgage_rate_30y",
    "house_price_index": "hpi_national",
    "treasury_rate_3m": "fed_funds_rate",
    "real_gdp_growth": "gdp_growth_pct",
    "treasury_yield_10y": "treasury_10y",
    "bbb_corporate_yield": "baa_spread",
}

# Candidate features for weight-of-evidence binning: continuous ones first,
# then bands and 0/1 flags.
WOE_CONTINUOUS = (
    "borrower_credit_score", "original_ltv", "original_cltv", "dti",
    "original_interest_rate", "original_upb", "original_loan_term",
    "number_of_borrowers", "fico_x_ltv", "fico_x_dti", "unemployment_rate",
    "fed_funds_rate", "mortgage_rate_30y", "hpi_national", "treasury_10y",
    "baa_spread", "unemployment_change_12m", "hpi_change_12m_pct",
    "gdp_growth_pct", "fico_x_unemployment",
)
WOE_CATEGORICAL = (
    "fico_bucket", "ltv_bucket", "dti_bucket", "is_first_time_buyer",
    "is_investment_property", "is_second_home", "is_cashout_refi",
    "is_refi_nocashout", "channel_broker", "channel_correspondent",
    "channel_retail", "has_coborrower", "has_mortgage_insurance", "is_condo",
    "is_manufactured_housing", "is_multi_unit", "dti_missing", "fico_missing",
)
WOE_CANDIDATES = WOE_CONTINUOUS + WOE_CATEGORICAL

# Scorecard shortlist: the features allowed into the PD model.
PD_SHORTLIST = (
    "borrower_credit_score", "fico_x_unemployment", "original_ltv", "original_cltv",
    "original_interest_rate", "dti", "original_loan_term", "has_mortgage_insurance",
    "is_cashout_refi", "has_coborrower", "gdp_growth_pct", "fed_funds_rate",
    "hpi_national",
)
MIN_IV = 0.02
IV_STRENGTH = ((0.02, "Not useful"), (0.10, "Weak"), (0.30, "Medium"), (0.50, "Strong"))
IV_STRENGTH_TOP = "Suspicious"

# LGD regression features.
LGD_FEATURES = (
    "original_ltv", "original_cltv", "has_mortgage_insurance", "borrower_credit_score",
    "dti", "original_interest_rate", "original_upb", "loan_age_at_default",
    "was_modified", "is_investment_property", "is_condo", "unemployment_rate",
    "hpi_national",
)
# Values given to non-defaulted loans when their LGD is predicted.
LGD_SCORING_FILL = {"loan_age_at_default": 48.0, "was_modified": 0.0}
LGD_CLIP_FIT = (0.0, 1.5)
# Readable steps of LGD features: a point of loan-to-value or unemployment, ten score or index points, a year.
LGD_STEPS = {"original_ltv": 1.0, "unemployment_rate": 1.0, "borrower_credit_score": 10.0, "hpi_national": 10.0,
             "loan_age_at_default": 12.0}
LGD_CLIP_SCORE = (0.0, 1.0)

# Macro feature shock grids for the LGD model.
LGD_SHOCK_GRID = {
    "unemployment_rate": (4.0, 6.0, 8.0, 10.0, 12.0),
    "hpi_national": (150.0, 175.0, 200.0, 225.0, 250.0),
}

# Fixed inputs when scoring a new application with the fitted models.
APPLICATION_FIXED = {"hpi_national": 180.0, "loan_age_at_default": 48.0,
                     "was_modified": 0.0, "is_condo": 0.0}
QUICK_ECL_MAX_YEARS = 5.0

# Population stability status bounds.
PSI_STATUS = ((0.10, "STABLE"), (0.25, "MONITOR"))
PSI_STATUS_TOP = "UNSTABLE"
PSI_FLOOR = 0.0001

# Triggers for recalibrating the models: a cohort breaches one beyond its limit.
MONITORING_LIMITS = {"psi": 0.25, "calibration": 0.20, "auc_drop": 0.03, "lgd_bias": 0.10, "unemployment_change": 2.0}

AUC_STATUS = ((0.75, "GOOD"), (0.50, "ACCEPTABLE"))
AUC_STATUS_LOW = "POOR"
KS_GOOD = 0.30


@dataclass(frozen=True)
class BoostParams:
    trees: int
    depth: int = 4
    learning_rate: float = 0.05
    seed: int = 42
    max_bins: int = 32
    extra: dict = field(default_factory=dict)


PD_BOOST = BoostParams(trees=300)
LGD_BOOST = BoostParams(trees=200)
