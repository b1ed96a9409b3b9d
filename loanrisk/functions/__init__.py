"""Shared column expressions (JVM-side, code-generated)."""

from .columns import (
    band, clip, code_is, flag, lgd_multiplier, map_lookup, pd_multiplier,
    rating_grade, rating_label, rule_lgd, rule_pd, safe_div, scheduled_balance,
    status_label,
)

__all__ = [
    "band", "clip", "code_is", "flag", "lgd_multiplier", "map_lookup", "pd_multiplier",
    "rating_grade", "rating_label", "rule_lgd", "rule_pd", "safe_div",
    "scheduled_balance", "status_label",
]
