"""Column-expression helpers (numeric rounding, guarded division, period labels)."""

from profitlens.functions.numeric import (
    clip,
    div_round_half_even,
    mean_of_tenths,
    share_r1,
    tenths,
    nan_to_null,
    pct_of,
    round1,
    safe_div,
    sum_all,
)
from profitlens.functions.periods import (
    is_quarter_label,
    label_quarter,
    label_year,
    period_idx,
    period_label,
    quarter_end_date,
)

__all__ = [
    "clip",
    "div_round_half_even",
    "mean_of_tenths",
    "share_r1",
    "tenths",
    "nan_to_null",
    "pct_of",
    "round1",
    "safe_div",
    "sum_all",
    "is_quarter_label",
    "label_quarter",
    "label_year",
    "period_idx",
    "period_label",
    "quarter_end_date",
]
