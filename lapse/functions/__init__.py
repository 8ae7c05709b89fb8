"""Column expressions shared by the analyses."""

from lapse.functions.columns import (
    cohort_label, cohort_label_padded, cutoff, elapsed_seconds, line_amount, month_start,
    months_apart, ratio_half_up, whole_days, whole_seconds,
)

__all__ = [
    "cohort_label", "cohort_label_padded", "cutoff", "elapsed_seconds", "line_amount",
    "month_start",
    "months_apart", "ratio_half_up", "whole_days", "whole_seconds",
]
