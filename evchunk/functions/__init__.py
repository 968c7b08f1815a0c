"""Column expressions shared by the operators: cuts, bins, bit masks, payloads."""

from evchunk.functions.binning import regular_bin
from evchunk.functions.predicates import num_ge, num_gt, num_lt, num_range

__all__ = [
    "regular_bin",
    "num_ge",
    "num_gt",
    "num_lt",
    "num_range",
]
