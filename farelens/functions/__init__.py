"""Column expressions and small DataFrame helpers shared by the operators."""

from farelens.functions.columns import (
    distance_band_midpoint,
    quarter_days_col,
    ratio,
    ratio_or_zero,
)
from farelens.functions.execution import (
    broadcast_if_small,
    checkpoint_dir,
    materialize,
    scratch_path,
    with_global_position,
)

__all__ = [
    "broadcast_if_small",
    "checkpoint_dir",
    "scratch_path",
    "distance_band_midpoint",
    "materialize",
    "quarter_days_col",
    "ratio",
    "ratio_or_zero",
    "with_global_position",
]
