"""Column expressions shared by the jobs (JVM-side built-ins only)."""

from pitwall.functions.columns import (
    clock_column, era_neutral_points, full_name, null_safe_differs, race_bucket,
    race_start, truncate_points,
)

__all__ = [
    "clock_column", "era_neutral_points", "full_name", "null_safe_differs",
    "race_bucket", "race_start", "truncate_points",
]
