"""Column expressions shared by the jobs."""

from quarry.functions.arrays import first_matching
from quarry.functions.numeric import nan_to_null, percent, ratio
from quarry.functions.temporal import epoch_seconds_to_timestamp, month_start, on_or_after, text_to_date

__all__ = [
    "epoch_seconds_to_timestamp",
    "first_matching",
    "month_start",
    "nan_to_null",
    "on_or_after",
    "percent",
    "ratio",
    "text_to_date",
]
