"""Column expressions shared by the operators. All are built-in Spark expressions."""

from cinestar.functions.calendar import (
    date_id,
    day_name,
    is_weekend,
    month_name,
    month_start,
    quarter_label,
)
from cinestar.functions.genres import genre_tokens
from cinestar.functions.ratings import epoch_to_time, rounded_mean, time_bounds

__all__ = [
    "date_id",
    "day_name",
    "epoch_to_time",
    "genre_tokens",
    "is_weekend",
    "month_name",
    "month_start",
    "quarter_label",
    "rounded_mean",
    "time_bounds",
]
