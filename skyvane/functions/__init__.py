"""Column functions: pure expressions applied by the operators to whole tables."""

from skyvane.functions.geo import EARTH_RADIUS_KM, haversine_km, is_finite, parse_number
from skyvane.functions.times import (
    epoch_to_local,
    extract_hour,
    local_day,
    month_start,
    parse_day_first,
    parse_prediction_hour,
    target_timestamp,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "haversine_km",
    "is_finite",
    "parse_number",
    "epoch_to_local",
    "extract_hour",
    "local_day",
    "month_start",
    "parse_day_first",
    "parse_prediction_hour",
    "target_timestamp",
]
