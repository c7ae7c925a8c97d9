"""Coordinates and great-circle distance as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used by the service's haversine distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# A readable number: optional sign, then a decimal with optional exponent, or
# nan / inf / infinity in any case.  Anything else (comma decimals, words,
# hexadecimal or suffixed literals) is unreadable.
_NUMBER_PATTERN = (
    r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
)


def parse_number(col: Column | str) -> Column:
    """Read a coordinate typed by a client as a double.

    The text is trimmed of spaces; NaN and infinities are kept (``1e999``
    overflows to infinity); unreadable, empty or null text gives null.
    Numeric input columns pass through unchanged (as double).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c.cast("string"))
    number = F.when(F.lower(text).isin("+nan", "-nan"), F.lit(float("nan"))).otherwise(text.try_cast("double"))
    return F.when(text.rlike(_NUMBER_PATTERN), number)


def is_finite(col: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km: ``2R * atan2(sqrt(a), sqrt(1 - a))``.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``, angles in
    radians.  ``a`` is clamped to [0, 1] so rounding near antipodes cannot
    produce NaN; callers screen non-finite inputs first.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    a = F.greatest(F.least(a, F.lit(1.0)), F.lit(0.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
