"""Request logs: de-duplication and reading raw query-string parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.functions.geo import parse_number
from skyvane.functions.times import extract_hour, parse_day_first, target_timestamp


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    A repeated id is an exact re-delivered copy, so any copy may stand for
    it.  The hash shuffle on ``request_id`` spreads evenly.
    """
    return requests.dropDuplicates(["request_id"])


def default_point(sites: DataFrame) -> Column:
    """The service's default location: the point of site_ord 0 (scalar subquery)."""
    return sites.where(F.col("site_ord") == 0).select(F.struct("lat", "lon")).scalar()


def with_coordinates(df: DataFrame, sites: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Replace raw coordinate texts by doubles, each defaulting independently.

    Adds ``lat_defaulted`` and ``lon_defaulted``.  Parsed values may be NaN
    or infinite; null, empty and unreadable texts take the default point.
    """
    point = default_point(sites)
    plat, plon = parse_number(F.col(lat)), parse_number(F.col(lon))
    return (
        df.withColumn("_plat", plat)
        .withColumn("_plon", plon)
        .withColumn("lat_defaulted", F.col("_plat").isNull())
        .withColumn("lon_defaulted", F.col("_plon").isNull())
        .withColumn(lat, F.coalesce(F.col("_plat"), point["lat"]))
        .withColumn(lon, F.coalesce(F.col("_plon"), point["lon"]))
        .drop("_plat", "_plon")
    )


def with_target_time(df: DataFrame, iso_day_first: bool = False) -> DataFrame:
    """Add ``target_date``, ``target_hour``, validity flags and ``target_ts``."""
    date = parse_day_first(F.col("date_raw"), iso_day_first)
    hour = extract_hour(F.col("hour_raw"))
    return (
        df.withColumn("target_date", date)
        .withColumn("target_hour", hour)
        .withColumn("date_valid", F.col("target_date").isNotNull())
        .withColumn("hour_valid", F.col("target_hour").isNotNull())
        .withColumn(
            "target_ts",
            F.when(
                F.col("date_valid") & F.col("hour_valid"),
                target_timestamp(F.col("target_date"), F.col("target_hour")),
            ),
        )
    )


def split_fields(col: Column) -> Column:
    """Comma-separated field names, trimmed, empty and repeated tokens dropped."""
    tokens = F.transform(F.split(col, ","), lambda t: F.trim(t))
    return F.array_distinct(F.filter(tokens, lambda t: t != ""))
