"""Reports on the request logs and the site grid: demand, quality and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvane.functions.geo import is_finite
from skyvane.functions.times import LOCAL_OFFSET_S, local_day
from skyvane.operators.geo import site_distance_pairs, with_nearest_site
from skyvane.operators.requests import distinct_requests, split_fields, with_coordinates
from skyvane.plans.forecast import answered_requests, prepared_requests


def request_status_daily(requests: DataFrame, sites: DataFrame, predictions: DataFrame) -> DataFrame:
    """Lookups per local arrival day and outcome, with the outcome's share of the day."""
    ans = answered_requests(requests, sites, predictions)
    counts = ans.groupBy(local_day(F.col("received_at")).alias("day"), "status").agg(
        F.count("*").alias("n_requests")
    )
    day_total = F.sum("n_requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("n_requests") / day_total)


def _valid_lookups(requests: DataFrame, sites: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    if predictions is not None:
        return answered_requests(requests, sites, predictions, valid_only=True)
    return prepared_requests(requests, sites, valid_only=True)


def province_demand_hourly(requests: DataFrame, sites: DataFrame, predictions: DataFrame) -> DataFrame:
    """Lookups, distinct points and answered lookups per site and requested hour."""
    v = _valid_lookups(requests, sites, predictions)
    return v.groupBy("province", "target_ts").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("n_points"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
    )


def request_lead_time_profile(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Whole hours between the local arrival time and the target hour, per site."""
    v = _valid_lookups(requests, sites)
    arrived = F.unix_micros(F.col("received_at")) + LOCAL_OFFSET_S * 1_000_000
    target = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("target_ts"))
    lead = F.floor((target - arrived) / 3_600_000_000)
    return v.groupBy("province", lead.cast("long").alias("lead_hours")).agg(F.count("*").alias("n_requests"))


def _finite_lookups(requests: DataFrame, sites: DataFrame) -> DataFrame:
    req = with_coordinates(distinct_requests(requests), sites)
    req = req.where(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    return with_nearest_site(req, sites)


def far_requests(requests: DataFrame, sites: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Lookups whose nearest site lies farther than ``max_km``."""
    return _finite_lookups(requests, sites).where(F.col("distance_km") > max_km).select(
        "request_id", "latitude", "longitude", "province", "distance_km"
    )


def site_catchment(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: lookups and distinct points snapping to it, their distances, defaults."""
    r = _finite_lookups(requests, sites)
    per_site = r.groupBy("site_ord").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("n_points"),
        F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
        F.count_if(F.col("lat_defaulted") | F.col("lon_defaulted")).alias("n_defaulted"),
    )
    return sites.select("site_ord", "province").join(per_site, "site_ord", "left").select(
        "site_ord",
        "province",
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"),
        F.coalesce(F.col("n_points"), F.lit(0)).alias("n_points"),
        "mean_km",
        "max_km",
        F.coalesce(F.col("n_defaulted"), F.lit(0)).alias("n_defaulted"),
    )


def coordinate_quality_report(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Lookups per coordinate class: non_finite, defaulted, zero, outside, inside."""
    req = with_coordinates(distinct_requests(requests), sites)
    bounds = sites.select(
        F.struct(
            (F.min("lat") - 1).alias("lat_lo"),
            (F.max("lat") + 1).alias("lat_hi"),
            (F.min("lon") - 1).alias("lon_lo"),
            (F.max("lon") + 1).alias("lon_hi"),
        )
    ).scalar()
    lat, lon = F.col("latitude"), F.col("longitude")
    klass = (
        F.when(~(is_finite(lat) & is_finite(lon)), "non_finite")
        .when(F.col("lat_defaulted") | F.col("lon_defaulted"), "defaulted")
        .when((lat == 0) & (lon == 0), "zero")
        .when(
            (lat < bounds["lat_lo"]) | (lat > bounds["lat_hi"]) | (lon < bounds["lon_lo"]) | (lon > bounds["lon_hi"]),
            "outside",
        )
        .otherwise("inside")
    )
    return req.groupBy(klass.alias("coordinate_class")).agg(F.count("*").alias("n_requests"))


def site_distance_matrix(sites: DataFrame) -> DataFrame:
    """Haversine distance for every ordered pair of sites."""
    return site_distance_pairs(sites)


def nearest_neighbor_sites(sites: DataFrame) -> DataFrame:
    """Each site's nearest other site (ties to the lower site_ord)."""
    pairs = site_distance_pairs(sites).where(F.col("site_a") != F.col("site_b"))
    best = pairs.groupBy("site_a").agg(
        F.min(F.struct("distance_km", F.col("site_b"))).alias("b")
    )
    return best.select(
        F.col("site_a").alias("site_ord"),
        F.col("b.site_b").alias("neighbor_ord"),
        F.col("b.distance_km").alias("distance_km"),
    )


def check_sites(sites: DataFrame) -> DataFrame:
    """Sites that break a rule, with the first one broken."""
    lat, lon = F.col("lat"), F.col("lon")
    by_name = Window.partitionBy("province").orderBy("site_ord")
    by_point = Window.partitionBy("lat", "lon").orderBy("site_ord")
    s = sites.withColumn("_name_rank", F.row_number().over(by_name)).withColumn(
        "_point_rank", F.row_number().over(by_point)
    )
    problem = (
        F.when(
            F.col("site_ord").isNull() | F.col("province").isNull() | lat.isNull() | lon.isNull(), "null_value"
        )
        .when(~(is_finite(lat) & is_finite(lon)), "non_finite")
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), "out_of_range")
        .when(F.col("_name_rank") > 1, "duplicate_name")
        .when(F.col("_point_rank") > 1, "duplicate_point")
    )
    return s.select("site_ord", problem.alias("problem")).where(F.col("problem").isNotNull())


def check_catalog(catalog: DataFrame) -> DataFrame:
    """Per resolution: variable count, gapless positions, integer variables, repeated names."""
    per_name = catalog.groupBy("resolution", "variable").agg(F.count("*").alias("_n"))
    dup = per_name.groupBy("resolution").agg(F.count_if(F.col("_n") > 1).cast("int").alias("duplicate_names"))
    summary = catalog.groupBy("resolution").agg(
        F.count("*").cast("int").alias("n_variables"),
        F.count_distinct("position").alias("_distinct"),
        F.min("position").alias("_min"),
        F.max("position").alias("_max"),
        F.count_if(F.col("is_int64")).cast("int").alias("n_int64"),
    )
    ok = (
        (F.col("_distinct") == F.col("n_variables"))
        & (F.col("_min") == 0)
        & (F.col("_max") == F.col("n_variables") - 1)
    )
    return summary.join(dup, "resolution").select(
        "resolution", "n_variables", F.coalesce(ok, F.lit(False)).alias("positions_ok"), "n_int64", "duplicate_names"
    )


def _field_tokens(log: DataFrame, source: str) -> DataFrame:
    req = distinct_requests(log.select("request_id", "fields"))
    return req.where(F.col("fields").isNotNull() & (F.col("fields") != "")).select(
        F.lit(source).alias("source"), F.explode(split_fields(F.col("fields"))).alias("token")
    )


def requested_field_popularity(requests: DataFrame, weather_requests: DataFrame) -> DataFrame:
    """Requests naming each field token, per log."""
    tokens = _field_tokens(requests, "requests").unionByName(_field_tokens(weather_requests, "weather_requests"))
    return tokens.groupBy("source", "token").agg(F.count("*").alias("n_requests"))


def _copies(log: DataFrame, source: str) -> DataFrame:
    per_id = log.groupBy(local_day(F.col("received_at")).alias("day"), "request_id").agg(
        F.count("*").alias("_n")
    )
    return per_id.groupBy("day").agg(
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.count_if(F.col("_n") > 1).alias("n_ids_copied"),
    ).select(
        F.lit(source).alias("source"),
        "day",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"),
        "n_ids_copied",
    )


def request_copies_report(requests: DataFrame, weather_requests: DataFrame) -> DataFrame:
    """Rows, distinct ids and re-delivered copies per log and local day."""
    return _copies(requests, "requests").unionByName(_copies(weather_requests, "weather_requests"))


def approx_distinct_points_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw coordinate pairs per local day.

    ``rsd`` 0.01 keeps a 5% error bound at five standard deviations.
    """
    req = distinct_requests(requests.select("request_id", "received_at", "latitude", "longitude"))
    return req.groupBy(local_day(F.col("received_at")).alias("day")).agg(
        F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).alias("points_estimate")
    )


def approx_top_coordinates(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Raw coordinate pairs holding at least ``min_share`` of all lookups.

    Counts are exact: the grouped count aggregates partially on the map
    side, so even the hottest pair ships one row per task, and the total
    comes from a scalar subquery.
    """
    req = distinct_requests(requests.select("request_id", "latitude", "longitude"))
    total = req.select(F.count("*")).scalar()
    counts = req.groupBy("latitude", "longitude").agg(F.count("*").alias("estimate_count"))
    return counts.where(F.col("estimate_count") >= F.lit(min_share) * total)
