"""Forecast lookups: the three models' predictions for each request.

A request names a point, a loosely written local date and an hour.  The job
snaps the point to its nearest site, normalises the date and hour into a
local hour key, and joins the first prediction row for that site and hour.
Bad input never fails the job: each request gets exactly one status, in
this precedence:

``invalid_coordinate`` (a coordinate is NaN or infinite), ``missing_parameter``
(date null or empty, or hour null), ``invalid_datetime``, ``not_ready`` (no
usable prediction at all), ``not_found`` (no row for the site and hour),
``ok``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.functions.geo import is_finite
from skyvane.functions.times import extract_hour, parse_day_first
from skyvane.operators.geo import with_nearest_site
from skyvane.operators.predictions import (
    MODELS,
    PREDICTED_VARIABLES,
    PREDICTION_COLUMNS,
    first_per_key,
    typed_predictions,
    usable,
)
from skyvane.operators.requests import distinct_requests, with_coordinates, with_target_time

STATUSES = ["invalid_coordinate", "missing_parameter", "invalid_datetime", "not_ready", "not_found", "ok"]

RESULT_COLUMNS = [
    "request_id",
    "status",
    "latitude",
    "longitude",
    "date_raw",
    "hour_raw",
    "fields",
    "province",
    "distance_km",
    "target_ts",
    *PREDICTED_VARIABLES,
]


def prepared_requests(
    requests: DataFrame, sites: DataFrame, iso_day_first: bool = False, valid_only: bool = False
) -> DataFrame:
    """Distinct requests with parsed coordinates, nearest site and hour key.

    With ``valid_only``, requests without a finite point or an hour are left
    out before the site search, so the search runs once and on those alone.

    Everything here is a narrow projection after the de-duplication shuffle.
    """
    req = distinct_requests(requests)
    req = with_coordinates(req, sites)
    req = with_target_time(req, iso_day_first)
    if valid_only:
        req = req.where(is_finite(F.col("latitude")) & is_finite(F.col("longitude")) & F.col("target_ts").isNotNull())
    return with_nearest_site(req, sites)


def request_status(req: DataFrame, matched: str, predictions_ready) -> F.Column:
    """The outcome column, first match wins (see module docstring)."""
    return (
        F.when(~(is_finite(F.col("latitude")) & is_finite(F.col("longitude"))), "invalid_coordinate")
        .when(
            F.col("date_raw").isNull() | (F.col("date_raw") == "") | F.col("hour_raw").isNull(),
            "missing_parameter",
        )
        .when(~(F.col("date_valid") & F.col("hour_valid")), "invalid_datetime")
        .when(~predictions_ready, "not_ready")
        .when(F.col(matched).isNull(), "not_found")
        .otherwise("ok")
    )


def answered_requests(
    requests: DataFrame, sites: DataFrame, predictions: DataFrame, iso_day_first: bool = False, valid_only: bool = False
) -> DataFrame:
    """Prepared requests joined to their prediction row, with ``status``.

    The join is a left equi-join on (province, target_ts).  Invalid requests
    carry null keys and never match; adaptive execution splits the partition
    they hash to and broadcasts the prediction side when it is small.
    """
    typed = typed_predictions(predictions)
    preds = first_per_key(typed).withColumnRenamed("source_row", "matched_row")
    ready = usable(typed).exists()
    req = prepared_requests(requests, sites, iso_day_first, valid_only)
    joined = req.join(preds, on=["province", "target_ts"], how="left")
    return joined.withColumn("status", request_status(joined, "matched_row", ready))


def forecast_at(
    requests: DataFrame, sites: DataFrame, predictions: DataFrame, iso_day_first: bool = False
) -> DataFrame:
    """One result row per distinct request: status, echoed inputs, nested predictions.

    ``fields`` echoes the raw text (``all`` when absent); prediction structs
    are filled only for ``ok``.
    """
    ans = answered_requests(requests, sites, predictions, iso_day_first)
    ok = F.col("status") == "ok"
    structs = [
        F.struct(*[F.when(ok, F.col(f"{v}_{m}")).alias(m) for m in MODELS]).alias(v)
        for v in PREDICTED_VARIABLES
    ]
    return ans.select(
        "request_id",
        "status",
        "latitude",
        "longitude",
        "date_raw",
        "hour_raw",
        F.coalesce(F.col("fields"), F.lit("all")).alias("fields"),
        "province",
        "distance_km",
        "target_ts",
        *structs,
    )


def classify_forecast_requests(requests: DataFrame, sites: DataFrame, predictions: DataFrame) -> DataFrame:
    """Just the outcome per distinct request, for splitting off rejects."""
    return answered_requests(requests, sites, predictions).select("request_id", "status")


def lookup_predictions(requests: DataFrame, sites: DataFrame, predictions: DataFrame) -> DataFrame:
    """Valid requests (finite point, valid hour key) and the matched prediction row.

    ``source_row`` is null on a miss; there is no nearest-hour matching.
    """
    typed = typed_predictions(predictions)
    preds = first_per_key(typed).select("province", "target_ts", "source_row")
    req = prepared_requests(requests, sites, valid_only=True)
    return req.join(preds, on=["province", "target_ts"], how="left").select(
        "request_id", "province", "target_ts", "source_row"
    )


def prediction_misses(requests: DataFrame, sites: DataFrame, predictions: DataFrame) -> DataFrame:
    """Site-hours asked for by valid requests that no usable prediction has."""
    typed = typed_predictions(predictions)
    keys = usable(typed).select("province", "target_ts").distinct()
    req = prepared_requests(requests, sites, valid_only=True)
    asked = req.groupBy("province", "target_ts").agg(F.count("*").alias("n_requests"))
    return asked.join(keys, on=["province", "target_ts"], how="left_anti")


def default_coordinates(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Parsed coordinates per distinct request, with whether each took the default."""
    req = with_coordinates(distinct_requests(requests), sites)
    return req.select("request_id", "latitude", "longitude", "lat_defaulted", "lon_defaulted")


def nearest_site(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Nearest site of every distinct finite requested point.

    The distinct points are found first (partial aggregation collapses hot
    points before the shuffle), then matched by a narrow projection.
    """
    req = with_coordinates(requests.select("latitude", "longitude"), sites)
    points = (
        req.where(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
        .select("latitude", "longitude")
        .distinct()
    )
    return with_nearest_site(points, sites).select(
        "latitude", "longitude", "site_ord", "province", "distance_km"
    )


def parse_request_dates(requests: DataFrame, iso_day_first: bool = False) -> DataFrame:
    """Each distinct non-null raw date and the calendar date it reads as."""
    raw = requests.select("date_raw").where(F.col("date_raw").isNotNull()).distinct()
    return raw.select("date_raw", parse_day_first(F.col("date_raw"), iso_day_first).alias("target_date"))


def extract_request_hours(requests: DataFrame) -> DataFrame:
    """Each distinct non-null raw hour and the hour of day it reads as."""
    raw = requests.select("hour_raw").where(F.col("hour_raw").isNotNull()).distinct()
    return raw.select("hour_raw", extract_hour(F.col("hour_raw")).alias("target_hour"))


def normalize_target_time(requests: DataFrame, iso_day_first: bool = False) -> DataFrame:
    """Hour key per distinct request and whether date and hour were valid."""
    req = with_target_time(distinct_requests(requests), iso_day_first)
    return req.select("request_id", "target_ts", "date_valid", "hour_valid")


def export_forecast_records(results: DataFrame) -> DataFrame:
    """Render forecast results as the service's JSON answer, one record per request.

    ``ok`` records are ``{status, data, meta}``; others ``{status, meta}``.
    Nulls are written, never omitted (``ignoreNullFields`` off), and no NaN
    can appear because predictions read NaN as null.
    """
    finite = lambda c: F.when(is_finite(F.col(c)), F.col(c)).alias(c)  # NaN/inf have no JSON form
    meta = F.struct(
        finite("latitude"),
        finite("longitude"),
        F.col("date_raw").alias("date_input"),
        F.col("hour_raw").alias("hour_input"),
        F.col("fields").alias("fields_requested"),
        F.col("province").alias("province_matched"),
    )
    data = F.struct(
        F.col("target_ts").cast("string").alias("datetime"),
        F.col("province"),
        *[F.col(v) for v in PREDICTED_VARIABLES],
    )
    ok_record = F.struct(F.col("status"), data.alias("data"), meta.alias("meta"))
    other_record = F.struct(F.col("status"), meta.alias("meta"))
    opts = {"ignoreNullFields": "false"}
    record = F.when(F.col("status") == "ok", F.to_json(ok_record, opts)).otherwise(
        F.to_json(other_record, opts)
    )
    return results.select("request_id", record.alias("record"))


__all__ = [
    "PREDICTION_COLUMNS",
    "STATUSES",
    "answered_requests",
    "classify_forecast_requests",
    "default_coordinates",
    "export_forecast_records",
    "extract_request_hours",
    "forecast_at",
    "lookup_predictions",
    "nearest_site",
    "normalize_target_time",
    "parse_request_dates",
    "prediction_misses",
]
