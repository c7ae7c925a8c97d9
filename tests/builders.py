"""Small hand-built tables for the tests.

Site names, coordinates and request texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from skyvane.operators.predictions import PREDICTION_COLUMNS
from skyvane.sources.tables import (
    CATALOG_SCHEMA,
    PAYLOADS_SCHEMA,
    PREDICTIONS_SCHEMA,
    REQUESTS_SCHEMA,
    SITES_SCHEMA,
    WEATHER_REQUESTS_SCHEMA,
)

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def sites(spark):
    return spark.createDataFrame(
        [(0, "Alpha", 10.0, 106.0), (1, "Beta", 21.0, 105.8), (2, "Gamma", 16.0, 108.2)], SITES_SCHEMA
    )


def predictions(spark, rows):
    """rows: (source_row, province, datetime, {column: value})."""
    out = []
    for source_row, province, datetime, values in rows:
        out.append((source_row, province, datetime, *[values.get(c) for c in PREDICTION_COLUMNS]))
    return spark.createDataFrame(out, PREDICTIONS_SCHEMA)


def requests(spark, rows):
    """rows: (request_id, latitude, longitude, date_raw, hour_raw, fields)."""
    return spark.createDataFrame([(r[0], T0, *r[1:]) for r in rows], REQUESTS_SCHEMA)


def catalog(spark):
    rows = [
        ("hourly", 0, "temperature_2m", False),
        ("hourly", 1, "precipitation", False),
        ("daily", 0, "temperature_2m_max", False),
        ("daily", 1, "sunrise", True),
        ("daily", 2, "sunset", True),
        ("current", 0, "temperature_2m", False),
        ("current", 1, "wind_speed_10m", False),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def payload(payload_id, resolution, time_start, time_end, step_s, variables, fetched_at=T0, dataset="forecast",
            latitude=10.0, longitude=106.0, forecast_days=None, past_days=None, start_date=None, end_date=None):
    return (payload_id, fetched_at, dataset, latitude, longitude, resolution, start_date, end_date,
            forecast_days, past_days, time_start, time_end, step_s, 25200, variables)


def payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def weather_requests(spark, rows):
    """rows: dicts with any WEATHER_REQUESTS_SCHEMA fields; received_at defaults to T0."""
    names = WEATHER_REQUESTS_SCHEMA.names
    return spark.createDataFrame(
        [tuple(r.get(n, T0 if n == "received_at" else None) for n in names) for r in rows], WEATHER_REQUESTS_SCHEMA
    )
