"""Weather requests: specifications, status precedence, series rows, field choice and fetch planning."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from skyvane.operators.payloads import expand_valid_series
from skyvane.plans.weather import (
    answered_requests,
    current_conditions_wide,
    export_weather_records,
    plan_fetches,
    plan_weather_requests,
    select_fields,
    weather_request_status,
    weather_series,
    wide_series,
)
from tests import builders as b

START = 1776790800  # 2026-04-22 00:00 at UTC+7
HOUR = 3600
T0 = b.T0


def _hourly(payload_id, fetched_at=T0, **spec):
    return b.payload(payload_id, "hourly", START, START + 2 * HOUR, HOUR,
                     [(None, [25.0, 26.0], None), (None, [0.0, 1.5], None)], fetched_at=fetched_at, **spec)


def _tables(spark, requests, payload_rows):
    return b.weather_requests(spark, requests), b.payloads(spark, payload_rows), b.catalog(spark), b.sites(spark)


def test_specification_fallbacks(spark):
    reqs = b.weather_requests(spark, [
        {"request_id": 1, "api_type": "weird", "resolution": None, "start_date": "2026-04-01", "end_date": ""},
        {"request_id": 2, "api_type": "archive", "resolution": "daily", "latitude": "21.0", "longitude": "x",
         "start_date": "2026-04-01", "end_date": "2026-04-03", "forecast_days": " +3 "},
        {"request_id": 3, "resolution": "weekly", "forecast_days": "abc"},
        {"request_id": 4, "forecast_days": "3.5"},
    ])
    got = {r["request_id"]: r for r in plan_weather_requests(reqs, b.catalog(spark), b.sites(spark)).collect()}
    r1, r2, r3, r4 = got[1], got[2], got[3], got[4]
    assert (r1["dataset"], r1["resolution"], r1["start_date"], r1["end_date"]) == ("forecast", "hourly", None, None)
    assert (r1["latitude"], r1["longitude"]) == (10.0, 106.0)
    assert r1["variables"] == ["temperature_2m", "precipitation"] and r1["valid"]
    assert (r2["dataset"], r2["latitude"], r2["longitude"], r2["forecast_days"]) == ("archive", 21.0, 106.0, 3)
    assert r2["start_date"] == "2026-04-01" and r2["end_date"] == "2026-04-03"
    assert not r3["valid"] and r3["variables"] is None
    assert not r4["valid"] and r4["forecast_days"] is None


def test_status_precedence_and_payload_choice(spark):
    later = T0 + dt.timedelta(minutes=5)
    malformed = b.payload(9, "daily", START, START + 86400, 0, [(None, None, None)] * 3)
    reqs, pays, cat, sites = _tables(
        spark,
        [
            {"request_id": 1},  # ok, newest payload 2
            {"request_id": 2, "resolution": "weekly", "forecast_days": "x"},  # invalid_resolution first
            {"request_id": 3, "forecast_days": "x"},  # invalid_parameter
            {"request_id": 4, "forecast_days": "5"},  # no_payload
            {"request_id": 5, "resolution": "daily"},  # malformed_payload
            {"request_id": 1},  # re-delivered copy
        ],
        [_hourly(1), _hourly(2, fetched_at=later), malformed],
    )
    status = {r["request_id"]: (r["status"], r["payload_id"], r["fields"])
              for r in weather_request_status(reqs, pays, cat, sites).collect()}
    assert status == {
        1: ("ok", 2, ["temperature_2m", "precipitation"]),
        2: ("invalid_resolution", None, None),
        3: ("invalid_parameter", None, ["temperature_2m", "precipitation"]),
        4: ("no_payload", None, ["temperature_2m", "precipitation"]),
        5: ("malformed_payload", 9, ["temperature_2m_max", "sunrise", "sunset"]),
    }


def test_series_rows_and_null_step_rows(spark):
    reqs, pays, cat, sites = _tables(
        spark, [{"request_id": 1, "fields": "precipitation"}, {"request_id": 4, "forecast_days": "5"}], [_hourly(1)]
    )
    series = weather_series(reqs, pays, cat, sites)
    rows = series.collect()
    ok = sorted((r["local_ts"], r["variable"], r["value"]) for r in rows if r["request_id"] == 1)
    assert ok == [
        (dt.datetime(2026, 4, 22, 0), "precipitation", 0.0),
        (dt.datetime(2026, 4, 22, 0), "temperature_2m", 25.0),
        (dt.datetime(2026, 4, 22, 1), "precipitation", 1.5),
        (dt.datetime(2026, 4, 22, 1), "temperature_2m", 26.0),
    ]
    missing = [r for r in rows if r["request_id"] == 4]
    assert len(missing) == 1 and missing[0]["status"] == "no_payload" and missing[0]["local_ts"] is None
    kept = select_fields(reqs, pays, cat, sites).collect()
    assert {(r["request_id"], r["variable"]) for r in kept} == {(1, "precipitation")}


def test_integer_values_keep_every_digit(spark):
    big = 2**53 + 1  # has no exact double
    day = b.payload(1, "daily", START, START + 2 * 86400, 86400, [(None, [30.0, 31.0], None), (None, None, [big, None]), (None, None, None)])
    reqs, pays, cat, sites = _tables(spark, [{"request_id": 1, "resolution": "daily"}], [day])
    expected = {
        (dt.datetime(2026, 4, 22), "temperature_2m_max", 30.0, None), (dt.datetime(2026, 4, 23), "temperature_2m_max", 31.0, None),
        (dt.datetime(2026, 4, 22), "sunrise", None, big), (dt.datetime(2026, 4, 23), "sunrise", None, None),
        (dt.datetime(2026, 4, 22), "sunset", None, None), (dt.datetime(2026, 4, 23), "sunset", None, None),
    }
    for rows in (weather_series(reqs, pays, cat, sites), select_fields(reqs, pays, cat, sites), expand_valid_series(pays, cat)):
        assert set(map(tuple, rows.select("local_ts", "variable", "value", "int_value").collect())) == expected


def test_plan_fetches_freshness_boundary(spark):
    fetched = dt.datetime(2026, 4, 22, 10, 0, 0)
    reqs, pays, cat, sites = _tables(
        spark,
        [
            {"request_id": 1, "received_at": fetched + dt.timedelta(seconds=3599)},  # served
            {"request_id": 2, "received_at": fetched + dt.timedelta(seconds=3600)},  # stale
            {"request_id": 3, "received_at": fetched - dt.timedelta(seconds=1)},  # before the fetch
            {"request_id": 4, "received_at": fetched, "forecast_days": "2"},  # nothing stored
            {"request_id": 5, "received_at": fetched, "latitude": "nan"},  # not finite: skipped
            {"request_id": 6, "received_at": fetched, "resolution": "weekly"},  # invalid: skipped
        ],
        [_hourly(1, fetched_at=fetched)],
    )
    got = {r["forecast_days"]: (r["n_requests"], r["first_needed_at"])
           for r in plan_fetches(reqs, pays, cat, sites).collect()}
    assert got == {None: (2, fetched - dt.timedelta(seconds=1)), 2: (1, fetched)}


def test_fields_choose_variables_before_expansion(spark):
    asked = {1: "all", 2: " precipitation ,nothing", 3: "nothing", 4: None, 5: "Precipitation", 6: "precipitation,temperature_2m"}
    reqs, pays, cat, sites = _tables(spark, [{"request_id": k, "fields": v} for k, v in asked.items()], [_hourly(1)])
    rows = select_fields(reqs, pays, cat, sites)
    both = {"precipitation", "temperature_2m"}
    kept: dict = {}
    for r in rows.collect():
        kept.setdefault(r["request_id"], set()).add(r["variable"])
    assert kept == {1: both, 2: {"precipitation"}, 4: both, 6: both}


def test_payload_of_many_requests_answers_each_once(spark):
    reqs, pays, cat, sites = _tables(spark, [{"request_id": k} for k in range(500)], [_hourly(1)])
    answered = answered_requests(reqs, pays, cat, sites)
    assert answered.select("copy").distinct().count() == 6
    assert {(r["request_id"], r["count"]) for r in answered.groupBy("request_id").count().collect()} == {(k, 1) for k in range(500)}


def test_wide_tables_and_records_of_every_resolution(spark):
    quarter = b.catalog(spark).where("resolution = 'hourly'").withColumn("resolution", F.lit("minutely_15"))
    cat = b.catalog(spark).unionByName(quarter)
    absent = (None, None, None)
    pays = b.payloads(spark, [
        b.payload(1, "minutely_15", START, START + 1800, 900, [(None, [25.0, float("nan")], None), absent]),
        b.payload(2, "daily", START, START + 86400, 86400, [(None, [31.5], None), (None, None, [START + 100]), absent]),
        b.payload(3, "current", START, START, 0, [(26.5, None, None), absent]),
    ])
    reqs = b.weather_requests(spark, [
        {"request_id": k, "resolution": r} for k, r in enumerate(["minutely_15", "daily", "current", "hourly"])
    ])
    tables = (reqs, pays, cat, b.sites(spark))
    midnight = dt.datetime(2026, 4, 22)
    assert sorted(map(tuple, wide_series(*tables, "minutely_15").collect())) == [
        (0, midnight, 25.0, None), (0, midnight + dt.timedelta(minutes=15), None, None)
    ]
    assert list(map(tuple, wide_series(*tables, "daily").collect())) == [(1, midnight, 31.5, START + 100, None)]
    assert list(map(tuple, current_conditions_wide(*tables).collect())) == [(2, midnight, 26.5, None)]
    records = {r["request_id"]: json.loads(r["record"]) for r in export_weather_records(*tables).collect()}
    assert records[0]["data"] == [
        {"date": "2026-04-22 00:00:00", "temperature_2m": 25.0, "precipitation": None},
        {"date": "2026-04-22 00:15:00", "temperature_2m": None, "precipitation": None},
    ]
    assert records[1]["data"] == [{"date": "2026-04-22 00:00:00", "temperature_2m_max": 31.5, "sunrise": START + 100, "sunset": None}]
    assert records[2]["data"] == [{"date": "2026-04-22 00:00:00", "temperature_2m": 26.5, "wind_speed_10m": None}]
    assert records[3] == {"status": "error", "reason": "no_payload"}


def test_long_records_come_before_short_ones(spark):
    longer = b.payload(2, "hourly", START, START + 9 * HOUR, HOUR, [(None, [20.0] * 9, None), (None, None, None)], past_days=1)
    malformed = b.payload(3, "hourly", START, START + 99 * HOUR, HOUR, [(None, [20.0], None), (None, None, None)], past_days=2)
    asked = [{"request_id": i, "past_days": [None, "1", "2", "3", "x"][i % 5]} for i in range(200)]
    records = export_weather_records(*_tables(spark, asked, [_hourly(1), longer, malformed]))
    steps = F.size(F.split("record", '"date"')) - 1
    parts = records.select(steps).rdd.glom().map(lambda rows: [r[0] for r in rows]).collect()
    assert sum(map(len, parts)) == 200 and {n for part in parts for n in part} == {0, 2, 9}
    assert parts == [sorted(part, reverse=True) for part in parts]
