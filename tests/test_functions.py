"""Column functions on hand-written inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyvane.functions.geo import haversine_km, parse_number
from skyvane.functions.times import epoch_to_local, extract_hour, local_steps, parse_day_first, parse_prediction_hour


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-04-22", dt.date(2026, 4, 22)),
        ("22-04-2026", dt.date(2026, 4, 22)),
        ("04-22-2026", dt.date(2026, 4, 22)),
        ("20260422", dt.date(2026, 4, 22)),
        ("05/04/2026", dt.date(2026, 4, 5)),
        ("5.4.2026", dt.date(2026, 4, 5)),
        ("2026-04-05", dt.date(2026, 4, 5)),
        ("29-02-2024", dt.date(2024, 2, 29)),
        ("2025/04/22", dt.date(2025, 4, 22)),
        ("31-02-2026", None),
        ("29-02-2025", None),
        ("abc", None),
        ("22-04-26", None),
        ("2026-04-22 10:00", None),
        ("", None),
        (None, None),
        ("12345678", None),
    ],
)
def test_parse_day_first(spark, text, expected):
    assert _one(spark, parse_day_first, text) == expected


def test_iso_day_first_option(spark):
    assert _one(spark, lambda c: parse_day_first(c, iso_day_first=True), "2026-04-05") == dt.date(2026, 5, 4)


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("007", 7), ("7h30", 7), ("-5", 5), ("3pm", 3), ("07:00", 7), ("7 giờ", 7),
     ("24", None), ("1230", None), ("noon", None), ("", None), ("9" * 20, None), ("0" * 20, 0),
     ("٣", None), (None, None)],
)
def test_extract_hour(spark, text, expected):
    assert _one(spark, extract_hour, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" 21.5 ", 21.5), ("0", 0.0), ("-105.8", -105.8), ("abc", None), ("21,03", None), ("", None),
     (None, None), ("null", None), ("undefined", None), ("1.5d", None), ("0x10", None)],
)
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text", ["nan", "NaN", "inf", "-inf", "Infinity", "1e999"])
def test_parse_number_keeps_non_finite(spark, text):
    value = _one(spark, parse_number, text)
    assert value is not None and (value != value or abs(value) == float("inf"))


def test_haversine_half_circumference(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("d")).first()
    assert row["d"] == pytest.approx(20015.087, abs=1e-3)


def test_local_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Bangkok"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(epoch_to_local(F.lit(1776790800), F.lit(25200)).alias("t")).first()
            assert row["t"] == dt.datetime(2026, 4, 22, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Bangkok"])
@pytest.mark.parametrize("step_s, n", [(0, 1), (900, 300), (3600, 72), (86_400, 5), (90_000, 5)])
def test_steps_of_an_axis_are_evenly_spaced_in_every_session_zone(spark, zone, step_s, n):
    before = spark.conf.get("spark.sql.session.timeZone")
    start = 1_772_841_600  # 2026-03-07 00:00 UTC; New York's clocks change a day later
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        axis = spark.createDataFrame([(start, 25_200, step_s, n)], "start long, off long, step long, n long")
        times = axis.select(local_steps(*map(F.col, axis.columns)).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert times == [dt.datetime(2026, 3, 7, 7) + dt.timedelta(seconds=i * step_s) for i in range(n)]


@pytest.mark.parametrize(
    "text, expected",
    [("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)), ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10)),
     ("2024-01-01 10:00", dt.datetime(2024, 1, 1, 10)), ("2024-02-30 10:00:00", None), ("", None), (None, None),
     ("2024-01-01", None)],
)
def test_prediction_hour(spark, text, expected):
    assert _one(spark, parse_prediction_hour, text) == expected
