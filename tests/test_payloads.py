"""Stored responses: validation, newest per specification and expansion on built payloads."""

from __future__ import annotations

import datetime as dt

from skyvane.operators.payloads import (
    expand_current,
    expand_valid_series,
    newest_per_spec,
    payload_local_bounds,
    validate_payloads,
)
from tests import builders as b

# 2026-04-21 17:00 UTC, i.e. 2026-04-22 00:00 at UTC+7.
START = 1776790800
HOUR = 3600


def _series(floats=None, longs=None):
    return (None, floats, longs)


def _scalar(x):
    return (x, None, None)


def test_validation_names_first_problem(spark):
    rows = [
        b.payload(1, "hourly", START, START + 3 * HOUR, HOUR, [_series([1.0, 2.0, 3.0]), _series([0.0, 0.0, 0.0])]),
        b.payload(2, "weekly", START, START + HOUR, HOUR, []),
        b.payload(3, "hourly", START, START + 3 * HOUR, HOUR, [_series([1.0, 2.0, 3.0])]),
        b.payload(4, "hourly", START, START + 3 * HOUR, 0, [_series(None), _series(None)]),
        b.payload(5, "hourly", START, START + 3 * HOUR, HOUR, [_series([1.0, 2.0]), _series(None)]),
        b.payload(6, "current", START, START, 900, [_scalar(30.0), _scalar(None)]),
        b.payload(7, "hourly", START, START, HOUR, [_series([]), _series(None)]),
        # Three variables where the catalog lists two: extra entries are allowed.
        b.payload(8, "hourly", START, START + HOUR, HOUR, [_series([1.0]), _series([2.0]), _series([9.0])]),
    ]
    out = {r["payload_id"]: r for r in validate_payloads(b.payloads(spark, rows), b.catalog(spark)).collect()}
    assert {k: v["problem"] for k, v in out.items()} == {
        1: None, 2: "unknown_resolution", 3: "too_few_variables", 4: "bad_step",
        5: "length_mismatch", 6: None, 7: None, 8: None,
    }
    assert out[1]["n_steps"] == 3 and out[7]["n_steps"] == 0 and out[6]["n_steps"] == 1
    assert out[5]["n_absent"] == 1 and out[6]["n_absent"] == 1


def test_ceil_step_count_and_local_bounds(spark):
    rows = [b.payload(1, "hourly", START, START + 2 * HOUR + 1, HOUR, [_series([1.0, 2.0, 3.0]), _series(None)])]
    bounds = payload_local_bounds(b.payloads(spark, rows)).collect()[0]
    assert bounds["n_steps"] == 3
    assert bounds["local_start"] == dt.datetime(2026, 4, 22, 0, 0)
    assert bounds["local_end"] == dt.datetime(2026, 4, 22, 2, 0, 1)


def test_expand_hourly_and_absent_and_nan(spark):
    rows = [
        b.payload(1, "hourly", START, START + 3 * HOUR, HOUR,
                  [_series([20.5, float("nan"), 22.0]), _series(None)]),
        b.payload(2, "hourly", START, START, HOUR, [_series([]), _series([])]),
        b.payload(3, "hourly", START, START + 3 * HOUR, HOUR, [_series([1.0]), _series(None)]),
    ]
    got = expand_valid_series(b.payloads(spark, rows), b.catalog(spark)).collect()
    assert all(r["payload_id"] == 1 for r in got)
    table = {(r["step_index"], r["variable"]): (r["local_ts"], r["value"], r["int_value"]) for r in got}
    assert len(got) == 6
    assert table[(0, "temperature_2m")] == (dt.datetime(2026, 4, 22, 0), 20.5, None)
    assert table[(1, "temperature_2m")] == (dt.datetime(2026, 4, 22, 1), None, None)
    assert table[(2, "temperature_2m")] == (dt.datetime(2026, 4, 22, 2), 22.0, None)
    assert table[(2, "precipitation")] == (dt.datetime(2026, 4, 22, 2), None, None)


def test_expand_daily_keeps_epoch_integers(spark):
    day = 86400
    sunrise = [START + 6 * HOUR, START + day + 6 * HOUR]
    rows = [b.payload(1, "daily", START, START + 2 * day, day,
                      [_series([33.0, 34.0]), _series(None, sunrise), _series(None, None)])]
    got = expand_valid_series(b.payloads(spark, rows), b.catalog(spark)).collect()
    rise = sorted((r["step_index"], r["int_value"], r["value"]) for r in got if r["variable"] == "sunrise")
    assert rise == [(0, sunrise[0], None), (1, sunrise[1], None)]
    sets = [r for r in got if r["variable"] == "sunset"]
    assert len(sets) == 2 and all(r["int_value"] is None and r["value"] is None for r in sets)


def test_expand_current_one_row_per_variable(spark):
    rows = [b.payload(1, "current", START, START, 900, [_scalar(30.0), _scalar(float("nan"))])]
    got = {r["variable"]: (r["local_ts"], r["value"])
           for r in expand_current(b.payloads(spark, rows), b.catalog(spark)).collect()}
    assert got == {"temperature_2m": (dt.datetime(2026, 4, 22, 0), 30.0),
                   "wind_speed_10m": (dt.datetime(2026, 4, 22, 0), None)}


def test_newest_per_spec_null_equal_and_ties(spark):
    t1, t2 = dt.datetime(2026, 4, 22, 1), dt.datetime(2026, 4, 22, 2)
    v = [_series([1.0]), _series([2.0])]
    rows = [
        b.payload(1, "hourly", START, START + HOUR, HOUR, v, fetched_at=t1),
        b.payload(2, "hourly", START, START + HOUR, HOUR, v, fetched_at=t2),
        b.payload(3, "hourly", START, START + HOUR, HOUR, v, fetched_at=t2),
        b.payload(4, "hourly", START, START + HOUR, HOUR, v, fetched_at=t1, forecast_days=7),
    ]
    got = {(r["forecast_days"], r["payload_id"], r["n_payloads"]) for r in newest_per_spec(b.payloads(spark, rows)).collect()}
    assert got == {(None, 3, 3), (7, 4, 1)}
