"""Accuracy of training runs against direct loops over the same built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import fmean

import pytest

from skyvane.plans.run_accuracy import correct_prediction_bias, forecast_skill_by_lead, forecast_vs_observed_daily, model_accuracy_drift
from skyvane.operators.predictions import PREDICTED_VARIABLES, PREDICTION_COLUMNS
from skyvane.sources.tables import CATALOG_SCHEMA, RUN_PREDICTIONS_SCHEMA, TRAINING_RUNS_SCHEMA
from tests import builders

FIRST = dt.datetime(2026, 1, 1)  # local midnight
HOUR = dt.timedelta(hours=1)
DAYS = 47
HEAT, RAIN = "temperature_2m_GBT", "precipitation_GBT"


@pytest.fixture(scope="module")
def case(spark):
    """Runs of one site with observed hours, as tables and as plain values keyed by hour number."""
    rng = random.Random(11)
    observed = {v: [rng.choice([math.nan, *[round(rng.uniform(0, 5), 2)] * 9]) for _ in range(24 * DAYS)] for v in PREDICTED_VARIABLES}
    # In whole hours or not, late in the file or not; the last two start at the same time.
    starts = [30.0, 100.5, 101.0, 400.25, 900.0, 1100.0, 1100.0]
    reports = ['{"metrics": {"temperature_2m": {"GBT": {"mae": 1.5}}}}', '{"metrics"', None] * 3
    runs = [(i, FIRST - 7 * HOUR + at * HOUR, reports[i]) for i, at in enumerate(starts)]
    forecasts, rows = {}, []
    for run, at in enumerate(starts):
        for hour in range(int(at) - 5, int(at) + 80):
            values = {HEAT: round(rng.uniform(0, 6), 2), RAIN: rng.choice([None, 0.1, 2.0])}
            forecasts[run, hour] = values
            text = str(FIRST + hour * HOUR)
            rows.append((10 * len(rows), run, "Alpha", text, *map(values.get, PREDICTION_COLUMNS)))
            if not hour % 9:
                rows.append((10 * len(rows) + 5, run, "Alpha", text, *[99.0] * 12))
    rng.shuffle(rows)
    utc = int((FIRST - 7 * HOUR - dt.datetime(1970, 1, 1)).total_seconds())
    entry = lambda values: (None, values, None)
    payloads = builders.payloads(
        spark,
        [
            builders.payload(1, "hourly", utc, utc + DAYS * 86400, 3600, [entry(observed[v]) for v in PREDICTED_VARIABLES], dataset="archive"),
            builders.payload(2, "daily", utc, utc + 2 * 86400, 86400, [entry([5.0, 6.0]), entry([1.0, 2.0]), entry([0.5, math.nan])], dataset="archive"),
        ],
    )
    names = [("hourly", i, v, False) for i, v in enumerate(PREDICTED_VARIABLES)]
    names += [("daily", i, v, False) for i, v in enumerate(["temperature_2m_max", "temperature_2m_min", "precipitation_sum"])]
    tables = (
        spark.createDataFrame(rows, RUN_PREDICTIONS_SCHEMA), spark.createDataFrame(runs, TRAINING_RUNS_SCHEMA),
        payloads, spark.createDataFrame(names, CATALOG_SCHEMA), builders.sites(spark),
    )
    seen = lambda column, hour: next(
        (value for v in PREDICTED_VARIABLES if column.startswith(v) and 0 <= hour < 24 * DAYS
         for value in [observed[v][hour]] if not math.isnan(value)), None
    )
    return tables, starts, forecasts, seen


def errors(forecasts, seen, column):
    return {k: f[column] - seen(column, k[1]) for k, f in forecasts.items() if f[column] is not None and seen(column, k[1]) is not None}


def test_bias_uses_only_what_was_known(case):
    tables, starts, forecasts, seen = case
    found = {(r.run_id, int((r.target_ts - FIRST) / HOUR)): r for r in correct_prediction_bias(*tables).collect()}
    assert found.keys() == forecasts.keys()
    for column in (HEAT, RAIN):
        known = errors(forecasts, seen, column)
        for run, at in enumerate(starts):
            past = [e for (other, hour), e in known.items() if starts[other] < at and hour < at <= hour + 720]
            for (own, hour), values in forecasts.items():
                if own == run:
                    value = values[column]
                    want = None if value is None else value - (fmean(past) if past else 0)
                    want = max(want, 0) if want is not None and column == RAIN else want
                    assert found[run, hour][column] == (None if want is None else pytest.approx(want, abs=1e-5))


def test_skill_against_the_last_observed_day(case):
    tables, starts, forecasts, seen = case
    cases = defaultdict(list)
    for column in (HEAT, RAIN):
        for (run, hour), error in errors(forecasts, seen, column).items():
            earlier = next(h for h in range(hour, -99, -24) if h <= starts[run])
            if hour > starts[run] and seen(column, earlier) is not None:
                naive = seen(column, earlier) - seen(column, hour)
                cases[column, int((hour - starts[run]) // 24)].append((abs(error), abs(naive)))
    found = {(f"{r.variable}_{r.model}", r.lead_day): r for r in forecast_skill_by_lead(*tables).collect()}
    assert found.keys() == cases.keys() and len(cases) > 6
    for key, pairs in cases.items():
        mae, naive = (fmean(p[k] for p in pairs) for k in (0, 1))
        r = found[key]
        assert (r.n_cases, r.mae, r.naive_mae, r.skill) == (len(pairs), *[pytest.approx(x, abs=1e-5) for x in (mae, naive, 1 - mae / naive)])


def test_drift_compares_with_the_run_before(case):
    tables, starts, forecasts, seen = case
    rows = model_accuracy_drift(*tables).collect()
    assert len(rows) == 12 * len(starts)
    known, before = errors(forecasts, seen, HEAT), None
    for r in sorted((r for r in rows if f"{r.variable}_{r.model}" == HEAT), key=lambda r: r.run_id):
        own = [abs(e) for (run, _), e in known.items() if run == r.run_id]
        mae = fmean(own) if own else None
        change = None if mae is None or before is None else pytest.approx(mae - before, abs=1e-5)
        assert (r.n_pairs, r.achieved_mae, r.change) == (len(own), None if mae is None else pytest.approx(mae, abs=1e-5), change)
        assert r.reported_mae == (None if r.run_id % 3 else 1.5)
        before = before if mae is None else mae


def test_daily_figures_of_published_forecasts(case):
    tables, starts, forecasts, seen = case
    rows = {(r.day, r.model): r for r in forecast_vs_observed_daily(*tables).collect()}
    second = rows[dt.date(2026, 1, 2), "GBT"]
    hours = [h for h in range(24, 48) if (0, h) in forecasts]
    assert second.n_hours == len(hours) == 23 and second.temperature_2m_mean == pytest.approx(fmean(forecasts[0, h][HEAT] for h in hours))
    assert (second.archive_temperature_2m_max, second.archive_temperature_2m_min, second.archive_precipitation_sum) == (6.0, 2.0, None)
    every = [seen(HEAT, h) for h in range(24, 48) if seen(HEAT, h) is not None]
    assert second.archive_temperature_2m_mean == pytest.approx(fmean(every), abs=1e-5)
    assert rows[dt.date(2026, 1, 2), "Random_Forest"].temperature_2m_mean is None
    late = rows[dt.date(2026, 2, 17), "GBT"]
    assert late.archive_temperature_2m_mean is None and late.temperature_2m_hourly_mae is None
