"""The forecasts that lookups were served, against a plain search through all runs."""

from __future__ import annotations

import datetime as dt
import math
import random

from skyvane.operators.predictions import PREDICTED_VARIABLES
from skyvane.plans.served_forecasts import replay_served_forecasts
from skyvane.sources.tables import CATALOG_SCHEMA, REQUESTS_SCHEMA, RUN_PREDICTIONS_SCHEMA, TRAINING_RUNS_SCHEMA
from tests import builders as b

DAY = dt.datetime(2026, 1, 1)  # local midnight
HOUR = dt.timedelta(hours=1)


def test_each_lookup_gets_the_newest_run_of_its_time(spark):
    rng = random.Random(3)
    # Several runs start at the same moment, one at none, and each lacks some hours.
    runs = {i: None if i == 7 else DAY + rng.randrange(6) * HOUR for i in range(12)}
    forecasts, rows = {}, []
    for run in [*runs, 99]:
        for hour in rng.sample(range(24), 16):
            value = rng.choice([math.nan, float(run)])
            rows.append((len(rows), run, "Alpha", str(DAY + hour * HOUR), value, *[None] * 11))
            rows.append((len(rows) + 1000, run, "Alpha", str(DAY + hour * HOUR), -1.0, *[None] * 11))
            forecasts[run, hour] = None if math.isnan(value) else value
    rng.shuffle(rows)
    observed = [rng.choice([math.nan, 20.0 + hour]) for hour in range(20)]
    start = int((DAY - 7 * HOUR - dt.datetime(1970, 1, 1)).total_seconds())
    series = [(None, observed, None), *[(None, [0.5] * 20, None)] * 3]
    archive = b.payloads(spark, [b.payload(1, "hourly", start, start + 20 * 3600, 3600, series, dataset="archive")])
    catalog = spark.createDataFrame([("hourly", i, v, False) for i, v in enumerate(PREDICTED_VARIABLES)], CATALOG_SCHEMA)

    asked = {i: (rng.choice([None, *[DAY + rng.randrange(-1, 14) * HOUR / 2] * 9]), rng.randrange(24)) for i in range(400)}
    requests = [(i, at, "10", "106", "2026-01-01", str(hour), None) for i, (at, hour) in asked.items()]
    requests += [requests[0], (-1, DAY, "nan", "106", "2026-01-01", "1", None), (-2, DAY, "10", "106", "someday", "1", None)]
    tables = (
        spark.createDataFrame(rows, RUN_PREDICTIONS_SCHEMA),
        spark.createDataFrame([(i, at, None) for i, at in runs.items()], TRAINING_RUNS_SCHEMA),
    )
    found = replay_served_forecasts(spark.createDataFrame(requests, REQUESTS_SCHEMA), *tables, archive, catalog, b.sites(spark)).collect()

    assert sorted(r.request_id for r in found) == sorted(asked)
    for r in found:
        at, hour = asked[r.request_id]
        known = [(runs[run], run) for run, h in forecasts if h == hour and runs.get(run) and at and runs[run] <= at]
        run = max(known)[1] if known else None
        seen = observed[hour] if hour < 20 and not math.isnan(observed[hour]) else None
        assert (r.province, r.target_ts, r.run_id) == ("Alpha", DAY + hour * HOUR, run)
        assert (r.temperature_2m.Random_Forest, r.temperature_2m.observed) == (forecasts.get((run, hour)), seen)
        assert r.precipitation.observed == (0.5 if hour < 20 else None) and r.precipitation.GBT is None
    assert len({r.run_id for r in found}) > 5
