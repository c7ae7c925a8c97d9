"""The replayed response cache against a plain loop over the log."""

from __future__ import annotations

import datetime as dt
import random

from skyvane import jobs
from skyvane.plans.response_cache import replay_response_cache
from skyvane.plans.weather import SPEC_COLUMNS, plan_requests
from skyvane.sources.tables import WeatherTables
from tests import builders as b


def by_loop(planned) -> dict:
    """request_id -> (hit, fetched_by, age_s), walking along the log."""
    fetches, found = {}, {}
    for r in sorted(planned, key=lambda r: (r.received_at, r.request_id)):
        question = tuple(r[c] for c in SPEC_COLUMNS)
        last = fetches.get(question)
        if last is None or r.received_at - last.received_at >= dt.timedelta(hours=1):
            last = fetches[question] = r
        found[r.request_id] = (last is not r, last.request_id, (r.received_at - last.received_at) // dt.timedelta(seconds=1))
    return found


def test_replay_equals_a_loop_on_random_logs(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 1)
    # One question is asked often, one once in about an hour, others now and then; some at the same moment.
    asked = [("10.0", 40, 900), ("11.0", 3600, 80), ("12.0", 20_000, 30), ("13.0", 1800, 60), (None, 3600, 3)]
    rows, ids = [], rng.sample(range(5000), 1100)
    for latitude, gap, n in asked:
        at = start
        for _ in range(n):
            at += dt.timedelta(microseconds=int(rng.choice([0, 1, gap, 2 * gap, gap * rng.random()]) * 1_000_000))
            rows.append({"request_id": ids.pop(), "received_at": at, "latitude": latitude, "longitude": "106"})
    rows += [rows[0], {"request_id": -1, "resolution": "weekly"}, {"request_id": -2, "latitude": "inf"}]
    rng.shuffle(rows)
    table, catalog, sites = b.weather_requests(spark, rows), b.catalog(spark), b.sites(spark)
    planned = plan_requests(table, catalog, sites).where("request_id >= 0").collect()
    found = {r.request_id: (r.hit, r.fetched_by, r.age_s) for r in replay_response_cache(table, catalog, sites).collect()}
    assert found == by_loop(planned) and 0 < sum(hit for hit, _, _ in found.values()) < len(found) == len(rows) - 3
    assert replay_response_cache(table.limit(0), catalog, sites).count() == 0


def test_replay_equals_a_loop_on_the_log(spark, odd):
    t = WeatherTables(spark, odd)
    planned = plan_requests(t.weather_requests, t.catalog, t.sites).where("valid and latitude * 0 = 0 and longitude * 0 = 0").collect()
    rows = jobs.replay_response_cache(spark, odd).collect()
    assert {r.request_id: (r.hit, r.fetched_by, r.age_s) for r in rows} == by_loop(planned) and len(rows) == len(planned) > 0
