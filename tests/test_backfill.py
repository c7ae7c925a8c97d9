"""Ranges of days to fetch from the archive, on small built tables."""

from __future__ import annotations

import datetime as dt

from skyvane.plans.backfill import covered_hours, plan_archive_backfill
from skyvane.sources.tables import RUN_PREDICTIONS_SCHEMA
from tests import builders as b

DAY = 86_400
# 1 March 2026, 00:00 local time.
START = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone(dt.timedelta(hours=7))).timestamp())


def response(number, first_hour, hours, step_s=3600, arrays=None):
    n = -(-hours * 3600 // step_s)
    values = [(None, [1.0] * (arrays or n), None), (None, None, None)]
    start = START + first_hour * 3600
    return b.payload(number, "hourly", start, start + hours * 3600, step_s, values, dataset="archive")


def test_covered_days_split_ranges(spark):
    runs = spark.createDataFrame([(1, b.T0, "")], "run_id long, run_at timestamp, report string")
    hours = [(1, h) for h in (0, 23)] + [(day, 5) for day in (2, 3, 4, 5, 6, 8)]
    rows = [(i, 1, "Alpha", f"2026-03-{day:02} {h:02}:00", *[None] * 12) for i, (day, h) in enumerate(hours)]
    rows += [(90, 7, "Alpha", "2026-03-20 01:00", *[None] * 12), (91, 1, "Alpha ", "2026-03-21 01:00", *[None] * 12), (92, 1, "Beta", "2026-03-02T01:00", *[None] * 12)]
    stored = [
        response(1, 1, 23), response(2, 48, 30), response(3, 60, 12),  # the first day lacks an hour; the third is covered twice
        response(4, 96, 24, arrays=3), response(5, 120, 24, step_s=7200), response(6, 121, 22, step_s=7200),  # malformed; all hours of the sixth day but the last
    ]
    found = plan_archive_backfill(spark.createDataFrame(rows, RUN_PREDICTIONS_SCHEMA), runs, b.payloads(spark, stored), b.catalog(spark), b.sites(spark))
    assert sorted(tuple(r)[4:] + (r.province,) for r in found.collect()) == [
        ("2026-03-01", "2026-03-02", 2, 2, "Alpha"), ("2026-03-02", "2026-03-02", 1, 1, "Beta"),
        ("2026-03-04", "2026-03-06", 3, 1, "Alpha"), ("2026-03-08", "2026-03-08", 1, 1, "Alpha"),
    ]


def test_hours_follow_the_axis(spark):
    found = covered_hours(b.payloads(spark, [response(1, 22, 5), response(2, 0, 6, step_s=10_800)]), b.catalog(spark), b.sites(spark)).collect()
    first = START // DAY + 1
    assert {r.day: r.covered for r in found} == {first: 1 << 22 | 1 << 23 | 1 | 1 << 3, first + 1: 0b111}
