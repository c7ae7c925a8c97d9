"""Requests that wait for responses: two streams, delivered in any order and restarted, against a plain search."""

from __future__ import annotations

import datetime as dt
import os
import random
from skyvane.streaming.waiting_requests import start_waiting_streams, waiting_answers
from tests import builders as b

SECOND = dt.timedelta(seconds=1)


def outcome(at: dt.datetime, responses: list[tuple[dt.datetime, int]], max_wait_s: int) -> tuple:
    fresh = [(f, i) for f, i in responses if 0 * SECOND <= at - f < 3600 * SECOND]
    late = [(f, -i) for f, i in responses if 0 * SECOND < f - at <= max_wait_s * SECOND]
    if fresh:
        return "stored", max(fresh)[1], 0
    return ("waited", -min(late)[1], (min(late)[0] - at) // SECOND) if late else ("no_payload", None, None)


def test_nothing_read_gives_no_rows(spark, scratch_dir):
    assert waiting_answers(spark, scratch_dir).count() == 0
