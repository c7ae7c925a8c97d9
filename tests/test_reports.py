"""Accuracy report parsing on hand-written texts, including broken ones."""

from __future__ import annotations

import pytest

from skyvane.plans.reports import load_model_reports, model_report_metrics
from skyvane.sources.tables import MODEL_REPORTS_SCHEMA

# Report texts are made up for the test; some are deliberately broken.
GOOD = '{"run": "r1", "metrics": {"temperature_2m": {"GBT": {"mae": 1.5, "rmse": 2, "r2": 0.9}, "LR": null}}}'
BOM = "﻿" + '{"run": 7, "metrics": {"humidity_2m": {"RF": {"mae": "1.2", "rmse": 3.5}}}}'
TEXTS = {
    "good.json": GOOD,
    "bom.json": BOM,
    "truncated.json": GOOD[:40],
    "empty.json": "",
    "array.json": "[1, 2]",
    "no_metrics.json": '{"run": "r3"}',
    "odd_metrics.json": '{"metrics": {"t": [1, 2], "u": {"GBT": 3, "RF": {}}}}',
}


@pytest.fixture()
def reports(spark):
    return spark.createDataFrame(list(TEXTS.items()), MODEL_REPORTS_SCHEMA)


def test_every_file_becomes_one_row(reports):
    got = {r["path"]: (r["parsed"], r["run"], r["n_metrics"], r["report_json"])
           for r in load_model_reports(reports).collect()}
    assert got == {
        "good.json": (True, "r1", 1, GOOD),
        "bom.json": (True, "7", 1, BOM[1:]),
        "truncated.json": (False, None, 0, None),
        "empty.json": (False, None, 0, None),
        "array.json": (False, None, 0, None),
        "no_metrics.json": (True, "r3", 0, '{"run": "r3"}'),
        "odd_metrics.json": (True, None, 1, TEXTS["odd_metrics.json"]),
    }


def test_metrics_flatten_numbers_only(reports):
    got = sorted(tuple(r) for r in model_report_metrics(reports).collect())
    assert got == [
        ("bom.json", "7", "humidity_2m", "RF", None, 3.5, None),
        ("good.json", "r1", "temperature_2m", "GBT", 1.5, 2.0, 0.9),
        ("odd_metrics.json", None, "u", "RF", None, None, None),
    ]
