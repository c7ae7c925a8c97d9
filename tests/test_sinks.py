"""Written results read back whole: weather answer tables and forecast record files."""

from __future__ import annotations

import json
import os

from skyvane import jobs
from tests.compare import spark_rows


def test_weather_answers_round_trip(spark, sf0001, scratch_dir):
    status_path, series_path = jobs.write_weather_answers(spark, sf0001, os.path.join(scratch_dir, "answers"))
    series = jobs.weather_series(spark, sf0001)
    back = spark.read.parquet(series_path).select(*series.columns)
    assert spark_rows(back) == spark_rows(series)
    statuses = jobs.weather_request_status(spark, sf0001)
    assert spark_rows(spark.read.parquet(status_path).select(*statuses.columns)) == spark_rows(statuses)


def test_forecast_records_round_trip(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "records")
    jobs.write_forecast_records(spark, sf0001, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    want = [r["record"] for r in jobs.export_forecast_records(spark, sf0001).collect()]
    assert sorted(lines) == sorted(want)
    assert all(isinstance(json.loads(x)["status"], str) for x in lines)
