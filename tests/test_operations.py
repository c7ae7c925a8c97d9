"""Loading of prediction files, odd inputs of the parsers, and the service's operating reports."""

from __future__ import annotations

import datetime
from pathlib import Path

from pyspark.sql import functions as F

from skyvane import jobs
from skyvane.functions.geo import parse_number
from skyvane.plans.demand import request_lead_time_profile
from skyvane.plans.operations import prediction_staleness, publish_predictions, request_retry_patterns
from skyvane.plans.reports import load_model_reports
from skyvane.sources.predictions import load_prediction_files, read_prediction_csv
from skyvane.sources.tables import CLIENT_REQUESTS_SCHEMA, PREDICTIONS_SCHEMA, REQUESTS_SCHEMA, RUN_PREDICTIONS_SCHEMA

SITES = "site_ord int, province string, lat double, lon double"
NO_VALUES = (None,) * 11


def ts(hour: int, minute: int = 0, second: int = 0, day: int = 1) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, hour, minute, second)


def two_sites(spark):
    return spark.createDataFrame([(0, "North", 21.0, 105.0), (1, "South", 10.0, 106.0), (2, "Nowhere", float("nan"), 0.0)], SITES)


def test_files_are_read_by_their_own_header_and_in_path_order(spark, scratch_dir):
    folder = Path(scratch_dir) / "csv"
    folder.mkdir()
    rain, heat = "precipitation_GBT", "temperature_2m_GBT"
    (folder / "a.csv").write_text(f"province,datetime,{rain},{heat}\nNorth,2026-03-01 00:00:00,1,20\n,2026-03-01 01:00,1,2\n")
    later = "".join(f"9,5,2026-03-01 {h:02}:00:00,North\n" for h in range(24))
    (folder / "b.csv").write_text(f"{heat},{rain},datetime,province\n{later}{later.replace('9,5', '8,4')}")
    raw = read_prediction_csv(spark, str(folder))
    assert raw.select("source_row").distinct().count() == raw.count() == 50
    loaded = load_prediction_files(spark, str(folder), f"{scratch_dir}/table", f"{scratch_dir}/rejects")
    found = {r.target_ts.hour: (r[rain], r[heat]) for r in loaded.collect()}
    assert found == {0: (1.0, 20.0)} | {h: (5.0, 9.0) for h in range(1, 24)}
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == ["null_province"]
    assert read_prediction_csv(spark, f"{scratch_dir}/none", missing_ok=True).count() == 0


def test_only_whole_json_objects_are_reports(spark):
    texts = ['{"run":"x"}', '{"run":"x"} trailing', '{"run":"x"} {"run":"y"}', '{"run":"x"}, {"run":"y"}', "[1]", "", None, '﻿{"run":"x"}\n', '{"run"']
    rows = load_model_reports(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, report string"))
    assert [r.path for r in rows.orderBy("path").collect() if r.parsed] == ["0", "7"]


def test_signed_nan_is_a_number(spark):
    values = spark.createDataFrame([("-nan",), ("+NaN",), ("nan",), ("-nano",)], "t string").select(F.isnan(parse_number("t")), parse_number("t").isNull())
    assert [tuple(r) for r in values.collect()] == [(True, False)] * 3 + [(False, True)]


def test_lead_time_counts_fractions_of_a_second(spark):
    rows = [(1, datetime.datetime(2026, 3, 1, 0, 0, 0, 500_000), "21.0", "105.0", "2026-03-01", "07", None)]
    assert [r.lead_hours for r in request_lead_time_profile(spark.createDataFrame(rows, REQUESTS_SCHEMA), two_sites(spark)).collect()] == [-1]


def test_newest_run_is_published_whole(spark):
    runs = spark.createDataFrame([(1, ts(0), None), (2, ts(5), None)], "run_id long, run_at timestamp, report string")
    hour = "2026-03-02 01:00"
    rows = [
        (1, 1, "North", hour, 1.0, *NO_VALUES), (5, 2, "North", "2026-03-02T01:00:00", None, *NO_VALUES), (6, 2, "North", hour, 3.0, *NO_VALUES),
        (7, 1, "South", hour, float("nan"), *NO_VALUES), (8, 9, "South", hour, 4.0, *NO_VALUES), (9, 2, "South ", hour, 4.0, *NO_VALUES), (10, 2, "South", "2026-03-02 01:30", 4.0, *NO_VALUES),
    ]
    found = publish_predictions(spark.createDataFrame(rows, RUN_PREDICTIONS_SCHEMA), runs, two_sites(spark)).collect()
    assert sorted((r.province, r.datetime, r.run_id, r[3]) for r in found) == [("North", "2026-03-02 01:00:00", 2, None), ("South", "2026-03-02 01:00:00", 1, None)]


def test_staleness_compares_the_latest_request(spark):
    predictions = spark.createDataFrame([(1, "North", "2026-03-03 12:00:00", 1.0, *NO_VALUES)], PREDICTIONS_SCHEMA)
    asked = [(1, ts(1), "21", "105", "2026-03-09", "07", None), (2, ts(2), "21", "105", "2026-03-03", "10", None), (3, ts(2), "10", "106", "2026-03-03", "10", None)]
    rows = prediction_staleness(spark.createDataFrame(asked, REQUESTS_SCHEMA), predictions, two_sites(spark)).orderBy("site_ord").collect()
    assert [(r.margin_hours, r.warn) for r in rows] == [(2, True), (None, True), (None, False)]


def test_retries_are_counted_per_client_and_point(spark):
    predictions = spark.createDataFrame([(1, "North", "2026-03-03 12:00:00", 1.0, *NO_VALUES)], PREDICTIONS_SCHEMA)
    fields = [f.name for f in CLIENT_REQUESTS_SCHEMA]
    sent = [(1, ts(1), "x", 7), (2, ts(1, 2), "x", 7), (2, ts(1, 2), "x", 7), (3, ts(1, 6), "12", 7), (4, ts(1, 30), "x", 7), (5, ts(1), "12", 8)]
    rows = [dict(request_id=i, received_at=at, latitude="21", longitude="105", date_raw="2026-03-03", hour_raw=h, client_id=c) for i, at, h, c in sent]
    table = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], CLIENT_REQUESTS_SCHEMA)
    found = request_retry_patterns(table, predictions, two_sites(spark)).collect()
    assert [tuple(r) for r in found] == [(7, "21", "105", 4, 3, 2, 1, 1)]


def test_site_search_runs_once(spark, sf0001):
    for job in (jobs.lookup_predictions, jobs.prediction_misses, jobs.province_demand_hourly, jobs.request_lead_time_profile):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, job.__name__


def test_results_are_written_and_read_back(spark, sf0001, scratch_dir):
    jobs.write_forecast_results(spark, sf0001, f"{scratch_dir}/forecasts")
    assert spark.read.parquet(f"{scratch_dir}/forecasts").count() == jobs.forecast_at(spark, sf0001).count()
    folders = jobs.write_weather_tables(spark, sf0001, f"{scratch_dir}/weather")
    assert spark.read.parquet(folders["hourly"]).count() == jobs.weather_series_hourly_wide(spark, sf0001).count() > 0
    jobs.write_weather_records(spark, sf0001, f"{scratch_dir}/records")
    assert spark.read.json(f"{scratch_dir}/records").count() == jobs.export_weather_records(spark, sf0001).count()
    files, rejects = jobs.write_published_predictions(spark, sf0001, f"{scratch_dir}/published")
    loaded = load_prediction_files(spark, files, f"{scratch_dir}/t", f"{scratch_dir}/r")
    assert loaded.count() == jobs.publish_predictions(spark, sf0001).count() > 0 and spark.read.parquet(rejects).count() > 0
