"""Spark ML forecast models: held-out accuracy on a built history with a daily cycle."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyvane.functions.times import parse_prediction_hour
from skyvane.operators.predictions import MODELS, PREDICTED_VARIABLES
from skyvane.plans.models import apply_models, calendar_grid, fit_models, forecast_hours, load_forecast_models, model_scores, score_rows, site_history, train_forecast_models, with_features

from skyvane.sources.tables import CATALOG_SCHEMA
from tests import builders

HOURS = 24 * 40


@pytest.fixture(scope="module")
def history(spark):
    """Three made-up sites, hourly values following a daily cycle plus a little deterministic noise."""
    sites = spark.createDataFrame(
        [(0, "Alpha", 10.0, 106.0), (1, "Beta", 21.0, 105.8), (2, "Gamma", 16.0, 108.2)],
        "site_ord int, province string, lat double, lon double",
    )
    hours = spark.range(HOURS).select(
        F.col("id").alias("h"),
        F.timestamp_add("HOUR", F.col("id"), F.expr("TIMESTAMP_NTZ'2026-01-01 00:00:00'")).alias("local_ts"),
    )
    rows = sites.crossJoin(hours)
    cycle = F.cos(2 * math.pi * (F.col("h") % 24) / 24)
    noise = (F.sin(F.col("h") * 12.9898 + F.col("site_ord") * 78.233) * 43758.5453) % 1 - 0.5
    return with_features(
        rows.select(
            "site_ord", "province", "lat", "lon", "local_ts", "h",
            (25 + 4 * cycle + 0.2 * (F.col("lat") - 10) + 0.3 * noise).alias("temperature_2m"),
            (70 - 10 * cycle + 0.5 * noise).alias("relative_humidity_2m"),
            (3 + 1.5 * cycle + 0.1 * noise).alias("wind_speed_10m"),
            F.when(F.col("h") % 7 != 0, F.greatest(F.lit(0.0), 2 * cycle + 0.2 * noise)).alias("precipitation"),
        )
    )


def test_models_beat_the_mean_on_held_out_hours(history):
    cutoff = int(HOURS * 0.8)
    train, test = history.where(F.col("h") < cutoff), history.where(F.col("h") >= cutoff)
    fitted = fit_models(train)
    assert set(fitted) == {(v, m) for v in PREDICTED_VARIABLES for m in MODELS}
    scores = {(r["variable"], r["model"]): r for r in model_scores(score_rows(fitted, test)).collect()}
    spread = test.select(*[F.stddev_pop(v).alias(v) for v in PREDICTED_VARIABLES]).first()
    for (variable, model), row in scores.items():
        assert row["n"] > 0
        assert row["rmse"] < 0.5 * spread[variable], (variable, model, row["rmse"], spread[variable])
        assert row["r2"] > 0.7, (variable, model, row["r2"])


def test_applied_predictions_read_back_as_prediction_rows(history):
    fitted = fit_models(history.where(F.col("h") < 24 * 7))
    grid = history.select("site_ord", "province", "lat", "lon", "local_ts", "hour_sin", "hour_cos", "doy_sin", "doy_cos")
    wide = apply_models(fitted, grid)
    assert wide.count() == grid.count()
    back = wide.select(parse_prediction_hour(F.col("datetime")).alias("ts")).where(F.col("ts").isNull())
    assert back.count() == 0
    columns = [f"{v}_{m}" for v in PREDICTED_VARIABLES for m in MODELS]
    assert wide.columns == ["province", "datetime", *columns]


def test_saved_models_forecast_later_hours(spark, scratch_dir):
    heat = [20.0 + 5 * math.cos(2 * math.pi * h / 24) for h in range(24 * 10)]
    utc = 1_767_200_400  # 2026-01-01 00:00 on the local clock
    archive = builders.payloads(
        spark, [builders.payload(1, "hourly", utc, utc + 3600 * len(heat), 3600, [(None, heat, None)], dataset="archive")]
    )
    catalog = spark.createDataFrame([("hourly", 0, "temperature_2m", False)], CATALOG_SCHEMA)
    described = train_forecast_models(spark, archive, catalog, builders.sites(spark), f"{scratch_dir}/models").collect()
    assert sorted({(r.variable, r.n_train_rows) for r in described})[-1] == ("wind_speed_10m", 0) and len(described) == 12
    first, last = dt.datetime(2026, 2, 1, 22), dt.datetime(2026, 2, 2, 12)
    rows = forecast_hours(load_forecast_models(spark, f"{scratch_dir}/models"), builders.sites(spark), first, last).collect()
    found = {r.datetime: r for r in rows if r.province == "Alpha"}
    assert len(rows) == 3 * 15 and min(found) == "2026-02-01 22:00:00" and max(found) == "2026-02-02 12:00:00"
    assert found["2026-02-02 00:00:00"].temperature_2m_GBT > 23 and found["2026-02-02 12:00:00"].temperature_2m_GBT < 17
    assert found[max(found)].wind_speed_10m_GBT is None


def test_long_spans_are_scored_once_for_each_calendar_moment_by_many_tasks(spark):
    first, last = dt.datetime(2023, 12, 30, 20, 30), dt.datetime(2026, 3, 1, 5, 30)
    assert calendar_grid(builders.sites(spark), first, last).count() == 3 * 366 * 24
    rows = forecast_hours({}, builders.sites(spark), first, last)
    n_hours = (last - first) // dt.timedelta(hours=1) + 1
    found = rows.groupBy("province").agg(F.count("*"), F.countDistinct("datetime"), F.min("datetime"), F.max("datetime")).collect()
    assert [tuple(row)[1:] for row in found] == [(n_hours, n_hours, "2023-12-30 20:30:00", "2026-03-01 05:30:00")] * 3
    assert rows.rdd.getNumPartitions() > 1
    assert forecast_hours({}, builders.sites(spark), last, first).count() == 0


def test_site_history_is_read_from_a_table_of_its_own(spark):
    archive = builders.payloads(
        spark, [builders.payload(1, "hourly", 0, 7200, 3600, [(None, [20.0, 21.0], None), (None, None, None)], dataset="archive")]
    )
    history = site_history(archive, builders.catalog(spark), builders.sites(spark))
    assert sorted(r.temperature_2m for r in history.collect()) == [20.0, 21.0]
    assert history.inputFiles()
