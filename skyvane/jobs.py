"""Jobs over a folder of the service's tables: ``job(spark, base_dir) -> DataFrame``.

Each job reads the tables it needs from ``base_dir`` with declared schemas
and returns the lazily planned result; the caller decides whether to show,
collect or write it (see ``skyvane.sources.sinks`` and ``write_weather_answers``
below).
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyvane.plans import forecast as fc
from skyvane.operators import payloads as pl
from skyvane.plans import accuracy as ac
from skyvane.plans import backfill as bf
from skyvane.plans import demand as dm
from skyvane.plans import models as md
from skyvane.plans import operations as op
from skyvane.plans import predictions as pr
from skyvane.plans import reports as rp
from skyvane.plans import response_cache as rc
from skyvane.plans import run_accuracy as ra
from skyvane.plans import series as se
from skyvane.plans import served_forecasts as sf
from skyvane.plans import site_names as sn
from skyvane.plans import weather as wx
from skyvane.sources import sinks
from skyvane.sources.tables import WeatherTables
from skyvane.streaming import payload_store as st_store
from skyvane.streaming import requests as st_req
from skyvane.streaming import waiting_requests as st_wait
from skyvane.streaming.common import fresh_run_dir, read_batches, run_available


def forecast_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the three models at each request's nearest site and hour."""
    t = WeatherTables(spark, base_dir)
    return fc.forecast_at(t.requests, t.sites, t.predictions)


def export_forecast_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast results rendered as the service's JSON records."""
    return fc.export_forecast_records(forecast_at(spark, base_dir))


def classify_forecast_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome per distinct prediction lookup."""
    t = WeatherTables(spark, base_dir)
    return fc.classify_forecast_requests(t.requests, t.sites, t.predictions)


def lookup_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lookups and the prediction row they match (null on a miss)."""
    t = WeatherTables(spark, base_dir)
    return fc.lookup_predictions(t.requests, t.sites, t.predictions)


def prediction_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-hours that valid lookups ask for and no prediction covers."""
    t = WeatherTables(spark, base_dir)
    return fc.prediction_misses(t.requests, t.sites, t.predictions)


def default_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lookup coordinates with the default-location fallback."""
    t = WeatherTables(spark, base_dir)
    return fc.default_coordinates(t.requests, t.sites)


def nearest_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest named site for every distinct requested point."""
    t = WeatherTables(spark, base_dir)
    return fc.nearest_site(t.requests, t.sites)


def parse_request_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar date of every distinct raw target date."""
    return fc.parse_request_dates(WeatherTables(spark, base_dir).requests)


def extract_request_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day of every distinct raw target hour."""
    return fc.extract_request_hours(WeatherTables(spark, base_dir).requests)


def normalize_target_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local hour key of every distinct lookup."""
    return fc.normalize_target_time(WeatherTables(spark, base_dir).requests)


def load_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed prediction table, first row per site name and local hour."""
    return pr.load_predictions(WeatherTables(spark, base_dir).predictions)


def first_prediction_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept row, copy count and disagreement per prediction key."""
    return pr.first_prediction_per_key(WeatherTables(spark, base_dir).predictions)


def duplicate_prediction_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction keys that repeat, and how many versions they carry."""
    return pr.duplicate_prediction_keys(WeatherTables(spark, base_dir).predictions)


def nest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept prediction rows regrouped as variable -> model -> value."""
    return pr.nest_predictions(WeatherTables(spark, base_dir).predictions)


def model_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the three models disagree per key and variable."""
    return pr.model_spread(WeatherTables(spark, base_dir).predictions)


def ensemble_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the models per key and variable."""
    return pr.ensemble_forecast(WeatherTables(spark, base_dir).predictions)


def prediction_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls and NaNs per value column and month."""
    return pr.prediction_null_profile(WeatherTables(spark, base_dir).predictions)


def prediction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted hours and covered share of the span per site."""
    t = WeatherTables(spark, base_dir)
    return pr.prediction_coverage(t.predictions, t.sites)


def prediction_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing hours between predicted hours per site."""
    t = WeatherTables(spark, base_dir)
    return pr.prediction_gaps(t.predictions, t.sites)


def validate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """First problem found in every stored response."""
    t = WeatherTables(spark, base_dir)
    return pl.validate_payloads(t.payloads, t.catalog)


def newest_payload_per_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored response per fetch specification."""
    return pl.newest_per_spec(WeatherTables(spark, base_dir).payloads)


def expand_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid stored series as rows per step and variable in local time."""
    t = WeatherTables(spark, base_dir)
    return pl.expand_valid_series(t.payloads, t.catalog)


def current_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored current-conditions response as rows per variable."""
    t = WeatherTables(spark, base_dir)
    return pl.expand_current(t.payloads, t.catalog)


def payload_local_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local start and end time and step count of every stored response."""
    return pl.payload_local_bounds(WeatherTables(spark, base_dir).payloads)


def plan_weather_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch specification of every distinct weather request."""
    t = WeatherTables(spark, base_dir)
    return wx.plan_weather_requests(t.weather_requests, t.catalog, t.sites)


def weather_request_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status per weather request with the dataset, resolution and payload used."""
    t = WeatherTables(spark, base_dir)
    return wx.weather_request_status(t.weather_requests, t.payloads, t.catalog, t.sites)


def weather_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weather request answered as rows per step and variable, with a status."""
    t = WeatherTables(spark, base_dir)
    return wx.weather_series(t.weather_requests, t.payloads, t.catalog, t.sites)


def select_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered series rows limited to the fields each request listed."""
    t = WeatherTables(spark, base_dir)
    return wx.select_fields(t.weather_requests, t.payloads, t.catalog, t.sites)


def plan_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specifications that need fetching because no fresh response was stored."""
    t = WeatherTables(spark, base_dir)
    return wx.plan_fetches(t.weather_requests, t.payloads, t.catalog, t.sites)


def weather_request_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather requests per local day, dataset, resolution and outcome."""
    t = WeatherTables(spark, base_dir)
    return wx.weather_request_mix(t.weather_requests, t.payloads, t.catalog, t.sites)


def payload_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests answered by each stored response."""
    t = WeatherTables(spark, base_dir)
    return wx.payload_reuse(t.weather_requests, t.payloads, t.catalog, t.sites)


def api_type_fallback_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset names that silently fell back to forecast."""
    return wx.api_type_fallback_report(WeatherTables(spark, base_dir).weather_requests)


def weather_series_hourly_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly answers, one column per catalog variable."""
    t = WeatherTables(spark, base_dir)
    return wx.wide_series(t.weather_requests, t.payloads, t.catalog, t.sites, "hourly")


def weather_series_daily_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily answers, one column per catalog variable."""
    t = WeatherTables(spark, base_dir)
    return wx.wide_series(t.weather_requests, t.payloads, t.catalog, t.sites, "daily")


def weather_series_minutely_15_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-hour answers, one column per catalog variable."""
    t = WeatherTables(spark, base_dir)
    return wx.wide_series(t.weather_requests, t.payloads, t.catalog, t.sites, "minutely_15")


def current_conditions_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-conditions answers, one column per catalog variable."""
    t = WeatherTables(spark, base_dir)
    return wx.current_conditions_wide(t.weather_requests, t.payloads, t.catalog, t.sites)


def load_model_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each accuracy report parses and what run it describes."""
    return rp.load_model_reports(WeatherTables(spark, base_dir).model_reports)


def model_report_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy reports flattened to one row per run, variable and model."""
    return rp.model_report_metrics(WeatherTables(spark, base_dir).model_reports)


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate temperature percentiles per site name and model."""
    return pr.approx_temperature_quantiles(WeatherTables(spark, base_dir).predictions)


def site_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed hourly values at named sites from stored archive responses."""
    t = WeatherTables(spark, base_dir)
    return ac.site_observations(t.payloads, t.catalog, t.sites)


def model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error measures per variable and model against observations."""
    t = WeatherTables(spark, base_dir)
    return ac.model_accuracy(spark, t.predictions, t.payloads, t.catalog, t.sites)


def model_bias_by_province_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model errors per site and month."""
    t = WeatherTables(spark, base_dir)
    return ac.model_bias_by_province_month(t.predictions, t.payloads, t.catalog, t.sites)


def model_skill_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best model per site and variable."""
    t = WeatherTables(spark, base_dir)
    return ac.model_skill_ranking(t.predictions, t.payloads, t.catalog, t.sites)


def daily_from_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local-day figures rolled up from stored hourly series."""
    t = WeatherTables(spark, base_dir)
    return se.daily_from_hourly(t.payloads, t.catalog)


def daily_hourly_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider daily figures compared with hourly roll-ups."""
    t = WeatherTables(spark, base_dir)
    return se.daily_hourly_consistency(t.payloads, t.catalog)


def rolling_24h_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature per location and hour."""
    t = WeatherTables(spark, base_dir)
    return se.rolling_24h_temperature(t.payloads, t.catalog)


def wet_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive wet hours per location."""
    t = WeatherTables(spark, base_dir)
    return se.wet_spells(t.payloads, t.catalog)


def hourly_change_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sudden hour-to-hour temperature jumps."""
    t = WeatherTables(spark, base_dir)
    return se.hourly_change_anomalies(t.payloads, t.catalog)


def daylight_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daylight duration against sunset minus sunrise."""
    t = WeatherTables(spark, base_dir)
    return se.daylight_check(t.payloads, t.catalog)


def weather_code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly weather codes per nearest site and month."""
    t = WeatherTables(spark, base_dir)
    return se.weather_code_frequency(t.payloads, t.catalog, t.sites)


def wind_rose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind direction sectors and speed bands per nearest site."""
    t = WeatherTables(spark, base_dir)
    return se.wind_rose(t.payloads, t.catalog, t.sites)


def latest_current_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored current conditions per location."""
    t = WeatherTables(spark, base_dir)
    return se.latest_current_conditions(t.payloads, t.catalog)


def absent_variables_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absent variables per dataset and resolution."""
    t = WeatherTables(spark, base_dir)
    return se.absent_variables_report(t.payloads, t.catalog)


def malformed_payloads_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored responses per dataset, resolution and problem."""
    t = WeatherTables(spark, base_dir)
    return se.malformed_payloads_report(t.payloads, t.catalog)


def request_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups per local day and outcome."""
    t = WeatherTables(spark, base_dir)
    return dm.request_status_daily(t.requests, t.sites, t.predictions)


def province_demand_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups per site and requested hour."""
    t = WeatherTables(spark, base_dir)
    return dm.province_demand_hourly(t.requests, t.sites, t.predictions)


def request_lead_time_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far ahead clients ask, per site."""
    t = WeatherTables(spark, base_dir)
    return dm.request_lead_time_profile(t.requests, t.sites)


def coordinate_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups per coordinate class."""
    t = WeatherTables(spark, base_dir)
    return dm.coordinate_quality_report(t.requests, t.sites)


def far_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups more than 50 km from their nearest site."""
    t = WeatherTables(spark, base_dir)
    return dm.far_requests(t.requests, t.sites)


def site_catchment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups and points snapping to each site."""
    t = WeatherTables(spark, base_dir)
    return dm.site_catchment(t.requests, t.sites)


def nearest_neighbor_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's nearest other site."""
    return dm.nearest_neighbor_sites(WeatherTables(spark, base_dir).sites)


def site_distance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between every ordered pair of sites."""
    return dm.site_distance_matrix(WeatherTables(spark, base_dir).sites)


def check_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites that break a validity rule."""
    return dm.check_sites(WeatherTables(spark, base_dir).sites)


def check_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-resolution catalog summary and checks."""
    return dm.check_catalog(WeatherTables(spark, base_dir).catalog)


def requested_field_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each field name is asked for, per log."""
    t = WeatherTables(spark, base_dir)
    return dm.requested_field_popularity(t.requests, t.weather_requests)


def request_copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and re-delivered copies per log and local day."""
    t = WeatherTables(spark, base_dir)
    return dm.request_copies_report(t.requests, t.weather_requests)


def approx_distinct_points_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct coordinate pairs per local day."""
    return dm.approx_distinct_points_daily(WeatherTables(spark, base_dir).requests)


def approx_top_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequently requested raw coordinate pairs."""
    return dm.approx_top_coordinates(WeatherTables(spark, base_dir).requests)


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    return st_req.output_paths(fresh_run_dir(spark, job))


def forecast_at_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast lookups answered by a restartable stream over the request log."""
    t = WeatherTables(spark, base_dir)
    out, ckpt = _stream_run(spark, "forecast_at_stream")
    q = st_req.start_forecast_stream(
        spark, os.path.join(base_dir, "requests.parquet"), t.sites, t.predictions, out, ckpt
    )
    run_available(q)
    return read_batches(spark, out, fc.forecast_at(t.requests.limit(0), t.sites, t.predictions))


def request_status_windows_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups per ten-minute arrival window and status, kept by a stream."""
    t = WeatherTables(spark, base_dir)
    out, ckpt = _stream_run(spark, "request_status_windows_stream")
    q = st_req.start_status_windows_stream(
        spark, os.path.join(base_dir, "requests.parquet"), t.sites, t.predictions, out, ckpt
    )
    run_available(q)
    empty = st_req.window_counts(fc.answered_requests(t.requests.limit(0), t.sites, t.predictions))
    return st_req.merged_window_counts(read_batches(spark, out, empty))


def weather_series_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather requests answered by a restartable stream over the weather request log."""
    t = WeatherTables(spark, base_dir)
    out, ckpt = _stream_run(spark, "weather_series_stream")
    q = st_req.start_weather_series_stream(
        spark, os.path.join(base_dir, "weather_requests.parquet"), t.payloads, t.catalog, t.sites, out, ckpt
    )
    run_available(q)
    empty = wx.weather_series(t.weather_requests.limit(0), t.payloads, t.catalog, t.sites)
    return read_batches(spark, out, empty)


def ingest_payloads_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored response per specification, kept by a stream over the payloads."""
    store, ckpt = _stream_run(spark, "ingest_payloads_stream")
    q = st_store.start_payload_store_stream(spark, os.path.join(base_dir, "payloads.parquet"), store, ckpt)
    run_available(q)
    return st_store.read_store(spark, store)


def export_weather_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather answers rendered as the service's JSON records."""
    t = WeatherTables(spark, base_dir)
    return wx.export_weather_records(t.weather_requests, t.payloads, t.catalog, t.sites)


def payload_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and freshness of the newest response per specification at the latest fetch."""
    return wx.payload_freshness(WeatherTables(spark, base_dir).payloads)


def train_forecast_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the three models per variable on site history and save them."""
    t = WeatherTables(spark, base_dir)
    model_dir = fresh_run_dir(spark, "train_forecast_models")
    return md.train_forecast_models(spark, t.payloads, t.catalog, t.sites, model_dir)


def forecast_with_trained_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide hourly predictions of freshly trained models for every site."""
    t = WeatherTables(spark, base_dir)
    return md.forecast_with_trained_models(t.payloads, t.catalog, t.sites)


def forecast_with_saved_models(spark: SparkSession, base_dir: str, model_dir: str, first: datetime, last: datetime) -> DataFrame:
    """Wide predictions of models trained earlier, for every site and each local hour from ``first`` to ``last``."""
    return md.forecast_hours(md.load_forecast_models(spark, model_dir), WeatherTables(spark, base_dir).sites, first, last)


def write_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of freshly trained models, written as a report file."""
    t = WeatherTables(spark, base_dir)
    path = os.path.join(fresh_run_dir(spark, "write_model_report"), "metrics.json")
    return md.write_model_report(spark, t.payloads, t.catalog, t.sites, path)


def write_weather_answers(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[str, str]:
    """Answer every weather request and store statuses and series rows as tables."""
    t = WeatherTables(spark, base_dir)
    statuses = wx.weather_request_status(t.weather_requests, t.payloads, t.catalog, t.sites)
    series = wx.weather_series(t.weather_requests, t.payloads, t.catalog, t.sites)
    return sinks.write_weather_answers(statuses, series, out_dir)


def write_forecast_records(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Answer every prediction lookup and store the JSON records as JSON-lines files."""
    sinks.write_records(export_forecast_records(spark, base_dir), out_dir)


def publish_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prediction file to serve, from the newest training run of each site and hour."""
    t = WeatherTables(spark, base_dir)
    return op.publish_predictions(t.run_predictions, t.training_runs, t.sites)


def write_published_predictions(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the prediction file as CSV with a header, and the rows left out of it with the reason.

    Returns both folders; the first can be loaded with ``load_prediction_files``.
    """
    t = WeatherTables(spark, base_dir)
    files, rejects = os.path.join(out_dir, "predictions"), os.path.join(out_dir, "rejects")
    publish_predictions(spark, base_dir).write.option("header", True).csv(files)
    sinks.write_table(op.unpublished_rows(t.run_predictions, t.training_runs, t.sites), rejects)
    return files, rejects


def prediction_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, the latest predicted hour against the hour asked for last."""
    t = WeatherTables(spark, base_dir)
    return op.prediction_staleness(t.requests, t.predictions, t.sites)


def request_retry_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and point, how often failed lookups are sent again."""
    t = WeatherTables(spark, base_dir)
    return op.request_retry_patterns(t.client_requests, t.predictions, t.sites)


def correct_prediction_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training run's forecasts, corrected by the models' recent errors at the site."""
    t = WeatherTables(spark, base_dir)
    return ra.correct_prediction_bias(t.run_predictions, t.training_runs, t.archive_payloads, t.catalog, t.sites)


def forecast_skill_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much better each model is than repeating the last observed day, by days ahead."""
    t = WeatherTables(spark, base_dir)
    return ra.forecast_skill_by_lead(t.run_predictions, t.training_runs, t.archive_payloads, t.catalog, t.sites)


def forecast_vs_observed_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published forecasts summed up by day, beside the archive's daily figures."""
    t = WeatherTables(spark, base_dir)
    return ra.forecast_vs_observed_daily(t.run_predictions, t.training_runs, t.archive_payloads, t.catalog, t.sites)


def model_accuracy_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training run, the accuracy that its report promised and the one that its forecasts had."""
    t = WeatherTables(spark, base_dir)
    return ra.model_accuracy_drift(t.run_predictions, t.training_runs, t.archive_payloads, t.catalog, t.sites)


def write_forecast_results(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Answer every prediction lookup and store one result row per request as a table."""
    sinks.write_table(forecast_at(spark, base_dir), out_dir)


def write_weather_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Store the wide series as one table per resolution; returns their folders by resolution."""
    tables = {
        "hourly": weather_series_hourly_wide,
        "daily": weather_series_daily_wide,
        "minutely_15": weather_series_minutely_15_wide,
    }
    for resolution, job in tables.items():
        sinks.write_table(job(spark, base_dir), os.path.join(out_dir, resolution))
    return {resolution: os.path.join(out_dir, resolution) for resolution in tables}


def write_weather_records(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Answer every weather request and store the JSON records as JSON-lines files."""
    sinks.write_records(export_weather_records(spark, base_dir), out_dir)


def replay_response_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per weather request, whether a one-hour response cache would have answered it."""
    t = WeatherTables(spark, base_dir)
    return rc.replay_response_cache(t.weather_requests, t.catalog, t.sites)


def plan_archive_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges still to fetch from the archive, so that every published prediction can be scored."""
    t = WeatherTables(spark, base_dir)
    return bf.plan_archive_backfill(t.run_predictions, t.training_runs, t.archive_payloads, t.catalog, t.sites)


def replay_served_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lookup, the forecast that stood when it arrived, beside the weather that came."""
    t = WeatherTables(spark, base_dir)
    return sf.replay_served_forecasts(t.requests, t.run_predictions, t.training_runs, t.archive_payloads, t.catalog, t.sites)


def repair_site_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Misspelt site names in the prediction tables, and the site that each most likely means."""
    t = WeatherTables(spark, base_dir)
    return sn.repair_site_names(t.predictions, t.run_predictions, t.sites)


def answer_waiting_requests_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather requests answered as responses arrive: from storage, after a wait, or not at all."""
    t = WeatherTables(spark, base_dir)
    run_dir = fresh_run_dir(spark, "answer_waiting_requests_stream")
    sources = [os.path.join(base_dir, f"{name}.parquet") for name in ("weather_requests", "payloads")]
    for query in st_wait.start_waiting_streams(spark, *sources, t.catalog, t.sites, run_dir):
        run_available(query)
    return st_wait.waiting_answers(spark, run_dir)
