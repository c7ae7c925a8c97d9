"""Running the prediction service: publishing new forecasts and watching what clients get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvane.functions.times import parse_prediction_hour
from skyvane.operators.predictions import PREDICTION_COLUMNS, typed_predictions, usable
from skyvane.plans.forecast import answered_requests, prepared_requests


def keyed_run_rows(run_predictions: DataFrame, training_runs: DataFrame, sites: DataFrame) -> DataFrame:
    """All rows with ``target_ts``, ``run_at`` and ``reason``, which is null for usable ones."""
    runs = training_runs.select(F.col("run_id").alias("_run"), "run_at")
    names = sites.select(F.col("province").alias("_site")).distinct()
    rows = run_predictions.withColumn("target_ts", parse_prediction_hour(F.col("datetime")))
    rows = rows.join(runs, F.col("run_id") == F.col("_run"), "left").join(names, F.col("province") == F.col("_site"), "left")
    reason = (
        F.when(F.col("_run").isNull(), "unknown_run")
        .when(F.col("_site").isNull(), "unknown_site")
        .when(F.col("target_ts").isNull(), "unreadable_datetime")
        .when(F.date_trunc("hour", F.col("target_ts")) != F.col("target_ts"), "not_a_full_hour")
    )
    return rows.withColumn("reason", reason).drop("_run", "_site")


def unpublished_rows(run_predictions: DataFrame, training_runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of training runs that cannot be published, with the reason."""
    rows = keyed_run_rows(run_predictions, training_runs, sites)
    return rows.where(F.col("reason").isNotNull()).select(*run_predictions.columns, "reason")


def publish_predictions(run_predictions: DataFrame, training_runs: DataFrame, sites: DataFrame) -> DataFrame:
    """The prediction file to serve: per site and hour, the newest training run's row.

    Within a run the first row of a site and hour counts.  The newest row is
    published whole; its nulls are not filled from older runs.
    """
    rows = keyed_run_rows(run_predictions, training_runs, sites).where(F.col("reason").isNull())
    values = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in PREDICTION_COLUMNS]
    newest = F.struct("run_at", "run_id", -F.col("source_row"))
    return (
        rows.groupBy("province", "target_ts")
        .agg(F.max_by(F.struct("run_id", *values), newest).alias("row"))
        .select("province", F.date_format("target_ts", "yyyy-MM-dd HH:mm:ss").alias("datetime"), "row.*")
    )


def prediction_staleness(requests: DataFrame, predictions: DataFrame, sites: DataFrame, warn_below: int = 24) -> DataFrame:
    """Per site, how many hours of predictions lie beyond the hour that was asked for last.

    ``warn`` is set below ``warn_below`` hours, and for a site that is asked
    for and has no predictions.
    """
    predicted = usable(typed_predictions(predictions)).groupBy("province").agg(F.max("target_ts").alias("last_predicted_ts"))
    asked = prepared_requests(requests, sites, valid_only=True).groupBy("site_ord").agg(
        F.max_by("target_ts", F.struct("received_at", "request_id")).alias("last_requested_ts")
    )
    minutes = F.timestamp_diff("MINUTE", F.col("last_requested_ts"), F.col("last_predicted_ts"))
    rows = sites.select("site_ord", "province").join(predicted, "province", "left").join(asked, "site_ord", "left")
    late = (F.col("margin_hours") < warn_below) | (F.col("last_requested_ts").isNotNull() & F.col("last_predicted_ts").isNull())
    return (
        rows.withColumn("margin_hours", F.floor(minutes / 60))
        .withColumn("warn", F.coalesce(late, F.lit(False)))
        .select("site_ord", "province", "last_predicted_ts", "last_requested_ts", "margin_hours", "warn")
    )


def request_retry_patterns(client_requests: DataFrame, predictions: DataFrame, sites: DataFrame, window_s: int = 300) -> DataFrame:
    """Per client and point with failed lookups, how many were sent again within ``window_s`` seconds.

    ``n_resent`` counts those repeated with the same date and hour text,
    ``n_recovered`` those followed by an answered lookup.
    """
    place = ["client_id", "latitude_raw", "longitude_raw"]
    raw = client_requests.withColumns({"latitude_raw": F.col("latitude"), "longitude_raw": F.col("longitude")})
    rows = answered_requests(raw, sites, predictions).select(
        "request_id", *place, "date_raw", "hour_raw", F.unix_micros("received_at").alias("at"), (F.col("status") == "ok").alias("ok")
    )
    later = Window.partitionBy(*place).orderBy("at", "request_id")
    alike = Window.partitionBy(*place, "date_raw", "hour_raw").orderBy("at", "request_id")
    # Backwards, the next answered lookup is the last one seen, so the window only ever adds a row.
    backwards = Window.partitionBy(*place).orderBy(F.desc("at"), F.desc("request_id")).rowsBetween(Window.unboundedPreceding, -1)
    next_ok = F.last(F.when(F.col("ok"), F.col("at")), ignorenulls=True).over(backwards)
    soon = lambda at: ~F.col("ok") & (at <= F.col("at") + window_s * 1_000_000)
    rows = rows.withColumns({"_next": F.lead("at").over(later), "_ok": next_ok, "_alike": F.lead("at").over(alike)})
    return (
        rows.groupBy(*place)
        .agg(
            F.count("*").alias("n_lookups"),
            F.count_if(~F.col("ok")).alias("n_failed"),
            F.count_if(soon(F.col("_next"))).alias("n_retried"),
            F.count_if(soon(F.col("_alike"))).alias("n_resent"),
            F.count_if(soon(F.col("_ok"))).alias("n_recovered"),
        )
        .where("n_failed > 0")
        .withColumnsRenamed({"latitude_raw": "latitude", "longitude_raw": "longitude"})
    )
