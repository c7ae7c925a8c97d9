"""The forecasts that lookups were answered with, beside the weather that came.

A training run's forecast for an hour stands from the moment the run starts until a newer run has
the same hour.  Runs thus become intervals, and each lookup meets the one interval of its site and
hour that holds the moment it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvane.operators.predictions import MODELS, PREDICTED_VARIABLES, PREDICTION_COLUMNS
from skyvane.plans.accuracy import site_observations
from skyvane.plans.forecast import prepared_requests
from skyvane.plans.run_accuracy import run_forecasts

# Before any moment, in microseconds.
_ALWAYS = -(2**63)


def standing_forecasts(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """What stood for each site and hour, from ``since`` until before ``until`` (null: still stands).

    ``forecasts`` has one row per run, site and hour, and ``observations`` one
    row per site, hour and variable.  An observed hour also has a row without
    a run for the time before its first forecast.  Of runs that start at the
    same moment, the one with the highest id stands.
    """
    runs = forecasts.where(F.col("run_at").isNotNull()).select(
        "province", "target_ts", F.unix_micros("run_at").alias("since"), "run_id", F.struct(*PREDICTION_COLUMNS).alias("forecast")
    )
    value = F.nanvl("value", F.lit(None).cast("double"))
    seen = observations.groupBy("province", F.col("local_ts").alias("target_ts")).agg(
        F.struct(*[F.max(F.when(F.col("variable") == v, value)).alias(v) for v in PREDICTED_VARIABLES]).alias("observed")
    )
    rows = runs.unionByName(seen.withColumn("since", F.lit(_ALWAYS)), allowMissingColumns=True)
    in_turn = Window.partitionBy("province", "target_ts").orderBy("since", "run_id")
    return rows.withColumn("until", F.lead("since").over(in_turn)).withColumn("observed", F.last("observed", ignorenulls=True).over(in_turn))


def replay_served_forecasts(
    requests: DataFrame, run_predictions: DataFrame, training_runs: DataFrame, archive_payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Per valid lookup, the forecast that stood when it arrived and the values observed for its hour.

    ``run_id`` is null if no run had the hour yet.  A lookup without a time of
    arrival came before all runs.
    """
    standing = standing_forecasts(run_forecasts(run_predictions, training_runs, sites), site_observations(archive_payloads, catalog, sites))
    asked = prepared_requests(requests, sites, valid_only=True).select(
        "request_id", "province", "target_ts", F.coalesce(F.unix_micros("received_at"), F.lit(_ALWAYS)).alias("at")
    )
    standing = standing.withColumnsRenamed({"province": "site", "target_ts": "hour"})
    stood = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    joined = asked.join(standing, (F.col("province") == F.col("site")) & (F.col("target_ts") == F.col("hour")) & stood, "left")
    values = [
        F.struct(*[F.col(f"forecast.{v}_{m}").alias(m) for m in MODELS], F.col(f"observed.{v}").alias("observed")).alias(v)
        for v in PREDICTED_VARIABLES
    ]
    return joined.select("request_id", "province", "target_ts", "run_id", *values)
