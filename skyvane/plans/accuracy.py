"""Scoring the models' predictions against observed archive values.

Observations come from valid stored archive hourly responses whose point is
exactly a named site; per site, local hour and variable the newest such
payload covering the hour gives the value.  A *pair* is a kept prediction
and an observation with the same site name, local hour and variable, both
non-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.functions.times import month_start
from skyvane.operators.payloads import expand_valid_series
from skyvane.operators.predictions import MODELS, PREDICTED_VARIABLES, first_per_key, long_values, typed_predictions


def site_observations(
    payloads: DataFrame,
    catalog: DataFrame,
    sites: DataFrame,
    resolution: str = "hourly",
    variables: list[str] = PREDICTED_VARIABLES,
) -> DataFrame:
    """Observed values per site, local time and variable; by default hourly ones of the predicted variables."""
    archive = payloads.where((F.col("dataset") == "archive") & (F.col("resolution") == resolution))
    at_site = archive.join(
        sites.select("site_ord", "province", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")),
        ["latitude", "longitude"],
    )
    rows = expand_valid_series(at_site, catalog, variables, carry=["site_ord", "province", "fetched_at"])
    keys = ["site_ord", "province", "local_ts", "variable"]
    pick = F.max_by(F.struct("value", "payload_id"), F.struct("fetched_at", "payload_id"))
    return rows.groupBy(*keys).agg(pick.alias("pick")).select(
        *keys, F.col("pick.value").alias("value"), F.col("pick.payload_id").alias("payload_id")
    )


def prediction_pairs(predictions: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """(province, local_ts, variable, model, predicted, observed) with both present."""
    preds = long_values(first_per_key(typed_predictions(predictions)), ["province", "target_ts"]).where(
        F.col("value").isNotNull()
    )
    obs = site_observations(payloads, catalog, sites).where(F.col("value").isNotNull())
    return preds.select(
        "province", F.col("target_ts").alias("local_ts"), "variable", "model", F.col("value").alias("predicted")
    ).join(
        obs.select("province", "local_ts", "variable", F.col("value").alias("observed")),
        ["province", "local_ts", "variable"],
    )


def _metrics(*names: str) -> list[F.Column]:
    """Error aggregates by name: n_pairs, mae, rmse, bias (prediction minus observation)."""
    err = F.col("predicted") - F.col("observed")
    every = {
        "n_pairs": F.count("*"),
        "mae": F.avg(F.abs(err)),
        "rmse": F.sqrt(F.avg(err * err)),
        "bias": F.avg(err),
    }
    return [every[n].alias(n) for n in names]


def model_accuracy(
    spark: SparkSession, predictions: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count, MAE, RMSE and bias per variable and model (all twelve combinations)."""
    scores = prediction_pairs(predictions, payloads, catalog, sites).groupBy("variable", "model").agg(*_metrics("n_pairs", "mae", "rmse", "bias"))
    grid = spark.createDataFrame(
        [(v, m) for v in PREDICTED_VARIABLES for m in MODELS], "variable string, model string"
    )
    return grid.join(scores, ["variable", "model"], "left").select(
        "variable", "model", F.coalesce(F.col("n_pairs"), F.lit(0)).alias("n_pairs"), "mae", "rmse", "bias"
    )


def model_bias_by_province_month(
    predictions: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Pairs, MAE and bias per site, month, variable and model."""
    pairs = prediction_pairs(predictions, payloads, catalog, sites)
    return pairs.groupBy(
        "province", month_start(F.col("local_ts")).alias("month"), "variable", "model"
    ).agg(*_metrics("n_pairs", "mae", "bias"))


def model_skill_ranking(
    predictions: DataFrame, payloads: DataFrame, catalog: DataFrame, sites: DataFrame, min_pairs: int = 24
) -> DataFrame:
    """Best model per site and variable by MAE among models with enough pairs."""
    pairs = prediction_pairs(predictions, payloads, catalog, sites)
    per_model = pairs.groupBy("province", "variable", "model").agg(*_metrics("n_pairs", "mae")).where(F.col("n_pairs") >= min_pairs)
    order = F.when(F.col("model") == MODELS[0], 0).when(F.col("model") == MODELS[1], 1).otherwise(2)
    best = per_model.groupBy("province", "variable").agg(
        F.min(F.struct("mae", order.alias("_o"), "model")).alias("b"),
        F.count("*").cast("int").alias("n_models_ranked"),
    )
    return best.select(
        "province", "variable", F.col("b.model").alias("best_model"), F.col("b.mae").alias("best_mae"), "n_models_ranked"
    )
