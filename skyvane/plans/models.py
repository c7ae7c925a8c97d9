"""Training, applying and scoring the three forecast models with Spark ML.

The models learn each predicted variable at the named sites from the
observed hourly archive values (see ``accuracy.site_observations``).  The
features are known for any site and future hour: the site's position and
the hour of day and day of year as points on a circle.  Training runs on
the cluster through ``pyspark.ml`` (random forest, linear regression and
gradient-boosted trees), and predictions come out in the wide
``{variable}_{model}`` layout of the prediction file, so they feed
``load_predictions`` directly.
"""

from __future__ import annotations

import json
import math
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.functions.times import seconds_between
from skyvane.llm.storage import stored
from skyvane.operators.predictions import MODELS, PREDICTED_VARIABLES
from skyvane.plans.accuracy import site_observations

FEATURES = ["lat", "lon", "hour_sin", "hour_cos", "doy_sin", "doy_cos"]
SEED = 7
# Fits that run side by side; each is a row of short jobs that leave most cores idle.
PARALLEL_FITS = 4


def _regressor(model: str, label: str, prediction: str):
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": prediction}
    if model == "Random_Forest":
        return RandomForestRegressor(numTrees=20, maxDepth=8, seed=SEED, **common)
    if model == "Linear_Regression":
        return LinearRegression(regParam=0.01, **common)
    return GBTRegressor(maxIter=20, maxDepth=5, seed=SEED, **common)


def with_features(df: DataFrame) -> DataFrame:
    """Add the calendar features of ``local_ts`` (site lat/lon must be present)."""
    hour = F.hour("local_ts") + F.minute("local_ts") / 60
    doy = F.dayofyear("local_ts")
    return (
        df.withColumn("hour_sin", F.sin(hour * (2 * math.pi / 24)))
        .withColumn("hour_cos", F.cos(hour * (2 * math.pi / 24)))
        .withColumn("doy_sin", F.sin(doy * (2 * math.pi / 366)))
        .withColumn("doy_cos", F.cos(doy * (2 * math.pi / 366)))
    )


def site_history(payloads: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site and observed local hour: features and the four observed values.

    The rows are stored, since training and scoring read them many times and
    the payloads are far larger.
    """
    obs = site_observations(payloads, catalog, sites)
    wide = obs.groupBy("site_ord", "province", "local_ts").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in PREDICTED_VARIABLES]
    )
    located = wide.join(sites.select("site_ord", "lat", "lon"), "site_ord")
    return stored(with_features(located))


def fit_models(history: DataFrame) -> dict[tuple[str, str], PipelineModel]:
    """One fitted pipeline per (variable, model), each on the hours where the variable is observed.

    A variable with no observed hour gets no models; scoring then gives
    null predictions for it.  The assembled history is persisted for the
    twelve fits (lost blocks are recomputed from lineage) and released
    afterwards.  The slowest kind of model is fitted first, some at a time.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    assembled = assembler.transform(history).persist()

    def fit(variable: str, model: str) -> PipelineModel:
        rows = assembled.where(F.col(variable).isNotNull())
        return Pipeline(stages=[_regressor(model, variable, f"{variable}_{model}")]).fit(rows)

    try:
        seen = assembled.agg(*[F.count(v).alias(v) for v in PREDICTED_VARIABLES]).first()
        wanted = [(v, m) for m in sorted(MODELS, key=lambda m: m != "GBT") for v in PREDICTED_VARIABLES if seen[v]]
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            fits = {key: pool.submit(inheritable_thread_target(history.sparkSession)(fit), *key) for key in wanted}
            return {(v, m): fits[v, m].result() for v in PREDICTED_VARIABLES for m in MODELS if (v, m) in fits}
    finally:
        assembled.unpersist()


def train_forecast_models(
    spark: SparkSession, payloads: DataFrame, catalog: DataFrame, sites: DataFrame, model_dir: str
) -> DataFrame:
    """Fit the twelve models, save them under the new folder ``model_dir`` and describe them.

    ``load_forecast_models`` reads them back from there.
    """
    history = site_history(payloads, catalog, sites)
    fitted = fit_models(history)
    rows = []
    for variable in PREDICTED_VARIABLES:
        for model in MODELS:
            pipeline = fitted.get((variable, model))
            if pipeline is None:
                rows.append((variable, model, None))
                continue
            path = os.path.join(model_dir, f"{variable}__{model}")
            # Saved with its feature assembler, so a loaded model scores raw feature columns.
            full = PipelineModel(
                stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), pipeline.stages[-1]]
            )
            full.save(path)
            rows.append((variable, model, path))
    described = spark.createDataFrame(rows, "variable string, model string, model_path string")
    described.write.parquet(os.path.join(model_dir, "models"))
    counts = history.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(v).alias("variable"), F.col(v).isNotNull().alias("has")) for v in PREDICTED_VARIABLES]
            )
        )
    ).groupBy("variable").agg(F.count_if("has").alias("n_train_rows"))
    return described.join(counts, "variable", "left").select(
        "variable", "model", F.coalesce(F.col("n_train_rows"), F.lit(0)).alias("n_train_rows"), "model_path"
    )


def load_forecast_models(spark: SparkSession, model_dir: str) -> dict[tuple[str, str], PipelineModel]:
    """The models that ``train_forecast_models`` saved, by variable and model; at most twelve."""
    saved = spark.read.parquet(os.path.join(model_dir, "models")).where(F.col("model_path").isNotNull())
    return {(r["variable"], r["model"]): PipelineModel.load(r["model_path"]) for r in saved.collect()}


def calendar_grid(sites: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Every site and calendar moment (day of year and time of day) from ``first`` to ``last``, with its ``hours``.

    The features tell no year, so the hours of one moment have the same ones.
    There are at most 8,784 moments, however many years the hours span.
    """
    spark = sites.sparkSession
    start = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    hours = spark.range(max(0, (last - first) // timedelta(hours=1) + 1)).select(F.timestamp_add("HOUR", "id", start).alias("local_ts"))
    moment = ["day", "hour"]
    # An explicit number keeps adaptive execution from scoring all these short rows in one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = hours.withColumns({"day": F.dayofyear("local_ts"), "hour": F.hour("local_ts")}).repartition(tasks, *moment)
    moments = dealt.groupBy(*moment).agg(F.min("local_ts").alias("local_ts"), F.collect_list("local_ts").alias("hours"))
    return with_features(moments.crossJoin(F.broadcast(sites.select("site_ord", "province", "lat", "lon"))))


def forecast_hours(fitted: dict[tuple[str, str], PipelineModel], sites: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """The wide prediction table for every site and each local hour from ``first`` to ``last``.

    Each site is scored once for each calendar moment, and the predictions are
    repeated for all hours that share it.
    """
    scored = score_rows(fitted, calendar_grid(sites, first, last))
    return prediction_table(scored.withColumn("local_ts", F.explode("hours")))


def score_rows(fitted: dict[tuple[str, str], PipelineModel], rows: DataFrame) -> DataFrame:
    """``rows`` (with the feature columns) plus one ``{variable}_{model}`` prediction per fitted model."""
    scored = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    for pipeline in fitted.values():
        scored = pipeline.stages[-1].transform(scored)
    for variable in PREDICTED_VARIABLES:
        for model in MODELS:
            if (variable, model) not in fitted:
                scored = scored.withColumn(f"{variable}_{model}", F.lit(None).cast("double"))
    return scored.drop("features")


def apply_models(fitted: dict[tuple[str, str], PipelineModel], grid: DataFrame) -> DataFrame:
    """The wide prediction table for the sites and hours of ``grid``."""
    return prediction_table(score_rows(fitted, grid))


def prediction_table(scored: DataFrame) -> DataFrame:
    """Scored rows as the wide prediction table: province, datetime text and the twelve model columns.

    The zoneless hour is rendered with a string cast, which never shifts it
    the way zone-aware formatting can inside a daylight-saving gap.
    """
    columns = [f"{v}_{m}" for v in PREDICTED_VARIABLES for m in MODELS]
    return scored.select(
        "province",
        F.col("local_ts").cast("string").alias("datetime"),
        *[F.col(c).cast("double").alias(c) for c in columns],
    )


def forecast_with_trained_models(payloads: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """Train on the site history, then predict every site and hour of its span."""
    history = site_history(payloads, catalog, sites)
    first, last = history.agg(F.min("local_ts"), F.max("local_ts")).first()
    fitted = fit_models(history)
    if first is None:
        return apply_models(fitted, history)
    return forecast_hours(fitted, sites, first, last)


def model_scores(scored: DataFrame) -> DataFrame:
    """MAE, RMSE and R^2 per (variable, model) over scored held-out rows."""
    entries = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.lit(m).alias("model"),
                F.col(f"{v}_{m}").alias("predicted"),
                F.col(v).alias("observed"),
            )
            for v in PREDICTED_VARIABLES
            for m in MODELS
        ]
    )
    pairs = scored.select(F.inline(entries)).where(F.col("observed").isNotNull() & F.col("predicted").isNotNull())
    err = F.col("predicted") - F.col("observed")
    stats = pairs.groupBy("variable", "model").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        F.var_pop("observed").alias("var_obs"),
    )
    r2 = F.when(F.col("var_obs") > 0, 1 - F.col("sse") / (F.col("var_obs") * F.col("n")))
    return stats.select("variable", "model", "n", "mae", "rmse", r2.alias("r2"))


def write_model_report(
    spark: SparkSession,
    payloads: DataFrame,
    catalog: DataFrame,
    sites: DataFrame,
    report_path: str,
    run: str = "run_spark",
    holdout: float = 0.2,
) -> DataFrame:
    """Fit on the earlier hours, score on the last ``holdout`` share, write the JSON report.

    The report has the accuracy file layout:
    ``{run, trained_until, rows, metrics: {variable: {model: {mae, rmse, r2}}}}``.
    """
    history = site_history(payloads, catalog, sites)
    cutoff = history.select(
        F.percentile_approx(seconds_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("local_ts")), 1 - holdout, 10_000)
    ).first()[0]
    epoch = seconds_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("local_ts"))
    train = history.where(epoch <= cutoff)
    test = history.where(epoch > cutoff)
    fitted = fit_models(train)
    scored = score_rows(fitted, test)
    # Twelve score rows, one per (variable, model).
    scores = {(r["variable"], r["model"]): r for r in model_scores(scored).collect()}
    rounded = lambda x: None if x is None else round(x, 4)  # report precision
    metrics = {
        v: {
            m: {k: rounded(scores[(v, m)][k]) for k in ("mae", "rmse", "r2")} if (v, m) in scores else None
            for m in MODELS
        }
        for v in PREDICTED_VARIABLES
    }
    trained_until = train.select(F.max("local_ts")).first()[0]
    report = {
        "run": run,
        "trained_until": None if trained_until is None else trained_until.strftime("%Y-%m-%d %H:%M:%S"),
        "rows": train.count(),
        "metrics": metrics,
    }
    text = json.dumps(report, ensure_ascii=False)
    doc = spark.createDataFrame([(report_path, text)], "path string, report string")
    doc.select("report").coalesce(1).write.text(report_path)
    return doc
