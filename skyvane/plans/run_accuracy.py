"""How good the forecasts of single training runs were, against archive responses fetched later.

All jobs use the first row of a run, site and hour, and the newest archive
response for each observed hour.  Forecasts and observations are joined as
wide rows, one per site and hour, and split by variable and model afterwards.
Run times are compared with forecast hours on the local clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvane.functions.times import LOCAL_OFFSET_S
from skyvane.operators.predictions import MODELS, PREDICTED_VARIABLES, PREDICTION_COLUMNS
from skyvane.plans.accuracy import site_observations
from skyvane.plans.operations import keyed_run_rows, publish_predictions
from skyvane.plans.reports import model_report_metrics

HOUR_US = 3_600_000_000
DAILY_VARIABLES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]
# Physical limits of corrected values.
LIMITS = {"relative_humidity_2m": (0.0, 100.0), "wind_speed_10m": (0.0, None), "precipitation": (0.0, None)}


def run_forecasts(run_predictions: DataFrame, training_runs: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per run, site and hour, with ``hour_us`` and ``run_us``: local microseconds of the hour and the run."""
    rows = keyed_run_rows(run_predictions, training_runs, sites).where(F.col("reason").isNull())
    values = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in PREDICTION_COLUMNS]
    hours = F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("target_ts"))
    return (
        rows.groupBy("run_id", "province", "target_ts")
        .agg(F.min_by(F.struct("run_at", *values), "source_row").alias("row"))
        .select("run_id", "province", "target_ts", "row.*")
        .withColumn("hour_us", hours * HOUR_US)
        .withColumn("run_us", F.unix_micros("run_at") + LOCAL_OFFSET_S * 1_000_000)
    )


def _wide(observations: DataFrame, variables: list[str], prefix: str) -> DataFrame:
    """One row per site and local time, with a column for each variable."""
    return observations.groupBy("province", F.col("local_ts").alias("target_ts")).agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(f"{prefix}{v}") for v in variables]
    )


def _cases(**columns: str) -> Column:
    """Rows (variable, model, forecast, ...) from wide columns; the others are named by their prefix."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(v).alias("variable"),
                    F.lit(m).alias("model"),
                    F.col(f"{v}_{m}").alias("forecast"),
                    *[F.col(f"{prefix}{v}").alias(name) for name, prefix in columns.items()],
                )
                for v in PREDICTED_VARIABLES
                for m in MODELS
            ]
        )
    )


def forecast_skill_by_lead(
    run_predictions: DataFrame, training_runs: DataFrame, archive: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Errors per variable, model and full days ahead, against repeating the last day observed before the run."""
    observed = site_observations(archive, catalog, sites)
    ahead = run_forecasts(run_predictions, training_runs, sites).where("hour_us > run_us")
    days_back = F.ceil((F.col("hour_us") - F.col("run_us")) / (24 * HOUR_US)).cast("int")
    rows = (
        ahead.withColumn("lead_day", F.floor((F.col("hour_us") - F.col("run_us")) / (24 * HOUR_US)).cast("int"))
        .withColumn("naive_ts", F.timestamp_add("DAY", -days_back, F.col("target_ts")))
        .join(_wide(observed, PREDICTED_VARIABLES, "observed_"), ["province", "target_ts"])
        .join(_wide(observed, PREDICTED_VARIABLES, "naive_").withColumnRenamed("target_ts", "naive_ts"), ["province", "naive_ts"])
    )
    cases = rows.select("lead_day", _cases(observed="observed_", naive="naive_")).dropna(subset=["forecast", "observed", "naive"])
    return (
        cases.groupBy("variable", "model", "lead_day")
        .agg(
            F.count("*").alias("n_cases"),
            F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mae"),
            F.avg(F.abs(F.col("naive") - F.col("observed"))).alias("naive_mae"),
        )
        .withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.col("mae") / F.col("naive_mae")))
    )


def model_accuracy_drift(
    run_predictions: DataFrame, training_runs: DataFrame, archive: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Reported and achieved mean absolute error of each run, and the change since the last run that has one.

    The change is found per variable and model in the order of the runs;
    only one narrow row per run takes part in that.
    """
    runs = training_runs.dropDuplicates(["run_id"])
    promised = model_report_metrics(runs.select(F.col("run_id").alias("path"), "report")).select(
        F.col("path").alias("run_id"), "variable", "model", F.col("mae").alias("reported_mae")
    )
    observed = _wide(site_observations(archive, catalog, sites), PREDICTED_VARIABLES, "observed_")
    pairs = run_forecasts(run_predictions, training_runs, sites).join(observed, ["province", "target_ts"])
    achieved = (
        pairs.select("run_id", _cases(observed="observed_"))
        .dropna(subset=["forecast", "observed"])
        .groupBy("run_id", "variable", "model")
        .agg(F.count("*").alias("n_pairs"), F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("achieved_mae"))
    )
    names = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(m).alias("model")) for v in PREDICTED_VARIABLES for m in MODELS])
    key = ["run_id", "variable", "model"]
    before = Window.partitionBy("variable", "model").orderBy("run_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.select("run_id", "run_at", F.inline(names))
        .join(promised, key, "left")
        .join(achieved, key, "left")
        .withColumn("change", F.col("achieved_mae") - F.last("achieved_mae", ignorenulls=True).over(before))
        .select(*key, "run_at", "reported_mae", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "achieved_mae", "change")
    )


def forecast_vs_observed_daily(
    run_predictions: DataFrame, training_runs: DataFrame, archive: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Per site, local day and model: the published forecast's daily figures beside those of the archive."""
    published = publish_predictions(run_predictions, training_runs, sites).withColumn("target_ts", F.col("datetime").cast("timestamp_ntz"))
    observed = _wide(site_observations(archive, catalog, sites), ["temperature_2m", "precipitation"], "observed_")
    day = F.col("target_ts").cast("date").alias("day")
    means = observed.groupBy("province", day).agg(F.avg("observed_temperature_2m").alias("archive_temperature_2m_mean"))
    daily = _wide(site_observations(archive, catalog, sites, "daily", DAILY_VARIABLES), DAILY_VARIABLES, "archive_")
    models = F.inline(
        F.array(
            *[
                F.struct(F.lit(m).alias("model"), F.col(f"temperature_2m_{m}").alias("heat"), F.col(f"precipitation_{m}").alias("rain"))
                for m in MODELS
            ]
        )
    )
    figures = (
        published.join(observed, ["province", "target_ts"], "left")
        .select("province", day, "observed_temperature_2m", "observed_precipitation", models)
        .groupBy("province", "day", "model")
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.avg("heat").alias("temperature_2m_mean"),
            F.sum("rain").alias("precipitation_total"),
            F.avg(F.abs(F.col("heat") - F.col("observed_temperature_2m"))).alias("temperature_2m_hourly_mae"),
            F.avg(F.abs(F.col("rain") - F.col("observed_precipitation"))).alias("precipitation_hourly_mae"),
        )
    )
    return (
        figures.join(daily.withColumn("day", day).drop("target_ts"), ["province", "day"], "left")
        .join(means, ["province", "day"], "left")
        .join(sites.select("site_ord", "province"), "province")
        .select(
            "site_ord", "province", "day", "model", "n_hours", "temperature_2m_mean", "precipitation_total",
            *[f"archive_{v}" for v in DAILY_VARIABLES], "archive_temperature_2m_mean", "temperature_2m_hourly_mae", "precipitation_hourly_mae",
        )
    )


def correct_prediction_bias(
    run_predictions: DataFrame,
    training_runs: DataFrame,
    archive: DataFrame,
    catalog: DataFrame,
    sites: DataFrame,
    window_hours: int = 720,
) -> DataFrame:
    """Each run's forecasts minus the model's mean error at the site in the hours before the run.

    The error of a forecast counts for runs after both its hour and its own
    run, until ``window_hours`` after its hour.  So it is added at one time
    and taken away at another, and a running sum over these times gives the
    mean for every run.  Errors are summed per site and time first, so the
    running sum has a row per hour and not per forecast.
    """
    forecasts = run_forecasts(run_predictions, training_runs, sites)
    observed = _wide(site_observations(archive, catalog, sites), PREDICTED_VARIABLES, "observed_")
    errors = {f"{v}_{m}": F.col(f"{v}_{m}") - F.col(f"observed_{v}") for v in PREDICTED_VARIABLES for m in MODELS}
    starts, ends = F.greatest("hour_us", "run_us"), F.col("hour_us") + window_hours * HOUR_US
    steps = F.array(F.struct(starts.alias("at"), F.lit(1).alias("sign")), F.struct(ends.alias("at"), F.lit(-1).alias("sign")))
    changes = (
        forecasts.join(observed, ["province", "target_ts"])
        .where(starts < ends)
        .select("province", F.inline(steps), *[e.alias(c) for c, e in errors.items()])
        .groupBy("province", "at")
        .agg(
            *[F.sum(F.col("sign") * F.col(c)).alias(f"sum_{c}") for c in errors],
            *[F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"n_{c}") for c in errors],
        )
    )
    runs = forecasts.select("province", F.col("run_us").alias("at")).distinct().withColumn("is_run", F.lit(True))
    earlier = Window.partitionBy("province").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    so_far = lambda name: F.sum(name).over(earlier)
    biases = (
        changes.unionByName(runs, allowMissingColumns=True)
        .select("province", F.col("at").alias("run_us"), "is_run", *[F.when(so_far(f"n_{c}") > 0, so_far(f"sum_{c}") / so_far(f"n_{c}")).alias(f"bias_{c}") for c in errors])
        .where("is_run")
    )

    def corrected(variable: str, model: str) -> Column:
        column = f"{variable}_{model}"
        low, high = LIMITS.get(variable, (None, None))
        value = F.col(column) - F.coalesce(f"bias_{column}", F.lit(0.0))
        value = value if low is None else F.greatest(value, F.lit(low))
        value = value if high is None else F.least(value, F.lit(high))
        return F.when(F.col(column).isNotNull(), value).alias(column)

    return forecasts.join(biases, ["province", "run_us"], "left").select(
        "run_id", "province", "target_ts", *[corrected(v, m) for v in PREDICTED_VARIABLES for m in MODELS]
    )
