"""The wide model-prediction table: typing, first row per key, nesting.

The prediction file has one row per site name and local hour with twelve
value columns named ``{variable}_{model}``.  Keys may repeat; the first row
in file order (lowest ``source_row``) is the one the service answers with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvane.functions.times import parse_prediction_hour

# Predicted variables and the three models, in the service's answer order.
PREDICTED_VARIABLES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
MODELS = ["Random_Forest", "Linear_Regression", "GBT"]
PREDICTION_COLUMNS = [f"{v}_{m}" for v in PREDICTED_VARIABLES for m in MODELS]


def _value(df: DataFrame, name: str) -> Column:
    """A value column as double with NaN read as null; absent columns give null."""
    if name in df.columns:
        c = F.col(name).cast("double")
        return F.nanvl(c, F.lit(None).cast("double")).alias(name)
    return F.lit(None).cast("double").alias(name)


def typed_predictions(raw: DataFrame) -> DataFrame:
    """Type a raw prediction table by column name.

    Adds ``target_ts`` (the parsed local hour, null when ``datetime`` does
    not read) and returns the twelve value columns as doubles with NaN as
    null; a column missing from the file becomes all null.
    """
    return raw.select(
        F.col("source_row").cast("long").alias("source_row"),
        F.col("province"),
        parse_prediction_hour(F.col("datetime")).alias("target_ts"),
        *[_value(raw, c) for c in PREDICTION_COLUMNS],
    )


def usable(typed: DataFrame) -> DataFrame:
    """Rows that can be keyed: readable hour and a province."""
    return typed.where(F.col("target_ts").isNotNull() & F.col("province").isNotNull())


def first_per_key(typed: DataFrame) -> DataFrame:
    """Keep, per (province, target_ts), the row with the lowest source_row.

    A grouped ``min_by`` keeps the whole first row, nulls included, and
    aggregates partially before the shuffle, so a repeated key never moves
    more than one row per map task.
    """
    keep = F.struct("source_row", *PREDICTION_COLUMNS)
    return (
        usable(typed)
        .groupBy("province", "target_ts")
        .agg(F.min_by(keep, F.col("source_row")).alias("row"))
        .select("province", "target_ts", "row.*")
    )


def nested_struct(variable: str, prefix: str = "") -> Column:
    """``{Random_Forest, Linear_Regression, GBT}`` struct for one variable."""
    return F.struct(*[F.col(f"{prefix}{variable}_{m}").alias(m) for m in MODELS]).alias(variable)


def nest_values(df: DataFrame, keep: list[str]) -> DataFrame:
    """Regroup the twelve flat value columns as variable -> model -> value."""
    return df.select(*keep, *[nested_struct(v) for v in PREDICTED_VARIABLES])


def long_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the twelve value columns to (variable, model, value) rows."""
    entries = F.array(
        *[
            F.struct(F.lit(v).alias("variable"), F.lit(m).alias("model"), F.col(f"{v}_{m}").alias("value"))
            for v in PREDICTED_VARIABLES
            for m in MODELS
        ]
    )
    return df.select(*keys, F.inline(entries))
