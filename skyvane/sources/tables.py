"""Declared schemas of the service's tables and a reader for a folder of them.

Every table is read with its declared schema rather than an inferred one, so
a drifted file fails loudly at the scan and Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyvane.operators.predictions import PREDICTION_COLUMNS

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_ord", T.IntegerType()),
        T.StructField("province", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("resolution", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("variable", T.StringType()),
        T.StructField("is_int64", T.BooleanType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("source_row", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("datetime", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PREDICTION_COLUMNS]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("date_raw", T.StringType()),
        T.StructField("hour_raw", T.StringType()),
        T.StructField("fields", T.StringType()),
    ]
)

WEATHER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("api_type", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("fields", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("forecast_days", T.StringType()),
        T.StructField("past_days", T.StringType()),
    ]
)

VARIABLE_ENTRY = T.StructType(
    [
        T.StructField("scalar", T.FloatType()),
        T.StructField("floats", T.ArrayType(T.FloatType())),
        T.StructField("longs", T.ArrayType(T.LongType())),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("forecast_days", T.IntegerType()),
        T.StructField("past_days", T.IntegerType()),
        T.StructField("time_start", T.LongType()),
        T.StructField("time_end", T.LongType()),
        T.StructField("step_s", T.LongType()),
        T.StructField("utc_offset_s", T.LongType()),
        T.StructField("variables", T.ArrayType(VARIABLE_ENTRY)),
    ]
)

MODEL_REPORTS_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("report", T.StringType())]
)

TRAINING_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("report", T.StringType()),
    ]
)

RUN_PREDICTIONS_SCHEMA = T.StructType(
    [PREDICTIONS_SCHEMA["source_row"], T.StructField("run_id", T.LongType()), *PREDICTIONS_SCHEMA.fields[1:]]
)

CLIENT_REQUESTS_SCHEMA = T.StructType(
    [f for f in REQUESTS_SCHEMA.fields if f.name != "fields"] + [T.StructField("client_id", T.LongType())]
)

SCHEMAS = {
    "training_runs": TRAINING_RUNS_SCHEMA,
    "run_predictions": RUN_PREDICTIONS_SCHEMA,
    "client_requests": CLIENT_REQUESTS_SCHEMA,
    "sites": SITES_SCHEMA,
    "catalog": CATALOG_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "weather_requests": WEATHER_REQUESTS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "archive_payloads": PAYLOADS_SCHEMA,
    "model_reports": MODEL_REPORTS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    path = os.path.join(base_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class WeatherTables:
    """Lazily declared DataFrames over a folder of the service's tables.

    Nothing is read until an action runs; each property is the plain scan,
    so each job's plan prunes it to the columns it needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def sites(self) -> DataFrame:
        return self._read("sites")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._read("catalog")

    @cached_property
    def predictions(self) -> DataFrame:
        return self._read("predictions")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("requests")

    @cached_property
    def weather_requests(self) -> DataFrame:
        return self._read("weather_requests")

    @cached_property
    def payloads(self) -> DataFrame:
        return self._read("payloads")

    @cached_property
    def archive_payloads(self) -> DataFrame:
        return self._read("archive_payloads")

    @cached_property
    def model_reports(self) -> DataFrame:
        return self._read("model_reports")

    @cached_property
    def training_runs(self) -> DataFrame:
        return self._read("training_runs")

    @cached_property
    def run_predictions(self) -> DataFrame:
        return self._read("run_predictions")

    @cached_property
    def client_requests(self) -> DataFrame:
        return self._read("client_requests")
