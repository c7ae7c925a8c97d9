"""Weather requests that wait for their response, with requests and responses both read as streams.

One stream stores the requests.  The other joins requests and responses that ask and answer the same
question at about the same time, whichever is read first, and stores the best response of each
request.  ``waiting_answers`` puts both together and may be read at any time: a request is without
a response until one has been read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyvane.functions.geo import is_finite
from skyvane.operators.payloads import SPEC_COLUMNS
from skyvane.plans.weather import FRESH_FOR_S, plan_requests
from skyvane.sources.tables import PAYLOADS_SCHEMA, WEATHER_REQUESTS_SCHEMA
from skyvane.streaming.common import batch_writer, file_stream, read_batches

# How long a request waits for a response, in seconds.
MAX_WAIT_S = 3600
# Each response is copied this often, so that the requests of one question are spread over as many tasks.
COPIES = 8
_FRESH_US = FRESH_FOR_S * 1_000_000
_ASKED = "request_id bigint, at bigint"
_FOUND = "request_id bigint, stored struct<fetched:bigint,payload_id:bigint>, waited struct<fetched:bigint,newest_first:bigint>"


def _asked(requests: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    valid = F.col("valid") & is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    return plan_requests(requests, catalog, sites).where(valid).withColumn("at", F.unix_micros("received_at"))


def _question() -> Column:
    return F.struct(*SPEC_COLUMNS).alias("question")


def matches(asked: DataFrame, payloads: DataFrame, max_wait_s: int) -> DataFrame:
    """(request_id, at, fetched, payload_id) of all responses that were fresh or came in time.

    Rows meet by question, hour of the request and copy of the response, so
    no task holds more than a share of an hour of one question.
    """
    hour = lambda at: F.floor(at / _FRESH_US)
    fetched = F.unix_micros("fetched_at")
    hours = F.sequence(hour(fetched - max_wait_s * 1_000_000), hour(fetched + _FRESH_US - 1))
    responses = payloads.where("fetched_at is not null").select(_question(), "payload_id", fetched.alias("fetched"), F.explode(hours).alias("hour"))
    responses = responses.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    requests = asked.select(_question(), "request_id", "at", hour(F.col("at")).alias("hour"), F.pmod(F.xxhash64("request_id"), F.lit(COPIES)).cast("int").alias("copy"))
    age = F.col("at") - F.col("fetched")
    joined = requests.join(responses, ["question", "hour", "copy"])
    return joined.where((age < _FRESH_US) & (age >= -max_wait_s * 1_000_000)).select("request_id", "at", "fetched", "payload_id")


def best_responses(found: DataFrame) -> DataFrame:
    """Per request the newest response that was stored already, and the earliest later one; ties go to the higher id."""
    stored = F.col("fetched") <= F.col("at")
    return found.groupBy("request_id").agg(
        F.max(F.when(stored, F.struct("fetched", "payload_id"))).alias("stored"),
        F.min(F.when(~stored, F.struct("fetched", (-F.col("payload_id")).alias("newest_first")))).alias("waited"),
    )


def start_waiting_streams(
    spark: SparkSession,
    requests_source: str,
    payloads_source: str,
    catalog: DataFrame,
    sites: DataFrame,
    run_dir: str,
    max_wait_s: int = MAX_WAIT_S,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both streams; results and progress are kept in ``run_dir``, from where a restart goes on.

    No row comes too late, so the join remembers the narrow rows of all
    requests and responses.  On a cluster, keep them in the RocksDB state store.
    """
    asked = _asked(file_stream(spark, requests_source, WEATHER_REQUESTS_SCHEMA, max_files_per_trigger), catalog, sites)
    payloads = file_stream(spark, payloads_source, PAYLOADS_SCHEMA, max_files_per_trigger)
    streams = {
        "asked": (asked.select("request_id", "at"), lambda batch: batch),
        "found": (matches(asked, payloads, max_wait_s), best_responses),
    }
    started = []
    for name, (rows, transform) in streams.items():
        writer = rows.writeStream.foreachBatch(batch_writer(os.path.join(run_dir, name), transform))
        writer = writer.option("checkpointLocation", os.path.join(run_dir, f"{name}-checkpoint"))
        started.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start())
    return started


def waiting_answers(spark: SparkSession, run_dir: str) -> DataFrame:
    """Per valid request read so far: its outcome, response and wait in whole seconds.

    ``stored``: a response less than an hour old was there.  ``waited``: one
    came in time.  ``no_payload``: neither, up to now.
    """
    asked = read_batches(spark, os.path.join(run_dir, "asked"), spark.createDataFrame([], _ASKED))
    found = read_batches(spark, os.path.join(run_dir, "found"), spark.createDataFrame([], _FOUND))
    best = found.groupBy("request_id").agg(F.max("stored").alias("stored"), F.min("waited").alias("waited"))
    stored, waited = F.col("stored").isNotNull(), F.col("waited").isNotNull()
    return asked.join(best, "request_id", "left").select(
        "request_id",
        F.when(stored, "stored").when(waited, "waited").otherwise("no_payload").alias("outcome"),
        F.when(stored, F.col("stored.payload_id")).when(waited, -F.col("waited.newest_first")).alias("payload_id"),
        F.when(stored, F.lit(0)).when(waited, F.floor((F.col("waited.fetched") - F.col("at")) / 1_000_000)).cast("bigint").alias("wait_s"),
    )
