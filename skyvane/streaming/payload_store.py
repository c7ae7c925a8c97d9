"""Keeping the newest stored response per fetch specification as responses stream in.

The store is rewritten as a new version per micro-batch from the previous
version and the batch (``version=<batch_id>``); replaying a batch rebuilds
the same version, so a restart never counts a payload twice.  The merge is
a grouped ``max_by`` over the specification, which is order independent,
so responses may arrive in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyvane.operators.payloads import SPEC_COLUMNS, newest_per_spec
from skyvane.sources.tables import PAYLOADS_SCHEMA
from skyvane.streaming.common import committed_children, file_stream

STORE_SCHEMA = T.StructType(
    [f for f in PAYLOADS_SCHEMA.fields if f.name in SPEC_COLUMNS]
    + [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_payloads", T.LongType()),
    ]
)


def _version_path(store_dir: str, version: int) -> str:
    return os.path.join(store_dir, f"version={version}")


def _versions(spark: SparkSession, store_dir: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in committed_children(spark, store_dir, "version=")]


def latest_version(spark: SparkSession, store_dir: str) -> int | None:
    """Highest committed store version in ``store_dir``."""
    versions = _versions(spark, store_dir)
    return max(versions) if versions else None


def merge_into_store(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Newest payload per specification over the previous store and a batch."""
    fresh = newest_per_spec(batch)
    if previous is None:
        return fresh.select(*STORE_SCHEMA.names)
    both = previous.select(*STORE_SCHEMA.names).unionByName(fresh.select(*STORE_SCHEMA.names))
    return both.groupBy(*SPEC_COLUMNS).agg(
        F.max_by(F.struct("payload_id", "fetched_at"), F.struct("fetched_at", "payload_id")).alias("n"),
        F.sum("n_payloads").alias("n_payloads"),
    ).select(*SPEC_COLUMNS, "n.payload_id", "n.fetched_at", "n_payloads")


def start_payload_store_stream(
    spark: SparkSession,
    payloads_source: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert streamed payloads into the versioned store in ``store_dir``."""
    stream = file_stream(spark, payloads_source, PAYLOADS_SCHEMA, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in _versions(spark, store_dir) if v < batch_id]
        prev_version = max(earlier) if earlier else None
        previous = (
            spark.read.schema(STORE_SCHEMA).parquet(_version_path(store_dir, prev_version))
            if prev_version is not None
            else None
        )
        merged = merge_into_store(previous, batch.select(*PAYLOADS_SCHEMA.names))
        merged.write.mode("overwrite").parquet(_version_path(store_dir, batch_id))

    q = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    return q.start()


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest committed store version (empty when nothing was stored)."""
    version = latest_version(spark, store_dir)
    if version is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(_version_path(store_dir, version))
