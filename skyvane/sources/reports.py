"""Model accuracy report files, one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, report)`` rows, one per file matched by ``path`` (a folder or glob).

    Files are read whole (``wholetext``), so each report stays one value.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("report")
    )
