"""Writers for job results: Parquet tables and JSON-lines record files.

Writers never change session settings, and they never replace anything: an
output folder that exists already is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvane.operators.payloads import CURRENT, SERIES_RESOLUTIONS


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet to a new folder."""
    df.write.parquet(path, partitionBy=partition_by)


def write_records(records: DataFrame, path: str) -> None:
    """Write the ``record`` column (one JSON document per row) as gzip JSON-lines files in a new folder."""
    records.select("record").write.option("compression", "gzip").text(path)


def write_weather_answers(statuses: DataFrame, series: DataFrame, out_dir: str) -> tuple[str, str]:
    """Store weather request statuses and series rows as two tables under ``out_dir``.

    Series rows are partitioned by ``resolution_part`` (the resolution when it
    is a known one, else ``other``), since each resolution has its own
    variables and readers usually want one.  The requested ``resolution``
    stays an ordinary column: raw request text (an empty string, say) would
    not survive as a folder name.  Returns both table paths.
    """
    status_path, series_path = os.path.join(out_dir, "statuses"), os.path.join(out_dir, "series")
    known = F.col("resolution").isin(*SERIES_RESOLUTIONS, CURRENT)
    part = F.when(known, F.col("resolution")).otherwise(F.lit("other"))
    write_table(statuses, status_path)
    write_table(series.withColumn("resolution_part", part), series_path, partition_by=["resolution_part"])
    return status_path, series_path
