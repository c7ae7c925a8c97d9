"""The prediction file: reading it by header, storing the typed table, merging new files.

The typed table is stored as Parquet partitioned by the local date of the
prediction hour (``day``), so lookups for a date range read only those
partitions and a merge only touches the days a new file covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyvane.operators.predictions import PREDICTION_COLUMNS
from skyvane.plans.predictions import LOADED_COLUMNS, load_predictions, prediction_rejects
from skyvane.sources.tables import PREDICTIONS_SCHEMA
from skyvane.streaming.common import path_exists

TABLE_SCHEMA = (
    "province string, target_ts timestamp_ntz, source_row bigint, "
    + ", ".join(f"{c} double" for c in PREDICTION_COLUMNS)
    + ", day date"
)


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path``, grouped by their first line."""
    line = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), line.alias("at"), "value")
    first = lines.where(F.col("at.block") == 0).groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups: dict[str, list[str]] = {}
    for row in first.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).collect():
        groups[row["header"]] = row["files"]
    return groups


def read_prediction_csv(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Raw prediction rows from CSV files with headers, typed by column name.

    Columns are matched by each file's own header, never by position; a
    missing value column becomes null.  ``source_row`` is taken from the file
    when present; else rows are numbered by file path and place in the file,
    with gaps.  A missing file raises unless ``missing_ok``, which gives an
    empty table instead.
    """
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], PREDICTIONS_SCHEMA)
        raise FileNotFoundError(path)
    groups = _files_by_header(spark, path)
    rank = {file: i for i, file in enumerate(sorted(f for files in groups.values() for f in files))}
    parts = [_read_alike(spark, files, rank) for _, files in sorted(groups.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], PREDICTIONS_SCHEMA)


def _read_alike(spark: SparkSession, files: list[str], rank: dict[str, int]) -> DataFrame:
    """Rows of files that share one header.

    A block of a file holds fewer rows than bytes, so its start plus the row's
    place within the block orders the rows of a file.
    """
    text = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE").csv(files)
    cols = set(text.columns)
    if "datetime" not in cols:
        raise ValueError(f"prediction file {files[0]} has no datetime column")
    if "source_row" in cols:
        text = text.withColumn("source_row", F.col("source_row").try_cast("long"))
    else:
        ranks = spark.createDataFrame([(f, rank[f]) for f in files], "_file string, _rank long")
        placed = text.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
        )
        in_block = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_line"))
        text = placed.withColumn("_place", F.col("_block") + in_block).join(ranks, "_file")
        text = text.withColumn("source_row", F.shiftleft("_rank", 44) + F.col("_place"))
    return text.select(
        "source_row",
        F.col("province") if "province" in cols else F.lit(None).cast("string").alias("province"),
        F.col("datetime"),
        *[
            (F.col(c).try_cast("double") if c in cols else F.lit(None).cast("double")).alias(c)
            for c in PREDICTION_COLUMNS
        ],
    )


def load_prediction_files(
    spark: SparkSession, path: str, table_path: str, rejects_path: str, missing_ok: bool = False
) -> DataFrame:
    """Load prediction CSV files into the typed table at ``table_path``.

    Rows without a province or a readable hour go to ``rejects_path`` with the
    reason.  The table is partitioned by local date and returned.  Both folders
    must be new.
    """
    raw = read_prediction_csv(spark, path, missing_ok)
    prediction_rejects(raw).write.parquet(rejects_path)
    write_prediction_table(load_predictions(raw), table_path)
    return read_prediction_table(spark, table_path).select(*LOADED_COLUMNS)


def with_day(typed: DataFrame) -> DataFrame:
    return typed.select(*LOADED_COLUMNS, F.col("target_ts").cast("date").alias("day"))


def write_prediction_table(loaded: DataFrame, path: str) -> None:
    """Store a loaded prediction table partitioned by local date, in a new folder."""
    with_day(loaded).write.partitionBy("day").parquet(path)


def read_prediction_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored typed prediction table (empty when none was written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def merge_prediction_file(
    spark: SparkSession, table_path: str, new_raw: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Insert the site-hours of a new prediction file that the table lacks.

    Existing keys are never replaced, so rerunning with the same file
    inserts nothing.  Unusable rows of the new file go to the new folder
    ``quarantine_path``.
    The key check reads only the table partitions (days) the file covers.
    """
    if quarantine_path is not None:
        prediction_rejects(new_raw).write.parquet(quarantine_path)
    incoming = with_day(load_predictions(new_raw))
    table = read_prediction_table(spark, table_path)
    days = incoming.select("day").distinct()
    existing_keys = table.join(days, "day", "left_semi").select("province", "target_ts")
    inserts = incoming.join(existing_keys, ["province", "target_ts"], "left_anti")
    inserts.write.mode("append").partitionBy("day").parquet(table_path)
    return read_prediction_table(spark, table_path).select(*LOADED_COLUMNS)
