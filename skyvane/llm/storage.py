"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It lies in `spark.checkpoint.dir`. Where that is unset, it lies under the warehouse directory,
    which a cluster shares as well.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The rows of `df`, written now as a Parquet table in the shared folder and read from there.

    The table outlives lost executors. It stays until `discard` gets it.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that `stored` returned, once nothing is going to read them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
