"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from loanwright.plans.stages import shared_folder

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df as Parquet under spark.checkpoint.dir and return a reader of those files.

    What follows reads the files, so a lost executor never repeats the work before them, and
    each reader takes only the columns that it needs. Large tables of hashes are worth the time
    that "zstd" takes.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `stored` returned, once nothing reads them any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
