"""Continuous ingest of raw drops: each arriving file's records land in the raw table once.

Files are read with the `binaryFile` stream source, oldest modification time first; the
checkpoint records which files each batch took, and the raw table is an append log keyed by
batch id, so a restart neither skips nor repeats a file. Types are fixed up front (a value
that does not fit is NULL), since a stream cannot wait for all files to decide them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwright.sources.drops import APPLICATION_DROP_SCHEMA, read_drops_as
from loanwright.streaming.commits import AppendLog
from loanwright.streaming.runner import run_available

# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_drops(
    spark: SparkSession,
    drop_root: str,
    root: str,
    schema: str = APPLICATION_DROP_SCHEMA,
    files_per_batch: int = 1,
) -> DataFrame:
    """Ingest every CSV and zip file under drop_root; the path column is relative to it."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(drop_root)
    )
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", drop_root).lstrip("/").rstrip("/")
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*" + re.escape(bare) + r"/(.*)$"

    return ingest_drop_rows(stream.withColumn("path", F.regexp_extract("path", pattern, 1)), root, schema)


def ingest_drop_rows(stream: DataFrame, root: str, schema: str = APPLICATION_DROP_SCHEMA) -> DataFrame:
    """Ingest every CSV and zip file of a stream whose rows hold one file each (path, content)."""
    log = AppendLog(stream.sparkSession, f"{root}/raw", schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        log.write(read_drops_as(batch.select("path", "content"), schema), batch_id)

    run_available(stream, step, f"{root}/_checkpoint")
    return log.read()
