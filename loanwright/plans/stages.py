"""A folder of stage tables that a restarted run, and every reader, can trust.

Each stage is written whole to a new folder. Only when that write has ended does one more
record in the stage's journal, a single small file, name the folder as the current table. So
a reader sees the old table until the new one is complete, and a run that stops half-way
leaves nothing visible. The record also holds a fingerprint of the inputs: a restarted run
with the same inputs reuses the stages that are done and builds the rest; a run on new inputs
builds all of them.

Folders of earlier runs stay until they are removed from outside, for instance by a retention
rule of the file store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanwright.functions.columns import log, quoted, text_sql

# Bump when a stage's logic changes, so stored stages from older code are rebuilt.
CODE_VERSION = "1"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data: spark.checkpoint.dir."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash of the files (name, size, modification time) under each input path.

    Each file's metadata is hashed in Spark and the hashes are summed, so the result does
    not depend on listing order and only one row per input reaches the driver, however many
    files it has. File contents are not read. An absent input counts as such.
    """
    h = hashlib.sha1(CODE_VERSION.encode())
    for p in paths:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            h.update(f"{p}|absent\n".encode())
            continue
        digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        row = files.agg(F.count(F.lit(1)).alias("n"), F.sum(digest).alias("s")).first()
        h.update(f"{p}|{row['n']}|{row['s']}\n".encode())
    return h.hexdigest()


class StageStore:
    """Stage tables under one root: `root/<name>/<version>` holds data, `root/_journal/<name>` its versions.

    A stage written with a key is stored in as many buckets of that key as the session has
    shuffle partitions, so joins of such stages on the key move no rows.
    """

    def __init__(self, spark: SparkSession, root: str, fingerprint: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fingerprint = fingerprint

    def _journal(self, name: str) -> str:
        return f"{self.root}/_journal/{name}"

    def _stamp(self, name: str) -> str:
        return hashlib.sha1(f"{self.fingerprint}|{name}".encode()).hexdigest()

    def _current(self, name: str) -> Row | None:
        """The last journal record of a stage: number, version, stamp, key and buckets."""
        try:
            return self.spark.read.parquet(self._journal(name)).orderBy(F.desc("number"), "version").first()
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def finished(self, name: str) -> bool:
        """Is the current table of this stage built from the same inputs?"""
        current = self._current(name) if self.fingerprint else None
        return current is not None and current.stamp == self._stamp(name)

    def path(self, name: str) -> str:
        """Folder of the current table of a stage."""
        current = self._current(name)
        if current is None:
            raise ValueError(f"stage {name} has no finished table under {self.root}")
        return f"{self.root}/{name}/{current.version}"

    def write(self, df: DataFrame, name: str, key: str | None = None) -> DataFrame:
        """Replace stage `name` with df (unless this exact stage is already done); read it back."""
        if self.finished(name):
            log.info("stage %s already built from these inputs; reused", name)
            return self.read(name)
        version, last = uuid.uuid4().hex, self._current(name)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions")) if key else 0
        path = f"{self.root}/{name}/{version}"
        if key:
            spread = df.repartition(buckets, F.col(quoted(key))).write.bucketBy(buckets, key)
            spread.format("parquet").option("path", path).saveAsTable(f"stage_{version}")
        else:
            df.write.parquet(path)
        record = [(last.number + 1 if last else 1, version, self._stamp(name), key, buckets)]
        schema = "number bigint, version string, stamp string, key string, buckets int"
        self.spark.createDataFrame(record, schema).coalesce(1).write.mode("append").parquet(self._journal(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The current table of a stage."""
        path, current = self.path(name), self._current(name)
        if not current.key:
            return self.spark.read.parquet(path)
        # Spark knows the buckets of a table only from its catalog, which a new session may start without.
        table = f"stage_{current.version}"
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                f"CLUSTERED BY ({quoted(current.key)}) INTO {current.buckets} BUCKETS LOCATION {text_sql(path)}"
            )
        return self.spark.table(table)
