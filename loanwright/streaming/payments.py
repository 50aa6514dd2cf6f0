"""Per-applicant payment features kept current as payment rows arrive.

Every roll-up statistic is a combination of mergeable parts: sum, count, min and max (the
mean is sum / count). Each micro-batch is reduced to those parts per key, merged with the
last committed table, and stored as the next snapshot; the features are read off the
snapshot. Keys appear once, and a replayed batch is merged from the same earlier snapshot,
so no row counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwright.functions.columns import present
from loanwright.operators.rollup import measures
from loanwright.streaming.commits import SnapshotTable
from loanwright.streaming.runner import run_available


def _parts(df: DataFrame, key: str, names: Sequence[str]) -> list:
    out = []
    for i, n in enumerate(names):
        v = present(df, n)
        out += [F.sum(v).alias(f"s{i}"), F.count(v).alias(f"c{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    return out


def _merge(df: DataFrame, key: str, count: int) -> list:
    out = []
    for i in range(count):
        out += [F.sum(f"s{i}").alias(f"s{i}"), F.sum(f"c{i}").alias(f"c{i}"), F.min(f"lo{i}").alias(f"lo{i}"), F.max(f"hi{i}").alias(f"hi{i}")]
    return out


def incremental_rollup(
    spark: SparkSession,
    source: str,
    root: str,
    key: str = "SK_ID_CURR",
    prefix: str = "INSTALLMENTS",
    files_per_batch: int = 1,
) -> DataFrame:
    """Stream a child table's files and keep {prefix}_{column}_{STAT} per key up to date."""
    static = spark.read.parquet(source)
    names = measures(static, key)
    stream = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    parts_schema = static.where(F.lit(False)).groupBy(key).agg(*_parts(static, key, names)).schema
    snap = SnapshotTable(spark, f"{root}/parts", parts_schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col(key).isNotNull()).groupBy(key).agg(*_parts(batch, key, names))
        merged = snap.read(before=batch_id).unionByName(fresh).groupBy(key).agg(*_merge(fresh, key, len(names)))
        snap.write(merged, batch_id)

    run_available(stream, step, f"{root}/_checkpoint")
    return features_from_parts(snap.read(), key, prefix, names)


def features_from_parts(parts: DataFrame, key: str, prefix: str, names: Sequence[str]) -> DataFrame:
    cols = [F.col(key)]
    for i, n in enumerate(names):
        s, c = F.col(f"s{i}"), F.col(f"c{i}")
        cols += [
            F.when(c > 0, s / c).cast("double").alias(f"{prefix}_{n}_MEAN"),
            F.coalesce(s, F.lit(0)).alias(f"{prefix}_{n}_SUM"),
            F.col(f"hi{i}").alias(f"{prefix}_{n}_MAX"),
            F.col(f"lo{i}").alias(f"{prefix}_{n}_MIN"),
            c.cast("bigint").alias(f"{prefix}_{n}_COUNT"),
        ]
    return parts.select(*cols)
