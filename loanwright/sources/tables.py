"""Stage tables: loading by path, storing with replacement, and CSV files on disk."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwright.sources.drops import apply_text_types, infer_text_types, null_token


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV files with a header, through Spark's splittable CSV reader.

    With a schema, values are parsed straight to it. Without one, every field is read as
    text, null tokens become NULL and each column's type is decided from all its values in
    one aggregate (bigint, double or string; an empty column is double), so dates are never
    guessed and a numeric column holding `NA` stays numeric.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=False, mode="PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    text = raw.select(*[null_token(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    return apply_text_types(text, infer_text_types(text, text.columns))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stage table by what is stored there: Parquet as it is, anything else as CSV.

    An absent path raises.
    """
    if path.lower().endswith((".csv", ".csv.gz", ".txt")):
        return read_csv(spark, path)
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as e:
        if "is not a Parquet file" not in str(e):
            raise
        return read_csv(spark, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store a table at a path, creating folders and replacing what is there; read it back.

    The write goes through Spark's committer: task files appear in the folder only when the
    job commits, so readers of the finished folder never see a partial attempt.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
