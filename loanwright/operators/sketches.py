"""Approximate statistics with stated error bounds, for tables too large for exact passes.

Each is one pass with bounded memory per task: KLL sketches, whose answers are values of the
column within n / accuracy of the wanted rank, and `approx_count_distinct` (HyperLogLog++ with
the given relative standard deviation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.functions.columns import is_floating, numeric_columns, present_sql, text_sql
from loanwright.operators.quantiles import DEFAULT_ACCURACY, sketch_columns

# Rank error 1/1,500 of the count: far inside a 1% rank tolerance.
ACCURACY = DEFAULT_ACCURACY
# Relative standard deviation 1%: five deviations stay within 5% of the true count.
DISTINCT_RSD = 0.01


def _values(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [f"CAST({present_sql(df, c)} AS DOUBLE)" for c in names]


def approx_medians(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """Per numeric column: a value of the column within the stated rank error of the median."""
    names = list(numeric_columns(df) if columns is None else columns)
    found, _ = sketch_columns(df, _values(df, names), [[0.5]] * len(names), accuracy)
    rows = [(c, s.quantiles[0] if s.n else None) for c, s in zip(names, found)]
    return df.sparkSession.createDataFrame(rows, "column string, median double")


def approx_deciles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = ACCURACY, parts: int = 10) -> DataFrame:
    """Per numeric column with a value: q = 0..parts boundaries; the ends are the exact min and max."""
    names = list(numeric_columns(df) if columns is None else columns)
    inner = [q / parts for q in range(1, parts)]
    found, _ = sketch_columns(df, _values(df, names), [inner] * len(names), accuracy)
    rows = [(c, q, x) for c, s in zip(names, found) if s.n for q, x in enumerate([s.low, *s.quantiles, s.high])]
    return df.sparkSession.createDataFrame(rows, "column string, q int, value double")


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: estimated number of different non-null values (0.0 and -0.0 are one value).

    Values are unpivoted to (column, value) so that each column gets its own sketch per group
    (one wide buffer holding every column's sketch is far slower to update); partial
    aggregation merges sketches map-side. A column without values gives 0.
    """
    names = list(df.columns if columns is None else columns)
    cells = []
    for c in names:
        v = present_sql(df, c)
        if is_floating(df.schema[c].dataType):
            v = f"({v} + 0.0D)"
        cells.append(f"named_struct('column', {text_sql(c)}, 'value', CAST({v} AS STRING))")
    long = df.selectExpr(f"inline(array({', '.join(cells)}))").where(F.col("value").isNotNull())
    est = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    listed = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(names)], "column string, pos int")
    return (
        listed.join(est, "column", "left")
        .coalesce(1).sortWithinPartitions("pos")
        .select("column", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"))
    )
