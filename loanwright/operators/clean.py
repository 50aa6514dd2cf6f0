"""Sentinel replacement and empty-column detection.

A sentinel is a stand-in value that means "unknown" (365243 days in the credit tables). It is
matched by exact equality, in the column's own type, and becomes NULL; every other value, row
and column is left exactly as it is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.functions.columns import col, double_sql, field_type, log, present, quoted, text_sql

# The credit data's "no date" marker, in day-offset columns.
NO_DATE = 365243
EMPLOYMENT_SENTINELS = {"DAYS_EMPLOYED": [NO_DATE]}
PREVIOUS_APPLICATION_SENTINELS = {
    "DAYS_FIRST_DUE": [NO_DATE],
    "DAYS_LAST_DUE": [NO_DATE],
    "DAYS_TERMINATION": [NO_DATE],
}


def _normalise(mapping: Mapping[str, object]) -> dict[str, list]:
    out = {}
    for name, vals in mapping.items():
        out[name] = list(vals) if isinstance(vals, (list, tuple, set, frozenset)) else [vals]
    return out


def _value_sql(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return double_sql(v)
    return text_sql(str(v))


def _sentinel_lit(v):
    """Whole-number sentinels are reported as bigint, others in their own type."""
    if isinstance(v, int) and not isinstance(v, bool):
        return F.lit(v).cast("bigint")
    return F.lit(v)


def _sentinel_test(df: DataFrame, name: str, values: Sequence) -> F.Column:
    dt = field_type(df, name)
    return col(name).isin([F.lit(v).cast(dt) for v in values])


def null_sentinels(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Set each mapped column to NULL where it equals one of its sentinels.

    Column order, names and types are kept. A mapped column that is absent is reported with
    a warning and the table passes through unchanged for it.
    """
    spec = _normalise(mapping)
    for name in [n for n in spec if n not in df.columns]:
        log.warning("sentinel column %s is absent; left unchanged", name)
    spec = {n: v for n, v in spec.items() if n in df.columns}
    if not spec:
        return df
    out = []
    for f in df.schema.fields:
        q = quoted(f.name)
        if f.name in spec:
            t = f.dataType.simpleString()
            listed = ", ".join(f"CAST({_value_sql(v)} AS {t})" for v in spec[f.name])
            out.append(f"CASE WHEN {q} IN ({listed}) THEN CAST(NULL AS {t}) ELSE {q} END AS {q}")
        else:
            out.append(q)
    return df.selectExpr(*out)


def count_sentinels(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """One row per (column, sentinel): how many values the replacement turns into NULL.

    All counts come from one aggregate. A count of 0 is a row; absent columns are skipped
    with a warning. Columns: column, sentinel, replaced.
    """
    spec = _normalise(mapping)
    pairs = []
    for name, vals in spec.items():
        if name not in df.columns:
            log.warning("sentinel column %s is absent; nothing to count", name)
            continue
        pairs += [(name, v) for v in vals]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column string, sentinel bigint, replaced bigint")
    counts = df.agg(*[F.count_if(_sentinel_test(df, n, [v])).alias(f"c{i}") for i, (n, v) in enumerate(pairs)])
    cells = [
        F.struct(F.lit(n).alias("column"), _sentinel_lit(v).alias("sentinel"), F.col(f"c{i}").alias("replaced"))
        for i, (n, v) in enumerate(pairs)
    ]
    return counts.select(F.inline(F.array(*cells)))


def empty_columns(df: DataFrame) -> DataFrame:
    """Names of the columns that hold no value at all (NaN counts as missing)."""
    names = df.columns
    if not names:
        return df.sparkSession.createDataFrame([], "column string")
    counts = df.agg(*[F.count(present(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    cells = [F.struct(F.lit(n).alias("column"), F.col(f"c{i}").alias("n")) for i, n in enumerate(names)]
    return counts.select(F.inline(F.array(*cells))).where(F.col("n") == 0).select("column")
