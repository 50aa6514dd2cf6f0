"""Missing-value imputation: exact medians for numbers, modes for everything else.

Fitting is separate from applying. `fit_fills` learns one value per column (a few numbers
on the driver, whatever the table size); `apply_fills` is a single lazy projection, so the
same values can fill the table they came from or any other table with those columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanwright.functions.columns import (
    field_type,
    is_integral,
    is_numeric,
    long_format,
    non_numeric_columns,
    numeric_columns,
    double_sql,
    present_sql,
    quoted,
    text_sql,
)
from loanwright.operators.quantiles import exact_medians, quantile_summary


@dataclass(frozen=True)
class Fill:
    column: str
    kind: str  # 'median' or 'mode'
    median: float | None = None
    mode: str | None = None


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, count) over the non-null values of the named columns, as text.

    One shuffle serves every column; partial aggregation collapses hot values before it.
    """
    return long_format(df, columns, "string").groupBy("column", "value").count()


def column_modes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Most frequent non-null value per column; ties go to the smallest value.

    Columns: column, mode (as text), mode_count. A column without values has NULLs.
    """
    names = list(non_numeric_columns(df) if columns is None else columns)
    vc = value_counts(df, names)
    best = vc.groupBy("column").agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("value"))).alias("b"))
    listed = df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "column string, pos int")
    return (
        listed.join(best, "column", "left")
        .coalesce(1).sortWithinPartitions("pos")
        .select("column", F.col("b.value").alias("mode"), (-F.col("b.neg")).alias("mode_count"))
    )


def column_medians(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact median per numeric column. Columns: column, median."""
    names = list(numeric_columns(df) if columns is None else columns)
    med = exact_medians(df, names)
    return df.sparkSession.createDataFrame([(n, med[n]) for n in names], "column string, median double")


def fit_fills(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    exclude: Iterable[str] = (),
    only_gaps: bool = False,
) -> list[Fill]:
    """Learn a fill value per column: exact median if numeric, otherwise the mode.

    Columns without any value get no fill. With only_gaps, columns without a missing value
    are skipped too, so the fill touches nothing that needs no filling.
    """
    skip = set(exclude)
    names = [c for c in (df.columns if columns is None else columns) if c not in skip]
    nested = (T.StructType, T.ArrayType, T.MapType, T.BinaryType)
    names = [c for c in names if not isinstance(field_type(df, c), nested)]
    numeric = [c for c in names if is_numeric(field_type(df, c))]
    rest = [c for c in names if c not in set(numeric)]
    extra = ["count(1)", *[f"count({present_sql(df, c)})" for c in rest]]

    def needed(column: str, n: int, ex: list) -> bool:
        return n > 0 and (not only_gaps or n < ex[0])

    summary = quantile_summary(df, numeric, [0.5], extra=extra, wanted=needed)
    total = int(summary.extra[0])
    nonnull = {**summary.counts, **{c: int(summary.extra[1 + i]) for i, c in enumerate(rest)}}
    keep = [c for c in names if nonnull[c] > 0 and (not only_gaps or nonnull[c] < total)]
    nums = [c for c in keep if c in set(numeric)]
    others = [c for c in keep if c not in set(nums)]
    med = {c: summary.values[c][0] for c in nums}
    modes = {r["column"]: r["mode"] for r in column_modes(df, others).collect()} if others else {}
    fills = []
    for c in keep:
        if c in med:
            fills.append(Fill(c, "median", median=med[c]))
        else:
            fills.append(Fill(c, "mode", mode=modes.get(c)))
    return fills


def fills_frame(spark, fills: Sequence[Fill]) -> DataFrame:
    """The learned values as a table: column, kind, median, mode."""
    return spark.createDataFrame(
        [(f.column, f.kind, f.median, f.mode) for f in fills],
        "column string, kind string, median double, mode string",
    )


def apply_fills(df: DataFrame, fills: Sequence[Fill], widen_only_gaps: bool = True) -> DataFrame:
    """Replace NULL (and NaN) with the learned value, in one projection.

    A filled integer column becomes double, since a median need not be whole. With
    widen_only_gaps, an integer column without gaps in this table keeps its type (one cheap
    aggregate finds out); other values, unseen categories included, are never changed.
    """
    spec = {f.column: f for f in fills if f.column in df.columns}
    spec = {c: f for c, f in spec.items() if (f.median if f.kind == "median" else f.mode) is not None}
    widen = {c for c, f in spec.items() if f.kind == "median" and is_integral(field_type(df, c))}
    if widen and widen_only_gaps:
        names = sorted(widen)
        row = df.selectExpr(*[f"count_if({quoted(c)} IS NULL)" for c in names]).first()
        widen = {c for i, c in enumerate(names) if row[i] > 0}
        spec = {c: f for c, f in spec.items() if c not in set(names) - widen}
    out = []
    for fld in df.schema.fields:
        c = fld.name
        if c not in spec:
            out.append(quoted(c))
            continue
        f = spec[c]
        if f.kind == "median":
            dt = "double" if (c in widen or not isinstance(fld.dataType, (T.FloatType, T.DoubleType))) else fld.dataType.simpleString()
            out.append(f"coalesce(CAST({present_sql(df, c)} AS {dt}), CAST({double_sql(f.median)} AS {dt})) AS {quoted(c)}")
        else:
            out.append(f"coalesce({quoted(c)}, CAST({text_sql(f.mode)} AS {fld.dataType.simpleString()})) AS {quoted(c)}")
    return df.selectExpr(*out)


def impute(df: DataFrame, numeric: bool = True, other: bool = True, exclude: Iterable[str] = ()) -> DataFrame:
    """Fill every gap: numeric columns by exact median, the rest by mode.

    Only columns with gaps change; all-missing columns stay missing. Filling the result
    again changes nothing.
    """
    skip = set(exclude)
    names = [
        c
        for c in df.columns
        if c not in skip and ((numeric and is_numeric(field_type(df, c))) or (other and not is_numeric(field_type(df, c))))
    ]
    fills = fit_fills(df, names, only_gaps=True)
    return apply_fills(df, fills, widen_only_gaps=False)


def impute_median(df: DataFrame) -> DataFrame:
    return impute(df, numeric=True, other=False)


def impute_mode(df: DataFrame) -> DataFrame:
    return impute(df, numeric=False, other=True)
