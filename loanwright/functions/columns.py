"""Column helpers shared by every operator: quoting, type classes, NaN handling, checks."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("loanwright")

# Identifier columns of the credit tables; they are keys, never measures.
ID_COLUMNS = ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV")


def col(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(x: float) -> str:
    """A double as a SQL literal that reads back to exactly the same value."""
    if x != x or x in (float("inf"), float("-inf")):
        return f"CAST('{x}' AS DOUBLE)"
    return f"{x!r}D"


def text_sql(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def present_sql(df: DataFrame, name: str) -> str:
    """SQL text of the column with NaN read as missing (see `present`)."""
    q = quoted(name)
    if is_floating(field_type(df, name)):
        return f"(CASE WHEN isnan({q}) THEN NULL ELSE {q} END)"
    return q


def is_numeric(dt: T.DataType) -> bool:
    """Integer, decimal or floating type. Booleans are not numbers here."""
    return isinstance(dt, T.NumericType)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, T.IntegralType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def type_class(dt: T.DataType) -> str:
    """Schema type name: INT for integers, FLOAT for floating and decimal, STRING for strings."""
    if is_integral(dt):
        return "INT"
    if isinstance(dt, (T.FractionalType, T.DecimalType)):
        return "FLOAT"
    if isinstance(dt, T.StringType):
        return "STRING"
    if isinstance(dt, T.BooleanType):
        return "BOOL"
    return dt.simpleString().upper()


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def non_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns whose gaps are filled by the mode: strings, booleans, dates and the like."""
    skip = set(exclude)
    nested = (T.StructType, T.ArrayType, T.MapType, T.BinaryType)
    return [
        f.name
        for f in df.schema.fields
        if not is_numeric(f.dataType) and not isinstance(f.dataType, nested) and f.name not in skip
    ]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN read as missing, so NULL and NaN mean the same thing."""
    c = col(name)
    if is_floating(field_type(df, name)):
        return F.when(F.isnan(c), F.lit(None).cast(field_type(df, name))).otherwise(c)
    return c


def require_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> None:
    """Raise when a column the operator needs is absent (exact, case-sensitive names)."""
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def require_numeric(df: DataFrame, name: str, what: str = "input") -> None:
    require_columns(df, [name], what)
    if not is_numeric(field_type(df, name)):
        raise ValueError(f"{what} column {name} must be numeric, not {field_type(df, name).simpleString()}")


def long_format(df: DataFrame, names: Sequence[str], value_type: str = "string") -> DataFrame:
    """Unpivot the named columns to (column, value) rows, dropping missing values.

    NaN counts as missing. The value is cast to one common type so that one shuffle
    can serve every column at once.
    """
    if not names:
        return df.sparkSession.createDataFrame([], f"column string, value {value_type}")
    cells = [f"named_struct('column', {text_sql(n)}, 'value', CAST({present_sql(df, n)} AS {value_type}))" for n in names]
    return df.selectExpr(f"inline(array({', '.join(cells)}))").where(F.col("value").isNotNull())
