"""Schema inference from data, and validation of another table against it.

The inferred schema holds, per column: a type class (INT, FLOAT, STRING), whether it is
required (never missing), whether an INT column is boolean (only 0 and 1), and for strings
with few distinct values a closed domain. No numeric range is inferred. The schema is small
(columns times at most `max_domain` values), so it is gathered on the driver and can be
stored as a table; validation is then a single aggregate over the checked table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanwright.functions.columns import field_type, is_numeric, present_sql, quoted, text_sql, type_class
from loanwright.operators.impute import value_counts

SCHEMA_SCHEMA = "column string, type string, required boolean, is_boolean boolean, domain array<string>"
ANOMALY_SCHEMA = "column string, kind string, affected_rows bigint, detail string"


@dataclass(frozen=True)
class ColumnRule:
    column: str
    type: str
    required: bool
    is_boolean: bool
    domain: tuple[str, ...] | None


def infer_schema(df: DataFrame, max_domain: int = 100) -> DataFrame:
    """One row per column: type, required, is_boolean, domain (sorted, code-point order)."""
    return schema_frame(df.sparkSession, infer_rules(df, max_domain))


def infer_rules(df: DataFrame, max_domain: int = 100) -> list[ColumnRule]:
    names = df.columns
    kinds = {n: type_class(field_type(df, n)) for n in names}
    aggs = ["count(1)"]
    for n in names:
        aggs.append(f"count({present_sql(df, n)})")
        if kinds[n] == "INT":
            aggs.append(f"count_if(NOT {quoted(n)} IN (0, 1))")
    row = list(df.selectExpr(*aggs).first())
    total = row.pop(0)
    present_n, non01 = {}, {}
    for n in names:
        present_n[n] = row.pop(0)
        if kinds[n] == "INT":
            non01[n] = row.pop(0)
    domains = string_domains(df, [n for n in names if kinds[n] == "STRING"], max_domain)
    return [
        ColumnRule(
            column=n,
            type=kinds[n],
            required=present_n[n] == total,
            is_boolean=kinds[n] == "INT" and non01[n] == 0,
            domain=domains.get(n, () if kinds[n] == "STRING" and not present_n[n] else None),
        )
        for n in names
    ]


def string_domains(df: DataFrame, names: Sequence[str], max_domain: int) -> dict[str, tuple[str, ...]]:
    """Sorted distinct values of each string column with at most max_domain of them.

    A rank filter keeps at most max_domain + 1 values per column (applied per partition
    before the shuffle), so a column with millions of values costs no large group.
    """
    if not names:
        return {}
    vc = value_counts(df, names)
    w = Window.partitionBy("column").orderBy("value")
    first = vc.withColumn("r", F.row_number().over(w)).where(F.col("r") <= max_domain + 1)
    got = first.groupBy("column").agg(F.count(F.lit(1)).alias("k"), F.sort_array(F.collect_list("value")).alias("vals"))
    return {r["column"]: tuple(r["vals"]) for r in got.collect() if r["k"] <= max_domain}


def schema_frame(spark: SparkSession, rules: Sequence[ColumnRule]) -> DataFrame:
    rows = [(r.column, r.type, r.required, r.is_boolean, list(r.domain) if r.domain is not None else None) for r in rules]
    return spark.createDataFrame(rows, SCHEMA_SCHEMA)


def rules_from_frame(schema: DataFrame) -> list[ColumnRule]:
    return [
        ColumnRule(r["column"], r["type"], bool(r["required"]), bool(r["is_boolean"]), tuple(r["domain"]) if r["domain"] is not None else None)
        for r in schema.collect()
    ]


def _type_ok(expected: str, actual: str) -> bool:
    return expected == actual or (expected == "FLOAT" and actual == "INT")


def validate(df: DataFrame, schema: DataFrame | Sequence[ColumnRule]) -> DataFrame:
    """How a table breaks a schema: one row per (column, kind) with the rows affected.

    Kinds: new_column, missing_column, type_mismatch (INT data in a FLOAT column is fine),
    missing_values (NULLs in a required column), unexpected_values (a string outside its
    domain, or a boolean INT column holding another number). No rows means a pass.
    """
    rules = rules_from_frame(schema) if isinstance(schema, DataFrame) else list(schema)
    spark = df.sparkSession
    by_name = {r.column: r for r in rules}
    have = {n: type_class(field_type(df, n)) for n in df.columns}
    aggs, slots = ["count(1)"], []

    def slot(expr, what):
        aggs.append(expr)
        slots.append(what)

    for n in df.columns:
        slot(f"count({present_sql(df, n)})", ("present", n))
    for r in rules:
        if r.column not in have:
            continue
        q = quoted(r.column)
        if r.domain is not None and have[r.column] == "STRING":
            known = f"{q} IN ({', '.join(text_sql(x) for x in r.domain)})" if r.domain else "false"
            slot(f"count_if({q} IS NOT NULL AND NOT {known})", ("outside", r.column))
        if r.is_boolean and is_numeric(field_type(df, r.column)):
            slot(f"count_if({present_sql(df, r.column)} IS NOT NULL AND NOT {q} IN (0, 1))", ("outside", r.column))
    row = df.selectExpr(*aggs).first()
    total = row[0]
    got = {}
    for i, what in enumerate(slots):
        got[what] = got.get(what, 0) + row[i + 1]

    out = []
    for n in df.columns:
        if n not in by_name:
            out.append((n, "new_column", got[("present", n)], f"column {n} is not in the schema"))
    for r in rules:
        if r.column not in have:
            out.append((r.column, "missing_column", total, f"schema column {r.column} ({r.type}) is absent"))
            continue
        nonnull = got[("present", r.column)]
        if not _type_ok(r.type, have[r.column]):
            out.append((r.column, "type_mismatch", nonnull, f"expected {r.type}, found {have[r.column]}"))
        if r.required and nonnull < total:
            out.append((r.column, "missing_values", total - nonnull, f"required column has {total - nonnull} missing values"))
        bad = got.get(("outside", r.column), 0)
        if bad:
            what = "values outside the domain" if r.domain is not None else "values other than 0 and 1"
            out.append((r.column, "unexpected_values", bad, f"{bad} rows hold {what}"))
    return spark.createDataFrame(out, ANOMALY_SCHEMA)


def anomaly_report(anomalies: DataFrame) -> DataFrame:
    """One line per failing column: its kinds, sorted and joined by ', ', and a description."""
    return anomalies.groupBy("column").agg(
        F.array_join(F.sort_array(F.collect_set("kind")), ", ").alias("kinds"),
        F.array_join(
            F.sort_array(F.collect_list(F.concat(F.col("kind"), F.lit(": "), F.col("detail")))), "; "
        ).alias("description"),
    )


def write_schema(schema: DataFrame, path: str) -> DataFrame:
    """Store an inferred schema as a table, replacing an earlier one, and read it back."""
    schema.coalesce(1).write.mode("overwrite").parquet(path)
    return schema.sparkSession.read.parquet(path)


def stored_type(dt: T.DataType) -> str:
    return type_class(dt)
