"""Child-table roll-ups and the joins that attach them to a base table.

A roll-up turns many rows per entity into one: mean, sum, max, min and count of each numeric
measure, named {PREFIX}_{COLUMN}_{STAT}. It is one hash aggregate with partial aggregation,
so an entity holding a large share of the rows costs one partial row per map task, not a
hot reducer. Feature tables come out hash-partitioned on the key, so a chain of left joins
to the base shuffles the base once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.functions.columns import (
    ID_COLUMNS,
    col,
    field_type,
    is_numeric,
    log,
    present,
    present_sql,
    quoted,
    require_columns,
    text_sql,
)

STATS = ("MEAN", "SUM", "MAX", "MIN", "COUNT")


def measures(df: DataFrame, key: str = "SK_ID_CURR", exclude: Iterable[str] = ID_COLUMNS) -> list[str]:
    """Numeric, non-boolean columns other than the key and identifier columns, in order."""
    skip = set(exclude) | {key}
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def measures_frame(spark, tables: Mapping[str, DataFrame], key: str = "SK_ID_CURR") -> DataFrame:
    """Per table, the columns a roll-up aggregates: table, column, position, type."""
    rows = []
    for name, df in tables.items():
        pos = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
        for m in measures(df, key):
            rows.append((name, m, pos[m], field_type(df, m).simpleString()))
    return spark.createDataFrame(rows, "table string, column string, position int, type string")


def _stat(df: DataFrame, name: str, stat: str) -> str:
    v = present_sql(df, name)
    return {
        "MEAN": f"avg({v})",
        "SUM": f"coalesce(sum({v}), 0)",
        "MAX": f"max({v})",
        "MIN": f"min({v})",
        "COUNT": f"count({v})",
    }[stat]


def rollup_features(
    df: DataFrame,
    key: str,
    prefix: str,
    exclude: Iterable[str] = ID_COLUMNS,
    columns: Sequence[str] | None = None,
    stats: Sequence[str] = STATS,
) -> DataFrame:
    """One row per non-null key with {prefix}_{column}_{STAT} for each measure.

    MEAN averages present values; SUM is 0 and COUNT is 0 when a group has none; MAX and
    MIN are then NULL. NaN counts as missing. Integer measures keep integer SUM/MAX/MIN.
    Raises when the key is absent or there is nothing to aggregate.
    """
    require_columns(df, [key], f"{prefix} table")
    names = list(columns) if columns is not None else measures(df, key, exclude)
    if not names:
        raise ValueError(f"{prefix} table has no numeric column to aggregate")
    aggs = [F.expr(f"{_stat(df, n, s)} AS {quoted(f'{prefix}_{n}_{s}')}") for n in names for s in stats]
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*aggs)


def join_features(base: DataFrame, tables: Sequence[DataFrame | None], key: str = "SK_ID_CURR") -> DataFrame:
    """Left-join each feature table to the base on the key, in order; None entries are skipped.

    Every base row appears once per match, so a feature table with one row per key keeps the
    base's row count. A base row without a match gets NULL in every feature, counts
    included. A feature name already in the table is an error rather than a silent rename.
    """
    require_columns(base, [key], "base table")
    out = base
    for t in tables:
        if t is None:
            continue
        require_columns(t, [key], "feature table")
        clash = (set(out.columns) & set(t.columns)) - {key}
        if clash:
            raise ValueError(f"feature columns already present: {', '.join(sorted(clash))}")
        out = out.join(t, on=key, how="left")
    return out


def aggregate_and_merge(base: DataFrame, child: DataFrame, key: str = "SK_ID_CURR", prefix: str = "BUREAU") -> DataFrame:
    """Roll a child table up per key and attach it to the base in one step."""
    return join_features(base, [rollup_features(child, key, prefix)], key)


def _label(value: str) -> str:
    return re.sub(r"[^0-9A-Za-z]+", "_", str(value)).strip("_").upper()


def category_counts(
    df: DataFrame,
    key: str,
    column: str,
    values: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Per non-null key, how many rows hold each listed value exactly: {prefix}_{VALUE}_COUNT.

    Other and missing values count nowhere; a value never seen gives 0.
    """
    require_columns(df, [key, column])
    aggs = [F.expr(f"count_if({quoted(column)} = {text_sql(v)}) AS {quoted(f'{prefix}_{_label(v)}_COUNT')}") for v in values]
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*aggs)


def with_lateness(df: DataFrame, paid: str = "DAYS_ENTRY_PAYMENT", due: str = "DAYS_INSTALMENT") -> DataFrame:
    """Add DAYS_LATE = max(paid - due, 0), NULL when either is, and IS_LATE = DAYS_LATE > 0."""
    require_columns(df, [paid, due])
    late = F.greatest(present(df, paid) - present(df, due), F.lit(0))
    days = F.when(present(df, paid).isNull() | present(df, due).isNull(), F.lit(None)).otherwise(late)
    return df.withColumn("DAYS_LATE", days).withColumn(
        "IS_LATE", F.when(F.col("DAYS_LATE") > 0, 1).when(F.col("DAYS_LATE") == 0, 0).cast("int")
    )


def late_payment_features(installments: DataFrame, key: str = "SK_ID_CURR", prefix: str = "INSTALLMENTS") -> DataFrame:
    """Statistics of days late and of the late flag per entity."""
    lat = with_lateness(installments)
    return rollup_features(lat, key, prefix, columns=["DAYS_LATE", "IS_LATE"])


def rollup_through(
    grandchild: DataFrame,
    child: DataFrame,
    child_key: str,
    key: str,
    child_prefix: str,
    prefix: str,
) -> DataFrame:
    """Carry a grandchild table up to the entity: roll up per child id, attach, roll up again.

    The grandchild is reduced to one row per child id before the join, so the join moves
    one row per child, never the raw grandchild rows. Repeated child rows count each time;
    grandchild rows of unknown children are unused.
    """
    per_child = rollup_features(grandchild, child_key, child_prefix)
    names = [c for c in per_child.columns if c != child_key]
    linked = child.select(col(key).alias(key), col(child_key).alias(child_key)).join(per_child, child_key, "left")
    return rollup_features(linked, key, prefix, columns=names)


def counts_through(
    grandchild: DataFrame,
    child: DataFrame,
    child_key: str,
    key: str,
    column: str,
    values: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Per entity, counts of each listed grandchild value over all its children.

    Counts are taken per child first, then summed per entity; entities whose children have
    no grandchild rows get 0 everywhere.
    """
    per_child = category_counts(grandchild, child_key, column, values, prefix)
    names = [c for c in per_child.columns if c != child_key]
    linked = (
        child.where(col(key).isNotNull())
        .select(col(key).alias(key), col(child_key).alias(child_key))
        .join(per_child, child_key, "left")
    )
    return linked.groupBy(key).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def feature_coverage(base: DataFrame, children: Mapping[str, DataFrame], key: str = "SK_ID_CURR") -> DataFrame:
    """Per child: base rows, base rows with children, childless rows, and orphan child keys.

    Child keys are reduced to distinct values before the semi and anti joins.
    """
    base_keys = base.select(col(key).alias(key))
    parts = []
    for name, child in children.items():
        keys = child.where(col(key).isNotNull()).select(col(key).alias(key)).distinct()
        matched = base_keys.join(keys, key, "left_semi").agg(F.count(F.lit(1)).alias("matched_rows"))
        total = base_keys.agg(F.count(F.lit(1)).alias("base_rows"))
        orphans = keys.join(base_keys.distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_keys"))
        parts.append((name, total, matched, orphans))
    out = None
    for name, total, matched, orphans in parts:
        one = (
            total.select(F.lit(name).alias("table"), "base_rows")
            .join(matched.select(F.lit(name).alias("table"), "matched_rows"), "table")
            .join(orphans.select(F.lit(name).alias("table"), "orphan_keys"), "table")
            .select(
                "table",
                "base_rows",
                "matched_rows",
                (F.col("base_rows") - F.col("matched_rows")).alias("childless_rows"),
                "orphan_keys",
            )
        )
        out = one if out is None else out.unionByName(one)
    if out is None:
        log.warning("no child tables given")
    return out
