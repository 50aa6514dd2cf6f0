"""Composite jobs: the daily clean, roll-up, merge and audit run, and the schema check.

Each job is a handful of lazy plans, each stored as a stage table. The cleaning step and the
three child roll-ups do not depend on each other, so they are submitted together and Spark
runs their jobs side by side; every one of them is data-parallel on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from loanwright.functions.columns import log, require_columns
from loanwright.operators.clean import EMPLOYMENT_SENTINELS, count_sentinels, null_sentinels
from loanwright.operators.metrics import audit, with_baseline_predictions
from loanwright.operators.profile import profile_numeric, profile_strings
from loanwright.operators.rollup import join_features, rollup_features
from loanwright.operators.schema import ANOMALY_SCHEMA, infer_schema, validate
from loanwright.plans.stages import StageStore
from loanwright.sources.drops import cast_texts, drop_records, repeated_drops, select_drops
from loanwright.sources.tables import read_table, write_table

KEY = "SK_ID_CURR"


@dataclass(frozen=True)
class Child:
    """A child table to roll up: its stage name, where it is read from, and its prefix."""

    stage: str
    path: str
    prefix: str


def credit_children(tables_dir: str) -> list[Child]:
    """The three child tables of the credit data, in merge order."""
    return [
        Child("bureau_features", f"{tables_dir}/bureau_credits.parquet", "BUREAU"),
        Child("previous_application_features", f"{tables_dir}/prev_applications.parquet", "PREV_APP"),
        Child("installment_features", f"{tables_dir}/installments_payments.parquet", "INSTALLMENTS"),
    ]


def clean_applications(df: DataFrame, sentinels: Mapping[str, object] = EMPLOYMENT_SENTINELS) -> DataFrame:
    return null_sentinels(df, sentinels)


def clean_job(
    spark: SparkSession,
    source: str,
    target: str,
    sentinels: Mapping[str, object] = EMPLOYMENT_SENTINELS,
    store: StageStore | None = None,
) -> DataFrame:
    """Read the applications, null the sentinels, store the cleaned table; read it back.

    An absent input fails before anything is written. The number of replaced values is
    counted (a scan of the sentinel columns only) and logged; a stage that is reused is not
    counted again.
    """
    df = read_table(spark, source)
    if store is not None and store.finished(target):
        return store.read(target)
    # Not by DataFrame.observe: Spark 4.1's session cannot be serialised after that, which breaks Spark ML.
    replaced = {(r["column"], r["sentinel"]): r["replaced"] for r in count_sentinels(df, sentinels).collect()}
    log.info("sentinel values replaced: %s", replaced)
    cleaned = clean_applications(df, sentinels)
    return store.write(cleaned, target, KEY) if store is not None else write_table(cleaned, target)


def child_features(spark: SparkSession, child: Child, key: str = KEY, strict: bool = False) -> DataFrame | None:
    """Roll one child table up per key; an absent table is skipped with a warning.

    Only a path that does not exist counts as absent; any other read error is raised."""
    try:
        df = read_table(spark, child.path)
    except AnalysisException as e:
        if strict or e.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("child table %s is absent; its features are skipped", child.path)
        return None
    return rollup_features(df, key, child.prefix)


def base_keys(spark: SparkSession, key: str) -> DataFrame:
    """A feature table without rows or features."""
    return spark.createDataFrame([], f"{key} bigint")


def build_features(
    spark: SparkSession,
    store: StageStore,
    base: DataFrame | Callable[[], DataFrame],
    children: Sequence[Child],
    key: str = KEY,
    merged_stage: str = "merged_features",
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Store each child's feature table, then the base joined to all of them.

    `base` may be a function that builds (and stores) the base table; it then runs side by
    side with the child roll-ups, since neither needs the other. Tables stored by key lie in
    matching buckets, so the merge shuffles none of them again.
    """
    plans = [(c.stage, child_features(spark, c, key, strict)) for c in children]
    for name in [name for name, p in plans if p is None]:
        # Features of an earlier day must not pass for today's.
        store.write(base_keys(spark, key), name, key)
    plans = [(name, p) for name, p in plans if p is not None]
    with ThreadPoolExecutor(max_workers=len(plans) + 1) as pool:
        base_future = pool.submit(base) if callable(base) else None
        futures = [(name, pool.submit(store.write, p, name, key)) for name, p in plans]
        stored = {name: f.result() for name, f in futures}
        base_df = base_future.result() if base_future is not None else base
    merged = store.write(join_features(base_df, list(stored.values()), key), merged_stage)
    return {**stored, merged_stage: merged}


def feature_audit_job(
    spark: SparkSession,
    train_path: str,
    children: Sequence[Child],
    store: StageStore,
    key: str = KEY,
    seed: int = 42,
    threshold: float = 0.05,
    min_group_size: int = 1,
) -> DataFrame:
    """Clean, roll up the children, merge, add baseline predictions and audit by gender.

    Writes five stage tables (cleaned applications, three feature tables, merged table)
    and returns the audit rows.
    """
    tables = build_features(
        spark, store, lambda: clean_job(spark, train_path, "cleaned_applications", store=store), children, key
    )
    merged = tables["merged_features"]
    scored = with_baseline_predictions(merged, key, seed)
    require_columns(scored, ["TARGET", "PREDICTION", "CODE_GENDER"], "merged table")
    return audit(scored, "CODE_GENDER", "TARGET", "PREDICTION", threshold, min_group_size)


def _delivered(drops: DataFrame, schema: StructType, store: StageStore, key: str, label: str) -> DataFrame:
    """Records of all drops as `record`, a struct of the schema's columns, with path, _line and modification_time.

    Files delivered before under another name are skipped. Stores the records as delivered, and
    apart those whose key is no whole number or whose label is not 0 or 1, which are left out.
    """
    fresh = drops.join(repeated_drops(drops).select("path"), "path", "left_anti")
    texts, _ = drop_records(select_drops(fresh), line_no="_line")
    for name in {key, label} - set(texts.columns):
        texts = texts.withColumn(name, F.lit(None).cast("string"))
    texts = store.write(texts, "delivered_records")
    fit = {f.name: c for f, c in zip(schema.fields, cast_texts(texts, schema))}
    good = fit[key].isNotNull() & F.coalesce(fit[label].isin(0, 1), F.lit(False))
    store.write(texts.where(~good), "quarantined_records")

    record = F.struct(*fit.values()).alias("record")
    times = fresh.select("path", "modification_time")
    return texts.where(good).select("path", "_line", record).join(times, "path")


def refresh_training_set(
    base: DataFrame, drops: DataFrame, store: StageStore, key: str = KEY, label: str = "TARGET", stage: str = "training_set"
) -> DataFrame:
    """Add newly delivered labelled applications to a training table, each applicant once.

    drops: path, modification_time and content of all deliveries. Files delivered before under
    another name are skipped. An applicant of the base table keeps the row there; any other one
    takes the last record of the latest file (equal times: greatest path). Columns are matched
    by name; those the base lacks are ignored, and a value that does not fit its column's type
    is null. A record whose key is no whole number or whose label is not 0 or 1 is set aside.

    Stores the records as delivered, those set aside (with path and line), and the training
    table, which is returned.
    """
    dated = _delivered(drops, base.schema, store, key, label)
    latest = dated.groupBy(F.col("record")[key].alias("_key")).agg(F.max(F.struct("modification_time", "path", "_line", "record")).alias("last"))
    added = latest.select("last.record.*").join(base.select(key), key, "left_anti").select(*base.columns)
    return store.write(base.dropDuplicates([key]).unionByName(added), stage, key)


def record_history(drops: DataFrame, schema: StructType, store: StageStore, key: str = KEY, label: str = "TARGET") -> DataFrame:
    """Every version of each applicant's record with the time it was valid, stored.

    Of an applicant's records of one delivery time the last counts (by path, then line). One that
    equals the record before it starts no new version; values that return after a change do.
    valid_to is when the next version starts, null for the newest. Records are read, and set
    aside, as in `refresh_training_set`.
    """
    dated = _delivered(drops, schema, store, key, label)
    last = dated.groupBy(F.col("record")[key].alias("_key"), "modification_time").agg(F.max_by("record", F.struct("path", "_line")).alias("record"))
    order = Window.partitionBy("_key").orderBy("modification_time")
    changed = last.withColumn("before", F.lag("record").over(order)).where("NOT (record <=> before)")
    versions = changed.withColumn("valid_to", F.lead("modification_time").over(order))
    values = [F.col("record")[c].alias(c) for c in schema.names if c != key]
    history = versions.select(F.col("_key").alias(key), F.col("modification_time").alias("valid_from"), "valid_to", *values)
    return store.write(history, "record_history", key)


def schema_check_job(
    spark: SparkSession,
    train: DataFrame,
    store: StageStore,
    test: DataFrame | None = None,
) -> DataFrame:
    """Profile the training table, infer and store its schema, then validate the test table.

    Without a test table the job stops after inference and returns no anomalies.
    """
    store.write(profile_numeric(train), "training_numeric_profile")
    store.write(profile_strings(train), "training_string_profile")
    schema = store.write(infer_schema(train), "training_schema")
    if test is None:
        return spark.createDataFrame([], ANOMALY_SCHEMA)
    store.write(profile_numeric(test), "test_numeric_profile")
    store.write(profile_strings(test), "test_string_profile")
    return validate(test, schema)
