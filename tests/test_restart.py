"""A daily run stopped part-way and started again ends with the tables of one clean run."""

from __future__ import annotations

import os

import pytest

from loanwright.operators.rollup import join_features
from loanwright.plans import catalog, jobs
from loanwright.plans.stages import StageStore, input_fingerprint

STAGES = ["cleaned_applications", "bureau_features", "previous_application_features", "installment_features", "merged_features"]


def run(spark, d, store):
    return jobs.feature_audit_job(spark, f"{d}/application_train.parquet", jobs.credit_children(d), store)


def snapshot(store):
    return {name: sorted(store.read(name).collect(), key=repr) for name in STAGES}


def test_restart_after_a_stop_rebuilds_only_what_is_unfinished(spark, data_root, scratch):
    d = f"{data_root}/odd"
    inputs = [f"{d}/{t}.parquet" for t in ("application_train", "bureau_credits", "prev_applications", "installments_payments")]
    root = os.path.join(scratch, "daily")
    first = sorted(run(spark, d, StageStore(spark, root, input_fingerprint(spark, inputs))).collect(), key=repr)
    clean = snapshot(StageStore(spark, root))

    # Yesterday's input gave another table, and today's attempt to replace it stopped half-way:
    # part of the rows lie in a new folder, but the journal does not name it.
    old = StageStore(spark, root, "yesterday")
    yesterday = old.write(spark.range(2).withColumnRenamed("id", "SK_ID_CURR"), "installment_features", "SK_ID_CURR")
    yesterday.limit(1).write.parquet(os.path.join(root, "installment_features", "stopped"))
    assert StageStore(spark, root).read("installment_features").count() == 2

    again = sorted(run(spark, d, StageStore(spark, root, input_fingerprint(spark, inputs))).collect(), key=repr)
    assert again == first
    assert snapshot(StageStore(spark, root)) == clean


def test_new_inputs_rebuild_every_stage(spark, data_root, scratch):
    root = os.path.join(scratch, "daily")
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    names = ("application_train", "bureau_credits", "prev_applications", "installments_payments")
    run(spark, odd, StageStore(spark, root, input_fingerprint(spark, [f"{odd}/{t}.parquet" for t in names])))
    store = StageStore(spark, root, input_fingerprint(spark, [f"{small}/{t}.parquet" for t in names]))
    assert not any(store.finished(n) for n in STAGES)
    run(spark, small, store)
    base = spark.read.parquet(f"{small}/application_train.parquet").count()
    assert store.read("merged_features").count() == base


def test_absent_child_is_skipped_and_absent_base_fails(spark, data_root, scratch):
    from pyspark.errors import AnalysisException

    d = f"{data_root}/sf0.001"
    children = jobs.credit_children(d)
    gone = jobs.Child("bureau_features", os.path.join(scratch, "no_such_table.parquet"), "BUREAU")
    store = StageStore(spark, os.path.join(scratch, "partial"))
    base = spark.read.parquet(f"{d}/application_train.parquet")
    tables = jobs.build_features(spark, store, base, [gone, *children[1:]])
    assert "bureau_features" not in tables
    assert not any(c.startswith("BUREAU_") for c in tables["merged_features"].columns)
    target = os.path.join(scratch, "cleaned")
    with pytest.raises(AnalysisException):
        jobs.clean_job(spark, os.path.join(scratch, "absent.parquet"), target)
    assert not os.path.exists(target)


def test_reader_keeps_the_old_table_while_a_write_fails(spark, scratch):
    store = StageStore(spark, os.path.join(scratch, "s"))
    store.write(spark.range(5), "t")
    broken = spark.range(100).selectExpr("IF(id = 99, raise_error('stopped'), id) AS id")
    for key in (None, "id"):
        with pytest.raises(Exception, match="stopped"):
            store.write(broken, "t", key)
        assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_restart_without_a_child_table(spark, data_root, scratch):
    d = os.path.join(scratch, "tables")
    for name in ("application_train", "bureau_credits", "prev_applications"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{d}/{name}.parquet")
    first = catalog.feature_job_restart(spark, d).collect()
    assert sorted(first, key=repr) == sorted(catalog.feature_audit_job(spark, d).collect(), key=repr)
    assert catalog.installment_features(spark, d).columns == ["SK_ID_CURR"]
    spark.read.parquet(f"{data_root}/sf0.001/installments_payments.parquet").write.parquet(f"{d}/installments_payments.parquet")
    catalog.feature_job_restart(spark, d)
    store = StageStore(spark, catalog.work_dir(spark, d, "feature_job_restart"))
    assert len(store.read("installment_features").columns) > 1


def test_merge_does_not_shuffle_stored_features(spark, scratch):
    store = StageStore(spark, os.path.join(scratch, "s"))
    for name in ("base", "a", "b"):
        store.write(spark.range(1000).selectExpr("id AS k", f"id % 7 AS {name}"), name, "k")
    # A new session has to learn the buckets from the journal.
    for name in ("base", "a", "b"):
        spark.sql(f"DROP TABLE stage_{os.path.basename(store.path(name))}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = join_features(store.read("base"), [store.read("a"), store.read("b")], "k")
        assert merged.count() == 1000
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
