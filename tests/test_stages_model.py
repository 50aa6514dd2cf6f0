"""Stage tables that survive restarts, decorrelation, and the risk model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loanwright.operators.decorrelate import remove_correlation
from loanwright.plans import catalog
from loanwright.plans.stages import StageStore


def test_stage_is_reused_only_for_the_same_inputs(spark, scratch):
    df = spark.range(5)
    store = StageStore(spark, os.path.join(scratch, "s"), "fp-1")
    assert not store.finished("t")
    store.write(df, "t")
    assert store.finished("t")
    assert StageStore(spark, os.path.join(scratch, "s"), "fp-1").write(spark.range(9), "t").count() == 5
    assert StageStore(spark, os.path.join(scratch, "s"), "fp-2").write(spark.range(9), "t").count() == 9


def test_overwrite_leaves_one_copy(spark, scratch):
    from loanwright.sources.tables import write_table

    path = os.path.join(scratch, "a", "b", "t")
    write_table(spark.range(4), path)
    assert write_table(spark.range(4), path).count() == 4


def test_decorrelated_features_have_equal_group_means(spark):
    rows = [("F", 1.0, 10.0), ("F", 3.0, None), ("M", 10.0, 5.0), ("M", 14.0, 7.0), ("X", 2.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    out = remove_correlation(df, "g", ["a", "b"], 1.0, keep=["g"])
    means = out.groupBy("g").agg(F.avg("a").alias("a"), F.avg("b").alias("b")).collect()
    overall = out.agg(F.avg("a"), F.avg("b")).first()
    for r in means:
        assert r.a == pytest.approx(overall[0]) and r.b == pytest.approx(overall[1])
    same = remove_correlation(df, "g", ["a", "b"], 0.0, keep=["g"]).orderBy("g", "a").collect()
    assert [x.b for x in same] == [10.0, 6.0, 5.0, 7.0, 2.0]


def test_removing_dependence_leaves_rows_of_a_group_in_their_partitions(spark):
    df = spark.range(0, 400, 1, 4).selectExpr("id", "'F' AS g", "CAST(id AS double) AS x")
    adjusted = remove_correlation(df, "g", ["x"], keep=["id"]).groupBy(F.spark_partition_id().alias("part")).count()
    assert [r["count"] for r in adjusted.collect()] == [100] * 4


def test_risk_model_beats_chance_on_held_out_rows(spark, data_root):
    from loanwright.operators.model import area_under_roc

    d = f"{data_root}/sf0.1"
    merged = catalog.merged_training(spark, d, reuse=True)
    scores = catalog.default_risk_model(spark, d)
    labelled = scores.join(merged.select("SK_ID_CURR", "TARGET").dropDuplicates(["SK_ID_CURR"]), "SK_ID_CURR")
    assert labelled.where("TARGET = 1").count() >= 100
    assert area_under_roc(labelled) >= 0.62
    assert scores.count() == scores.select("SK_ID_CURR").distinct().count()


def test_linear_dependence_on_collinear_numeric_columns_is_removed(spark):
    import numpy as np

    from loanwright.operators.decorrelate import remove_linear_dependence

    rng = np.random.default_rng(3)
    s1 = rng.normal(size=400)
    rows = [(float(a), float(2 * a), float(3 * a + rng.normal()), float(rng.normal())) for a in s1]
    df = spark.createDataFrame(rows, "s1 double, s2 double, x double, y double")
    out = remove_linear_dependence(df, ["s1", "s2"], ["x", "y"], 1.0, keep=["s1"]).toPandas()
    for f in ("x", "y"):
        assert abs(np.cov(out["s1"], out[f], bias=True)[0, 1]) < 1e-9
    same = remove_linear_dependence(df, ["s1", "s2"], ["x"], 0.0).toPandas()
    assert np.allclose(same["x"], [r[2] for r in rows])
