"""Sliced accuracy and false-positive rate: rates, gaps, flags and failures."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from loanwright.operators import metrics


def scored(spark, rows):
    return spark.createDataFrame(rows, "TARGET int, PREDICTION int, CODE_GENDER string")


def audit_rows(df, **kw):
    return {(r.is_overall, r.group): r for r in metrics.audit(df, **kw).collect()}


def test_group_without_negatives_has_rate_zero(spark):
    df = scored(spark, [(1, 1, "F"), (1, 0, "F"), (0, 1, "M"), (0, 0, "M")])
    got = audit_rows(df)
    assert got[(False, "F")].false_positive_rate == 0.0
    assert got[(False, "M")].false_positive_rate == 0.5
    assert got[(True, None)].n == 4
    assert got[(True, None)].false_positive_rate_gap == 0.5


def test_single_group_has_no_gap(spark):
    got = audit_rows(scored(spark, [(1, 1, "F"), (0, 1, "F")]))
    assert got[(False, "F")].accuracy_gap == 0.0 and not got[(False, "F")].accuracy_flag


def test_gap_equal_to_threshold_is_not_flagged(spark):
    df = scored(spark, [(1, 1, "F"), (1, 1, "F"), (1, 1, "M"), (1, 0, "M")])
    got = audit_rows(df, threshold=0.5)
    assert got[(True, None)].accuracy_gap == 0.5 and not got[(True, None)].accuracy_flag
    assert audit_rows(df, threshold=0.49)[(True, None)].accuracy_flag


def test_small_groups_can_be_left_out_of_the_gap(spark):
    rows = [(0, 0, "F")] * 3 + [(0, 1, "M")] * 3 + [(1, 0, "XNA")]
    df = scored(spark, rows)
    assert audit_rows(df)[(True, None)].accuracy_gap == 1.0
    assert audit_rows(df, min_group_size=2)[(True, None)].accuracy_gap == 1.0
    d = {r.metric: r for r in metrics.disparity(df, min_group_size=2).collect()}
    assert d["false_positive_rate"].gap == 1.0


def test_non_binary_labels_fail(spark):
    with pytest.raises(Exception, match="0 or 1"):
        metrics.audit(scored(spark, [(2, 1, "F")])).collect()


def test_missing_column_fails(spark):
    with pytest.raises(ValueError):
        metrics.audit(scored(spark, [(1, 1, "F")]).drop("CODE_GENDER"))


def test_baseline_predictions_follow_md5_and_ignore_partitioning(spark):
    df = spark.createDataFrame([(k,) for k in range(100000, 100300)], "SK_ID_CURR bigint")
    a = {r.SK_ID_CURR: r.PREDICTION for r in metrics.with_baseline_predictions(df).collect()}
    b = {r.SK_ID_CURR: r.PREDICTION for r in metrics.with_baseline_predictions(df.repartition(9)).collect()}
    assert a == b
    for k, p in a.items():
        assert p == (1 if hashlib.md5(f"42:{k}".encode()).hexdigest()[0] >= "8" else 0)
    kept = metrics.with_baseline_predictions(df.withColumn("PREDICTION", F.lit(7)))
    assert {r.PREDICTION for r in kept.collect()} == {7}


def test_first_arrival_wins(spark):
    ev = spark.createDataFrame(
        [(1, "2026-01-02 00:00:00", 0.2), (1, "2026-01-01 00:00:00", 0.1), (2, "2026-01-01 00:00:00", 0.5)],
        "score_id bigint, ingested_at string, SCORE double",
    ).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    got = {r.score_id: r.SCORE for r in metrics.first_arrivals(ev).collect()}
    assert got == {1: 0.1, 2: 0.5}


def test_week_starts_on_monday_utc(spark):
    df = spark.createDataFrame([("2026-01-04 23:59:59",), ("2026-01-05 00:00:00",)], "t string")
    got = [r[0].isoformat() for r in df.select(metrics.week_start(F.to_timestamp("t"))).collect()]
    assert got == ["2025-12-29T00:00:00", "2026-01-05T00:00:00"]
