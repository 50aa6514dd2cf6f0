"""Inferred schemas, validation anomalies, profiles, histograms and drift."""

from __future__ import annotations

import pytest

from loanwright.operators import  schema


def test_domains_stop_at_the_limit(spark):
    rows = [(f"v{i:03d}", f"w{i % 100:03d}", i % 2) for i in range(101)]
    df = spark.createDataFrame(rows, "many string, few string, flag int")
    rules = {r.column: r for r in schema.infer_rules(df)}
    assert rules["many"].domain is None
    assert rules["few"].domain == tuple(sorted({f"w{i:03d}" for i in range(100)}))
    assert rules["flag"].is_boolean and rules["flag"].required


def test_each_anomaly_kind_once(spark):
    train = spark.createDataFrame([(1, "a", 0, 1.5), (2, "b", 1, 2.5)], "id long, cat string, flag int, x double")
    test = spark.createDataFrame([(None, "c", "1", 7)], "id long, cat string, flag string, extra int")
    got = {(r.column, r.kind): r.affected_rows for r in schema.validate(test, schema.infer_schema(train)).collect()}
    assert got == {
        ("extra", "new_column"): 1,
        ("x", "missing_column"): 1,
        ("flag", "type_mismatch"): 1,
        ("id", "missing_values"): 1,
        ("cat", "unexpected_values"): 1,
    }


def test_int_data_fits_a_float_column(spark):
    train = spark.createDataFrame([(1.5,)], "x double")
    test = spark.createDataFrame([(2,)], "x int")
    assert schema.validate(test, schema.infer_schema(train)).count() == 0


def test_table_passes_its_own_schema(spark, sf01):
    df = spark.read.parquet(f"{sf01}/application_train.parquet")
    assert schema.validate(df, schema.infer_schema(df)).count() == 0


def test_anomaly_report_joins_kinds(spark):
    rows = spark.createDataFrame(
        [("a", "type_mismatch", 1, "t"), ("a", "missing_values", 2, "m")], schema.ANOMALY_SCHEMA
    )
    r = schema.anomaly_report(rows).first()
    assert r.kinds == "missing_values, type_mismatch"
