"""Sentinel cleaning and imputation on small hand-built tables."""

from __future__ import annotations

import math

import pytest

from loanwright.operators import clean, impute


@pytest.fixture()
def sentinel_rows(spark):
    """The sentinel beside null, its neighbours, its negative, and the same number elsewhere."""
    days = [365243, None, 365242, 365244, -365243, 0, 365243]
    return spark.createDataFrame([(i, d, 365243) for i, d in enumerate(days)], "id int, DAYS_EMPLOYED bigint, AMT_INCOME_TOTAL bigint")


def test_sentinels_become_null_and_nothing_else_changes(sentinel_rows):
    out = clean.null_sentinels(sentinel_rows, clean.EMPLOYMENT_SENTINELS)
    assert out.schema == sentinel_rows.schema
    assert [r.DAYS_EMPLOYED for r in out.orderBy("id").collect()] == [None, None, 365242, 365244, -365243, 0, None]
    assert {r.AMT_INCOME_TOTAL for r in out.collect()} == {365243}


def test_absent_sentinel_column_passes_through(sentinel_rows):
    out = clean.null_sentinels(sentinel_rows.drop("DAYS_EMPLOYED"), clean.EMPLOYMENT_SENTINELS)
    assert out.collect() == sentinel_rows.drop("DAYS_EMPLOYED").collect()


def test_sentinel_on_text_column_matches_in_its_type(spark):
    df = spark.createDataFrame([("abc",), ("365243",)], "DAYS_EMPLOYED string")
    out = clean.null_sentinels(df, clean.EMPLOYMENT_SENTINELS).collect()
    assert [r[0] for r in out] == ["abc", None]


def test_sentinel_count_reports_zero_as_a_row(sentinel_rows):
    got = clean.count_sentinels(sentinel_rows, {"DAYS_EMPLOYED": [365243, 7]}).collect()
    assert sorted((r.sentinel, r.replaced) for r in got) == [(7, 0), (365243, 2)]


def test_empty_columns_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, float("nan"), "x")], "a long, b double, c string")
    assert [r[0] for r in clean.empty_columns(df).collect()] == ["b"]


@pytest.fixture()
def gappy(spark):
    """An odd and an even number of values, negative ones, a clear mode, and an empty column."""
    rows = [(-5.0, None, "late", None), (None, 8.0, "late", None), (2.0, -8.0, None, None), (100.0, None, "", None)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, odd double, even double, word string, nothing double")


def test_medians_interpolate_and_modes_fill(gappy):
    out = impute.impute(gappy).orderBy("id").collect()
    assert [r.odd for r in out] == [-5.0, 2.0, 2.0, 100.0]
    assert [r.even for r in out] == [0.0, 8.0, -8.0, 0.0]
    assert [r.word for r in out] == ["late", "late", "late", ""]
    assert {r.nothing for r in out} == {None}


def test_integer_column_is_widened_when_filled(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    out = impute.impute(df)
    assert out.schema["v"].dataType.simpleString() == "double"
    assert sorted(r.v for r in out.collect()) == [1.0, 1.5, 2.0]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert [r.v for r in impute.impute(df).collect()][-1] == "a"


def test_imputing_twice_changes_nothing(gappy):
    once = impute.impute(gappy)
    assert sorted(once.collect()) == sorted(impute.impute(once).collect())


def test_fills_apply_to_another_table(spark, gappy):
    fills = impute.fit_fills(gappy, exclude=["id"])
    other = spark.createDataFrame([(None, None, 7.5, None, None)], gappy.schema)
    assert tuple(impute.apply_fills(other, fills).first()) == (None, 2.0, 7.5, "late", None)


def test_integer_without_gaps_keeps_type_when_fills_applied(spark):
    train = spark.createDataFrame([(1,), (3,), (None,)], "v int")
    test = spark.createDataFrame([(5,), (6,)], "v int")
    out = impute.apply_fills(test, impute.fit_fills(train))
    assert out.schema["v"].dataType.simpleString() == "int"


def test_nan_is_filled_like_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "v double")
    vals = [r.v for r in impute.impute(df).collect()]
    assert not any(math.isnan(v) for v in vals) and sorted(vals) == [1.0, 2.0, 3.0]


def test_column_modes_report_counts_and_empty_columns(spark):
    df = spark.createDataFrame([("x", None), ("y", None), ("x", None)], "a string, b string")
    got = {r.column: (r.mode, r.mode_count) for r in impute.column_modes(df).collect()}
    assert got == {"a": ("x", 2), "b": (None, None)}
