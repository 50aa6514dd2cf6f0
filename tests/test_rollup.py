"""Roll-ups and feature joins on a small bureau fixture and its edge cases."""

from __future__ import annotations

import pytest

from loanwright.operators import rollup


@pytest.fixture()
def base(spark):
    return spark.createDataFrame([(7, "x"), (8, "y"), (7, "z")], "SK_ID_CURR bigint, NOTE string")


@pytest.fixture()
def bureau(spark):
    """Applicant 7 has three credits, one a repeat; 9 is in no base table; one row lacks its key."""
    rows = [(7, 70, -3, 0.5, "a"), (7, 71, 4, None, "b"), (7, 71, 4, None, "b"), (9, 90, -1, 2.0, "a"), (None, 99, 5, 9.0, "a")]
    return spark.createDataFrame(rows, "SK_ID_CURR bigint, SK_ID_BUREAU bigint, AGE bigint, DEBT double, STATE string")


def test_aggregate_and_merge(base, bureau):
    out = rollup.aggregate_and_merge(base, bureau, "SK_ID_CURR", "B")
    stats = ("MEAN", "SUM", "MAX", "MIN", "COUNT")
    assert out.columns == ["SK_ID_CURR", "NOTE"] + [f"B_{c}_{s}" for c in ("AGE", "DEBT") for s in stats]
    rows = {r.NOTE: tuple(r)[2:] for r in out.collect()}
    assert rows["x"] == rows["z"] == (5 / 3, 5, 4, -3, 3, 0.5, 0.5, 0.5, 0.5, 1)
    assert rows["y"] == (None,) * 10


def test_edge_groups(spark):
    child = spark.createDataFrame(
        [(1, None, float("nan"), True), (1, None, 2.0, False), (None, 5, 1.0, True), (2, 3, None, True)],
        "SK_ID_CURR bigint, A bigint, B double, FLAG boolean",
    )
    out = {r.SK_ID_CURR: r for r in rollup.rollup_features(child, "SK_ID_CURR", "P").collect()}
    assert set(out) == {1, 2}
    assert (out[1].P_A_SUM, out[1].P_A_COUNT, out[1].P_A_MAX, out[1].P_A_MEAN) == (0, 0, None, None)
    assert (out[1].P_B_SUM, out[1].P_B_COUNT, out[1].P_B_MAX) == (2.0, 1, 2.0)
    assert not any("FLAG" in c for c in rollup.rollup_features(child, "SK_ID_CURR", "P").columns)


def test_join_keeps_every_base_row_and_nulls_for_childless(spark, bureau):
    base = spark.createDataFrame([(7,), (7,), (1,)], "SK_ID_CURR bigint")
    out = rollup.join_features(base, [rollup.rollup_features(bureau, "SK_ID_CURR", "BUREAU")])
    rows = out.collect()
    assert len(rows) == 3
    lonely = [r for r in rows if r.SK_ID_CURR == 1][0]
    assert all(v is None for k, v in lonely.asDict().items() if k != "SK_ID_CURR")


def test_name_clash_is_an_error(base, bureau):
    feats = rollup.rollup_features(bureau, "SK_ID_CURR", "BUREAU")
    with pytest.raises(ValueError):
        rollup.join_features(base, [feats, feats])


def test_results_ignore_partitioning(bureau):
    a = sorted(rollup.rollup_features(bureau, "SK_ID_CURR", "B").collect())
    b = sorted(rollup.rollup_features(bureau.repartition(7), "SK_ID_CURR", "B").collect())
    assert a == b


def test_rollup_through_grandchild(spark, bureau):
    balance = spark.createDataFrame([(70, 0), (70, -1), (5, -3)], "SK_ID_BUREAU bigint, MONTHS_BALANCE int")
    out = {r.SK_ID_CURR: r for r in rollup.rollup_through(balance, bureau, "SK_ID_BUREAU", "SK_ID_CURR", "BB", "B").collect()}
    assert (out[7].B_BB_MONTHS_BALANCE_COUNT_SUM, out[7].B_BB_MONTHS_BALANCE_MIN_MIN) == (2, -1)
    assert out[9].B_BB_MONTHS_BALANCE_COUNT_SUM == 0


def test_lateness_and_counts(spark):
    pay = spark.createDataFrame([(1, 10.0, 12.0), (1, 10.0, 9.0), (1, None, 3.0)], "SK_ID_CURR bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    r = rollup.late_payment_features(pay).first()
    assert (r.INSTALLMENTS_DAYS_LATE_SUM, r.INSTALLMENTS_DAYS_LATE_COUNT, r.INSTALLMENTS_IS_LATE_SUM, r.INSTALLMENTS_IS_LATE_MEAN) == (2.0, 2, 1, 0.5)
    st = spark.createDataFrame([(1, "Approved"), (1, "approved"), (None, "Refused")], "SK_ID_CURR bigint, S string")
    c = rollup.category_counts(st, "SK_ID_CURR", "S", ["Approved", "Refused"], "P").collect()
    assert [(x.P_APPROVED_COUNT, x.P_REFUSED_COUNT) for x in c] == [(1, 0)]
