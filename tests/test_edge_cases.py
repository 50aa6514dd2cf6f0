"""Inputs that once gave a wrong or silent result, and the newer credit queries."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from loanwright.operators import metrics, schema
from loanwright.plans import catalog
from loanwright.plans.jobs import Child, build_features
from loanwright.plans.stages import StageStore
from loanwright.sources import drops, tables, unpack


def drop(spark, path: str, content: bytes):
    return spark.createDataFrame([(path, content)], "path string, content binary")


def test_whole_number_too_long_for_bigint_raises(spark):
    with pytest.raises(ValueError, match="column ID"):
        drops.read_drops(drop(spark, "a.csv", b"ID,X\n12345678901234567890123,1\n"))


def test_bytes_that_are_not_utf8_raise_with_their_path(spark):
    with pytest.raises(Exception, match="odd/a.csv is not UTF-8"):
        drops.read_drops(drop(spark, "odd/a.csv", b"ID\n1\n\xff\n")).collect()


def test_fixed_schema_takes_only_plain_numbers(spark):
    content = b"A,B\n1d, 5 \n7,1e2\n99999999999999999999,.5\n"
    rows = drops.read_drops_as(drop(spark, "a.csv", content), "path string, A bigint, B double").collect()
    assert {(r.A, r.B) for r in rows} == {(None, None), (7, 100.0), (None, 0.5)}


def test_archive_lines_come_before_the_member_is_read(monkeypatch):
    """A generated member of 60 MB: the first line needs a small part of it only."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("t.csv", b"a,b\n" + b"1,2\n" * 15_000_000)
    taken = []
    inner = zipfile.ZipExtFile.read1
    monkeypatch.setattr(zipfile.ZipExtFile, "read1", lambda self, n: taken.append(n) or inner(self, n))
    assert next(unpack.open_text("x.zip", buffer.getvalue(), "t.csv")) == "a,b"
    assert len(taken) < 3


def test_accuracy_without_events_is_null(spark):
    scored = spark.createDataFrame([], "g string, TARGET int, PREDICTION int")
    counts = scored.agg(*[F.lit(0).cast("bigint").alias(c) for c in ("n", "correct", "negatives", "false_positives", "invalid")])
    row = metrics.rates(counts).first()
    assert (row.accuracy, row.false_positive_rate) == (None, 0.0)


def test_string_column_without_values_has_an_empty_domain(spark):
    train = spark.createDataFrame([(1, None), (2, None)], "a int, s string")
    rules = {r.column: r for r in schema.infer_schema(train).collect()}
    assert rules["s"].domain == [] and rules["a"].domain is None
    found = schema.validate(spark.createDataFrame([(1, "new")], "a int, s string"), schema.infer_schema(train)).collect()
    assert [(r.column, r.kind) for r in found] == [("s", "unexpected_values")]


def test_utc_day_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = spark.sql("SELECT timestamp'2026-01-05 01:00:00Z' AS t").select(metrics.utc_day(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == dt.date(2026, 1, 5)


def test_csv_under_another_extension_is_read_as_csv(spark, scratch):
    with open(f"{scratch}/x.dat", "w") as file:
        file.write("id,v\n1,NA\n2,2.5\n")
    assert [tuple(r) for r in tables.read_table(spark, f"{scratch}/x.dat").collect()] == [(1, None), (2, 2.5)]


def test_absent_child_leaves_no_features_of_an_earlier_day(spark, scratch):
    base = spark.createDataFrame([(1,)], "SK_ID_CURR bigint")
    spark.createDataFrame([(1, 5.0)], "SK_ID_CURR bigint, V double").write.parquet(f"{scratch}/child.parquet")
    for path, columns in ((f"{scratch}/child.parquet", 6), (f"{scratch}/gone.parquet", 1)):
        store = StageStore(spark, f"{scratch}/store")
        out = build_features(spark, store, base, [Child("child_features", path, "C")])
        assert len(out["merged_features"].columns) == columns
    assert store.read("child_features").count() == 0


def test_credit_type_counts(spark, sf01):
    rows = catalog.bureau_credit_type_counts(spark, sf01)
    known = catalog.table(spark, sf01, "bureau_credits").where(F.col("SK_ID_CURR").isNotNull() & F.col("CREDIT_TYPE").isin(catalog.CREDIT_TYPES))
    assert sum(v for r in rows.collect() for v in tuple(r)[1:]) == known.count()


def test_clean_features_drop_the_marker_only(spark, sf01):
    clean = catalog.previous_application_clean_features(spark, sf01)
    plain = catalog.previous_application_features(spark, sf01)
    same = [c for c in plain.columns if not any(d in c for d in ("FIRST_DUE", "LAST_DUE", "TERMINATION"))]
    assert clean.columns == plain.columns and clean.select(same).exceptAll(plain.select(same)).isEmpty()
    assert clean.where("PREV_APP_DAYS_FIRST_DUE_MAX = 365243").isEmpty() and not plain.where("PREV_APP_DAYS_FIRST_DUE_MAX = 365243").isEmpty()


def test_calibration_bins(spark):
    monday, at = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 7)
    scored = [(1, 1, 0.3), (2, 1, 1.0), (3, 2, 0.95), (4, 9, 0.5), (5, 1, None), (6, 2, 0.29999)]
    scores = spark.createDataFrame([(i, k, "v", at, s, at) for i, k, s in scored] + [(1, 1, "v", at, 0.9, at + dt.timedelta(1))],
                                   "score_id int, SK_ID_CURR int, model_version string, scored_at timestamp, SCORE double, ingested_at timestamp")
    people = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "SK_ID_CURR int, TARGET int")
    rows = sorted(tuple(r) for r in metrics.calibration_by_week(scores, people).collect())
    assert rows == [("v", monday, 3, 1, 0.29999, 0.0), ("v", monday, 4, 1, 0.3, 1.0), ("v", monday, 10, 2, 0.975, 0.5)]
