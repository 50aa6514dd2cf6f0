"""Raw CSV and zip drops: null tokens, quoting, line ends, short records and typing."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from loanwright.sources import drops

# Made-up drop files for the test: a header, then records with the awkward cases.
CSV_A = (
    'ID,AMOUNT,NOTE,EMPTY,CODE\r\n'
    '1,10.5,"plain",,007\r\n'
    '2,NA,"with ""quotes"", and comma",NULL,010\r\n'
    '3,7, padded ,,\r\n'
    '4,1e3\r\n'
).encode()
CSV_B = "ID,AMOUNT,NOTE,EMPTY,CODE\n5,<NA>,ünïcode,n/a,12\n".encode()


def zipped(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def drop_table(spark):
    now = dt.datetime(2026, 1, 1)
    rows = [
        ("landing/a.zip", now, 0, zipped({"application_train.csv": CSV_A, "notes.csv": b"x,y\n1,2\n"})),
        ("landing/b.zip", now, 0, zipped({"application_train.csv": CSV_B, "sample_submission.csv": b""})),
        ("landing/c.zip", now, 0, zipped({"other.csv": b"a\n1\n"})),
        ("landing/d.csv", now, 0, CSV_B),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_archives_give_wanted_rows_of_every_archive(spark):
    out = drops.read_drops(drop_table(spark), kinds=["zip"])
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"path": "string", "ID": "bigint", "AMOUNT": "double", "NOTE": "string", "EMPTY": "double", "CODE": "bigint"}
    rows = {r.ID: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].AMOUNT is None and rows[2].NOTE == 'with "quotes", and comma'
    assert rows[3].NOTE == " padded " and rows[3].CODE is None
    assert rows[1].CODE == 7 and rows[4].AMOUNT == 1000.0 and rows[4].NOTE is None
    assert rows[5].NOTE == "ünïcode" and rows[5].path == "landing/b.zip"


def test_csv_drops_alone(spark):
    out = drops.read_drops(drop_table(spark), kinds=["csv"]).collect()
    assert [(r.path, r.ID, r.CODE) for r in out] == [("landing/d.csv", 5, 12)]


def test_members_are_listed_with_sizes(spark):
    got = {(r.path, r.member): (r.size, r.wanted) for r in drops.archive_members(drop_table(spark)).collect()}
    assert got[("landing/a.zip", "application_train.csv")] == (len(CSV_A), True)
    assert got[("landing/b.zip", "sample_submission.csv")] == (0, False)
    assert ("landing/c.zip", "other.csv") in got


def test_column_types_and_fixed_schema(spark):
    types = {r.column: (r.position, r.type) for r in drops.drop_column_types(drop_table(spark)).collect()}
    assert types["CODE"] == (5, "bigint") and types["NOTE"] == (3, "string")
    fixed = drops.read_drops_as(drop_table(spark), "path string, ID int, NOTE double")
    assert {r.ID: r.NOTE for r in fixed.collect()} == {1: None, 2: None, 3: None, 4: None, 5: None}


def test_no_files_gives_the_documented_layout(spark):
    empty = drop_table(spark).where("false")
    out = drops.read_drops(empty)
    assert out.count() == 0 and out.columns[:2] == ["path", "SK_ID_CURR"]


def test_load_table_reads_csv_files_by_value(spark, scratch):
    import os

    from loanwright.sources.tables import read_table

    path = os.path.join(scratch, "stage.csv")
    with open(path, "wb") as fh:
        fh.write(CSV_A)
    out = read_table(spark, path)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"ID": "bigint", "AMOUNT": "double", "NOTE": "string", "EMPTY": "double", "CODE": "bigint"}
    rows = {r.ID: r for r in out.collect()}
    assert rows[2].NOTE == 'with "quotes", and comma' and rows[2].AMOUNT is None and rows[4].CODE is None
