"""Raw file drops: CSV files and zip archives delivered as rows of (path, content).

A drop table has the columns of Spark's `binaryFile` source (path, modificationTime or
modification_time, length, content), so drops on disk and drops already loaded as a table
read the same way.

Only unpacking is Python: an Arrow-batched `mapInArrow` opens each archive in memory (never
extracting to disk), picks the wanted member and cuts the text into lines, emitting bounded
batches. Parsing is Spark's own CSV parser (`from_csv`), null tokens and typing are column
expressions, and the type of each column is decided by one aggregate over all files, so a
numeric column holding `NA` stays numeric.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanwright.sources import unpack
from loanwright.sources.unpack import header_reader, line_reader, member_lister, record_counter

# The unpack helpers travel to the Python workers by value, so executors need only the
# standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(unpack)

# Field texts read as missing, exactly as written (case matters).
NULL_TOKENS = ["", "NA", "NaN", "null", "N/A", "#N/A", "nan", "NULL", "n/a", "None", "<NA>"]
# An optional sign and digits, leading zeros allowed.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The archive member that holds the labelled applications.
WANTED_MEMBER = "application_train.csv"
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# The documented layout of an application drop, with the type each column takes. It is the
# schema of the result when no file supplies a header, and the fixed schema of the
# continuous ingest, where types cannot wait for all files.
APPLICATION_DROP_SCHEMA = (
    "path string, SK_ID_CURR bigint, TARGET bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
    "AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, NAME_INCOME_TYPE string, "
    "DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, OCCUPATION_TYPE string, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_2 double, EXT_SOURCE_3 double, COMMENT_CODE bigint, LEGACY_SCORE double"
)


def list_drops(spark: SparkSession, pattern: str) -> DataFrame:
    """Drops on disk as a table, through Spark's binaryFile source (2 GiB per file at most)."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def select_drops(drops: DataFrame, kinds: Sequence[str] = ("csv", "zip")) -> DataFrame:
    conds = []
    if "csv" in kinds:
        conds.append(F.lower(F.col("path")).endswith(".csv"))
    if "zip" in kinds:
        conds.append(F.lower(F.col("path")).endswith(".zip"))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return drops.where(cond).select("path", "content")


def drop_layouts(drops: DataFrame, member: str = WANTED_MEMBER) -> list[tuple[str, list[str]]]:
    """The distinct header lines of the drops (a handful), each with its column names."""
    heads = drops.mapInArrow(header_reader(member), "path string, header string")
    got = heads.groupBy("header").agg(F.min("path").alias("first")).orderBy("first").collect()
    return [(r["header"], next(csv.reader([r["header"]]))) for r in got]


def null_token(c: Column) -> Column:
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def drop_records(drops: DataFrame, member: str = WANTED_MEMBER, line_no: str | None = None) -> tuple[DataFrame, list[str]]:
    """Every data record of the drops as text: path, then one string column per header name.

    Columns are aligned by header name across files (first-seen order); a short record gets
    NULL for the fields it lacks, and null tokens are NULL. With `line_no`, a column of that
    name after the path tells a record's place in its file.
    """
    layouts = drop_layouts(drops, member)
    spark = drops.sparkSession
    if not layouts:
        return spark.createDataFrame([], "path string" + (f", {line_no} bigint" if line_no else "")), []
    names: list[str] = []
    for _, cols in layouts:
        names += [c for c in cols if c not in names]
    width = max(len(cols) for _, cols in layouts)
    index = {h: i for i, (h, _) in enumerate(layouts)}
    # One drop may hold a large share of all records: the rebalance hint lets adaptive
    # execution split its lines over many tasks before they are parsed.
    lines = drops.mapInArrow(line_reader(member, index), "path string, line_no long, layout int, line string").hint("rebalance")
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = lines.select("path", "line_no", "layout", F.from_csv("line", schema, CSV_OPTIONS).alias("r"))
    out = [F.col("path"), *([F.col("line_no").alias(line_no)] if line_no else [])]
    for name in names:
        expr = None
        for li, (_, cols) in enumerate(layouts):
            if name in cols:
                field = F.col(f"r.f{cols.index(name)}")
                expr = F.when(F.col("layout") == li, field) if expr is None else expr.when(F.col("layout") == li, field)
        out.append(null_token(expr).alias(name))
    return parsed.select(*out), names


def infer_text_types(records: DataFrame, names: Sequence[str], to_cast: bool = True) -> dict[str, str]:
    """bigint if every value is an optional sign and digits, else double if every value is a
    decimal number, else string; a column without values is double. One aggregate.

    A whole number too long for bigint raises an error that names its column, since neither
    bigint nor double holds it exactly; not so where the types are only reported and nothing is
    cast to them (to_cast=False)."""
    if not names:
        return {}
    aggs = []
    for n in names:
        c = F.col(f"`{n}`")
        aggs += [
            F.count(c),
            F.count_if(c.isNotNull() & ~c.rlike(INT_PATTERN)),
            F.count_if(c.isNotNull() & ~c.rlike(DECIMAL_PATTERN)),
            F.count_if(c.rlike(INT_PATTERN) & c.try_cast("bigint").isNull()),
        ]
    row = records.agg(*aggs).first()
    out = {}
    for i, n in enumerate(names):
        present, not_int, not_dec, too_long = row[4 * i : 4 * i + 4]
        if to_cast and too_long and not_int == 0:
            raise ValueError(f"column {n} holds {too_long} whole numbers too long for bigint")
        out[n] = "double" if present == 0 else "bigint" if not_int == 0 else "double" if not_dec == 0 else "string"
    return out


def apply_text_types(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their decided types; a value that does not fit becomes NULL."""
    out = []
    for n in records.columns:
        c = F.col(f"`{n}`")
        t = types.get(n)
        out.append(c.try_cast(t).alias(n) if t and t != "string" else c.alias(n))
    return records.select(*out)


def read_drops(
    drops: DataFrame,
    member: str = WANTED_MEMBER,
    kinds: Sequence[str] = ("csv", "zip"),
    empty_schema: str = APPLICATION_DROP_SCHEMA,
) -> DataFrame:
    """Typed table of every record of the chosen drops: path, then the header columns.

    With no file to read, the result is empty with `empty_schema`. The parsed text is
    checkpointed once (in the session's checkpoint folder) so that deciding the types and
    producing the typed rows do not unpack every archive twice.
    """
    records, names = drop_records(select_drops(drops, kinds), member)
    if not names:
        return drops.sparkSession.createDataFrame([], empty_schema)
    records = records.checkpoint(eager=True)
    return apply_text_types(records, infer_text_types(records, names))


def read_drops_as(drops: DataFrame, schema: str = APPLICATION_DROP_SCHEMA, member: str = WANTED_MEMBER) -> DataFrame:
    """Records of the drops cast to a fixed schema; a value that does not fit is NULL.

    Types need no look at other files, so each batch of a stream can be typed on its own.
    """
    spark = drops.sparkSession
    records, _ = drop_records(select_drops(drops), member)
    return records.select(*cast_texts(records, spark.createDataFrame([], schema).schema))


def cast_texts(records: DataFrame, schema: StructType) -> list[Column]:
    """The columns of a schema from text columns; what is absent or does not fit is NULL."""
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in records.columns else F.lit(None).cast("string")
        kind = f.dataType.simpleString()
        if kind != "string":
            c = F.when(c.rlike(INT_PATTERN if kind in ("int", "bigint") else DECIMAL_PATTERN), c.try_cast(f.dataType))
        out.append(c.alias(f.name))
    return out


def drop_column_types(drops: DataFrame, member: str = WANTED_MEMBER) -> DataFrame:
    """Per header column of all drops: 1-based position and decided type."""
    records, names = drop_records(select_drops(drops), member)
    types = infer_text_types(records, names, to_cast=False)
    return drops.sparkSession.createDataFrame(
        [(n, i + 1, types[n]) for i, n in enumerate(names)], "column string, position int, type string"
    )


def archive_members(drops: DataFrame, member: str = WANTED_MEMBER) -> DataFrame:
    """One row per member of every zip drop: path, member, uncompressed size, wanted."""
    return select_drops(drops, ["zip"]).mapInArrow(member_lister(member), "path string, member string, size long, wanted boolean")


def repeated_drops(drops: DataFrame) -> DataFrame:
    """Drops whose content was delivered before: path, modification_time and original_path.

    Drops are the same if their bytes are, whatever their names. The original is the earliest
    one, or the one with the smallest path among several of that time. Only digests and names
    are shuffled, never contents.
    """
    known = drops.select("path", "modification_time", F.sha2("content", 256).alias("digest"))
    first = known.groupBy("digest").agg(F.min(F.struct("modification_time", "path")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = known.join(first.where("n > 1"), "digest").where("path <> first.path")
    return repeated.select("path", "modification_time", F.col("first.path").alias("original_path"))


def repeated_drop_records(drops: DataFrame, member: str = WANTED_MEMBER) -> DataFrame:
    """Each repeated drop with the number of records that it would load again.

    An archive without the wanted member holds none. Only repeated drops are unpacked.
    """
    repeated = repeated_drops(drops)
    contents = drops.select("path", "content").join(repeated.select("path"), "path", "left_semi")
    counted = contents.mapInArrow(record_counter(member), "path string, records bigint")
    return repeated.join(counted, "path").select("path", "modification_time", "original_path", "records")
