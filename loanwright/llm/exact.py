"""Groups of documents with the same text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.storage import stored

CONTENT_HASH = "unhex(md5(content))"
# Fewer groups than this can each hold more than one row in HOT_PARTS, so they fit a broadcast.
HOT_PARTS = 1000


def equal_texts(docs: DataFrame, extra: Mapping[str, str] | None = None, content_hash: str = CONTENT_HASH) -> DataFrame:
    """Find documents whose texts are equal but for the length and kind of white space.

    docs: doc_id, text; other columns are ignored. Every stretch of blanks, tabs and line ends
    counts as one space, at the ends of a text too; a null text counts as an empty one. Returns
    one row per document: doc_id, keep_id (the smallest doc_id with this text), group_size and
    kept (is this the document that stays?). Rows that share a doc_id are one document, kept or
    dropped together, but each counts in group_size; a row without doc_id stays only where no
    row of its group has one. `extra` adds columns: SQL expressions over `content`, the text
    with its white space made even.

    Texts are grouped by a 128-bit hash together with their bytes, so equal hashes of different
    texts do no harm. Copies in one input partition are merged before the shuffle, and a text
    crosses the network once at most, however many copies it has.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select("doc_id", content.alias("content")).withColumn("hash", F.expr(content_hash))
    columns = {name: F.expr(sql) for name, sql in (extra or {}).items()}
    rows = stored(texts.select("doc_id", "hash", *[c.alias(f"extra_{n}") for n, c in columns.items()]), "text-hashes")

    by_bytes = texts.groupBy("hash", "content").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(by_bytes.drop("content"), "equal-texts")
    shared = groups.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    found = _members(rows, groups.join(shared, "hash", "left_anti").where("group_size > 1"))
    if not shared.isEmpty():
        found = found.join(shared, "hash", "left_anti").unionByName(_apart(texts, by_bytes, shared, columns))

    return found.select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.expr("group_size IS NULL OR doc_id <=> keep_id").alias("kept"),
        *[F.col(f"extra_{n}").alias(n) for n in columns],
    )


def _members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """rows with the group of their hash, if any.

    The few groups that hold a large share of all rows are joined by broadcast, so no task
    receives such a group whole.
    """
    hot = F.broadcast(groups.where(F.col("group_size") * HOT_PARTS > rows.count()))
    others = rows.join(hot, "hash", "left_anti").join(groups, "hash", "left")
    return rows.join(hot, "hash").unionByName(others)


def _apart(texts: DataFrame, by_bytes: DataFrame, shared: DataFrame, columns: Mapping[str, F.Column]) -> DataFrame:
    """Members of groups whose hash is shared by different texts, told apart by their bytes."""
    groups = by_bytes.join(shared, "hash")
    rows = texts.join(shared, "hash").join(groups, ["hash", "content"])
    return rows.select("hash", "doc_id", *[c.alias(f"extra_{n}") for n, c in columns.items()], "keep_id", "group_size")
