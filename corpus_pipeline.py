"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on everything the stage before it kept.
`run` writes each stage's result as Parquet in the shared folder and reads it back for the
next one, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwright.llm import lines, packing, passages, quality, simhash
from loanwright.llm.queries import table, tokenizer_file
from loanwright.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    """docs with n_chars, where there is one, as long as the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.join(quality.judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier line repeats, exactly or with one word changed."""
    return _measured(lines.drop_repeated_lines(docs).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove 100-byte passages that occur earlier, in this document or before it."""
    return _measured(passages.drop_repeated_passages(docs, 100))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
