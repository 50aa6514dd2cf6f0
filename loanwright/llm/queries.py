"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, tables_dir) and returns one row per record with compact results.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwright.llm import byte_bpe, embeddings, exact, lines, packing, passages, quality, simhash, token_counts, toxicity, urls


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


HOST_RULES = [
    urls.HostRule("block", "net"),
    urls.HostRule("allow", "example.net", "/en/"),
    urls.HostRule("block", "example.com", "/de/"),
    urls.HostRule("allow", "org", "/fr/"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return urls.filter_urls(table(spark, tables_dir, "pages"), HOST_RULES)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out third."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 3 = 1"
    model = toxicity.fit_on(docs, labels.where(f"NOT ({held_out})"))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "score", F.expr("CAST(score >= 0.7 AS int)").alias("predicted"))


def drop_repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier lines of the corpus repeat."""
    kept = lines.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "text", "n_removed_lines")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE ids and decode them: counts and digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encode(table(spark, tables_dir, "documents"), ranks, decoded=True)
    return tokens.selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def group_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding vector; one vector of each group is kept."""
    groups = embeddings.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), 0.93)
    return groups.withColumn("kept", F.expr("vec_id = component_id"))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.selectExpr("doc_id", "lower(lpad(hex(print), 16, '0')) AS fingerprint", "component_id")


def drop_repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 100-byte passages that occur earlier: a digest."""
    kept = passages.cut_repeated_passages(table(spark, tables_dir, "documents"), 100)
    return kept.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (n, s) -> n + s.stop - s.start) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def find_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of all documents with the same text stays."""
    return exact.equal_texts(table(spark, tables_dir, "documents"), {"text_sha256": "sha2(content, 256)"})


EQUAL_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
), grouped AS (
  SELECT *, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size FROM texts WINDOW same AS (PARTITION BY content)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM grouped
"""
