"""Packing tokenized documents into fixed-length training sequences with a steady source mix."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwright.llm.batches import arrow_slices
from loanwright.llm.pretokens import PieceTable
from loanwright.llm.storage import stored

PIECES_AT_ONCE = 20_000
# A punctuation mark at the end of a word is a token of its own, so the word is looked up without it.
WORD_END = r"([A-Za-z0-9\x{DF}-\x{F6}\x{F8}-\x{24F}])([.,;:!?])(\s|$)"
DOCS_PER_BUCKET = 4096
ROUNDS_PER_BLOCK = 8


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> PieceTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def solve(pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            for found in tokenizer.encode_batch_fast(pieces[at : at + PIECES_AT_ONCE], add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    return PieceTable(solve)


def tokenize(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Token ids of whole texts by a tokenizers file whose tokens never span white space.

    docs: doc_id, text, source. Returns doc_id, source, n_tokens and `ids`: little-endian
    unsigned 32-bit ids, with end_id last. A null or empty text has that one id only.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = re.split(r"[/\\]", vocabulary_file)[-1]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _tokenizer(SparkFiles.get(name))
        for rows, texts in arrow_slices(batches):
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, WORD_END, r"\1 \2\3"))
            ids = pc.binary_join(pa.ListArray.from_arrays(words.offsets, cache.look_up(words.values)), b"")
            ids = pc.binary_join_element_wise(ids, end, b"")
            sizes = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("source"), sizes, ids],
                names=["doc_id", "source", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(run, "doc_id bigint, source string, n_tokens bigint, ids binary")


def _before(df: DataFrame, group: list[str], bucket: str, order: list[str], value: str) -> DataFrame:
    """Add `start`, the sum of value over earlier rows of the group, and `total`, over all.

    Only bucket sums, not rows, are added up over a whole group, so no task sorts all of it.
    """
    sums = df.groupBy(*group, bucket).agg(F.sum(value).alias("in_bucket"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *group,
        bucket,
        F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("offset_"),
        F.sum("in_bucket").over(whole).alias("total"),
    )
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(sums, [*group, bucket])
    start = F.col("offset_") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn("start", start).drop("offset_")


def schedule(sizes: DataFrame, length: int, window: int, weights: dict[str, float] | None = None) -> DataFrame:
    """Order documents by deficit round-robin and give each piece its place in a sequence.

    sizes: doc_id, source, n_tokens, and `row`, unique, if a doc_id may occur twice. Each source is a queue in hashed order, with long
    documents cut into parts of at most `length` tokens. Every round adds window * share
    tokens to a source's credit, and the source sends parts while its credit covers them; what
    is left stays for the next round. A part that ends at token e of its queue is therefore
    sent in round ceil(e / (window * share)), whichever task works that out.

    Returns doc_id, row, first (its document's tokens before the piece), length, sequence_id and
    offset. Sequences hold `length` tokens; what remains at the end fills sequences whose
    sizes are powers of two, so nothing is padded.
    """
    if "row" not in sizes.columns:
        sizes = sizes.withColumn("row", F.lit(0))
    docs, tokens = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    bits = max(1, math.ceil(math.log2(docs / DOCS_PER_BUCKET + 1)))
    parts = sizes.selectExpr(
        "doc_id",
        "row",
        "coalesce(source, '') AS source",
        "xxhash64(doc_id) AS mixed",
        f"explode(transform(sequence(0L, (n_tokens - 1) div {length}), i -> i * {length})) AS first",
        "n_tokens",
    ).selectExpr(
        "doc_id", "row", "source", "mixed", f"shiftright(mixed, {64 - bits}) AS bucket", "first",
        f"least({length}L, n_tokens - first) AS size",
    )
    queued = _before(parts, ["source"], "bucket", ["mixed", "doc_id", "row", "first"], "size")
    if weights:
        share = "CASE source " + " ".join(f"WHEN {_quoted(k)} THEN {v / sum(weights.values())!r}D" for k, v in weights.items())
        share += f" ELSE CAST(total AS double) / {tokens} END"
    else:
        share = f"CAST(total AS double) / {tokens}"
    rounds = queued.selectExpr(
        "doc_id", "row", "source", "first", "size", "start AS queued_at", f"CAST(ceil((start + size) / ({window} * {share})) AS bigint) AS round"
    ).withColumn("block", F.expr(f"round div {ROUNDS_PER_BLOCK}"))
    placed = _before(rounds, [], "block", ["round", "source", "queued_at"], "size")
    full, rest = divmod(tokens, length)
    ends, at = [], full * length
    while rest:
        at += 1 << (rest.bit_length() - 1)
        rest -= 1 << (rest.bit_length() - 1)
        ends.append(at)
    last = [f"struct({full + i}L AS id, {a}L AS a, {b}L AS b)" for i, (a, b) in enumerate(zip([full * length, *ends], ends))]
    regular = f"struct(q AS id, q * {length} AS a, (q + 1) * {length} AS b)"
    sequences = f"flatten(transform(sequence(start div {length}, (start + size - 1) div {length}), q -> "
    sequences += f"CASE WHEN q < {full} THEN array({regular}) ELSE array({', '.join(last) or regular}) END))"
    return placed.selectExpr("doc_id", "row", "first", "start", "size", f"inline({sequences})").where(
        "a < start + size AND b > start"
    ).selectExpr(
        "doc_id",
        "row",
        "first + greatest(a, start) - start AS first",
        "least(b, start + size) - greatest(a, start) AS length",
        "id AS sequence_id",
        "greatest(a, start) - a AS offset",
    )


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    length: int = 2048,
    end_id: int = 1,
    window: int = 64 * 2048,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens, mixed by source.

    docs: doc_id, text, source; other columns are ignored. Every `window` tokens hold each
    source in its target share, give or take a part of `length` tokens: by default its share
    of the corpus, or else what `weights` says. Null and empty texts give one token, end_id;
    a null source is a source of its own; an empty table gives no rows. Every row is a document of
    its own, also one whose doc_id or text occurs before.

    Returns one row per piece: doc_id, start (its document's tokens before it), length,
    doc_tokens, sequence_id, offset and `ids` (little-endian unsigned 32-bit).
    """
    tokens = stored(tokenize(docs, vocabulary_file, end_id).withColumn("row", F.monotonically_increasing_id()), "token-ids")
    pieces = schedule(tokens.select("doc_id", "row", "source", "n_tokens"), length, window, weights)
    of_doc = pieces.groupBy("row").agg(F.collect_list(F.struct("first", "length", "sequence_id", "offset")).alias("pieces"))
    # The ids stay one value per document while its pieces are cut from it.
    cut = "transform(pieces, p -> struct(p.first AS start, p.length, p.sequence_id, p.offset, substring(ids, CAST(4 * p.first + 1 AS int), CAST(4 * p.length AS int)) AS ids))"
    joined = tokens.select("doc_id", "row", "n_tokens", "ids").join(of_doc, "row")
    return joined.selectExpr("doc_id", "n_tokens AS doc_tokens", f"inline({cut})").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )
