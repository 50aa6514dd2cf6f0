"""Removal of byte passages that occur earlier in the corpus.

A passage is any string of `length` bytes. Texts are cut into segments so that all places of
one passage carry the same anchor: the lowest hash among the passage's short grams. Segments
with an anchor seen only once hold nothing repeated. Of equal segments, known by their hashes,
all but the first go whole. Only segments that differ but share an anchor are read again: they
meet by anchor, and a suffix array over each block of them shows which passages occur earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.storage import discard, stored
from loanwright.llm.suffixes import common_prefixes, suffix_order

GRAM = 32
CHUNK = 1 << 20
BLOCK_BYTES = 1 << 18
ROWS = 50_000
# An anchor with more different segments than this is split by a second anchor, with another hash.
LARGE_GROUP = 1000
SECOND_SEED = 0x5851F42D4C957F2D


def anchors(data: bytes, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with one anchor: first and last passage, anchor, weight.

    The weight is 2 where the anchor's gram occurs more than once in the run, else 1.
    """
    found = [_anchors(data[at : at + CHUNK], length, at, seed) for at in range(0, max(1, len(data) - length + 1), CHUNK - length + 1)]
    return tuple(np.concatenate(column) for column in zip(*found))


def _anchors(data: bytes, length: int, offset: int, seed: int) -> tuple[np.ndarray, ...]:
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    grams = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        factor, width = factor * factor % (1 << 64) | 1, 2 * width
    grams ^= np.uint64(seed)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    grams = (grams ^ (grams >> np.uint64(32))) & np.uint64(~(CHUNK - 1) & (1 << 64) - 1) | np.arange(len(grams), dtype=np.uint64)
    lowest, width, wanted = grams, 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchor = (lowest >> np.uint64(20)).astype(np.int64)
    firsts = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
    lasts = np.append(firsts[1:], len(anchor)) - 1
    return firsts + offset, lasts + offset, anchor[firsts], 1 + (lowest[firsts] != lowest[lasts])


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + len(row[-1]) // 200 if isinstance(row[-1], bytes) else 1
        if size >= ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Every segment: anchor, doc_id, first and last passage, weight and a hash of its bytes."""
    names = ["anchor", "doc_id", "first", "last", "weight", "digest"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = (text.as_py() or "").encode()
                first, last, anchor, weight = anchors(data, length)
                bounds = zip(first.tolist(), (last + length).tolist())
                digest = np.fromiter((xxhash.xxh3_64_intdigest(data[i:j]) for i, j in bounds), np.uint64, len(first))
                held.append((anchor, np.full(len(first), doc_id), first, last, weight, digest.view(np.int64)))
                size += len(first)
                if size >= ROWS:
                    yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*held)], names=names)
                    held, size = [], 0
            if held:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*held)], names=names)

    rows = docs.mapInArrow(run, "anchor bigint, doc_id bigint, first bigint, last bigint, weight bigint, digest bigint")
    return rows.selectExpr("anchor", "doc_id", "CAST(first AS int)", "CAST(last AS int)", "CAST(weight AS tinyint)", "digest")


SEGMENT = pa.schema([
    ("anchor", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()),
    ("digest", pa.binary()), ("twice", pa.bool_()), ("body", pa.binary()),
])
SEGMENT_DDL = "anchor bigint, doc_id bigint, first bigint, digest binary, twice boolean, body binary"


def _cut_segments(docs: DataFrame, segments: DataFrame, length: int, again: bool = False) -> DataFrame:
    """Bytes of the listed segments; with `again`, cut further by a second anchor."""

    def cut(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, of_doc in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("runs")):
            data = text.as_py().encode()
            for run in of_doc.as_py():
                body = data[run["first"] : run["last"] + length]
                parts = [(0, len(body) - length, 0, run["weight"])]
                if again:
                    parts = zip(*(c.tolist() for c in anchors(body, length, SECOND_SEED)))
                for first, last, second, weight in parts:
                    part = body[first : last + length]
                    digest = hashlib.blake2b(part, digest_size=16).digest()
                    # Anchors have 44 bits, so a shift keeps most of the first one beside the second.
                    yield run["anchor"] ^ second << 19, doc_id, run["first"] + first, digest, weight > 1, part

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(cut(batch), SEGMENT)

    runs = segments.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "weight")).alias("runs"))
    return docs.join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(run, SEGMENT_DDL)


def _split_large(segments: DataFrame, length: int) -> DataFrame:
    """One row per passage, grouped by content, for segments that two anchors do not tell apart."""

    def split(batch: pa.RecordBatch) -> Iterator[tuple]:
        for _, doc_id, first, _, _, body in zip(*(c.to_pylist() for c in batch.columns)):
            for at in range(len(body) - length + 1):
                passage = body[at : at + length]
                digest = hashlib.blake2b(passage, digest_size=16).digest()
                yield int.from_bytes(digest[:8], "little", signed=True), doc_id, first + at, digest, False, passage

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(split(batch), SEGMENT)

    return segments.select(*SEGMENT.names).mapInArrow(run, SEGMENT_DDL)


def repeated_in_block(segments: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """(doc_id, from, to) of the bytes in passages that these segments show to occur earlier.

    segments: doc_id, position of the first byte in the document, bytes.
    """
    data = b"".join(s[2] for s in segments)
    sizes = np.array([len(s[2]) for s in segments])
    owner = np.repeat(np.arange(len(segments)), sizes)
    inside = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
    whole = inside + length <= sizes[owner]
    order = suffix_order(data, length, whole)
    order = order[whole[order]]
    group = np.cumsum(common_prefixes(data, order, length) < length)
    doc = np.array([s[0] for s in segments])[owner[order]]
    at = np.array([s[1] for s in segments])[owner[order]] + inside[order]
    ranked = np.lexsort((at, doc, group))
    later = ranked[1:][group[ranked][1:] == group[ranked][:-1]]
    later = later[np.lexsort((at[later], doc[later]))]
    if not len(later):
        return []
    doc, at = doc[later], at[later]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)))
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(at)) - 1
    return list(zip(doc[firsts].tolist(), at[firsts].tolist(), (at[lasts] + length).tolist()))


def _compare(segments: DataFrame, length: int) -> DataFrame:
    """Repeated bytes among different segments with the same anchor."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        block, group, size, anchor = [], [], 0, None
        for batch in batches:
            for key, doc_id, first, twice, body in zip(*(c.to_pylist() for c in batch.columns)):
                if key != anchor:
                    if len(group) > 1 or any(g[3] for g in group):
                        block += [g[:3] for g in group]
                        size += sum(len(g[2]) for g in group)
                    group, anchor = [], key
                    if size >= BLOCK_BYTES:
                        yield from repeated_in_block(block, length)
                        block, size = [], 0
                group.append((doc_id, first, body, twice))
        if len(group) > 1 or any(g[3] for g in group):
            block += [g[:3] for g in group]
        if block:
            yield from repeated_in_block(block, length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(found(batches), schema)

    rows = segments.repartition("anchor").sortWithinPartitions("anchor")
    return rows.select("anchor", "doc_id", "first", "twice", "body").mapInArrow(run, "doc_id bigint, start bigint, stop bigint")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id and byte ranges (start, stop) to remove; ranges of a document may overlap.

    See `drop_repeated_passages` for what counts as repeated.
    """
    whole = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sums = stored(whole.selectExpr("doc_id", "md5(text) AS sum", "octet_length(text) AS size").where(f"size >= {length}"), "text-sums")
    originals = sums.groupBy("sum").agg(F.min("doc_id").alias("first_id"))
    copies = sums.join(originals, "sum").where("doc_id <> first_id").selectExpr("doc_id", "0L AS start", "CAST(size AS bigint) AS stop")
    copies = stored(copies, "text-copies")
    discard(sums)

    found = stored(_find_anchors(whole.join(copies.select("doc_id"), "doc_id", "left_anti"), length), "anchors", "zstd")
    low, high, most = F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("weight").alias("most")
    shared = found.groupBy("anchor").agg(low, high, most, F.count(F.lit(1)).alias("n")).where("n > 1 OR most > 1")
    wanted = stored(found.join(shared.selectExpr("anchor", "low <> high OR most > 1 AS mixed"), "anchor"), "shared-anchors", "zstd")
    discard(found)
    place = F.min(F.struct("doc_id", "first", "last", "weight")).alias("at")
    kinds = stored(wanted.groupBy("anchor", "digest", "mixed").agg(place, F.count(F.lit(1)).alias("n")), "different-segments", "zstd")
    others = wanted.join(kinds.where("n > 1").select("anchor", "digest", "at"), ["anchor", "digest"])
    repeats = others.where("at.doc_id <> doc_id OR at.first <> first").selectExpr(
        "doc_id", "CAST(first AS bigint) AS start", f"CAST(last + {length} AS bigint) AS stop"
    )

    segments = kinds.where("mixed").select("anchor", "at.*")
    large = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(f"n > {LARGE_GROUP}").select("anchor"), "large-anchors")
    few = _cut_segments(whole, segments.join(large, "anchor", "left_anti"), length)
    spans = copies.unionByName(repeats).unionByName(_compare(few, length))
    return spans if large.isEmpty() else spans.unionByName(_repeats_in_large(whole, segments.join(large, "anchor"), length))


def _repeats_in_large(docs: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Repeated bytes among segments whose anchor is very common, split by a second anchor.

    Texts with hardly any variety, such as long runs of one character, may share that as well;
    what is left of them is compared passage by passage.
    """
    different, repeats = _first_of_each(stored(_cut_segments(docs, segments, length, again=True), "split-segments"))
    different = stored(different, "split-different")
    large = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(f"n > {LARGE_GROUP}").select("anchor")
    spans = repeats.unionByName(_compare(different.join(large, "anchor", "left_anti"), length))
    _, passage_repeats = _first_of_each(stored(_split_large(different.join(large, "anchor"), length), "passages"))
    return spans.unionByName(passage_repeats)


def _first_of_each(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of all equal segments, and the byte ranges of the others, which go whole."""
    firsts = segments.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "first", "twice", "body")).alias("f"))
    places = segments.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "first")).alias("at"), F.count(F.lit(1)).alias("n"))
    others = segments.selectExpr("anchor", "digest", "doc_id", "first", "length(body) AS size").join(places.where("n > 1"), ["anchor", "digest"])
    others = others.where("at <> struct(doc_id, first)").selectExpr("doc_id", "first AS start", "first + size AS stop")
    return firsts.selectExpr("anchor", "f.doc_id", "f.first", "digest", "f.twice", "f.body"), others


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """docs with one more column at the end: the byte ranges to remove, or null."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("span_doc_id"), "spans")
    joined = docs.join(spans, docs["doc_id"].cast("bigint") == spans["span_doc_id"], "left")
    return joined.select(*[docs[c] for c in docs.columns], spans["spans"].alias("_removed_spans"))


def cut_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a `length`-byte string which also starts earlier.

    docs: doc_id, text; other columns are ignored. "Earlier" means in a document with a smaller
    doc_id, or further left in the same one; the two places may overlap. Strings never cross
    documents and are judged on the input. Returns doc_id, n_bytes, spans (array of removed
    from/to byte ranges, merged and sorted) and kept (binary: the bytes left, joined). Null and
    empty texts keep no bytes and lose none. A cut may fall inside a character.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary()),
    ])

    def cut(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            yield doc_id, *_cut_out(text, spans)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(cut(batch), schema)

    whole = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return _with_spans(whole, length).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    )


def drop_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """docs, all columns, with repeated passages removed from `text`.

    As `cut_repeated_passages`, but characters that a cut would leave in part go as a whole.
    """
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text.as_py() if not spans.is_valid else _cut_out(text, spans)[2].decode(errors="ignore")
                for text, spans in zip(batch.column(at), batch.column(batch.num_columns - 1))
            ]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    return _with_spans(docs, length).mapInArrow(run, docs.schema)


def _cut_out(text: pa.Scalar, spans: pa.Scalar) -> tuple[int, list[dict], bytes]:
    """Size of a text in bytes, its merged spans, and the bytes outside them."""
    data, merged = (text.as_py() or "").encode(), []
    for span in sorted(spans.as_py() or (), key=lambda s: (s["start"], s["stop"])):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(dict(span))
    edges = [0, *(e for s in merged for e in (s["start"], s["stop"])), len(data)]
    return len(data), merged, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
