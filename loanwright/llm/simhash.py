"""Near copies of documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.batches import text_slices
from loanwright.llm.components import connected_components
from loanwright.llm.storage import stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space (`bytes.split` knows just these).
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and its fingerprint as a signed bigint, for every row of docs (doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([rows.column("doc_id"), pa.array(prints)], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, print bigint")


def segment_probes(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """(segment, shift, flip mask) of every key to look up for one fingerprint.

    With max_bits = segments * r + s, two fingerprints within max_bits differ by at most r
    bits in one of the first s + 1 segments, or by at most r - 1 bits in a later one.
    """
    r, s = divmod(max_bits, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    probes = []
    for i in range(segments):
        for n in range((r if i <= s else r - 1) + 1):
            for flipped in combinations(range(edges[i + 1] - edges[i]), n):
                probes.append((i, edges[i], sum(1 << b for b in flipped)))
    return probes


def close_pairs(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most max_bits bits.

    prints: one column `print`, each value once. Every fingerprint is filed once per segment;
    each also looks up the small Hamming ball around its own segments, and what it finds is
    kept after comparing all 64 bits.
    """
    edges = [64 * i // segments for i in range(segments + 1)]

    def part(i: int) -> str:
        return f"shiftrightunsigned(print, {edges[i]}) & {(1 << (edges[i + 1] - edges[i])) - 1}L"

    filed = ", ".join(f"struct({i} AS segment, {part(i)} AS part)" for i in range(segments))
    table = prints.selectExpr("print AS b", f"inline(array({filed}))")
    balls = {i: [] for i in range(segments)}
    for i, _, mask in segment_probes(max_bits, segments):
        balls[i].append(mask)
    lookups = ", ".join(
        f"transform(array({', '.join(f'{m}L' for m in masks)}), m -> struct({i} AS segment, ({part(i)}) ^ m AS part))"
        for i, masks in balls.items()
        if masks
    )
    queries = prints.selectExpr("print AS a", f"inline(concat({lookups}))")
    found = queries.join(table, ["segment", "part"]).where(f"a < b AND bit_count(a ^ b) <= {max_bits}")
    return found.select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked at max_bits differing bits or fewer.

    docs: doc_id, text; other columns are ignored. Returns one row per document: doc_id,
    print (signed bigint) and component_id, the smallest doc_id of its group. Null, empty and
    blank texts share fingerprint 0. Documents with equal fingerprints form one class first,
    so a group of copies costs one look-up, whatever its size. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    pairs = close_pairs(classes.select("print"), max_bits)
    left = classes.select(F.col("print").alias("a"), F.col("first_id").alias("id_a"))
    right = classes.select(F.col("print").alias("b"), F.col("first_id").alias("id_b"))
    edges = pairs.join(left, "a").join(right, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    linked = connected_components(edges).withColumnRenamed("node", "first_id")
    groups = classes.join(linked, "first_id", "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(groups, "print").select("doc_id", "print", "component_id")
