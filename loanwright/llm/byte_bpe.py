"""Byte-level BPE: texts to token ids and back, by replaying the merges over a vocabulary."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.batches import arrow_slices
from loanwright.llm.pretokens import PieceTable, byte_pieces, needs_pattern, pretokens

WORDS_AT_ONCE = 50_000
# Rows of ids decoded at once.
ROWS_AT_ONCE = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file: one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Every way to merge two tokens into a third, by the third one's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.rank_of = {
            ranks[text[:i]] << 32 | ranks[text[i:]]: rank
            for text, rank in ranks.items()
            for i in range(1, len(text))
            if text[:i] in ranks and text[i:] in ranks
        }
        self.keys = np.array(sorted(self.rank_of), np.int64)
        self.ranks = np.array([self.rank_of[k] for k in self.keys.tolist()], np.int64)

    def places(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """Positions of every mergeable pair of neighbours, by rank, in ascending order."""
        if len(symbols) < 2 or not len(self.keys):
            return {}
        pairs = np.where((symbols[:-1] < 0) | (symbols[1:] < 0), -1, symbols[:-1] << 32 | symbols[1:])
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[at] == pairs)
        ranks = self.ranks[at[found]]
        order = np.argsort(ranks, kind="stable")
        kinds, starts = np.unique(ranks[order], return_index=True)
        found, starts = found[order].tolist(), [*starts.tolist(), len(order)]
        return {rank: found[starts[i] : starts[i + 1]] for i, rank in enumerate(kinds.tolist())}


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of every word (32-bit, little-endian), merging all words together in rank order.

    An index from each mergeable pair to its positions gives the places of the next merge
    directly; a merge then touches only the pairs on both sides of it. Words lie in one
    array, with a separator (-1) around each, so no pair spans two words.
    """
    text = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    start = np.insert(np.insert(merges.single[text], ends, -1), 0, -1)
    places, symbols = merges.places(start), start.tolist()
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    queue, rank_of = sorted(places), merges.rank_of
    while queue:
        rank = heapq.heappop(queue)
        for at in sorted(places.pop(rank)):
            right, left = after[at], before[at]
            if symbols[at] < 0 or rank_of.get(symbols[at] << 32 | symbols[right]) != rank:
                continue
            symbols[at], symbols[right] = rank, -2
            after[at] = beyond = after[right]
            before[beyond] = at
            for first, pair in (left, symbols[left] << 32 | rank), (at, rank << 32 | symbols[beyond]):
                made = rank_of.get(pair)
                if made is not None:
                    if made not in places:
                        places[made] = []
                        heapq.heappush(queue, made)
                    places[made].append(first)
    left = np.array(symbols)
    left = left[left != -2]
    cuts, ids = (4 * np.flatnonzero(left == -1)).tolist(), left.astype("<i4").tobytes()
    return [ids[a + 4 : b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceTable:
    merges = Merges(read_ranks(path))

    def solve(pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), WORDS_AT_ONCE):
            split = [pretokens(p) for p in pieces[at : at + WORDS_AT_ONCE]]
            words = list(set(chain.from_iterable(split)))
            ids = dict(zip(words, replay_merges([w.encode() for w in words], merges)))
            yield from (b"".join(map(ids.__getitem__, s)) for s in split)

    return PieceTable(solve)


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of every token id; null for an id that does not exist."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lists of pieces that are encoded separately, and the place of each text's list.

    Texts with single spaces only are cut before each space by Arrow, with NUL as a mark; the
    others go through `byte_pieces`.
    """
    hard = np.array(["\0" in t or needs_pattern(t) for t in texts.to_pylist()], bool)
    marked = pc.replace_substring(texts.filter(pa.array(~hard)), " ", "\0 ")
    others = pa.array([byte_pieces(t) for t in texts.filter(pa.array(hard)).to_pylist()], pa.list_(pa.string()))
    lists = pa.concat_arrays([pc.split_pattern(marked, "\0").cast(others.type), others])
    return lists, np.argsort(np.concatenate((np.flatnonzero(~hard), np.flatnonzero(hard))))


def encode(docs: DataFrame, ranks_file: str, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    docs: doc_id, text; other columns are ignored. ranks_file: a .tiktoken file that Spark can
    read; it is sent to every executor. Returns doc_id and `ids` (array<int>), empty for null
    and empty texts. Each task replays the merges over the distinct words of its own texts.
    With `decoded`, the ids are also decoded on the spot, as `decode` does.
    """
    name = _ship(docs, ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _encoder(SparkFiles.get(name))
        for rows, texts in arrow_slices(batches):
            pieces, place = _split(texts)
            found = cache.look_up(pieces.flatten())
            ids = pc.binary_join(pa.ListArray.from_arrays(_offsets(pc.list_value_length(pieces)), found), b"").take(pa.array(place))
            values = np.frombuffer(b"".join(ids.to_pylist()), "<i4")
            column = pa.ListArray.from_arrays(_offsets(pc.divide(pc.binary_length(ids), 4)), pa.array(values))
            found = pa.record_batch([rows.column("doc_id"), column], names=["doc_id", "ids"])
            yield from _with_bytes(found, _token_bytes(SparkFiles.get(name))) if decoded else [found]

    schema = "doc_id bigint, ids array<int>" + (", decoded binary" if decoded else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _with_bytes(batch: pa.RecordBatch, tokens: pa.Array) -> Iterator[pa.RecordBatch]:
    """Rows of doc_id and ids with the bytes that the ids stand for, some rows at a time."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = batch.slice(at, ROWS_AT_ONCE)
        ids = rows.column("ids")
        found = tokens.take(ids.flatten())
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        whole = pc.binary_join(pa.ListArray.from_arrays(_offsets(pc.fill_null(pc.list_value_length(ids), 0)), found), b"")
        whole = pc.if_else(ids.is_valid(), whole, None)
        yield pa.record_batch([rows.column("doc_id"), ids, whole], names=["doc_id", "ids", "decoded"])


def decode(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """Bytes that token ids stand for: doc_id, ids and `decoded` (binary, null for null ids).

    An id outside the vocabulary raises an error.
    """
    name = _ship(tokens, ranks_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _token_bytes(SparkFiles.get(name))
        for batch in batches:
            yield from _with_bytes(batch, known)

    rows = tokens.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def _offsets(lengths: pa.Array) -> pa.Array:
    """Where each list starts, and where the last one ends."""
    return pa.array(np.concatenate(([0], np.cumsum(lengths.to_numpy(zero_copy_only=False)))), pa.int32())


def _ship(df: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor and return the name to find it under."""
    df.sparkSession.sparkContext.addFile(path)
    return re.split(r"[/\\]", path)[-1]
