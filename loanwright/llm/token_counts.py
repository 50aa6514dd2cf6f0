"""Token counts of texts, from merges applied to many words at a time in numpy."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.batches import text_slices
from loanwright.llm.pretokens import PieceCache, byte_pieces, pretokens

NO_RANK = np.iinfo(np.int32).max
WORDS_AT_ONCE = 100_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the others take U+0100 onwards.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class MergeTable:
    """Merges of a byte-level BPE vocabulary file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.byte_ids = np.array([vocab[c] for c in byte_letters()], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.specials = [t["content"] for t in spec["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Number of tokens of each word.

    All words lie in one ragged array. In each round every word merges all places of its own
    lowest-ranked pair at once; words without a mergeable pair leave the array.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = np.zeros(len(words), np.int64)
    symbols = table.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    ranks = np.full(len(symbols), NO_RANK, np.int32)

    def renew(at: np.ndarray) -> None:
        at = at[(at >= 0) & (at < len(symbols))]
        inside = at[at < len(symbols) - 1]
        inside = inside[owner[inside] == owner[inside + 1]]
        ranks[at] = NO_RANK
        ranks[inside] = table.rank(symbols[inside], symbols[inside + 1])

    renew(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        lengths = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NO_RANK
        counts[owner[starts[done]]] = lengths[done]
        here = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
        if len(here):
            # In a run such as "aaaa" the pairs overlap: only every second one merges.
            first = np.concatenate(([True], np.diff(here) > 1))
            run_start = here[np.flatnonzero(first)][np.cumsum(first) - 1]
            here = here[(here - run_start) % 2 == 0]
            symbols[here] = table.merged[ranks[here]]
        keep = np.repeat(~done, lengths)
        keep[here + 1] = False
        moved = np.cumsum(keep) - 1
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        changed = moved[here]
        renew(changed)
        renew(changed - 1)
    return counts


@lru_cache(maxsize=1)
def _counter(path: str) -> tuple[PieceCache, re.Pattern | None]:
    table = MergeTable(path)
    words = PieceCache(lambda new: count_symbols([w.encode() for w in new], table).tolist())

    def solve(pieces: list[str]) -> Iterator[int]:
        for at in range(0, len(pieces), WORDS_AT_ONCE):
            split = [pretokens(p) for p in pieces[at : at + WORDS_AT_ONCE]]
            sizes = words.learn(split)
            yield from (sum(map(sizes.__getitem__, s)) for s in split)

    specials = sorted(table.specials, key=len, reverse=True)
    return PieceCache(solve), re.compile("|".join(map(re.escape, specials))) if specials else None


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """Size of every whole text in bytes and tokens, and whether it has over `limit` tokens.

    docs: doc_id, text; other columns are ignored; a null text counts as empty (0 tokens).
    vocabulary_file: a byte-level BPE file in tokenizers' JSON format. A special token written
    out inside a text counts as that one token.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = re.split(r"[/\\]", vocabulary_file)[-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, special = _counter(SparkFiles.get(name))
        for rows, texts in text_slices(batches):
            parts = [special.split(t) if special else [t] for t in texts]
            split = [[piece for part in p for piece in byte_pieces(part)] for p in parts]
            known = cache.learn(split)
            tokens = [len(p) - 1 + sum(map(known.__getitem__, s)) for p, s in zip(parts, split)]
            sizes = [len(t.encode()) for t in texts]
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    sized = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
