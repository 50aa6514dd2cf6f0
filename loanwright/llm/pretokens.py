"""Splitting texts as byte-level BPE vocabularies do, with a cache for repeated pieces."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
import regex

# The split pattern that belongs to the 50k byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PATTERN = regex.compile(BYTE_LEVEL_PATTERN)
# `str` counts the four separators U+001C to U+001F as white space; the pattern does not.
_NEEDS_PATTERN = re.compile(r"\s\s|[\x1c-\x1f]")
CACHE_ENTRIES = 600_000
# Longer pieces are rare and are not kept.
LONGEST_KEPT = 64


def needs_pattern(text: str) -> bool:
    """Does a text hold neighbouring white space, or characters that only look like it?"""
    return _NEEDS_PATTERN.search(text) is not None


def byte_pieces(text: str) -> list[str]:
    """Cut a text into pieces whose pre-tokens can be found separately.

    A single space between two other characters always starts a new pre-token, so the text
    is cut there. Texts with neighbouring white space go through the pattern itself.
    """
    if needs_pattern(text):
        return _PATTERN.findall(text)
    head, *rest = text.split(" ")
    return ([head] if head else []) + [" " + part for part in rest]


def pretokens(piece: str) -> list[str]:
    return _PATTERN.findall(piece)


class PieceCache:
    """What a tokenizer makes of each piece, worked out once for all new pieces together.

    `solve` maps a list of distinct new pieces to their results. A full cache keeps only what
    the current texts use, so a worker's memory stays bounded however large the vocabulary
    grows, and common pieces stay known.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable[Any]], entries: int = CACHE_ENTRIES):
        self.solve, self.entries, self.known = solve, entries, {}

    def learn(self, texts: Iterable[list[str]]) -> dict[str, Any]:
        """Results for every piece of these texts (and for others met before)."""
        wanted = set().union(*texts)
        if len(self.known) + len(wanted) > self.entries:
            self.known = {p: self.known[p] for p in wanted if p in self.known}
        fresh = [p for p in wanted if p not in self.known]
        self.known.update(zip(fresh, self.solve(fresh)))
        return self.known


class PieceTable:
    """Byte strings that a tokenizer makes of each piece, worked out once per piece while it is in use.

    `solve` maps a list of distinct pieces to their results. Arrow finds the distinct pieces of a
    batch and spreads their results, so Python only handles each of them once. When half of
    `entries` is full, what has not been used since the last time is forgotten.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable[bytes]], entries: int = CACHE_ENTRIES):
        self.solve, self.entries, self.recent, self.older = solve, entries, {}, {}

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """The result for every piece."""
        kinds = pieces.dictionary_encode()
        texts = kinds.dictionary.to_pylist()
        if len(self.recent) > self.entries // 2:
            self.recent, self.older = {}, self.recent
        found = [self.recent.get(t) or self.older.get(t) for t in texts]
        fresh = [t for t, f in zip(texts, found) if f is None]
        solved = iter(self.solve(fresh))
        found = [next(solved) if f is None else f for f in found]
        self.recent.update((t, f) for t, f in zip(texts, found) if len(t) <= LONGEST_KEPT)
        return pa.array(found, pa.binary()).take(kinds.indices)
