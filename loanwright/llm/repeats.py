"""Periodic runs of words: stretches that repeat one phrase three times or more.

The texts of a batch are compressed together by a grammar: pairs of neighbouring symbols that
occur again become new symbols, the most frequent first, until hardly any pair repeats; what is
left of each text is then joined in a balanced way. Every run crosses the middle of some symbol
that holds it whole. So the runs across a symbol's middle are worked out once, at one place, and
copied to all places where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanwright.llm.batches import text_slices

MIN_WORDS = 24
MIN_PERIODS = 3
# Pairs stop being replaced when a pass shortens the batch by less than one part in this many.
LEAST_GAIN = 50
# Candidate periods tested at once.
CHUNK = 1 << 20
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_360_826_537, 948_701_263)


class _Words:
    """Word numbers of a batch with prefix hashes, to measure how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.words, self.powers, self.sums = words, [], []
        for prime, base in zip(PRIMES, BASES):
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                power = np.concatenate((power, power * (int(power[-1]) * base % prime) % prime))
            terms = (words + 1) * power[: len(words)] % prime
            self.powers.append(power)
            self.sums.append(np.concatenate(([0], np.cumsum(terms) % prime)))

    def _equal(self, at: np.ndarray, size: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Do `size` words from `at` equal those `period` words later?"""
        same = np.ones(len(at), bool)
        for prime, power, sums in zip(PRIMES, self.powers, self.sums):
            here = (sums[at + size] - sums[at]) % prime * power[period] % prime
            same &= here == (sums[at + size + period] - sums[at + period]) % prime
        return same

    def agreement(self, at: np.ndarray, limit: np.ndarray, period: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words from `at` on (or before it), up to `limit`, equal those `period` later."""
        size = np.zeros(len(at), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step // 2:
            fits = np.flatnonzero(size + step <= limit)
            first = at[fits] - size[fits] - step if backward else at[fits] + size[fits]
            longer = fits[self._equal(first, np.full(len(fits), step), period[fits])]
            size[longer] += step
        return size

    def runs_across(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs in low..high across the middle: number of the stretch, start, stop, period.

        A run with period q across the middle holds the word q before or q after it, equal to
        the one there; most periods are ruled out by these two comparisons.
        """
        counts = (high - low) // MIN_PERIODS
        ends = np.cumsum(counts)
        found = [(np.zeros(0, np.int64),) * 4]
        for first in range(0, int(ends[-1]) if len(ends) else 0, CHUNK):
            place = np.arange(first, min(first + CHUNK, int(ends[-1])))
            node = np.searchsorted(ends, place, "right")
            period = place - (ends - counts)[node] + 1
            for shift in (0, period):
                at = middle[node] - shift
                inside = np.flatnonzero((at >= low[node]) & (at + period < high[node]))
                inside = inside[self.words[at[inside]] == self.words[(at + period)[inside]]]
                n, q, x = node[inside], period[inside], at[inside]
                after = self.agreement(x, high[n] - q - x, q)
                before = self.agreement(x, x - low[n], q, backward=True)
                long = np.flatnonzero(before + after + q >= np.maximum(MIN_WORDS, MIN_PERIODS * q))
                found.append((n[long], (x - before)[long], (x + after + q)[long], q[long]))
        node, start, stop, period = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((period, stop, start, node))
        node, start, stop, period = node[order], start[order], stop[order], period[order]
        new = np.ones(len(node), bool)
        new[1:] = (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
        return node[new], start[new], stop[new], period[new]


def _frequent_pairs(symbols: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace in one pass, and a number for each kind of pair.

    A pair is replaced where it occurs more often than both pairs that overlap it. In a stretch
    of one repeated symbol every second pair is taken.
    """
    kind, _ = pd.factorize(symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:])
    counts = np.bincount(kind[joint], minlength=kind.max() + 1)
    weight = np.where(joint & (counts[kind] > 1), counts[kind] * len(counts) + kind, -1)
    firsts = np.flatnonzero(np.concatenate(([True], weight[1:] != weight[:-1])))
    level = np.concatenate(([-1], weight[firsts], [-1]))
    peak = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    sizes = np.diff(np.append(firsts, len(weight)))
    odd = (np.arange(len(weight)) - np.repeat(firsts, sizes)) % 2
    chosen = np.flatnonzero(np.repeat(peak, sizes) & (odd == 0))
    return chosen, kind[chosen]


def _balanced_pairs(text: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of every second pair of each text, each a kind of its own."""
    firsts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    inside = np.arange(len(text)) - np.repeat(firsts, np.diff(np.append(firsts, len(text))))
    chosen = np.flatnonzero(joint & (inside[:-1] % 2 == 0))
    return chosen, np.arange(len(chosen))


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and smallest period of every run, sorted by start, then period.

    words: numbers of the words of all texts, one text after another; text: the number of the
    text of each word, ascending. Runs never cross texts.
    """
    batch, found = _Words(words), [(np.zeros(0, np.int64),) * 3]
    symbols, at, size = words, np.arange(len(words)), np.ones(len(words), np.int64)
    frequent = True
    while (joint := text[1:] == text[:-1]).any():
        chosen, kind = _frequent_pairs(symbols, joint) if frequent else _balanced_pairs(text, joint)
        if frequent and len(chosen) * LEAST_GAIN < len(symbols):
            frequent = False
            continue
        _, sample, kind = np.unique(kind, return_index=True, return_inverse=True)
        found.append(_copied_runs(batch, at, size, chosen, sample, kind))
        symbols = symbols.copy()
        symbols[chosen] = symbols.max() + 1 + kind
        size = size.copy()
        size[chosen] += size[chosen + 1]
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols, at, size, text = symbols[stay], at[stay], size[stay], text[stay]
    return _whole_runs(*(np.concatenate(c) for c in zip(*found)))


def _copied_runs(batch: _Words, at, size, chosen, sample, kind) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each new symbol, at every place where it stands."""
    first = chosen[sample]
    large = np.flatnonzero(size[first] + size[first + 1] >= MIN_WORDS)
    low, middle = at[first[large]], at[first[large] + 1]
    node, start, stop, period = batch.runs_across(low, middle, middle + size[first[large] + 1])
    places = np.argsort(kind, kind="stable")
    copies = np.bincount(kind, minlength=len(sample))
    offset = (np.cumsum(copies) - copies)[large[node]]
    copies = copies[large[node]]
    run = np.repeat(np.arange(len(node)), copies)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = at[chosen[places[offset[run] + nth]]] - low[node[run]]
    return start[run] + shift, stop[run] + shift, period[run]


def _whole_runs(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Drop pieces of longer runs, and periods that are multiples of a run's smallest one."""
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + period * (stop.max(initial=0) + 1))
    whole = np.ones(len(start), bool)
    whole[1:] = (period[1:] != period[:-1]) | (reach[1:] > reach[:-1])
    start, stop, period = start[whole], stop[whole], period[whole]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(texts: list[str]) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats of a run's first period."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    text, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    text, words = text[full].astype(np.int64), words.filter(pa.array(full))
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, stop, period = find_runs(numbers, text)

    first_word = np.searchsorted(text, np.arange(len(texts) + 1))
    run_text = text[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - first_word[run_text]), pa.array(stop - start), pa.array(period)], names=["start", "length", "period"]
    )
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(run_text, np.arange(len(texts) + 1)), pa.int32()), runs)

    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, stop, -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.searchsorted(text[kept], np.arange(len(texts) + 1))
    left = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.filter(pa.array(kept)))
    return runs.cast(RUNS), pc.binary_join(left, " ")


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find phrases repeated over and over in each text, and keep the first of each.

    docs: doc_id, text; other columns are ignored. Words are what blanks, tabs and line ends
    separate. A run is a stretch of words with smallest period q (words q apart are equal), 24
    words or more and 3 periods or more, as long as it can be. Returns one row per input row:
    doc_id, runs (array of start, length and period in words, by start, then period) and text:
    the words that are in no run beyond its first period, joined by single spaces. Null and
    empty texts have no runs and an empty text. Each row is judged by itself, repeated or not.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            runs, left = _collapse(texts)
            yield pa.record_batch([batch.column("doc_id"), runs, left], names=["doc_id", "runs", "text"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
