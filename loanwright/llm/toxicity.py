"""Toxicity scores from subword embeddings, so that unseen spellings of a word are known."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.batches import text_slices
from loanwright.llm.pretokens import PieceCache

EDGES = ".,;:!?#$%&*|\"'()"


def subwords(word: str, buckets: int) -> list[int]:
    """Buckets of a word and its character 3-, 4- and 5-grams, edges marked; words in lower case."""
    marked = f"<{word.strip(EDGES).lower()}>"
    grams = {marked} | {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)}
    return [zlib.crc32(g.encode()) % buckets for g in grams]


@dataclass
class ToxicityModel:
    """One vector per subword and a linear softmax over the mean vector of a bag of words."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    span: int

    def word_margins(self, words: list[str]) -> np.ndarray:
        """What each word adds to the toxic logit, less the clean one, before averaging."""
        ids = [subwords(w, len(self.vectors)) for w in words]
        if not ids:
            return np.zeros(0)
        margins = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        starts = np.cumsum([0] + [len(i) for i in ids[:-1]])
        flat = np.fromiter((b for i in ids for b in i), np.int64)
        return np.add.reduceat(margins[flat], starts) / np.array([len(i) for i in ids])

    def best_span(self, margins: np.ndarray) -> tuple[float, int]:
        """Highest mean margin of any `span` neighbouring words, and where it starts."""
        if not len(margins):
            return 0.0, 0
        width = min(self.span, len(margins))
        sums = np.cumsum(np.concatenate(([0.0], margins)))
        means = (sums[width:] - sums[:-width]) / width
        at = int(np.argmax(means))
        return float(means[at]), at

    def probability(self, margins: np.ndarray) -> float:
        """Softmax probability of the most toxic span; a text without words has no evidence."""
        if not len(margins):
            return 0.0
        logit = self.best_span(margins)[0] + self.bias[1] - self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(
    texts: list[str],
    labels: list[int],
    span: int = 2,
    dimensions: int = 8,
    buckets: int = 1 << 18,
    epochs: int = 12,
    rate: float = 1.0,
    seed: int = 7,
) -> ToxicityModel:
    """Train vectors and softmax together by gradient descent on whole labelled texts.

    A toxic text is toxic somewhere, not everywhere. In each epoch a text is therefore
    represented by its most toxic span under the model so far. The first two epochs use the mean
    over all its distinct words instead, which finds the words that only toxic texts hold.
    """
    rng = np.random.default_rng(seed)
    # Texts are split one at a time and kept as word numbers: the driver holds little else.
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in t.split()], np.int32) for t in texts]
    buffer, lengths_of = array("i"), array("i")
    for word in index:
        grams = subwords(word, buckets)
        buffer.extend(grams)
        lengths_of.append(len(grams))
    del index
    flat, sizes = np.array(buffer, np.int32), np.array(lengths_of, np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    model = ToxicityModel(
        rng.normal(0, 0.1, (buckets, dimensions)).astype(np.float32), rng.normal(0, 0.1, (dimensions, 2)), np.zeros(2), span
    )
    squares = np.full(buckets, 1e-6)
    y = np.array(labels, np.int64)
    used = [i for i in range(len(docs)) if len(docs[i])]
    share = np.bincount(y[used], minlength=2) if used else np.ones(2)
    batches = max(1, min(len(used) // 8, max(12, len(used) // 64)))
    for epoch in range(epochs if used and share.min() else 0):
        margins = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
        by_word = np.add.reduceat(margins[flat], starts[:-1]) / sizes
        whole = epoch < 2
        for batch in np.array_split(rng.permutation(used), batches):
            bags = []
            for i in batch:
                at = model.best_span(by_word[docs[i]])[1]
                bags.append(np.unique(docs[i]) if whole else docs[i][at : at + span])
            words = np.concatenate(bags)
            of_bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
            each = 1 / np.array([len(b) for b in bags])[of_bag]
            lengths = sizes[words]
            ids = flat[np.repeat(starts[words] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            scale = np.repeat(each / lengths, lengths)
            owner = np.repeat(of_bag, lengths)
            firsts = np.searchsorted(owner, np.arange(len(bags)))
            hidden = np.add.reduceat(model.vectors[ids] * scale[:, None], firsts)
            logits = hidden @ model.weights + model.bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(bags)), y[batch]] -= 1
            error *= (len(used) / 2 / share[y[batch]])[:, None]
            back = error @ model.weights.T
            model.weights -= rate * 0.1 * hidden.T @ error / len(bags)
            model.bias -= rate * 0.1 * error.mean(0)
            order = np.argsort(ids, kind="stable")
            touched, first = np.unique(ids[order], return_index=True)
            step = np.add.reduceat((back[owner] * scale[:, None])[order], first)
            squares[touched] += (step**2).mean(1)
            model.vectors[touched] -= rate * 0.1 * step / np.sqrt(squares[touched])[:, None]
    return model


def fit_on(docs: DataFrame, labels: DataFrame, max_rows_per_class: int = 2000) -> ToxicityModel:
    """Fit on up to max_rows_per_class labelled documents of each class, in hashed order.

    docs: doc_id, text. labels: doc_id, toxic (0 or 1; null and other values are left out). The
    documents are chosen from the labels alone, so only their texts leave the table.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.select("doc_id", "toxic")
    chosen = [known.where(f"toxic = {c}").orderBy(*order).limit(max_rows_per_class) for c in (0, 1)]
    # At most max_rows_per_class ids of each class, so they fit a broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = sorted(rows.collect(), key=lambda r: (r["toxic"], r["doc_id"]))
    return fit([r["text"] or "" for r in sample], [r["toxic"] for r in sample])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability (0 to 1) that the text is toxic, for every whole text.

    docs: doc_id, text; other columns are ignored. Null, empty and blank texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        cache = PieceCache(partial(_margins, fitted))
        for rows, texts in text_slices(batches):
            split = [t.split() for t in texts]
            known = cache.learn(split)
            scores = [fitted.probability(np.fromiter(map(known.__getitem__, s), float, len(s))) for s in split]
            yield pa.record_batch([rows.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def _margins(model: ToxicityModel, words: list[str]) -> list[float]:
    return model.word_margins(words).tolist()
