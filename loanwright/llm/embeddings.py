"""Near copies among embedding vectors, found with NN-descent neighbour graphs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.functions.columns import log
from loanwright.llm.components import connected_components
from loanwright.llm.storage import stored

BLOCK = 1024
MAX_NEIGHBOURS = 32
MAX_PLANES = 24
AUDITED = 200
LINKED = 100


def nn_descent(x: np.ndarray, threshold: float, width: int = 8, seed: int = 0) -> np.ndarray:
    """Nearest neighbours of every row of x (unit vectors): an index matrix, best first.

    Lists start at random. Each round compares every row with the neighbours of its neighbours
    in both directions and keeps the best, until little changes. While some list is full of
    links (cosine at or above threshold), lists double, up to MAX_NEIGHBOURS. A list still full
    then may lack links.
    """
    n, rng, x = len(x), np.random.default_rng(seed), x.astype(np.float32)
    width = min(width, n - 1)
    graph = (np.arange(n)[:, None] + rng.integers(1, n, (n, width))) % n
    for _ in range(30):
        back = np.argsort(graph.ravel(), kind="stable") // width
        counts = np.bincount(graph.ravel(), minlength=n)
        starts = np.cumsum(counts) - counts
        picks = starts[:, None] + rng.integers(0, 1 << 30, (n, width)) % np.maximum(counts, 1)[:, None]
        reverse = np.where(counts[:, None] > 0, back[np.minimum(picks, len(back) - 1)], graph)
        near = np.concatenate((graph, reverse), axis=1)
        seconds = near[near[:, rng.permutation(2 * width)[: min(width, 12)]]].reshape(n, -1)
        candidates = np.sort(np.concatenate((near, seconds), axis=1), axis=1)
        fresh = np.concatenate((np.ones((n, 1), bool), candidates[:, 1:] != candidates[:, :-1]), axis=1)
        fresh &= candidates != np.arange(n)[:, None]
        scores = np.empty(candidates.shape, np.float32)
        for at in range(0, n, 128):
            rows = slice(at, at + 128)
            scores[rows] = (x[candidates[rows]] @ x[rows, :, None])[..., 0]
        scores[~fresh] = -2
        best = np.argsort(-scores, axis=1)[:, :width]
        better = np.take_along_axis(candidates, best, axis=1)
        better = np.where(np.take_along_axis(scores, best, axis=1) > -2, better, graph)
        changed = (np.sort(better, axis=1) != np.sort(graph, axis=1)).mean()
        graph = better
        if changed < 0.002:
            last = np.einsum("ij,ij->i", x, x[graph[:, -1]])
            if width >= min(MAX_NEIGHBOURS, n - 1) or (last < threshold).all():
                break
            wider = min(2 * width, MAX_NEIGHBOURS, n - 1)
            more = (np.arange(n)[:, None] + rng.integers(1, n, (n, wider - width))) % n
            graph, width = np.concatenate((graph, more), axis=1), wider
    return graph


def _linked_rows(x: np.ndarray, graph: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) between rows of x. A row whose list is full of links is compared with all rows."""
    links = np.stack([np.einsum("ij,ij->i", x, x[c]) for c in graph.T], axis=1) >= threshold
    full = np.flatnonzero(links.all(axis=1))
    a, nth = np.nonzero(links)
    more, b = np.nonzero(x[full] @ x.T >= threshold)
    return np.concatenate((a, full[more])), np.concatenate((graph[a, nth], b))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest of n row indices that each row reaches over links (a, b)."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _per_group(rows: DataFrame, keys: list[str], work: Callable[[list[pa.RecordBatch]], tuple | None], schema: str) -> DataFrame:
    """Apply work to the rows of each group; groups must be of bounded size."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            key = np.array(batch.column("group").to_pylist(), object)
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and key[a] != last:
                    made = work(held)
                    if made is not None:
                        yield pa.record_batch([pa.array(c) for c in made], names=names)
                    held = []
                held.append(batch.slice(a, b - a))
                last = key[a]
        made = work(held) if held else None
        if made is not None:
            yield pa.record_batch([pa.array(c) for c in made], names=names)

    grouped = rows.withColumn("group", F.concat_ws(" ", *keys)).drop(*keys)
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def _unit_vectors(batches: list[pa.RecordBatch]) -> np.ndarray:
    parts = [b.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1) for b in batches]
    x = np.concatenate(parts).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _ids(batches: list[pa.RecordBatch], name: str = "id") -> np.ndarray:
    return np.concatenate([b.column(name).to_numpy() for b in batches])


def _projected(rows: DataFrame, cut: int) -> DataFrame:
    """Replace the vectors by `at`: where they lie along as many random directions as n needs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rounds = pc.list_value_length(batch.column("vector")).to_numpy(), _ids([batch], "round")
            at = np.empty((len(batch), MAX_PLANES))
            for d, round_ in set(zip(sizes.tolist(), rounds.tolist())):
                mine = np.flatnonzero((sizes == d) & (rounds == round_))
                normals = np.random.default_rng([round_, cut, d]).normal(size=(MAX_PLANES, d))
                at[mine] = _unit_vectors([batch.take(pa.array(mine))]) @ normals.T
            columns = [batch.column(c) for c in ("id", "label", "round", "block", "n")] + [pa.array(list(at), pa.list_(pa.float64()))]
            yield pa.record_batch(columns, names=["id", "label", "round", "block", "n", "at"])

    found = rows.select("id", "label", "round", "block", "n", "vector").mapInArrow(
        run, "id bigint, label string, round int, block bigint, n bigint, at array<double>"
    )
    return found.withColumn("at", F.expr(f"slice(at, 1, least({MAX_PLANES}, CAST(ceil(log2(n / {BLOCK})) AS int)))"))


def _blocks(vectors: DataFrame, rounds: range) -> DataFrame:
    """The vectors once per round, each in a block of at most 2 * BLOCK vectors of its label.

    Larger blocks are cut by random planes through their mean, again and again, so that near
    vectors mostly stay together however dense their surroundings are. Vectors that no plane
    parts have one direction and are all linked: only those are dealt out at random.
    """
    keys, fits = ["label", "round", "block"], f"n <= {2 * BLOCK}"
    every = vectors.selectExpr("id", "label", "vector", "in_label AS n", f"explode(sequence({rounds[0]}, {rounds[-1]})) AS round", "0L AS block")
    ready, rest, cut = every.where(fits), every.where(f"NOT {fits}"), 0
    while not rest.isEmpty():
        placed = stored(_projected(rest, cut), "projections")
        means = ", ".join(f"avg(get(at, {i}))" for i in range(MAX_PLANES))
        centres = placed.groupBy(keys).agg(F.expr(f"array({means})").alias("mean"), F.expr("max(at[0]) - min(at[0]) > 1e-6").alias("parts"))
        side = "xxhash64(block, transform(at, (x, i) -> x > mean[i]))"
        dealt = f"xxhash64(block, pmod(xxhash64(id, round, {cut}), CAST(ceil(n / {BLOCK}) AS bigint)))"
        cut_up = placed.join(centres, keys).selectExpr("id", "label", "round", f"CASE WHEN parts THEN {side} ELSE {dealt} END AS block")
        sizes = cut_up.groupBy(keys).agg(F.count(F.lit(1)).alias("n"))
        blocks = stored(cut_up.join(sizes, keys), "vector-blocks").join(vectors.select("id", "vector"), "id")
        ready, rest, cut = ready.unionByName(blocks.where(fits)), blocks.where(f"NOT {fits}"), cut + 1
    return ready


def _links_of_rounds(vectors: DataFrame, rounds: range, threshold: float) -> DataFrame:
    """Links (a, b) found by one NN-descent in every block of each round."""

    def search(batches: list[pa.RecordBatch]) -> tuple | None:
        x, ids = _unit_vectors(batches), _ids(batches)
        if len(x) < 2:
            return None
        graph = nn_descent(x, threshold, seed=int(_ids(batches, "seed")[0]))
        root = _roots(len(x), *_linked_rows(x, graph, threshold))
        linked = root != np.arange(len(x))
        return (ids[linked], ids[root[linked]]) if linked.any() else None

    blocks = _blocks(vectors, rounds).selectExpr("id", "vector", "round AS seed", "label", "round", "block")
    return _per_group(blocks, ["label", "round", "block"], search, "a bigint, b bigint")


def _links_with(sample: pa.Table, vectors: DataFrame, threshold: float) -> DataFrame:
    """All links (a, b) between the sampled vectors, a, and any vector, b."""
    by_label = {}
    for label in set(sample["label"].to_pylist()):
        mine = sample.filter(pc.equal(sample["label"], label)).to_batches()
        by_label[label] = _ids(mine), _unit_vectors(mine)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), object)
            for label in by_label.keys() & set(labels):
                (ids, units), rows = by_label[label], np.flatnonzero(labels == label)
                for at in range(0, len(rows), BLOCK):
                    part = [batch.take(pa.array(rows[at : at + BLOCK]))]
                    other, mine = np.nonzero(_unit_vectors(part) @ units.T >= threshold)
                    a, b = ids[mine], _ids(part)[other]
                    yield pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return vectors.select("id", "label", "vector").mapInArrow(run, "a bigint, b bigint")


def _audit(vectors: DataFrame, groups: DataFrame, threshold: float, last: int | None) -> tuple[float, DataFrame, int | None]:
    """Compare a new random sample with all vectors, until LINKED sampled ones have links.

    Vectors are drawn in the order of their ids' hashes (one-to-one for bigint), after `last`.
    Returns the share of linked vectors whose links all lie in their group, the links that do
    not, and the last hash drawn: null when no vector is left, so that all links are known.
    """
    drawn = vectors.select("id", "label", "vector", F.xxhash64("id").alias("draw"))
    true, linked, size = None, 0, AUDITED
    while linked < LINKED:
        sample = (drawn if last is None else drawn.where(F.col("draw") > last)).orderBy("draw").limit(size).toArrow()
        if len(sample):
            links = stored(_links_with(sample, vectors, threshold), "audited-links")
            linked += links.select("a").distinct().count()
            true = links if true is None else true.unionByName(links)
        last = pc.max(sample["draw"]).as_py() if len(sample) == size else None
        if last is None:
            break
        size = min(2 * size, 4 * BLOCK)
    if not linked:
        return 1.0, groups.selectExpr("node AS a", "node AS b").limit(0), last
    for side in ("a", "b"):
        true = true.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    true = stored(true.selectExpr("a", "b", "group_a <=> group_b AND group_a IS NOT NULL AS found"), "audited-links")
    recall = true.groupBy("a").agg(F.expr("CAST(bool_and(found) AS int) AS whole")).agg(F.avg("whole")).first()[0]
    return recall, true.where("NOT found").select("a", "b"), last


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """id and the number of vectors linked to it, comparing each group block by block."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    blocks = members.join(sizes, "component").selectExpr(
        "*", f"CAST(ceil(n / {BLOCK}) AS int) AS blocks"
    ).selectExpr("*", "CAST(pmod(xxhash64(id), blocks) AS int) AS mine")
    pairs = blocks.selectExpr("id", "vector", "copies", "component", "mine", "explode(sequence(0, blocks - 1)) AS other")
    pairs = pairs.selectExpr("id", "vector", "copies", "mine", "component", "least(mine, other) AS low", "greatest(mine, other) AS high")

    def compare(batches: list[pa.RecordBatch]) -> tuple:
        x, ids, copies, mine = _unit_vectors(batches), _ids(batches), _ids(batches, "copies"), _ids(batches, "mine")
        linked = x @ x.T >= threshold
        if mine.min() != mine.max():
            linked &= mine[:, None] != mine
        np.fill_diagonal(linked, False)
        return ids, linked @ copies

    counted = _per_group(pairs, ["component", "low", "high"], compare, "id bigint, links bigint")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, rounds: int = 6, min_recall: float = 0.99
) -> DataFrame:
    """Link vectors of one label whose cosine is at least threshold, and group what is linked.

    vectors: vec_id, embedding, label; other columns are ignored. Rows without a label, and
    vectors that are null, empty, zero or hold null or non-finite numbers, link with nothing.
    Equal vectors are searched once, so a group of copies has no cost of its own. After the
    first `rounds` searches, a sample is compared with every vector. Searches go on until, in a
    new sample, min_recall of the linked vectors have all their links inside their group, or
    until every vector has been sampled. Links are then counted exactly in each group.

    Returns one row per vector: vec_id, n_links and component_id, the smallest vec_id it reaches.
    """
    rows = vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector", "CAST(label AS string) AS label")
    usable = (
        "label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, v -> v IS NULL OR isnan(v) OR abs(v) = double('Infinity')) "
        "AND exists(vector, v -> v <> 0)"
    )
    keyed = stored(rows.selectExpr("vec_id", f"CASE WHEN {usable} THEN vector END AS vector", "label"), "vectors")
    classes = keyed.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    classes = stored(classes, "vector-classes")
    counts = classes.groupBy("label", F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("in_label"))
    searched = classes.withColumn("d", F.size("vector")).join(counts, ["label", "d"])
    searched = searched.withColumn("label", F.concat_ws("/", "d", "label"))
    edges, done, recall, last = None, 0, 0.0, None
    while recall < min_recall and (last is not None or not done):
        found = _links_of_rounds(searched, range(done, done + rounds), threshold)
        edges = found if edges is None else edges.unionByName(found)
        done += rounds
        groups = connected_components(edges := stored(edges, "vector-links"))
        recall, missed, last = _audit(searched, groups, threshold, last)
        log.info("%d searches found all links of %.4f of the audited vectors", done, recall)
        edges = edges.unionByName(missed)
    if recall < 1:
        groups = connected_components(edges)
    members = classes.join(groups.withColumnRenamed("node", "id"), "id")
    links = _count_links(members.select("id", "vector", "copies", "component"), threshold)
    found = classes.select("label", "vector", "id", "copies").join(groups.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left")
    found = found.selectExpr("label", "vector", "copies - 1 + coalesce(links, 0) AS n_links", "coalesce(component, id) AS component_id")
    return keyed.join(found, ["label", "vector"], "left").selectExpr(
        "vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component_id, vec_id) AS component_id"
    )
