"""The tree of shared beginnings of conversations.

Conversations with the same first turns share a path from the root, so training on the tree
computes each shared turn once. Every conversation becomes one sort key, the digests of its
turns. Sorting by key in ranges puts the members of every node side by side, mostly inside one
range; the few nodes that reach over the edge of a range are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwright.llm.storage import stored

DIGEST_BYTES = 16
# A turn in a key: its digest, then its number of words.
TURN_BYTES = DIGEST_BYTES + 8
# Columns of turns compared at once, so one very long conversation does not widen the matrix for all.
BLOCK_TURNS = 64
# Conversation ids are joined in stretches of 2 to this power, so no row holds a large group whole.
STRETCH_BITS = 16


def _keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and key, the binary string of its turns in order."""
    content = "concat(length(r), ':', r, t)"
    turn = F.expr(
        f"concat(substr(sha2({content}, 256), 1, {2 * DIGEST_BYTES}), lpad(hex(regexp_count(t, '[^\\\\x20\\\\x09-\\\\x0D]+')), 16, '0'))"
    )
    rows = turns.selectExpr("conv_id", "turn", "coalesce(role, '') AS r", "coalesce(text, '') AS t").select("conv_id", "turn", turn.alias("item"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "item")))["item"]
    keys = rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("key"))
    every = conversations.select("conv_id").distinct().where("conv_id IS NOT NULL")
    return every.join(keys, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))


def _merge_equal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different conversation, from rows sorted by key and id."""
    key, low, count, digest = None, None, 0, None
    for batch in batches:
        out = []
        for k, lowest, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if k == key:
                digest.update(b",")
                count += n
            else:
                if key is not None:
                    out.append((key, low, count, digest.hexdigest()))
                key, low, count, digest = k, lowest, n, hashlib.sha256()
            digest.update(ids.encode())
        if out:
            yield _rows(out, DIFFERENT)
    if key is not None:
        yield _rows([(key, low, count, digest.hexdigest())], DIFFERENT)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


DIFFERENT = pa.schema([("key", pa.binary()), ("low", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


def _different_conversations(keys: DataFrame) -> DataFrame:
    """Every different conversation once, longer before shorter, in numbered ranges of keys.

    Returns shard, key, low (its smallest conv_id), n (how many equal it) and ends (SHA-256 of
    their ids). Equal conversations are gathered in stretches of ids, which one task only reads
    past, so their number may be any.
    """
    stretch = F.shiftright("conv_id", STRETCH_BITS).alias("stretch")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    merged = keys.groupBy("key", stretch).agg(F.min("conv_id").alias("low"), F.count(F.lit(1)).alias("n"), ids)
    merged = stored(merged, "conversation-keys")
    ranges = merged.repartitionByRange(F.desc("key")).sortWithinPartitions(F.desc("key"), "stretch")
    different = ranges.select("key", "low", "n", "ids").mapInArrow(_merge_equal, "key binary, low bigint, n bigint, ends string")
    return stored(different.withColumn("shard", F.spark_partition_id()), "different-conversations")


def _order(turns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a ragged table of turn ids in descending order, longer rows before their beginnings.

    turns: the ids (1 and up) of all rows, one row after another. Blocks of columns are sorted
    from the last to the first, each as a matrix padded with zeros, over the rows that reach it.
    """
    starts, rank = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64)
    for first in range((int(lengths.max(initial=0)) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        rows = np.flatnonzero(lengths > first)
        matrix = _block(turns, starts[rows] + first, lengths[rows] - first)
        columns = (rank[rows], *matrix.T[::-1])
        order = np.lexsort(columns)
        new = np.zeros(len(rows), bool)
        for column in columns:
            new[1:] |= column[order][1:] != column[order][:-1]
        rank[rows[order]] = 1 + np.cumsum(new)
    return np.argsort(-rank, kind="stable")


def _block(turns: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """A matrix of the next BLOCK_TURNS turn ids of each row, zero where a row has ended."""
    column = np.arange(min(BLOCK_TURNS, int(left.max())))
    inside = column < left[:, None]
    return np.where(inside, turns[np.where(inside, starts[:, None] + column, 0)], 0)


def _shared_with_last(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before it; -1 for the first row."""
    shared = np.zeros(len(lengths), np.int64)
    same = np.arange(1, len(lengths))
    first = 0
    while len(same := same[np.minimum(lengths[same], lengths[same - 1]) > first]):
        here = _block(turns, starts[same] + first, lengths[same] - first)
        last = _block(turns, starts[same - 1] + first, lengths[same - 1] - first)
        width = min(here.shape[1], last.shape[1])
        changed = np.logical_or.accumulate((here[:, :width] != last[:, :width]) | (here[:, :width] == 0), axis=1)
        shared[same] += width - changed.sum(axis=1)
        same, first = same[~changed[:, -1]], first + BLOCK_TURNS
    shared[:1] = -1
    return shared


NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_words", pa.int64()), ("ends", pa.string()),
])
NODES_DDL = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_words bigint, ends string"
)


def _edge_nodes(key: bytes) -> list[bytes]:
    """An identity for each node on the path of a conversation, the root first."""
    digest, found = hashlib.sha256(), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        found.append(digest.digest())
        digest.update(key[at : at + TURN_BYTES])
    return found


def _turn_ids(items: np.ndarray) -> np.ndarray:
    """Number equal digests alike, from 1 up."""
    order = np.lexsort((items[:, 1], items[:, 0]))
    new = np.ones(len(items), np.int64)
    new[1:] = (items[order][1:, :2] != items[order][:-1, :2]).any(axis=1)
    ids = np.zeros(len(items), np.int64)
    ids[order] = np.cumsum(new)
    return ids


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one range of conversations.

    A row without `low` is the last conversation of the range before, and tells which nodes
    began there. Nodes that hold the first or the last conversation may reach into another range:
    they carry an identity in `node`, and are to be summed by it; their children name it in
    `parent`. All measures are sums over the members, so parts of a node just add up.
    """
    keys = table.column("key").to_pylist()
    lengths = np.array([len(k) // TURN_BYTES for k in keys], np.int64)
    items = np.frombuffer(b"".join(keys), ">u8").reshape(-1, TURN_BYTES // 8)
    turns, words = _turn_ids(items), np.concatenate(([0], np.cumsum(items[:, 2].astype(np.int64))))

    order = _order(turns, lengths)
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    shared = _shared_with_last(turns, starts, lengths)
    if not table.column("low")[order[0]].is_valid:
        order, starts, lengths, shared = order[1:], starts[1:], lengths[1:], shared[1:]
    table = table.take(pa.array(order))
    low, count, ends = table.column("low").to_numpy(), table.column("n").to_numpy(), table.column("ends")
    edges = [(0, _edge_nodes(keys[order[0]])), (len(order) - 1, _edge_nodes(keys[order[-1]]))]

    def words_after(rows: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        return words[starts[rows] + lengths[rows]] - words[starts[rows] + turn]

    rows, levels, above = np.arange(len(order)), [], None
    for depth in range(int(lengths.max()) + 1):
        # Longer rows come before their beginnings, so those that go on stay grouped by node.
        rows = rows[lengths[rows] >= depth]
        begins = shared[rows] < depth
        begins[0] = True
        first = np.flatnonzero(begins)
        at = rows[first]

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values.astype(np.int64), first))

        own = max(depth - 1, 0)
        saved = count[rows] * words_after(rows, own) - words_after(rows, np.maximum(shared[rows], own))
        smallest, node = np.minimum.reduceat(low[rows], first), np.full(len(at), None, object)
        for row, path in edges:
            if len(path) > depth:
                node[np.searchsorted(at, row, "right") - 1] = path[depth]
        parent, parent_low = np.full(len(at), None, object), np.full(len(at), None, object)
        if above:
            group = np.searchsorted(above[0], at, "right") - 1
            parent = above[2][group]
            parent_low = np.where(pd.isna(parent), above[1][group].astype(object), None)
        ending = rows[lengths[rows] == depth]
        end_row = np.full(len(at), -1)
        end_row[np.searchsorted(at, ending, "right") - 1] = ending
        columns = [
            pa.array(node, pa.binary()), pa.array(parent, pa.binary()), pa.array(np.full(len(at), depth)),
            pa.array(smallest), pa.array(parent_low, pa.int64()), total(count[rows]),
            total((shared[rows] <= depth) & (lengths[rows] > depth)), total(shared[rows] < lengths[rows]), total(saved),
            ends.take(pa.array(end_row, mask=end_row < 0)),
        ]
        levels.append(pa.table(columns, schema=NODES))
        above = at, smallest, node
    return pa.concat_tables(levels)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the tree of all beginnings of conversations, with what sharing them saves.

    turns: conv_id (bigint), turn (its place in the conversation), role and text; other columns
    are ignored. Turns are ordered by `turn`, null first, and equal ones by their content; a null
    role or text counts as an empty one, and a repeated row is a turn of its own. conversations:
    a table with the conv_id of all conversations, so that those without turns count as well; by
    default those in `turns`. Rows without conv_id are left out. No conversations, no nodes.

    A node stands for one sequence of first turns; the root has none. Its members are the
    conversations that begin with it. Returns one row per node: conv_id (its smallest member) and
    depth (number of turns) name it; parent_conv_id names its parent, one turn shorter, and is
    null for the root; n_convs counts its members and n_children its child nodes; n_leaves counts
    the nodes without children at or below it; saved_words sums, over all nodes at or below it,
    the words of the node's last turn times its members but one; ends_sha256 is the SHA-256 of the
    ids of the members that end there, in ascending order with commas between.

    A conversation's key takes 24 bytes a turn, and must fit into one task.
    """
    different = _different_conversations(_keys(turns, turns if conversations is None else conversations))
    # One row per range, so this window is small however many conversations there are.
    last = different.groupBy("shard").agg(F.min("key").alias("key"))
    last = last.withColumn("shard", F.lead("shard").over(Window.orderBy("shard"))).where("shard IS NOT NULL")
    ranges = different.unionByName(last, allowMissingColumns=True).withColumn("n", F.coalesce("n", F.lit(0)))
    parts = stored(ranges.groupBy("shard").applyInArrow(shard_nodes, NODES_DDL), "tree-parts")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_words")]
    first = [F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), F.max("ends").alias("ends")]
    edge = stored(parts.where("node IS NOT NULL").groupBy("node", "parent", "depth").agg(*first, *sums), "tree-edges")
    nodes = parts.where("node IS NULL").unionByName(edge)
    names = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("found_conv_id"))
    below = nodes.where("parent IS NOT NULL").join(names, "parent").withColumn("parent_conv_id", F.col("found_conv_id"))
    return nodes.where("parent IS NULL").unionByName(below.drop("found_conv_id")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words",
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
