"""Merge conversations that begin with the same turns into one tree, by vertical bitmaps.

Conversations are cut into shards of neighbouring ids. A shard's index gives for
each place and turn the set of conversations that have this turn there, as a
bitmap. From the root down, a node's bitmap is cut with those of the next place;
each result that isn't empty is a child. Shards name equal nodes equally, so one
grouping joins their trees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.scratch import stored

#: Conversations and turns after which a shard is full.
SHARD = 2048
SHARD_TURNS = 400_000
ROOT = bytes(16)


@dataclass
class PrefixTree:
    """``nodes`` has one row per node; ``ends`` has, for each node where conversations end, their ids.

    Both name a node by ``conv_id``, its smallest conversation, and ``depth``.
    ``ends`` has one row per node and shard: ``ids`` ascend within a row, and
    from row to row by ``first``, the row's smallest id.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all beginnings of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns are in the order of ``turn``, null first;
    equal ones are ordered by role and a hash of the text. Repeated rows are
    turns of their own. A null role or text counts as empty, and rows without
    ``conv_id`` belong to no conversation. ``conversations`` may list ids of
    further conversations, which have no turns. Without any conversation there
    are no nodes.

    Nodes are all different sequences of first turns, from the root, the empty
    one. ``nodes`` has ``conv_id``, ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (nodes without children from here down, itself included) and
    ``saved_chars``: characters from here down that the tree stores once while
    the conversations repeat them.

    A task holds the hashes of one shard's turns, 24 bytes each; a conversation
    is never split.
    """
    packed = _packed_conversations(turns, conversations)
    found = stored(packed.mapInArrow(
        _shard_trees, "key binary, parent binary, depth int, n_convs bigint, first bigint, ids array<bigint>"))
    merged = stored(found.groupBy("key", "parent", "depth").agg(F.sum("n_convs").alias("n_convs"), F.min("first").alias("conv_id")))
    children = merged.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(merged.join(children, "key", "left").fillna(0, "n_children"))

    # Along a conversation, all nodes from some depth on have it as their smallest one.
    own = nodes.groupBy(F.col("conv_id").alias("id")).agg(
        F.min("depth").alias("own_from"), F.bool_or(F.col("n_children") == 0).alias("own_leaf"))
    sums = packed.join(own, "id", "left").mapInArrow(_shard_sums, "key binary, n_leaves bigint, saved_chars bigint")
    sums = sums.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = found.where("ids is not null").join(merged.select("key", "conv_id"), "key")
    return PrefixTree(
        nodes.join(sums, "key").join(above, "parent", "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"),
        ends.select("conv_id", "depth", F.col("ids")[0].alias("first"), "ids"))


def _packed_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, sorted by id: ``id``, ``shard``, the hashes of its turns in a row, and their lengths."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        turns["conv_id"].cast("bigint").alias("id"), turns["turn"].alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"), F.length(text).cast("bigint").alias("chars"))
    if conversations is not None:
        ids = conversations.select(conversations["conv_id"].cast("bigint").alias("id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    rows = stored(rows.where("id is not null"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "key")
    return stored(rows.select("id", "key", "chars").mapInArrow(_pack, "id bigint, shard bigint, keys binary, chars array<bigint>"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows without a turn only say that the conversation exists."""
    ids, shards, keys, chars = [], [], [], []
    shard, turns = None, 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(shards, pa.int64()), pa.array([b"".join(k) for k in keys], pa.binary()), pa.array(chars, pa.list_(pa.int64()))],
            ["id", "shard", "keys", "chars"])

    for batch in batches:
        for conversation, key, length in zip(*(column.to_pylist() for column in batch.columns)):
            if not ids or ids[-1] != conversation:
                if len(ids) >= SHARD or turns >= SHARD_TURNS:
                    yield done()
                    ids, shards, keys, chars, turns = [], [], [], [], 0
                shard = conversation if not ids else shard
                ids.append(conversation)
                shards.append(shard)
                keys.append([])
                chars.append([])
            if key is not None:
                keys[-1].append(key)
                chars[-1].append(length)
                turns += 1
    if ids:
        yield done()


@dataclass
class _Tree:
    """The nodes of one shard, each after its parent; bitmaps have the place of each conversation in the shard."""

    keys: list[bytes]
    parents: list[int]
    depths: list[int]
    members: list[int]
    ends: list[int]


def _tree(conversations: list[bytes]) -> _Tree:
    """Walk down from the root; each conversation is given by the hashes of its turns."""
    having: list[dict[bytes, int]] = []
    ending: dict[int, int] = {}
    for place, turns in enumerate(conversations):
        bit, size = 1 << place, len(turns) // 16
        ending[size] = ending.get(size, 0) | bit
        while len(having) < size:
            having.append({})
        for depth in range(size):
            turn, postings = turns[16 * depth:16 * depth + 16], having[depth]
            postings[turn] = postings.get(turn, 0) | bit
    tree = _Tree([], [], [], [], [])
    waiting = [(ROOT, -1, 0, (1 << len(conversations)) - 1)]
    while waiting:
        key, parent, depth, members = waiting.pop()
        here, ends = len(tree.keys), members & ending.get(depth, 0)
        tree.keys.append(key)
        tree.parents.append(parent)
        tree.depths.append(depth)
        tree.members.append(members)
        tree.ends.append(ends)
        left = members ^ ends
        while left:
            turn = conversations[_lowest(left)][16 * depth:16 * depth + 16]
            child = left & having[depth][turn]
            left ^= child
            waiting.append((hashlib.md5(key + turn).digest(), here, depth + 1, child))
    return tree


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Runs of neighbouring rows of the same shard, by column."""
    rows: dict[str, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if rows and (row["shard"] != rows["shard"][-1] or len(rows["id"]) >= SHARD):
                yield rows
                rows = {}
            for name, value in row.items():
                rows.setdefault(name, []).append(value)
    if rows:
        yield rows


def _shard_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        tree, ids = _tree(shard["keys"]), shard["id"]
        yield pa.RecordBatch.from_arrays([
            pa.array(tree.keys, pa.binary()),
            pa.array([tree.keys[p] if p >= 0 else None for p in tree.parents], pa.binary()),
            pa.array(tree.depths, pa.int32()),
            pa.array([m.bit_count() for m in tree.members], pa.int64()),
            pa.array([ids[_lowest(m)] for m in tree.members], pa.int64()),
            pa.array([[ids[k] for k in _places(e)] if e else None for e in tree.ends], pa.list_(pa.int64())),
        ], ["key", "parent", "depth", "n_convs", "first", "ids"])


def _last_chars(shard: dict[str, list], members: int, depth: int) -> int:
    return shard["chars"][_lowest(members)][depth - 1] if depth else 0


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard's conversations add to the sums of each node and all nodes above it.

    A node counts where its smallest conversation is, so that it counts once over all shards.
    """
    for shard in _shards(batches):
        tree = _tree(shard["keys"])
        leaves, saved = [0] * len(tree.keys), [0] * len(tree.keys)
        for node in reversed(range(len(tree.keys))):
            members, depth = tree.members[node], tree.depths[node]
            leaves[node] += sum(bool(shard["own_leaf"][k]) for k in _places(tree.ends[node]))
            owned = any(shard["own_from"][k] is not None and shard["own_from"][k] <= depth for k in _places(members))
            saved[node] += (members.bit_count() - owned) * _last_chars(shard, members, depth)
            if (above := tree.parents[node]) >= 0:
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        yield pa.RecordBatch.from_arrays(
            [pa.array(tree.keys, pa.binary()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["key", "n_leaves", "saved_chars"])
