"""The prefix trie of a set of conversations: what they share from their first turn on.

Conversations are sorted by the digests of their turns, so that those with a common beginning are
neighbours. Each pair of neighbours is an edge as deep as the number of turns they share. Joining
the edges from the deepest upwards with union-find gives the trie: where two groups join, a node
branches.

The sorted conversations are dealt over partitions by range, and equal ones are counted as one
beforehand, so a beginning shared by most of the corpus is spread over many tasks. A partition
builds the trie of its own conversations. Only nodes on its first and last path can continue in
another partition. Their numbers are sums over conversations or over nodes that begin in the
partition, so the parts of such a node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.inputs import settled

_DIGEST_BYTES = 16
_IDS_PER_BLOCK = 1 << 16
_NODE = (
    "path_id binary, parent_id binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_chars bigint, goes_on boolean, parent_goes_on boolean"
)


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: every conversation with its turns in order, as digests and lengths.

    ``conversations`` has one row per turn: ``(conv_id, turn, role, text)``. A NULL turn comes
    first, equal turn numbers are ordered by digest, a NULL role or text is empty, and rows
    without ``conv_id`` are left out. A turn takes some 30 bytes, whatever its text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.unhex(digest).alias("digest"), F.char_length(text).alias("n_chars")).alias("t")
    )
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["n_chars"].alias("n_chars")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns"))


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, path_id, lengths)`` from ``(conv_id, turns)``: the digests end to end."""
    joined = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    paths = conversations.select("conv_id", F.unhex(joined).alias("path"), F.col("turns.n_chars").alias("lengths"))
    return settled(paths.select("conv_id", "path", F.unhex(F.md5("path")).alias("path_id"), "lengths"))


def _shared_turns(one: bytes, other: bytes) -> int:
    low, high = 0, min(len(one), len(other)) // _DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if one[: middle * _DIGEST_BYTES] == other[: middle * _DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class PrefixForest:
    """Compact nodes of sorted, distinct paths, joined by union-find over neighbouring paths.

    A node stands for the unbranched stretch above it as well. ``first`` and ``last`` are the
    paths that it covers, ``parent`` is the node it hangs from (-1: none), ``branches`` counts the
    nodes that hang from it.
    """

    def __init__(self, depths: list[int], shared: list[int], convs: list[int]):
        self.depth, self.conv = list(depths), list(convs)
        self.first, self.last = list(range(len(depths))), list(range(len(depths)))
        self.parent, self.branches = [-1] * len(depths), [[] for _ in depths]
        group, top = list(range(len(depths))), list(range(len(depths)))

        def find(path: int) -> int:
            while group[path] != path:
                group[path] = path = group[group[path]]
            return path

        # The deepest edges first; equally deep ones from left to right, so that only the left
        # group can already have its node at that depth.
        for edge in sorted(range(1, len(depths)), key=lambda e: (-shared[e], e)):
            left, right = find(edge - 1), find(edge)
            node, below = top[left], top[right]
            if self.depth[node] > shared[edge]:
                node = self._branch(shared[edge], node)
            self._hang(below, node)
            group[right], top[left] = left, node

    def _branch(self, depth: int, below: int) -> int:
        node = len(self.depth)
        for values, value in ((self.depth, depth), (self.conv, self.conv[below]), (self.parent, -1), (self.branches, [])):
            values.append(value)
        self.first.append(self.first[below])
        self.last.append(self.last[below])
        self._hang(below, node)
        return node

    def _hang(self, below: int, node: int) -> None:
        self.parent[below] = node
        self.branches[node].append(below)
        self.conv[node] = min(self.conv[node], self.conv[below])
        self.last[node] = max(self.last[node], self.last[below])


def _stretch_ids(path: bytes, above: int, depth: int) -> Iterator[bytes]:
    """Ids of the path's beginnings with ``above`` to ``depth`` turns."""
    digest = hashlib.md5(path[: max(above, 0) * _DIGEST_BYTES])
    for turn in range(max(above, 0), depth + 1):
        yield digest.digest()
        digest.update(path[turn * _DIGEST_BYTES : (turn + 1) * _DIGEST_BYTES])


def _nodes(rows: pa.Table, before: int, after: int) -> pa.RecordBatch:
    """All trie nodes of a partition's paths, which share ``before`` and ``after`` turns with the
    neighbouring partitions (-1: there is none)."""
    paths, counts = rows["path"].to_pylist(), rows["n"].to_numpy()
    depths = np.array([len(p) // _DIGEST_BYTES for p in paths], np.int64)
    shared = np.array([before, *map(_shared_turns, paths[:-1], paths[1:])], np.int64)
    forest = PrefixForest(depths.tolist(), shared.tolist(), rows["conv_id"].to_pylist())

    # Characters of the first k turns of path i: spent[at[i] + k] - spent[at[i]].
    spent = np.r_[0, np.cumsum(np.array([n for own in rows["lengths"].to_pylist() for n in own], np.int64))]
    at = np.cumsum(depths) - depths
    chars = spent[at + depths] - spent[at]
    is_leaf = np.r_[shared[1:], after] < depths
    sums = [
        np.r_[0, np.cumsum(v)]
        for v in (counts, is_leaf.astype(np.int64), counts * chars, chars - spent[at + np.maximum(shared, 0)] + spent[at])
    ]

    # One row per node: a compact node and the unbranched stretch above it.
    depth, parent = np.array(forest.depth), np.array(forest.parent)
    above = np.where(parent < 0, -1, depth[parent])
    node = np.repeat(np.arange(len(depth)), depth - above)
    level = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - depth, depth - above) + 1
    first, end = np.array(forest.first)[node], np.array(forest.last)[node] + 1
    n_convs, n_leaves, gross, own = (s[end] - s[first] for s in sums)
    start = at[first]
    gross = gross - n_convs * (spent[start + np.maximum(level - 1, 0)] - spent[start])
    # Nodes of the first path that lie above this one, but began in this partition, don't count.
    began = np.maximum(shared[first], 0)
    own = own - (spent[start + np.maximum(began, level - 1)] - spent[start + began])

    # A child that began in an earlier partition is counted there.
    branches = np.array([sum(1 for b in own if forest.first[b] or before <= d) for own, d in zip(forest.branches, forest.depth, strict=True)])
    one_below = np.where((first == 0) & (before > level), 0, 1)
    n_children = np.where(level == depth[node], branches[node], one_below)

    def continued(first: np.ndarray, end: np.ndarray, level: np.ndarray) -> np.ndarray:
        return (first == 0) & (level <= before) | (end == len(paths)) & (level <= after)

    conv = np.array(forest.conv)
    holder = np.where(level - 1 > above[node], node, parent[node])
    parent_goes_on = continued(np.array(forest.first)[holder], np.array(forest.last)[holder] + 1, level - 1)
    ids = [list(_stretch_ids(paths[f], a, d)) for f, a, d in zip(forest.first, above.tolist(), depth.tolist(), strict=True)]
    columns = {
        "path_id": pa.array([i for own, a in zip(ids, above.tolist(), strict=True) for i in own[a >= 0 :]], pa.binary()),
        "parent_id": pa.array([i for own, a in zip(ids, above.tolist(), strict=True) for i in ([None] * (a < 0) + own[:-1])], pa.binary()),
        "depth": pa.array(level),
        "conv_id": pa.array(conv[node]),
        "parent_conv_id": pa.array(conv[holder], mask=level == 0),
        "n_convs": pa.array(n_convs),
        "n_children": pa.array(n_children),
        "n_leaves": pa.array(n_leaves),
        "saved_chars": pa.array(gross - own),
        "goes_on": pa.array(continued(first, end, level)),
        "parent_goes_on": pa.array(parent_goes_on & (level > 0)),
    }
    return pa.record_batch(list(columns.values()), names=list(columns))


def _outer_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for b in batches:
        if b.num_rows:
            first = first or b.slice(0, 1)
            last = b.slice(b.num_rows - 1, 1)
    if last is not None:
        columns = [first.column("part"), first.column("path"), last.column("path")]
        yield pa.record_batch(columns, names=["part", "first", "last"])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per trie node, from the ``turn_paths`` of a set of conversations.

    A node is a distinct sequence of first turns, from the root without turns. ``path_id`` is the
    digest of the sequence and equals that of the conversations that end there; ``conv_id`` is the
    smallest conversation that begins with it, so (conv_id, depth) is unique too. ``n_convs``
    counts those conversations, ``n_children`` the longer sequences by one turn, ``n_leaves`` the
    childless nodes in the subtree. ``saved_chars`` is what storing each turn of the subtree once
    saves. The root has no parent. Without conversations there are no nodes.
    """
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("lengths").alias("lengths"))
    in_order = distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("part", F.spark_partition_id())
    in_order = settled(in_order)

    # Two paths per partition; only the number of turns they share is sent back.
    outer = sorted(in_order.select("part", "path").mapInArrow(_outer_paths, "part int, first binary, last binary").collect())
    between = [-1, *(_shared_turns(a["last"], b["first"]) for a, b in zip(outer, outer[1:])), -1]
    seams = {o["part"]: (between[i], between[i + 1]) for i, o in enumerate(outer)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield _nodes(pa.Table.from_batches(rows), *seams[rows[0].column("part")[0].as_py()])

    parts = settled(in_order.mapInArrow(build, _NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    merged = parts.where("goes_on").groupBy("path_id", "parent_id", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    merged = settled(merged)
    columns = ["path_id", "parent_id", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    whole = parts.where("not goes_on").select(*columns, "parent_conv_id", "parent_goes_on")
    nodes = whole.unionByName(merged.select(*columns, F.lit(None).cast("bigint").alias("parent_conv_id"), F.lit(True).alias("parent_goes_on")))
    parents = merged.select(F.col("path_id").alias("merged_id"), F.col("conv_id").alias("merged_conv_id"))
    wanted = F.when(F.col("parent_goes_on"), F.col("parent_id"))
    found = nodes.join(parents, wanted == F.col("merged_id"), "left")
    parent = F.when(F.col("parent_goes_on"), F.col("merged_conv_id")).otherwise(F.col("parent_conv_id"))
    return found.select(*columns[:4], parent.alias("parent_conv_id"), *columns[4:])


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's id lists, which arrive in order; only the digest is held."""
    current, digest = None, None

    def done(finished: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([p for p, _ in finished], pa.binary()), pa.array([d for _, d in finished], pa.string())]
        return pa.record_batch(columns, names=["path_id", "ends_sha256"])

    for b in batches:
        finished = []
        for path_id, ids in zip(b.column("path_id").to_pylist(), b.column("ids"), strict=True):
            if path_id == current:
                digest.update(b",")
            else:
                if digest:
                    finished.append((current, digest.hexdigest()))
                current, digest = path_id, hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield done(finished)
    if digest:
        yield done([(current, digest.hexdigest())])


def end_digests(paths: DataFrame) -> DataFrame:
    """``(path_id, ends_sha256)``: SHA-256 over the ids of the conversations with each path,
    ascending and joined by commas. The ids of a frequent path are gathered in blocks."""
    block = F.expr(f"conv_id div {_IDS_PER_BLOCK}")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    blocks = paths.groupBy("path_id", block.alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("path_id").sortWithinPartitions("path_id", "block").select("path_id", "ids")
    return ordered.mapInArrow(_running_digests, "path_id binary, ends_sha256 string")
