"""Connected components of an undirected graph held as DataFrames.

Components come from the alternating large-star / small-star contraction of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014). Each step is one
aggregation and one join over the edge list:

- large-star: every node links each larger neighbour to the smallest node of its
  neighbourhood (itself included);
- small-star: every node links itself and each smaller neighbour to the smallest of them.

Both preserve connectivity and never emit more edges than they read, and a node of any
degree costs work linear in its degree, never pairs of its neighbours. With nodes in a
pseudo-random order (a hash of the node, then the node itself) the loop converges in
O(log^2 n) rounds, independent of the graph's diameter; at the end every component is a
star around its smallest node. Each round's edges are checkpointed to the session's
checkpoint folder, which cuts lineage, so a lost executor only costs the current round.

Every node also carries a label (NULL for hub nodes that only connect others); a
component's label is the smallest non-NULL label among its nodes, one partial aggregate
per component. Group-wide links (all names sharing a civilian name) are expressed as
edges to one hub node per group, so a group of n names costs n edges, not n^2 pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sources.tables import shared_work_root

_HASH_WIDTH = 16


def _order_key(node: Column) -> Column:
    """The node's text behind a fixed-width hex hash: string order is hash order, then node."""
    return F.concat(F.lpad(F.hex(F.xxhash64(node)), _HASH_WIDTH, "0"), node)


def _node_of(key: Column) -> Column:
    """Inverse of ``_order_key``."""
    return key.substr(F.lit(_HASH_WIDTH + 1), F.char_length(key))


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as ``(hi, lo)`` with ``hi > lo``; self-loops dropped."""
    u, v = F.col("u"), F.col("v")
    return edges.where(u != v).select(F.greatest(u, v).alias("hi"), F.least(u, v).alias("lo")).distinct()


def _smallest_below(edges: DataFrame) -> DataFrame:
    """``(node, m)``: each node's smallest smaller neighbour, for nodes that have one."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    # A node's smallest neighbourhood member is its smallest smaller neighbour, or itself;
    # every larger neighbour is linked to it.
    m = _smallest_below(edges)
    linked = edges.join(m, edges["lo"] == m["node"], "left")
    return linked.select(F.col("hi").alias("u"), F.coalesce(F.col("m"), F.col("lo")).alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours are linked to the smallest of them.
    m = _smallest_below(edges)
    moved = edges.join(m, edges["hi"] == m["node"]).select(F.col("lo").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(m.select(F.col("node").alias("u"), F.col("m").alias("v")))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and that neighbour has none.

    One aggregation over the edges, counted from both ends.
    """
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``nodes(node, label)``, ``edges(src, dst)`` to ``(node, component)``.

    ``component`` is the smallest non-NULL label among the nodes connected to the node
    (NULL when there is none). A node that only appears in ``edges`` has a NULL label.
    ``max_rounds`` only guards against a runaway loop; reaching it is an error, never a
    truncated answer.
    """
    shared_work_root(edges.sparkSession)
    keyed = edges.select(_order_key(F.col("src")).alias("u"), _order_key(F.col("dst")).alias("v"))
    current = _canonical(keyed).checkpoint(eager=True)
    for _ in range(max_rounds):
        current = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Every linked node is now a star centre or a leaf of exactly one centre.
    root_of = (
        current.select(F.col("hi").alias("key"), F.col("lo").alias("root"))
        .unionByName(current.select(F.col("lo").alias("key"), F.col("lo").alias("root")))
        .distinct()
        .select(_node_of(F.col("key")).alias("node"), "root")
    )
    own = nodes.select("node", "label").groupBy("node").agg(F.min("label").alias("label"))
    linked = root_of.join(own, "node", "left")
    component_label = linked.groupBy("root").agg(F.min("label").alias("component"))
    members = linked.join(component_label, "root").select("node", "component")
    isolated = own.join(root_of, "node", "left_anti").select("node", F.col("label").alias("component"))
    return members.unionByName(isolated)
