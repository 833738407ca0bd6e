"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from vectors that
lie close together in a few random orderings, and each round improves them: the neighbours of
a vector, in either direction, are compared with each other, since neighbours of neighbours
are likely neighbours. List entries at or above the threshold become links, and linked vectors
form groups.

A list that fills up with links can't name them all. Links are therefore counted inside each
group, block against block, without ever writing out the pairs. An audit compares a bounded
sample of vectors with the whole table; if too many of their links cross group borders, the
lists are enlarged and refined further. Where lists don't reach the recall, or links are too rare
for a sample to tell, all vectors of a label are compared instead, block against block.

Equal vectors are one vector until the end, and only vectors of the same label are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.inputs import settled
from rollcall.operators.graph import connected_components

_ORDERINGS = 4
_START_BLOCK = 256
_COUNT_BLOCK = 1024
_OFFERS = 3
_COMPARED_BLOCK = 2048
#: An audit needs so many vectors with links; its sample grows up to so many times for them.
_LEAST_LINKED = 100
_SAMPLE_GROWTH = 16
_EDGES = "src bigint, dst bigint, sim double"


def _units(raw: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision from the vectors' bytes."""
    v = np.frombuffer(b"".join(raw.to_pylist()), np.float64).reshape(len(raw), -1)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v**2).sum(1, keepdims=True))


def _record(columns: dict[str, tuple[object, pa.DataType]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def _edges(src: np.ndarray, dst: np.ndarray, sim: np.ndarray) -> pa.RecordBatch:
    return _record({"src": (src, pa.int64()), "dst": (dst, pa.int64()), "sim": (sim, pa.float64())})


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors' bytes; NULL for those that can't have a cosine."""
    for b in batches:
        raw = []
        for vector in b.column("embedding"):
            values = vector.as_py()
            v = np.array(values if values else [np.nan], float)
            raw.append(v.tobytes() if np.isfinite(v).all() and v.any() else None)
        yield pa.record_batch([b.column("vec_id"), b.column("label"), pa.array(raw, pa.binary())], names=["vec_id", "label", "raw"])


def _sketch(seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the side of 32 random planes that each vector lies on, as one number to sort by."""
    for b in batches:
        code = np.zeros(b.num_rows, np.int64)
        sizes = np.array([len(r) for r in b.column("raw").to_pylist()])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            planes = np.random.default_rng(seed).standard_normal((size // 8, 32))
            sides = _units(b.column("raw").take(pa.array(own))) @ planes > 0
            code[own] = sides @ (1 << np.arange(32, dtype=np.int64))
        yield pa.record_batch([*b.columns, pa.array(code)], names=[*b.schema.names, "code"])


def _nearest_in_blocks(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids, labels = b.column("id").to_numpy(), b.column("space").to_pylist()
        starts = [i for i in range(b.num_rows) if i == 0 or labels[i] != labels[i - 1]] + [b.num_rows]
        for first, last in zip(starts, starts[1:], strict=False):
            for at in range(first, last, _START_BLOCK):
                own = ids[at : min(at + _START_BLOCK, last)]
                units = _units(b.column("raw").slice(at, len(own)))
                sims = units @ units.T
                np.fill_diagonal(sims, -2)
                near = np.argsort(-sims, axis=1, kind="stable")[:, : min(k, len(own) - 1)]
                src = np.repeat(np.arange(len(own)), near.shape[1])
                yield _edges(own[src], own[near.ravel()], sims[src, near.ravel()])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each list of neighbours, the best new partners that its members offer each other."""
    for b in batches:
        found = []
        for members in b.column("members"):
            fields = members.values
            ids, floors = fields.field("id").to_numpy(), fields.field("floor").to_numpy()
            units = _units(fields.field("raw"))
            sims = units @ units.T
            np.fill_diagonal(sims, -2)
            best = np.argsort(-sims, axis=1, kind="stable")[:, :_OFFERS]
            src = np.repeat(np.arange(len(ids)), best.shape[1])
            dst = best.ravel()
            better = (sims[src, dst] > floors[src]) & (src != dst)
            found.append((ids[src[better]], ids[dst[better]], sims[src, dst][better]))
        if found:
            yield _edges(*(np.concatenate(c) for c in zip(*found, strict=True)))


def _longest(edges: DataFrame, k: int) -> DataFrame:
    """Each vector's ``k`` nearest of the neighbours offered."""
    once = edges.groupBy("src", "dst").agg(F.max("sim").alias("sim"))
    rank = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("sim"), "dst"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _start(points: DataFrame, k: int) -> DataFrame:
    tables = []
    for seed in range(_ORDERINGS):
        coded = points.mapInArrow(partial(_sketch, seed), "id bigint, space string, raw binary, code bigint")
        ordered = coded.repartitionByRange("space", "code", "id").sortWithinPartitions("space", "code", "id")
        tables.append(ordered.mapInArrow(partial(_nearest_in_blocks, k), _EDGES))
    together = tables[0]
    for table in tables[1:]:
        together = together.unionByName(table)
    return settled(_longest(together, k))


def _refine(points: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """One round: neighbours of neighbours are offered, and the best ``k`` stay."""
    back = graph.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "sim")
    around = _longest(graph.unionByName(back), 2 * k).select(F.col("src").alias("pivot"), F.col("dst").alias("id"))
    full = graph.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"), F.min("sim").alias("least"))
    floor = F.when(F.col("n") >= k, F.col("least")).otherwise(-2.0).alias("floor")
    members = points.select("id", "raw").join(full, "id", "left").select("id", "raw", floor)
    lists = around.join(members, "id").groupBy("pivot").agg(F.collect_list(F.struct("id", "floor", "raw")).alias("members"))
    offers = lists.where(F.size("members") > 1).select("members").mapInArrow(_compare_neighbours, _EDGES)
    return settled(_longest(graph.unionByName(offers), k))


def _components(points: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """``(id, component)`` over the links in the lists."""
    links = graph.where(F.col("sim") >= threshold)
    nodes = points.select(F.col("id").cast("string").alias("node"), F.col("id").alias("label"))
    ends = links.select(F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst"))
    found = connected_components(nodes, ends)
    return settled(found.select(F.col("node").cast("bigint").alias("id"), "component"))


def _sampled_links(points: DataFrame, threshold: float, rows: int) -> DataFrame:
    """All links of a sample of vectors, found by comparing it with every vector; ``dst`` is in the sample."""
    sample = points.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()
    spaces = np.array(sample["space"].to_pylist())
    units = {s: (sample.filter(pa.array(spaces == s))) for s in np.unique(spaces)}
    units = {s: (t["id"].to_numpy(), _units(t["raw"])) for s, t in units.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = np.array(b.column("space").to_pylist())
            for space, (ids, vectors) in units.items():
                at = np.flatnonzero(own == space)
                if len(at):
                    sims = _units(b.column("raw").take(pa.array(at))) @ vectors.T
                    i, j = np.nonzero(sims >= threshold)
                    yield _edges(b.column("id").to_numpy()[at[i]], ids[j], sims[i, j])

    return points.mapInArrow(compare, _EDGES).where("src <> dst")


def _recall(true: DataFrame, components: DataFrame) -> float:
    """Share of a sampled vector's links that lie within its group, as a mean over the vectors."""
    ends = [components.select(F.col("id").alias(e), F.col("component").alias(f"{e}_group")) for e in ("src", "dst")]
    inside = F.avg((F.col("src_group") == F.col("dst_group")).cast("double")).alias("inside")
    return true.join(ends[0], "src").join(ends[1], "dst").groupBy("dst").agg(inside).agg(F.avg("inside")).first()[0]


def _stars(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(centre, member)`` pairs that connect what the symmetric matrix ``linked`` connects."""
    free, centres, members = linked.any(1), [], []
    while free.any():
        centre = int(free.argmax())
        free[centre] = False
        fresh = np.array([centre])
        while len(fresh):
            fresh = np.flatnonzero(linked[fresh].any(0) & free)
            free[fresh] = False
            centres.append(np.full(len(fresh), centre))
            members.append(fresh)
    return (np.concatenate(centres), np.concatenate(members)) if centres else (np.zeros(0, int), np.zeros(0, int))


def _compare_cell(threshold: float, cell: pa.Table) -> pa.Table:
    """Connects the vectors of a cell that are linked between its two blocks, or within its only one."""
    ids, blocks, units = cell["id"].to_numpy(), cell["block"].to_numpy(), _units(cell["raw"])
    i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
    left, right = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
    a, b = np.nonzero(units[left] @ units[right].T >= threshold)
    a, b = left[a], right[b]
    ends, at = np.unique(np.r_[a[a != b], b[a != b]], return_inverse=True)
    linked = np.zeros((len(ends), len(ends)), bool)
    linked[at[: len(at) // 2], at[len(at) // 2 :]] = True
    src, dst = _stars(linked | linked.T)
    return pa.Table.from_batches([_edges(ids[ends[src]], ids[ends[dst]], np.ones(len(src)))])


def _compared_edges(points: DataFrame, threshold: float) -> DataFrame:
    """Edges that connect all linked vectors, from comparing every pair within a space."""
    sizes = points.groupBy("space").agg(F.ceil(F.count("*") / _COMPARED_BLOCK).alias("blocks"))

    def compare(cell: pa.Table) -> pa.Table:
        return _compare_cell(threshold, cell)

    return _cells(points.join(sizes, "space"), "space").groupBy("space", "i", "j").applyInArrow(compare, _EDGES)


def _cells(members: DataFrame, group: str) -> DataFrame:
    """Deals each group into its number of ``blocks``; every pair of blocks ``i <= j`` is a cell."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    columns = [c for c in members.columns if c not in (group, "blocks")]
    return other.select(group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), *columns, "block")


def _count_links(threshold: float, cell: pa.Table) -> pa.Table:
    """Links between the two blocks of a cell, counting every copy of a vector."""
    ids, copies, blocks = (cell[c].to_numpy() for c in ("id", "copies", "block"))
    units = _units(cell["raw"])
    i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
    left, right = np.flatnonzero(blocks == i), np.flatnonzero(blocks == j)
    linked = units[left] @ units[right].T >= threshold
    if i == j:
        # A vector isn't linked with itself here; its copies are added in the end.
        np.fill_diagonal(linked, False)
        counts = [(ids[left], linked @ copies[right])]
    else:
        counts = [(ids[left], linked @ copies[right]), (ids[right], copies[left] @ linked)]
    return pa.table({"id": np.concatenate([c[0] for c in counts]), "n": np.concatenate([c[1] for c in counts])})


def _links_within(points: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``(id, n)``: how many other vectors each vector links with inside its component.

    Large components are dealt into blocks. Every pair of blocks is a cell of its own, so no
    task holds more than two blocks.
    """
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / _COUNT_BLOCK).alias("blocks"), F.count("*").alias("n"))
    members = components.join(sizes.where("n > 1").drop("n"), "component").join(points, "id")
    cells = _cells(members.select("component", "id", "copies", "raw", "blocks"), "component")

    def count(cell: pa.Table) -> pa.Table:
        return _count_links(threshold, cell)

    counted = cells.groupBy("component", "i", "j").applyInArrow(count, "id bigint, n bigint")
    return counted.groupBy("id").agg(F.sum("n").alias("n"))


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    neighbours: int = 6,
    rounds: int = 2,
    least_recall: float = 0.95,
    audit_rows: int = 500,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    ``n_links`` counts the other vectors with the same label and a cosine of at least
    ``threshold``, ``component_id`` is the smallest id reachable over such links, and
    ``kept`` marks the vector with that id. Vectors without a label, and vectors that are
    NULL, empty, zero, or hold a NULL or non-finite component, link with nothing. Vectors of
    different length are never compared.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    rows = settled(rows.mapInArrow(_usable, "vec_id bigint, label string, raw binary"))
    space = F.concat_ws(":", F.octet_length("raw"), "label").alias("space")
    comparable = rows.where("raw is not null and label is not null and vec_id is not null").select("vec_id", space, "raw")
    points = settled(comparable.groupBy("space", "raw").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    plain = points.select("id", "space", "raw")

    true = _sampled_links(plain, threshold, audit_rows)
    n_points, drawn = plain.count(), audit_rows
    while (linked := true.select("dst").distinct().count()) < _LEAST_LINKED and drawn < min(n_points, _SAMPLE_GROWTH * audit_rows):
        drawn *= 4
        true = _sampled_links(plain, threshold, drawn)

    components, k = None, neighbours
    graph = _start(plain, k) if linked >= _LEAST_LINKED else None
    while graph is not None and k <= 8 * neighbours:
        for _ in range(rounds):
            graph = _refine(plain, graph, k)
        components = _components(plain, graph, threshold)
        if _recall(true, components) >= least_recall:
            break
        components, k = None, 2 * k
    if components is None:
        components = _components(plain, settled(_compared_edges(plain, threshold)), threshold)

    counted = points.join(components, "id").join(_links_within(points.drop("space"), components, threshold), "id", "left")
    n_links = (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    found = counted.select(F.col("space").alias("of"), F.col("raw").alias("same"), n_links, "component")
    joined = rows.join(found, (space == F.col("of")) & (F.col("raw") == F.col("same")) & F.col("label").isNotNull(), "left")
    component = F.coalesce("component", "vec_id").alias("component_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored embeddings that nearly point the same way, within their label."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
