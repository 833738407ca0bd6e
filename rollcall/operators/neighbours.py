"""Nearest neighbours among sets, without comparing all pairs.

Every set is placed in several sorted orders. An order ranks all items by a hash of its own and
sorts the sets by their lowest-ranked items, so two sets that share most items are likely to stand
side by side. Each set is compared with a fixed number of places around it, so an item that
most sets hold costs no more than a rare one: sets that agree on it are sorted by their next items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 2048
_ITEMS_SORTED_BY = 12


def _overlaps(bits: np.ndarray, sizes: np.ndarray, apart: int) -> np.ndarray:
    """Jaccard similarity of every row with the one ``apart`` places after it."""
    common = np.bitwise_count(bits[:-apart] & bits[apart:]).sum(1, dtype=np.int64)
    return common / np.maximum(sizes[:-apart] + sizes[apart:] - common, 1)


def _nearest_in_order(ids: np.ndarray, turn: np.ndarray, items: pa.ListArray, k: int, window: int) -> pa.RecordBatch:
    """The best ``k`` of the ``window`` rows before and after each row of the same order."""
    n, sizes = len(ids), items.value_lengths().to_numpy().astype(np.int64)
    distinct, at = np.unique(items.flatten().to_numpy(), return_inverse=True)
    bits = np.zeros((n, len(distinct) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (np.repeat(np.arange(n), sizes), at >> 6), np.uint64(1) << (at & 63).astype(np.uint64))
    near, other = np.full((n, 2 * window), -1.0), np.zeros((n, 2 * window), np.int64)
    for apart in range(1, min(window, n - 1) + 1):
        alike = np.where(turn[:-apart] == turn[apart:], _overlaps(bits, sizes, apart), -1.0)
        near[:-apart, apart - 1], other[:-apart, apart - 1] = alike, ids[apart:]
        near[apart:, window + apart - 1], other[apart:, window + apart - 1] = alike, ids[:-apart]
    best = np.argsort(-near, axis=1, kind="stable")[:, :k]
    row, rank = np.nonzero(np.take_along_axis(near, best, 1) > 0)
    place = best[row, rank]
    columns = [pa.array(ids[row]), pa.array(other[row, place]), pa.array(near[row, place])]
    return pa.record_batch(columns, names=["set_id", "other_id", "similarity"])


def nearest_sets(sets: DataFrame, k: int = 5, orders: int = 24, window: int = 12) -> DataFrame:
    """``(set_id, other_id, similarity)``: up to ``k`` other sets with the highest Jaccard similarity.

    ``sets(set_id bigint, items array<string>)`` holds distinct sets of distinct items. Only sets
    that share an item are neighbours. More ``orders`` and a wider ``window`` miss fewer of them.
    """
    hashed = F.transform("items", lambda i: F.xxhash64(i))
    placed = sets.select("set_id", hashed.alias("items"), F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("turn"))
    ranked = F.slice(F.array_sort(F.transform("items", lambda i: F.xxhash64(i, F.col("turn")))), 1, _ITEMS_SORTED_BY)
    in_order = placed.withColumn("ranked", ranked).repartitionByRange("turn", "ranked").sortWithinPartitions("turn", "ranked")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = pa.Table.from_batches([batch.slice(start, _ROWS_AT_ONCE)])
                if before is not None:
                    rows = pa.concat_tables([before, rows])
                before = rows.slice(max(rows.num_rows - window, 0))
                items = rows["items"].combine_chunks()
                yield _nearest_in_order(rows["set_id"].to_numpy(), rows["turn"].to_numpy(), items, k, window)

    found = in_order.select("set_id", "turn", "items").mapInArrow(compare, "set_id bigint, other_id bigint, similarity double")
    best = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "other_id")
    return found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")
