"""Top-k and bottom-k cuts, per group and overall, with NULLs sorted last in both directions.

Per-group cuts filter ``row_number() <= k`` against a literal, which lets Catalyst insert
``WindowGroupLimit`` below the shuffle: each map task keeps at most k rows per group, so a
window partitioned by a low-cardinality key (two publishers) still scales. Overall cuts use
``orderBy(...).limit(k)``, which plans as ``TakeOrderedAndProject`` (a per-task top-k and a
final merge of k rows per task), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[tuple[str, str]]


def order_columns(spec: OrderSpec) -> list[Column]:
    """``[("appearances", "desc"), ("name", "asc")]`` to columns, NULLs last either way."""
    cols = []
    for name, direction in spec:
        if direction == "asc":
            cols.append(F.asc_nulls_last(name))
        elif direction == "desc":
            cols.append(F.desc_nulls_last(name))
        else:
            raise ValueError(f"direction must be 'asc' or 'desc', got {direction!r}")
    return cols


def sort_rows(df: DataFrame, spec: OrderSpec) -> DataFrame:
    """Total sort on several keys, each with its own direction, NULLs last."""
    return df.orderBy(*order_columns(spec))


def _k(k: int) -> int:
    if not isinstance(k, int) or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k!r}")
    return k


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    k: int,
    ties: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """The first k rows of each group by ``measure`` (NULLs last), ties broken by ``ties`` ascending.

    ``row_number`` (not ``rank``) guarantees at most k rows per group.
    """
    direction = "desc" if descending else "asc"
    window = Window.partitionBy(*group).orderBy(*order_columns([(measure, direction)] + [(t, "asc") for t in ties]))
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= _k(k)).drop(rank)


def top_k_global(
    df: DataFrame, measure: str, k: int, ties: Sequence[str] = (), descending: bool = True
) -> DataFrame:
    """The first k rows overall by ``measure``, NULLs last, ties by ``ties`` ascending."""
    direction = "desc" if descending else "asc"
    return df.orderBy(*order_columns([(measure, direction)] + [(t, "asc") for t in ties])).limit(_k(k))


def rank_rows(df: DataFrame, rank_col: str, spec: OrderSpec) -> DataFrame:
    """Adds a 1-based position under a total order over the whole (small) relation.

    Only for relations already cut to a bounded size: the window has no partition key,
    so it runs in one task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_columns(spec))))


def materialize_small(df: DataFrame, bound: int) -> DataFrame:
    """Computes a result whose size is bounded by construction (a top-k) once, so that
    several branches of a plan can read it without recomputing its inputs.

    The rows are collected and checked against ``bound`` before they are turned back into
    a DataFrame; a larger result is an error, never silently truncated.
    """
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} rows, got more")
    return df.sparkSession.createDataFrame(rows, df.schema)
