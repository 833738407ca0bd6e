"""Joins between sources by name, plus the tagged union that combines per-publisher sources.

Names are not unique, so matches fan out. Reports that only need counts of matching pairs
aggregate each side by its key first and multiply the counts instead of joining rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.names import fold_case


def tagged_union(sources: Mapping[str, DataFrame], tag_col: str = "publisher") -> DataFrame:
    """Tags every source's rows with a constant naming it, then unions them by column name.

    Taking a mapping lets a third publisher join without new code. The union keeps
    duplicates (``UNION ALL``); the tags already keep branches apart.
    """
    frames = [df.withColumn(tag_col, F.lit(tag)) for tag, df in sources.items()]
    if not frames:
        raise ValueError("no sources to union")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION``: the rows of both, each distinct row once (NULLs equal)."""
    return a.unionByName(b).distinct()


def folded_match_condition(
    left: DataFrame,
    right: DataFrame,
    folded: Sequence[tuple[str, str]],
    exact: Sequence[tuple[str, str]] = (),
) -> Column:
    """``lower(l.a) = lower(r.b) AND l.c = r.d``; still an equi-join for the planner."""
    cond = None
    for lcol, rcol in folded:
        term = fold_case(left[lcol]) == fold_case(right[rcol])
        cond = term if cond is None else cond & term
    for lcol, rcol in exact:
        term = left[lcol] == right[rcol]
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a match needs at least one key")
    return cond


def join_folded(
    left: DataFrame,
    right: DataFrame,
    folded: Sequence[tuple[str, str]],
    exact: Sequence[tuple[str, str]] = (),
    how: str = "inner",
) -> DataFrame:
    """Joins on case-folded keys and exact keys. NULL keys never match.

    The two sides must not share column names other than those the caller drops.
    """
    return left.join(right, folded_match_condition(left, right, folded, exact), how)


def semi_join_small(items: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Keeps ``items`` rows whose key occurs in ``small``, broadcasting ``small``.

    Only for a ``small`` side whose size is bounded by construction (a top-k result);
    the semi join cannot multiply rows even when keys repeat.
    """
    return items.join(F.broadcast(small.select(key).distinct()), key, "left_semi").select(*items.columns)
