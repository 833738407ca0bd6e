"""Approximate aggregates with stated error, all built into Spark and mergeable across
partitions (each task builds a small sketch; only sketches are shuffled).

- Distinct counts: HyperLogLog++ (``approx_count_distinct``), relative standard
  deviation ``rsd``.
- Quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error
  ``1/accuracy`` of the group size.
- Heavy hitters: frequent-items sketch (``approx_top_k``), tracking
  ``max_items_tracked`` items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], value: Column, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(value, rsd).alias("n_distinct_est")
    )


def approx_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """One column ``p{100q}`` per probability; ``accuracy`` 10000 gives rank error 0.01%."""
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*group).agg(qs.alias("__q"))
    names = [f"p{int(round(q * 100))}" for q in probabilities]
    return out.select(*group, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_items(df: DataFrame, item: str, k: int, max_items_tracked: int = 10_000) -> DataFrame:
    """The k items with the highest estimated counts: ``(item, count_est)``."""
    top = df.agg(F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias(item), F.col("t.count").cast("bigint").alias("count_est")
    )
