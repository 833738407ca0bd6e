"""Data-quality checks and profiles. Each returns the violating or summarising rows as a
DataFrame; a gate is an ``isEmpty()`` on the violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.scores import is_integer_text


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL. Empty strings and white space are values."""
    return df.where(F.col(column).isNull())


def conflicting_values(df: DataFrame, key: str, attr: str, out: str) -> DataFrame:
    """Keys (non-NULL) with at least two distinct non-NULL values of ``attr``; exact comparison."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(attr).alias(out))
        .where(F.col(out) >= 2)
    )


def rows_for_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi join: never multiplies rows)."""
    return df.join(keys.select(key), key, "left_semi")


def repeated_keys(df: DataFrame, key: Column, key_name: str, min_rows: int = 2) -> DataFrame:
    """Values of ``key`` carried by at least ``min_rows`` rows, with their row count."""
    return (
        df.groupBy(key.alias(key_name))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= min_rows)
    )


def consistency_summary(df: DataFrame, key: Column, attr: str, min_rows: int = 2) -> DataFrame:
    """Among keys carried by ``min_rows`` or more rows: how many have at most one distinct
    non-NULL ``attr`` value (consistent) and how many more (conflicting)."""
    groups = (
        df.groupBy(key.alias("__key"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(attr).alias("d"))
        .where(F.col("n") >= min_rows)
    )
    return groups.groupBy((F.col("d") <= 1).alias("is_consistent")).agg(F.count(F.lit(1)).alias("n_names"))


def prefix_rows(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, compared as a literal (``%`` and ``_`` too)."""
    return df.where(F.col(column).startswith(F.lit(prefix)))


def dedup_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows before and after removing repeated key tuples (NULLs equal and counted)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of ``column``, NULL as a value of its own."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))


def numeric_text_profile(df: DataFrame, column: str) -> DataFrame:
    """Over non-NULL text: one row per non-numeric token with its count, and one row with a
    NULL token for the numeric values, with their count and maximum."""
    text = F.col(column)
    numeric = is_integer_text(text)
    return (
        df.where(text.isNotNull())
        .groupBy(F.when(~numeric, text).alias("token"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.when(numeric, text.try_cast("int"))).alias("max_value"),
        )
    )


def null_profile(df: DataFrame, source: str) -> DataFrame:
    """Per column: the table's row count and the column's NULL count, from one scan."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `__null_{i}`" for i, c in enumerate(df.columns))
    return wide.select(
        F.lit(source).alias("source"),
        F.expr(f"stack({len(df.columns)}, {stack_args}) AS (column_name, n_null)"),
        F.col("__n").alias("n_rows"),
    ).select("source", "column_name", "n_rows", F.col("n_null").cast("bigint"))


def exact_repeats(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct full rows (every column equal, NULLs equal) that occur at least twice."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(count_col)).where(
        F.col(count_col) >= 2
    )
