"""A keyed result table kept as a changelog of micro-batch updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.tables import read_newest, table_exists, write_newest

BATCH_COLUMN = "batch_id"


def write_changes(updates: DataFrame, batch_id: int, path: str) -> None:
    """Stores one micro-batch's updated rows under ``batch_id={batch_id}``.

    Dynamic partition overwrite replaces only that batch's partition, so replaying a
    batch after a failure rewrites it instead of appending it twice.
    """
    (
        updates.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _folded_and_later(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame | None, DataFrame]:
    """The table that earlier batches are folded into, if there is one, and the changes since."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    if not table_exists(spark, path):
        return None, spark.createDataFrame([], full)
    log = spark.read.schema(full).parquet(path)
    folded = read_newest(spark, f"{path}_current")
    if folded is None:
        return None, log
    # All rows of the last folded batch are current in it, so its greatest batch is the last one.
    return folded, log.where(F.col(BATCH_COLUMN) > folded.agg(F.max(BATCH_COLUMN)).first()[0])


def _newest_rows(folded: DataFrame | None, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = later if folded is None else folded.unionByName(later)
    values = [c for c in later.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row per key across all stored batches (empty before the first; a partial aggregate per key)."""
    return _newest_rows(*_folded_and_later(spark, path, schema), keys).select(*schema.names)


def fold_changes(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Brings the table ``{path}_current`` up to date with the changelog at ``path`` and returns it.

    The table has one row per key. Only batches that it doesn't hold yet are read, so a run costs
    as much as the table and its own changes, however long the stream has been going. Each
    version gets a folder of its own, and a stop part-way leaves the one before. Call this when
    no batch is being written; batches already folded in, and older versions, may be cleared.
    """
    folded, later = _folded_and_later(spark, path, schema)
    if later.isEmpty():
        current = later if folded is None else folded
    else:
        current = write_newest(_newest_rows(folded, later, keys), f"{path}_current")
    return current.select(*schema.names)
