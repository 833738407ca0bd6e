"""Table sinks: write a relation as a Parquet table, replacing the old one; expose and copy tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-shared folder this session names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). When neither is set, a local session uses a folder under its warehouse
    directory; on a cluster that folder may not be shared, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_rollcall_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared work root, for one run's outputs."""
    return f"{shared_work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything stored at ``path``; other errors are raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing whatever table was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read_back(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes the table, then returns it as read back from storage (with the written schema)."""
    schema = df.schema
    write_table(df, path, partition_by)
    if partition_by:
        ordered = [f.name for f in schema.fields]
        return read_table(df.sparkSession, path, schema).select(*ordered)
    return read_table(df.sparkSession, path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions of the table at ``root``, incomplete ones included, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return []
    numbers = [s.getPath().getName().removeprefix("version_") for s in files.listStatus(folder)]
    return sorted(int(n) for n in numbers if n.isdigit())


def read_newest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of a table kept by ``write_newest``; None before the first."""
    folders = [f"{root.rstrip('/')}/version_{n}" for n in reversed(_versions(spark, root))]
    newest = next((f for f in folders if table_exists(spark, f"{f}/_SUCCESS")), None)
    return read_table(spark, newest) if newest else None


def write_newest(df: DataFrame, root: str) -> DataFrame:
    """Writes ``df`` as the next version of the table at ``root`` and reads it back.

    ``df`` may be built from the version before, which stays as it is. Until the new version is
    complete, readers get the old one, so a stop at any time loses nothing.
    """
    versions = _versions(df.sparkSession, root)
    return write_and_read_back(df, f"{root.rstrip('/')}/version_{versions[-1] + 1 if versions else 1}")


def view_scan(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Registers ``df`` under ``name`` for SQL, then scans it by name."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def run_concurrently(tasks: Mapping[str, Callable[[], object]], parallelism: int = 4) -> dict[str, object]:
    """Runs independent Spark actions from a few driver threads, so that several small
    tables keep the cluster busy at once. Results are keyed like ``tasks``; the first
    failure is raised."""
    if parallelism <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def copy_table(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Writes ``df`` to ``path`` (replacing it) and counts the rows of the copy."""
    write_table(df, path)
    return read_table(spark, path).count()


def copy_tables(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, parallelism: int = 4) -> dict[str, int]:
    """Copies every table to ``{target}/{name}`` and counts the rows of each copy."""
    root = target.rstrip("/")
    return run_concurrently(
        {name: (lambda df=df, name=name: copy_table(spark, df, f"{root}/{name}")) for name, df in tables.items()},
        parallelism,
    )


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], published: str) -> dict[str, int]:
    """Copies the tables to a new folder under ``published`` and counts the rows of each copy.

    The folder holds these tables and no others. Once all are complete, the table
    ``{published}/current`` names the folder, so readers never meet half a publication.
    """
    folder = f"{published.rstrip('/')}/{uuid.uuid4().hex}"
    counts = copy_tables(spark, tables, folder)
    write_table(spark.createDataFrame([(folder,)], "folder string"), f"{published.rstrip('/')}/current")
    return counts


def snapshot_publish(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str, parallelism: int = 4
) -> DataFrame:
    """Copies every table to ``{target}/{name}``, replacing an older copy, and reports
    (table_name, row_count) counted from each copy as read back."""
    counts = copy_tables(spark, tables, target, parallelism)
    return spark.createDataFrame([(n, counts[n]) for n in tables], "table_name string, row_count bigint")
