"""Streaming jobs. Each ``run_*`` function drives one stream to the end of the data now
available (``availableNow``), so it can be scheduled repeatedly; a long-running
deployment starts the same query with a processing-time trigger instead. Jobs that keep one row
per key store it under ``{output}_current``, brought up to date at the end of every run from the
changes that their batches left under ``output``.

The ``stream_*`` functions take a session and the folder of source tables, stream the
tables from scratch into a fresh folder under the shared checkpoint folder, and return
the resulting table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.lists import parse_power_list
from rollcall.functions.names import base_name
from rollcall.operators.matching import tagged_union
from rollcall.plans import pages, reports, staging
from rollcall.plans.profiling import LATEST_COLUMNS
from rollcall.sources.loader import read_source
from rollcall.sources.schemas import LATER_DROPS, SOURCE_SCHEMAS, WIKI_PUBLISHERS
from rollcall.sources.tables import fresh_folder, read_table, shared_work_root, table_exists, write_table
from rollcall.streaming.changelog import BATCH_COLUMN, fold_changes, read_current, write_changes


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a source's Parquet folder (or glob), with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_paths(folder: str, tables: tuple[str, ...]) -> dict[str, str]:
    """Stream paths for ``{folder}/{table}.parquet``, which may be one file or a folder.

    A file stream needs a folder or a glob; the one-letter character class makes the
    path a glob that matches exactly that name.
    """
    return {t: f"{folder.rstrip('/')}/[{t[0]}]{t[1:]}.parquet" for t in tables}


def _wiki_stream(spark: SparkSession, paths: dict[str, str], max_files: int | None) -> DataFrame:
    return tagged_union(
        {WIKI_PUBLISHERS[t]: table_stream(spark, paths[t], t, max_files) for t in ("dc_data", "marvel_data")}
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _changelog_sink(df: DataFrame, state_dir: str, output: str, mode: str = "update") -> None:
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, output))
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _append_sink(df: DataFrame, state_dir: str, output: str) -> None:
    query = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


APPEARANCE_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("character_name", T.StringType()),
        T.StructField("appearances", T.LongType()),
    ]
)


def run_appearance_totals(spark, paths, state_dir, output, max_files=None) -> DataFrame:
    """Per (publisher, base name) appearance totals, kept current as wiki rows arrive."""
    rows = _wiki_stream(spark, paths, max_files)
    totals = rows.groupBy("publisher", base_name("name").alias("character_name")).agg(
        F.sum("appearances").alias("appearances")
    )
    _changelog_sink(totals, state_dir, output)
    return fold_changes(spark, output, ["publisher", "character_name"], APPEARANCE_TOTALS_SCHEMA)


POWER_COUNTS_SCHEMA = T.StructType([T.StructField("superpower", T.StringType()), T.StructField("count", T.LongType())])


def run_power_mentions(spark, paths, state_dir, output, max_files=None) -> DataFrame:
    """Running mentions per power as ability rows arrive."""
    rows = table_stream(spark, paths["hero_abilities"], "hero_abilities", max_files)
    counts = (
        rows.select(F.explode(parse_power_list("superpowers")).alias("superpower"))
        .groupBy("superpower")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    _changelog_sink(counts, state_dir, output)
    return fold_changes(spark, output, ["superpower"], POWER_COUNTS_SCHEMA)


def run_quality_gate(spark, paths, state_dir, output, max_files=None) -> tuple[DataFrame, DataFrame]:
    """Catalogue rows without a name go to ``{output}/quarantine`` unchanged; the others are
    admitted once per distinct (name, alignment, publisher) into ``{output}/admitted``.

    Returns (admitted, quarantine) as read back from the sinks.
    """
    rows = table_stream(spark, paths["character_info"], "character_info", max_files)
    _append_sink(rows.where(F.col("name").isNull()), f"{state_dir}/quarantine", f"{output}/quarantine")
    admitted = rows.where(F.col("name").isNotNull()).select(*staging.CHARACTER_KEYS).dropDuplicates()
    _append_sink(admitted, f"{state_dir}/admitted", f"{output}/admitted")
    return (
        spark.read.schema(admitted.schema).parquet(f"{output}/admitted"),
        spark.read.schema(SOURCE_SCHEMAS["character_info"]).parquet(f"{output}/quarantine"),
    )


SIGHTING_KEYS = ["publisher", "page_id", "extracted_at"]


def run_dedup_sightings(spark, paths, state_dir, output, max_files=None, max_lateness: str | None = None) -> DataFrame:
    """Each distinct scraped row (publisher, page, scrape time) once.

    Without ``max_lateness`` the state keeps every key seen, so repeats are removed however
    late they arrive. With it (e.g. ``"3 days"``), keys expire once the watermark passes
    them, bounding state when lateness is known to be bounded.
    """
    rows = _wiki_stream(spark, paths, max_files).select(*LATEST_COLUMNS)
    if max_lateness:
        kept = rows.withWatermark("extracted_at", max_lateness).dropDuplicatesWithinWatermark(SIGHTING_KEYS)
    else:
        kept = rows.dropDuplicates(SIGHTING_KEYS)
    _append_sink(kept, state_dir, output)
    return spark.read.schema(kept.schema).parquet(output)


def _leader_totals(clean: DataFrame, totals: DataFrame, ranked: DataFrame) -> DataFrame:
    """The totals rows behind a ranking: those matching a ranked name and publisher."""
    keys = ranked.select(F.lower("name").alias("__folded"), F.col("publisher").alias("__publisher")).distinct()
    cond = (F.lower(totals["character_name"]) == keys["__folded"]) & (totals["publisher"] == keys["__publisher"])
    return totals.join(keys, cond, "left_semi")


def run_top_villains(spark, characters: DataFrame, paths, state_dir, output, max_files=None, k: int = 10) -> DataFrame:
    """The per-publisher top k villains, replaced after every micro-batch.

    Totals stream in update mode, so a micro-batch carries only the totals it changed;
    they are appended to a changelog of totals (``{output}_totals``). While no appearance
    value is negative a total only grows, so a character outside the current top k can
    only enter it by being updated: the new ranking is computed from the previous
    leaders' totals (``{output}_leaders/{batch}``) and the batch's updates, which is
    O(updates + k) per batch instead of O(all characters). When an updated total has seen
    a negative value, or the previous leaders are unavailable, the batch ranks the full
    current totals from the changelog instead, so the result stays exact. Replaying a
    batch rewrites the same files.
    """
    rows = _wiki_stream(spark, paths, max_files)
    totals = rows.groupBy("publisher", base_name("name").alias("character_name")).agg(
        F.sum("appearances").alias("appearances"), F.min("appearances").alias("lowest")
    )
    clean = staging.clean_characters(characters)
    log_path, leaders_root = f"{output}_totals", f"{output}_leaders"

    def previous_leaders(batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        try:
            return spark.read.schema(APPEARANCE_TOTALS_SCHEMA).parquet(f"{leaders_root}/{batch_id - 1}")
        except Exception:
            return None

    def publish(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("publisher", "character_name", "appearances", "lowest").checkpoint(eager=True)
        write_changes(updates.drop("lowest"), batch_id, log_path)
        fresh = updates.drop("lowest")
        leaders = previous_leaders(batch_id)
        if batch_id == 0:
            # The first batch's updates are all the totals there are.
            candidates = fresh
        elif leaders is None or not updates.where(F.col("lowest") < 0).isEmpty():
            candidates = read_current(
                spark, log_path, ["publisher", "character_name"], APPEARANCE_TOTALS_SCHEMA
            ).checkpoint(eager=True)
        else:
            candidates = leaders.join(fresh, ["publisher", "character_name"], "left_anti").unionByName(fresh)
        ranked = reports.top_villains_per_publisher(clean, candidates, k).checkpoint(eager=True)
        write_table(_leader_totals(clean, candidates, ranked), f"{leaders_root}/{batch_id}")
        write_table(ranked, output)

    shared_work_root(spark)
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    fold_changes(spark, log_path, ["publisher", "character_name"], APPEARANCE_TOTALS_SCHEMA)
    return read_table(spark, output)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("appearances", T.LongType()),
    ]
)


def run_hourly_scrape_counts(spark, paths, state_dir, output, max_files=None) -> DataFrame:
    """Rows and appearances per publisher and scrape hour (UTC). Late rows land in the
    hour of their own extracted_at: no watermark closes a window."""
    rows = _wiki_stream(spark, paths, max_files)
    hourly = rows.groupBy("publisher", F.window("extracted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("appearances").alias("appearances")
    )
    flat = hourly.select("publisher", F.col("w.start").alias("window_start"), "n_rows", "appearances")
    _changelog_sink(flat, state_dir, output)
    return fold_changes(spark, output, ["publisher", "window_start"], HOURLY_SCHEMA)


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("alive", T.StringType()),
        T.StructField("appearances", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)


def run_latest_pages(spark, paths, state_dir, output, max_files=None) -> DataFrame:
    """The latest scrape per page, upserted batch by batch; an older row arriving later
    never replaces a newer one, because the state keeps the maximum per page."""
    rows = _wiki_stream(spark, paths, max_files)
    latest = rows.groupBy("publisher", "page_id").agg(
        F.max(F.struct("extracted_at", "name", "alive", "appearances")).alias("l")
    )
    flat = latest.select("publisher", "page_id", "l.name", "l.alive", "l.appearances", "l.extracted_at")
    _changelog_sink(flat, state_dir, output)
    return fold_changes(spark, output, ["publisher", "page_id"], LATEST_SCHEMA)


STATUS_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("publisher", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("alive_before", T.StringType()),
        T.StructField("alive", T.StringType()),
    ]
)
_SCRAPE_SCHEMA = "publisher string, page_id bigint, extracted_at timestamp, batch int, alive string, name string"


def run_deaths_and_returns(spark, paths, state_dir, output, max_files=None) -> DataFrame:
    """Changes of the pages' status, over the wiki tables and their later drops.

    A late scrape takes its place by time, so it can add changes and disprove others. Every
    micro-batch therefore stores its scrapes, then works out all changes of the pages it
    touched. A page's changes are those of its newest batch. Repeating a batch after a stop
    rewrites the same files.
    """
    streams = []
    for table, publisher in WIKI_PUBLISHERS.items():
        for batch, name in enumerate((table, LATER_DROPS[table])):
            reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
            if max_files:
                reader = reader.option("maxFilesPerTrigger", max_files)
            rows = reader.parquet(paths[name])
            streams.append(
                rows.select(F.lit(publisher).alias("publisher"), "page_id", "extracted_at", F.lit(batch).alias("batch"), "alive", "name")
            )
    scrapes, changes, touched = (f"{output}/{part}" for part in ("scrapes", "changes", "pages"))

    def report(rows: DataFrame, batch_id: int) -> None:
        write_changes(rows, batch_id, scrapes)
        stored = spark.read.schema(f"{_SCRAPE_SCHEMA}, {BATCH_COLUMN} bigint").parquet(scrapes).where(F.col(BATCH_COLUMN) <= batch_id)
        new = stored.where(F.col(BATCH_COLUMN) == batch_id).select(*pages.PAGE).distinct()
        write_changes(new, batch_id, touched)
        found = pages.status_changes(stored.join(new, list(pages.PAGE), "left_semi"))
        write_changes(found.select(*STATUS_CHANGE_SCHEMA.fieldNames()), batch_id, changes)

    query = (
        reduce(DataFrame.unionByName, streams)
        .writeStream.foreachBatch(report)
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    if not table_exists(spark, touched):
        return spark.createDataFrame([], STATUS_CHANGE_SCHEMA)
    newest = spark.read.schema(f"publisher string, page_id bigint, {BATCH_COLUMN} bigint").parquet(touched)
    newest = newest.groupBy(*pages.PAGE).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    known = spark.read.schema(T.StructType([*STATUS_CHANGE_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(changes)
    return known.join(newest, [*pages.PAGE, BATCH_COLUMN], "left_semi").select(*STATUS_CHANGE_SCHEMA.fieldNames())


WIKI = ("dc_data", "marvel_data")


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_folder(spark, f"streams/{name}")
    return f"{root}/state", f"{root}/output"


def stream_appearance_totals(spark: SparkSession, folder: str) -> DataFrame:
    return run_appearance_totals(spark, folder_paths(folder, WIKI), *_dirs(spark, "appearance_totals"))


def stream_power_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return run_power_mentions(spark, folder_paths(folder, ("hero_abilities",)), *_dirs(spark, "power_mentions"))


def stream_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    admitted, _ = run_quality_gate(spark, folder_paths(folder, ("character_info",)), *_dirs(spark, "quality_gate"))
    return admitted


def stream_dedup_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return run_dedup_sightings(spark, folder_paths(folder, WIKI), *_dirs(spark, "dedup_sightings"))


def stream_top_villains(spark: SparkSession, folder: str) -> DataFrame:
    characters = read_source(spark, folder, "character_info")
    return run_top_villains(spark, characters, folder_paths(folder, WIKI), *_dirs(spark, "top_villains"))


def hourly_scrape_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_hourly_scrape_counts(spark, folder_paths(folder, WIKI), *_dirs(spark, "hourly_scrape_counts"))


def stream_latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    return run_latest_pages(spark, folder_paths(folder, WIKI), *_dirs(spark, "latest_pages"))


def stream_deaths_and_returns(spark: SparkSession, folder: str) -> DataFrame:
    tables = (*WIKI, *LATER_DROPS.values())
    return run_deaths_and_returns(spark, folder_paths(folder, tables), *_dirs(spark, "deaths_and_returns"))
