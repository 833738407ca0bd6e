"""Streaming jobs: the tables arrive as several files, out of order, over two runs with a
restart in between; the final tables must equal the batch results."""

import pytest
from pyspark.sql import functions as F

from rollcall.plans import sql as refsql
from rollcall.sources.loader import load_drops, read_source
from rollcall.sources.schemas import LATER_DROPS
from rollcall.streaming import jobs as sj
from rollcall.streaming.changelog import fold_changes, read_current, write_changes
from tests.oracle import assert_same_rows, normalise, spark_rows

PARTS = 5
FIRST_PHASE = (3, 1)
SECOND_PHASE = (4, 0, 2)


def _rows(spark, folder, table):
    drops = {drop: rows for drop, rows in zip(LATER_DROPS.values(), load_drops(spark, folder).values(), strict=True)}
    return drops[table] if table in drops else read_source(spark, folder, table)


def _feed(spark, folder, table, dest, parts):
    df = _rows(spark, folder, table).withColumn("__part", F.monotonically_increasing_id() % PARTS)
    for p in parts:
        df.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(f"{dest}/{table}")


def _two_phase(spark, folder, tables, scratch, run):
    src = f"{scratch}/src"
    paths = {t: f"{src}/{t}" for t in tables}
    for t in tables:
        _feed(spark, folder, t, src, FIRST_PHASE)
    run(paths, f"{scratch}/state", f"{scratch}/out")
    for t in tables:
        _feed(spark, folder, t, src, SECOND_PHASE)
    result = run(paths, f"{scratch}/state", f"{scratch}/out")
    again = run(paths, f"{scratch}/state", f"{scratch}/out")
    assert sorted(normalise(spark_rows(again)), key=repr) == sorted(normalise(spark_rows(result)), key=repr)
    return result


WIKI = ("dc_data", "marvel_data")


def test_quality_gate(spark, odd, scratch_dir):
    out = _two_phase(spark, odd, ("character_info",), scratch_dir, lambda p, s, o: sj.run_quality_gate(spark, p, s, o, max_files=1)[0])
    assert_same_rows(out, odd, refsql.load("stream_quality_gate"))
    quarantine = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    chars = read_source(spark, odd, "character_info")
    assert quarantine.count() == chars.where(F.col("name").isNull()).count()
    assert quarantine.count() + chars.where(F.col("name").isNotNull()).count() == chars.count()


def test_dedup_sightings(spark, odd, scratch_dir):
    out = _two_phase(spark, odd, WIKI, scratch_dir, lambda p, s, o: sj.run_dedup_sightings(spark, p, s, o, max_files=2))
    assert_same_rows(out, odd, refsql.load("stream_dedup_sightings"))


def test_hourly_scrape_counts(spark, odd, scratch_dir):
    out = _two_phase(spark, odd, WIKI, scratch_dir, lambda p, s, o: sj.run_hourly_scrape_counts(spark, p, s, o, max_files=3))
    assert_same_rows(out, odd, refsql.load("hourly_scrape_counts"))


def test_changes_are_folded_into_one_row_per_key(spark, scratch_dir):
    log, schema = f"{scratch_dir}/log", sj.POWER_COUNTS_SCHEMA

    def change(batch, *rows):
        write_changes(spark.createDataFrame(rows, schema), batch, log)

    def fold():
        return sorted(map(tuple, fold_changes(spark, log, ["superpower"], schema).collect()), key=str)

    assert fold() == []
    change(0, ("Flight", 1), ("Speed", 1), (None, 1))
    change(1, ("Flight", 2))
    assert fold() == [("Flight", 2), ("Speed", 1), (None, 1)] == fold()
    # A batch that is folded in isn't read again: these made-up counts must not show.
    change(0, ("Speed", 99))
    change(2, (None, None), ("Magic", 4))
    assert sorted(map(tuple, read_current(spark, log, ["superpower"], schema).collect()), key=str) == fold()
    assert fold() == [("Flight", 2), ("Magic", 4), ("Speed", 1), (None, None)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_deaths_and_returns(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    tables = (*WIKI, *LATER_DROPS.values())
    out = _two_phase(spark, folder, tables, scratch_dir, lambda p, s, o: sj.run_deaths_and_returns(spark, p, s, o, max_files=1))
    assert assert_same_rows(out, folder, refsql.load("stream_deaths_and_returns"))


def test_top_villains_incremental_and_fallback(spark, scratch_dir):
    """Made-up wiki rows in three micro-batches: a non-leader overtakes by an update, then a
    negative value lowers a leader so that a character with no update must re-enter."""
    import datetime as dt

    from rollcall.plans import reports, staging
    from rollcall.sources.schemas import SOURCE_SCHEMAS

    chars = spark.createDataFrame(
        [(i, n, "bad", "DC Comics") for i, n in enumerate(["Ace", "Bee", "Cue", "Dee"])]
        + [(9, "Eve", "good", "DC Comics"), (10, "Fay", "bad", "Marvel Comics")],
        "id long, name string, alignment string, publisher string",
    )
    at = dt.datetime(2020, 1, 1)
    batches = [
        [("Ace", 10), ("bee (Earth-1)", 5), ("Cue", 1), ("Eve", 100), ("Dee", None)],
        [("Cue", 20)],
        [("Ace", -15)],
    ]
    schema = SOURCE_SCHEMAS["dc_data"]
    names = [f.name for f in schema.fields]

    def row(i, name, appearances):
        values = {"page_id": i, "name": name, "urlslug": f"/{i}", "appearances": appearances, "extracted_at": at}
        return tuple(values.get(c) for c in names)

    src = f"{scratch_dir}/src"
    page = 0
    for b, rows in enumerate(batches):
        data = []
        for name, app in rows:
            page += 1
            data.append(row(page, name, app))
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{src}/dc_data/b{b}")
    marvel = [row(100, "Fay", 3)]
    spark.createDataFrame(marvel, schema).coalesce(1).write.parquet(f"{src}/marvel_data/b0")
    paths = {"dc_data": f"{src}/dc_data/*", "marvel_data": f"{src}/marvel_data/*"}
    out = sj.run_top_villains(spark, chars, paths, f"{scratch_dir}/state", f"{scratch_dir}/out", max_files=1, k=2)
    everything = spark.read.parquet(f"{src}/dc_data/*").unionByName(spark.read.parquet(f"{src}/marvel_data/*"))
    totals = staging.character_appearances(
        everything.where(F.col("page_id") < 100), everything.where(F.col("page_id") >= 100)
    )
    expected = reports.top_villains_per_publisher(staging.clean_characters(chars), totals, 2)
    got = sorted((r.name, r.publisher, r.appearances) for r in out.collect())
    assert got == sorted((r.name, r.publisher, r.appearances) for r in expected.collect())
    assert ("Bee", "DC Comics", 5) in got and ("Cue", "DC Comics", 21) in got
    # One micro-batch per file: leaders were kept after each of the three.
    assert spark.read.parquet(f"{scratch_dir}/out_leaders/2").count() >= 1
