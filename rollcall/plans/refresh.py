"""The refresh job: build the three staging tables, run the not-null test on the clean
catalogue, and build the eight reports as tables.

Every table is written with overwrite, so a rerun (or a rerun after a stop part-way)
leaves the same tables. Reports read the staging tables back from storage rather than
recomputing them, so each staging table is computed once and its lineage is cut.
When the test fails, the reports built on the clean catalogue are skipped and not
written; the other nodes still run.

Run on a cluster with::

    spark-submit --py-files rollcall.zip rollcall/plans/refresh.py SOURCE_FOLDER TARGET_FOLDER

or, from a folder with one CSV drop per source, up to the published tables::

    spark-submit --py-files rollcall.zip rollcall/plans/refresh.py --csv DROPS_FOLDER TARGET_FOLDER PUBLISHED_FOLDER
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans import profiling, reports, staging
from rollcall.sources.loader import Sources, load_sources
from rollcall.sources.csv import ingest_sources
from rollcall.sources.schemas import SOURCE_TABLES
from rollcall.sources.tables import publish_tables, read_table, run_concurrently, write_table

STAGING_NODES = ("clean_characters", "character_appearances", "character_powers")
TEST_NODE = "not_null_name"
GATED_REPORTS = (
    "top_villains_per_publisher",
    "top_heroes_per_publisher",
    "bottom_villains_per_publisher",
    "bottom_heroes_per_publisher",
    "rerank_by_score",
)
OTHER_REPORTS = ("top_powers_per_publisher", "most_common_powers", "holders_of_common_powers")
BUILT_TABLES = STAGING_NODES + GATED_REPORTS[:4] + ("top_powers_per_publisher", "rerank_by_score") + OTHER_REPORTS[1:]


def full_refresh(spark: SparkSession, sources: Sources, target: str, parallelism: int = 4) -> DataFrame:
    """Builds every node from the sources under ``target/{node}`` and returns (node, status, row_count)."""
    return build_nodes(spark, staging_tables(sources), sources.abilities, target, parallelism)


def build_nodes(
    spark: SparkSession, staged: Mapping[str, DataFrame], abilities: DataFrame, target: str, parallelism: int = 4
) -> DataFrame:
    """Writes the staging tables, tests them, and builds the reports on what was written.

    Reports that do not depend on each other are built by ``parallelism`` driver threads
    at once.
    """
    root = target.rstrip("/")
    status: dict[str, tuple[str, int | None]] = {}

    def build(node: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{node}"
        write_table(df, path)
        written = read_table(spark, path)
        status[node] = ("written", written.count())
        return written

    clean = build("clean_characters", staged["clean_characters"])
    violations = profiling.check_not_null(clean).count()
    status[TEST_NODE] = ("fail" if violations > 0 else "pass", violations)
    totals = build("character_appearances", staged["character_appearances"])
    powers = build("character_powers", staged["character_powers"])
    mentions = staging.character_power_mentions(powers)

    report_tasks: dict[str, Callable[[], DataFrame]] = {
        "top_powers_per_publisher": lambda: reports.top_powers_per_publisher(mentions, totals),
        "most_common_powers": lambda: reports.most_common_powers(mentions),
    }
    gated = {
        "top_villains_per_publisher": lambda: reports.top_villains_per_publisher(clean, totals),
        "top_heroes_per_publisher": lambda: reports.top_heroes_per_publisher(clean, totals),
        "bottom_villains_per_publisher": lambda: reports.bottom_villains_per_publisher(clean, totals),
        "bottom_heroes_per_publisher": lambda: reports.bottom_heroes_per_publisher(clean, totals),
        "rerank_by_score": lambda: reports.rerank_by_score(clean, totals, abilities),
    }
    for node, make in gated.items():
        if violations > 0:
            status[node] = ("skipped", None)
        else:
            report_tasks[node] = make
    built = run_concurrently(
        {node: (lambda n=node, m=make: build(n, m())) for node, make in report_tasks.items()}, parallelism
    )
    build("holders_of_common_powers", reports.holders_of_common_powers(mentions, built["most_common_powers"]))

    order = STAGING_NODES[:1] + (TEST_NODE,) + STAGING_NODES[1:] + GATED_REPORTS[:4] + (
        "top_powers_per_publisher",
        "rerank_by_score",
    ) + OTHER_REPORTS[1:]
    rows = [(node, *status[node]) for node in order]
    return spark.createDataFrame(rows, "node string, status string, row_count bigint")


def report_tables(clean: DataFrame, totals: DataFrame, powers: DataFrame, abilities: DataFrame) -> dict[str, DataFrame]:
    """The eight reports as lazy DataFrames over the three staging tables (no gate)."""
    mentions = staging.character_power_mentions(powers)
    common = reports.most_common_powers(mentions)
    return {
        "top_villains_per_publisher": reports.top_villains_per_publisher(clean, totals),
        "top_heroes_per_publisher": reports.top_heroes_per_publisher(clean, totals),
        "bottom_villains_per_publisher": reports.bottom_villains_per_publisher(clean, totals),
        "bottom_heroes_per_publisher": reports.bottom_heroes_per_publisher(clean, totals),
        "top_powers_per_publisher": reports.top_powers_per_publisher(mentions, totals),
        "rerank_by_score": reports.rerank_by_score(clean, totals, abilities),
        "most_common_powers": common,
        "holders_of_common_powers": reports.holders_of_common_powers(mentions, common),
    }


def staging_tables(sources: Sources) -> dict[str, DataFrame]:
    return {
        "clean_characters": staging.clean_characters(sources.characters),
        "character_appearances": staging.character_appearances(sources.dc_data, sources.marvel_data),
        "character_powers": staging.character_powers(sources.abilities),
    }


def build_and_publish(spark: SparkSession, drops: Mapping[str, str], target: str, published: str) -> DataFrame:
    """From CSV drops to published tables: loads the sources and builds every node under
    ``target``, then copies exactly the tables of this run to a new folder under ``published``.

    Returns (node, status, row_count, published_rows) for the sources and the nodes. Tests and
    skipped nodes have no copy.
    """
    root = target.rstrip("/")
    loaded = {r["source"]: r["rows_written"] for r in ingest_sources(spark, drops, root).collect()}
    tables = {name: read_table(spark, f"{root}/{name}") for name in loaded}
    sources = Sources(tables["character_info"], tables["dc_data"], tables["marvel_data"], tables["hero_abilities"])
    rows = [(name, "written", n) for name, n in loaded.items()]
    rows += [tuple(r) for r in full_refresh(spark, sources, root).collect()]
    written = {node: read_table(spark, f"{root}/{node}") for node, status, _ in rows if status == "written"}
    copies = publish_tables(spark, written, published)
    return spark.createDataFrame(
        [(*row, copies.get(row[0])) for row in rows], "node string, status string, row_count bigint, published_rows bigint"
    )


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows a table gained and lost; NULLs are equal and repeated rows count."""
    change = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    net = change.groupBy(*before.columns).agg(F.sum("__n").alias("__n"))
    totals = net.agg(F.sum(F.greatest("__n", F.lit(0))), F.sum(F.greatest(-F.col("__n"), F.lit(0)))).first()
    return totals[0] or 0, totals[1] or 0


def incremental_refresh(
    spark: SparkSession, start: str, drops: Mapping[str, DataFrame], abilities: DataFrame, target: str
) -> DataFrame:
    """Takes later wiki rows into the finished refresh under ``start`` and writes the updated
    nodes under ``target``; returns them with the rows each has gained and lost.

    ``drops`` holds the new rows by the wiki table they add to. They are stored under
    ``target/added``, and only they are aggregated: the totals grow by theirs. ``start`` is
    never written to, so a run that stopped, or takes the same drop again, gives the same tables.
    """
    old, new = start.rstrip("/"), target.rstrip("/")
    if old == new:
        raise ValueError("the updated tables need a folder of their own")
    for table, rows in drops.items():
        write_table(rows, f"{new}/added/{table}")
    added = staging.character_appearances(*[read_table(spark, f"{new}/added/{t}") for t in ("dc_data", "marvel_data")])
    staged = {node: read_table(spark, f"{old}/{node}") for node in STAGING_NODES}
    staged["character_appearances"] = staging.add_appearances(staged["character_appearances"], added)
    nodes = [tuple(r) for r in build_nodes(spark, staged, abilities, new).collect()]
    changes = {
        node: changed_rows(read_table(spark, f"{old}/{node}"), read_table(spark, f"{new}/{node}"))
        for node, status, _ in nodes
        if status == "written"
    }
    return spark.createDataFrame(
        [(*row, *changes.get(row[0], (None, None))) for row in nodes],
        "node string, status string, row_count bigint, rows_added bigint, rows_removed bigint",
    )


def main(argv: list[str]) -> int:
    from_csv = argv[:1] == ["--csv"]
    if len(argv) != (4 if from_csv else 2):
        print(
            "usage: rollcall.plans.refresh SOURCE_FOLDER TARGET_FOLDER\n"
            "       rollcall.plans.refresh --csv DROPS_FOLDER TARGET_FOLDER PUBLISHED_FOLDER",
            file=sys.stderr,
        )
        return 2
    spark = SparkSession.builder.appName("rollcall-refresh").getOrCreate()
    if from_csv:
        drops = {table: f"{argv[1].rstrip('/')}/{table}" for table in SOURCE_TABLES}
        result = build_and_publish(spark, drops, *argv[2:])
    else:
        result = full_refresh(spark, load_sources(spark, argv[0]), argv[1])
    result.show(truncate=False)
    return 1 if result.where("status = 'fail'").count() else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
