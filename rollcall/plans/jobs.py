"""Runnable jobs: each takes a Spark session and the folder holding the four source tables
(``character_info``, ``dc_data``, ``marvel_data``, ``hero_abilities`` as Parquet) and
returns the job's result as a DataFrame. Jobs that write tables put them under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.lists import parse_power_list, strip_apostrophes
from rollcall.functions.names import base_name, fold_case, name_key
from rollcall.functions.scores import map_score
from rollcall.operators import matching
from rollcall.operators.matching import join_folded, semi_join_small, tagged_union
from rollcall.operators.ranking import sort_rows
from rollcall.plans import activity, entities, models, name_corrections, name_matching, pages, profiling, refresh, reports, staging
from rollcall.sources.loader import load_drops, load_sources
from rollcall.sources import tables as tables_io
from rollcall.sources.schemas import WIKI_PUBLISHERS
from rollcall.sources.tables import fresh_folder, read_newest, read_table, write_and_read_back, write_newest, write_table


def clean_characters(spark: SparkSession, folder: str) -> DataFrame:
    return staging.clean_characters(load_sources(spark, folder).characters, ordered=True)


def character_appearances(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return staging.character_appearances(s.dc_data, s.marvel_data)


def character_powers(spark: SparkSession, folder: str) -> DataFrame:
    return staging.character_powers(load_sources(spark, folder).abilities)


def character_power_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.character_power_mentions(load_sources(spark, folder).abilities)


def mean_score_by_base_name(spark: SparkSession, folder: str) -> DataFrame:
    return staging.mean_score_by_base_name(load_sources(spark, folder).abilities)


def _clean_and_totals(spark: SparkSession, folder: str):
    s = load_sources(spark, folder)
    return s, staging.clean_characters(s.characters), staging.character_appearances(s.dc_data, s.marvel_data)


def top_villains_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return reports.top_villains_per_publisher(c, a)


def top_heroes_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return reports.top_heroes_per_publisher(c, a)


def bottom_villains_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return reports.bottom_villains_per_publisher(c, a)


def bottom_heroes_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return reports.bottom_heroes_per_publisher(c, a)


def top_characters_overall(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return reports.top_characters_overall(c, a)


def rerank_by_score(spark: SparkSession, folder: str) -> DataFrame:
    s, c, a = _clean_and_totals(spark, folder)
    return reports.rerank_by_score(c, a, s.abilities)


def hero_villain_rerank(spark: SparkSession, folder: str) -> DataFrame:
    s, c, a = _clean_and_totals(spark, folder)
    return reports.hero_villain_rerank(c, a, s.abilities)


def _mentions(spark: SparkSession, folder: str):
    s = load_sources(spark, folder)
    return s, staging.character_power_mentions(s.abilities)


def top_powers_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _mentions(spark, folder)
    return reports.top_powers_per_publisher(m, staging.character_appearances(s.dc_data, s.marvel_data))


def power_mentions_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _mentions(spark, folder)
    return reports.power_mentions_per_publisher(m, staging.character_appearances(s.dc_data, s.marvel_data))


def power_diversity_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _mentions(spark, folder)
    return reports.power_diversity_per_publisher(m, staging.character_appearances(s.dc_data, s.marvel_data))


def most_common_powers(spark: SparkSession, folder: str) -> DataFrame:
    _, m = _mentions(spark, folder)
    return reports.most_common_powers(m)


def holders_of_common_powers(spark: SparkSession, folder: str) -> DataFrame:
    _, m = _mentions(spark, folder)
    return reports.holders_of_common_powers(m, reports.most_common_powers(m))


def true_power_holders(spark: SparkSession, folder: str) -> DataFrame:
    _, m = _mentions(spark, folder)
    return reports.true_power_holders(m, reports.most_common_powers(m))


def top_powers_per_alignment(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _mentions(spark, folder)
    return reports.top_powers_per_alignment(m, staging.clean_characters(s.characters))


def appearances_by_alignment(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return reports.appearances_by_alignment(c, a)


def character_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    s, c, a = _clean_and_totals(spark, folder)
    return reports.character_scorecard(c, a, staging.character_power_mentions(s.abilities), s.abilities)


def max_score_per_power(spark: SparkSession, folder: str) -> DataFrame:
    s, m = _mentions(spark, folder)
    return reports.max_score_per_power(m, s.abilities)


def appearances_with_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Appearance totals over the wiki tables and their later drops."""
    drops = load_drops(spark, folder)
    more = staging.character_appearances(drops["dc_data"], drops["marvel_data"])
    return staging.add_appearances(character_appearances(spark, folder), more)


def ranking_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes in the top lists of villains and heroes when the later wiki rows come in."""
    _, clean, before = _clean_and_totals(spark, folder)
    return reports.ranking_changes(clean, before, appearances_with_drops(spark, folder))


# Pages and the characters they describe.


def debuts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return pages.debuts_per_year(staging.wiki_rows(s.dc_data, s.marvel_data))


def character_master(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return pages.character_master(s.characters, staging.wiki_rows(s.dc_data, s.marvel_data))


def extend_page_history(spark: SparkSession, target: str, batches: dict[int, DataFrame]) -> DataFrame:
    """Adds numbered batches of scrapes to those stored under ``target`` and brings the history
    table beside them up to date.

    A batch that is given again replaces itself. Late scrapes take their place by time, which a
    history alone could not tell, so the scrapes are kept.
    """
    root = target.rstrip("/")
    columns = (*pages.PAGE, "extracted_at", *pages.VERSION_COLUMNS)
    for number, rows in batches.items():
        write_table(rows.select(*columns), f"{root}/scrapes/batch={number}")
    return write_and_read_back(pages.page_history(read_table(spark, f"{root}/scrapes")), f"{root}/history")


def page_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The history of every wiki page over the wiki tables and their later drops."""
    return extend_page_history(spark, target or fresh_folder(spark, "page_history"), _scrape_batches(spark, folder))


def appearances_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return pages.appearances_cube(staging.wiki_rows(s.dc_data, s.marvel_data))


def _scrape_batches(spark: SparkSession, folder: str) -> dict[int, DataFrame]:
    """The scrapes of both wikis: batch 0 the wiki tables, batch 1 their later drops."""
    s, drops = load_sources(spark, folder), load_drops(spark, folder)
    return {0: staging.wiki_rows(s.dc_data, s.marvel_data), 1: staging.wiki_rows(drops["dc_data"], drops["marvel_data"])}


def _all_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    earlier, later = (rows.withColumn("batch", F.lit(n)) for n, rows in _scrape_batches(spark, folder).items())
    return earlier.unionByName(later)


def wiki_state_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return pages.wiki_state_by_day(_all_scrapes(spark, folder))


def recently_scraped_characters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stores the daily summaries of the wiki tables and of their later drops, then reads them."""
    target = target or fresh_folder(spark, "daily_summaries")
    activity.add_summaries(target, _scrape_batches(spark, folder))
    return activity.recently_scraped_characters(spark, target)


def correct_wiki_names(spark: SparkSession, folder: str, review: str | None = None) -> DataFrame:
    """Appearances under corrected names; contested names are written to the ``review`` table."""
    judged = spark.read.parquet(f"{folder.rstrip('/')}/name_labels.parquet")
    write_table(name_corrections.contested_names(judged), review or fresh_folder(spark, "review/names"))
    return name_corrections.correct_wiki_names(_all_scrapes(spark, folder), judged)


# Quality and profiling jobs.


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.check_not_null(staging.clean_characters(load_sources(spark, folder).characters))


def conflicting_alignments(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflicting_alignments(load_sources(spark, folder).characters)


def conflict_details(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflict_details(load_sources(spark, folder).characters)


def duplicate_base_names(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_base_names(load_sources(spark, folder).dc_data)


def duplicate_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_status_summary(load_sources(spark, folder).dc_data)


def name_variants(spark: SparkSession, folder: str, prefix: str = profiling.DEFAULT_NAME_PREFIX) -> DataFrame:
    return profiling.name_variants(load_sources(spark, folder).dc_data, prefix)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return profiling.join_coverage(c, a)


def character_match_outer(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return profiling.character_match_outer(c, a)


def dedup_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.dedup_row_counts(load_sources(spark, folder).characters)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_counts(load_sources(spark, folder).characters)


def numeric_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_text_profile(load_sources(spark, folder).abilities)


def power_list_parse_errors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the rejected ability rows to a quarantine table and returns it as read back."""
    rejected = profiling.power_list_parse_errors(load_sources(spark, folder).abilities)
    return write_and_read_back(rejected, target or fresh_folder(spark, "quarantine/power_lists"))


def score_parse_errors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the rejected ability rows to a quarantine table and returns it as read back."""
    rejected = profiling.score_parse_errors(load_sources(spark, folder).abilities)
    return write_and_read_back(rejected, target or fresh_folder(spark, "quarantine/scores"))


def repeated_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.repeated_source_rows(s.dc_data, s.marvel_data)


def case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.case_collisions(staging.character_appearances(s.dc_data, s.marvel_data))


def ambiguous_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    _, c, a = _clean_and_totals(spark, folder)
    return profiling.ambiguous_name_matches(c, a)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_null_profile(load_sources(spark, folder).by_table())


def cross_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.cross_source_coverage(s.characters, s.dc_data, s.marvel_data, s.abilities)


def abilities_without_appearances(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.abilities_without_appearances(
        staging.character_powers(s.abilities), staging.character_appearances(s.dc_data, s.marvel_data)
    )


def publisher_alignment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.publisher_alignment_matrix(staging.clean_characters(load_sources(spark, folder).characters))


def upsert_latest_pages(spark: SparkSession, target: str, batches: list[DataFrame]) -> DataFrame:
    """Merges each batch of wiki rows into the page table at ``target``, newer scrape wins.

    A table that is already there is merged into, so batches may come in separate calls. Every
    batch writes a new version of the table; ``read_newest`` gives the last complete one, so a
    stop part-way leaves the table as it was before the batch.
    """
    table = read_newest(spark, target)
    for batch in batches:
        if table is None:
            merged = profiling.latest_versions(batch.select(*profiling.LATEST_COLUMNS))
        else:
            merged = profiling.merge_latest(table, batch)
        table = write_newest(merged, target)
    return table


def latest_page_versions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Applies the DC rows, then the Marvel rows, as two upsert batches into a page table."""
    s = load_sources(spark, folder)
    batches = [
        tagged_union({WIKI_PUBLISHERS[table]: df}).select(*profiling.LATEST_COLUMNS)
        for table, df in (("dc_data", s.dc_data), ("marvel_data", s.marvel_data))
    ]
    return upsert_latest_pages(spark, target or fresh_folder(spark, "latest_pages"), batches)


def top_characters_per_universe(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.top_characters_per_universe(s.dc_data, s.marvel_data)


def universe_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.universe_counts(s.dc_data, s.marvel_data)


def alive_status_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.alive_status_by_publisher(s.dc_data, s.marvel_data)


def appearance_buckets(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return profiling.appearance_buckets(staging.character_appearances(s.dc_data, s.marvel_data))


def power_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.power_count_distribution(load_sources(spark, folder).abilities)


# Jobs that write tables.

def full_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return refresh.full_refresh(spark, load_sources(spark, folder), target or fresh_folder(spark, "refresh"))


def incremental_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Refreshes the tables, then takes in the later drop of both wikis and reports what changed."""
    sources = load_sources(spark, folder)
    root = (target or fresh_folder(spark, "incremental")).rstrip("/")
    refresh.full_refresh(spark, sources, f"{root}/start")
    return refresh.incremental_refresh(spark, f"{root}/start", load_drops(spark, folder), sources.abilities, f"{root}/updated")


def snapshot_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copies the four sources and the eleven built tables to ``target``, replacing older
    copies, and counts each copy as read back.

    The sources and staging tables are copied first; the reports are then computed from
    the staging copies, so no staging table is computed more than once.
    """
    s = load_sources(spark, folder)
    root = (target or fresh_folder(spark, "snapshot")).rstrip("/")
    first = dict(s.by_table())
    first.update(refresh.staging_tables(s))
    counts = tables_io.snapshot_publish(spark, first, root)
    copied = {name: read_table(spark, f"{root}/{name}") for name in first}
    second = refresh.report_tables(
        copied["clean_characters"], copied["character_appearances"], copied["character_powers"], copied["hero_abilities"]
    )
    return counts.unionByName(tables_io.snapshot_publish(spark, second, root))


def character_catalogue_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the clean catalogue partitioned by publisher and returns it as read back."""
    clean = staging.clean_characters(load_sources(spark, folder).characters)
    return write_and_read_back(clean, target or fresh_folder(spark, "catalogue"), partition_by=("publisher",))


# Entity resolution and approximate counts.

def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return entities.name_clusters(s.characters, s.dc_data, s.marvel_data, s.abilities)


def fuzzy_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return entities.fuzzy_name_clusters(s.characters, s.abilities)


def near_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    return entities.near_duplicate_names(load_sources(spark, folder).characters)


def approx_distinct_characters(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return entities.approx_distinct_characters(s.dc_data, s.marvel_data)


def approx_appearance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = load_sources(spark, folder)
    return entities.approx_appearance_quantiles(staging.character_appearances(s.dc_data, s.marvel_data))


def approx_top_powers(spark: SparkSession, folder: str) -> DataFrame:
    return entities.approx_top_powers(load_sources(spark, folder).abilities)


# Learned views.

def alignment_from_powers(spark: SparkSession, folder: str) -> DataFrame:
    return models.alignment_from_powers(load_sources(spark, folder).abilities)


def score_from_powers(spark: SparkSession, folder: str) -> DataFrame:
    return models.score_from_powers(load_sources(spark, folder).abilities)


def power_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.power_profile_clusters(load_sources(spark, folder).abilities)


def learned_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue and wiki names, in lower case, that denote the same character, later drops
    included; learned from the pairs in ``name_labels``."""
    s = load_sources(spark, folder)
    judged = spark.read.parquet(f"{folder.rstrip('/')}/name_labels.parquet")
    found = name_matching.learned_name_matching(
        staging.clean_characters(s.characters), appearances_with_drops(spark, folder), name_matching.lessons(judged), s.abilities
    )
    names = (fold_case("name").alias("catalogue_name"), fold_case("character_name").alias("wiki_name"))
    return found.select("publisher", *names).distinct()


def similar_characters(spark: SparkSession, folder: str) -> DataFrame:
    return entities.similar_characters(staging.character_power_mentions(load_sources(spark, folder).abilities))


def frequent_power_sets(spark: SparkSession, folder: str) -> DataFrame:
    return models.frequent_power_sets(staging.character_power_mentions(load_sources(spark, folder).abilities))


def power_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.power_cooccurrence(load_sources(spark, folder).abilities)


# Single-operator jobs: one building block applied over whole source tables.

def table_sink(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Writes the clean catalogue as a table, replacing the old one, and reads it back."""
    clean = staging.clean_characters(load_sources(spark, folder).characters)
    return write_and_read_back(clean, target or fresh_folder(spark, "tables/clean_characters"))


def view_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Exposes the clean catalogue under a name and scans it through SQL."""
    clean = staging.clean_characters(load_sources(spark, folder).characters)
    tables_io.view_scan(spark, clean, "clean_characters")
    return spark.sql("SELECT name, alignment, publisher FROM clean_characters")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps, computes and renames columns: ability rows as base name and raw list text."""
    return staging.character_powers(load_sources(spark, folder).abilities)


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every DC wiki row with a constant column naming its publisher."""
    return tagged_union({WIKI_PUBLISHERS["dc_data"]: load_sources(spark, folder).dc_data.select("name", "appearances")})


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows whose alignment is exactly 'bad' (NULL never matches)."""
    return load_sources(spark, folder).characters.where(F.col("alignment") == F.lit(reports.VILLAIN)).select(
        *staging.CHARACTER_KEYS
    )


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """DC rows whose name matches the pattern 'Vexmorrow%'."""
    return load_sources(spark, folder).dc_data.where(F.col("name").like("Vexmorrow%")).select("name", "alive", "appearances")


COMMON_POWERS_CTE_SQL = """
WITH mentions AS (
  SELECT explode(powers) AS superpower FROM powers_parsed
), counts AS (
  SELECT superpower, count(*) AS count FROM mentions GROUP BY superpower
)
SELECT superpower, count FROM counts ORDER BY count DESC, superpower LIMIT 5
"""


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The five most common powers written as a chain of named subqueries in Spark SQL."""
    abilities = load_sources(spark, folder).abilities
    abilities.select(parse_power_list("superpowers").alias("powers")).createOrReplaceTempView("powers_parsed")
    return spark.sql(COMMON_POWERS_CTE_SQL)


def join_name_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Every (catalogue row, appearance total) pair on folded name and exact publisher."""
    _, c, a = _clean_and_totals(spark, folder)
    return reports.match_characters(c, a)


def join_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every (power mention, appearance total) pair on folded base name alone."""
    s, m = _mentions(spark, folder)
    a = staging.character_appearances(s.dc_data, s.marvel_data)
    return join_folded(m, a.select("publisher", "character_name"), [("name", "character_name")]).select(
        "name", "superpower", "publisher", "character_name"
    )


def join_top_set(spark: SparkSession, folder: str) -> DataFrame:
    """Power mentions of the five most common powers, by a broadcast semi join."""
    _, m = _mentions(spark, folder)
    return semi_join_small(m, reports.most_common_powers(m), "superpower")


def count_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (publisher, alive status) of the wiki sources."""
    return alive_status_by_publisher(spark, folder).select("publisher", "alive", F.col("n_rows").alias("count"))


def sort_by_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Every power with its mention count, most mentioned first."""
    _, m = _mentions(spark, folder)
    return sort_rows(reports.power_mention_counts(m), [("count", "desc"), ("superpower", "asc")])


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (publisher, base name) pairs over both wikis: tagged union, then distinct."""
    s = load_sources(spark, folder)
    dc = tagged_union({WIKI_PUBLISHERS["dc_data"]: s.dc_data.select(base_name("name").alias("character_name"))})
    mv = tagged_union({WIKI_PUBLISHERS["marvel_data"]: s.marvel_data.select(base_name("name").alias("character_name"))})
    return matching.union_distinct(dc, mv)


def base_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every DC wiki name beside its base name (text before the first ' (')."""
    return load_sources(spark, folder).dc_data.select("name", base_name("name").alias("character_name"))


def fold_case_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every Marvel wiki name beside its case-folded match key."""
    return load_sources(spark, folder).marvel_data.select("name", name_key("name").alias("name_key"))


def strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every ability row's list text with all apostrophes removed."""
    return load_sources(spark, folder).abilities.select(
        "name", strip_apostrophes("superpowers").alias("superpowers")
    )


def map_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Every ability row's score as a number: '∞' 10000, '-' 0, integer text its value."""
    return load_sources(spark, folder).abilities.select("name", "overall_score", map_score("overall_score").alias("score"))


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """The integer value of every ability score that is not a sentinel; junk is an error."""
    rows = load_sources(spark, folder).abilities.where(~F.col("overall_score").isin("∞", "-"))
    return rows.select("name", "overall_score", map_score("overall_score").alias("score"))


def parse_list_column(spark: SparkSession, folder: str) -> DataFrame:
    """Every ability row's list text parsed to an array (apostrophes kept)."""
    return load_sources(spark, folder).abilities.select(
        "name", parse_power_list("superpowers", keep_apostrophes=True).alias("powers")
    )
