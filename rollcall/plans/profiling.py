"""Profiling and quality reports on the raw sources and staging tables: conflicts,
repeats, coverage of the name match, null profiles and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.lists import is_valid_power_list, power_list_length
from rollcall.functions.names import BARE_DELIMITER, base_name, fold_case, name_key, universe
from rollcall.functions.scores import is_accepted_score
from rollcall.operators import quality
from rollcall.operators.ranking import sort_rows, top_k_per_group
from rollcall.plans.reports import match_characters
from rollcall.plans.staging import CHARACTER_KEYS, wiki_rows

DEFAULT_NAME_PREFIX = "Vexmorrow "


def check_not_null(clean: DataFrame) -> DataFrame:
    """The data test on the clean catalogue: rows with a NULL name."""
    return quality.null_rows(clean, "name").select(*CHARACTER_KEYS)


def conflicting_alignments(characters: DataFrame) -> DataFrame:
    return quality.conflicting_values(characters, "name", "alignment", "n_alignments")


def conflict_details(characters: DataFrame) -> DataFrame:
    """Distinct (name, alignment, publisher) entries behind each conflicting name."""
    names = conflicting_alignments(characters)
    rows = quality.rows_for_keys(characters.select(*CHARACTER_KEYS), names, "name").distinct()
    return sort_rows(rows, [("name", "asc"), ("alignment", "asc"), ("publisher", "asc")])


def duplicate_base_names(dc_data: DataFrame) -> DataFrame:
    """Base names (split on a bare ``(``, trailing space kept) carried by two or more rows."""
    return quality.repeated_keys(dc_data, base_name("name", BARE_DELIMITER), "character_name")


def duplicate_status_summary(dc_data: DataFrame) -> DataFrame:
    return quality.consistency_summary(dc_data, base_name("name", BARE_DELIMITER), "alive")


def name_variants(dc_data: DataFrame, prefix: str = DEFAULT_NAME_PREFIX) -> DataFrame:
    return quality.prefix_rows(dc_data, "name", prefix).select(
        base_name("name", BARE_DELIMITER).alias("character_name"), "name", "alive", "appearances"
    )


def join_coverage(clean: DataFrame, appearances: DataFrame) -> DataFrame:
    """Matched pairs and unmatched rows on each side of the name-and-publisher match.

    Each side is reduced to one row per (folded name, publisher) with its row count, and
    the reduced sides are full-outer joined; pairs are counted as products, never built.
    NULL keys never match.
    """
    c = clean.groupBy(fold_case("name").alias("k"), F.col("publisher").alias("p")).agg(F.count(F.lit(1)).alias("c"))
    a = appearances.groupBy(fold_case("character_name").alias("k"), F.col("publisher").alias("p")).agg(
        F.count(F.lit(1)).alias("a")
    )
    j = c.join(a, (c["k"] == a["k"]) & (c["p"] == a["p"]), "full_outer")
    totals = j.agg(
        F.coalesce(F.sum(F.when(c["c"].isNotNull() & a["a"].isNotNull(), c["c"] * a["a"])), F.lit(0)).alias("m"),
        F.coalesce(F.sum(F.when(a["a"].isNull(), c["c"])), F.lit(0)).alias("oc"),
        F.coalesce(F.sum(F.when(c["c"].isNull(), a["a"])), F.lit(0)).alias("oa"),
    )
    return totals.select(
        F.expr("stack(3, 'matched', m, 'only_characters', oc, 'only_appearances', oa) AS (match_status, n_rows)")
    ).select("match_status", F.col("n_rows").cast("bigint"))


def character_match_outer(clean: DataFrame, appearances: DataFrame) -> DataFrame:
    return match_characters(clean, appearances, how="full_outer").select(
        "name", "alignment", "publisher", "character_name", "appearances"
    )


def dedup_row_counts(characters: DataFrame) -> DataFrame:
    return quality.dedup_counts(characters, CHARACTER_KEYS)


def value_counts(characters: DataFrame, column: str = "alignment") -> DataFrame:
    return quality.value_counts(characters, column)


def numeric_text_profile(abilities: DataFrame, column: str = "overall_score") -> DataFrame:
    return quality.numeric_text_profile(abilities, column)


def power_list_parse_errors(abilities: DataFrame) -> DataFrame:
    """Ability rows whose non-NULL list text is not a well-formed list."""
    return abilities.where(
        F.col("superpowers").isNotNull() & ~is_valid_power_list("superpowers")
    ).select("name", "superpowers")


def score_parse_errors(abilities: DataFrame) -> DataFrame:
    """Ability rows whose score is none of integer text, ``∞``, ``-`` or NULL."""
    return abilities.where(~is_accepted_score("overall_score")).select("name", "overall_score")


def repeated_source_rows(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    """Wiki rows identical in every column that occur at least twice in their table."""
    rows = wiki_rows(dc_data, marvel_data)
    return quality.exact_repeats(rows).select("publisher", "page_id", "name", "extracted_at", "copies")


def case_collisions(appearances: DataFrame) -> DataFrame:
    return (
        appearances.groupBy("publisher", fold_case("character_name").alias("name_key"))
        .agg(F.count_distinct("character_name").alias("n_spellings"), F.sum("appearances").alias("appearances"))
        .where(F.col("n_spellings") >= 2)
    )


def ambiguous_name_matches(clean: DataFrame, appearances: DataFrame) -> DataFrame:
    """Clean catalogue rows that match two or more appearance totals.

    The totals are reduced to a count per (folded name, publisher) first, so each
    catalogue row meets at most one reduced row.
    """
    a = appearances.groupBy(fold_case("character_name").alias("k"), F.col("publisher").alias("p")).agg(
        F.count(F.lit(1)).alias("n_matches")
    )
    joined = clean.join(a, (fold_case(clean["name"]) == a["k"]) & (clean["publisher"] == a["p"]))
    return joined.where(F.col("n_matches") >= 2).select(*CHARACTER_KEYS, "n_matches")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every column of every given table, one scan per table."""
    out = None
    for name, df in tables.items():
        prof = quality.null_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def cross_source_coverage(characters: DataFrame, dc_data: DataFrame, marvel_data: DataFrame, abilities: DataFrame) -> DataFrame:
    """Per folded base name, which sources mention it. A partial aggregate per source
    collapses repeated names before the shuffle."""
    flags = ["in_characters", "in_dc", "in_marvel", "in_abilities"]
    parts = []
    for i, df in enumerate([characters, dc_data, marvel_data, abilities]):
        keyed = df.where(F.col("name").isNotNull()).select(name_key("name").alias("name_key"))
        parts.append(keyed.select("name_key", *[F.lit(j == i).alias(f) for j, f in enumerate(flags)]))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("name_key").agg(*[F.bool_or(f).alias(f) for f in flags])


def abilities_without_appearances(powers: DataFrame, appearances: DataFrame) -> DataFrame:
    """Ability base names that no appearance total matches on folded name, with their row counts."""
    names = powers.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = appearances.select(fold_case("character_name").alias("k")).distinct()
    return names.join(keys, fold_case(names["name"]) == keys["k"], "left_anti").select("name", "n_rows")


def publisher_alignment_matrix(clean: DataFrame) -> DataFrame:
    return clean.groupBy("publisher", "alignment").agg(F.count(F.lit(1)).alias("n_characters"))


def _latest_struct() -> F.Column:
    # Struct ordering compares extracted_at first; rows equal in (page, extracted_at) are copies.
    return F.max(F.struct("extracted_at", "name", "alive", "appearances")).alias("latest")


LATEST_COLUMNS = ("publisher", "page_id", "name", "alive", "appearances", "extracted_at")


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row with the greatest extracted_at per (publisher, page_id).

    A ``max`` over a struct is a partial aggregate, so repeats and re-scrapes of a hot
    page are folded map-side; no per-page sort is needed.
    """
    return rows.groupBy("publisher", "page_id").agg(_latest_struct()).select(
        "publisher", "page_id", "latest.name", "latest.alive", "latest.appearances", "latest.extracted_at"
    )


def latest_page_versions(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    return latest_versions(wiki_rows(dc_data, marvel_data).select(*LATEST_COLUMNS))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: applies a batch of scraped rows to the current table, newer scrape wins.

    Commutative and idempotent, so batches may arrive in any order or twice.
    """
    return latest_versions(current.select(*LATEST_COLUMNS).unionByName(batch.select(*LATEST_COLUMNS)))


def _universe_rows(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    rows = wiki_rows(dc_data.select("name", "appearances"), marvel_data.select("name", "appearances"))
    return rows.select(
        "publisher", universe("name").alias("universe"), base_name("name").alias("character_name"), "appearances"
    ).where(F.col("universe").isNotNull())


def top_characters_per_universe(dc_data: DataFrame, marvel_data: DataFrame, k: int = 10) -> DataFrame:
    sums = _universe_rows(dc_data, marvel_data).groupBy("publisher", "universe", "character_name").agg(
        F.sum("appearances").alias("appearances")
    )
    return top_k_per_group(sums, ["publisher", "universe"], "appearances", k, ties=["character_name"])


def universe_counts(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    return _universe_rows(dc_data, marvel_data).groupBy("publisher", "universe").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("character_name").alias("n_names"),
        F.sum("appearances").alias("appearances"),
    )


def alive_status_by_publisher(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    rows = wiki_rows(dc_data.select("alive", "appearances"), marvel_data.select("alive", "appearances"))
    return rows.groupBy("publisher", "alive").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("appearances").alias("appearances")
    )


def appearance_buckets(appearances: DataFrame) -> DataFrame:
    """Powers-of-ten buckets of the totals: the number of decimal digits minus one for totals
    of at least 1 (exact integer arithmetic, no floating-point log), -1 below 1, NULL for NULL."""
    total = F.col("appearances")
    bucket = F.when(total >= 1, F.length(total.cast("string")) - 1).when(total < 1, F.lit(-1))
    return appearances.groupBy("publisher", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n_names"))


def power_count_distribution(abilities: DataFrame) -> DataFrame:
    return abilities.groupBy(power_list_length("superpowers").alias("n_powers")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
