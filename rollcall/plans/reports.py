"""Reports built from the staging tables: rankings by appearances, power frequencies and
score re-rankings.

Matching rule shared by the character reports: a clean catalogue row C matches an
appearance total A when ``lower(C.name) = lower(A.character_name)`` and the publishers are
equal. One character may match several spellings and is then counted once per match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.lists import parse_power_list
from rollcall.functions.names import base_name, fold_case
from rollcall.operators.matching import join_folded, semi_join_small
from rollcall.operators.ranking import materialize_small, rank_rows, sort_rows, top_k_global, top_k_per_group
from rollcall.plans.staging import mean_score_by_base_name
from rollcall.sources.tables import shared_work_root

VILLAIN = "bad"
HERO = "good"


def match_characters(clean: DataFrame, appearances: DataFrame, how: str = "inner") -> DataFrame:
    """Catalogue rows paired with appearance totals on folded name and exact publisher.

    Output: name, alignment, publisher (C's, or A's for an unmatched A row), character_name,
    appearances.
    """
    a = appearances.select(
        F.col("publisher").alias("a_publisher"), "character_name", "appearances"
    )
    joined = join_folded(clean, a, [("name", "character_name")], [("publisher", "a_publisher")], how)
    return joined.select(
        "name",
        "alignment",
        F.coalesce(F.col("publisher"), F.col("a_publisher")).alias("publisher")
        if how != "inner"
        else F.col("publisher"),
        "character_name",
        "appearances",
    )


def appearance_ranking(
    clean: DataFrame, appearances: DataFrame, alignment: str, k: int = 10, most: bool = True
) -> DataFrame:
    """Per publisher, the k characters of one alignment with the most (or fewest) appearances.

    The alignment filter comes before the join and the cut, so the result is the top
    villains, not the villains among the top. Ties by name; NULL totals last either way.
    """
    chosen = clean.where(F.col("alignment") == F.lit(alignment))
    matches = match_characters(chosen, appearances).select("name", "publisher", "appearances")
    kept = top_k_per_group(matches, ["publisher"], "appearances", k, ties=["name"], descending=most)
    return sort_rows(kept, [("publisher", "asc"), ("appearances", "desc" if most else "asc"), ("name", "asc")])


def top_villains_per_publisher(clean: DataFrame, appearances: DataFrame, k: int = 10) -> DataFrame:
    return appearance_ranking(clean, appearances, VILLAIN, k, most=True)


def top_heroes_per_publisher(clean: DataFrame, appearances: DataFrame, k: int = 10) -> DataFrame:
    return appearance_ranking(clean, appearances, HERO, k, most=True)


def bottom_villains_per_publisher(clean: DataFrame, appearances: DataFrame, k: int = 10) -> DataFrame:
    return appearance_ranking(clean, appearances, VILLAIN, k, most=False)


def bottom_heroes_per_publisher(clean: DataFrame, appearances: DataFrame, k: int = 10) -> DataFrame:
    return appearance_ranking(clean, appearances, HERO, k, most=False)


def ranking_changes(clean: DataFrame, before: DataFrame, after: DataFrame, k: int = 10) -> DataFrame:
    """Who enters, leaves or moves in the top lists of villains and heroes between two sets of
    appearance totals: one row per list, publisher and name, at the name's best position."""
    lists = F.when(F.col("alignment") == VILLAIN, "villains").when(F.col("alignment") == HERO, "heroes")
    chosen = clean.where(F.col("alignment").isin(VILLAIN, HERO))
    place = Window.partitionBy("list", "publisher").orderBy(F.desc_nulls_last("appearances"), F.asc_nulls_last("name"))

    def ranked(totals: DataFrame, side: str) -> DataFrame:
        matches = match_characters(chosen, totals).select(lists.alias("list"), "publisher", "name", "appearances")
        top = matches.withColumn("position", F.row_number().over(place)).where(F.col("position") <= k)
        return top.groupBy("list", "publisher", "name").agg(
            F.min("position").alias(f"position_{side}"), F.min_by("appearances", "position").alias(f"appearances_{side}")
        )

    columns = ("position_before", "position_after", "appearances_before", "appearances_after")
    both = ranked(before, "before").join(ranked(after, "after"), ["list", "publisher", "name"], "full")
    return both.select("list", "publisher", "name", *columns)


def top_characters_overall(clean: DataFrame, appearances: DataFrame, k: int = 10) -> DataFrame:
    """The k matches with the most appearances over both publishers, any alignment."""
    matches = match_characters(clean, appearances).select("name", "publisher", "appearances")
    return top_k_global(matches, "appearances", k, ties=["name", "publisher"])


def scores_for_names(abilities: DataFrame, names: DataFrame) -> DataFrame:
    """Mean score per base name, only for the base names listed in a small ``names`` relation.

    ``names`` is a top-k result, so broadcasting it is bounded by k. The semi join filters
    the ability rows map-side before any shuffle.
    """
    wanted = names.select("name").distinct()
    rows = abilities.join(F.broadcast(wanted), base_name(abilities["name"]) == wanted["name"], "left_semi")
    return mean_score_by_base_name(rows)


def rerank_by_score(clean: DataFrame, appearances: DataFrame, abilities: DataFrame, k: int = 10) -> DataFrame:
    """The overall top k by appearances, ordered by mean overall score, highest first.

    The cut comes before the scores, so a high score outside the k never enters. The score
    join is exact and case-sensitive on the base name.
    """
    top = materialize_small(top_characters_overall(clean, appearances, k), k)
    scores = scores_for_names(abilities, top)
    scored = top.join(scores, "name", "left").select("name", "publisher", "appearances", "overall_score")
    return sort_rows(scored, [("overall_score", "desc"), ("appearances", "desc"), ("name", "asc"), ("publisher", "asc")])


def hero_villain_rerank(clean: DataFrame, appearances: DataFrame, abilities: DataFrame, k: int = 10) -> DataFrame:
    """The k most-appearing heroes and the k most-appearing villains over both publishers,
    ranked together by mean overall score (``score_rank`` 1 is the highest)."""
    matches = match_characters(clean, appearances).select("name", "publisher", "alignment", "appearances")
    parts = [
        top_k_global(matches.where(F.col("alignment") == F.lit(a)), "appearances", k, ties=["name", "publisher"])
        for a in (HERO, VILLAIN)
    ]
    kept = materialize_small(parts[0].unionByName(parts[1]), 2 * k)
    scores = scores_for_names(abilities, kept)
    scored = kept.join(scores, "name", "left")
    ranked = rank_rows(
        scored,
        "score_rank",
        [("overall_score", "desc"), ("appearances", "desc"), ("name", "asc"), ("publisher", "asc"), ("alignment", "asc")],
    )
    return ranked.select("name", "publisher", "alignment", "appearances", "overall_score", "score_rank")


def power_mentions_per_publisher(mentions: DataFrame, appearances: DataFrame) -> DataFrame:
    """Pairs of (mention, appearance total) with equal folded name, counted per (power, publisher).

    A name found under both publishers counts for both and each matching spelling counts
    again. Each side is reduced to one row per folded name first, so the join never emits
    the pairs themselves.
    """
    m = mentions.groupBy(fold_case("name").alias("key"), "superpower").agg(F.count(F.lit(1)).alias("m"))
    a = appearances.groupBy(fold_case("character_name").alias("key"), "publisher").agg(F.count(F.lit(1)).alias("a"))
    return (
        m.join(a, "key")
        .groupBy("superpower", "publisher")
        .agg(F.sum(F.col("m") * F.col("a")).alias("count"))
    )


def top_powers_per_publisher(mentions: DataFrame, appearances: DataFrame, k: int = 10) -> DataFrame:
    """Per publisher, the k most mentioned powers through the folded name match."""
    counts = power_mentions_per_publisher(mentions, appearances)
    kept = top_k_per_group(counts, ["publisher"], "count", k, ties=["superpower"])
    return sort_rows(kept.select("superpower", "publisher", "count"), [("publisher", "asc"), ("count", "desc"), ("superpower", "asc")])


def power_mention_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per power over all rows and variants; case and spaces matter."""
    return mentions.groupBy("superpower").agg(F.count(F.lit(1)).alias("count"))


def most_common_powers(mentions: DataFrame, k: int = 5) -> DataFrame:
    """The k powers mentioned most often, ties by power ascending."""
    return top_k_global(power_mention_counts(mentions), "count", k, ties=["superpower"])


def holders_of_common_powers(mentions: DataFrame, common: DataFrame, mentions_wanted: int = 5) -> DataFrame:
    """Base names with exactly ``mentions_wanted`` mentions of the common powers in total.

    Counts mentions, not distinct powers, over every variant and repeated row. ``common``
    is a top-k result and is broadcast.
    """
    hits = semi_join_small(mentions, common.select("superpower"), "superpower")
    return (
        hits.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == F.lit(mentions_wanted))
        .select("name")
    )


def true_power_holders(mentions: DataFrame, common: DataFrame) -> DataFrame:
    """Base names holding every one of the common powers, counting distinct powers."""
    shared_work_root(common.sparkSession)
    wanted = common.select("superpower").distinct().checkpoint()
    hits = mentions.join(wanted, "superpower", "left_semi")
    held = hits.groupBy("name").agg(F.count_distinct("superpower").alias("n"))
    return held.where(F.col("n") == wanted.count()).select("name")


def top_powers_per_alignment(mentions: DataFrame, clean: DataFrame, k: int = 10, alignments=(HERO, VILLAIN)) -> DataFrame:
    """Per alignment, the k most mentioned powers, taking alignment from a folded name match
    to the clean catalogue. Each (mention, catalogue row) pair is one mention."""
    m = mentions.groupBy(fold_case("name").alias("key"), "superpower").agg(F.count(F.lit(1)).alias("m"))
    c = (
        clean.where(F.col("alignment").isin(*alignments))
        .groupBy(fold_case("name").alias("key"), "alignment")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    counts = m.join(c, "key").groupBy("superpower", "alignment").agg(F.sum(F.col("m") * F.col("c")).alias("count"))
    kept = top_k_per_group(counts, ["alignment"], "count", k, ties=["superpower"])
    return sort_rows(kept.select("superpower", "alignment", "count"), [("alignment", "asc"), ("count", "desc"), ("superpower", "asc")])


def power_diversity_per_publisher(mentions: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per publisher: distinct powers, distinct base names and number of mention pairs
    reached through the folded name match."""
    m = mentions.groupBy(fold_case("name").alias("key"), "name", "superpower").agg(F.count(F.lit(1)).alias("m"))
    a = appearances.groupBy(fold_case("character_name").alias("key"), "publisher").agg(F.count(F.lit(1)).alias("a"))
    return (
        m.join(a, "key")
        .groupBy("publisher")
        .agg(
            F.count_distinct("superpower").alias("n_powers"),
            F.count_distinct("name").alias("n_names"),
            F.sum(F.col("m") * F.col("a")).alias("n_mentions"),
        )
    )


def appearances_by_alignment(clean: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per (publisher, alignment) of matching pairs: number of pairs and their summed appearances."""
    c = clean.groupBy(fold_case("name").alias("key"), "publisher", "alignment").agg(F.count(F.lit(1)).alias("c"))
    a = appearances.groupBy(fold_case("character_name").alias("key"), F.col("publisher").alias("a_publisher")).agg(
        F.count(F.lit(1)).alias("a"), F.sum("appearances").alias("s")
    )
    joined = c.join(a, (c["key"] == a["key"]) & (c["publisher"] == a["a_publisher"]))
    return joined.groupBy("publisher", "alignment").agg(
        F.sum(F.col("c") * F.col("a")).alias("n_matches"),
        F.sum(F.col("c") * F.col("s")).alias("appearances"),
    )


def character_scorecard(clean: DataFrame, appearances: DataFrame, mentions: DataFrame, abilities: DataFrame) -> DataFrame:
    """One profile row per clean catalogue row: matched appearances, mean score, distinct powers."""
    totals = appearances.groupBy(fold_case("character_name").alias("key"), F.col("publisher").alias("a_publisher")).agg(
        F.sum("appearances").alias("appearances")
    )
    c = clean.withColumn("key", fold_case("name"))
    with_totals = c.join(
        totals, (c["key"] == totals["key"]) & (c["publisher"] == totals["a_publisher"]), "left"
    ).select("name", "alignment", "publisher", "appearances")
    scores = mean_score_by_base_name(abilities)
    powers = mentions.groupBy("name").agg(F.count_distinct("superpower").alias("n_powers"))
    return (
        with_totals.join(scores, "name", "left")
        .join(powers, "name", "left")
        .select(
            "name",
            "alignment",
            "publisher",
            "appearances",
            "overall_score",
            F.coalesce(F.col("n_powers"), F.lit(0)).cast("bigint").alias("n_powers"),
        )
    )


def max_score_per_power(mentions: DataFrame, abilities: DataFrame) -> DataFrame:
    """Per power: base names holding it, their highest mean score, and the name holding it
    (ties by name ascending)."""
    holders = mentions.select("superpower", "name").distinct()
    scored = holders.join(mean_score_by_base_name(abilities), "name", "left")
    best = F.min(F.when(F.col("overall_score").isNotNull(), F.struct((-F.col("overall_score")).alias("neg"), F.col("name").alias("n"))))
    out = scored.groupBy("superpower").agg(F.count(F.lit(1)).alias("n_names"), best.alias("best"))
    return out.select(
        "superpower",
        "n_names",
        (-F.col("best.neg")).alias("max_score"),
        F.col("best.n").alias("top_name"),
    )


def power_cooccurrence(abilities: DataFrame) -> DataFrame:
    """Pairs of different powers listed in the same ability row, with the number of rows
    holding both (repeated rows count separately, repeated powers in a list once).

    Rows with the same power set are collapsed first, then each distinct set expands into
    its pairs with JVM higher-order functions; the pairs are summed weighted by how many
    rows hold the set.
    """
    sets = abilities.select(F.array_sort(F.array_distinct(parse_power_list("superpowers"))).alias("s")).where(
        F.size("s") >= 2
    )
    weighted = sets.groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    pairs = F.flatten(
        F.transform(
            "s",
            lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("power_a"), b.alias("power_b"))),
        )
    )
    return (
        weighted.select(F.explode(pairs).alias("p"), "w")
        .groupBy(F.col("p.power_a").alias("power_a"), F.col("p.power_b").alias("power_b"))
        .agg(F.sum("w").alias("n_rows"))
    )
