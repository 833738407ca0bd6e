"""Entity resolution over names: clusters through shared civilian names, clusters of
near-identical spellings, near-duplicate catalogue names, and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.lists import parse_power_list
from rollcall.functions.names import fold_case, name_key
from rollcall.operators.graph import connected_components
from rollcall.operators.neighbours import nearest_sets
from rollcall.operators.similarity import edit_distance_one_links, jaccard_self_join
from rollcall.operators.sketches import approx_distinct, approx_quantiles, approx_top_items
from rollcall.plans.profiling import cross_source_coverage
from rollcall.plans.staging import wiki_rows
from rollcall.sources.tables import shared_work_root

UNKNOWN_REAL_NAME = "-"


def _clusters(keys: DataFrame, edges: DataFrame) -> DataFrame:
    """Components over name nodes ``n:<key>`` (labelled with their key) and hub nodes."""
    nodes = keys.select(F.concat(F.lit("n:"), "name_key").alias("node"), F.col("name_key").alias("label"))
    comps = connected_components(nodes, edges)
    members = comps.where(F.col("node").startswith("n:")).select(
        F.expr("substring(node, 3)").alias("name_key"), F.col("component").alias("cluster")
    )
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster").select("name_key", "cluster", "cluster_size")


def name_clusters(characters: DataFrame, dc_data: DataFrame, marvel_data: DataFrame, abilities: DataFrame) -> DataFrame:
    """Folded base names linked, transitively, by ability rows sharing a civilian name.

    Each known civilian name is one hub node joined to the names that carry it.
    """
    keys = cross_source_coverage(characters, dc_data, marvel_data, abilities).select("name_key")
    known = abilities.where(
        F.col("real_name").isNotNull() & (F.col("real_name") != F.lit(UNKNOWN_REAL_NAME)) & F.col("name").isNotNull()
    )
    edges = known.select(
        F.concat(F.lit("n:"), name_key("name")).alias("src"), F.concat(F.lit("r:"), "real_name").alias("dst")
    ).distinct()
    return _clusters(keys, edges)


def fuzzy_name_clusters(characters: DataFrame, abilities: DataFrame) -> DataFrame:
    """Folded base names of the catalogue and the abilities, linked, transitively, when one
    code-point edit apart."""
    keys = (
        characters.select(name_key("name").alias("name_key"))
        .unionByName(abilities.select(name_key("name").alias("name_key")))
        .where(F.col("name_key").isNotNull())
        .distinct()
    )
    direct, hubs = edit_distance_one_links(keys, "name_key")
    edges = direct.select(
        F.concat(F.lit("n:"), "src").alias("src"), F.concat(F.lit("n:"), "dst").alias("dst")
    ).unionByName(hubs.select(F.concat(F.lit("n:"), "name").alias("src"), F.concat(F.lit("s:"), "hub").alias("dst")))
    return _clusters(keys, edges)


def near_duplicate_names(characters: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct lower-cased catalogue names (3+ code points) whose trigram sets
    have Jaccard similarity of at least ``threshold``; exact."""
    names = characters.where(F.col("name").isNotNull()).select(fold_case("name").alias("name"))
    return jaccard_self_join(names, threshold)


def approx_distinct_characters(dc_data: DataFrame, marvel_data: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = wiki_rows(dc_data.select("name"), marvel_data.select("name"))
    out = approx_distinct(rows, ["publisher"], name_key("name"), rsd)
    return out.select("publisher", "n_rows", F.col("n_distinct_est").alias("n_names_est"))


def approx_appearance_quantiles(appearances: DataFrame) -> DataFrame:
    return approx_quantiles(appearances, ["publisher"], "appearances", [0.5, 0.9, 0.99]).select(
        "publisher", *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")]
    )


def approx_top_powers(abilities: DataFrame, k: int = 10) -> DataFrame:
    mentions = abilities.select(F.explode(parse_power_list("superpowers")).alias("superpower"))
    return approx_top_items(mentions, "superpower", k)




def similar_characters(mentions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other characters whose sets of powers are most alike: ``(name, rank, similar_name,
    similarity)``, from ``mentions(name, superpower)``.

    A character is a name in lower case. Characters with equal powers are compared as one set,
    so however many share a set, each needs only a few of the others.
    """
    shared_work_root(mentions.sparkSession)
    named = mentions.where("name is not null").select(fold_case("name").alias("name"), "superpower")
    held = named.groupBy("name").agg(F.array_sort(F.collect_set("superpower")).alias("items")).where(F.size("items") > 0)
    held = held.withColumn("set_id", F.xxhash64("items")).checkpoint()
    sets = held.groupBy("set_id").agg(F.first("items").alias("items"))
    near = nearest_sets(sets, k).unionByName(sets.select("set_id", F.col("set_id").alias("other_id"), F.lit(1.0).alias("similarity")))

    # One member more than needed stands for a set, since a character is not similar to itself.
    first = Window.partitionBy("set_id").orderBy("name")
    members = held.select("set_id", "name").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    offers = near.join(members.select(F.col("set_id").alias("other_id"), F.col("name").alias("similar_name")), "other_id")
    best = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "similar_name")
    offers = offers.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    ranked = F.array_sort(F.collect_list(F.struct("n", "similar_name", "similarity")))
    lists = offers.groupBy("set_id").agg(ranked.alias("offers"))
    own = held.select("name", "set_id").join(lists, "set_id")
    others = F.slice(F.filter("offers", lambda o: o["similar_name"] != F.col("name")), 1, k)
    found = own.select("name", F.posexplode(others).alias("place", "o"))
    return found.select("name", (F.col("place") + 1).alias("rank"), "o.similar_name", "o.similarity")
