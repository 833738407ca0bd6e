"""Corrections of misspelled wiki names by pairs of names that were judged by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.names import fold_case, name_key


def judged_names(judged: DataFrame) -> DataFrame:
    """``(publisher, name_key, candidates)``: the catalogue names that a wiki name stands for, by
    the majority of its decided judgements. Names are in lower case."""
    decided = judged.where("same_character is not null and catalogue_name is not null and wiki_name is not null")
    pairs = decided.groupBy("publisher", fold_case("wiki_name").alias("name_key"), fold_case("catalogue_name").alias("candidate"))
    held = pairs.agg(F.sum(F.when(F.col("same_character"), 1).otherwise(-1)).alias("majority")).where("majority > 0")
    return held.groupBy("publisher", "name_key").agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))


def contested_names(judged: DataFrame) -> DataFrame:
    """Wiki names that stand for several catalogue names; people have to settle them."""
    return judged_names(judged).where(F.size("candidates") > 1)


def correct_wiki_names(wiki: DataFrame, judged: DataFrame) -> DataFrame:
    """Appearances per publisher and name before and after correcting names that stand for exactly
    one catalogue name: ``(publisher, name_key, appearances_before, appearances, n_corrected)``.

    Rows are added up per name first, so a frequent name is corrected once.
    """
    before = wiki.groupBy("publisher", name_key("name").alias("name_key")).agg(
        F.sum("appearances").alias("appearances_before"), F.count(F.lit(1)).alias("n_rows")
    )
    right = judged_names(judged).where(F.size("candidates") == 1).select("publisher", "name_key", F.col("candidates")[0].alias("right_name"))
    corrected = before.join(right, ["publisher", "name_key"], "left").withColumn("new_key", F.coalesce("right_name", "name_key"))
    moved = F.when(F.col("new_key") != F.col("name_key"), F.col("n_rows")).otherwise(0)
    # Each name counts once under its old key and once under its new one.
    sides = corrected.select("publisher", "name_key", "appearances_before", F.lit(None).cast("bigint").alias("appearances"), F.lit(0).alias("n_corrected"))
    sides = sides.unionByName(
        corrected.select(
            "publisher",
            F.col("new_key").alias("name_key"),
            F.lit(None).cast("bigint").alias("appearances_before"),
            F.col("appearances_before").alias("appearances"),
            moved.alias("n_corrected"),
        )
    )
    return sides.groupBy("publisher", "name_key").agg(*[F.sum(c).alias(c) for c in ("appearances_before", "appearances", "n_corrected")])
