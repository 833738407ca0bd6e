"""Learned matching of catalogue names to wiki names that are spelled differently.

Names that are equal but for case always match. Other candidates share, within a publisher,
nearly all their letters: the letters of the name, or of its words in sorted order, are equal
after removing at most one letter from each. Such keys are almost whole names, so few names
share one. A model learned from pairs judged by hand then decides on the candidates. Its learned
weights are applied as a column expression.

A name has about as many keys as twice its letters, which Spark's size estimates don't see. Joins
with names and keys ask for a sort-merge join, so that neither side is collected to be broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.names import fold_case, name_key
from rollcall.operators.learning import fit
from rollcall.sources.tables import shared_work_root

# Shorter names only match in all their letters: one letter less says too little about them.
SHORTEST_WITH_SLIP = 4
PAIR = ("publisher", "name", "character_name")
FEATURES = ("letter_edits", "word_edits", "letter_share", "same_start", "both_known", "both_have_powers")


def _words(name: str) -> Column:
    """The name's words in lower case, without punctuation and a leading ``the``."""
    text = F.regexp_replace(fold_case(name), "['’]", "")
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.when((F.get(words, F.lit(0)) == "the") & (F.size(words) > 1), F.slice(words, 2, F.size(words))).otherwise(words)


def _letters(name: str, in_order: bool = True) -> Column:
    words = _words(name)
    return F.array_join(words if in_order else F.array_sort(words), "")


def _with_spelling_keys(names: DataFrame, name: str) -> DataFrame:
    """Every text that the name's letters give with at most one of them removed, one ``key`` a row.

    The letters become rows first: inside the function that removes one of them, Spark would
    otherwise work them out again for each.
    """
    spellings = F.array_distinct(F.array(_letters(name), _letters(name, in_order=False)))
    spelled = names.select("publisher", name, F.explode(spellings).alias("letters"))
    letters, n = F.col("letters"), F.char_length("letters")
    without_one = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(letters, F.lit(1), i - 1), F.substring(letters, i + 1, n)),
    )
    slips = F.when(n >= SHORTEST_WITH_SLIP, without_one).otherwise(F.array().cast("array<string>"))
    keys = F.array_distinct(F.concat(F.array(letters), slips))
    return spelled.where(n > 0).select("publisher", name, F.explode(keys).alias("key"))


def candidate_pairs(catalogue: DataFrame, wiki: DataFrame) -> DataFrame:
    """Pairs of ``catalogue(publisher, name)`` and ``wiki(publisher, character_name)`` that share a key."""
    left, right = _with_spelling_keys(catalogue, "name"), _with_spelling_keys(wiki, "character_name")
    return left.join(right.hint("merge"), ["publisher", "key"]).select(*PAIR).distinct()


def _with_features(pairs: DataFrame, catalogue: DataFrame, wiki: DataFrame, powered: DataFrame) -> DataFrame:
    """How alike the two spellings are, whether each already has an exact partner, and whether
    both are names of their own in the table of powers, ``powered(powered_key)``."""
    left = catalogue.select("publisher", fold_case("name").alias("wiki_key"), F.lit(1.0).alias("wiki_known")).distinct()
    right = wiki.select("publisher", fold_case("character_name").alias("name_key"), F.lit(1.0).alias("name_known")).distinct()
    keyed = pairs.withColumn("name_key", fold_case("name")).withColumn("wiki_key", fold_case("character_name"))
    known = keyed.join(left.hint("merge"), ["publisher", "wiki_key"], "left")
    known = known.join(right.hint("merge"), ["publisher", "name_key"], "left")
    for side in ("name_key", "wiki_key"):
        one = powered.select(F.col("powered_key").alias(side), F.lit(1.0).alias(f"{side}_powered"))
        known = known.join(one.hint("merge"), side, "left")
    a, b = _letters("name"), _letters("character_name")
    longer = F.greatest(F.char_length(a), F.char_length(b), F.lit(1))
    letter_edits = F.levenshtein(a, b)
    word_edits = F.levenshtein(_letters("name", in_order=False), _letters("character_name", in_order=False))
    return known.select(
        *pairs.columns,
        letter_edits.cast("double").alias("letter_edits"),
        word_edits.cast("double").alias("word_edits"),
        (1 - F.least(letter_edits, word_edits) / longer).alias("letter_share"),
        (F.substring(a, 1, 1) == F.substring(b, 1, 1)).cast("double").alias("same_start"),
        (F.coalesce("wiki_known", F.lit(0.0)) * F.coalesce("name_known", F.lit(0.0))).alias("both_known"),
        (F.coalesce("name_key_powered", F.lit(0.0)) * F.coalesce("wiki_key_powered", F.lit(0.0))).alias("both_have_powers"),
    )


def lessons(judged: DataFrame) -> DataFrame:
    """The judgements to learn from: pairs whose smallest ``label_id`` is even only measure."""
    pair = ["publisher", fold_case("catalogue_name").alias("catalogue_key"), fold_case("wiki_name").alias("wiki_key")]
    aside = judged.groupBy(*pair).agg(F.min("label_id").alias("first")).where("first % 2 = 0")
    same = [judged["publisher"].eqNullSafe(aside["publisher"])]
    same += [fold_case(judged[c]).eqNullSafe(aside[k]) for c, k in (("catalogue_name", "catalogue_key"), ("wiki_name", "wiki_key"))]
    return judged.join(aside, same, "left_anti")


def learned_name_matching(
    clean: DataFrame, appearances: DataFrame, judged: DataFrame, abilities: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """Pairs of catalogue and wiki names of one publisher that denote the same character.

    ``judged(publisher, catalogue_name, wiki_name, same_character)`` holds pairs judged by hand;
    undecided ones are left out, and pairs equal but for case teach nothing. Without both kinds
    of judgement only exact matches are returned. Two names that ``abilities`` both knows are
    more likely two characters. Output: name, publisher, character_name, similarity (share of
    letters in common order), match_probability (1 for exact matches), exact_match.
    """
    shared_work_root(clean.sparkSession)
    catalogue = clean.where("name is not null and publisher is not null").select("publisher", "name").distinct().checkpoint()
    wiki = appearances.where("character_name is not null").select("publisher", "character_name").distinct().checkpoint()
    if abilities is None:
        abilities = clean.where("false")
    powered = abilities.where("name is not null").select(name_key("name").alias("powered_key")).distinct().checkpoint()

    folded = catalogue.withColumn("key", fold_case("name"))
    exact = folded.join(wiki.withColumn("key", fold_case("character_name")).hint("merge"), ["publisher", "key"]).select(
        "name", "publisher", "character_name", F.lit(1.0).alias("similarity"), F.lit(1.0).alias("match_probability"),
        F.lit(True).alias("exact_match"),
    )
    spelled_differently = fold_case("name") != fold_case("character_name")
    known = judged.where("same_character is not null").select(
        "publisher",
        F.col("catalogue_name").alias("name"),
        F.col("wiki_name").alias("character_name"),
        F.col("same_character").cast("double").alias("label"),
    )
    known = _with_features(known.where(spelled_differently), catalogue, wiki, powered).na.drop().checkpoint()
    if known.select("label").distinct().count() < 2:
        return exact
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = fit(known, [assembler, LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)]).stages[-1]
    weighted = [F.lit(float(w)) * F.col(f) for w, f in zip(model.coefficients, FEATURES, strict=True)]
    probability = 1 / (1 + F.exp(-reduce(add, weighted, F.lit(float(model.intercept)))))
    candidates = _with_features(candidate_pairs(catalogue, wiki).where(spelled_differently), catalogue, wiki, powered)
    found = candidates.withColumn("match_probability", probability).where(F.col("match_probability") >= threshold).select(
        "name", "publisher", "character_name", F.col("letter_share").alias("similarity"), "match_probability",
        F.lit(False).alias("exact_match"),
    )
    return exact.unionByName(found)
