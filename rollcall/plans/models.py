"""Learned views of the ability rows: alignment from powers and stats, the overall score
from powers and stats, and archetypes of power sets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.lists import parse_power_list
from rollcall.functions.names import fold_case
from rollcall.functions.scores import is_integer_text, map_score
from rollcall.operators.learning import STATS, feature_stages, fit, with_missing_flags
from rollcall.sources.tables import shared_work_root

ALIGNMENT_LABELS = ("Good", "Bad", "Neutral")
SEED = 7


def _prepared(abilities: DataFrame) -> DataFrame:
    powers = F.coalesce(F.array_distinct(parse_power_list("superpowers")), F.array().cast("array<string>"))
    base = abilities.select(
        "name",
        "alignment",
        "overall_score",
        powers.alias("powers"),
        map_score("overall_score").cast("double").alias("score_value"),
        *STATS,
    )
    # Vocabulary, imputation, fitting and scoring each pass over these rows; checkpointing
    # parses the power lists once and cuts the lineage to the source scan.
    shared_work_root(abilities.sparkSession)
    return with_missing_flags(base, [*STATS, "score_value"]).checkpoint(eager=True)


def alignment_from_powers(abilities: DataFrame) -> DataFrame:
    """Predicted alignment (``Good``, ``Bad`` or ``Neutral``) for every distinct ability name.

    A multinomial logistic regression trained on the labelled rows; a name's prediction is
    the most frequent prediction over its rows (ties by label).
    """
    rows = _prepared(abilities)
    labelled = rows.where(F.col("alignment").isin(*ALIGNMENT_LABELS))
    indexer = StringIndexer(inputCol="alignment", outputCol="label", stringOrderType="alphabetAsc")
    stages = feature_stages("powers", [*STATS, "score_value"])
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=200, regParam=0.01)
    model = fit(labelled, [indexer, *stages, lr])
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("alignment", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(scored)
    votes = named.groupBy("name", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("name").orderBy(F.desc("n"), F.asc("predicted_label"))
    return (
        votes.withColumn("r", F.row_number().over(pick))
        .where(F.col("r") == 1)
        .select("name", F.col("predicted_label").alias("predicted"))
    )


def score_from_powers(abilities: DataFrame) -> DataFrame:
    """Predicted overall score for every distinct ability name, from powers, stats and
    alignment, by ridge regression; trained on rows whose score is integer text (sentinels and NULL are the
    rows to fill). A name's prediction is the mean over its rows."""
    rows = _prepared(abilities).withColumn("label", F.when(is_integer_text("overall_score"), F.col("score_value")))
    labelled = rows.where(F.col("label").isNotNull())
    stages = feature_stages("powers", list(STATS), categorical=["alignment"])
    # Ridge regression: on held-out names it beats boosted trees, which overfit the few
    # labelled rows per power.
    ridge = LinearRegression(featuresCol="features", labelCol="label", solver="l-bfgs", regParam=1.0, elasticNetParam=0.0)
    model = fit(labelled, [*stages, ridge])
    predicted = model.transform(rows)
    return predicted.groupBy("name").agg(F.avg("prediction").alias("predicted_score"))


def power_profile_clusters(abilities: DataFrame, k: int = 8) -> DataFrame:
    """Archetypes of power sets: KMeans on binary power vectors.

    One row per distinct ability name: its ``archetype`` (the cluster of its first row by
    majority over its rows), the archetype's size in names, and its three most common
    powers as a label.
    """
    rows = _prepared(abilities)
    stages = feature_stages("powers", [], output="features")
    km = KMeans(featuresCol="features", predictionCol="archetype", k=k, seed=SEED, maxIter=50)
    assigned = fit(rows, [*stages, km]).transform(rows)
    votes = assigned.groupBy("name", "archetype").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("name").orderBy(F.desc("n"), F.asc("archetype"))
    per_name = votes.withColumn("r", F.row_number().over(pick)).where(F.col("r") == 1).select(
        "name", F.col("archetype").cast("int").alias("archetype")
    )
    sizes = per_name.groupBy("archetype").agg(F.count(F.lit(1)).alias("archetype_size"))
    counts = assigned.select(F.col("archetype").cast("int").alias("archetype"), F.explode("powers").alias("p")).groupBy(
        "archetype", "p"
    ).agg(F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy("archetype").orderBy(F.desc("n"), F.asc("p"))
    labels = (
        counts.withColumn("r", F.row_number().over(top))
        .where(F.col("r") <= 3)
        .groupBy("archetype")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "p"))), lambda s: s["p"]), ", ").alias("top_powers"))
    )
    return per_name.join(sizes, "archetype").join(labels, "archetype", "left").select(
        "name", "archetype", "archetype_size", "top_powers"
    )


def frequent_power_sets(mentions: DataFrame, least_share: float = 0.1, least_powers: int = 3) -> DataFrame:
    """``(powers, n_characters)``: every set of at least ``least_powers`` powers that at least
    ``least_share`` of the characters hold in full, by FP-growth.

    ``mentions(name, superpower)`` has one row per mention; a character is a name in lower case.
    """
    shared_work_root(mentions.sparkSession)
    named = mentions.where("name is not null and superpower is not null")
    held = named.groupBy(fold_case("name").alias("name")).agg(F.collect_set("superpower").alias("items")).checkpoint()
    least = math.ceil(Fraction(str(least_share)) * held.count())
    # Slightly less support than asked for, so that rounding loses no set.
    found = FPGrowth(itemsCol="items", minSupport=least_share * (1 - 1e-9)).fit(held).freqItemsets
    sets = found.where((F.size("items") >= least_powers) & (F.col("freq") >= least))
    return sets.select(F.array_sort("items").alias("powers"), F.col("freq").alias("n_characters"))
