"""Learned views, checked on held-out rows: labels of a quarter of the names are hidden
before training and the predictions for them are scored against the hidden values."""

import pytest
from pyspark.sql import functions as F

from rollcall.functions.scores import is_integer_text
from rollcall.plans import models
from rollcall.sources.loader import load_sources


def _held_out(df):
    return F.pmod(F.xxhash64("name"), F.lit(4)) == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alignment_beats_the_majority_label_on_held_out_names(spark, request, which):
    abilities = load_sources(spark, request.getfixturevalue(which)).abilities
    hidden = _held_out(abilities)
    train = abilities.withColumn("alignment", F.when(hidden, F.lit(None)).otherwise(F.col("alignment")))
    pred = models.alignment_from_powers(train)
    assert pred.count() == abilities.select("name").distinct().count()
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= set(models.ALIGNMENT_LABELS)
    truth = abilities.where(hidden & F.col("alignment").isNotNull()).select("name", "alignment")
    scored = truth.join(pred, "name")
    acc = scored.agg(F.avg((F.col("alignment") == F.col("predicted")).cast("double"))).first()[0]
    top = truth.groupBy("alignment").count().orderBy(F.desc("count")).first()[1] / truth.count()
    assert acc >= top + 0.02


def test_alignment_predictions_are_deterministic(spark, sf0001):
    abilities = load_sources(spark, sf0001).abilities
    first = sorted(models.alignment_from_powers(abilities).collect())
    second = sorted(models.alignment_from_powers(abilities).collect())
    assert first == second


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_score_model_beats_the_mean_on_held_out_names(spark, request, which):
    abilities = load_sources(spark, request.getfixturevalue(which)).abilities
    hidden = _held_out(abilities)
    train = abilities.withColumn("overall_score", F.when(hidden, F.lit(None)).otherwise(F.col("overall_score")))
    pred = models.score_from_powers(train)
    assert pred.count() == abilities.select("name").distinct().count()
    assert pred.where(F.col("predicted_score").isNull() | F.isnan("predicted_score")).count() == 0
    truth = abilities.where(hidden & is_integer_text("overall_score")).select(
        "name", F.col("overall_score").cast("double").alias("y")
    )
    r = truth.join(pred, "name").agg(
        F.sqrt(F.avg((F.col("y") - F.col("predicted_score")) ** 2)).alias("rmse"), F.stddev_pop("y").alias("sd")
    ).first()
    assert r.rmse <= 0.9 * r.sd


def test_power_archetypes_cover_every_name(spark, odd):
    abilities = load_sources(spark, odd).abilities
    out = models.power_profile_clusters(abilities, k=6)
    assert out.count() == abilities.select("name").distinct().count() == out.select("name").distinct().count()
    assert {r.archetype for r in out.select("archetype").distinct().collect()} <= set(range(6))
    sizes = out.groupBy("archetype", "archetype_size").count().collect()
    assert all(r.archetype_size == r["count"] for r in sizes)
