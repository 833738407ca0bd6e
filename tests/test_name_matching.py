"""Learned name matching: exact matches, made-up misspellings, and pairs judged by hand."""

from pyspark.sql import functions as F

from rollcall.plans import jobs, reports
from rollcall.plans.name_matching import candidate_pairs, learned_name_matching, lessons


def test_every_exact_match_is_kept(spark, sf001):
    out = jobs.learned_name_matching(spark, sf001)
    clean, totals = jobs.clean_characters(spark, sf001), jobs.appearances_with_drops(spark, sf001)
    exact = reports.match_characters(clean, totals).select("publisher", F.lower("name"), F.lower("character_name")).distinct()
    assert exact.exceptAll(out).count() == 0 and out.count() == out.distinct().count()


def test_pairs_set_aside_are_told_apart(spark, sf001):
    """At least 80% of the true pairs that nothing was learned from are found, and few false ones."""
    folder = sf001.replace("sf0.01", "sf0.1")
    judged = spark.read.parquet(f"{folder}/name_labels.parquet")
    pair = ["publisher", F.lower("catalogue_name").alias("catalogue_name"), F.lower("wiki_name").alias("wiki_name")]
    aside = judged.groupBy(*pair).agg(
        F.min("label_id").alias("first"), F.count_if(F.col("same_character").isNull()).alias("open"),
        F.count_distinct("same_character").alias("kinds"), F.bool_or("same_character").alias("same"),
    ).where("first % 2 = 0 and open = 0 and kinds = 1 and catalogue_name != wiki_name")
    assert lessons(judged).join(aside.withColumn("label_id", F.col("first")), "label_id").isEmpty()
    found = jobs.learned_name_matching(spark, folder).withColumn("found", F.lit(1))
    told = aside.join(found, ["publisher", "catalogue_name", "wiki_name"], "left").groupBy("same").agg(F.count("found") / F.count("*"))
    shares = dict(told.collect())
    assert shares[True] >= 0.8 and shares[False] <= 0.15


def test_held_out_judgements(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    clean, totals = jobs.clean_characters(spark, folder), jobs.appearances_with_drops(spark, folder)
    judged = spark.read.parquet(f"{folder}/name_labels.parquet")
    held_out = judged.where("same_character is not null and label_id % 4 = 0 and lower(catalogue_name) != lower(wiki_name)")
    found = learned_name_matching(clean, totals, judged.where("label_id % 4 != 0")).select(
        "publisher", F.col("name").alias("catalogue_name"), F.col("character_name").alias("wiki_name"), F.lit(True).alias("found")
    )
    told = held_out.join(found, ["publisher", "catalogue_name", "wiki_name"], "left").groupBy("same_character").agg(
        F.count("found").alias("found"), F.count(F.lit(1)).alias("n")
    )
    counts = {r["same_character"]: (r["found"], r["n"]) for r in told.collect()}
    print(counts)
    assert counts[True][0] >= 0.9 * counts[True][1]
    assert counts[False][0] <= 0.05 * counts[False][1]


def test_candidates_cover_usual_misspellings(spark):
    # Made-up names: one slip of the keyboard, a missing accent, a hyphen, swapped words, "The", short names.
    pairs = [
        ("Velxa Orr", "velxaa orr"), ("Velxa Orr", "vlexa orr"), ("Kör Bel", "kor bel"), ("Kor Bel", "kor-bel"),
        ("Kor Bel", "korbel"), ("Velxa Orr", "orr velxa"), ("Velxa Orr", "the velxa orr"), ("Bo", "bo"),
    ]
    names = spark.createDataFrame([("P", a) for a, _ in pairs] + [("P", "'"), ("P", "")], "publisher string, name string")
    wiki = spark.createDataFrame([("P", b) for _, b in pairs] + [("Q", "bo"), ("P", "by"), ("P", "-")], "publisher string, character_name string")
    got = {(r["name"], r["character_name"]) for r in candidate_pairs(names.distinct(), wiki).collect()}
    assert set(pairs) <= got
    assert ("Bo", "by") not in got and ("", "-") not in got


def test_without_judgements_only_exact_matches_are_returned(spark):
    clean = spark.createDataFrame([("Bo", "P"), (None, "P"), ("Velxa", None)], "name string, publisher string")
    totals = spark.createDataFrame([("P", "bo"), ("P", None)], "publisher string, character_name string")
    judged = spark.createDataFrame([], "publisher string, catalogue_name string, wiki_name string, same_character boolean")
    assert [tuple(r)[:3] for r in learned_name_matching(clean, totals, judged).collect()] == [("Bo", "P", "bo")]


def test_names_are_never_broadcast_with_their_keys(spark, capsys):
    names = spark.range(9).selectExpr("'DC Comics' publisher", "concat('name', id) name", "concat('nam', id) character_name")
    candidate_pairs(names.select("publisher", "name"), names.select("publisher", "character_name")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
