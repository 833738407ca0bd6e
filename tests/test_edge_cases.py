"""Small invented tables with the edge cases the reports must handle: ties at the cut,
NULL totals, case-folded matches, Unicode names, qualifiers without a space, sentinels
and list text. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from rollcall.functions.lists import is_valid_power_list, parse_power_list
from rollcall.functions.scores import map_score
from rollcall.plans import profiling, reports, staging

CHARACTERS = [
    ("Aster", "good", "DC Comics"),
    ("Aster", "good", "DC Comics"),
    ("Aster", "bad", "Marvel Comics"),
    ("Brume", "bad", "DC Comics"),
    ("Cinder", "bad", "DC Comics"),
    ("Dusk", "bad", "DC Comics"),
    ("Ëmber", "good", "Marvel Comics"),
    ("Flint", "neutral", "Marvel Comics"),
    ("Gale", "good", "Indie Press"),
    ("Haze", "NA", None),
    ("Haze", "NA", None),
]
DC = [
    ("Aster (Prime)", "Living Characters", 100),
    ("Aster (Clone) (Prime)", "Deceased Characters", 1),
    ("Brume (Prime)", "Living Characters", 7),
    ("BRUME (Other)", "Living Characters", 2),
    ("Cinder (Prime)", "Living Characters", 7),
    ("Cinder (Other)", "Living Characters", None),
    ("Dusk (Prime)", "Living Characters", None),
    ("Gale (Prime)", "Living Characters", 50),
    ("Iris(Stone)", "Living Characters", 3),
]
MARVEL = [
    ("aster (w-1)", "Living Characters", 20),
    ("ëmber (w-1)", "Living Characters", 30),
    ("flint (w-1)", "Living Characters", 200),
]
ABILITIES = [
    ("Aster (Prime)", "10", "['A', 'B', 'C', 'D', 'E']"),
    ("Aster (Clone)", "-", "['A', 'B', 'C', 'D', 'E']"),
    ("Brume", "∞", "['A', 'B', 'C', 'D', 'E']"),
    ("Cinder (Prime)", "4", "['A', 'B', 'C']"),
    ("Cinder (Other)", "5", "['A', 'B']"),
    ("Dusk (Prime)", None, "['A', 'B', 'C']"),
    ("Dusk (Other)", "6", "['D', 'E']"),
    ("ëmber", "9", "[\"F's\", 'G, H']"),
    ("Gale", "1", "[]"),
    ("Haze", "2", None),
]


@pytest.fixture(scope="module")
def tables(spark):
    c = spark.createDataFrame(CHARACTERS, "name string, alignment string, publisher string")
    dc = spark.createDataFrame(DC, "name string, alive string, appearances bigint")
    mv = spark.createDataFrame(MARVEL, "name string, alive string, appearances bigint")
    ab = spark.createDataFrame(ABILITIES, "name string, overall_score string, superpowers string")
    clean = staging.clean_characters(c)
    totals = staging.character_appearances(dc, mv)
    mentions = staging.character_power_mentions(ab)
    return dict(c=c, dc=dc, mv=mv, ab=ab, clean=clean, totals=totals, mentions=mentions)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_characters_collapses_null_keys(tables):
    assert tables["clean"].count() == 9


def test_appearances_group_case_sensitively_and_keep_all_null_sums(tables):
    got = set(rows(tables["totals"]))
    assert got == {
        ("DC Comics", "Aster", 101), ("DC Comics", "Brume", 7), ("DC Comics", "BRUME", 2),
        ("DC Comics", "Cinder", 7), ("DC Comics", "Dusk", None), ("DC Comics", "Gale", 50),
        ("DC Comics", "Iris(Stone)", 3), ("Marvel Comics", "aster", 20),
        ("Marvel Comics", "ëmber", 30), ("Marvel Comics", "flint", 200),
    }


def test_top_villains_order_ties_and_nulls(tables):
    got = rows(reports.top_villains_per_publisher(tables["clean"], tables["totals"]))
    assert got == [
        ("Brume", "DC Comics", 7), ("Cinder", "DC Comics", 7), ("Brume", "DC Comics", 2),
        ("Dusk", "DC Comics", None), ("Aster", "Marvel Comics", 20),
    ]


def test_heroes_fold_unicode_case_and_drop_other_publishers(tables):
    expected = {("Aster", "DC Comics", 101), ("Ëmber", "Marvel Comics", 30)}
    assert set(rows(reports.top_heroes_per_publisher(tables["clean"], tables["totals"]))) == expected
    assert set(rows(reports.bottom_heroes_per_publisher(tables["clean"], tables["totals"]))) == expected


def test_bottom_k_puts_null_last_and_breaks_ties_by_name(tables):
    got = rows(reports.bottom_villains_per_publisher(tables["clean"], tables["totals"], k=2))
    assert got == [("Brume", "DC Comics", 2), ("Brume", "DC Comics", 7), ("Aster", "Marvel Comics", 20)]


def test_top_powers_per_publisher_counts_every_pair(tables):
    got = set(rows(reports.top_powers_per_publisher(tables["mentions"], tables["totals"])))
    dc = {(p, "DC Comics", n) for p, n in [("A", 7), ("B", 7), ("C", 6), ("D", 5), ("E", 5)]}
    marvel = {(p, "Marvel Comics", 2) for p in "ABCDE"} | {("Fs", "Marvel Comics", 1), ("G, H", "Marvel Comics", 1)}
    assert got == dc | marvel


def test_rerank_maps_sentinels_and_keeps_unmatched_scores_null(tables):
    got = rows(reports.rerank_by_score(tables["clean"], tables["totals"], tables["ab"]))
    assert [(n, s) for n, _, _, s in got] == [
        ("Brume", 10000.0), ("Brume", 10000.0), ("Dusk", 6.0), ("Aster", 5.0), ("Aster", 5.0),
        ("Cinder", 4.5), ("Flint", None), ("Ëmber", None),
    ]


def test_most_common_powers_and_their_holders(tables):
    common = reports.most_common_powers(tables["mentions"])
    assert rows(common) == [("A", 6), ("B", 6), ("C", 5), ("D", 4), ("E", 4)]
    holders = {r.name for r in reports.holders_of_common_powers(tables["mentions"], common).collect()}
    assert holders == {"Brume", "Cinder", "Dusk"}
    true_holders = {r.name for r in reports.true_power_holders(tables["mentions"], common).collect()}
    assert true_holders == {"Aster", "Brume", "Dusk"}


def test_not_null_check_finds_a_null_name(spark, tables):
    assert profiling.check_not_null(tables["clean"]).count() == 0
    extra = spark.createDataFrame([(None, "good", "DC Comics")], "name string, alignment string, publisher string")
    assert profiling.check_not_null(staging.clean_characters(tables["c"].unionByName(extra))).count() == 1


def test_profiles_on_the_fixture(tables):
    assert {r.name for r in profiling.conflicting_alignments(tables["c"]).collect()} == {"Aster"}
    assert {r.character_name for r in profiling.duplicate_base_names(tables["dc"]).collect()} == {"Aster ", "Cinder "}
    assert set(rows(profiling.duplicate_status_summary(tables["dc"]))) == {(True, 1), (False, 1)}
    assert set(rows(profiling.join_coverage(tables["clean"], tables["totals"]))) == {
        ("matched", 8), ("only_characters", 2), ("only_appearances", 2)
    }
    assert profiling.character_match_outer(tables["clean"], tables["totals"]).count() == 12


@pytest.mark.parametrize(
    "text, expected",
    [
        ("['A', 'B c']", ["A", "B c"]),
        ("['A, b']", ["A, b"]),
        ("[\"A's\", 'B']", ["As", "B"]),
        ("[]", []),
        (None, None),
        ("['A', 'A']", ["A", "A"]),
    ],
)
def test_parse_power_list_valid(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_power_list("s").alias("p")).first().p == expected


@pytest.mark.parametrize("text", ["[A, B]", "['A', None]", "['A',]", "['A'", "['A'] junk", "['A','B']", "", "['A']\n"])
def test_parse_power_list_rejects_malformed_text(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(is_valid_power_list("s").alias("v")).first().v is False
    with pytest.raises(Exception):
        df.select(parse_power_list("s")).collect()


@pytest.mark.parametrize("text, expected", [("12", 12), ("+5", 5), ("-3", -3), ("∞", 10000), ("-", 0), (None, None)])
def test_map_score(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(map_score("s").alias("v")).first().v == expected


@pytest.mark.parametrize("text", [" 12", "12.5", "99999999999", "abc", "∞∞"])
def test_map_score_rejects_junk(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    with pytest.raises(Exception):
        df.select(map_score("s")).collect()
    assert df.select(map_score("s", strict=False).alias("v")).first().v is None


def test_results_survive_repartitioning(tables):
    a = set(rows(reports.top_powers_per_publisher(tables["mentions"].repartition(7), tables["totals"].repartition(3))))
    b = set(rows(reports.top_powers_per_publisher(tables["mentions"], tables["totals"])))
    assert a == b


def test_dedup_is_idempotent(tables):
    once = staging.clean_characters(tables["c"])
    twice = staging.clean_characters(once)
    assert sorted(rows(once), key=repr) == sorted(rows(twice), key=repr)
