"""Properties over generated input: list text round-trips through the parser, base names
agree with plain string splitting, totals are preserved, and cuts never exceed k rows.

Generated cases are checked in one Spark job per example batch."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions.lists import is_valid_power_list, parse_power_list
from rollcall.functions.names import base_name
from rollcall.operators.ranking import top_k_per_group
from rollcall.plans import staging
from rollcall.sources.loader import load_sources

ALPHABET = st.characters(codec="utf-8", exclude_categories=("Cs",))
ELEMENT = st.text(alphabet=ALPHABET, max_size=12).filter(lambda s: not ("'" in s and '"' in s))


def _render(elements):
    parts = []
    for e in elements:
        parts.append(f'"{e}"' if "'" in e else f"'{e}'")
    return "[" + ", ".join(parts) + "]"


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(ELEMENT, max_size=6), min_size=1, max_size=150))
def test_power_lists_round_trip(spark, cases):
    texts = [_render(c) for c in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: (r.v, r.p) for r in df.select("i", is_valid_power_list("s").alias("v"), parse_power_list("s").alias("p")).collect()}
    for i, c in enumerate(cases):
        valid, parsed = got[i]
        assert valid is True
        assert parsed == [e.replace("'", "") for e in c]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab (Ë)"), max_size=10), min_size=1, max_size=200))
def test_base_name_matches_string_split(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r.i: (r.b, r.p) for r in df.select("i", base_name("n").alias("b"), base_name("n", "(").alias("p")).collect()}
    for i, n in enumerate(names):
        assert got[i] == (n.split(" (", 1)[0], n.split("(", 1)[0])


def test_appearance_totals_preserve_each_source_total(spark, odd):
    s = load_sources(spark, odd)
    totals = {r.publisher: r.t for r in staging.character_appearances(s.dc_data, s.marvel_data)
              .groupBy("publisher").agg(F.sum("appearances").alias("t")).collect()}
    assert totals["DC Comics"] == s.dc_data.agg(F.sum("appearances")).first()[0]
    assert totals["Marvel Comics"] == s.marvel_data.agg(F.sum("appearances")).first()[0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.one_of(st.none(), st.integers(-5, 5)), st.sampled_from("abcdef")),
                min_size=1, max_size=60), st.integers(0, 4))
def test_cut_keeps_at_most_k_rows_per_group_and_the_best(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, m int, n string")
    kept = top_k_per_group(df, ["g"], "m", k, ties=["n"]).collect()
    for g in "xyz":
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))[:k]
        got = sorted([(r.g, r.m, r.n) for r in kept if r.g == g], key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert got == mine
