"""Physical plans: per-group cuts happen before the shuffle, overall cuts never sort
everything, filters reach the scan, and nothing runs in Python or as a cross product."""

import pytest

from rollcall.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["top_villains_per_publisher", "top_heroes_per_publisher", "bottom_villains_per_publisher",
     "bottom_heroes_per_publisher", "top_powers_per_publisher", "top_characters_per_universe"],
)
def test_per_group_cut_runs_before_the_shuffle(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["top_characters_overall", "most_common_powers"])
def test_overall_cut_is_a_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf0001))


def test_alignment_filter_reaches_the_scan(spark, sf0001):
    text = jobs.top_villains_per_publisher(spark, sf0001)._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(alignment), EqualTo(alignment,bad)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = jobs.character_appearances(spark, sf0001)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<name:string,appearances:bigint>" in text


@pytest.mark.parametrize(
    "name",
    ["top_villains_per_publisher", "top_powers_per_publisher", "rerank_by_score", "holders_of_common_powers",
     "character_scorecard", "join_coverage", "power_cooccurrence", "cross_source_coverage", "max_score_per_power",
     "near_duplicate_names", "name_clusters", "fuzzy_name_clusters", "learned_name_matching"],
)
def test_no_python_and_no_cross_product(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
