"""Each job against its reference SQL, on the sf0.01 tables and on the table copy with
NULLs, repeated rows and repeated keys."""

import pytest

from rollcall.plans import jobs
from rollcall.plans import sql as refsql
from tests.oracle import assert_same_rows

ORDERED = {
    "clean_characters",
    "top_villains_per_publisher",
    "top_heroes_per_publisher",
    "bottom_villains_per_publisher",
    "bottom_heroes_per_publisher",
    "top_characters_overall",
    "rerank_by_score",
    "most_common_powers",
    "top_powers_per_publisher",
    "conflict_details",
    "sort_by_aggregate",
    "cte_chain",
}


def _job_names():
    return [n for n in refsql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", _job_names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, refsql.load(name), ordered=name in ORDERED)
