"""Refreshes that take in later drops, published snapshots, and page histories fed in batches."""

import pytest
from pyspark.sql import functions as F

from rollcall.plans import jobs, refresh, staging
from rollcall.sources.csv import infer_types
from rollcall.sources.loader import Sources, load_drops, load_sources
from rollcall.sources.tables import publish_tables, read_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_incremental_refresh_equals_a_full_one(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    s, drops = load_sources(spark, folder), load_drops(spark, folder)
    got = {r["node"]: r for r in jobs.incremental_refresh(spark, folder, scratch_dir).collect()}
    enlarged = Sources(
        s.characters, s.dc_data.unionByName(drops["dc_data"]), s.marvel_data.unionByName(drops["marvel_data"]), s.abilities
    )
    before = {r["node"]: r["row_count"] for r in jobs.full_refresh(spark, folder, f"{scratch_dir}/old").collect()}
    for r in refresh.full_refresh(spark, enlarged, f"{scratch_dir}/full").collect():
        node = got[r["node"]]
        assert (node["status"], node["row_count"]) == (r["status"], r["row_count"])
        if r["status"] != "written":
            assert node["rows_added"] is None and node["rows_removed"] is None
            continue
        updated, full = (read_table(spark, f"{scratch_dir}/{f}/{r['node']}") for f in ("updated", "full"))
        assert refresh.changed_rows(full, updated) == (0, 0)
        assert node["row_count"] == before[r["node"]] + node["rows_added"] - node["rows_removed"]
    again = refresh.incremental_refresh(spark, f"{scratch_dir}/start", drops, s.abilities, f"{scratch_dir}/updated")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in got.values()}


def test_history_does_not_depend_on_batches(spark, sf0001, scratch_dir):
    s = load_sources(spark, sf0001)
    rows = staging.wiki_rows(s.dc_data, s.marvel_data)
    parts = {i: rows.where(F.pmod(F.xxhash64("extracted_at"), F.lit(3)) == i) for i in range(3)}
    whole = jobs.extend_page_history(spark, f"{scratch_dir}/whole", {0: rows})
    for i in (2, 0, 1, 1):
        fed = jobs.extend_page_history(spark, f"{scratch_dir}/fed", {i: parts[i]})
    assert refresh.changed_rows(whole, fed) == (0, 0)


def test_publication_holds_only_its_own_tables(spark, scratch_dir):
    one = spark.range(3)
    publish_tables(spark, {"a": one, "b": one}, scratch_dir)
    assert publish_tables(spark, {"a": one}, scratch_dir) == {"a": 3}
    folder = read_table(spark, f"{scratch_dir}/current").first()["folder"]
    assert read_table(spark, f"{folder}/a").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, f"{folder}/b")


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (["1", "-20", None], "bigint"), (["01"], "string"), (["9223372036854775808"], "string"), (["1", "2.5"], "double"),
        (["1.0E10", "NaN", "-Infinity"], "double"), (["1 "], "string"), ([""], "string"), ([None], "string"), (["7", "∞"], "string"),
        (["2024-01-02T03:04:05.123456Z"], "timestamp"), (["2024-01-02T03:04:05+01:00"], "timestamp"), (["2024-13-02T03:04:05Z"], "string"),
        (["2024-01-02"], "string"),
    ],
)
def test_type_of_an_undeclared_column(spark, values, kind):
    text = spark.createDataFrame([(v,) for v in values], "`odd name` string")
    assert infer_types(text)["odd name"].dataType.simpleString() == kind
