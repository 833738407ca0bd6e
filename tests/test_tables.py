"""Sinks and writing jobs: the refresh job, CSV ingestion, snapshot copies and exports."""

import os

import pytest
from pyspark.sql import functions as F

from rollcall.plans import jobs, refresh, staging
from rollcall.sources.csv import ingest_csv, ingest_sources
from rollcall.sources.loader import Sources, load_sources
from rollcall.sources.schemas import SOURCE_SCHEMAS
from rollcall.sources.tables import read_table


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_refresh_writes_every_node_and_reruns_identically(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/refresh"
    first = {r.node: (r.status, r.row_count) for r in jobs.full_refresh(spark, sf0001, target).collect()}
    assert len(first) == 12
    assert first["not_null_name"] == ("fail", 1) or first["not_null_name"][0] == "pass"
    for name in refresh.BUILT_TABLES:
        if first[name][0] == "written":
            assert read_table(spark, f"{target}/{name}").count() == first[name][1]
    before = {n: _multiset(read_table(spark, f"{target}/{n}")) for n in refresh.BUILT_TABLES if first[n][0] == "written"}
    second = {r.node: (r.status, r.row_count) for r in jobs.full_refresh(spark, sf0001, target).collect()}
    assert first == second
    after = {n: _multiset(read_table(spark, f"{target}/{n}")) for n in before}
    assert before == after


def test_full_refresh_skips_dependents_when_the_gate_fails(spark, sf0001, scratch_dir):
    s = load_sources(spark, sf0001)
    with_null = s.characters.unionByName(s.characters.limit(1).withColumn("name", F.lit(None).cast("string")))
    broken = Sources(with_null, s.dc_data, s.marvel_data, s.abilities)
    target = f"{scratch_dir}/gated"
    out = {r.node: (r.status, r.row_count) for r in refresh.full_refresh(spark, broken, target).collect()}
    assert out["not_null_name"][0] == "fail" and out["not_null_name"][1] >= 1
    for node in refresh.GATED_REPORTS:
        assert out[node] == ("skipped", None)
        assert not os.path.exists(f"{target}/{node}")
    for node in ("clean_characters", "character_appearances", "character_powers", "most_common_powers",
                 "holders_of_common_powers", "top_powers_per_publisher"):
        assert out[node][0] == "written"


def test_csv_ingest_maps_columns_by_header_and_keeps_text(spark, scratch_dir):
    # Made-up rows: shuffled header order, a quoted comma, a doubled quote, a line break,
    # an empty quoted string, an unquoted NULL and sentinel texts.
    path = f"{scratch_dir}/abilities.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("superpowers,name,overall_score,real_name,universe,intelligence,strength,speed,durability,power,combat,alignment,creator\n")
        fh.write('"[\'A, B\', ""C\'s""]",Aster (Prime),∞,"",,1,2,3,4,5,6,Good,DC Comics\n')
        fh.write('[],"Line\nBreak ",-,-,Realm-1,,,,,,,NA,\n')
    df = ingest_csv(spark, path, SOURCE_SCHEMAS["hero_abilities"])
    assert df.columns == [f.name for f in SOURCE_SCHEMAS["hero_abilities"].fields]
    rows = {r.name: r for r in df.collect()}
    first = rows["Aster (Prime)"]
    assert first.superpowers == "['A, B', \"C's\"]" and first.overall_score == "∞"
    assert first.real_name == "" and first.universe is None and first.combat == 6
    second = rows["Line\nBreak "]
    assert second.alignment == "NA" and second.creator is None and second.intelligence is None


def test_csv_ingest_fails_on_a_value_that_does_not_fit(spark, scratch_dir):
    folder = f"{scratch_dir}/drop"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("id,name,alignment,gender,eye_color,race,hair_color,publisher,skin_color,height,weight\n")
        fh.write("1,A,good,-,-,-,-,DC Comics,-,180.0,80.0\n")
        fh.write("two,B,bad,-,-,-,-,DC Comics,-,180.0,80.0\n")
    with pytest.raises(Exception):
        ingest_sources(spark, {"character_info": folder}, f"{scratch_dir}/out").collect()


def test_snapshot_publish_copies_fifteen_tables(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/snap"
    out = {r.table_name: r.row_count for r in jobs.snapshot_publish(spark, sf0001, target).collect()}
    assert len(out) == 15
    s = load_sources(spark, sf0001)
    for name, df in s.by_table().items():
        assert out[name] == df.count()
        copy = read_table(spark, f"{target}/{name}")
        assert copy.schema == df.schema
    direct = refresh.staging_tables(s)
    direct.update(refresh.report_tables(direct["clean_characters"], direct["character_appearances"],
                                        direct["character_powers"], s.abilities))
    assert set(out) == set(s.by_table()) | set(direct)
    for name, df in direct.items():
        assert _multiset(read_table(spark, f"{target}/{name}")) == _multiset(df)
        assert out[name] == df.count()
    again = {r.table_name: r.row_count for r in jobs.snapshot_publish(spark, sf0001, target).collect()}
    assert again == out


def test_catalogue_export_is_partitioned_by_publisher(spark, odd, scratch_dir):
    target = f"{scratch_dir}/catalogue"
    back = jobs.character_catalogue_export(spark, odd, target)
    clean = staging.clean_characters(load_sources(spark, odd).characters)
    assert _multiset(back) == _multiset(clean)
    folders = [p for p in os.listdir(target) if p.startswith("publisher=")]
    assert "publisher=__HIVE_DEFAULT_PARTITION__" in folders
    assert len(folders) == clean.select("publisher").distinct().count()
    jobs.character_catalogue_export(spark, odd, target)
    assert _multiset(read_table(spark, target, back.schema)) == _multiset(clean)


def test_page_upserts_are_order_free_and_idempotent(spark, odd, scratch_dir):
    from rollcall.operators.matching import tagged_union
    from rollcall.plans import profiling

    s = load_sources(spark, odd)
    dc = tagged_union({"DC Comics": s.dc_data}).select(*profiling.LATEST_COLUMNS)
    mv = tagged_union({"Marvel Comics": s.marvel_data}).select(*profiling.LATEST_COLUMNS)
    late = dc.where(F.col("page_id") % 3 == 0)
    forward = jobs.upsert_latest_pages(spark, f"{scratch_dir}/a", [dc, mv, late, dc])
    backward = jobs.upsert_latest_pages(spark, f"{scratch_dir}/b", [late, mv, dc])
    whole = profiling.latest_page_versions(s.dc_data, s.marvel_data)
    assert _multiset(forward) == _multiset(backward) == _multiset(whole)
    assert whole.count() == whole.select("publisher", "page_id").distinct().count()


def test_column_null_profile_counts_every_column(spark, odd):
    from tests.oracle import duck_rows

    got = {(r.source, r.column_name): (r.n_rows, r.n_null) for r in jobs.column_null_profile(spark, odd).collect()}
    expected = {}
    for table, schema in SOURCE_SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        exprs = ", ".join(f'count(*) - count("{c}")' for c in cols)
        _, rows = duck_rows(odd, f"SELECT count(*), {exprs} FROM {table}")
        n, *nulls = rows[0]
        for c, k in zip(cols, nulls):
            expected[(table, c)] = (n, k)
    assert got == expected
