from pyspark.sql import functions as F

from rollcall.sources.csv import ingest_damaged, read_csv_records
from rollcall.sources.schemas import SOURCE_SCHEMAS
from rollcall.sources.tables import read_table

_OTHERS = [c for c in SOURCE_SCHEMAS["dc_data"].names if c not in ("page_id", "name", "appearances")]
_REST = "," * len(_OTHERS)
# Records made up for this test, some of them deliberately damaged.
_GOOD = {
    '1,"Storm, ""the"" one",7' + _REST: (1, 'Storm, "the" one', 7),
    '2,"",' + _REST: (2, "", None),
    "3,," + _REST: (3, None, None),
    '4,"two\nlines",8' + _REST: (4, "two\nlines", 8),
}
_DAMAGED = {
    "x,Text for a number,7" + _REST: "wrong type",
    '4,"a, b",12.5' + _REST: "wrong type",
    "5": "too few fields",
    '"6","a, b, c"': "too few fields",
    '7,"a ""b"", c",1,x' + _REST: "too many fields",
    f'8,"{"long, " * 20_000}",,,' + _REST: "too many fields",
}


def _load(spark, folder, records):
    with open(f"{folder}/drop.csv", "w") as out:
        out.write("\n".join([",".join(["page_id", "name", "appearances", *_OTHERS]), *records]) + "\n")
    found = ingest_damaged(spark, {"dc_data": f"{folder}/drop.csv"}, f"{folder}/tables", f"{folder}/aside")
    return {r["outcome"]: r["n_rows"] for r in found.collect()}


def test_damaged_records_keep_their_text_and_good_rows_load(spark, scratch_dir):
    counts = _load(spark, scratch_dir, [*_DAMAGED, *_GOOD, *_DAMAGED])
    assert counts == {"loaded": 4, "wrong type": 4, "too few fields": 4, "too many fields": 4}
    loaded = read_table(spark, f"{scratch_dir}/tables/dc_data")
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in SOURCE_SCHEMAS["dc_data"]]
    assert sorted(loaded.select("page_id", "name", "appearances").collect()) == list(_GOOD.values())
    aside = read_table(spark, f"{scratch_dir}/aside").collect()
    assert {r["record"]: r["outcome"] for r in aside} == _DAMAGED and {r["source"] for r in aside} == {"dc_data"}


def test_a_later_drop_replaces_the_tables(spark, scratch_dir):
    _load(spark, scratch_dir, [*_DAMAGED])
    assert _load(spark, scratch_dir, [*_GOOD]) == {"loaded": 4}
    assert read_table(spark, f"{scratch_dir}/aside").isEmpty()
    assert _load(spark, scratch_dir, []) == {}


def test_large_damaged_drops_are_split_between_records(spark, scratch_dir):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        counts = _load(spark, scratch_dir, [*_DAMAGED, *_GOOD] * 30)
        assert counts == {"loaded": 120, "wrong type": 60, "too few fields": 60, "too many fields": 60}
        records = read_csv_records(spark, f"{scratch_dir}/drop.csv", SOURCE_SCHEMAS["dc_data"])
        assert records.select(F.spark_partition_id()).distinct().count() > 10
        aside = read_table(spark, f"{scratch_dir}/aside")
        assert {r["record"]: r["outcome"] for r in aside.collect()} == _DAMAGED
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
