"""Large CSV files are cut into records by several tasks, wherever their quoted line breaks fall."""

import random

import pytest
from pyspark.sql import functions as F

from rollcall.plans.refresh import build_and_publish
from rollcall.sources.csv import ingest_untyped, read_csv_text
from rollcall.sources.records import ends_inside, read_records
from rollcall.sources.schemas import SOURCE_SCHEMAS


def _quoted(text):
    return '"' + text.replace('"', '""') + '"' if text == "" or any(c in text for c in ',"\n\r') else text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_whole_wherever_a_file_is_split(spark, scratch_dir, line_end):
    # Texts made up for this test, full of quotes, commas and line breaks.
    rng = random.Random(5)
    rows = [(str(i), "".join(rng.choices(['"', ",", "\n", "\r\n", "word ", "é"], k=rng.choice([0, 3, 40, 900]))), "last") for i in range(400)]
    lines = ["id,text,end", *[",".join(map(_quoted, r)) for r in rows]]
    with open(f"{scratch_dir}/drop.csv", "w", newline="") as out:
        out.write(line_end.join(lines) + line_end)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        drop = read_csv_text(spark, scratch_dir)
        assert sorted(tuple(r) for r in drop.collect()) == sorted(rows)
        readers = read_records(spark, scratch_dir, ["id", "text", "end"]).select(F.spark_partition_id()).distinct().count()
        assert readers > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize(
    ("line", "after_record", "after_quote"),
    [("a,b", False, True), ('a,"b', True, False), ('a,"b, ""c"""', False, False), ('5\'11" tall,"x', True, True), ('""', False, True), ('b",c', False, False)],
)
def test_open_quotes(line, after_record, after_quote):
    assert (ends_inside(line, False), ends_inside(line, True)) == (after_record, after_quote)


def test_every_file_needs_the_same_header(spark, scratch_dir):
    for name, header in (("a", "id,text"), ("b", "text,id")):
        with open(f"{scratch_dir}/{name}.csv", "w") as out:
            out.write(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, scratch_dir).collect()


def test_types_are_found_over_all_parts_of_a_file(spark, scratch_dir):
    rows = [f'{i},"two\nlines",{i}' for i in range(2000)] + ['2000,"",∞']
    with open(f"{scratch_dir}/drop.csv", "w") as out:
        out.write("\n".join(["id,text,score", *rows]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = ingest_untyped(spark, {"drop": f"{scratch_dir}/drop.csv"}, f"{scratch_dir}/tables").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {r["column_name"]: r["column_type"] for r in found} == {"id": "BIGINT", "text": "STRING", "score": "STRING"}
    loaded = spark.read.parquet(f"{scratch_dir}/tables/drop")
    assert loaded.count() == 2001 and loaded.where("text = 'two\nlines' and score = id").count() == 2000
    assert len(loaded.inputFiles()) > 10


def test_large_drops_are_published_by_several_tasks(spark, scratch_dir):
    drops = {source: f"{scratch_dir}/{source}.csv" for source in SOURCE_SCHEMAS}
    for source, path in drops.items():
        names = SOURCE_SCHEMAS[source].names
        filled = {"page_id": "{0}", "name": '"Storm\n({0})"', "appearances": "1"}
        record = ",".join(filled.get(name, "") for name in names)
        with open(path, "w") as out:
            out.write("\n".join([",".join(names), *[record.format(i) for i in range(2000 if source == "dc_data" else 1)]]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = build_and_publish(spark, drops, f"{scratch_dir}/tables", f"{scratch_dir}/published").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    counts = {r["node"]: (r["row_count"], r["published_rows"]) for r in rows}
    assert counts["dc_data"] == (2000, 2000) and counts["marvel_data"] == (1, 1)
    loaded = spark.read.parquet(f"{scratch_dir}/tables/dc_data")
    assert loaded.where("name = concat('Storm\n(', page_id, ')')").count() == 2000
    assert len(loaded.inputFiles()) > 10
