"""Cases that once lost data or stopped a job."""

import pytest
from pyspark.sql import functions as F

from rollcall.functions.lists import is_valid_power_list, power_list_length
from rollcall.plans import jobs, profiling
from rollcall.sources.loader import load_sources
from rollcall.sources.tables import read_newest


def test_a_very_long_power_list_parses(spark):
    text = "[" + ", ".join(["'Agility'"] * 50_000) + "]"
    rows = spark.createDataFrame([(text,), (text[:-1],)], "t string")
    assert [tuple(r) for r in rows.select(is_valid_power_list("t"), power_list_length("t", strict=False)).collect()] == [
        (True, 50_000),
        (False, None),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0)])
def test_separate_upserts_give_the_same_table_as_one(spark, odd, scratch_dir, order):
    s = load_sources(spark, odd)
    batches = [
        df.withColumn("publisher", F.lit(p)).select(*profiling.LATEST_COLUMNS)
        for p, df in (("DC Comics", s.dc_data), ("Marvel Comics", s.marvel_data))
    ]
    for i in order:
        table = jobs.upsert_latest_pages(spark, f"{scratch_dir}/pages", [batches[i]])
    whole = profiling.latest_page_versions(s.dc_data, s.marvel_data).select(*table.columns)
    assert table.exceptAll(whole).isEmpty() and whole.exceptAll(table).isEmpty()


def test_a_stop_during_an_upsert_keeps_the_old_table(spark, sf0001, scratch_dir):
    rows = load_sources(spark, sf0001).dc_data.withColumn("publisher", F.lit("DC Comics"))
    old = jobs.upsert_latest_pages(spark, scratch_dir, [rows.where("page_id % 2 = 0")]).count()
    # A value that can't be read ends the write of the second batch part-way.
    broken = rows.withColumn("appearances", F.when(F.col("page_id") % 50 == 1, F.raise_error(F.lit("stopped"))).otherwise(F.col("appearances")))
    with pytest.raises(Exception, match="stopped"):
        jobs.upsert_latest_pages(spark, scratch_dir, [broken])
    assert read_newest(spark, scratch_dir).count() == old > 0
    whole = jobs.upsert_latest_pages(spark, scratch_dir, [rows])
    assert whole.count() == rows.select("page_id").distinct().count() == read_newest(spark, scratch_dir).count()
