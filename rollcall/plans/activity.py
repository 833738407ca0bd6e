"""How much of each wiki was scraped lately, from stored daily summaries.

A summary holds a day's number of scrapes and a sketch of the characters scraped. Sketches merge, so
a later drop adds summaries of its own and no earlier scrape is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.names import name_key
from rollcall.sources.tables import read_table, write_table

#: 2^14 registers: a standard error below 1%.
_SKETCH_BITS = 14
_DAYS = 7


def daily_summaries(scrapes: DataFrame) -> DataFrame:
    """``(publisher, day, n_scrapes, characters)`` per UTC day with scrapes; ``characters`` is a sketch."""
    day = F.expr("date_from_unix_date(cast(floor(unix_seconds(extracted_at) / 86400) as int))").alias("day")
    return scrapes.groupBy("publisher", day).agg(
        F.count(F.lit(1)).alias("n_scrapes"), F.hll_sketch_agg(name_key("name"), F.lit(_SKETCH_BITS)).alias("characters")
    )


def add_summaries(target: str, batches: dict[int, DataFrame]) -> None:
    """Stores the summaries of numbered batches of scrapes; a batch given again replaces itself."""
    for number, scrapes in batches.items():
        write_table(daily_summaries(scrapes), f"{target.rstrip('/')}/batch={number}")


def recently_scraped_characters(spark: SparkSession, target: str) -> DataFrame:
    """Per publisher and day with scrapes: their number, and the estimated number of different
    characters scraped on that day or the six before."""
    stored = read_table(spark, target)
    scrapes = stored.groupBy("publisher", "day").agg(F.sum("n_scrapes").alias("n_scrapes"))
    counted_on = F.explode(F.sequence(F.col("day"), F.date_add("day", _DAYS - 1))).alias("day")
    merged = stored.select("publisher", "characters", counted_on).groupBy("publisher", "day")
    weeks = merged.agg(F.hll_sketch_estimate(F.hll_union_agg("characters")).alias("n_characters"))
    return scrapes.join(weeks, ["publisher", "day"])
