"""The three staging tables every report reads, and the parsed views derived from them.

- ``clean_characters``: one row per distinct (name, alignment, publisher) of the catalogue.
- ``character_appearances``: summed wiki appearances per publisher and base name.
- ``character_powers``: every ability row reduced to its base name and raw list text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.lists import parse_power_list
from rollcall.functions.names import base_name
from rollcall.functions.scores import map_score
from rollcall.operators.matching import tagged_union
from rollcall.sources.schemas import WIKI_PUBLISHERS

CHARACTER_KEYS = ("name", "alignment", "publisher")


def clean_characters(characters: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct (name, alignment, publisher); exact comparison, NULLs equal.

    Only the three key columns are output, so ``distinct`` is the whole job: a hash
    aggregate with a map-side partial step. ``ordered`` sorts by name (NULLs last) for
    presentation; downstream joins should not ask for it.
    """
    out = characters.select(*CHARACTER_KEYS).distinct()
    return out.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("alignment"), F.asc_nulls_last("publisher")) if ordered else out


def wiki_rows(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    """Both wiki sources in one relation, each row tagged with its publisher."""
    return tagged_union({WIKI_PUBLISHERS["dc_data"]: dc_data, WIKI_PUBLISHERS["marvel_data"]: marvel_data})


def character_appearances(dc_data: DataFrame, marvel_data: DataFrame) -> DataFrame:
    """Sum of appearances per (publisher, base name), case-sensitive.

    Tag, union, then one aggregate: the partial aggregate before the shuffle collapses a
    hot base name to one row per map task. ``sum`` skips NULLs and gives NULL for a group
    with no value.
    """
    rows = wiki_rows(dc_data.select("name", "appearances"), marvel_data.select("name", "appearances"))
    return rows.groupBy("publisher", base_name("name").alias("character_name")).agg(
        F.sum("appearances").alias("appearances")
    )


def add_appearances(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Appearance totals after further wiki rows, from the totals before and those of the new rows."""
    return totals.unionByName(more).groupBy("publisher", "character_name").agg(F.sum("appearances").alias("appearances"))


def character_powers(abilities: DataFrame) -> DataFrame:
    """One row per ability row: base name (case kept) and the raw list text."""
    return abilities.select(base_name("name").alias("name"), "superpowers")


def character_power_mentions(abilities: DataFrame) -> DataFrame:
    """One row per list element of every ability row, apostrophes removed.

    The parse is nested inside ``explode`` so the plan evaluates it once per row.
    Malformed list text raises an error.
    """
    return abilities.select(
        base_name("name").alias("name"), F.explode(parse_power_list("superpowers")).alias("superpower")
    )


def mean_score_by_base_name(abilities: DataFrame) -> DataFrame:
    """Mean mapped overall score per base name (``∞`` 10000, ``-`` 0, NULL skipped)."""
    return abilities.groupBy(base_name("name").alias("name")).agg(
        F.avg(map_score("overall_score")).alias("overall_score")
    )
