"""Declared column types of the four raw sources, applied by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIKI = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("urlslug", T.StringType()),
        T.StructField("identity", T.StringType()),
        T.StructField("align", T.StringType()),
        T.StructField("eye", T.StringType()),
        T.StructField("hair", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("gsm", T.StringType()),
        T.StructField("alive", T.StringType()),
        T.StructField("appearances", T.LongType()),
        T.StructField("first_appearance", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "character_info": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("alignment", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("eye_color", T.StringType()),
            T.StructField("race", T.StringType()),
            T.StructField("hair_color", T.StringType()),
            T.StructField("publisher", T.StringType()),
            T.StructField("skin_color", T.StringType()),
            T.StructField("height", T.DoubleType()),
            T.StructField("weight", T.DoubleType()),
        ]
    ),
    "dc_data": _WIKI,
    "marvel_data": _WIKI,
    "hero_abilities": T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("real_name", T.StringType()),
            T.StructField("universe", T.StringType()),
            T.StructField("overall_score", T.StringType()),
            T.StructField("intelligence", T.LongType()),
            T.StructField("strength", T.LongType()),
            T.StructField("speed", T.LongType()),
            T.StructField("durability", T.LongType()),
            T.StructField("power", T.LongType()),
            T.StructField("combat", T.LongType()),
            T.StructField("superpowers", T.StringType()),
            T.StructField("alignment", T.StringType()),
            T.StructField("creator", T.StringType()),
        ]
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Sources whose rows come from the publisher wikis, with the publisher each one stands for.
WIKI_PUBLISHERS = {"dc_data": "DC Comics", "marvel_data": "Marvel Comics"}

# The table with a wiki's later rows, for each wiki table.
LATER_DROPS = {"dc_data": "dc_drop", "marvel_data": "marvel_drop"}


def conform(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Selects the schema's columns by name, in the schema's order, cast to its types.

    A column missing from ``df`` is an error. With ``strict``, a non-NULL value that does
    not fit its type raises an error instead of silently becoming NULL.
    """
    lookup = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = lookup.get(field.name.lower())
        if source is None:
            raise ValueError(f"missing column {field.name!r}; found {df.columns}")
        raw = F.col(f"`{source}`")
        if df.schema[source].dataType == field.dataType:
            cols.append(raw.alias(field.name))
            continue
        cast = raw.try_cast(field.dataType)
        if strict:
            cast = F.when(raw.isNull() | cast.isNotNull(), cast).otherwise(
                F.raise_error(
                    F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "),
                             raw.cast("string"))
                ).cast(field.dataType)
            )
        cols.append(cast.alias(field.name))
    return df.select(*cols)
