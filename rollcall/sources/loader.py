"""Reads the four raw sources from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.schemas import LATER_DROPS, SOURCE_SCHEMAS, conform


@dataclass(frozen=True)
class Sources:
    """The four raw sources as lazy DataFrames with their declared column types."""

    characters: DataFrame
    dc_data: DataFrame
    marvel_data: DataFrame
    abilities: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "character_info": self.characters,
            "dc_data": self.dc_data,
            "marvel_data": self.marvel_data,
            "hero_abilities": self.abilities,
        }


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table ``{folder}/{table}.parquet`` with its declared types.

    The scan stays lazy, so Catalyst prunes it to the columns a query uses and pushes
    filters into the Parquet reader.
    """
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), SOURCE_SCHEMAS[table])


def load_drops(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The later rows of both wikis, keyed by the table they add to."""
    return {
        table: conform(spark.read.parquet(f"{folder.rstrip('/')}/{drop}.parquet"), SOURCE_SCHEMAS[table])
        for table, drop in LATER_DROPS.items()
    }


def load_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(
        characters=read_source(spark, folder, "character_info"),
        dc_data=read_source(spark, folder, "dc_data"),
        marvel_data=read_source(spark, folder, "marvel_data"),
        abilities=read_source(spark, folder, "hero_abilities"),
    )
