"""Stored corpus tables, read with only the columns an operator needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.tables import shared_work_root


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text)`` of every document stored under ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    shared_work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
