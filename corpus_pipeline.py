"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns them with the same
columns, except the last, which returns the packed pieces. ``run`` writes every stage's result
to the shared work folder and reads it back, so a stage can be inspected or repeated and a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.exact_dedup import exact_duplicates
from rollcall.llm.inputs import tokenizer_file
from rollcall.llm.packing import pack_documents
from rollcall.llm.sentence_dedup import remove_repeated_spans
from rollcall.llm.simhash_dedup import simhash_components
from rollcall.llm.toxicity import fit_toxicity, score_toxicity, training_labels
from rollcall.sources.tables import fresh_folder, write_and_read_back


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among ``kept``; a NULL id matches a NULL id."""
    ids = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a model learned from the stored labels calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(labels, "toxic")))
    return _only(docs, scored.where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of equal texts."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of nearly equal texts."""
    groups = simhash_components(docs, shingle_words=3, max_bits=3)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes sentences that an earlier document already has; every document stays."""
    cut = remove_repeated_spans(docs).where("n_removed > 0").dropDuplicates(["doc_id"])
    cut = cut.select(F.col("doc_id").alias("cut_id"), F.col("text").alias("cut_text"))
    joined = docs.join(cut, docs["doc_id"] == cut["cut_id"], "left")
    text = F.when(cut["cut_id"].isNull(), docs["text"]).otherwise(cut["cut_text"])
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return joined.select(*(changed[c].alias(c) if c in changed else docs[c] for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and assigns their pieces to training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents stored under ``sf_dir``."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_read_back(stage(spark, docs, sf_dir), f"{folder}/stage_{number}")
    return docs
