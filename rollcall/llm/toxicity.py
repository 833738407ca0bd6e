"""Toxicity scores from a factorization machine over hashed terms.

A text becomes the set of its hashed terms: each word, and the word's first letters, which
catch inflected forms. A factorization machine learns a weight per term and a small vector per
term whose products weigh pairs, so that an insult together with the mention of a group can count
for more than the two apart. All terms reach the machine; those that are as frequent in harmless
texts as in toxic ones start with little influence, alone and in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.factorization import FactorizationMachine, Places, Training, fit_machine, sampled_rows, score_rows
from rollcall.llm.inputs import read_documents

_STEM_LETTERS = (4, 6)
_EDGES = ".,;:!?\"'()[]{}<>*_#%&$-"


def text_terms(places: Places, row: tuple) -> tuple[list[int], float, list[int]]:
    """Places of a text's terms: its words, and the first letters of those that have more."""
    words = {w.strip(_EDGES) for w in set((row[0] or "").lower().split())}
    stems = {w[:n] + "*" for w in words for n in _STEM_LETTERS if len(w) > n}
    return list({places[t] for t in words | stems if t}), 1.0, []


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 20_000,
    bits: int = 18,
    training: Training = Training(clear_deviations=8.0),
) -> FactorizationMachine:
    """Learns from the documents that ``labels(doc_id, label)`` marks 1 (toxic) or 0; a NULL label is left out.

    At most ``max_fit_rows`` labelled rows are used, drawn by a hash of their ids. Without both
    labels the model gives every text the share of label 1, or 0 without rows.
    """
    rows = sampled_rows(documents.select("doc_id", "text"), labels, max_fit_rows)
    return fit_machine(rows, ("text",), text_terms, bits, training)


def score_toxicity(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; a NULL text scores like an empty one.

    Whole texts are read, other columns are ignored, and an empty table gives an empty result.
    """
    return score_rows(documents, ("text",), text_terms, model, threshold)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """``(doc_id, label)`` of the labelled documents outside the held-out quarter."""
    return labels.where(F.col(column).isNotNull() & ~held_out()).select("doc_id", F.col(column).alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every stored document, learned from the stored labels."""
    documents = read_documents(spark, folder)
    model = fit_toxicity(documents, training_labels(spark.read.parquet(f"{folder}/labels.parquet"), "toxic"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
