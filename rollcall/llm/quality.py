"""Text quality from a factorization machine over words, structure and metadata.

Three kinds of terms meet in one model: the distinct words of a text, statistics of its structure
(such as the shares of letters, digits and punctuation, or how often its words repeat) and the
metadata stored beside it. Statistics and metadata are cut into levels, each a term of its own.
Pairs of terms count as well, so a short line length can be fine in verse and bad in a table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.factorization import FactorizationMachine, Places, Training, fit_machine, sampled_rows, score_rows

#: Bytes counted together: their share of a text is one statistic.
_KINDS = {
    "small": bytes(range(97, 123)),
    "capital": bytes(range(65, 91)),
    "digit": b"0123456789",
    "blank": b" \t",
    "line": b"\n",
    "stop": b".!?",
    "comma": b",;:",
    "quote": b"\"'",
    "bracket": b"()[]{}<>",
    "sign": b"|#*_=+/\\@&%$^~`-",
    "other": bytes(range(128, 256)),
}
_KIND_OF_BYTE = np.zeros((256, len(_KINDS)))
for _i, _members in enumerate(_KINDS.values()):
    _KIND_OF_BYTE[list(_members), _i] = 1


def _share_level(share: float) -> int:
    """Levels are finer for small shares, where they tell more."""
    return round(12 * math.sqrt(share))


def _size_level(size: float) -> int:
    return round(2 * math.log2(1 + max(size, 0)))


def text_terms(places: Places, row: tuple) -> tuple[list[int], float, list[int]]:
    """Places of the distinct words with their common value, and those of the other terms."""
    text, *metadata = row
    data = (text or "").encode()
    words = (text or "").lower().split()
    distinct = set(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF_BYTE
    levels = [f" {name} {_share_level(n / max(len(data), 1))}" for name, n in zip(_KINDS, counts.tolist(), strict=True)]
    levels.append(f" distinct {_share_level(len(distinct) / max(len(words), 1))}")
    levels.append(f" word {_size_level(len(data) / max(len(words), 1))}")
    levels.append(f" size {_size_level(len(words))}")
    levels += [f" metadata {i} {'none' if m is None or m != m else _size_level(m)}" for i, m in enumerate(metadata)]
    return [places[w] for w in distinct], 1 / math.sqrt(max(len(distinct), 1)), [places[t] for t in levels]


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: tuple[str, ...] = (),
    max_fit_rows: int = 20_000,
    bits: int = 16,
    training: Training = Training(),
) -> FactorizationMachine:
    """Learns from the documents that ``labels(doc_id, label)`` marks 1 (good) or 0.

    ``metadata`` names numeric columns of ``documents`` that the score may use. At most
    ``max_fit_rows`` labelled rows are used, drawn by a hash of their ids. Without both labels the
    model gives every text the share of label 1, or 0 without rows.
    """
    rows = sampled_rows(documents.select("doc_id", "text", *metadata), labels, max_fit_rows)
    return fit_machine(rows, ("text", *metadata), text_terms, bits, training)


def score_quality(documents: DataFrame, model: FactorizationMachine, metadata: tuple[str, ...] = (), threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; the score is the probability of label 1.

    Whole texts are read. A NULL text scores like an empty one, missing metadata is a level of its
    own, and other columns are ignored. An empty table gives an empty result.
    """
    return score_rows(documents, ("text", *metadata), text_terms, model, threshold)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every stored document, learned from the stored labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    model = fit_quality(documents, labels.select("doc_id", F.col("quality").alias("label")), ("n_chars",))
    scored = score_quality(documents, model, ("n_chars",))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
