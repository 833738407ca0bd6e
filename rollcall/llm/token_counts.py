"""Token counts of whole texts, without ever returning the tokens.

Texts are encoded in Arrow batches that are cut by bytes rather than rows, so one batch of
long documents costs as much memory as one of short ones. Byte-level BPE never merges across
a space that is followed by other text, so texts are split there, however long they are, and
each distinct piece of a batch is encoded once; a task remembers the lengths of recent pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents, tokenizer_file

_SAFE = re.compile(r" (?=\S)")
_BATCH_CHARS = 1 << 20
_REMEMBERED = 600_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def segments(text: str, size: int = _BATCH_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only before a safe space."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(items: Iterable[tuple[int, str]], size: int = _BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Consecutive items in lists of about ``size`` characters each."""
    batch, held = [], 0
    for item in items:
        batch.append(item)
        held += len(item[1])
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class PieceLengths:
    """Numbers of tokens of text pieces, encoded in batches and remembered."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        self._known: dict[str, int] = {}

    def learn(self, pieces: set[str]) -> dict[str, int]:
        new = pieces.difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known.clear()
            new = pieces
        for batch in balanced((0, p) for p in new):
            texts = [p for _, p in batch]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self._known.update(zip(texts, map(len, encoded), strict=True))
        return self._known


@lru_cache(maxsize=2)
def _lengths(path: str) -> PieceLengths:
    return PieceLengths(path)


def count_batch(texts: list[str], path: str) -> list[int]:
    """Tokens of every text."""
    counts = [0] * len(texts)
    for batch in balanced((i, s) for i, t in enumerate(texts) for s in segments(t)):
        # A split drops the space that belongs to the piece after it.
        pieces = [[first, *(" " + p for p in rest)] for first, *rest in (_SAFE.split(s) for _, s in batch)]
        known = _lengths(path).learn(set().union(*pieces))
        for (i, _), parts in zip(batch, pieces, strict=True):
            counts[i] += sum(map(known.__getitem__, parts))
    return counts


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``documents``.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers`` library. Nothing is
    truncated, no special tokens are added, and those spelled out in a text count as the
    library reads them. A NULL text counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = count_batch(b.column("text").to_pylist(), tokenizer_path)
            yield pa.record_batch(
                [b.column("doc_id"), b.column("n_bytes"), pa.array(n, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length in tokens of every stored document, and whether it exceeds 1,024."""
    return token_counts(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
