"""Document selection by cross-entropy difference between two language models.

A target model is counted on documents known to be good and a background model on the whole
corpus. Both are bigram models over all words of the corpus. A document's score is the mean over
its tokens of background loss minus target loss; the higher it is, the more the text resembles
the target. A document's own words are taken out of the counts that it is scored with, since a
model has always seen the documents that it was counted on.

The counts grow with the corpus, so no task holds them all. Documents are read in chunks. A chunk
sends each distinct word and bigram once, with its count, to the part that the gram's hash picks;
a part adds up the counts of all chunks and returns the totals to those that asked. A frequent
gram thus costs one entry per chunk, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents
from rollcall.llm.toxicity import training_labels
from rollcall.sources.tables import fresh_folder, write_and_read_back

_CHUNK_TOKENS = 1_000_000
_LEAST_PARTS = 256
_PART_BYTES = 1 << 24
_KEY_BITS = 56
#: Stand for the start of a text and for any word; no word holds a space.
_START, _ANY = (np.array([xxhash.xxh3_64_intdigest(name)], np.uint64) for name in (" start", " any"))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    keys = first * np.uint64(0x9E3779B97F4A7C15) + second
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xC2B2AE3D27D4EB4F)
    return (keys ^ keys >> np.uint64(29)) >> np.uint64(64 - _KEY_BITS)


@dataclass(frozen=True)
class Grams:
    """The distinct words, contexts and bigrams of some documents.

    ``keys`` are their hashes, odd for words only. ``cells`` has three rows: where in ``keys``
    each token's word, context and bigram are.
    """

    keys: np.ndarray
    cells: np.ndarray

    @staticmethod
    def of(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> Grams:
        """From the hashes of the distinct words, and documents as numbers of words, end to end."""
        hashes, size = np.append(words, _START), len(words) + 1
        before = np.r_[0, tokens[:-1]][: len(tokens)].astype(np.int64)
        before[(np.cumsum(lengths) - lengths)[lengths > 0]] = size - 1
        pairs, pair = np.unique(before * size + tokens, return_inverse=True)
        even, odd = ~np.uint64(1), np.uint64(1)
        bigrams = _pair_keys(hashes[pairs // size], hashes[pairs % size])
        keys = np.concatenate([_pair_keys(_ANY, words) | odd, _pair_keys(hashes, _ANY) & even, bigrams & even])
        return Grams(keys, np.stack([tokens, before + size - 1, pair + 2 * size - 1]))

    def by_part(self, parts: int) -> list[tuple[int, np.ndarray]]:
        """The parts that the keys belong to, each with the places of its keys in ascending order.

        A part is a range of keys, so neighbours are close and their differences take few bytes.
        """
        order = np.argsort(self.keys, kind="stable")
        part = (self.keys[order] >> np.uint64(_KEY_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, np.diff(part) != 0])
        return list(zip(part[first].tolist(), np.split(order, first[1:]), strict=True))


def _stored(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first the low bytes of all, then the next ones."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _restored(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk, with its documents as numbers of words and the hashes of the words."""
    numbers, ids, tokens, size, made = _Numbers(), [], [], 0, 0
    kind = pa.int64()

    def chunk() -> pa.RecordBatch:
        hashes = map(xxhash.xxh3_64_intdigest, numbers)
        columns = {
            "chunk": pa.array([TaskContext.get().partitionId() << 32 | made]),
            "doc_ids": pa.array([ids], pa.list_(kind)),
            "lengths": pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())),
            "tokens": pa.array([_stored(np.concatenate(tokens))], pa.binary()),
            "words": pa.array([np.fromiter(hashes, np.uint64, len(numbers)).tobytes()], pa.binary()),
        }
        return pa.record_batch(list(columns.values()), names=list(columns))

    for b in batches:
        kind = b.column("doc_id").type
        for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text"), strict=True):
            ids.append(doc_id)
            tokens.append(np.fromiter(map(numbers.__getitem__, (text.as_py() or "").lower().split()), np.int32))
            size += len(tokens[-1])
            if size >= _CHUNK_TOKENS:
                yield chunk()
                numbers, ids, tokens, size, made = _Numbers(), [], [], 0, made + 1
    if ids:
        yield chunk()


def _grams_of(row: dict[str, pa.Scalar]) -> tuple[Grams, np.ndarray, np.ndarray]:
    """A stored chunk's grams, and for each document its length and whether it is a target."""
    lengths, good = np.array(row["lengths"].as_py(), np.int64), np.array(row["is_target"].as_py(), bool)
    words = np.frombuffer(row["words"].as_py(), np.uint64)
    return Grams.of(words, _restored(row["tokens"].as_py(), int(lengths.sum())), lengths), lengths, good


def _ask(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct grams with their counts, by part."""
    for b in batches:
        for i in range(b.num_rows):
            grams, lengths, good = _grams_of({c: b.column(c)[i] for c in b.schema.names})
            counts = [np.bincount(c.ravel(), minlength=len(grams.keys)) for c in (grams.cells, grams.cells[:, np.repeat(good, lengths)])]
            places = grams.by_part(parts)
            columns = {
                "chunk": pa.array([b.column("chunk")[i].as_py()] * len(places), pa.int64()),
                "part": pa.array([part for part, _ in places], pa.int64()),
                "size": pa.array([len(at) for _, at in places], pa.int64()),
                "keys": pa.array([_stored(np.diff(grams.keys[at], prepend=np.uint64(0))) for _, at in places], pa.binary()),
                "background": pa.array([_stored(counts[0][at]) for _, at in places], pa.binary()),
                "target": pa.array([_stored(counts[1][at]) for _, at in places], pa.binary()),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))


_ASKED = "chunk bigint, part bigint, size bigint, keys binary, background binary, target binary"
_TOTALS = "chunk bigint, part bigint, background binary, target binary, words bigint"


def _add_up(asked: pa.Table) -> pa.Table:
    """Totals over all chunks for one part's keys, in the order in which each chunk sent them."""
    sizes = asked["size"].to_pylist()
    keys = [np.cumsum(_restored(k, n)) for k, n in zip(asked["keys"].to_pylist(), sizes, strict=True)]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum(sizes)[:-1]
    columns = {"chunk": asked["chunk"], "part": asked["part"]}
    for name in ("background", "target"):
        counts = np.concatenate([_restored(c, n) for c, n in zip(asked[name].to_pylist(), sizes, strict=True)])
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        columns[name] = pa.array([_stored(t) for t in np.split(totals[at], cuts)], pa.binary())
    # The number of distinct words stands in the first row only, so that it can be summed.
    words = int(np.count_nonzero(distinct & 1))
    columns["words"] = pa.array([words] + [0] * (len(keys) - 1), pa.int64())
    return pa.table(columns)


def _own_counts(cells: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """How often each token's gram occurs in the token's own document."""
    _, at, n = np.unique(document * size + cells, return_inverse=True, return_counts=True)
    return n[at]


def token_losses(counts: np.ndarray, left: np.ndarray, scale: np.ndarray | float, words: int, weight: float) -> np.ndarray:
    """Losses of tokens from the ``counts`` of their word, context and bigram among ``left`` tokens.

    Every one of ``words`` distinct words counts ``scale`` times more than it was seen, and a
    bigram is interpolated with its word, which counts ``scale * weight * words`` tokens. With the
    model's share of the corpus as ``scale``, a gram that no other document holds is equally
    likely in a small and in a large model, so it speaks for neither.
    """
    word = (counts[0] + scale) / (left + scale * words)
    prior = scale * weight * words
    return -np.log((counts[2] + prior * word) / (counts[1] + prior))


def _score(chunk: pa.Table, totals: pa.Table, parts: int, sizes: tuple[int, int, int], weight: float) -> pa.Table:
    row = {c: chunk[c][0] for c in chunk.column_names}
    grams, lengths, good = _grams_of(row)
    answers = {p: own for p, *own in zip(*(totals[c].to_pylist() for c in ("part", "background", "target")), strict=True)}
    counts = np.zeros((2, len(grams.keys)), np.int64)
    for part, at in grams.by_part(parts):
        for model, data in enumerate(answers[part]):
            counts[model, at] = _restored(data, len(at))
    document = np.repeat(np.arange(len(lengths)), lengths)
    own = np.stack([_own_counts(c, document, len(grams.keys)) for c in grams.cells])
    n_tokens, n_target, n_words = sizes
    left, left_target = n_tokens - lengths[document], n_target - (lengths * good)[document]
    background, target = counts[0][grams.cells] - own, counts[1][grams.cells] - own * good[document]
    losses = [
        token_losses(target, left_target, (left_target + 1) / (left + 1), n_words, weight),
        token_losses(background, left, 1.0, n_words, weight),
    ]
    means = [np.bincount(document, x, len(lengths)) / np.maximum(lengths, 1) for x in losses]
    columns = [row["doc_ids"].values, *(pa.array(c) for c in (lengths, *means, means[1] - means[0]))]
    return pa.table(columns, names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"])


def _with_targets(chunks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Adds which documents of a chunk are targets; only ids are shuffled for it."""
    marked = target_ids.select(F.col("doc_id").alias("target_id")).where("target_id is not null").distinct()
    ids = chunks.select("chunk", F.posexplode("doc_ids").alias("place", "doc_id"))
    found = ids.join(marked, F.col("doc_id") == F.col("target_id"), "left")
    marks = F.sort_array(F.collect_list(F.struct("place", F.col("target_id").isNotNull().alias("is_target"))))
    marks = found.groupBy("chunk").agg(marks["is_target"].alias("is_target"))
    return chunks.join(write_and_read_back(marks, fresh_folder(chunks.sparkSession, "target_marks")), "chunk")


def cross_entropy_difference(documents: DataFrame, target_ids: DataFrame, weight: float = 0.1) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, score)`` for every row of ``documents``.

    ``target_ids(doc_id)`` names the documents that the target model is counted on. Losses are
    means in nats per token. NULL, empty and blank texts have no tokens and score 0.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text")
    parts = max(_LEAST_PARTS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _PART_BYTES)

    texts = f"chunk bigint, doc_ids array<{kind}>, lengths array<bigint>, tokens binary, words binary"
    chunks = _with_targets(write_and_read_back(rows.mapInArrow(_chunks, texts), fresh_folder(spark, "text_chunks")), target_ids)
    asked = chunks.drop("doc_ids").mapInArrow(partial(_ask, parts), _ASKED)
    totals = write_and_read_back(asked.groupBy("part").applyInArrow(_add_up, _TOTALS), fresh_folder(spark, "gram_totals"))

    each = chunks.select(F.explode(F.arrays_zip("lengths", "is_target")).alias("d")).select("d.*")
    tokens = each.agg(F.sum("lengths"), F.sum(F.when(F.col("is_target"), F.col("lengths")))).first()
    sizes = (tokens[0] or 0, tokens[1] or 0, totals.agg(F.sum("words")).first()[0] or 0)

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(chunk, answers, parts, sizes, weight)

    schema = f"doc_id {kind}, n_tokens bigint, target_loss double, background_loss double, score double"
    answers = totals.select("chunk", "part", "background", "target")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every stored document resembles those labelled as good rather than the corpus."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = training_labels(labels, "quality").where("label = 1")
    return cross_entropy_difference(documents, good.select("doc_id"))
