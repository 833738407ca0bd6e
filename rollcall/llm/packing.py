"""Packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a remainder. What is left
is a cutting-stock problem. Pieces of one length are joined into bundles that come close to a
multiple of ``UNIT`` tokens, so that short pieces are not padded one by one. The histogram of
bundle sizes goes to a linear program over patterns (how many bundles of each size share a sequence).
Columns are generated: a knapsack dynamic program finds the pattern with the best reduced
cost under the current prices until none improves the program. The rounded-down pattern
counts and a first-fit packing of the few bundles left over make the plan, whose size depends
on the number of sizes and not on the corpus. Pieces are ranked within their length, and a
piece's rank names its bundle and thereby its sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents, settled, tokenizer_file
from rollcall.llm.token_counts import load_tokenizer

UNIT = 16
_BUNDLE_TOKENS = 1024
_RANKED_AT_ONCE = 1_000_000
_REMEMBERED = 500_000
_ID_BYTES = 4
_MARK = "\x00"
_AT_ONCE = 10_000


class PieceIds:
    """Token ids of space-separated pieces, as little-endian 32-bit numbers."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        self._known: dict[str, bytes] = {"": b""}
        self._mark = self._ids([_MARK])[0]

    def encode(self, text: str) -> bytes:
        """Ids of a text. White space only separates words for this kind of tokenizer."""
        pieces = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self._known.__getitem__, pieces))
        except KeyError:
            self._learn(set(pieces))
            return b"".join(map(self._known.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        new = pieces.difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known = {"": b""}
            new = pieces
        ordered = list(new)
        for start in range(0, len(ordered), _AT_ONCE):
            texts = ordered[start : start + _AT_ONCE]
            self._known.update(zip(texts, self._encode_all(texts), strict=True))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. One call encodes them all with a mark between them, unless a text
        holds the mark itself."""
        ids = self._ids([f" {_MARK} ".join(texts)])[0]
        cuts = np.flatnonzero(ids == self._mark[0]) if len(self._mark) == 1 else []
        if len(cuts) != len(texts) - 1:
            return [found.tobytes() for found in self._ids(texts)]
        ends = [*(cuts * _ID_BYTES).tolist(), len(ids) * _ID_BYTES]
        starts = [0, *(end + _ID_BYTES for end in ends[:-1])]
        joined = ids.tobytes()
        return [joined[start:end] for start, end in zip(starts, ends, strict=True)]


@lru_cache(maxsize=2)
def _piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


def document_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: full sequences and remainders."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, columns = [], ([], [], [], [])
            for i, text in enumerate(b.column("text")):
                ids = _piece_ids(tokenizer_path).encode(text.as_py() or "") + end
                tokens = len(ids) // _ID_BYTES
                for start in range(0, tokens, capacity):
                    part = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                    at.append(i)
                    for column, value in zip(
                        columns, (start, len(part) // _ID_BYTES, zlib.crc32(part), tokens), strict=True
                    ):
                        column.append(value)
            yield pa.record_batch(
                [b.column("doc_id").take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _best_pattern(prices: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of classes that fits: an unbounded knapsack."""
    value = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fitting = np.searchsorted(weights, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fitting[room]:
            offers = value[room - weights[:k]] + prices[:k]
            best = int(offers.argmax())
            if offers[best] > value[room]:
                value[room], taken[room] = offers[best], best
    pattern = np.zeros(len(weights), np.int64)
    room = capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= weights[taken[room]]
    return pattern


def solve_patterns(weights: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with their number of sequences, which together hold exactly ``demand``.

    ``weights`` are the distinct class sizes in ascending order, none above ``capacity``.
    """
    size = len(weights)
    basis = np.diag(capacity // weights).astype(float)
    while size:
        prices = np.linalg.solve(basis.T, np.ones(size))
        pattern = _best_pattern(prices, weights, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        uses = np.linalg.solve(basis, demand.astype(float))
        change = np.linalg.solve(basis, pattern.astype(float))
        ratios = np.full(size, np.inf)
        np.divide(np.maximum(uses, 0), change, out=ratios, where=change > 1e-9)
        basis[:, int(ratios.argmin())] = pattern
    plan = []
    left = demand.astype(np.int64)
    for column, use in zip(basis.T.astype(np.int64), np.linalg.solve(basis, demand.astype(float)), strict=True):
        held = column > 0
        copies = min(int(use + 1e-6), int((left[held] // column[held]).min()))
        if copies > 0:
            plan.append((column, copies))
            left = left - copies * column
    return plan + _first_fit(weights, left, capacity)


def _first_fit(weights: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """One pattern per sequence: fills each with the largest pieces that still fit."""
    left, plan = demand.copy(), []
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // weights[i])
            room -= pattern[i] * weights[i]
        copies = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, copies))
        left -= copies * pattern
    return plan


@dataclass(frozen=True)
class _Slots:
    """For one length class: from which rank on a pattern's sequences take its pieces."""

    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray


def plan_slots(weights: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[int, _Slots]:
    ranks = np.zeros(len(weights), np.int64)
    entries: dict[int, list[tuple[int, int, int]]] = {int(w): [] for w in weights}
    sequence = 0
    for pattern, copies in plan:
        for i in np.flatnonzero(pattern):
            entries[int(weights[i])].append((int(ranks[i]), sequence, int(pattern[i])))
        ranks += pattern * copies
        sequence += copies
    return {w: _Slots(*np.array(e, np.int64).reshape(-1, 3).T) for w, e in entries.items()}


@dataclass(frozen=True)
class Bundles:
    """Groups of equally long pieces that the plan places as one; arrays are indexed by length.

    ``size`` pieces make a bundle, and the last ``n % size`` of a length make a smaller one.
    ``classes`` and ``first`` have a row for the ``full`` bundles and one for the smaller: how
    many units they take, and the rank of the first among all bundles that take as many.
    """

    size: np.ndarray
    full: np.ndarray
    classes: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(pieces: np.ndarray) -> Bundles:
        """From the number of pieces of each length, zero included."""
        lengths = np.arange(len(pieces))
        size = np.ones(len(pieces), np.int64)
        padding = -lengths % UNIT * 1.0
        for n in range(2, _BUNDLE_TOKENS + 1):
            fits = lengths[: _BUNDLE_TOKENS // n + 1]
            each = -n * fits % UNIT / n
            better = np.flatnonzero(each < padding[: len(fits)])
            size[better], padding[better] = n, each[better]
        full, rest = pieces // size, pieces % size
        classes = -(-np.stack([size, rest]) * lengths // UNIT)
        counts = np.stack([full, rest > 0])
        order = np.argsort(classes, axis=None, kind="stable")
        before = np.cumsum(counts.ravel()[order]) - counts.ravel()[order]
        ordered = classes.ravel()[order]
        first = np.empty(classes.size, np.int64)
        first[order] = before - before[np.searchsorted(ordered, ordered)]
        return Bundles(size, full, classes, first.reshape(classes.shape))

    def demand(self, pieces: np.ndarray) -> np.ndarray:
        """The number of bundles that take each number of units."""
        counts = np.stack([self.full, pieces % self.size > 0])
        return np.bincount(self.classes.ravel(), counts.ravel()).astype(np.int64)

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units of each piece's bundle, and the bundle's rank among those with as many."""
        bundle = ranks // self.size[lengths]
        smaller = (bundle >= self.full[lengths]).astype(np.int64)
        return self.classes[smaller, lengths], self.first[smaller, lengths] + np.where(smaller, 0, bundle)


def _sequence_batches(bundles: Bundles, slots: dict[int, _Slots]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            classes, ranks = bundles.place(b.column("length").to_numpy(), b.column("rank").to_numpy())
            sequence = np.zeros(b.num_rows, np.int64)
            for c in np.unique(classes):
                own, slot = classes == c, slots[int(c)]
                k = np.searchsorted(slot.first_rank, ranks[own], "right") - 1
                sequence[own] = slot.first_sequence[k] + (ranks[own] - slot.first_rank[k]) // slot.per_sequence[k]
            kept = [n for n in b.schema.names if n != "rank"]
            yield pa.record_batch([*(b.column(n) for n in kept), pa.array(sequence)], names=[*kept, "sequence_id"])

    return assign


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Adds each piece's ``rank`` from 0 among those of its length.

    A length with many pieces is dealt over several tasks. The driver sees one count per length
    and million pieces.
    """
    spark = pieces.sparkSession
    shares = [(length, n // _RANKED_AT_ONCE + 1) for length, n in counts.items()]
    shares = F.broadcast(spark.createDataFrame(shares, "length bigint, shares bigint"))
    dealt = pieces.join(shares, "length").withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), "shares")).drop("shares")
    before, so_far = [], dict.fromkeys(counts, 0)
    for length, share, n in dealt.groupBy("length", "share").count().collect():
        before.append((length, share, so_far[length]))
        so_far[length] += n
    before = F.broadcast(spark.createDataFrame(before, "length bigint, share bigint, before bigint"))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")
    at = dealt.withColumn("at", F.row_number().over(order)).join(before, ["length", "share"])
    return at.withColumn("rank", F.col("before") + F.col("at") - 1)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """One row per piece: ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.

    A document is its token ids followed by ``end_id``; a NULL or empty text is that id alone.
    Every id lies in exactly one piece, pieces fill a sequence from offset 0 without gaps, and
    no sequence exceeds ``capacity``, which must be a multiple of ``UNIT``. ``ids_crc32`` is
    taken over the piece's ids as little-endian unsigned 32-bit numbers. An empty table gives
    no pieces.
    """
    if capacity % UNIT:
        raise ValueError(f"capacity must be a multiple of {UNIT}")
    pieces = settled(document_pieces(documents, tokenizer_path, end_id, capacity))
    # At most one row per length, whatever the corpus.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    bundles = Bundles.of(histogram)
    demand = bundles.demand(histogram)
    weights = np.flatnonzero(demand)
    slots = plan_slots(weights, solve_patterns(weights, demand[weights], capacity // UNIT))

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = ", ".join(f"{n} {pieces.schema[n].dataType.simpleString()}" for n in columns) + ", sequence_id bigint"
    ranked = _ranked(pieces, counts).select(*columns, "rank")
    placed = ranked.mapInArrow(_sequence_batches(bundles, slots), schema)
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    so_far = F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn("offset", so_far - F.col("length"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The stored corpus packed into training sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
