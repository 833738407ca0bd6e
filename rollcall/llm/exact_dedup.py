"""Exact duplicates, found with a cuckoo-filter index over live text digests.

Texts are equal when they agree after lower-casing A-Z. Each task keeps an index of the
digests that are live: a hit in the filter is verified against the full digest stored in
the bucket, and when a copy with a larger id arrives the entry of the earlier keeper is
deleted and the new keeper inserted. Tasks first fold the copies of their own rows, so a
text that makes up a third of the corpus crosses the network once per task, and the
partial entries are folded again per digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents, settled

_SLOTS = 4
_MAX_MOVES = 200
_ENTRIES = "digest binary, keep_id bigint, group_size bigint"
_ENTRY_BATCH = 50_000


class CuckooIndex:
    """Maps digests to values through a cuckoo filter of 16-bit tags.

    Every digest has two candidate buckets of four slots. A slot holds the tag, and beside
    it the full digest with its value, which settles whether a tag match is a real hit.
    When an insertion finds no free slot after a chain of moves, the table doubles and is
    refilled from the stored digests.
    """

    def __init__(self, buckets: int = 1024) -> None:
        if buckets < 2 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two of at least 2")
        self._allocate(buckets)

    def _allocate(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = [0] * (buckets * _SLOTS)
        self._stored: list[tuple[bytes, object] | None] = [None] * (buckets * _SLOTS)
        self._live = 0

    def __len__(self) -> int:
        return self._live

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self._stored if entry is not None)

    def _place(self, digest: bytes) -> tuple[int, int]:
        head = int.from_bytes(digest[:8], "little")
        return (head & 0xFFFF) or 1, (head >> 16) & self._mask

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ ((tag * 0x5BD1E995) & self._mask)

    def _find(self, digest: bytes) -> int:
        tag, bucket = self._place(digest)
        for b in (bucket, self._other(bucket, tag)):
            for slot in range(b * _SLOTS, b * _SLOTS + _SLOTS):
                if self._tags[slot] == tag and self._stored[slot][0] == digest:
                    return slot
        return -1

    def remove(self, digest: bytes) -> object | None:
        """Deletes a live digest and returns its value, or None if it isn't live."""
        slot = self._find(digest)
        if slot < 0:
            return None
        value = self._stored[slot][1]
        self._tags[slot], self._stored[slot] = 0, None
        self._live -= 1
        return value

    def insert(self, digest: bytes, value: object) -> None:
        """Adds a digest that isn't live yet."""
        entry = (digest, value)
        tag, bucket = self._place(digest)
        for move in range(_MAX_MOVES):
            for b in (bucket, self._other(bucket, tag)):
                for slot in range(b * _SLOTS, b * _SLOTS + _SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._stored[slot] = tag, entry
                        self._live += 1
                        return
            bucket = self._other(bucket, tag)
            slot = bucket * _SLOTS + move % _SLOTS
            self._tags[slot], tag = tag, self._tags[slot]
            self._stored[slot], entry = entry, self._stored[slot]
        held = [*self, entry]
        self._allocate(2 * (self._mask + 1))
        for key, kept in held:
            self.insert(key, kept)


def _fold(entries: Iterable[tuple[bytes, int | None, int]]) -> CuckooIndex:
    """The live keeper and the number of copies of every digest."""
    index = CuckooIndex()
    for digest, doc_id, copies in entries:
        earlier = index.remove(digest)
        if earlier is not None:
            doc_id = max((x for x in (doc_id, earlier[0]) if x is not None), default=None)
            copies += earlier[1]
        index.insert(digest, (doc_id, copies))
    return index


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    live = list(_fold(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)))
    schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    for i in range(0, len(live), _ENTRY_BATCH):
        part = live[i : i + _ENTRY_BATCH]
        columns = [[d for d, _ in part], [v[0] for _, v in part], [v[1] for _, v in part]]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        digests = [hashlib.sha256((t.as_py() or "").encode().lower()).digest() for t in b.column("text")]
        yield pa.record_batch([b.column("doc_id"), pa.array(digests, pa.binary())], names=["doc_id", "digest"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``documents``.

    ``keep_id`` is the largest id among equal texts. A NULL text counts as empty. A NULL id
    gives way to any other; rows that repeat an id count towards ``group_size`` and share
    one decision. ``text_sha256`` is taken over the lower-cased text in UTF-8.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _digest_batches, "doc_id bigint, digest binary"
    )
    rows = settled(rows)
    partial = rows.select("digest", "doc_id", F.lit(1).cast("bigint").alias("n")).mapInArrow(_fold_batches, _ENTRIES)
    groups = partial.repartition("digest").mapInArrow(_fold_batches, _ENTRIES)
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the stored corpus repeat another one, and which copy stays."""
    return exact_duplicates(read_documents(spark, folder))
