"""Near duplicates by SimHash, found through an inverted index over byte positions.

A document's fingerprint has a bit set when more than half of the 64-bit hashes of its word
shingles have it set. Fingerprints within ``max_bits`` differing bits agree in at least
``8 - max_bits`` of their eight bytes, position by position. The index posts every distinct
fingerprint under small sets of positional bytes, chosen so that any two fingerprints with
the guaranteed number of matches meet in at least one posting list. Within a list the shared
bytes of each pair are tallied, pairs below the guaranteed minimum are dropped, and the
differing bits decide the rest.

A posting list yields a spanning forest of its links, never all pairs, and a list with more
members than a fingerprint has possible neighbours looks those neighbours up instead, so the
work on a crowded list grows linearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents, settled
from rollcall.operators.graph import connected_components

_SEED = 42
_BYTES = 8
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        part = hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, _BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)``: every document's fingerprint as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column("text")), "<u8", b.num_rows)
            yield pa.record_batch([b.column("doc_id"), pa.array(fps.view("<i8"))], names=["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fp bigint")


@lru_cache
def byte_sets(matches: int, size: int) -> tuple[tuple[int, ...], ...]:
    """Sets of ``size`` byte positions, one of which lies in any ``matches`` positions."""
    open_sets = {frozenset(c) for c in combinations(range(_BYTES), matches)}
    chosen = []
    while open_sets:
        best = max(combinations(range(_BYTES), size), key=lambda s: sum(o.issuperset(s) for o in open_sets))
        chosen.append(best)
        open_sets = {o for o in open_sets if not o.issuperset(best)}
    return tuple(chosen)


def _mask(positions: tuple[int, ...]) -> int:
    return int(sum(0xFF << (8 * p) for p in positions))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(free: int, max_bits: int) -> Iterator[int]:
    """Every way to flip up to ``max_bits`` of the bits set in ``free``."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return (sum(c) for k in range(1, max_bits + 1) for c in combinations(bits, k))


class _Forest:
    """Joins list members into trees; remembers the links that joined two trees."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            i = self.parent[i]
        return i

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.parent[left] != self.parent[right]
        if not apart.any():
            return
        for i, j in zip(left[apart].tolist(), right[apart].tolist(), strict=True):
            a, b = self._root(i), self._root(j)
            if a != b:
                self.parent[max(a, b)] = min(a, b)
                self.links.append((i, j))
        while (self.parent != (up := self.parent[self.parent])).any():
            self.parent = up


def link_members(values: np.ndarray, sizes: np.ndarray, shared: np.ndarray, max_bits: int) -> np.ndarray:
    """Links inside posting lists laid end to end: pairs of positions that span each group.

    ``values`` are distinct within a list, ``sizes`` the lists' lengths, and ``shared`` the
    mask of the bytes that each list's members have in common.
    """
    ends = np.cumsum(sizes)
    forest = _Forest(len(values))
    neighbours = sum(1 for _ in _flips(0xFFFFFFFF, max_bits))
    for k in np.flatnonzero(sizes > 2 * neighbours):
        at = np.arange(ends[k] - sizes[k], ends[k])
        at = at[np.argsort(values[at])]
        held = values[at]
        for flip in _flips(~int(shared[k]) & (2**64 - 1), max_bits):
            wanted = held ^ np.uint64(flip)
            found = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            hit = held[found] == wanted
            forest.add(at[hit], at[found[hit]])
    last = np.repeat(np.where(sizes > 2 * neighbours, 0, ends), sizes)
    left = np.arange(len(values))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < last[left]]
        differ = values[left] ^ values[left + step]
        tally = (differ.view(np.uint8).reshape(-1, _BYTES) == 0).sum(1)
        enough = tally >= _BYTES - max_bits
        close = enough & (np.bitwise_count(differ) <= max_bits)
        forest.add(left[close], left[close] + step)
    return np.array(forest.links, np.int64).reshape(-1, 2)


def _link_batches(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            members = b.column("members")
            values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = np.diff(members.offsets.to_numpy())
            shared = b.column("mask").to_numpy(zero_copy_only=False).view(np.uint64)
            pairs = link_members(values, sizes, shared, max_bits)
            ends = [pa.array(values[pairs[:, k]].view(np.int64)) for k in (0, 1)]
            yield pa.record_batch(ends, names=["src", "dst"])

    return link


def _hex(column: str):
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def simhash_components(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Words are runs of characters other than ASCII white space, lower-cased in A-Z only. A
    text with fewer words than a shingle hashes its whole word sequence; texts without words
    (NULL included) have fingerprint zero and link like any other. ``component_id`` is the
    smallest id reachable over links of at most ``max_bits`` bits (0 to 4); NULL ids are
    ignored in it.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    docs = settled(fingerprints(documents, shingle_words))
    distinct = settled(docs.groupBy("fp").agg(F.min("doc_id").alias("label")))
    masks = [_signed(_mask(s)) for s in byte_sets(_BYTES - max_bits, 4)]
    postings = distinct.select("fp", F.explode(F.array([F.lit(m) for m in masks])).alias("mask"))
    lists = (
        postings.groupBy("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("shared"))
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
        .select("mask", "members")
    )
    links = lists.mapInArrow(_link_batches(max_bits), "src bigint, dst bigint").distinct()
    nodes = distinct.select(_hex("fp").alias("node"), "label")
    components = connected_components(nodes, links.select(_hex("src").alias("src"), _hex("dst").alias("dst")))
    return docs.select("doc_id", _hex("fp").alias("node")).join(components, "node").select(
        "doc_id", F.col("node").alias("fingerprint"), F.col("component").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents whose three-word shingles give nearly the same SimHash."""
    return simhash_components(read_documents(spark, folder), shingle_words=3, max_bits=3)
