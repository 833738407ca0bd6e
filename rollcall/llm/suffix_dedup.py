"""Removal of long repeated byte strings, by merging Burrows-Wheeler transforms.

A string of ``length`` bytes is removed wherever it also starts earlier in the corpus. The
corpus is never sorted as a whole:

1. Every window of ``length`` bytes picks an anchor, the short gram inside it with the smallest
   hash. Equal windows pick equal anchors, so only stretches whose anchor occurs twice can hold
   repeats, and stretches are compared per anchor.
2. Stretches that are equal throughout are folded into their first occurrence, first within a
   task and then per anchor, so thousands of copies of a document cost one stretch per task.
3. Different stretches around one anchor agree only in part. They are read in shards, and each
   shard's suffixes are sorted once, which gives its Burrows-Wheeler transform. The transforms
   are merged by refining an interleave: each pass extends the prefixes that the merged order is
   sorted by to two more bytes, using only the transforms. The passes also find where common
   prefixes end, and what is still together after ``length`` passes is a repeated interval.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.inputs import read_documents
from rollcall.sources.tables import fresh_folder, write_and_read_back

_GRAM = 32
_PART_BYTES = 1 << 21
_PLACE_BITS = 23
_SHARD_BYTES = 1 << 19
_MERGE_BYTES = 1 << 20
#: Ends a piece; no UTF-8 text contains this byte.
_END = b"\xff"
_RUNS = "doc_id bigint, start bigint, windows bigint"
_STRETCHES = f"route bigint, stretch bigint, {_RUNS}, repeated boolean"


def _record(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], names=names)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    grams = data.astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] | grams[step:] << np.uint64(8 * step)
    for step in (8, 16):
        grams = grams * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams = grams[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + grams[step:]
    grams = grams * np.uint64(0x9E3779B97F4A7C15)
    return grams ^ grams >> np.uint64(29)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def anchored_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, windows)``: runs of the windows at ``starts`` that share an anchor."""
    hashes = _gram_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    # The leftmost of equal hashes wins, which depends on the window's bytes alone.
    chosen = (_window_minima(hashes & ~low | places, length - _GRAM + 1) & low)[starts].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(starts) != 1)])
    return hashes[chosen[first]].view(np.int64), starts[first], np.diff(np.r_[first, len(starts)])


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """``(doc_id, offset, bytes)`` in lists of bounded size; long texts overlap at the cuts."""
    held, size = [], 0
    for b in batches:
        for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text"), strict=True):
            data = (text.as_py() or "").encode()
            for at in range(0, max(len(data) - length + 1, 0), _PART_BYTES):
                held.append((doc_id, at, data[at : at + _PART_BYTES + length - 1]))
                size += len(held[-1][2])
                if size >= _PART_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with their anchor as route. Repeats within the task need no company: they go anywhere."""
    for parts in _parts(batches, length):
        text = b"".join(p[2] for p in parts)
        ends = np.cumsum([len(p[2]) for p in parts])
        begins = np.r_[0, ends[:-1]]
        windows = np.concatenate([np.arange(b, e - length + 1) for b, e in zip(begins, ends, strict=True)])
        anchor, first, count = anchored_runs(np.frombuffer(text, np.uint8), windows, length)
        lasts = first + count + (length - 1)
        digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), lasts.tolist(), strict=True)]
        stretch = np.array(digests, np.uint64).view(np.int64)
        part = np.searchsorted(ends, first, "right")
        doc_id = np.array([p[0] for p in parts])[part]
        start = first - begins[part] + np.array([p[1] for p in parts])[part]
        order = np.lexsort((start, doc_id, stretch, anchor))
        anchor, stretch, doc_id, start, count = (c[order] for c in (anchor, stretch, doc_id, start, count))
        again = np.r_[False, (np.diff(anchor) == 0) & (np.diff(stretch) == 0)]
        route = np.where(again, doc_id * 0x9E3779B1 + start, anchor)
        yield _record(["route", "stretch", "doc_id", "start", "windows", "repeated"], [route, stretch, doc_id, start, count, again])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        keys = b.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, b.slice(0, cut)])
            held = []
        held.append(b.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks later copies of equal stretches, and keeps the first of each where an anchor has several."""
    for table in _whole_groups(batches, "route"):
        repeated, route, stretch = (table[c].to_numpy() for c in ("repeated", "route", "stretch"))
        runs = [table[c].to_numpy() for c in ("doc_id", "start", "windows")]
        done = [c[repeated] for c in (route, *runs)]
        route, stretch, *runs = (c[~repeated] for c in (route, stretch, *runs))
        order = np.lexsort((runs[1], runs[0], stretch, route))
        route, stretch, *runs = (c[order] for c in (route, stretch, *runs))
        new_route = np.r_[True, np.diff(route) != 0][: len(route)]
        copy = ~new_route & ~np.r_[True, np.diff(stretch) != 0][: len(route)]
        group = np.cumsum(new_route) - 1
        several = np.bincount(group[~copy])[group] > 1 if len(group) else copy
        out = copy | several
        columns = [np.concatenate([d, c[out]]) for d, c in zip(done, (route, *runs), strict=True)]
        flags = np.concatenate([np.ones(len(done[0]), bool), copy[out]])
        yield _record(["route", "doc_id", "start", "windows", "repeated"], [*columns, flags])


def _texts_of(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for doc_id, text, runs in zip(b.column("doc_id").to_pylist(), b.column("text"), b.column("runs"), strict=True):
            data, own = text.as_py().encode(), runs.as_py()
            pieces = [data[r["start"] : r["start"] + r["windows"] + length - 1] for r in own]
            columns = [[r["route"] for r in own], [doc_id] * len(own), [r["start"] for r in own]]
            yield pa.record_batch(
                [*(pa.array(c, pa.int64()) for c in columns), pa.array(pieces, pa.binary())],
                names=["route", "doc_id", "start", "piece"],
            )


def sort_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, sorted by at least ``length`` bytes.

    Doubles the sorted prefix each time, for the suffixes that still tie only.
    """
    padded = np.r_[text, np.zeros(7, np.uint8)].astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(text)]
    order = np.argsort(keys)
    ranks = np.zeros(len(text) + 1, np.int64)
    at, sorted_keys, known = np.arange(len(text)), keys[order], 8
    while True:
        new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
        ranks[order[at]] = at[new][np.cumsum(new) - 1] + 1
        tied = ~(new & np.r_[new[1:], True])
        at = at[tied]
        if known >= length or not len(at):
            return order
        own = order[at]
        keys = ranks[own] * len(ranks) + ranks[np.minimum(own + known, len(text))]
        by_key = np.argsort(keys)
        order[at], sorted_keys = own[by_key], keys[by_key]
        known *= 2


@dataclass(frozen=True)
class Transform:
    """Burrows-Wheeler transform of pieces laid end to end, two bytes at a time.

    For each suffix in sorted order, ``before`` holds the two bytes in front of it and ``back``
    the place of the suffix that they begin. ``starts`` says where suffixes start in the text.
    """

    before: np.ndarray
    back: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(pieces: list[bytes], length: int) -> Transform:
        text = np.frombuffer(_END.join(pieces) + _END, np.uint8)
        order = sort_suffixes(text, length)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return Transform(text[order - 2].astype(np.uint16) << 8 | text[order - 1], place[order - 2], order)


def merge_transforms(transforms: list[Transform], last: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffix, interval)``: the suffixes that share their first ``length`` bytes with others.

    ``last`` names, per transform, the suffixes that follow the strings of interest. The merged
    order begins with those, by no byte at all, and every pass moves them two bytes forward
    through the transforms. Suffixes are numbered through all transforms; ``length`` is even.
    """
    shift = np.cumsum([0, *(len(t.back) for t in transforms)])
    before = np.concatenate([t.before for t in transforms])
    back = np.concatenate([t.back + s for t, s in zip(transforms, shift, strict=False)]).astype(np.int32)
    suffix = np.concatenate([x + s for x, s in zip(last, shift, strict=False)]).astype(np.int32)
    interval = np.zeros(len(suffix), np.int32)
    for step in range(length // 2):
        symbol = before[suffix]
        order = np.argsort(symbol, kind="stable")
        symbol, inside, suffix = symbol[order], interval[order], back[suffix[order]]
        new = np.ones(len(suffix) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (inside[1:] != inside[:-1])
        interval = np.cumsum(new[:-1], dtype=np.int32)
        if step % 4 == 3 or step == length // 2 - 1:
            # A common prefix that ends here ends for every longer string as well.
            shared = ~(new[:-1] & new[1:])
            suffix, interval = suffix[shared], interval[shared]
    return suffix, interval


def repeated_windows(doc_id: np.ndarray, start: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``(doc_id, start, windows)``: runs of the pieces' windows that also start in an earlier place."""
    sizes = np.array([len(p) for p in pieces])
    # Stretches around one anchor come together; dealt out, few suffixes of a shard tie.
    count = -(-int(sizes.sum()) // _SHARD_BYTES)
    shards = [np.arange(i, len(pieces), count) for i in range(min(count, len(pieces)))]
    transforms, last, piece, inside = [], [], [], []
    for own in shards:
        merged = Transform.of([pieces[i] for i in own], length)
        begins = np.r_[0, np.cumsum(sizes[own] + 1)[:-1]]
        at = np.searchsorted(begins, merged.starts, "right") - 1
        transforms.append(merged)
        piece.append(own[at])
        inside.append(merged.starts - begins[at])
        last.append(np.flatnonzero(inside[-1] >= length))
    suffix, intervals = merge_transforms(transforms, last, length)
    piece, inside = np.concatenate(piece)[suffix], np.concatenate(inside)[suffix]
    docs, places = doc_id[piece], start[piece] + inside
    order = np.lexsort((places, docs, intervals))
    later = order[1:][np.diff(intervals[order]) == 0]
    docs, places = docs[later], places[later]
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    first = np.flatnonzero(np.r_[True, (np.diff(docs) != 0) | (np.diff(places) != 1)][: len(docs)])
    return docs[first], places[first], np.diff(np.r_[first, len(docs)])


def _merge_pieces(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        table = pa.concat_tables(held)
        columns = repeated_windows(table["doc_id"].to_numpy(), table["start"].to_numpy(), table["piece"].to_pylist(), length)
        return _record(["doc_id", "start", "windows"], list(columns))

    for table in _whole_groups(batches, "route"):
        held.append(table)
        size += table["piece"].nbytes
        if size >= _MERGE_BYTES:
            yield merged()
            held, size = [], 0
    if held:
        yield merged()


def remove_windows(data: bytes, runs: list[dict], length: int) -> tuple[bytes, int]:
    """What is left of ``data`` without the windows, and the number of maximal removed runs."""
    kept, spans, end = [], 0, -1
    for first, windows in sorted((r["start"], r["windows"]) for r in runs):
        if first > end:
            kept.append(data[max(end, 0) : first])
            spans += 1
        end = max(end, first + windows + length - 1)
    return b"".join(kept) + data[max(end, 0) :], spans


def _remove(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for text, runs in zip(b.column("text"), b.column("runs"), strict=True):
            data = (text.as_py() or "").encode()
            kept, spans = remove_windows(data, runs.as_py() or [], length)
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch(
            [b.column("doc_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``documents``.

    A byte goes when a string of ``length`` bytes (even, at least 32) that covers it also starts
    earlier: in a document with a smaller id, or further ahead in the same one. Strings are
    judged on the input and never cross documents, and they may overlap. ``kept`` holds the
    remaining bytes, which can end inside a character. A NULL text counts as empty. Ids are
    expected to be unique; a text without an id is left as it is.
    """
    if length < _GRAM or length % 2:
        raise ValueError(f"length must be even and at least {_GRAM}")
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    stretches = docs.where("doc_id is not null").mapInArrow(partial(_stretches, length), _STRETCHES)
    sifted = stretches.repartition("route").sortWithinPartitions("route").mapInArrow(_sift, f"route bigint, {_RUNS}, repeated boolean")
    sifted = write_and_read_back(sifted, fresh_folder(spark, "repeated_stretches"))

    open_runs = sifted.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("route", "start", "windows")).alias("runs"))
    pieces = docs.join(open_runs, "doc_id").mapInArrow(
        partial(_texts_of, length), "route bigint, doc_id bigint, start bigint, piece binary"
    )
    partial_repeats = pieces.repartition("route").sortWithinPartitions("route").mapInArrow(partial(_merge_pieces, length), _RUNS)
    repeats = sifted.where("repeated").select("doc_id", "start", "windows").unionByName(partial_repeats)
    per_document = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return docs.join(per_document, "doc_id", "left").mapInArrow(
        partial(_remove, length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
    )


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document is left without its repeated 100-byte strings."""
    return remove_repeated_strings(read_documents(spark, folder)).drop("kept")
