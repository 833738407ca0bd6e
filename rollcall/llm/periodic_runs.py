"""Detection of periodic runs: stretches of words that repeat with a fixed period.

A run of period p is the same as a maximal pair: two equal stretches p words apart, at least p
words long, that differ in the word before them and in the word after them. Maximal pairs come
from the tree of longest common prefixes. The suffixes of a text are sorted by their words, and
the intervals of suffixes that share a prefix are joined from the deepest upwards. Where two
intervals join, the length of the shared prefix is known, so a pair found there needs no
extension to either side.

An interval keeps its places in text order, so that the places after the same left word lie in
lists side by side, and only the ends of two lists can pair up. Nearer places would otherwise give
the stretch a shorter period. Each place thus meets at most two others when intervals join, and a
text costs n log n steps however often its words repeat.

Sorting starts from stretches of half the least run length. Most of them occur once in a text and
belong to no run, so that only the others are sorted further.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts are handled together up to this many words; a longer text is handled alone.
_CHUNK_WORDS = 1 << 19
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Numbers(dict):
    """Numbers words from 1 in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of the pairs in their order; equal pairs share a rank."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.append(values[by:], np.zeros(by, values.dtype))[: len(values)] if by else values


def _gram_ranks(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Ranks of ``size`` words from each place on, within the place's text."""
    ranks, known = words, 1
    while known < size:
        step = min(known, size - known)
        ranks, known = _pair_ranks(ranks, _ahead(ranks, step)), known + step
    return _pair_ranks(text, ranks)


def repeated_suffixes(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` words occur again in the same text, in the order of their
    suffixes, and how many words each suffix shares with the one before it (0: under ``least``).

    ``words`` holds a 0 before the first text and after every text.
    """
    n = len(words)
    _, at, sizes = np.unique(_gram_ranks(words, text, least), return_inverse=True, return_counts=True)
    ranks = (np.cumsum(sizes) - sizes)[at]
    places = open_places = np.flatnonzero(sizes[at] > 1)
    levels, known = [(least, ranks)], least
    while len(open_places):
        # Equal stretches end before their text does, so the place after them exists.
        keys, at, sizes = np.unique(
            ranks[open_places] * n + ranks[open_places + known], return_inverse=True, return_counts=True
        )
        group, before = keys // n, np.cumsum(sizes) - sizes
        ranks = ranks.copy()
        ranks[open_places] = (group + before - before[np.searchsorted(group, group)])[at]
        open_places, known = open_places[sizes[at] > 1], 2 * known
        levels.append((known, ranks))

    places = places[np.argsort(ranks[places])]
    one, other = places[:-1], places[1:]
    shared = np.zeros(len(one), np.int64)
    for length, level in reversed(levels):
        shared += length * (level[one + shared] == level[other + shared])
    alike = shared >= least
    for _ in range(least - 1):
        alike &= words[one + shared] == words[other + shared]
        shared += alike
    return places, np.r_[0, np.where(shared >= least, shared, 0)][: len(places)]


def near_maximal_pairs(places: list[int], shared: list[int], words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(place, distance, common words)`` of maximal pairs no farther apart than they are long."""
    open_intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip([*places, -1], [*shared, -1], strict=True):
        while open_intervals and open_intervals[-1][0] > max(depth, 0):
            common, later = open_intervals.pop()
            outer, earlier = open_intervals.pop()
            few, many = (later, earlier) if len(later) <= len(earlier) else (earlier, later)
            for p in few:
                at = bisect(many, p)
                for q in many[max(at - 1, 0) : at + 1]:
                    if abs(p - q) <= common and words[p - 1] != words[q - 1]:
                        yield min(p, q), abs(p - q), common
            for p in few:
                insort(many, p)
            open_intervals.append((outer, many))
        if depth == 0:
            open_intervals.clear()
        open_intervals.append((depth, [place]))


def find_runs(texts: list[list[int]], min_words: int = 12) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs of each text, given as positive word numbers."""
    lengths = np.array([len(t) for t in texts], np.int64)
    words = np.zeros(int(lengths.sum()) + len(texts) + 1, np.int64)
    text = np.repeat(np.arange(len(texts) + 1), np.r_[1, lengths + 1])
    firsts = np.cumsum(lengths + 1) - lengths
    for first, own in zip(firsts.tolist(), texts, strict=True):
        words[first : first + len(own)] = own
    places, shared = repeated_suffixes(words, text, max(-(-min_words // 2), 1))
    periods: dict[tuple[int, int], int] = {}
    for start, period, common in near_maximal_pairs(places.tolist(), shared.tolist(), words.tolist()):
        if period + common >= min_words:
            run = start, period + common
            periods[run] = min(period, periods.get(run, period))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in sorted(periods.items(), key=lambda r: (r[0][0], r[1])):
        own = int(text[start]) - 1
        runs[own].append((start - int(firsts[own]), length, period))
    return runs


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those after the first period of a run."""
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``documents(doc_id, text)``.

    Words are what stands between ASCII white space. A run is a stretch of at least
    ``min_words`` words and two periods, whose words a smallest period apart are equal and which no
    neighbouring word prolongs; runs are ordered by start, then period. ``collapsed`` is the text
    with only the first period of every run. A NULL or blank text has no words, no runs and an
    empty ``collapsed``; rows that share an id are judged one by one; other columns are ignored.
    An empty table gives an empty result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def found(ids: list, texts: list[list[bytes]], numbers: _Numbers, id_type: pa.DataType) -> pa.RecordBatch:
        runs = find_runs([[numbers[w] for w in t] for t in texts], min_words)
        columns = {
            "doc_id": pa.array(ids, id_type),
            "n_words": pa.array([len(t) for t in texts], pa.int64()),
            "runs": pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], _RUNS),
            "collapsed": pa.array([_collapsed(t, r) for t, r in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string()),
        }
        return pa.record_batch(list(columns.values()), names=list(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(b.column("doc_id"), b.column("text").cast(pa.binary()), strict=True):
                words = (text.as_py() or b"").split()
                if texts and size + len(words) > _CHUNK_WORDS:
                    yield found(ids, texts, _Numbers(), b.column("doc_id").type)
                    ids, texts, size = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                size += len(words)
            if texts:
                yield found(ids, texts, _Numbers(), b.column("doc_id").type)

    schema = f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(search, schema)
