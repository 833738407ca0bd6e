"""Factorization machines over hashed terms, shared by the text classifiers.

A row is a set of terms with values. Terms are hashed to a fixed number of places, so every term
of the corpus reaches the model, however large the vocabulary is. The machine has a weight and a
short vector per place; the product of two vectors weighs the pair. All pairs of a row are
summed in linear time, since their sum is half the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered by a task with their places; beyond that they are hashed anew.
_REMEMBERED = 300_000
#: Terms that are scored together.
_SCORED_TERMS = 1 << 20

#: The terms of a row as places and values, from the values of its columns.
Terms = Callable[["Places", tuple], tuple[list[int], float, list[int]]]


@dataclass(frozen=True)
class Training:
    """How a machine is fitted.

    Rows are visited ``row_visits`` times in all, so many rows are passed over less often.
    ``decay`` draws weights that little speaks for towards 0. With ``clear_deviations``, a term
    counts for less the fewer deviations lie between its shares of rows with either label.
    """

    factor_size: int = 4
    row_visits: int = 30_000
    least_epochs: int = 3
    most_epochs: int = 20
    rows_per_step: int = 64
    clear_deviations: float = 0.0
    rate: float = 0.3
    decay: float = 1e-5
    first_spread: float = 0.05


class Places(dict):
    """Places of terms among ``2 ** bits``; holds a bounded number of them."""

    def __init__(self, bits: int):
        super().__init__()
        self._mask = (1 << bits) - 1

    def __missing__(self, term: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        place = self[term] = xxhash.xxh3_64_intdigest(term) & self._mask
        return place


@dataclass(frozen=True)
class FactorizationMachine:
    bits: int
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, places: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row; rows lie end to end with ``sizes`` terms each."""
        logits = np.full(len(sizes), self.bias)
        filled = np.flatnonzero(sizes)
        if len(filled):
            starts = (np.cumsum(sizes) - sizes)[filled]
            own = self.factors[places] * values[:, None]
            pairs = np.add.reduceat(own, starts) ** 2 - np.add.reduceat(own**2, starts)
            logits[filled] += np.add.reduceat(self.weights[places] * values, starts) + 0.5 * pairs.sum(1)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def sampled_rows(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``documents`` joined to at most ``max_rows`` of ``labels(doc_id, label)``.

    The rows are drawn by a hash of their ids before any text is read, so only ids and labels
    are sent to the tasks that read the texts.
    """
    known = labels.where(F.col("label").isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("double"))
    drawn = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows)
    return documents.drop("label").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")


def _separation(places: np.ndarray, sizes: np.ndarray, labels: np.ndarray, size: int, full: float) -> np.ndarray:
    """From 0 to 1, how clearly the presence of a term at each place tells the labels apart.

    Places whose shares of rows differ by ``full`` deviations or more get 1, others the square of
    their part of it.
    """
    row_labels = np.repeat(labels, sizes)
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    with_one, with_zero = (np.bincount(places, x, size) for x in (row_labels, 1 - row_labels))
    share = np.clip((with_one + with_zero + 1) / (len(labels) + 2), 0, 1 - 1 / (len(labels) + 2))
    deviation = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    return np.minimum(1, ((with_one / ones - with_zero / zeros) / deviation / full) ** 2)


def train_machine(places: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray, bits: int, settings: Training) -> FactorizationMachine:
    """Fits a machine by adaptive gradient steps over small groups of rows, in their given order."""
    size, share = 1 << bits, np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    scale = np.ones(size)
    if settings.clear_deviations:
        scale = _separation(places, sizes, labels, size, settings.clear_deviations)
    # One table: the first column holds the weights, the others the vectors.
    table = np.random.default_rng(7).normal(0, settings.first_spread, (size, settings.factor_size + 1))
    table[:, 0] = 0
    seen, ends = np.full(table.shape, 1e-8), np.cumsum(sizes)
    number = np.zeros(size, np.int64)
    epochs = min(max(settings.row_visits // len(sizes), settings.least_epochs), settings.most_epochs)
    for first in [*range(0, len(sizes), settings.rows_per_step)] * epochs:
        rows = slice(first, first + settings.rows_per_step)
        own = slice(ends[first] - sizes[first], ends[rows][-1])
        n, at = len(sizes[rows]), np.repeat(np.arange(len(sizes[rows])), sizes[rows])
        x = (values[own] * scale[places[own]])[:, None]
        number[places[own]] = 1
        distinct = np.flatnonzero(number)
        number[distinct] = np.arange(len(distinct))
        place = number[places[own]]
        number[distinct] = 0

        held = table[distinct]
        scaled = held[place] * x
        totals = np.stack([np.bincount(at, c, n) for c in scaled.T], 1)
        pairs = 0.5 * ((totals[:, 1:] ** 2).sum(1) - np.bincount(at, (scaled[:, 1:] ** 2).sum(1), n))
        miss = 1 / (1 + np.exp(-np.clip(bias + totals[:, 0] + pairs, -30, 30))) - labels[rows]
        totals[:, 0] = 1
        scaled[:, 0] = 0
        slope = (totals[at] - scaled) * (miss[at, None] * x)
        step = np.stack([np.bincount(place, c, len(distinct)) for c in slope.T], 1) / n + settings.decay * held
        seen[distinct] += step**2
        table[distinct] = held - settings.rate * step / np.sqrt(seen[distinct])
        bias -= settings.rate * float(miss.mean())
    table *= scale[:, None]
    return FactorizationMachine(bits, bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def _constant_machine(bits: int, ones: float, rows: int) -> FactorizationMachine:
    share = min(max(ones / max(rows, 1), 1e-9), 1 - 1e-9)
    return FactorizationMachine(bits, float(np.log(share / (1 - share))), np.zeros(1 << bits, np.float32), np.zeros((1 << bits, 1), np.float32))


def fit_machine(rows: DataFrame, columns: tuple[str, ...], terms: Terms, bits: int, settings: Training) -> FactorizationMachine:
    """Learns from ``rows`` with a ``doc_id``, ``columns`` and a ``label`` of 0 or 1.

    The rows become terms where they lie; one task then fits the machine, so their number must be
    bounded. Without both labels the machine gives every row the share of label 1, or 0
    without rows.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Places(bits)
        for b in batches:
            own = [terms(known, row) for row in zip(*(b.column(c).to_pylist() for c in columns), strict=True)]
            places, values, sizes = _laid_out(own)
            cuts = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            arrays = [b.column("turn"), b.column("label"), *(pa.ListArray.from_arrays(cuts, pa.array(v)) for v in (places, values))]
            yield pa.record_batch(arrays, names=["turn", "label", "places", "amounts"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("label", pa.float64()), ("places", pa.list_(pa.int32())), ("amounts", pa.list_(pa.float32()))]))
        labels = table["label"].to_numpy()
        if 0 < labels.sum() < len(labels):
            places, amounts = (table[c].combine_chunks() for c in ("places", "amounts"))
            sizes = places.value_lengths().to_numpy().astype(np.int64)
            model = train_machine(places.flatten().to_numpy(), amounts.flatten().to_numpy(), sizes, labels, bits, settings)
        else:
            model = _constant_machine(bits, labels.sum(), len(labels))
        arrays = [pa.array([model.bias]), pa.array([model.weights.tobytes()]), pa.array([model.factors.tobytes()])]
        yield pa.record_batch(arrays, names=["bias", "weights", "factors"])

    turn = F.xxhash64("doc_id").alias("turn")
    placed = rows.select(turn, "label", *columns).mapInArrow(place, "turn bigint, label double, places array<int>, amounts array<float>")
    ordered = placed.repartition(1).sortWithinPartitions("turn", "label", "places").select("label", "places", "amounts")
    fitted = ordered.mapInArrow(train, "bias double, weights binary, factors binary").collect()
    if not fitted:
        return _constant_machine(bits, 0, 0)
    fitted = fitted[0]
    weights, factors = (np.frombuffer(fitted[c], np.float32) for c in ("weights", "factors"))
    return FactorizationMachine(bits, fitted["bias"], weights, factors.reshape(len(weights), -1))


def _laid_out(rows: list[tuple[list[int], float, list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and values of all rows end to end, and the number of terms of each row."""
    sizes = np.array([len(w) + len(o) for w, _, o in rows], np.int64)
    places = np.fromiter(chain.from_iterable(chain(w, o) for w, _, o in rows), np.int32, int(sizes.sum()))
    repeats = np.array([n for w, _, o in rows for n in (len(w), len(o))], np.int64)
    return places, np.repeat(np.array([v for _, value, _ in rows for v in (value, 1.0)], np.float32), repeats), sizes


def score_rows(documents: DataFrame, columns: tuple[str, ...], terms: Terms, model: FactorizationMachine, threshold: float) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Places(model.bits)
        for b in batches:
            found, held, scores = [], 0, []
            rows = zip(*(b.column(c) for c in columns), strict=True)
            for i, row in enumerate(rows, 1):
                found.append(terms(known, tuple(v.as_py() for v in row)))
                held += len(found[-1][0])
                if held >= _SCORED_TERMS or i == b.num_rows:
                    scores.append(model.scores(*_laid_out(found)))
                    found, held = [], 0
            result = np.concatenate(scores) if scores else np.zeros(0)
            arrays = [b.column("doc_id"), pa.array(result), pa.array((result >= threshold).astype(np.int32))]
            yield pa.record_batch(arrays, names=["doc_id", "score", "predicted"])

    return documents.select("doc_id", *columns).mapInArrow(score, f"doc_id {kind}, score double, predicted int")
