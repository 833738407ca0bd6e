"""Factorization machines on made-up texts whose labels follow simple rules."""

import numpy as np
import pytest

from rollcall.llm.factorization import FactorizationMachine
from rollcall.llm.quality import fit_quality, score_quality
from rollcall.llm.toxicity import fit_toxicity, score_toxicity

_SCHEMA = "doc_id bigint, text string, label int, n_chars bigint, score string"


def _filler(rng) -> str:
    return " ".join(f"word{i}" for i in rng.integers(0, 300, 25))


@pytest.fixture(scope="module")
def paired(spark):
    """Label 1 where ``brute`` and ``clan`` stand together; either alone is harmless."""
    rng, rows = np.random.default_rng(4), []
    for i in range(1200):
        extra = ("", " brute", " clan", " brute clan")[i % 4]
        rows.append((i, _filler(rng) + extra, int(i % 4 == 3), 10, "x"))
    return spark.createDataFrame(rows, _SCHEMA)


def test_scores_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(4, 0.3, rng.normal(size=16), rng.normal(size=(16, 3)))
    sizes, places = np.array([3, 0, 5]), rng.integers(0, 16, 8)
    values, expected = rng.random(8), []
    for own in (slice(0, 3), slice(3, 3), slice(3, 8)):
        p, x = places[own], values[own]
        pairs = sum(model.factors[p[i]] @ model.factors[p[j]] * x[i] * x[j] for i in range(len(p)) for j in range(i))
        expected.append(1 / (1 + np.exp(-(0.3 + model.weights[p] @ x + pairs))))
    assert model.scores(places, values, sizes) == pytest.approx(expected)


def test_a_pair_counts_for_more_than_its_two_terms(spark, paired):
    model = fit_toxicity(paired, paired)
    new = [(1, "brute"), (2, "clan"), (3, "brute clan"), (4, "word1 word2")]
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()}
    logits = {i: np.log(s / (1 - s)) for i, s in scores.items()}
    assert scores[3] > 0.5 > max(scores[1], scores[2], scores[4])
    assert logits[3] - logits[4] > logits[1] + logits[2] - 2 * logits[4] > -np.inf


def test_quality_learns_words_structure_and_metadata(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(900):
        text, good, size = _filler(rng), i % 2, int(rng.integers(50, 90))
        if not good:
            text, size = (text + " lorem", text.replace(" ", " | "), text)[i // 2 % 3], (size, size, 5000)[i // 2 % 3]
        rows.append((i, text, good, size, "x"))
    docs = spark.createDataFrame(rows, _SCHEMA)
    model = fit_quality(docs.where("doc_id < 600"), docs, ("n_chars",))
    found = score_quality(docs.where("doc_id >= 600"), model, ("n_chars",)).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in found]) > 0.97
    again = score_quality(docs.where("doc_id >= 600").repartition(7), fit_quality(docs.where("doc_id < 600").repartition(5), docs, ("n_chars",)), ("n_chars",))
    assert sorted(again.collect()) == sorted(found)


@pytest.mark.parametrize("fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)])
def test_odd_rows_and_missing_labels(spark, paired, fit, score):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "brute " * 200_000), (2, "\n\t")], "doc_id bigint, text string")
    rows = score(odd, fit(paired, paired)).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] == 1}) == 1
    assert score(odd.where("false"), fit(paired, paired)).isEmpty()
    only_ones, none = paired.where("label = 1"), paired.where("false")
    assert {round(r["score"], 6) for r in score(odd, fit(paired, only_ones)).collect()} == {1.0}
    assert {round(r["score"], 6) for r in score(odd, fit(none, none)).collect()} == {0.0}
