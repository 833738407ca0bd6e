"""Periodic runs against a check of every period at every place. All texts are made up."""

import numpy as np
import pytest

from rollcall.llm.periodic_runs import find_runs, periodic_runs


def _plain_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, 2 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [1, 2, 5, 12])
def test_runs_match_a_check_of_every_period(least):
    rng = np.random.default_rng(least)
    texts = [rng.integers(1, 1 + rng.integers(1, 4), rng.integers(0, 60)).tolist() for _ in range(400)]
    texts += [[1] * 200, ([1, 2, 3] * 40)[:100] + [9] + [1, 2, 3] * 30, ([1, 1, 2] * 9 + [3]) * 5, []]
    assert find_runs(texts, least) == [_plain_runs(t, least) for t in texts]


def test_long_texts_of_one_word_or_one_line_are_quick():
    line = [1, 2, 3, 4, 5, 6, 7]
    texts = [[1] * 300_000, [w for i in range(30_000) for w in (*line, 10 + i)]]
    assert find_runs(texts) == [[(0, 300_000, 1)], []]


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [
        (1, "start " + "ab cd\n" * 9 + " end", "x"),
        (1, "one\ttwo", None),
        (2, None, "x"),
        (3, " \n", "x"),
        (None, "é\u00a0é " * 12, "x"),
        (4, "w" * 50_000 + " " + "v " * 40_000, "x"),
    ]
    # A column with the name of a result.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    out = {(r["doc_id"], r["n_words"]): ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()}
    assert out == {
        (1, 20): ([(1, 18, 2)], "start ab cd end"),
        (1, 2): ([], "one two"),
        (2, 0): ([], ""),
        (3, 0): ([], ""),
        (None, 12): ([(0, 12, 1)], "é\u00a0é"),
        (4, 40_001): ([(1, 40_000, 1)], "w" * 50_000 + " v"),
    }
    assert periodic_runs(docs.where("false")).isEmpty()
