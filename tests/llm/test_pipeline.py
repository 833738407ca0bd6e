"""What every stage of the corpus pipeline keeps, on made-up documents."""

import numpy as np
import pytest

import corpus_pipeline

_SCHEMA = "doc_id bigint, text string, n_chars bigint, cut_id string, kept_id string, label int"


def _prose(seed: int, words: int) -> str:
    return " ".join(f"w{i}." if i % 9 == 0 else f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, passage = str(tmp_path_factory.mktemp("corpus")), _prose(900, 80)
    texts = {i: _prose(i, 60) + (" vile brute" if i % 5 == 0 else "") for i in range(400)}
    texts |= {
        500: _prose(501, 120), 501: _prose(501, 120),
        502: _prose(502, 900), 503: _prose(502, 900) + " end",
        504: f"{_prose(504, 40)}\n{passage}\n{_prose(505, 40)}", 505: f"{_prose(506, 40)}\n{passage}\n{_prose(507, 40)}",
        506: None, 507: "",
    }
    # Columns whose names clash with those that the stages add.
    rows = [(i, t, len(t or ""), "x", "y", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, _SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_takes_its_part(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), _SCHEMA)
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    harmless = {i for i in range(400) if i % 5}
    assert set(kept["toxicity"]) == harmless | set(range(500, 508))
    assert set(kept["toxicity"]) - set(kept["exact copies"]) == {500, 506}
    gone = set(kept["exact copies"]) - set(kept["near copies"])
    assert len(gone & {502, 503}) == 1 and not gone & harmless
    last = kept["repeated passages"]
    assert set(last) == set(kept["near copies"]) and len(last[505]) < 0.7 * len(kept["near copies"][505])
    assert all(last[i] == kept["near copies"][i] for i in last if i != 505)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(last)


def test_an_empty_corpus_passes_through(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
