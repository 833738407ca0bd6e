"""Each operator against a brute-force version or an exact round trip. All texts are made up."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from rollcall.llm.embedding_dedup import similar_vectors
from rollcall.llm.exact_dedup import CuckooIndex, exact_duplicates
from rollcall.llm.language_scores import cross_entropy_difference
from rollcall.llm.packing import UNIT, Bundles, pack_documents, solve_patterns
from rollcall.llm.sentence_dedup import remove_repeated_spans, sentences
from rollcall.llm.sentencepiece_codec import Vocabulary, decode_documents, encode_documents
from rollcall.llm.simhash_dedup import byte_sets, fingerprint, link_members, simhash_components
from rollcall.llm.suffix_dedup import remove_repeated_strings
from rollcall.llm.token_counts import token_counts
from rollcall.llm.toxicity import fit_toxicity, score_toxicity

_WORDS = "river stone lamp quiet orange seven walks under table green cloud paper".split()


def _prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(_WORDS) + str(rng.integers(50)) + "." * int(rng.random() < 0.15) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared = _prose(1, 80)
    odd = [None, "", " \n\t", "Ünïcode ▂ <|endoftext|>  two  spaces\n", "a" * 700, "one two", _prose(2, 30_000)]
    return [*odd, shared, shared.upper(), _prose(3, 40) + " " + shared + " " + _prose(4, 40), shared + " end", *odd[:4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names clash with those of the results.
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, n int").repartition(3)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_the_largest_id_of_equal_texts_stays(docs, texts):
    same: dict[bytes, list[int]] = {}
    for i, t in enumerate(texts):
        same.setdefault((t or "").encode().lower(), []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in same.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected


def test_the_cuckoo_index_grows_and_deletes():
    index, digests = CuckooIndex(2), [hashlib.sha256(bytes([i, j])).digest() for i in range(20) for j in range(100)]
    for n, d in enumerate(digests):
        index.insert(d, n)
    assert [index.remove(d) for d in digests[::2]] == list(range(0, 2000, 2))
    assert index.remove(digests[0]) is None and len(index) == 1000 and {v for _, v in index} == set(range(1, 2000, 2))


def test_fingerprints_match_a_bitwise_count(docs, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = {i: f"{plain(t):016x}" for i, t in enumerate(texts) if len(t or "") < 10_000}
    rows = {r["doc_id"]: r for r in simhash_components(docs).collect()}
    assert {i: rows[i]["fingerprint"] for i in expected} == expected
    assert len(rows) == len(texts) and rows[8]["component_id"] == 7 and rows[1]["component_id"] == 0


def test_posting_lists_link_like_all_pairs():
    assert all(any(set(s) <= set(c) for s in byte_sets(5, 4)) for c in combinations(range(8), 5))
    rng = np.random.default_rng(5)
    values = np.unique(np.array([sum(1 << int(b) for b in rng.choice(32, 3)) for _ in range(400)], np.uint64))
    links = link_members(values, np.array([len(values)]), np.array([2**64 - 2**32], np.uint64), 3)
    assert len(links) < len(values)
    group = np.arange(len(values))
    for i, j in links:
        assert (int(values[i]) ^ int(values[j])).bit_count() <= 3
        group[group == group[i]] = group[j]
    assert all(group[i] == group[j] for i, j in combinations(range(len(values)), 2) if (int(values[i]) ^ int(values[j])).bit_count() <= 3)


def test_repeated_strings_go_like_in_a_plain_scan(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    rows = remove_repeated_strings(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in rows} == expected


def test_repeated_sentences_go_and_others_stay(spark):
    passage = "The lamp stood on a green table. Nobody had moved it for seven years. Then the river rose again and took it."
    rows = [(1, f"A first opening. {passage}"), (2, f"Something else entirely. {passage} And so it ended here."), (3, None), (4, "No. No.")]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert out[1] == rows[0][1] and out[3] is None and out[4] == "No. No."
    assert "lamp" not in out[2] and "Something else entirely." in out[2] and "And so it ended here." in out[2]


def test_passages_without_sentence_ends_go_too(spark):
    passage = _prose(11, 60).replace(".", "")
    rows = [(1, f"{_prose(12, 30)} {passage} {_prose(13, 30)}"), (2, f"{_prose(14, 30)} {passage} {_prose(15, 30)}"), (3, _prose(16, 90))]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert out[1] == rows[0][1] and out[3] == rows[2][1]
    assert " ".join(passage.split()[16:44]) not in out[2]
    assert out[2].startswith(_prose(14, 30)) and out[2].endswith(_prose(15, 30))


def test_sentences_join_to_the_text(texts):
    assert all("".join(sentences(t)) == (t or "") for t in texts)


def test_token_counts_equal_those_of_whole_texts(docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    expected = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts(docs, _tokenizer("byte_bpe_50k.json")).collect()} == expected


def test_packed_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    rows = pack_documents(docs, _tokenizer("word_bpe_49k.json")).collect()
    for i, t in enumerate(texts):
        own = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert [s for s, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(n for _, n in own) == len(ids)
        for r in rows:
            if r["doc_id"] == i:
                piece = ids[r["start"] : r["start"] + r["length"]]
                assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(piece.tobytes()), len(ids))
    for s in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == s)
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 4096


def test_short_documents_fill_whole_sequences(spark):
    empty = spark.range(4096).selectExpr("id AS doc_id", "'' AS text")
    rows = pack_documents(empty, _tokenizer("word_bpe_49k.json")).collect()
    assert {r["sequence_id"] for r in rows} == {0} and {r["offset"] for r in rows} == set(range(4096))


def test_bundles_are_numbered_without_gaps_and_hold_their_pieces():
    pieces = np.random.default_rng(5).integers(0, 40, 4097)
    pieces[0] = 0
    bundles = Bundles.of(pieces)
    lengths = np.repeat(np.arange(4097), pieces)
    classes, ranks = bundles.place(lengths, np.concatenate([np.arange(n) for n in pieces]))
    tokens = {}
    for bundle, n in zip(zip(classes.tolist(), ranks.tolist(), strict=True), lengths.tolist(), strict=True):
        tokens[bundle] = tokens.get(bundle, 0) + n
    assert all(0 <= c * UNIT - n < UNIT for (c, _), n in tokens.items())
    for c, n in enumerate(bundles.demand(pieces)):
        assert sorted(r for own, r in tokens if own == c) == list(range(n))


def test_patterns_hold_the_demand_in_few_sequences():
    weights, demand = np.array([3, 5, 7, 16]), np.array([1000, 801, 333, 7])
    plan = solve_patterns(weights, demand, 16)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ weights <= 16 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.05 * (weights @ demand) / 16


def test_pieces_have_the_best_total_score_and_decode(docs, texts):
    pieces = {0: ("a", -3.0), 1: ("b", -3.0), 2: ("ab", -4.0), 3: ("ba", -1.0), 4: ("▁", -1.0)}
    assert Vocabulary(pieces, list(range(10, 266))).segment("▁abab") == [4, 0, 3, 1]
    path = _tokenizer("piece_bpe_32k.model")
    back = {r["doc_id"]: r["text"] for r in decode_documents(encode_documents(docs, path), path).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_links_between_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 16))
    vectors = centres[rng.integers(0, 60, 300)] + 0.12 * rng.standard_normal((300, 16))
    vectors[5] = vectors[4]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 0), (303, vectors[0].tolist(), None)]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == 304 and all(found[i] == 0 for i in range(300, 304))
    assert all(found[i] <= linked[i].sum() - 1 for i in range(300))
    assert sum(found.values()) >= 0.9 * (linked.sum() - 300)


def _pairs_among_many(pairs: int, others: int) -> np.ndarray:
    rng = np.random.default_rng(8)
    first = rng.standard_normal((pairs, 24))
    return np.concatenate([first, first + 0.2 * rng.standard_normal(first.shape), rng.standard_normal((others, 24))])


def _links_and_groups(spark, vectors: np.ndarray, **settings) -> tuple[np.ndarray, np.ndarray]:
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    rows = sorted(similar_vectors(table, **settings).collect())
    return np.array([r["n_links"] for r in rows]), np.array([r["component_id"] for r in rows])


def test_isolated_pairs_in_a_large_label_are_found(spark):
    vectors = _pairs_among_many(40, 8_000)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.93
    n_links, groups = _links_and_groups(spark, vectors)
    assert linked.sum() > len(vectors) + 60 and (n_links == linked.sum(1) - 1).all()
    assert (groups[:40][linked[range(40), range(40, 80)]] < 40).all() and (groups[40:80] == groups[:40])[linked[range(40), range(40, 80)]].all()


def test_all_vectors_are_compared_where_lists_do_not_reach_the_recall(spark):
    vectors = _pairs_among_many(600, 1_500)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links, _ = _links_and_groups(spark, vectors, neighbours=1, rounds=0, least_recall=1.0, audit_rows=len(vectors))
    assert (n_links == (units @ units.T >= 0.93).sum(1) - 1).all()


def test_models_learn_from_labels_and_take_odd_texts(spark):
    rows = [(i, _prose(i, 60) + (" vile brute" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    new = spark.createDataFrame([(1, "you vile brute"), (2, "a quiet river"), (3, None)], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["predicted"] for r in score_toxicity(new, fit_toxicity(labelled, labelled)).collect()}
    assert scores == {1: 1, 2: 0, 3: 0}
    good = labelled.where("label = 1").select("doc_id")
    out = cross_entropy_difference(new.unionByName(labelled.select("doc_id", "text")), good)
    first = {r["doc_id"]: r["score"] for r in out.where("n_tokens < 10").collect()}
    assert first[1] > first[2] and first[3] == 0


def test_language_scores_count_every_word_and_bigram(spark):
    # More distinct words than any fixed list of frequent ones would hold.
    texts = [*(" ".join(f"{w}{i * 7 % 900}" for w in _prose(i, 40).split()) for i in range(300)), None, "", "once only"]
    good = set(range(0, 300, 3))
    words = [(t or "").lower().split() for t in texts]
    grams = [Counter([*w, *((a,) for a in ["^", *w][:-1]), *pairwise(["^", *w])]) for w in words]
    counts = [sum((g for i, g in enumerate(grams) if i in chosen), Counter()) for chosen in (good, set(range(len(texts))))]
    distinct = sum(isinstance(k, str) for k in counts[1])
    sizes = [sum(n for k, n in c.items() if isinstance(k, str)) for c in counts]
    assert distinct > 5_000

    def losses(i: int) -> list[float]:
        left = [sizes[0] - len(words[i]) * (i in good), sizes[1] - len(words[i])]
        total = [0.0, 0.0]
        for before, word in pairwise(["^", *words[i]]):
            for m, scale in enumerate(((left[0] + 1) / (left[1] + 1), 1)):
                n, context, both = (counts[m][k] - grams[i][k] * (m == 1 or i in good) for k in (word, (before,), (before, word)))
                prior = scale * distinct / 10
                total[m] -= np.log((both + prior * (n + scale) / (left[m] + scale * distinct)) / (context + prior)) / len(words[i])
        return total

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    out = cross_entropy_difference(table, spark.createDataFrame([(i,) for i in good], "doc_id bigint")).collect()
    found = {r["doc_id"]: (r["target_loss"], r["background_loss"]) for r in out}
    assert len(out) == len(texts) and all(found[i] == pytest.approx(tuple(losses(i))) for i in range(len(texts)))


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    assert exact_duplicates(none).isEmpty() and simhash_components(none).isEmpty() and remove_repeated_spans(none).isEmpty()
    assert pack_documents(none, _tokenizer("word_bpe_49k.json")).isEmpty() and remove_repeated_strings(none).isEmpty()
