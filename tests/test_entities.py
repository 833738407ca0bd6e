"""Clusters, similarity pairs and sketches against brute-force versions computed in plain
Python on the small tables."""

import math
from collections import defaultdict

import pytest

from rollcall.plans import jobs
from tests.oracle import duck_rows

BASE_KEY = "lower(split_part(name, ' (', 1))"


class UnionFind:
    def __init__(self, items):
        self.parent = {x: x for x in items}

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _expected_clusters(keys, edges):
    uf = UnionFind(keys)
    for a, b in edges:
        uf.union(a, b)
    groups = defaultdict(list)
    for k in keys:
        groups[uf.find(k)].append(k)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def _edit_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_name_clusters_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    _, keys = duck_rows(folder, f"""
        SELECT DISTINCT {BASE_KEY} FROM (SELECT name FROM character_info UNION ALL SELECT name FROM dc_data
        UNION ALL SELECT name FROM marvel_data UNION ALL SELECT name FROM hero_abilities) WHERE name IS NOT NULL""")
    _, pairs = duck_rows(folder, f"""SELECT DISTINCT real_name, {BASE_KEY} FROM hero_abilities
        WHERE real_name IS NOT NULL AND real_name <> '-' AND name IS NOT NULL""")
    by_real = defaultdict(list)
    for real, key in pairs:
        by_real[real].append(key)
    edges = [(ks[0], k) for ks in by_real.values() for k in ks[1:]]
    expected = _expected_clusters([k[0] for k in keys], edges)
    got = {r.name_key: (r.cluster, r.cluster_size) for r in jobs.name_clusters(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fuzzy_name_clusters_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    _, keys = duck_rows(folder, f"""SELECT DISTINCT {BASE_KEY} FROM (SELECT name FROM character_info
        UNION ALL SELECT name FROM hero_abilities) WHERE name IS NOT NULL""")
    keys = [k[0] for k in keys]
    edges = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if _edit_one(a, b)]
    assert edges, "the small tables hold names one edit apart"
    expected = _expected_clusters(keys, edges)
    got = {r.name_key: (r.cluster, r.cluster_size) for r in jobs.fuzzy_name_clusters(spark, folder).collect()}
    assert got == expected


def test_fuzzy_links_cover_insertions_substitutions_and_code_points(spark):
    from rollcall.operators.similarity import edit_distance_one_links

    # Made-up names: substitution, insertion, a non-ASCII code point, a transposition (two edits).
    names = spark.createDataFrame([("abc",), ("abd",), ("abcd",), ("ëbc",), ("bac",), ("",), ("a",)], "name string")
    direct, hubs = edit_distance_one_links(names)
    links = {tuple(sorted((r.src, r.dst))) for r in direct.collect()}
    by_hub = defaultdict(set)
    for r in hubs.collect():
        by_hub[r.hub].add(r.name)
    for members in by_hub.values():
        for a in members:
            for b in members:
                if a < b:
                    links.add((a, b))
    expected = {tuple(sorted((a, b))) for a in ["abc", "abd", "abcd", "ëbc", "bac", "", "a"]
                for b in ["abc", "abd", "abcd", "ëbc", "bac", "", "a"] if a < b and _edit_one(a, b)}
    assert links == expected


def _trigrams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicate_names_are_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    _, names = duck_rows(folder, "SELECT DISTINCT lower(name) FROM character_info WHERE name IS NOT NULL")
    names = sorted(n[0] for n in names if len(n[0]) >= 3)
    grams = {n: _trigrams(n) for n in names}
    expected = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            inter = len(grams[a] & grams[b])
            union = len(grams[a] | grams[b])
            if 5 * inter >= 4 * union:
                expected[(a, b)] = inter / union
    got = {(r.name_a, r.name_b): r.similarity for r in jobs.near_duplicate_names(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(folder, f"""SELECT p, count(*), count(DISTINCT {BASE_KEY}) FROM
        (SELECT 'DC Comics' AS p, name FROM dc_data UNION ALL SELECT 'Marvel Comics', name FROM marvel_data) GROUP BY p""")
    got = {r.publisher: (r.n_rows, r.n_names_est) for r in jobs.approx_distinct_characters(spark, folder).collect()}
    for p, n, d in exact:
        assert got[p][0] == n
        assert abs(got[p][1] - d) <= 0.05 * d


def test_approx_quantiles_within_rank_error(spark, odd):
    _, rows = duck_rows(odd, """SELECT publisher, sum(appearances) AS s FROM
        (SELECT 'DC Comics' AS publisher, split_part(name, ' (', 1) AS c, appearances FROM dc_data
         UNION ALL SELECT 'Marvel Comics', split_part(name, ' (', 1), appearances FROM marvel_data)
        GROUP BY publisher, c HAVING sum(appearances) IS NOT NULL""")
    values = defaultdict(list)
    for p, s in rows:
        values[p].append(int(s))
    got = {r.publisher: r for r in jobs.approx_appearance_quantiles(spark, odd).collect()}
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[p], col)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_powers_within_bounds(spark, odd):
    _, exact = duck_rows(odd, """SELECT replace(substr(e, 2, length(e) - 2), '''', '') AS p, count(*) FROM
        (SELECT unnest(regexp_extract_all(superpowers, '''[^'']*''|"[^"]*"', 0)) AS e FROM hero_abilities) GROUP BY 1""")
    counts = dict(exact)
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.superpower: r.count_est for r in jobs.approx_top_powers(spark, odd).collect()}
    assert len(got) == 10
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
    for p, c in counts.items():
        if c > tenth + 0.002 * total:
            assert p in got


def test_two_sided_jaccard_join_is_exact(spark, odd):
    from rollcall.operators.similarity import jaccard_join

    _, left = duck_rows(odd, "SELECT DISTINCT lower(name) FROM character_info WHERE name IS NOT NULL")
    _, right = duck_rows(odd, "SELECT DISTINCT lower(split_part(name, ' (', 1)) FROM hero_abilities")
    left = sorted(x[0] for x in left)
    right = sorted(x[0] for x in right)
    ldf = spark.createDataFrame([(i, t) for i, t in enumerate(left)], "id long, text string")
    rdf = spark.createDataFrame([(i, t) for i, t in enumerate(right)], "id long, text string")
    got = {(left[r.left_id], right[r.right_id]) for r in jaccard_join(ldf, rdf, 0.6).collect()}
    grams_r = {b: _trigrams(b) for b in right}
    expected = set()
    for a in left:
        ga = _trigrams(a)
        if not ga:
            continue
        for b, gb in grams_r.items():
            if gb and 5 * len(ga & gb) >= 3 * len(ga | gb):
                expected.add((a, b))
    assert got == expected


def _brute_jaccard(a, b, num, den):
    ga, gb = _trigrams(a), _trigrams(b)
    return bool(ga) and bool(gb) and den * len(ga & gb) >= num * len(ga | gb)


def test_blocked_jaccard_join_matches_brute_force(spark):
    from rollcall.operators.similarity import jaccard_join

    # Small made-up rows: near spellings across and within blocks, short and empty text,
    # a NULL block, and text repeated under different ids.
    left = [
        (1, "spider man", "A"), (2, "spider-man", "A"), (3, "spiderman", "B"), (4, "iron man", "A"),
        (5, "ab", "A"), (6, "", "A"), (7, "spider man", None), (8, "batman", "B"), (9, "bat man", "B"),
        (10, "spider man", "A"),
    ]
    right = [
        (1, "spider man", "A"), (2, "spidey man", "A"), (3, "spider man", "B"), (4, "iron mans", "A"),
        (5, "abc", "A"), (6, "batmen", "B"), (7, "bat man", None), (8, "the bat man", "B"),
    ]
    ldf = spark.createDataFrame(left, "id long, text string, blk string")
    rdf = spark.createDataFrame(right, "id long, text string, blk string")
    for num, den in ((1, 2), (3, 5), (4, 5)):
        got = {(r.left_id, r.right_id) for r in jaccard_join(ldf, rdf, num / den, block="blk").collect()}
        expected = {
            (li, ri)
            for li, lt, lb in left
            for ri, rt, rb in right
            if lb is not None and lb == rb and _brute_jaccard(lt, rt, num, den)
        }
        assert got == expected


def test_jaccard_self_join_matches_brute_force_at_low_threshold(spark, odd):
    from rollcall.operators.similarity import jaccard_self_join

    _, rows = duck_rows(odd, "SELECT DISTINCT lower(name) FROM character_info WHERE name IS NOT NULL")
    names = sorted({x[0] for x in rows})
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name_a, r.name_b) for r in jaccard_self_join(df, 0.5).collect()}
    expected = {(a, b) for i, a in enumerate(names) for b in names[i + 1:] if _brute_jaccard(a, b, 1, 2)}
    assert got == expected


def test_candidates_of_a_similarity_join_are_never_broadcast(spark, capsys):
    from rollcall.operators.similarity import jaccard_self_join

    names = spark.range(9).selectExpr("concat('a longer name ', id) name")
    jaccard_self_join(names).explain()
    joined = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    # Only the frequencies of trigrams may be.
    assert any("SortMergeJoin" in line for line in joined)
    assert all("[tok#" in line for line in joined if "Broadcast" in line)
