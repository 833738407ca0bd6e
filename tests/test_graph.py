"""Connected components against a union-find over the same small graphs."""

from rollcall.operators.graph import connected_components


def _union_find_components(labels, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        parent[find(a)] = find(b)
    nodes = set(labels) | {n for e in edges for n in e if n is not None and all(x is not None for x in e)}
    best = {}
    for n in nodes:
        lab = labels.get(n)
        r = find(n)
        if lab is not None and (best.get(r) is None or lab < best[r]):
            best[r] = lab
        best.setdefault(r, None)
    return {n: best[find(n)] for n in nodes}


def _run(spark, labels, edges):
    nodes = spark.createDataFrame(list(labels.items()), "node string, label string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return {r.node: r.component for r in connected_components(nodes, e).collect()}


def test_long_path_hub_and_odd_edges(spark):
    path = [f"p{i:03d}" for i in range(120)]
    labels = {n: n.upper() for n in path}
    edges = list(zip(path, path[1:]))
    # A hub without a label joins a star of labelled leaves to one node of the path.
    leaves = [f"leaf{i}" for i in range(30)]
    labels.update({x: x for x in leaves})
    edges += [("hub", x) for x in leaves] + [("hub", "p060")]
    # A component whose only labels are NULL, isolated nodes, a self-loop, repeats and NULLs.
    edges += [("u1", "u2"), ("u2", "u3"), ("u2", "u1"), ("u3", "u3"), ("solo", "solo"), (None, "p000"), ("p001", None)]
    labels.update({"iso": "ISO", "u1": None, "solo": "SOLO", "x": "b", "y": "a"})
    edges += [("x", "y"), ("x", "y")]
    got = _run(spark, labels, edges)
    assert got == _union_find_components(labels, edges)
    assert got["hub"] == "P000" and got["leaf7"] == "P000" and got["p119"] == "P000" and got["u3"] is None and got["x"] == "a"


def test_repeated_node_rows_take_the_smallest_label(spark):
    nodes = spark.createDataFrame([("a", "z"), ("a", "m"), ("b", None)], "node string, label string")
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "m", "b": "m"}


def test_long_path_converges_in_few_rounds(spark):
    # Label propagation would need one round per hop (999 here); contraction needs far fewer.
    path = [f"n{i:04d}" for i in range(1000)]
    nodes = spark.createDataFrame([(n, n) for n in path], "node string, label string")
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src string, dst string")
    got = connected_components(nodes, edges, max_rounds=30).collect()
    assert len(got) == 1000 and {r.component for r in got} == {"n0000"}
