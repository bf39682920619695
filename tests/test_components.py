import random

from postscope.operators.components import connected_components


def test_paths_stars_and_loose_nodes(spark):
    rng = random.Random(1)
    names = [f"n{i:04d}" for i in range(1000)]
    rng.shuffle(names)
    path = list(zip(names, names[1:]))
    star = [("hub", f"leaf{i}") for i in range(3000)]
    edges = path + star + [("x", "x"), ("y", None), (None, None), ("z", "zz"), ("zz", "z")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    want = {n: "n0000" for n in names} | {f"leaf{i}": "hub" for i in range(3000)} | {"hub": "hub", "x": "x", "z": "z", "zz": "z"}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
