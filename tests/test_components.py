"""Connected components: chains, hubs and odd links."""

import random

from tessera.operators import components as C


def _labels(spark, links, nodes=None):
    nodes = nodes or sorted({x for pair in links for x in pair if x is not None})
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    e = spark.createDataFrame(links, "a string, b string")
    return {r.node: r.component for r in C.connected_components(n, e).collect()}


def test_long_chain_in_any_name_order_is_one_component(spark, monkeypatch):
    rounds = []
    step = C._hand_over_smaller
    monkeypatch.setattr(C, "_hand_over_smaller", lambda links: rounds.append(1) or step(links))
    names = [f"n{i:05d}" for i in range(5000)]
    assert set(_labels(spark, list(zip(names, names[1:]))).values()) == {names[0]}
    halves = [x for pair in zip(names[:2500], reversed(names[2500:])) for x in pair]
    assert set(_labels(spark, list(zip(halves, halves[1:]))).values()) == {names[0]}
    random.Random(5).shuffle(names)
    assert set(_labels(spark, list(zip(names, names[1:]))).values()) == {"n00000"}
    assert len(rounds) <= 60


def test_hubs_loops_repeats_and_loners(spark):
    links = [("c", x) for x in "abd"] + [("x", "y"), ("y", "x"), ("x", "y"), ("z", "z"), (None, "q")]
    assert _labels(spark, links, list("abcdxyzq")) == {
        "a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z", "q": "q",
    }
    assert _labels(spark, [("k", "k")]) == {"k": "k"}
