"""Url rules and near-duplicate vectors against plain versions."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from tunepulse.llm import embedding_dedup
from tunepulse.llm.embedding_dedup import near_vectors
from tunepulse.llm.url_filter import Rule, judged
from tunepulse.operators.components import components

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "a.example.org", "/en/12/x"), Rule("block", "org", "/")]


def test_longest_rule_decides(spark):
    cases = {
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "block"),
        "HTTPS://A.Example.ORG/en/12/xyz?q#f": ("a.example.org", "/en/12/xyz", "a.example.org/en/12/x", "allow"),
        "http://b.example.org/en/129": ("b.example.org", "/en/129", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.net/?u=http://example.org/es/": ("example.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r[0]: tuple(r)[1:] for r in judged(pages, RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judged(pages.where("false"), RULES).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 24))
    close = np.repeat(base[:6], 40, axis=0) + rng.normal(scale=0.12, size=(240, 24))
    vectors = np.vstack([base, close, base[:3], 7 * base[3:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    reach = near
    while not (reach == (wider := reach.astype(int) @ near > 0)).all():
        reach = wider
    for i in range(len(vectors)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, np.flatnonzero(reach[i])[0])
    for i in range(len(odd)):
        assert tuple(found[1000 + i]) == (1000 + i, 0, 1000 + i, True)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_dense_group_is_linked_in_bounded_memory():
    rng = np.random.default_rng(4)
    group = rng.normal(size=24) + rng.normal(scale=0.25, size=(5000, 24))
    vectors = np.vstack([group, rng.normal(size=(500, 24))])
    copies = rng.integers(1, 4, len(vectors))
    rows = pd.DataFrame({"shard": "24/0", "id": np.arange(len(vectors)), "copies": copies,
                         "embedding": list(vectors)})
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    weights, pairs = near @ copies, int(near.sum())
    tracemalloc.start()
    built = embedding_dedup._build(rows, 0.9)
    asked = pd.concat([built[["shard", "graph"]].assign(id=0), rows.iloc[::2][["shard", "id", "embedding"]]])
    found = pd.concat(embedding_dedup._search(iter([asked]), 0.9))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs > 20_000_000 and peak < 16 * pairs, (pairs, peak)
    links, roots = built["links"].iloc[0], built["roots"].iloc[0]
    assert (links == weights - copies).all()
    assert all(roots[i] == roots[near[i]].min() == roots[near[i]].max() for i in range(len(vectors)))
    assert (found[found["id"] < 5000].groupby("id")["links"].sum().to_numpy() == weights[:5000:2]).all()
    assert not found.duplicated(["id", "root"]).any()


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    assert all(found[i] == 0 for i in range(1, 41)) and all(found[i] == 100 for i in range(101, 160))


def test_graphs_in_several_pieces_and_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(900, 2048))
    vectors = np.vstack([base, base[:100] + rng.normal(scale=0.2, size=(100, 2048))]).astype(np.float32)
    monkeypatch.setattr(embedding_dedup, "PIECE", 100_000)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 300)
    monkeypatch.setattr(embedding_dedup, "SHARD_BYTES", 800_000)
    for kind in ["float", "double"]:
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>")
        found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).collect()}
        assert found == {i: (int(i < 100 or i >= 900), i - 900 if i >= 900 else i) for i in range(1000)}
