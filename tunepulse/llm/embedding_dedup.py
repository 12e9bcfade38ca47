"""Near-duplicate vectors: small-world graphs per shard, audited searches, union of components."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tunepulse.llm.components import local_roots
from tunepulse.llm.hnsw import Graph
from tunepulse.operators.components import components
from tunepulse.session import saved

#: Shards at least; more are used when one would hold over SHARD_ROWS vectors or SHARD_BYTES of them.
SHARDS = 8
SHARD_ROWS = 100_000
SHARD_BYTES = 256_000_000
#: Queries that one task streams past a graph: about as many as a shard has vectors,
#: so the graphs add no more to the data moved than the queries themselves.
BLOCK_ROWS = 100_000
#: Bytes of a graph in one row; a graph travels as several.
PIECE = 32_000_000
#: First beam width; vectors per block whose links are counted by brute force;
#: the share of those links that a search must find.
BEAM = 48
AUDIT = 100
RECALL = 0.995
#: Cosines, and so pairs, that a task holds at once.
HELD = 1_000_000
#: Single precision may miss a cosine by this much.
SLACK = 1e-5

#: Query numbers and vector numbers; pairs also have their cosines.
Links = tuple[np.ndarray, np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def exact_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosines of paired rows in double precision."""
    left, right = left.astype(np.float64), right.astype(np.float64)
    return np.einsum("nd,nd->n", left, right) / np.sqrt(
        np.einsum("nd,nd->n", left, left) * np.einsum("nd,nd->n", right, right))


def _unit(vectors: np.ndarray) -> np.ndarray:
    unit = np.empty(vectors.shape, np.float32)
    for at in range(0, len(vectors), 4096):
        wide = vectors[at:at + 4096].astype(np.float64)
        wide /= np.abs(wide).max(axis=1, keepdims=True)
        unit[at:at + 4096] = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    return unit


def _all_close(graph: Graph, queries: np.ndarray, least: float) -> Iterator[Pairs]:
    """Pairs found by comparing with the whole shard, a few queries at a time."""
    step = max(1, HELD // max(1, len(graph.vectors)))
    for at in range(0, len(queries), step):
        near = queries[at:at + step] @ graph.vectors.T
        query, vector = np.nonzero(near >= least)
        yield query + at, vector, near[query, vector]


def _beam(graph: Graph, queries: np.ndarray, least: float) -> int:
    """The beam at which audited queries find enough of the links that brute force finds for them.

    A query whose beam holds nothing but links is left out: it is compared with
    the whole shard anyway.
    """
    size, beam = len(graph.vectors), BEAM
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDIT).astype(int))
    probes = np.vstack([queries[audited], graph.vectors[np.unique(
        np.linspace(0, size - 1, AUDIT).astype(int))]])
    truth = np.zeros(len(probes), int)
    for query, _, _ in _all_close(graph, probes, least):
        truth += np.bincount(query, minlength=len(probes))
    while beam < size:
        hits = (graph.search(probes, beam)[1] >= least).sum(axis=1)
        open_ended = hits == beam
        if hits[~open_ended].sum() >= RECALL * truth[~open_ended].sum():
            break
        beam *= 2
    return beam


def _verified(query_rows: np.ndarray, rows: np.ndarray, pairs: Pairs, least: float) -> Links:
    """The pairs that are links; double precision decides where single precision cannot."""
    query, vector, near = pairs
    kept = near >= least + SLACK
    unsure = np.flatnonzero(~kept)
    for at in range(0, len(unsure), 200_000):
        part = unsure[at:at + 200_000]
        kept[part] = exact_cosines(query_rows[query[part]], rows[vector[part]]) >= least
    return query[kept], vector[kept]


def close_pairs(graph: Graph, rows: np.ndarray, query_rows: np.ndarray,
                least: float) -> tuple[Links, np.ndarray, Iterator[Links]]:
    """Links (query, vector) of the graph's ``rows``: few per query, then the crowded queries' in chunks.

    A query that finds ``BEAM`` links or more is crowded: it may have more than
    its beam holds, so it is compared with the whole shard.  Its links come
    complete, in chunks of at most about ``HELD`` pairs, because a dense group
    has as many pairs as the square of its size.
    """
    queries = graph.vectors if query_rows is rows else _unit(query_rows)
    beam = _beam(graph, queries, least - SLACK)
    found, crowded = [], []
    if beam >= len(graph.vectors):
        crowded = [np.arange(len(queries))]
    else:
        step = max(1, HELD // beam)
        for at in range(0, len(queries), step):
            vectors, near = graph.search(queries[at:at + step], beam)
            hit = near >= least - SLACK
            many = hit.sum(axis=1) >= BEAM
            hit[many] = False
            query, column = np.nonzero(hit)
            found.append(_verified(query_rows, rows, (query + at, vectors[query, column], near[query, column]), least))
            crowded.append(np.flatnonzero(many) + at)
    few = tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, int), np.empty(0, int))
    whole = np.concatenate(crowded)
    chunks = (_verified(query_rows, rows, (whole[query], vector, near), least)
              for query, vector, near in _all_close(graph, queries[whole], least - SLACK))
    return few, whole, chunks


def _build(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """The links inside a shard, in the first row, and its graph in pieces."""
    rows = rows.sort_values("id")
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    vectors, count = np.stack(rows["embedding"].to_list()), len(ids)
    graph = Graph(_unit(vectors))
    (left, right), whole, chunks = close_pairs(graph, vectors, vectors, least)
    crowded = np.zeros(count, bool)
    crowded[whole] = True
    # A pair that only one of its ends has found counts for both; crowded ends bring theirs below.
    other = (left != right) & ~crowded[right]
    left, right = left[other].astype(np.int64), right[other].astype(np.int64)
    both = np.unique(np.concatenate([left * count + right, right * count + left]))
    left, right = both // count, both % count
    links = np.bincount(left, weights=copies[right], minlength=count).astype(np.int64)
    roots = local_roots(count, left, right)
    for left, right in chunks:
        other = left != right
        left, right = left[other], right[other]
        links += np.bincount(left, weights=copies[right], minlength=count).astype(np.int64)
        single = ~crowded[right]
        links += np.bincount(right[single], weights=copies[left[single]], minlength=count).astype(np.int64)
        left, right = roots[left], roots[right]
        apart = left != right
        if apart.any():
            roots = local_roots(count, left[apart], right[apart])[roots]
    roots = ids[roots]
    graph.vectors = None  # follows from the vectors
    shard = pickle.dumps((graph, vectors, copies, roots), protocol=5)
    pieces = [shard[at:at + PIECE] for at in range(0, len(shard), PIECE)]
    rest = [None] * (len(pieces) - 1)
    return pd.DataFrame({"shard": rows["shard"].iloc[0], "piece": np.arange(len(pieces)), "graph": pieces,
                         "ids": [ids, *rest], "links": [links, *rest], "roots": [roots, *rest]})


def _opened(pieces: list[bytes]) -> tuple[Graph, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's graph, vectors, copies and roots."""
    graph, vectors, copies, roots = pickle.loads(b"".join(pieces))
    graph.vectors = _unit(vectors)
    return graph, vectors, copies, roots


def _search(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links of vectors to other shards: their number, and one per component there.

    The rows of a shard come together: first the pieces of its graph, then the
    vectors to search for, which are dropped batch by batch.
    """
    shard, pieces, opened = None, [], None
    for batch in batches:
        for name, rows in batch.groupby("shard", sort=False):
            if name != shard:
                shard, pieces, opened = name, [], None
            asked = rows["graph"].isna()
            pieces += rows["graph"][~asked].to_list()
            if not asked.any() or not (pieces or opened):
                continue
            if opened is None:
                opened, pieces = _opened(pieces), []
            graph, vectors, copies, roots = opened
            ids, queries = rows["id"][asked].to_numpy(), np.stack(rows["embedding"][asked].to_list())
            few, _, chunks = close_pairs(graph, vectors, queries, least)
            # All links of a query are in one chunk.
            for query, vector in chain([few], chunks):
                yield (pd.DataFrame({"id": ids[query], "links": copies[vector], "root": roots[vector]})
                       .groupby(["id", "root"], as_index=False)["links"].sum()[["id", "links", "root"]])


def near_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their cosine, in double precision, is at least ``least``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest key reachable, and a vector is ``kept`` when that is its own.
    A vector that is null, empty, zero, or holds a null or non-finite component
    links with nothing.  Vectors of different lengths never link.

    Equal vectors are one node with a weight.  Nodes are dealt to shards by
    hash; each shard builds a small-world graph and finds its own links; then
    blocks of all vectors stream past the graph of every other shard.  A search returns one row
    per vector and component of the shard, so a dense group of n vectors gives
    about n rows, not n squared, and its pairs are counted and dropped in chunks
    of bounded size.  Each node costs a search per shard, and the
    number of shards follows the number of vectors.
    """
    value = F.col(embedding)
    usable = (value.isNotNull() & (F.size(value) > 0)
              & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists(value, lambda x: x != 0))
    # Single precision stays single: it halves what is moved.
    width = 4 if vectors.schema[embedding].dataType.elementType == FloatType() else 8
    rows = vectors.select(F.col(key).alias("id"), F.when(
        usable, value if width == 4 else value.cast("array<double>")).alias("embedding"))
    nodes = saved(rows.where("embedding is not null and id is not null").groupBy("embedding").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sizes = {r["size"]: r["count"] for r in nodes.groupBy(F.size("embedding").alias("size")).count().collect()}
    total = sum(sizes.values())
    size = width * sum(length * count for length, count in sizes.items())
    shards, blocks = max(SHARDS, -(-total // SHARD_ROWS), -(-size // SHARD_BYTES)), max(1, -(-total // BLOCK_ROWS))
    dealt = nodes.select("id", "embedding", "copies", F.struct(
        F.size("embedding").alias("length"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("number")).alias("place"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
    dealt = dealt.withColumn("shard", F.concat_ws("/", "place.length", "place.number"))

    built = saved(dealt.select("shard", "id", "copies", "embedding").groupBy("shard").applyInPandas(
        lambda x: _build(x, least),
        "shard string, piece int, graph binary, ids array<long>, links array<long>, roots array<long>"), "graphs")
    own = built.select(F.explode(F.arrays_zip("ids", "links", "roots")).alias("x")).select(
        F.col("x.ids").alias("id"), F.col("x.links").alias("links"), F.col("x.roots").alias("root"))
    number = F.substring_index("shard", "/", -1).cast("int")
    kind = nodes.schema["embedding"].dataType
    graphs = built.select("shard", number.alias("number"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                          "piece", "graph", F.lit(0).cast("long").alias("id"), F.lit(None).cast(kind).alias("embedding"))
    queries = (dealt.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
               .where("number <> place.number")
               .select(F.concat_ws("/", "place.length", "number").alias("shard"), "number", F.col("block").cast("int"),
                       F.lit(2**31 - 1).alias("piece"), F.lit(None).cast("binary").alias("graph"), "id", "embedding"))
    across = (graphs.unionByName(queries)
              .repartitionById(shards * blocks, (F.col("number") * blocks + F.col("block")).cast("int"))
              .sortWithinPartitions("shard", "piece").select("shard", "graph", "id", "embedding")
              .mapInPandas(lambda batches: _search(batches, least), "id long, links long, root long"))
    links = saved(own.unionAll(across), "vector-links")

    joined = components(links, "id", "root")
    groups = saved(nodes.join(links.groupBy(F.col("id").alias("_id")).agg(F.sum("links").alias("links")),
                              F.col("id") == F.col("_id"), "left")
                   .join(joined.withColumnRenamed("id", "_node"), F.col("id") == F.col("_node"), "left")
                   .select(F.col("embedding").alias("_embedding"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")), "vector-groups")
    return (rows.join(groups, F.col("embedding") == F.col("_embedding"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
