"""Near-duplicate detection on 64-bit SimHash fingerprints with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunepulse.llm.components import local_roots
from tunepulse.llm.words import release
from tunepulse.operators.components import components
from tunepulse.session import saved

HASH_SEED = 42
#: Reference fingerprints of the distance table.
PIVOTS = 16
#: Fingerprints compared at once; larger blocks are dealt into pairs of slices.
SLICE = 1024


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The majority bits of the XXH64 hashes of all word shingles, as a signed long.

    Words are separated by ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; no word gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = ([b" ".join(words)] if len(words) < shingle
             else map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every document."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.select(F.col(key).alias("id"), hashed(F.col(text).cast("binary")).alias("fingerprint"))


def range_masks(bits: int) -> list[int]:
    """Masks of two bit ranges each, one of which any two close fingerprints share.

    The 64 bits are cut into ``bits + 2`` ranges.  At most ``bits`` of them
    hold a difference, so at least two ranges are equal.
    """
    edges = [round(i * 64 / (bits + 2)) for i in range(bits + 3)]
    ranges = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(ranges, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def pivot_table(values: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints (uint64) to the reference fingerprints."""
    references = np.array([xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(PIVOTS)], np.uint64)
    return np.bitwise_count(values[:, None] ^ references).astype(np.int8)


def linked_pairs(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints at most ``bits`` apart.

    Two fingerprints' distances to a reference differ by no more than their
    own distance, so a pair goes as soon as one coordinate differs by more.
    """
    table = pivot_table(values)
    left, right = np.nonzero(np.triu(np.abs(table[:, None, 0] - table[None, :, 0]) <= bits, 1))
    for pivot in range(1, PIVOTS):
        near = np.abs(table[left, pivot] - table[right, pivot]) <= bits
        left, right = left[near], right[near]
    close = np.bitwise_count(values[left] ^ values[right]) <= bits
    return left[close], right[close]


def _links(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Links of each block to its smallest fingerprints; a block's rows arrive one after another."""
    names = ["mask", "shared", "low_slice", "high_slice"]
    rest = None

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(rows["fingerprint"].to_numpy())
        left, right = linked_pairs(values.view(np.uint64), bits)
        root = local_roots(len(values), left, right) if len(left) else np.arange(len(values))
        tied = root != np.arange(len(values))
        return pd.DataFrame({"a": values[tied], "b": values[root[tied]]})

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = (rows[names] != rows[names].shift()).any(axis=1).to_numpy()
        starts = np.append(np.flatnonzero(new), len(rows))
        found = [block(rows.iloc[a:b]) for a, b in zip(starts[:-2], starts[1:-1])]
        rest = rows.iloc[starts[-2]:] if len(rows) else None
        if found:
            yield pd.concat(found, ignore_index=True)
    if rest is not None and len(rest):
        yield block(rest)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest key reachable by links.  Null and empty
    texts have fingerprint zero and link like any other.  Rows with a null key
    keep their fingerprint; their component is that of their fingerprint.

    Equal fingerprints are one node, so copies never form pairs.  Distinct
    fingerprints are compared only where they share two bit ranges, through a
    pivot distance table, in blocks of bounded size; each block returns links
    to its smallest fingerprints instead of all its pairs.  A key that occurs
    with several texts does not link them.
    """
    hashed = saved(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = saved(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "nodes")
    masks = F.array(*(F.lit(_signed(m)).cast("long") for m in range_masks(bits)))
    keyed = nodes.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("shared"))
    sizes = (keyed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("slices", F.ceil(F.col("n") / SLICE)))
    dealt = (keyed.join(sizes, ["mask", "shared"])
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "slices"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
             .select("mask", "shared", F.least("own", "other").alias("low_slice"),
                     F.greatest("own", "other").alias("high_slice"), "fingerprint"))
    block = ["mask", "shared", "low_slice", "high_slice"]
    # A fixed number of partitions: these rows are few bytes but much work, so they are not coalesced.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (dealt.repartition(parts, *block).sortWithinPartitions(*block)
             .mapInPandas(lambda batches: _links(batches, bits), "a long, b long"))
    joined = components(links, "a", "b")
    members = saved(nodes.join(joined, F.col("fingerprint") == F.col("id"), "left").select(
        F.col("fingerprint").alias("_fingerprint"), "first_id",
        F.coalesce("component", "fingerprint").alias("root")), "members")
    firsts = saved(members.groupBy(F.col("root").alias("_root")).agg(F.min("first_id").alias("component_id")), "firsts")
    groups = saved(members.join(firsts, F.col("root") == F.col("_root")).select("_fingerprint", "component_id"), "groups")
    return (hashed.join(groups, F.col("fingerprint") == F.col("_fingerprint"))
            .select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         bits: int = 3) -> DataFrame:
    """The documents whose key is the smallest of their group, with their columns.

    Documents with a null key cannot be told apart and stay.
    """
    groups = near_duplicates(docs, key, text, shingle, bits)
    stays = groups.where(F.col(key).isNull() | (F.col(key) == F.col("component_id"))).select(key)
    return docs.join(stays, docs[key].eqNullSafe(stays[key]), "left_semi")
