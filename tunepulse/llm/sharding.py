"""K-d tree sharding: weighted median cuts along the widest metadata dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunepulse.llm.frames import numbered
from tunepulse.session import saved

#: Intervals that one pass divides a search range into.
BINS = 256
#: A group of equal texts that straddles a cut stays whole up to this share of its node.
WHOLE_GROUP = 0.01


def _spans(rows: DataFrame, dims: int) -> list:
    """Per open node: its bytes and the range of every dimension."""
    return (rows.where("leaves > 1").groupBy("node", "leaves").agg(
        F.sum("size").alias("bytes"),
        F.array(*(F.min(F.col("dims")[i]) for i in range(dims))).alias("low"),
        F.array(*(F.max(F.col("dims")[i]) for i in range(dims))).alias("high")).collect())


def _cuts(rows: DataFrame, spans: list, widths: list[float]) -> list[tuple]:
    """For every open node the last row of its left half: (node, dim, value, group, id).

    Rows are ordered by the widest dimension, then by group, then by id.  Each
    pass counts bytes in ``BINS`` intervals of the current key and keeps the
    one that holds the median; a key that is down to one value hands over to
    the next.  One row per node reaches the driver in each pass.
    """
    spark, state, done = rows.sparkSession, {}, []
    for span in spans:
        dim = max(range(len(widths)), key=lambda i: (span["high"][i] - span["low"][i]) / widths[i])
        goal = span["bytes"] * (span["leaves"] // 2) / span["leaves"]
        state[span["node"]] = {"dim": dim, "key": 0, "fixed": [0, 0, 0], "low": span["low"][dim],
                               "high": span["high"][dim], "goal": goal, "bytes": span["bytes"]}
    while state:
        table = spark.createDataFrame(
            [(node, s["dim"], s["key"], *s["fixed"][:2], s["low"], s["high"],
              max(1, -(-(s["high"] - s["low"] + 1) // BINS)), float(s["goal"])) for node, s in state.items()],
            "at long, dim int, nth int, value long, same long, low long, high long, step long, goal double")
        key = F.when(F.col("nth") == 0, F.col("dims")[F.col("dim")]).when(
            F.col("nth") == 1, F.col("group")).otherwise(F.col("id"))
        inside = (rows.join(F.broadcast(table), F.col("node") == F.col("at")).withColumn("key", key)
                  .where("key between low and high and (nth = 0 or dims[dim] = value)"
                         " and (nth < 2 or `group` = same)"))
        bins = (inside.groupBy("at", "goal", F.expr("(key - low) div step").alias("bin"))
                .agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
                .withColumn("upto", F.sum("size").over(Window.partitionBy("at").orderBy("bin"))))
        found = (bins.where("upto >= goal").groupBy("at")
                 .agg(F.min_by(F.struct("size", "upto", "first", "last"), "bin").alias("pick")).collect())
        for node, pick in found:
            s = state[node]
            s["goal"] -= pick["upto"] - pick["size"]
            s["low"], s["high"] = pick["first"], pick["last"]
            if s["low"] < s["high"]:
                continue
            s["fixed"][s["key"]] = s["low"]
            whole = s["key"] == 1 and pick["size"] <= WHOLE_GROUP * s["bytes"]
            if s["key"] == 2 or whole:
                keep_left = s["key"] == 2 or s["goal"] * 2 >= pick["size"]
                last = s["low"] if s["key"] == 2 else (1 << 62) if keep_left else -(1 << 62)
                done.append((node, s["dim"], s["fixed"][0], s["fixed"][1], last))
                del state[node]
            else:
                s["key"] += 1
                s["low"], s["high"] = (0, (1 << 32) - 1) if s["key"] == 1 else (-(1 << 61), (1 << 61) - 1)
    return done


def sharded(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    Returns ``key``, ``size`` (UTF-8 bytes plus one; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``, a gapless number within the shard.
    The metadata dimensions are the size and the text's checksum, so documents
    of like length, and equal texts, meet in a shard.  A group of equal texts
    is cut only where it is larger than a hundredth of the node being split.
    With fewer rows than shards, some shards stay empty.
    """
    text_bytes = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = saved(docs.select(F.col(key).alias("doc"), (F.octet_length(text_bytes) + 1).cast("long").alias("size"),
                             F.crc32(text_bytes).alias("group")), "sizes")
    # Rows of one key differ in their place at most, so the key's hash orders ties.
    rows = rows.withColumn("id", F.shiftright(F.xxhash64("doc", "size"), 2)).withColumn(
        "dims", F.array("size", "group"))
    total = rows.agg(F.count(F.lit(1)), F.min("size"), F.max("size"), F.min("group"), F.max("group")).first()
    widths = [max(1, (total[i + 1] or 0) - (total[i] or 0)) for i in (1, 3)]
    tree = rows.withColumns({"node": F.lit(0).cast("long"), "leaves": F.lit(shards)})
    while spans := _spans(tree, 2):
        cuts = docs.sparkSession.createDataFrame(
            _cuts(tree, spans, widths), "at long, dim int, value long, same long, last long")
        right = F.coalesce(F.expr("struct(dims[dim], `group`, id) > struct(value, same, last)"), F.lit(False))
        half = F.floor(F.col("leaves") / 2).cast("int")
        tree = (tree.join(F.broadcast(cuts), F.col("node") == F.col("at"), "left")
                .withColumn("right", right)
                .withColumn("node", F.when(F.col("right"), F.col("node") + half).otherwise(F.col("node")))
                .withColumn("leaves", F.when(F.col("right"), F.col("leaves") - half)
                            .otherwise(F.greatest(half, F.lit(1))))
                .select("doc", "size", "group", "id", "dims", "node", "leaves"))
    placed = tree.select(F.col("doc").alias(key), "size", F.col("group").alias("text_crc32"),
                         F.col("node").cast("int").alias("shard"))
    return numbered(placed, "shard", F.struct(key, "text_crc32"), [key, "text_crc32", "size"],
                    total[0], "slot")
