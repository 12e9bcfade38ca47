"""Reports on the shape of the artists' hourly mention series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.operators.trends import most_similar, turning_points
from tunepulse.plans.topic_jobs import hourly_mentions


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's mentions for every hour between the first and the last of any artist: name, start, counts.

    Hours without a mention are 0.  A series has one number per hour, so one
    row holds years of an artist.
    """
    hours = hourly_mentions(spark, folder)
    bounds = hours.agg(F.min("time").alias("start"), F.max("time").alias("end"))
    known = hours.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("time", "count"))).alias("known"))
    every = F.sequence("start", "end", F.expr("INTERVAL 1 HOUR"))
    return known.join(F.broadcast(bounds)).select(
        "name", "start", F.transform(every, lambda hour: F.coalesce(F.col("known")[hour], F.lit(0))).alias("counts"))


def trend_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of each artist's hourly series between lasting shifts: name, time, hours, level."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame([(name, start, *piece) for name, start, counts in zip(rows["name"], rows["start"], rows["counts"])
                                for piece in turning_points([int(x) for x in counts])],
                               columns=["name", "start", "at", "hours", "level"])

    pieces = hourly_series(spark, folder).mapInPandas(
        cut, "name string, start timestamp, at bigint, hours bigint, level bigint")
    return pieces.select("name", F.timestamp_seconds(F.unix_seconds("start") + 3600 * F.col("at")).alias("time"), "hours", "level")


def similar_trends(spark: SparkSession, folder: str, k: int = 10, reach: int = 3) -> DataFrame:
    """The ``k`` artists whose mentions rise and fall most like each artist's, up to ``reach`` hours apart.

    Series are scaled to unit length and compared by time warping: name, rank,
    other, distance.  The dictionary limits the number of artists, so every
    task holds all series and compares its share of the artists with them;
    lower bounds discard most pairs before they are warped.
    """
    rows = hourly_series(spark, folder).orderBy("name").collect()
    names = [r["name"] for r in rows]
    series = np.array([r["counts"] for r in rows], float)
    if len(rows):
        series /= np.linalg.norm(series, axis=1, keepdims=True)
    artists = spark.createDataFrame([(name,) for name in names], "name string").repartition("name")
    return artists.mapInPandas(lambda batches: most_similar(batches, names, series, reach, k),
                               "name string, rank int, other string, distance double")
