"""Operations on per-artist time series: scaling, newest points, alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def l2_normalize(df: DataFrame, column: str, output: str, key: str = "name") -> DataFrame:
    """Divide each key's series by its Euclidean norm over non-NULL values.

    Computed in double precision; a zero norm gives 0 and NULL stays NULL.
    """
    x = F.col(column).cast("double")
    norm = F.sqrt(F.sum(x * x).over(Window.partitionBy(key)))
    scaled = F.when(x.isNull(), F.lit(None).cast("double")).when(norm == 0, F.lit(0.0)).otherwise(x / norm)
    return df.withColumn(output, scaled)


def number_newest(df: DataFrame, key: str = "name", column: str = "position") -> DataFrame:
    """Number each key's rows from the newest time, starting at 1."""
    w = Window.partitionBy(key).orderBy(F.col("time").desc())
    return df.withColumn(column, F.row_number().over(w).cast("int"))


def latest_points(df: DataFrame, n: int = 5, key: str = "name") -> DataFrame:
    """Each key's ``n`` newest points with their position (1 = newest)."""
    return number_newest(df, key).where(F.col("position") <= n)


def hour_labels(position: Column, start: Column) -> Column:
    """The i-th point's label ``start + i hours`` (newest point earliest)."""
    return F.timestamp_add("HOUR", position, start)


def previous_hour_change(df: DataFrame, column: str, output: str, key: str = "name") -> DataFrame:
    """Change from the same key's row one hour earlier; NULL across a gap."""
    w = Window.partitionBy(key).orderBy("time")
    prev_time = F.lag("time").over(w)
    prev_val = F.lag(column).over(w)
    adjacent = prev_time == F.col("time") - F.expr("INTERVAL 1 HOUR")
    return df.withColumn(output, F.when(adjacent, F.col(column) - prev_val))
