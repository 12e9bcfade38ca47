"""Readers for the raw file forms of the inputs.

The jobs work on DataFrames of lines; these readers produce the same columns
from the raw files: a chart CSV, the dictionary text file, the genre map
JSON and archive files of one tweet per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small text files with their 1-based line numbers.

    Each file is read whole so that line numbers are exact; use it for the
    chart and dictionary files, which are kilobytes.  Columns: source_file,
    line_no, line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), "value")
    return files.select(
        "source_file",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    ).select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_genre_map(spark: SparkSession, path: str) -> DataFrame:
    """The genre map file, one JSON object of genre -> member list.

    Columns: genre, members (as in the genre_lists table).
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "map<string,array<string>>").alias("m"))
    return parsed.select(F.explode("m").alias("genre", "members"))


def read_archive(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Archive files of one tweet per line: columns value, source_file, line_no.

    Folders are searched with all their subfolders.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    return numbered_lines(placed_lines(raw_lines(text))).select("value", "source_file", "line_no")


def raw_lines(text: DataFrame) -> DataFrame:
    """What :func:`placed_lines` needs of Spark's text source, read as a batch or as a stream."""
    # The source gives percent-encoded paths; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return text.select("value", path.alias("source_file"), F.col("_metadata.file_block_start").alias("block"))


def placed_lines(lines: DataFrame) -> DataFrame:
    """Lines whose ``line_no`` holds their block of the file and their place among the rows of the reading task.

    It must see the lines as they are read, but as a batch.  They can then be
    decoded before :func:`numbered_lines` turns the places into line numbers.
    """
    # The lower 33 bits count the rows of a task.
    place = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return lines.select("value", "source_file", F.struct("block", place.alias("place")).alias("line_no"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Placed lines with their 1-based ``line_no`` in their file; other columns stay.

    Spark's text reader splits large files into blocks.  One task reads all
    lines of a block in order, so a line's place among the lines of its task
    gives its place in the block, and each block starts after the lines of the
    blocks before it.  Only these starts are sent around: one row per block, of
    which the planner holds a list anyway.  The lines stay where they are read.
    """
    block = ["source_file", "block"]
    lines = lines.select("*", "line_no.*").drop("line_no")
    before = F.sum("lines").over(Window.partitionBy("source_file").orderBy("block")) - F.col("lines")
    starts = (lines.groupBy(*block).agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
              .select(*block, (before - F.col("first") + 1).alias("start")))
    return (lines.join(F.broadcast(starts), block)
            .withColumn("line_no", (F.col("start") + F.col("place")).cast("bigint")).drop("block", "place", "start"))
