"""Readers for the landed tables.

Each landed table is a Parquet dataset named ``<folder>/<name>.parquet``.
Readers return lazy DataFrames so that filters and column selections of the
jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHART_LINES = "chart_lines"
ARTIST_LINES = "artist_lines"
GENRE_LISTS = "genre_lists"
TWEET_ARCHIVE = "tweet_archive"
STATUS_RECORDS = "status_records"
TOPIC_MESSAGES = "topic_messages"
SEARCH_RESPONSES = "search_responses"
STORE_WRITES = "store_writes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream with the table's own schema.

    New files that land beside the table (``<name>*.parquet``) are picked up
    by later micro-batches; the checkpoint remembers which files were done.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
