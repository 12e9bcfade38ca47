"""Shared parameters and loaders of the batch jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.operators.dictionary import (KEYWORD_LINES, MATCH_LINES,
                                            dictionary_terms, term_list)
from tunepulse.session import use_utc
from tunepulse.sources.tables import ARTIST_LINES, read_table

# Default report settings: the genre page and the clock the reports are
# computed at.  Every job takes them as parameters.
REPORT_GENRE = "promo"
REPORT_AS_OF = "2026-03-15 12:00:00"
# The artist shown on the live page: the dictionary line with this number.
LIVE_ARTIST_LINE = 4


def instant(value: str) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(value))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def match_terms(spark: SparkSession, folder: str, limit: int = MATCH_LINES) -> list[str]:
    """Tagging terms of the dictionary in priority order (size-checked)."""
    return term_list(dictionary_terms(table(spark, folder, ARTIST_LINES), limit))


def keyword_terms(spark: SparkSession, folder: str) -> list[str]:
    """Keywords of the live filter: the first 399 dictionary lines."""
    return match_terms(spark, folder, KEYWORD_LINES)


def dictionary_line(spark: SparkSession, folder: str, line_no: int) -> str | None:
    """One dictionary line, trimmed and lower-cased (the live page's artist)."""
    from tunepulse.functions.text import name_key
    rows = (table(spark, folder, ARTIST_LINES).where(F.col("line_no") == line_no)
            .select(name_key(F.col("line")).alias("name")).limit(1).collect())
    return rows[0]["name"] if rows else None
