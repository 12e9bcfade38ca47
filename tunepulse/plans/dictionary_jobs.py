"""Dictionary and genre map jobs: cleaning the chart, loading the term list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.operators.dictionary import (MATCH_LINES, MAX_TERMS, term_list,
                                            chart_names, chart_names_positional,
                                            chart_records, clean_chart_names,
                                            dictionary_terms, genre_members,
                                            shadowed_terms)
from tunepulse.plans.common import table
from tunepulse.sources.sinks import write_name_lists
from tunepulse.sources.tables import ARTIST_LINES, CHART_LINES, GENRE_LISTS


def chart_name_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw artist field of every chart data line, read as CSV."""
    return chart_names(table(spark, folder, CHART_LINES))


def chart_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data lines with fewer than two fields (set aside by the cleaning)."""
    return (chart_records(table(spark, folder, CHART_LINES)).where(~F.col("fields_ok"))
            .select("line_no", F.lit("short_line").alias("reason")))


def chart_name_scan_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The naive split: text between the first and second comma, quotes ignored."""
    return chart_names_positional(table(spark, folder, CHART_LINES))


def build_artist_dictionary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the chart into name lists: name, name_lower, name_upper.

    With ``output`` the three lists are written there, one name per line,
    each sorted ascending.
    """
    names = clean_chart_names(table(spark, folder, CHART_LINES))
    if output:
        write_name_lists(names, output)
    return names


def dictionary_load(spark: SparkSession, folder: str, limit: int = MATCH_LINES,
                    max_terms: int = MAX_TERMS) -> DataFrame:
    """The first ``limit`` dictionary lines as distinct terms with priority.

    Raises :class:`DictionaryTooLarge` when the terms exceed ``max_terms``.
    """
    terms = dictionary_terms(table(spark, folder, ARTIST_LINES), limit)
    term_list(terms, max_terms)
    return terms


def dictionary_shadowed_terms(spark: SparkSession, folder: str, limit: int = MATCH_LINES) -> DataFrame:
    """Terms contained in other terms, and whether they block them."""
    return shadowed_terms(dictionary_terms(table(spark, folder, ARTIST_LINES), limit))


def genre_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (genre, artist key) pairs of the genre map."""
    return genre_members(table(spark, folder, GENRE_LISTS))
