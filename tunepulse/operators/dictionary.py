"""Artist dictionary, genre map and chart cleaning.

The dictionary file lists tracked artists, one per line; a line's number is
its matching priority.  The mention jobs use the first 99 lines, the live
keyword filter the first 399.  The genre map assigns artists to genres, and
the chart file is the raw material the dictionary is cleaned from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunepulse.functions.matching import terms_found
from tunepulse.functions.text import name_key, strip_quotes

# Lines of the dictionary used for tagging and follower polling.
MATCH_LINES = 99
# Lines of the dictionary used by the live keyword filter.
KEYWORD_LINES = 399
# Largest dictionary that may travel inside a plan as an array literal.
MAX_TERMS = 5000
# Collaboration markers of the chart cleaning, matched case-sensitively:
# 'Featuring', 'ft', 'Feat.', 'And' and '&'.
COLLABORATION_MARKERS = ("Featuring", "ft", "Feat.", "And", "&")


class DictionaryTooLarge(ValueError):
    """Raised when a dictionary exceeds the size a plan may carry."""


def dictionary_terms(artist_lines: DataFrame, limit: int = MATCH_LINES) -> DataFrame:
    """Distinct terms of the first ``limit`` lines: term, priority.

    Lines are trimmed and lower-cased; empty ones are dropped.  A term's
    priority is the smallest line number that yields it.
    """
    lines = artist_lines.where((F.col("line_no") >= 1) & (F.col("line_no") <= limit))
    terms = lines.select(name_key(F.col("line")).alias("term"), F.col("line_no").cast("bigint").alias("line_no"))
    return (terms.where(F.length("term") > 0)
            .groupBy("term").agg(F.min("line_no").alias("priority")))


def term_list(terms: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Terms in priority order, for matching inside a plan.

    The dictionary is a small dimension; at most ``max_terms + 1`` terms are
    fetched and a larger dictionary is rejected, so an unexpectedly large
    input cannot bloat every task's plan.
    """
    rows = terms.orderBy("priority", "term").select("term").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise DictionaryTooLarge(f"dictionary has more than {max_terms} terms")
    return [r["term"] for r in rows]


def genre_members(genre_lists: DataFrame) -> DataFrame:
    """Distinct (genre, name) pairs with trimmed, lower-cased artist keys."""
    pairs = genre_lists.select("genre", F.explode("members").alias("member"))
    keyed = pairs.select("genre", name_key(F.col("member")).alias("name"))
    return keyed.where(F.col("name").isNotNull() & (F.length("name") > 0)).distinct()


def members_of(genre_lists: DataFrame, genre: str) -> DataFrame:
    """Distinct artist keys of one genre (no rows for an unknown genre)."""
    return genre_members(genre_lists.where(F.col("genre") == genre)).select("name").distinct()


def shadowed_terms(terms: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Ordered pairs of different terms where one contains the other.

    Columns: inner, outer, blocks.  ``blocks`` is true when the contained
    term has the smaller priority, so the containing term can never be the one
    a post is tagged with.  Each term is matched against the size-checked
    term list, exactly as posts are.
    """
    listed = term_list(terms, max_terms)
    outer = terms.select(F.col("term").alias("outer"), F.col("priority").alias("outer_priority"))
    found = outer.select("outer", "outer_priority",
                         F.explode(terms_found(F.col("outer"), listed)).alias("inner"))
    found = found.where(F.col("inner") != F.col("outer"))
    inner = terms.select(F.col("term").alias("inner"), F.col("priority").alias("inner_priority"))
    pairs = found.join(F.broadcast(inner), "inner")
    return pairs.select("inner", "outer",
                        (F.col("inner_priority") < F.col("outer_priority")).alias("blocks"))


# --------------------------------------------------------------------------
# Chart file
# --------------------------------------------------------------------------

# CSV reading of one chart line: comma-separated, double quotes enclose a
# field and a doubled quote inside stands for one quote.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
# A first field (quoted, possibly with text after the closing quote, or
# unquoted) followed by the comma that starts a second field.
_SECOND_FIELD = r'^(?:"(?:[^"]|"")*"[^,]*|(?:[^",][^,]*)?),'


def chart_records(chart_lines: DataFrame) -> DataFrame:
    """Data lines of the chart parsed as CSV: line_no, name, fields_ok.

    The header (line 1) is skipped, a trailing carriage return is not part of
    any field, and ``fields_ok`` is false for lines with fewer than two
    fields (blank lines included).  Spark's CSV parser reads an empty field as
    NULL, so whether a second field exists is decided by the line's shape and
    an empty second field is returned as the empty string.
    """
    data = chart_lines.where(F.col("line_no") > 1).select(
        "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    parsed = data.select("line_no", F.col("line").rlike(_SECOND_FIELD).alias("fields_ok"),
                         F.from_csv(F.col("line"), "c0 string, c1 string", _CSV_OPTIONS).alias("rec"))
    return parsed.select(
        "line_no", F.when(F.col("fields_ok"), F.coalesce(F.col("rec.c1"), F.lit(""))).alias("name"),
        "fields_ok")


def chart_names(chart_lines: DataFrame) -> DataFrame:
    """The raw artist field of every chart line with at least two fields."""
    return chart_records(chart_lines).where("fields_ok").select("line_no", "name")


def chart_names_positional(chart_lines: DataFrame) -> DataFrame:
    """The text between the first and second comma, quotes ignored."""
    data = chart_lines.where((F.col("line_no") > 1) & F.col("line").contains(","))
    return data.select("line_no", F.get(F.split(F.col("line"), ",", -1), 1).alias("name"))


def drop_collaborations(names: DataFrame, markers: Sequence[str] = COLLABORATION_MARKERS,
                        column: str = "name") -> DataFrame:
    """Drop names containing any marker, compared case-sensitively."""
    marks = F.array(*[F.lit(m) for m in markers])
    return names.where(~F.exists(marks, lambda m: F.contains(F.col(column), m)))


def clean_chart_names(chart_lines: DataFrame,
                      markers: Sequence[str] = COLLABORATION_MARKERS) -> DataFrame:
    """Distinct solo artist names of the chart: name, name_lower, name_upper.

    Quotes are removed, collaborations dropped, empty names dropped, and names
    are compared exactly (case and white space count).
    """
    names = chart_names(chart_lines).select(strip_quotes(F.col("name")).alias("name"))
    names = drop_collaborations(names, markers).where(F.length("name") > 0).distinct()
    return names.select("name", F.lower("name").alias("name_lower"),
                        F.upper("name").alias("name_upper"))


