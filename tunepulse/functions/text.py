"""Text column functions: white-space trimming, name keys, ASCII folding."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing ASCII white space: space, tab, line feed, vertical tab,
# form feed and carriage return (Java's \s).
_EDGE_SPACE = r"^\s+|\s+$"
# Every character outside 7-bit ASCII.
_NON_ASCII = r"[^\x00-\x7F]"
# Words are the longest runs of letters and decimal digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space, tabs and carriage returns."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def name_key(col: Column) -> Column:
    """The artist key: trimmed and Unicode lower-cased.

    Mentions use lower-case dictionary names while the follower service
    answers in its own spelling; every join, filter and grouping on artists
    uses this key so that both sides meet.
    """
    return F.lower(trim_space(col))


def strip_quotes(col: Column) -> Column:
    """Delete every double quote; nothing is trimmed."""
    return F.translate(col, '"', "")


@F.arrow_udf(StringType())
def _nfkd(values: pa.Array) -> pa.Array:
    return pc.utf8_normalize(values, form="NFKD")


def ascii_fold(col: Column) -> Column:
    """Unicode NFKD decomposition, then deletion of every non-ASCII character.

    'Café' becomes 'Cafe', the ligature 'ﬁ' becomes 'fi', '…' becomes '...',
    and characters without an ASCII decomposition ('ß', Hangul, emoji) vanish.
    Spark has no built-in Unicode normalisation, so the decomposition runs as
    an Arrow-batched UDF; the deletion is a JVM-side regular expression.
    NULL stays NULL.
    """
    return F.regexp_replace(_nfkd(col), _NON_ASCII, "")


def case_variants(col: Column) -> tuple[Column, Column]:
    """Full Unicode lower- and upper-case forms ('ß' upper-cases to 'SS')."""
    return F.lower(col), F.upper(col)
