"""Typed access to members of JSON text, with exact type checks.

Spark's ``from_json`` turns a number into its text when the schema asks for a
string, which would let ``{"text": 123}`` pass as a post.  The members a job
needs are therefore parsed as VARIANT values: only those members are
materialised (the rest of a tweet is skipped by the parser), and a member is
returned only when its JSON type is the one asked for.  Malformed, truncated
and non-object text gives NULL, so it can be set aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that stand for a JSON integer.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# An object starts with '{' and ends with '}', apart from JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"
_OBJECT_END = r"\}[ \t\r\n]*$"
_CORRUPT = "_corrupt_record"
# The parser stops at the end of the first value.  The text is therefore parsed as
# one member of an object whose last member must still be found after it, and the
# object may have no members beside these two, which text after the value could add.
_MEMBER, _REST = "_value", "_nothing_between"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_members(text: Column, names: Sequence[str]) -> Column:
    """Struct of the named top-level members (each a VARIANT, NULL if absent).

    NULL when the text is not one well-formed JSON object.  Duplicate member
    names keep the last value, as JSON parsers commonly do.
    """
    fields = ", ".join(f"`{n}`: variant" for n in names)
    whole = F.concat(F.lit(f'{{"{_MEMBER}":'), text, F.lit(f',"{_REST}":1}}'))
    parsed = F.from_json(whole, f"{_MEMBER} struct<{fields}>, {_REST} int, {_CORRUPT} string", _STRICT)
    shaped = text.rlike(_OBJECT_START) & text.rlike(_OBJECT_END)
    alone = F.json_object_keys(whole) == F.array(F.lit(_MEMBER), F.lit(_REST))
    return F.when(shaped & parsed[_CORRUPT].isNull() & (parsed[_REST] == 1) & alone, parsed[_MEMBER])


def member_type(member: Column) -> Column:
    """JSON type of a parsed member ('STRING', 'BIGINT', 'VOID' for null, ...)."""
    return F.schema_of_variant(member)


def string_value(member: Column) -> Column:
    """The member's value when it is a JSON string, else NULL."""
    return F.when(member_type(member) == "STRING", F.variant_get(member, "$", "string"))


def integer_value(member: Column, spark_type: str = "bigint") -> Column:
    """The member's value when it is a JSON integer, else NULL.

    A number written as a string, a fraction or JSON null all give NULL.
    """
    return F.when(member_type(member).isin(INTEGER_TYPES), F.try_variant_get(member, "$", spark_type))


def to_json_message(*cols: Column) -> Column:
    """Serialise columns as one JSON object; NULL members are left out."""
    return F.to_json(F.struct(*cols))
