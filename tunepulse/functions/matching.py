"""Dictionary matching: literal substring tests against a term list.

A post is tagged with the highest-priority term found anywhere in its
lower-cased text.  The text is lower-cased once and bound to a lambda
variable; written naively, the optimizer would inline ``lower(text)`` into
the per-term test and lower-case the text once per term.  The terms travel as
an array literal inside the plan, so the list must stay small; the loaders
enforce a stated limit before building it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _terms_literal(terms: Sequence[str]) -> Column:
    return F.array(*[F.lit(t) for t in terms])


def _bound_lower(text: Column, body) -> Column:
    """Evaluate ``body(lowered)`` with the lower-cased text computed once."""
    return F.get(F.transform(F.array(F.lower(text)), body), 0)


def first_term(text: Column, terms: Sequence[str]) -> Column:
    """The first term of ``terms`` (priority order) contained in the text.

    NULL for NULL text or no match.  Regex characters have no meaning.
    """
    if not terms:
        return F.lit(None).cast("string")
    arr = _terms_literal(terms)
    return _bound_lower(text, lambda low: F.get(F.filter(arr, lambda t: F.contains(low, t)), 0))


def terms_found(text: Column, terms: Sequence[str]) -> Column:
    """All terms contained in the text, in priority order (empty for none)."""
    if not terms:
        return F.array().cast("array<string>")
    arr = _terms_literal(terms)
    return _bound_lower(text, lambda low: F.filter(arr, lambda t: F.contains(low, t)))


def mentions_any(text: Column, terms: Sequence[str]) -> Column:
    """True when some term is contained in the lower-cased text."""
    if not terms:
        return F.lit(False)
    arr = _terms_literal(terms)
    return _bound_lower(text, lambda low: F.exists(arr, lambda t: F.contains(low, t)))


def terms_of_long_list(text: Column, terms: Sequence[str]) -> Column:
    """All terms contained in the lower-cased text, each once, in no order; for thousands of terms.

    Testing term by term costs as much as the list is long.  Here each task
    builds an Aho-Corasick automaton, which reads a text once however many
    terms there are.  Empty for NULL text.
    """
    if not terms:
        return F.array().cast("array<string>")

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([list({term for _, term in automaton.iter(t or "")}) for t in texts], dtype=object)

    return found(F.lower(text))
