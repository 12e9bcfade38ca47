"""Secrets in texts: written forms that are known, and strings that look random to character models."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunepulse.llm.words import release

#: Known forms: pattern, the group that must be long enough, and its least length.  Shorter matches are
#: dropped after matching, so the text they cover is not searched again.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: The kind of spans that only the models find.
RANDOM = "random"
#: Signs of the strings that the models judge, and the least length of such a string.  One without a letter is a number.
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
#: Least log-likelihood ratio (natural logarithm) of a random string.
LEAST_RATIO = 12.0

#: Documents whose words are the labelled identifiers; more documents than this are sampled by hash.
TRAIN_ROWS = 500


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = TRAIN_ROWS) -> DataFrame:
    """Samples for :func:`train` (string, random) from at most ``rows`` documents.

    The ordinary identifiers are written the usual ways (snake, kebab and camel
    case, capitals, paths) from the words and numbers of the documents.  The
    random strings are digests of the documents' keys in base 64 and base 16.
    """
    ids = docs.select(F.col(key).cast("string").alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
    chosen = docs.select(F.col(key).cast("string").alias("id"), F.col(text).alias("words_of")).join(F.broadcast(ids), "id")
    digest = F.sha2(F.coalesce("id", F.lit("")).cast("binary"), 256)
    shape = r"(?<![A-Za-z0-9])(?:[A-Za-z_/-]{4,}|[0-9][0-9-]{3,})(?![A-Za-z0-9])"
    words = F.array_distinct(F.regexp_extract_all(F.coalesce("words_of", F.lit("")), F.lit(shape), F.lit(0)))
    snake = F.array_join("words", "_")
    plain = chosen.select(words.alias("words")).select(F.explode(F.array(
        snake, F.upper(snake), F.array_join("words", "-"), F.array_join("words", "/"),
        F.array_join(F.transform("words", F.initcap), ""))).alias("string"), F.lit(False).alias("random"))
    return plain.unionAll(chosen.select(F.explode(F.array(
        F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), digest)).alias("string"), F.lit(True)))


def train(samples: DataFrame, string: str = "string", random: str = "random") -> dict[str, float]:
    """Log-likelihood ratio of each pair of neighbouring signs: random against ordinary strings.

    Each class has a Markov model: how often a sign follows another, every pair
    counted half a time more.  Spark counts the pairs, so only their table, at
    most two counts a pair, reaches the driver.  Null strings and labels are
    left out; without samples every ratio is zero.
    """
    # A lookahead takes no signs, so every place gives its pair.
    pairs = F.regexp_extract_all(string, F.lit(r"(?=([A-Za-z0-9+/_-]{2}))"), F.lit(1))
    counts = (samples.where(F.col(random).isNotNull())
              .select(F.col(random).alias("random"), F.explode(pairs).alias("pair")).groupBy("random", "pair").count())
    known = {(label, pair): n for label, pair, n in counts.collect()}
    ratios = {}
    for first in SIGNS:
        logs = []
        for label in (True, False):
            after = [known.get((label, first + sign), 0) + 0.5 for sign in SIGNS]
            logs.append([math.log(n / sum(after)) for n in after])
        ratios |= {first + sign: a - b for sign, a, b in zip(SIGNS, *logs)}
    return ratios


def known_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of every known form in ``text``, per kind."""
    return {kind: [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
            for kind, (pattern, group, least) in FORMS.items()}


def random_spans(text: str, ratios: dict[str, float], taken: list[tuple[int, int]],
                 least: float = LEAST_RATIO) -> list[tuple[int, int]]:
    """Strings that the models call random, apart from those that touch a span already ``taken``."""
    found = []
    for match in re.finditer(CANDIDATE, text):
        start, end = match.span()
        string = match[0]
        if (string.upper() != string.lower() and sum(ratios[string[i:i + 2]] for i in range(len(string) - 1)) >= least
                and not any(start < b and a < end for a, b in taken)):
            found.append((start, end))
    return found


def scanned(docs: DataFrame, ratios: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every whole text: ``key``, a count per known form, ``base`` and ``spans``.

    ``base`` lists the known forms as ``kind:start:end`` (characters, end not
    included), comma-joined by start, then kind; ``spans`` also has those that
    only the models find.  Null and empty texts have none.
    """
    kinds = [*FORMS, RANDOM]

    def joined(spans: dict[str, list[tuple[int, int]]]) -> str:
        return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(
            (start, kinds.index(kind), end) for kind, places in spans.items() for start, end in places))

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in FORMS) + ", base string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        for texts in batches:
            rows = []
            for value in texts:
                value = value or ""
                known = known_spans(value)
                extra = random_spans(value, ratios, [x for places in known.values() for x in places])
                rows.append((*map(len, known.values()), joined(known), joined(known | {RANDOM: extra})))
            yield pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in FORMS), "base", "spans"])

    return docs.select(F.col(key), scan(F.col(text)).alias("_found")).select(key, "_found.*")


def digest(spans: Column) -> Column:
    """SHA-256 (hex) of a list of spans."""
    return F.sha2(spans.cast("binary"), 256)
