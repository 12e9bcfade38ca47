"""Allow and block rules for urls, matched in a trie of host labels and path segments."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    """A host label or path segment; ``ends`` holds the rules that end in or after it."""

    below: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    ends: dict[str, Rule] = field(default_factory=dict)


class UrlTrie:
    """The longest rule that fits a url, by one walk over its labels and segments."""

    def __init__(self, rules: list[Rule]):
        self.root = _Node()
        # Of rules for the same host and path, block stands before allow.
        for rule in sorted(rules, key=lambda r: r.verdict == "block"):
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node.below.setdefault(segment, _Node())
            node.ends[last] = rule

    def match(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the longest host and path together; then the longest host."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.paths and (found := self._path(node.paths, path)) and (
                    best is None or len(found.host + found.path) >= len(best.host + best.path)):
                best = found
        return best

    @staticmethod
    def _path(node: _Node, path: str) -> Rule | None:
        best, rest = None, path
        while node is not None:
            fits = [end for end in node.ends if rest.startswith(end)]
            if fits:
                best = node.ends[max(fits, key=len)]
            segment, slash, rest = rest.partition("/")
            node = node.below.get(segment) if slash else None
        return best


def judged(pages: DataFrame, rules: list[Rule], default: str = "allow", key: str = "page_id",
           url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path from there to ``?``, ``#`` or the end.
    A null url, and one without ``://``, has an empty host and path.  The
    longest fitting rule decides; a url that no rule fits gets ``default`` and
    a null ``rule``.  The trie is built from the given rule list and travels
    with the tasks, so its size is that of the list.
    """
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    parts = pages.select(
        F.col(key), F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    trie = UrlTrie(rules)

    @F.pandas_udf("rule string, verdict string")
    def decided(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.match(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                             "verdict": [r.verdict if r else default for r in found]})

    return parts.withColumn("_judged", decided("host", "path")).select(key, "host", "path", "_judged.*")
