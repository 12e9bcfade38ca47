"""Known secret forms against a plain search, and the models on strings they have not seen."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tunepulse.llm import secret_scan

# Invented credentials, made up for the tests; none was ever in use.
HEX, KEY = "0123456789abcdef" * 2, "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f'Token = "{HEX}" and {KEY}, api-key: abcdef', "API_KEY='abc' apikey:abcdef secret  =  'x.y/z=' PASSWD:123456",
    "token=token: abcdefgh", "toKen=abcdefgh paſſword=abcdefgh", f"🎵🎵 {HEX}{HEX} password={KEY}", None, "", " ",
    "AKIAAKIAAKIASHORT", "secret=" * 9, "word " * 5000 + HEX, f"password: {HEX[:23]} {HEX[:23]}",
]


def plain(text):
    found = []
    for m in re.finditer(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text):
        found += [(m.start(), 0, m.end())] * (len(m[1]) >= 6)
    for kind, pattern, least in ((1, r"AKIA[A-Z0-9]+", 20), (2, r"[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found))


@pytest.fixture(scope="module")
def ratios(spark, small):
    return secret_scan.train(secret_scan.labelled_strings(spark.read.parquet(f"{small}/documents.parquet")))


def test_known_forms_match_a_plain_search(spark, ratios):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_hex int, spans string")
    found = secret_scan.scanned(docs, ratios)
    for row in found.withColumn("digest", secret_scan.digest(found["base"])).collect():
        base = plain(TEXTS[row["doc_id"]] or "")
        assert row["base"] == base and row["digest"] == hashlib.sha256(base.encode()).hexdigest()
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(base.count(k) for k in ("assign", "access", "hex"))
        assert set(filter(None, base.split(","))) <= set(row["spans"].split(","))
    assert secret_scan.scanned(docs.where("false"), ratios).count() == 0


def test_models_tell_random_strings_from_identifiers(ratios):
    rng = np.random.default_rng(9)
    signs = {"base 64": list(secret_scan.SIGNS), "letters and digits": list(secret_scan.SIGNS[:62])}
    for name, alphabet in signs.items():
        keys = ["".join(rng.choice(alphabet, 32)) for _ in range(300)]
        hits = sum(secret_scan.random_spans(f"key {k}!", ratios, []) == [(4, 36)] for k in keys)
        assert hits >= 290, (name, hits)
    names = ["getUserAccountSettings", "MAX_CONNECTION_TIMEOUT", "internationalization", "2026-03-14-02-03-04",
             "1234567812345678", "the-quick-brown-fox-jumps", "docs/reference/installation"]
    assert not [n for n in names if secret_scan.random_spans(n, ratios, [])]


def test_no_samples_no_random_strings(spark):
    ratios = secret_scan.train(spark.createDataFrame([(None, True), ("ab", None), ("a", True)], "string string, random boolean"))
    assert not any(ratios.values()) and secret_scan.random_spans("x8Jq" * 9, ratios, []) == []
