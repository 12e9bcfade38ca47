"""Deduplication, licenses, token counts, BPE, packing, shards and quality on small texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tunepulse.llm import (byte_bpe, exact_dedup, license_scan, packing, quality, sharding, simhash,
                           token_counts, words)
from tunepulse.llm.cutting_stock import cut_patterns

SCHEMA = "doc_id long, text string, lang string, digest string, score double, id long"

# Made up for the tests: copies with other white space, nulls, empty and long texts, repeated rows, written-out tokens.
TEXTS = [
    "the quick brown fox jumps over the lazy dog",
    "the quick  brown fox\tjumps over the lazy dog",
    None, "", "   ", "one", "one two", "Straße İstanbul K ǅ 漢字 🎵",
    "Licensed under CC BY-NC 4.0. All rights reserved. all rights, reserved",
    "This work is licensed under the GNU General Public License, version 3.",
    "Released under the big MIT License.", "word " * 6000, "x" * 5000,
    "the quick brown fox jumps over the lazy dog", "one<|endoftext|>two <|startoftext|> three",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "d", 0.5, -i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("frequent", [1, 2000])
def test_exact_duplicates_match_a_plain_grouping(docs, nothing, monkeypatch, frequent):
    # With one frequent text, the other groups take the ordinary shuffle.
    monkeypatch.setattr(exact_dedup, "FREQUENT", frequent)
    groups = defaultdict(list)
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    for i, text in [*enumerate(plain), (5, plain[5])]:
        groups[text].append((-len(TEXTS[i] or ""), i))
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        group = groups[plain[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"]) == (min(group)[1], len(group))
        assert row["text_sha256"] == hashlib.sha256(plain[row["doc_id"]].encode()).hexdigest()
    assert sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_fingerprints_and_groups_match_all_pairs(docs, nothing):
    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in enumerate(TEXTS)}
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    for i, row in found.items():
        linked = {i}
        while True:
            more = {j for j in prints for k in linked if (prints[j] ^ prints[k]).bit_count() <= 3}
            if more == linked:
                break
            linked = more
        assert (row["fingerprint"], row["component_id"]) == (f"{prints[i]:016x}", min(linked))
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(nothing).count() == 0


def test_pivot_tables_lose_no_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 63, (400, 3), np.uint64), axis=1)
    values = np.unique(np.concatenate([base, np.tile(base, 10) ^ flips]))
    truth = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    left, right = simhash.linked_pairs(values, 3)
    assert sorted(zip(left, right)) == sorted(map(tuple, truth))
    masks = np.array([m & (1 << 64) - 1 for m in simhash.range_masks(3)], np.uint64)
    assert all(((values[a] ^ values[b]) & masks == 0).any() for a, b in truth)


def test_large_groups_of_close_fingerprints_stay_together(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 16)
    rows = [(i, " ".join(f"w{j}" for j in range(400)) + f" end{i}") for i in range(120)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    values = np.array([int(r["fingerprint"], 16) for r in found], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    ids = np.array([r["doc_id"] for r in found])
    assert [r["component_id"] for r in found] == [ids[x].min() for x in reach]


def test_a_key_with_several_texts_neither_loses_nor_makes_links(spark):
    near = [(i, " ".join(f"w{j}" for j in range(400)) + f" end{i}") for i in range(120)]
    rows = [*near, *((i, f"quite another text {i % 120}") for i in range(240))]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    values = np.array([int(r["fingerprint"], 16) for r in found], np.uint64)
    reach = np.linalg.matrix_power((np.bitwise_count(values[:, None] ^ values) <= 3).astype(float), 8) > 0
    ids = np.array([r["doc_id"] for r in found])
    assert [r["component_id"] for r in found] == [ids[x].min() for x in reach]


def test_license_phrases_match_a_plain_search(docs, nothing):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in license_scan.scanned(docs).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row["doc_id"]] or "")
        words = word.findall(lower)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    labels = {r["doc_id"]: r["labels"] for r in license_scan.scanned(docs).collect()}
    assert labels[8] == "cc-by,cc-by-nc-4.0,reserved"
    assert (labels[9], labels[10], labels[0]) == ("gpl,gpl-3.0", "mit", "")
    assert license_scan.scanned(nothing).count() == 0


def test_a_word_that_changes_the_license_rules_out_the_plain_notice(spark):
    cases = {
        "Licensed under CC BY 4.0": "cc-by,cc-by-4.0", "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0",
        "Licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
        "Licensed under the GNU Affero General Public License, version 3": "agpl,gpl",
        "Licensed under the GNU Library General Public License, version 2": "gpl,lgpl",
        "Licensed under the well known GNU General Public License, version 3": "gpl,gpl-3.0",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scanned(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_headers_and_identifier_lines_name_the_license(spark):
    cases = {
        "The MIT License (MIT)\n\nCopyright": "mit",
        "                Apache License\n        Version 2.0, January 2004": "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache-2.0",
        "# SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
        "SPDX-License-Identifier: LGPL-2.1": "lgpl",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: ISC": "", "the license version 2 0": "",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scanned(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, nothing):
    with open(_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = byte_bpe.read_ranks(lines.readlines())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encoded(docs, ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = np.array(own.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.encoded(nothing, ranks).count() == 0


def test_texts_without_spaces_need_little_memory():
    """Long words neither pile up in a query's rounds nor stay in a worker's table."""
    with open(_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = byte_bpe.read_ranks(lines.readlines())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng, signs = np.random.default_rng(7), [chr(c) for c in range(0x4E00, 0x5200)]
    texts = ["。".join("".join(rng.choice(signs, 80)) for _ in range(50)) for _ in range(60)]
    codec = byte_bpe.Codec(ranks)
    for text, (ids, decoded) in zip(texts, codec.code(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text) and decoded == text.encode()
    assert codec.db.execute("SELECT current_setting('temp_directory')").fetchone() == ("",)

    table = words.WordTable(lambda new: (new,), 1_000_000)
    for i in range(40):
        table.numbers([[f"{i}" + "x" * 1_000_000]])
        assert sum(map(len, table.columns[0])) <= words.MOST_CHARACTERS + 1_000_010


def test_shared_prefixes_count_like_every_segmentation():
    scores = {b"a": -2.0, b"b": -2.5, b"c": -3.0, b"ab": -3.0, b"abc": -7.0, b"bc": -3.1, b"ca": -9.0}

    def best(word):
        return max(((s + scores[word[:i]], n - 1) for i in range(1, len(word) + 1) if word[:i] in scores
                    for s, n in [best(word[i:])]), default=(0.0, 0))

    words = sorted({bytes(w.tolist()) for n in range(1, 6) for w in np.random.default_rng(n).choice(list(b"abc"), (60, n))})
    assert token_counts.count_words(words, scores, 3) == [-best(w)[1] for w in words]


def test_token_counts_of_odd_rows(docs, nothing):
    scores = token_counts.rank_scores({bytes([b]): b for b in range(256)})
    found = {r["doc_id"]: r for r in token_counts.token_counts(docs, scores).collect()}
    assert all(r["n_tokens"] == len((TEXTS[i] or "").encode()) for i, r in found.items())
    assert token_counts.token_counts(nothing, scores).count() == 0


def test_packing_places_every_id_once(docs, nothing):
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    found = packing.packed(docs.dropDuplicates(["doc_id"]), _file("word_bpe_49k.json"), 256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for row in sorted(pieces[i], key=lambda r: r["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            assert row["ids_crc32"] == zlib.crc32(ids[at:at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.packed(nothing, _file("word_bpe_49k.json")).count() == 0


def test_patterns_hold_every_piece_with_little_waste():
    sizes = np.random.default_rng(3).integers(1, 65, 20_000)
    histogram = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True))))
    used, sequences = defaultdict(int), 0
    for pattern, times in cut_patterns(histogram, 64):
        assert sum(size * n for size, n in pattern.items()) <= 64
        sequences += times
        for size, n in pattern.items():
            used[size] += n * times
    assert used == histogram
    assert sequences <= 1.02 * sizes.sum() / 64 or sequences <= (sizes > 32).sum() + 50


def test_shards_hold_nearly_equal_bytes(spark, docs, nothing):
    # A third of the rows hold one text, and sizes vary widely.
    rows = [(i, "copy of one text" if i % 3 == 0 else "w" * (i % 97) + str(i)) for i in range(3000)]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for row in found:
        text = rows[row["doc_id"]][1].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        size[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(found) == 3000 and sorted(size) == list(range(8))
    assert max(size.values()) <= 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(docs).count() == len(TEXTS) + 1
    assert sharding.sharded(nothing).count() == 0


def test_quality_separates_held_out_junk(spark, docs, nothing):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("ta", "ri", "so", "ne") for b in ("lo", "mi", "ka", "du")]
    good = [" ".join(rng.choice(words, 40)) + "." for _ in range(300)]
    junk = [" ".join(f"{w}$$$" for w in rng.choice(words, 40)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*good, *junk])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    texts = texts.selectExpr("*", "1 AS _key", "2 AS _label", "3 AS quality")
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in rows if i % 4] + [(None, 1), (4, None), (9999, 0)],
                                   "doc_id long, quality int")
    weights = quality.train(texts, labels)
    scored = texts.where("doc_id % 4 = 0").withColumn("score", quality.probability(texts["text"], weights)).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] < 300) for r in scored)
    odd = docs.select(quality.probability(docs["text"], weights).alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in odd)
    assert not quality.train(nothing, labels.where("false")).any()
