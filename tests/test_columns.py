"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tunepulse.functions.json_members import integer_value, parse_members, string_value
from tunepulse.functions.matching import first_term, mentions_any, terms_found
from tunepulse.functions.text import ascii_fold, name_key, strip_quotes
from tunepulse.functions.times import (format_time, parse_archive_time, parse_live_time,
                                       parse_post_time, shift_hours)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_first_term_priority_not_position(spark):
    got = one_col(spark, ["ASH meets Nova", "cash only", "hello", None],
                  lambda c: first_term(c, ["nova", "ash"]))
    assert got == ["nova", "ash", None, None]


def test_regex_characters_are_literal(spark):
    got = one_col(spark, ["cash only", "K$D live", "kd live", "m+m vexa!", "mm vexa"],
                  lambda c: first_term(c, ["ash", "k$d", "m+m vexa"]))
    assert got == ["ash", "k$d", None, "m+m vexa", None]


def test_terms_found_and_any(spark):
    got = one_col(spark, ["Old Rivo and Cold Rivo", "none"], lambda c: terms_found(c, ["cold rivo", "old rivo"]))
    assert got == [["cold rivo", "old rivo"], []]
    assert one_col(spark, ["Bëlla Rue!", "bella rue"], lambda c: mentions_any(c, ["bëlla rue"])) == [True, False]


def test_empty_dictionary_tags_nothing(spark):
    assert one_col(spark, ["anything"], lambda c: first_term(c, [])) == [None]


def test_ascii_fold_examples(spark):
    got = one_col(spark, ["Café", "ﬁ", "Straße", "…", "방탄", "a\tb \r", None], ascii_fold)
    assert got == ["Cafe", "fi", "Strae", "...", "", "a\tb \r", None]


def test_ascii_fold_laws_against_python(spark, medium):
    texts = [r["text"] for r in spark.read.parquet(f"{medium}/status_records.parquet")
             .select("text").distinct().collect()]
    texts += ["é́ ＦＵＬＬ width ​ zero", "emoji 🎵 and ① ½"]  # made up for the test
    folded = one_col(spark, texts, ascii_fold)
    for text, out in zip(texts, folded):
        if text is None:
            assert out is None
            continue
        expected = "".join(ch for ch in unicodedata.normalize("NFKD", text) if ord(ch) < 128)
        assert out == expected
        assert out.isascii()
    assert one_col(spark, folded, ascii_fold) == folded


def test_name_key_and_quotes(spark):
    assert one_col(spark, ["  The Band\t\r", "DJ X", None], name_key) == ["the band", "dj x", None]
    assert one_col(spark, ['Thisa "Isel"', '""'], strip_quotes) == ["Thisa Isel", ""]


def test_json_members_check_types(spark):
    rows = ['{"text":"x","time":"2026-03-14 00:00:01","n":5,"s":"5","f":5.0}',
            '{"text":123}', '[1,2]', '{bad', '', '  {"text":"ok"} ', None, '{"text":"a","text":"b"}',
            '{"text":"ok"} trailing', '{"text":null,"n":null}']
    df = spark.createDataFrame([(v,) for v in rows], "v string").withColumn(
        "o", parse_members(F.col("v"), ["text", "n", "s", "f"]))
    got = df.select(F.col("o").isNull(), string_value(F.col("o.text")), integer_value(F.col("o.n")),
                    integer_value(F.col("o.s")), integer_value(F.col("o.f"))).collect()
    assert [tuple(r) for r in got] == [(False, "x", 5, None, None), (False, None, None, None, None),
                                       (True, None, None, None, None), (True, None, None, None, None),
                                       (True, None, None, None, None), (False, "ok", None, None, None),
                                       (True, None, None, None, None), (False, "b", None, None, None),
                                       (True, None, None, None, None), (False, None, None, None, None)]


def test_time_forms(spark):
    values = ["2018-06-25 02:03:04", "Mon Jun 25 02:03:04 +0000 2018", "2026-03-14T02:03:04Z",
              "Xyz Jun 25 02:03:04 +0000 2018", None]
    got = one_col(spark, values, parse_post_time)
    assert got == [dt.datetime(2018, 6, 25, 2, 3, 4), dt.datetime(2018, 6, 25, 2, 3, 4), None, None, None]
    assert one_col(spark, ["Mon Jun 25 02:03:04 +0000 2018"], parse_live_time) == [None]
    assert one_col(spark, ["2018-06-25 02:03:04"], parse_archive_time) == [None]


def test_shift_is_fixed_offset(spark):
    got = one_col(spark, ["2018-06-25 02:03:04", "2018-01-25 02:03:04"],
                  lambda c: format_time(shift_hours(parse_post_time(c), -4)))
    assert got == ["2018-06-24 22:03:04", "2018-01-24 22:03:04"]


@pytest.mark.parametrize("bad", ["2026-3-14 02:03:04", "2026-03-14 02:03:04.5", "2026-03-14"])
def test_live_time_is_strict(spark, bad):
    assert one_col(spark, [bad], parse_live_time) == [None]
