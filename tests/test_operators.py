"""Operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunepulse.operators.counting import audience_rollup
from tunepulse.operators.dictionary import (DictionaryTooLarge, chart_names,
                                            chart_names_positional, clean_chart_names,
                                            dictionary_terms, drop_collaborations,
                                            genre_members, shadowed_terms, term_list)
from tunepulse.operators.ranking import (lookback, top_k, totals_with_latest_followers,
                                         totals_with_lowest_count_followers)
from tunepulse.operators.series import l2_normalize, previous_hour_change
from tunepulse.operators.store import resolve_store, stored_table, upsert_by_count

T = dt.datetime


def test_dictionary_terms_priority_and_limit(spark):
    lines = [(1, "DJ X"), (2, "  "), (3, "dj x\r"), (4, "Nova\t")] + [(i, f"name{i}") for i in range(5, 121)]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    terms = {r["term"]: r["priority"] for r in dictionary_terms(df, 99).collect()}
    assert terms["dj x"] == 1 and terms["nova"] == 4
    assert "" not in terms and "name99" in terms and "name100" not in terms
    assert len(terms) == 2 + 95
    assert term_list(dictionary_terms(df, 99))[:2] == ["dj x", "nova"]


def test_dictionary_size_is_checked(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1, 31)], "line_no bigint, line string")
    try:
        term_list(dictionary_terms(df, 99), max_terms=10)
    except DictionaryTooLarge:
        return
    raise AssertionError("a dictionary above the limit was accepted")


def test_shadowed_terms_against_brute_force(spark):
    names = ["ash", "cash orvel", "old rivo", "cold rivo", "nuvo", "casanuvo trio", "zo", "ix"]
    df = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "line_no bigint, line string")
    got = {tuple(r) for r in shadowed_terms(dictionary_terms(df)).collect()}
    want = {(a, b, names.index(a) < names.index(b)) for a in names for b in names if a != b and a in b}
    assert got == want


def test_genre_members(spark):
    df = spark.createDataFrame([("rnb", ["Nova", "nova ", None, "", "ash"]), ("empty", []), ("none", None)],
                               "genre string, members array<string>")
    assert sorted(tuple(r) for r in genre_members(df).collect()) == [("rnb", "ash"), ("rnb", "nova")]


def test_chart_fields(spark):
    lines = [(1, "year,artist,title"), (2, '1,"Rain, Sun & Snow",1999'), (3, "2,Soft Echo,x\r"),
             (4, ""), (5, "only"), (6, '3,"Thisa ""Isel""",x'), (7, "4, padded ,x"), (8, "5,")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    assert sorted(tuple(r) for r in chart_names(df).collect()) == [
        (2, "Rain, Sun & Snow"), (3, "Soft Echo"), (6, 'Thisa "Isel"'), (7, " padded "), (8, "")]
    assert sorted(tuple(r) for r in chart_names_positional(df).collect()) == [
        (2, '"Rain'), (3, "Soft Echo"), (6, '"Thisa ""Isel"""'), (7, " padded "), (8, "")]


def test_chart_fields_against_python_csv(spark, medium):
    import csv
    rows = spark.read.parquet(f"{medium}/chart_lines.parquet").collect()
    want = set()
    for r in rows:
        if r["line_no"] == 1:
            continue
        fields = next(csv.reader([r["line"].rstrip("\r")]), [])
        if len(fields) >= 2:
            want.add((r["line_no"], fields[1]))
    got = {tuple(r) for r in chart_names(spark.read.parquet(f"{medium}/chart_lines.parquet")).collect()}
    assert got == want


def test_collaborations(spark):
    names = ["A Featuring B", "A & B", "Soft Echo", "Andy Vale", "Salt and Sea", "A feat. B", "A Feat. B", "Swift"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert sorted(r[0] for r in drop_collaborations(df).collect()) == ["A feat. B", "Salt and Sea"]


def test_clean_chart_names_cases(spark):
    df = spark.createDataFrame([(1, "h,artist"), (2, '1,"Straße",x'), (3, "2,straße,x"), (4, '3,"",x'),
                                (5, "4,Straße,x")], "line_no bigint, line string")
    got = sorted(tuple(r) for r in clean_chart_names(df).collect())
    assert got == [("Straße", "straße", "STRASSE"), ("straße", "straße", "STRASSE")]


def test_audience_rollup_takes_independent_maxima(spark):
    df = spark.createDataFrame([("nova", T(2026, 1, 1, 0, 0, 5), 100, 70), ("nova", T(2026, 1, 1, 0, 0, 50), 90, 80),
                                ("nova", T(2026, 1, 1, 0, 1, 1), None, None)],
                               "name string, time timestamp, followers bigint, popularity int")
    got = sorted(tuple(r) for r in audience_rollup(df, "1 minute").collect())
    assert got == [("nova", T(2026, 1, 1, 0, 0), 100, 80, 2), ("nova", T(2026, 1, 1, 0, 1), None, None, 1)]


def _writes(spark, rows):
    return spark.createDataFrame(rows, "table_name string, name string, time timestamp, count bigint, "
                                       "followers bigint, written_at timestamp")


def test_store_resolution_and_upsert_by_count(spark):
    w = T(2026, 1, 1, 1)
    rows = [("result", "Nova", T(2026, 1, 1, 0, 1), 5, 10, w), ("result", "nova ", T(2026, 1, 1, 0, 2), 5, 11, w),
            ("result", "nova", T(2026, 1, 1, 0, 3), 3, 12, w),
            ("result", "nova", T(2026, 1, 1, 0, 3), 4, None, w), ("result", "nova", T(2026, 1, 1, 0, 3), 2, 9,
                                                                  T(2026, 1, 1, 0, 59))]
    df = _writes(spark, rows + rows)
    by_time = stored_table(df, "result")
    assert by_time.agg(F.sum("count")).collect()[0][0] == 14
    assert {tuple(r)[:3] for r in by_time.collect()} == {("nova", T(2026, 1, 1, 0, 1), 5),
                                                         ("nova", T(2026, 1, 1, 0, 2), 5),
                                                         ("nova", T(2026, 1, 1, 0, 3), 4)}
    by_count = upsert_by_count(df)
    assert by_count.agg(F.sum("count")).collect()[0][0] == 5 + 4 + 3 + 2
    assert resolve_store(df).count() == 3
    again = resolve_store(_writes(spark, list(reversed(rows)) * 3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, resolve_store(df).collect()))


def test_lookback_bounds_and_totals(spark):
    at = F.to_timestamp(F.lit("2026-01-01 06:00:00"))
    df = spark.createDataFrame([("a", T(2026, 1, 1, 5, 49), 1, 1), ("a", T(2026, 1, 1, 5, 50), 3, 100),
                                ("a", T(2026, 1, 1, 5, 59), 5, 110), ("a", T(2026, 1, 1, 6, 0), 7, 1)],
                               "name string, time timestamp, count bigint, followers bigint")
    kept = lookback(df, at, "10 MINUTES")
    assert sorted(r["time"].minute for r in kept.collect()) == [50, 59]
    assert tuple(totals_with_latest_followers(kept).collect()[0]) == ("a", 8, 110)
    assert tuple(totals_with_lowest_count_followers(kept).collect()[0]) == ("a", 8, 100)


def test_top_k_ties_go_alphabetical(spark):
    df = spark.createDataFrame([(f"n{i:02d}", 5, None) for i in range(12, 0, -1)],
                               "name string, count bigint, followers bigint")
    got = top_k(df, 10).orderBy("rank").collect()
    assert [r["name"] for r in got] == [f"n{i:02d}" for i in range(1, 11)]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_l2_normalize_cases(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 4), ("b", 1, 0), ("b", 2, 0), ("c", 1, 30000000),
                                ("c", 2, 40000000), ("d", 1, None), ("d", 2, 5)],
                               "name string, t int, v bigint")
    got = {(r["name"], r["t"]): r["s"] for r in l2_normalize(df, "v", "s").collect()}
    assert got[("a", 1)] == 0.6 and got[("a", 2)] == 0.8
    assert got[("b", 1)] == 0.0 and got[("c", 2)] == 0.8
    assert got[("d", 1)] is None and got[("d", 2)] == 1.0


def test_previous_hour_change_skips_gaps(spark):
    df = spark.createDataFrame([("a", T(2026, 1, 1, 0), 10), ("a", T(2026, 1, 1, 1), 15),
                                ("a", T(2026, 1, 1, 3), 20), ("a", T(2026, 1, 1, 4), None)],
                               "name string, time timestamp, followers bigint")
    got = [r["growth"] for r in previous_hour_change(df, "followers", "growth").orderBy("time").collect()]
    assert got == [None, 5, None, None]
