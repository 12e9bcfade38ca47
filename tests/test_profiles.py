"""Artist profiles, the audit of the store and reports over recent hours against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from compare import rows_of_spark
from tunepulse.plans import profile_jobs, store_jobs, topic_jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _key(name):
    return None if name is None else name.strip(brute.SPACE).lower()


def test_artist_profiles(spark, folder):
    priority = {}
    for r in brute.rows(folder, "artist_lines"):
        if 1 <= r["line_no"] <= 99 and _key(r["line"]):
            priority[_key(r["line"])] = min(r["line_no"], priority.get(_key(r["line"]), 99))
    genres, charted, polls = defaultdict(set), Counter(), defaultdict(list)
    for r in brute.rows(folder, "genre_lists"):
        for member in r["members"] or []:
            genres[_key(member)].add(r["genre"])
    for r in brute.rows(folder, "chart_lines"):
        fields = next(csv.reader([(r["line"] or "").removesuffix("\r")]), [])
        if r["line_no"] > 1 and len(fields) > 1:
            charted[_key(fields[1].replace('"', ""))] += 1
    for r in brute.rows(folder, "search_responses"):
        items = ((r["response"] or {}).get("artists") or {}).get("items") or []
        hit = next((i for i in items if i and i["name"] is not None and _key(i["name"]) == _key(r["query"])), None)
        if r["http_status"] == 200 and hit:
            polls[_key(r["query"])].append((r["polled_at"], r["query"], hit))
    got = {r["name"]: r for r in profile_jobs.artist_profiles(spark, folder).collect()}
    assert got.keys() == priority.keys()
    for name, row in got.items():
        assert (row["priority"], row["genres"], row["chart_entries"]) == (
            priority[name], sorted(genres[name]), charted[name]), name
        service = (row["artist_id"], row["url"], row["popularity"], row["followers"])
        if not polls[name]:
            assert row["read_at"] is None and service == (None,) * 4
            continue
        at = max(p[0] for p in polls[name])
        query = min(p[1] for p in polls[name] if p[0] == at)
        assert row["read_at"].timestamp() == at.replace(tzinfo=at.tzinfo or dt.timezone.utc).timestamp()
        assert service in [(h["id"], (h["external_urls"] or {}).get("spotify"), h["popularity"],
                            (h["followers"] or {}).get("total")) for t, q, h in polls[name] if (t, q) == (at, query)]


def test_store_audit(spark, folder):
    stored, expected = {}, {}
    for r in store_jobs.store_compaction(spark, folder).collect():
        if r["table_name"] in ("twittertrend", "spotifytrend"):
            value = r["count"] if r["table_name"] == "twittertrend" else r["followers"]
            stored[r["table_name"], r["name"], r["time"]] = value
    terms, counts = brute.terms(folder), Counter()
    for p in brute.posts(folder):
        if name := brute.tag(p["text"], terms):
            counts[name, p["time"].replace(minute=0, second=0)] += 1
    for (name, time), n in counts.items():
        expected["twittertrend", name, time] = n
    for r in topic_jobs.hourly_followers(spark, folder).collect():
        expected["spotifytrend", r["name"], r["time"]] = r["followers"]
    want = []
    for key in stored.keys() | expected.keys():
        finding = "missing" if key not in stored else "extra" if key not in expected else "differs"
        if finding != "differs" or stored[key] != expected[key]:
            want.append((*key, finding, stored.get(key), expected.get(key)))
    got = rows_of_spark(profile_jobs.store_audit(spark, folder))
    assert got == sorted(want, key=repr)
    assert {row[3] for row in got} == {"missing", "extra", "differs"}


def test_trend_from_topic_counts_only_its_hours(spark, folder):
    as_of = dt.datetime(2026, 3, 15, 12, 30)
    inside = lambda time: as_of - dt.timedelta(hours=5) <= time < as_of
    terms, series = brute.terms(folder), {"count": Counter(), "followers": {}}
    for p in brute.posts(folder):
        hour = p["time"].replace(minute=0, second=0)
        if inside(hour) and (name := brute.tag(p["text"], terms)):
            series["count"][name, hour] += 1
    for r in topic_jobs.hourly_followers(spark, folder).collect():
        if inside(r["time"]):
            series["followers"][r["name"], r["time"]] = r["followers"]
    scaled = {}
    for column, points in series.items():
        length = Counter()
        for (name, _), v in points.items():
            length[name] += (v or 0) ** 2
        scaled[column] = {k: v / length[k[0]] ** 0.5 if v is not None and length[k[0]] else None
                          for k, v in points.items()}
    got = {(r["name"], r["time"]): (r["count_scaled"], r["followers_scaled"])
           for r in topic_jobs.trend_compare_from_topic(spark, folder, str(as_of)).collect()}
    assert got.keys() == scaled["count"].keys() | scaled["followers"].keys()
    for key, values in got.items():
        assert values == pytest.approx((scaled["count"].get(key), scaled["followers"].get(key))), key


def test_top_artists_from_topic_equal_those_of_all_minutes(spark, folder):
    as_of = dt.datetime(2026, 3, 15, 12, 0)
    members = {_key(m) for r in brute.rows(folder, "genre_lists") if r["genre"] == "promo" for m in r["members"] or []}
    counts, latest = Counter(), {}
    for r in topic_jobs.mention_audience_join_batch(spark, folder).collect():
        if r["name"] in members and as_of - dt.timedelta(hours=1) <= r["time"] < as_of:
            counts[r["name"]] += r["count"]
            latest[r["name"]] = max(latest.get(r["name"], (r["time"], None)), (r["time"], r["followers"]),
                                    key=lambda point: point[0])
    order = sorted(counts, key=lambda name: (-counts[name], name))[:10]
    got = topic_jobs.top_artists_by_genre_from_topic(spark, folder, "promo", str(as_of)).orderBy("rank").collect()
    assert [(r["name"], r["count"]) for r in got] == [(name, counts[name]) for name in order]
    assert all(r["followers"] == latest[r["name"]][1] for r in got)
