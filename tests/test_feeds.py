"""Feed jobs checked against plain-Python versions of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

import brute
from compare import rows_of_spark
from tunepulse.plans import analytics_jobs, ingest_jobs, topic_jobs

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_tagging_and_minute_counts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    term_list = brute.terms(folder)
    posts = brute.posts(folder)
    want_tags = sorted(((p["partition"], p["offset"], brute.tag(p["text"], term_list)) for p in posts), key=repr)
    assert rows_of_spark(topic_jobs.tag_posts(spark, folder)) == want_tags
    counts = collections.defaultdict(lambda: [0, None])
    for p in posts:
        name = brute.tag(p["text"], term_list)
        if name:
            key = (name, p["time"].replace(second=0))
            counts[key][0] += 1
            counts[key][1] = max(counts[key][1] or p["time"], p["time"])
    want = sorted(((k[0], k[1], c, last) for k, (c, last) in counts.items()), key=repr)
    assert rows_of_spark(topic_jobs.mention_counts_1m(spark, folder)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_multi_mentions(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    term_list = brute.terms(folder)
    want = []
    for p in brute.posts(folder):
        found = [t for t in term_list if t in p["text"].lower()]
        if len(found) >= 2:
            want.append((p["partition"], p["offset"], found[0], len(found)))
    assert rows_of_spark(topic_jobs.multi_mention_posts(spark, folder)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_archive_backfill(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lines = {(r["source_file"], r["line_no"]): r["value"] for r in brute.rows(folder, "tweet_archive")}
    want = []
    for (f, n), value in lines.items():
        obj = brute.json_object(value)
        if obj is None or not isinstance(obj.get("created_at"), str) or not isinstance(obj.get("text"), str):
            continue
        t = brute.archive_time(obj["created_at"])
        if t is not None:
            want.append((f, n, brute.fold(obj["text"]), t))
    assert rows_of_spark(ingest_jobs.archive_backfill(spark, folder)) == sorted(want, key=repr)
    encoded = ingest_jobs.json_encode_posts(spark, folder).collect()
    by_key = {(f, n): (text, t) for f, n, text, t in want}
    for r in encoded:
        msg = json.loads(r["value"])
        text, t = by_key[(r["source_file"], r["line_no"])]
        assert list(msg) == ["text", "time"]
        assert msg == {"text": text, "time": t.strftime("%Y-%m-%d %H:%M:%S")}


def _first_statuses(folder):
    first = {}
    for r in brute.rows(folder, "status_records"):
        k = r["status_id"]
        if k not in first or r["received_at"] < first[k]["received_at"]:
            first[k] = r
    return first


@pytest.mark.parametrize("scale", SCALES)
def test_live_status_ingest(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    keywords = brute.terms(folder, 399)
    want = []
    for sid, r in _first_statuses(folder).items():
        t = brute.live_time(r["created_at"])
        if r["text"] is not None and t is not None and brute.tag(r["text"], keywords):
            want.append((sid, r["text"], t))
    assert rows_of_spark(ingest_jobs.live_status_ingest(spark, folder)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_authors(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    term_list = brute.terms(folder)
    groups = collections.defaultdict(list)
    for sid, r in _first_statuses(folder).items():
        t = brute.live_time(r["created_at"])
        name = brute.tag(r["text"], term_list) if r["text"] is not None else None
        if t is not None and name:
            groups[(name, t.replace(minute=0, second=0))].append(r["user_id"])
    want = sorted(((k[0], k[1], len(v), len(set(v))) for k, v in groups.items()), key=repr)
    assert rows_of_spark(analytics_jobs.distinct_authors_per_artist(spark, folder)) == want
    approx = {(r[0], r[1]): r for r in analytics_jobs.approx_distinct_authors(spark, folder).collect()}
    assert set(approx) == {(w[0], w[1]) for w in want}
    for name, hour, posts, authors in want:
        got = approx[(name, hour)]
        assert got["posts"] == posts
        assert abs(got["authors"] - authors) <= max(1, -(-authors // 10))


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_decoding(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    seen, want = set(), []
    for r in brute.rows(folder, "topic_messages"):
        if r["topic"] != "spotify" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        raw = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        obj = brute.json_object(raw)
        if obj is None:
            want.append((r["partition"], r["offset"], None, None, None, None, None, None, raw))
            continue
        s = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
        i = lambda k: obj.get(k) if type(obj.get(k)) is int else None
        want.append((r["partition"], r["offset"], s("name"), i("followers"), i("popularity"), s("url"),
                     s("genre"), brute.live_time(obj.get("timestamp")), None))
    assert rows_of_spark(topic_jobs.json_decode_snapshots(spark, folder)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_polls(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    polls = {(r["query"], r["polled_at"]): r for r in brute.rows(folder, "search_responses")}
    snaps, mismatch = [], []
    key = lambda s: s.strip(brute.SPACE).lower() if s is not None else None
    for (q, at), r in polls.items():
        items = ((r["response"] or {}).get("artists") or {}).get("items") or []
        if r["http_status"] != 200 or not items:
            continue
        first = items[0]
        snaps.append((q, at.replace(tzinfo=None), first["name"], (first["followers"] or {}).get("total"),
                      first["popularity"], (first["external_urls"] or {}).get("spotify")))
        if key(first["name"]) is None or key(first["name"]) != key(q):
            pos = next((i + 1 for i, it in enumerate(items) if key(it["name"]) == key(q)), None)
            mismatch.append((q, at.replace(tzinfo=None), first["name"], pos))
    assert rows_of_spark(ingest_jobs.audience_snapshot_ingest(spark, folder)) == sorted(snaps, key=repr)
    assert rows_of_spark(ingest_jobs.search_hit_mismatch(spark, folder)) == sorted(mismatch, key=repr)


def test_processing_time_counts_ignore_post_time(spark, medium):
    got = topic_jobs.processing_time_counts(spark, medium).collect()
    assert {r["time"] for r in got} == {dt.datetime(2026, 3, 16, 6, 0, 0)}
    assert sum(r["count"] for r in got) == topic_jobs.mention_counts_1m(spark, medium).groupBy().sum("count").collect()[0][0]
