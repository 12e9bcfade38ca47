"""Surge words, untracked artists and the store rebuild against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

import brute
from compare import rows_of_spark
from tunepulse.plans import dictionary_jobs, discovery_jobs, rebuild_jobs
from tunepulse.sources.sinks import read_current

WIDTHS = {"live": 1, "result": 60, "realtime": 600, "twittertrend": 3600}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _floor(t, seconds):
    return t - dt.timedelta(seconds=(t - dt.datetime(2026, 3, 1)).total_seconds() % seconds)


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _tweets(folder):
    """The JSON object of every archive line, each line once."""
    lines = {(r["source_file"], r["line_no"]): r["value"] for r in brute.rows(folder, "tweet_archive")}
    return [o for o in map(brute.json_object, lines.values()) if o and isinstance(o.get("text"), str)]


def test_surge_words(spark, folder):
    terms, hours = brute.terms(folder), defaultdict(lambda: defaultdict(list))
    for p in brute.posts(folder):
        if name := brute.tag(p["text"], terms):
            hours[name][_floor(p["time"], 3600)].append(set(re.findall(r"[^\W_]+", p["text"].lower())))
    want = []
    for name, posts in hours.items():
        surge = min(posts, key=lambda t: (-len(posts[t]), t))
        every = Counter(w for words in posts.values() for ws in words for w in ws)
        here = Counter(w for ws in posts[surge] for w in ws)
        kept = [(-n / every[w], -n, w) for w, n in here.items() if 10 * n >= len(posts[surge])]
        want += [(name, i, surge, w, -n, every[w]) for i, (_, n, w) in enumerate(sorted(kept)[:10], 1)]
    assert rows_of_spark(discovery_jobs.mention_surge_words(spark, folder)) == sorted(want, key=repr)


def test_untracked_artists(spark, folder):
    tracked = brute.terms(folder)
    names = {r["name_lower"].strip(brute.SPACE) for r in dictionary_jobs.build_artist_dictionary(spark, folder).collect()}
    posts, gained = Counter(), Counter()
    for text in (o["text"].lower() for o in _tweets(folder)):
        found = [n for n in names - {""} - set(tracked) if n in text]
        posts.update(found)
        gained.update(found if not brute.tag(text, tracked) else [])
    want = [(n, posts[n], gained[n]) for n in posts]
    assert rows_of_spark(discovery_jobs.untracked_artist_mentions(spark, folder)) == sorted(want, key=repr)


def test_store_rebuild(spark, folder, scratch_dir):
    terms, posts, statuses, polls = brute.terms(folder), [], {}, {}
    for o in _tweets(folder):
        posts.append((brute.archive_time(o.get("created_at")), brute.fold(o["text"])))
    for r in sorted(brute.rows(folder, "status_records"), key=lambda r: r["received_at"]):
        statuses.setdefault(r["status_id"], (brute.live_time(r["created_at"]), r["text"]))
    counts, followers = Counter(), {}
    for time, text in posts + list(statuses.values()):
        if time and text is not None and (name := brute.tag(text, terms)):
            counts.update((table, name, _floor(time, width)) for table, width in WIDTHS.items())
    for r in brute.rows(folder, "search_responses"):
        items = ((r["response"] or {}).get("artists") or {}).get("items")
        if r["http_status"] == 200 and items:
            polls[r["query"], r["polled_at"]] = items[0]
    for (_, at), hit in polls.items():
        if hit and hit["name"] is not None:
            for table, width in {"result": 60, "spotifytrend": 3600}.items():
                key = (table, hit["name"].strip(brute.SPACE).lower(), _floor(_naive(at), width))
                seen = [followers.get(key), (hit["followers"] or {}).get("total")]
                followers[key] = max((x for x in seen if x is not None), default=None)
    want = [(*key, counts.get(key), followers.get(key)) for key in counts | dict.fromkeys(followers)
            if key[0] != "result" or (key in counts and key in followers)]

    out, rejects = f"{scratch_dir}/store", f"{scratch_dir}/rejects"
    for _ in range(2):
        found = rows_of_spark(rebuild_jobs.store_rebuild(spark, folder, out, rejects))
        assert found == sorted(want, key=repr)
    assert {r["feed"] for r in read_current(spark, rejects).select("feed").distinct().collect()} == {
        "archive", "live", "polls"}
