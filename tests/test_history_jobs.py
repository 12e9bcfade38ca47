"""As-of followers, silences, running totals, store refreshes and misspellings against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import rows_of_spark
from test_streaming import _dictionary, _land, _post
from tunepulse.functions.times import parse_post_time
from tunepulse.operators.asof import latest_known
from tunepulse.plans import discovery_jobs, ingest_jobs, reach_jobs, refresh_jobs, store_jobs, topic_jobs
from tunepulse.plans.analytics_jobs import tagged_statuses
from tunepulse.streaming import running_jobs

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _tagged(folder):
    terms = brute.terms(folder)
    return [(brute.tag(p["text"], terms), p["time"]) for p in brute.posts(folder)]


def test_followers_as_of_every_minute(spark, folder):
    readings = defaultdict(list)
    for r in topic_jobs.minute_followers(spark, folder).where("followers IS NOT NULL").collect():
        readings[r["name"]].append((r["time"], r["followers"]))
    counts = topic_jobs.mention_counts_1m(spark, folder).collect()
    expected = []
    for r in counts:
        time, followers = max((x for x in readings[r["name"]] if x[0] <= r["time"]), default=(None, None))
        expected.append((r["name"], r["time"], r["count"], followers, time))
    assert sorted(expected, key=repr) == rows_of_spark(topic_jobs.mention_audience_asof(spark, folder))


def test_a_value_is_carried_over_many_blocks(spark):
    day = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([("a", day + dt.timedelta(days=d, hours=h)) for d in (0, 3, 9) for h in (1, 2, 5)]
                                 + [("b", day)], "name string, time timestamp")
    readings = spark.createDataFrame([("a", day + dt.timedelta(hours=2), 1), ("a", day + dt.timedelta(days=3, hours=4), 2),
                                      ("c", day, 3)], "name string, time timestamp, value int")
    found = latest_known(rows, readings, ["name"]).orderBy("name", "time").select("latest.value").collect()
    assert [r["value"] for r in found] == [None, 1, 1, 1, 1, 2, 2, 2, 2, None]


def test_silences_match_a_plain_search(spark, folder):
    posts = _tagged(folder)
    end, times = max(t for _, t in posts), defaultdict(set)
    for name, t in posts:
        times[name].add(t)
    expected = {(name, t, t + HOUR) for name, seen in times.items() if name for t in seen
                if t + HOUR <= end and not any(t < x < t + HOUR for x in seen)}
    found = rows_of_spark(running_jobs.artist_silence_alerts(spark, folder))
    assert set(found) == expected and len(found) == len(expected) > 0


def test_silences_go_out_once_and_in_time(spark, scratch_dir):
    # Made-up posts for the test.
    _dictionary(scratch_dir, ["nova", "ash"])
    _land(scratch_dir, "topic_messages.parquet", [_post(0, 0, "nova"), _post(1, 30, "nova"), _post(2, 95, "nobody"),
                                                  _post(3, 40, "ash"), _post(4, 99, "ash")])

    def alerts():
        found = running_jobs.artist_silence_alerts(spark, scratch_dir, f"{scratch_dir}/job", complete=False)
        return [(r["name"], r["last_mention"].minute) for r in found.orderBy("time").collect()]

    # The watermark is six hours behind, so nothing is certain yet; a late post then fills one gap.
    assert alerts() == []
    _land(scratch_dir, "topic_messages-2.parquet", [_post(5, 85, "nova"), _post(6, 9 * 60, "nobody")])
    alerts()
    _land(scratch_dir, "topic_messages-3.parquet", [_post(7, 9 * 60 + 1, "nobody")])
    assert alerts() == [("nova", 25), ("ash", 39)] == alerts()


def _bursts(times):
    found = []
    for t in sorted(times):
        if not found or t - found[-1][-1] > dt.timedelta(minutes=10):
            found.append([])
        found[-1].append(t)
    for burst in found:
        minutes = Counter(t.replace(second=0) for t in burst)
        peak = max(minutes.values())
        yield burst[0], burst[-1], len(burst), min(t for t in minutes if minutes[t] == peak), peak


def test_bursts_match_a_plain_search(spark, folder):
    times = defaultdict(list)
    for name, t in _tagged(folder):
        times[name].append(t)
    expected = [(name, *burst) for name, seen in times.items() if name for burst in _bursts(seen)]
    assert rows_of_spark(running_jobs.mention_sessions(spark, folder)) == sorted(expected, key=repr)


def test_a_late_post_joins_two_bursts(spark, scratch_dir):
    # Made-up posts for the test.
    _dictionary(scratch_dir, ["nova"])
    _land(scratch_dir, "topic_messages.parquet", [_post(0, 0, "nova"), _post(1, 15, "nova"), _post(2, 60, "nova")])
    run = lambda: [r["posts"] for r in running_jobs.mention_sessions(
        spark, scratch_dir, f"{scratch_dir}/job", complete=False).orderBy("start_time").collect()]
    assert run() == []
    _land(scratch_dir, "topic_messages-2.parquet", [_post(3, 8, "nova"), _post(4, 8 * 60, "nova")])
    run()
    _land(scratch_dir, "topic_messages-3.parquet", [_post(5, 8 * 60 + 1, "nova")])
    assert run() == [3, 1] == run()


def test_reach_of_a_span(spark, folder, scratch_dir):
    posts = tagged_statuses(spark, folder)
    accounts = defaultdict(set)
    for r in posts.where("time >= '2026-03-14 18:00:00' AND time < '2026-03-15 06:00:00'").collect():
        accounts[r["name"]].add(r["user_id"])
    expected = [(a, b, len(accounts[a] | accounts[b]), len(accounts[a] & accounts[b]))
                for a in accounts for b in accounts if a <= b]
    # So few accounts are held exactly.
    assert rows_of_spark(reach_jobs.author_reach(spark, folder)) == sorted(expected, key=repr)
    for day in ("2026-03-15", "2026-03-14"):
        reach_jobs.store_reach(posts.where(F.to_date("time") == day), scratch_dir)
    assert rows_of_spark(reach_jobs.author_reach(spark, folder, store=scratch_dir)) == sorted(expected, key=repr)


def test_running_totals(spark, folder):
    expected = defaultdict(lambda: [0, 0, None])
    archive = [(r["name"], r["time"]) for r in ingest_jobs.archive_mentions(spark, folder).collect()]
    for side, posts in enumerate((archive, _tagged(folder))):
        for name, t in posts:
            if name:
                row = expected[name]
                row[side] += 1
                row[2] = max(t, row[2] or t)
    found = rows_of_spark(running_jobs.mention_counts_seeded_stream(spark, folder))
    assert found == sorted(((n, a, s, a + s, t) for n, (a, s, t) in expected.items()), key=repr)


def test_running_totals_resume_without_the_archive(spark, small, scratch_dir):
    # Made-up posts for the test, after the archive of the smallest tables.
    name = brute.terms(small)[3]
    for table in ("tweet_archive", "artist_lines"):
        os.symlink(f"{small}/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    _land(scratch_dir, "topic_messages.parquet", [_post(0, 0, name), _post(0, 0, name), _post(1, 60 * 24 * 9, name)])
    run = lambda: running_jobs.mention_counts_seeded_stream(spark, scratch_dir, f"{scratch_dir}/job").where(
        F.col("name") == name).first()
    first = run()
    assert first["archived"] > 0 and first["streamed"] == 2 and first["count"] == first["archived"] + 2
    os.remove(f"{scratch_dir}/tweet_archive.parquet")
    _land(scratch_dir, "topic_messages-2.parquet", [_post(2, 5, name, arrive_minute=60 * 24 * 9)])
    assert run()["count"] == first["count"] + 1 == run()["count"]


def test_refresh_equals_a_full_resolution(spark, folder, scratch_dir):
    since = dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc)
    rows = brute.rows(folder, "store_writes")
    key = lambda r: (r["table_name"], r["name"].strip(brute.SPACE).lower(), r["time"])
    old = {key(r) for r in rows if r["written_at"] < since}
    new = {key(r) for r in rows if r["written_at"] >= since}
    full = store_jobs.store_compaction(spark, folder)
    counts = {(r["table_name"], r["name"], r["time"].replace(tzinfo=dt.timezone.utc)): r["count"] for r in full.collect()}
    expected = []
    for part in {(k[0], k[2].date()) for k in new}:
        own = lambda keys: {k for k in keys if (k[0], k[2].date()) == part}
        values = [counts[k] for k in own(counts) if counts[k] is not None]
        expected.append((*part, len(own(new) - old), len(own(new) & old), len(own(counts)), sum(values) if values else None))
    assert rows_of_spark(refresh_jobs.store_refresh(spark, folder)) == sorted(expected, key=repr)

    store, writes = f"{scratch_dir}/store", spark.read.parquet(f"{folder}/store_writes.parquet")
    refresh_jobs.apply_writes(spark, writes.where(F.col("written_at") < since), store)
    for _ in range(2):
        refresh_jobs.store_refresh(spark, folder, store)
        assert rows_of_spark(refresh_jobs.read_store(spark, store).select(full.columns)) == rows_of_spark(full)


def test_refresh_leaves_other_dates_alone(spark, scratch_dir):
    schema = "table_name string, name string, time timestamp, count bigint, followers bigint, written_at timestamp"
    write = lambda name, day, count, at: ("live", name, dt.datetime(2026, 3, day), count, None, dt.datetime(2026, 4, at))
    apply = lambda *rows: rows_of_spark(refresh_jobs.apply_writes(spark, spark.createDataFrame(rows, schema), scratch_dir))
    apply(write("a", 1, 1, 1), write("a", 2, 2, 1), write("b", 2, 3, 1))
    date = dt.date(2026, 3, 2)
    assert apply(write(" B", 2, 7, 2), write("b", 2, 8, 3), write("c", 2, 1, 2)) == [("live", date, 1, 1, 3, 11)]
    dates = [d for _, d, _ in os.walk(f"{scratch_dir}/version=00000002/table_name=live")][0]
    assert dates == ["date=2026-03-02"] and refresh_jobs.read_store(spark, scratch_dir).count() == 4


def test_misspellings_match_a_plain_search(spark, folder):
    def words(text):
        return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text).split()

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    terms = brute.terms(folder)
    forms = {t: " ".join(words(t)) for t in terms}
    spellings = Counter()
    for p in brute.posts(folder):
        if brute.tag(p["text"], terms) is None:
            found = words(p["text"].lower())
            spellings.update({" ".join(found[i:i + n]) for n in range(1, 9) for i in range(len(found) - n + 1)})
    expected = []
    for spelling, posts in spellings.items():
        for term, form in forms.items():
            most = 2 if len(form) >= 9 else 1 if len(form) >= 5 else 0
            if most and abs(len(form) - len(spelling)) <= most and distance(spelling, form) <= most:
                expected.append((term, spelling, distance(spelling, form), posts))
    assert rows_of_spark(discovery_jobs.misspelled_artist_mentions(spark, folder)) == sorted(expected, key=repr)


def test_text_around_an_object_and_signed_years_are_rejected(spark):
    # Malformed messages made up for the test.
    good = '{"text":"nova","time":"2026-03-14 02:03:04"}'
    texts = [good, f" {good}\n", good + ',"b":{}', good + ',"_value":{"text":"zz","time":"2026-03-14 02:03:04"}', good + "{}",
             good + ',"_nothing_between":1,"c":{}', "[" + good + "]", good[:-1]]
    rows = [("twitter", 0, i, dt.datetime(2026, 3, 14), t.encode()) for i, t in enumerate(texts)]
    from tunepulse.operators.feeds import valid_posts
    posts = valid_posts(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary"))
    assert [(r["offset"], r["text"]) for r in posts.collect()] == [(0, "nova"), (1, "nova")]
    times = ["+12026-02-20 01:02:03", "-2026-02-20 01:02:03", "2026-02-20 01:02:03", "Fri Feb 20 01:02:03 +0000 2026",
             "Fri Feb 20 01:02:03 +0000 +12026", "Fri Feb 20 01:02:03 +0000 -2026"]
    parsed = spark.createDataFrame([(t,) for t in times], "t string").select(parse_post_time(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in parsed] == [False, False, True, True, False, False]
