"""Reports over topic, archive and polls against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import brute
from compare import rows_of_spark
from tunepulse.plans import analytics_jobs, ingest_jobs, topic_jobs

SCALES = ["sf0.01", "odd"]
AS_OF = dt.datetime(2026, 3, 15, 12)


def _floor(t, seconds):
    return t - dt.timedelta(seconds=(t - dt.datetime(2026, 3, 1)).total_seconds() % seconds)


def _sorted(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(params=SCALES)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _tagged(folder):
    terms = brute.terms(folder)
    return [(name, p["time"]) for p in brute.posts(folder) if (name := brute.tag(p["text"], terms))]


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _readings(folder):
    """Valid follower readings, each message once: (key, time, followers)."""
    seen, out = set(), []
    for r in brute.rows(folder, "topic_messages"):
        if r["topic"] == "spotify" and (r["partition"], r["offset"]) not in seen:
            seen.add((r["partition"], r["offset"]))
            o = brute.json_object(r["value"].decode("utf-8", "replace") if r["value"] is not None else None)
            if o and isinstance(o.get("name"), str) and o["name"]:
                f = o.get("followers")
                out.append((o["name"].strip(brute.SPACE).lower(),
                            brute.live_time(o.get("timestamp")) or _naive(r["timestamp"]),
                            f if isinstance(f, int) and not isinstance(f, bool) else None))
    return out


def _largest(readings, seconds):
    best = {}
    for name, t, f in readings:
        key = (name, _floor(t, seconds))
        best[key] = max((x for x in (best.get(key), f) if x is not None), default=None)
    return best


def test_rankings_and_previews(spark, folder):
    buckets = defaultdict(Counter)
    for name, t in _tagged(folder):
        buckets[_floor(t, 600)][name] += 1
    want = [(t, i, name, n) for t, names in buckets.items()
            for i, (name, n) in enumerate(sorted(names.items(), key=lambda x: (-x[1], x[0])), 1)]
    assert rows_of_spark(topic_jobs.order_by_count(spark, folder)) == _sorted(want)
    first = sorted(want, key=lambda r: (-r[3], r[2], r[0]))[:20]
    assert rows_of_spark(topic_jobs.batch_preview(spark, folder)) == _sorted(
        (i, name, t, n) for i, (t, _, name, n) in enumerate(first, 1))


def test_top_of_a_genre_and_live_series(spark, folder):
    members = {m.strip(brute.SPACE).lower() for g in brute.rows(folder, "genre_lists")
               if g["genre"] == "promo" for m in g["members"] or [] if m}
    followers = _largest(_readings(folder), 60)
    minutes = Counter((name, _floor(t, 60)) for name, t in _tagged(folder))
    totals, latest = Counter(), {}
    for (name, t), n in sorted(minutes.items(), key=lambda x: x[0][1]):
        if AS_OF - dt.timedelta(hours=1) <= t < AS_OF and name in members and (name, t) in followers:
            totals[name] += n
            latest[name] = followers[name, t]
    ranked = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert rows_of_spark(topic_jobs.top_artists_by_genre_from_topic(spark, folder, as_of=str(AS_OF))) == _sorted(
        (i, name, n, latest[name]) for i, (name, n) in enumerate(ranked, 1))
    busiest = Counter(name for name, _ in _tagged(folder)).most_common(1)[0][0]
    seconds = Counter(t for name, t in _tagged(folder) if name == busiest
                      and AS_OF - dt.timedelta(minutes=10) <= t < AS_OF)
    assert rows_of_spark(topic_jobs.live_series_from_topic(spark, folder, busiest, str(AS_OF))) == _sorted(
        seconds.items())


def test_genre_shares(spark, folder):
    hours = Counter((name, _floor(t, 3600)) for name, t in _tagged(folder))
    total, count, artists = Counter(), Counter(), Counter()
    for (_, t), n in hours.items():
        total[t] += n
    for g in brute.rows(folder, "genre_lists"):
        for name in {m.strip(brute.SPACE).lower() for m in g["members"] or [] if m}:
            for t in total:
                if (name, t) in hours:
                    count[g["genre"], t] += hours[name, t]
                    artists[g["genre"], t] += 1
    assert rows_of_spark(topic_jobs.genre_mention_hourly(spark, folder)) == _sorted(
        (g, t, n, artists[g, t], n / total[t]) for (g, t), n in count.items())


def test_co_mentions(spark, folder):
    terms = brute.terms(folder)
    single, pair = Counter(), Counter()
    for p in brute.posts(folder):
        found = sorted(t for t in terms if t in p["text"].lower())
        single.update(found)
        pair.update((a, b) for a, b in combinations(found, 2) if a not in b and b not in a)
    assert rows_of_spark(analytics_jobs.artist_co_mentions(spark, folder)) == _sorted(
        (a, b, n, n / (single[a] + single[b] - n)) for (a, b), n in pair.items())


def test_divergence(spark, folder):
    end, day = dt.datetime(2026, 3, 16), dt.timedelta(days=1)
    mentions, followers = defaultdict(Counter), defaultdict(dict)
    for name, t in _tagged(folder):
        mentions[name][(end - t - dt.timedelta(seconds=1)) // day] += 1
    for (name, t), f in _largest(_readings(folder), 3600).items():
        ago = (end - t - dt.timedelta(seconds=1)) // day
        followers[name][ago] = max(followers[name].get(ago, 0), f or 0)
    want = []
    for name, m in mentions.items():
        f = followers[name]
        if m[0] and m[1] and f.get(0) and f.get(1):
            ratio, grown = m[0] / m[1], f[0] / f[1]
            want.append((name, m[1], m[0], f[1], f[0], ratio, grown, ratio / grown))
    assert rows_of_spark(analytics_jobs.mention_follower_divergence(spark, folder)) == _sorted(want)


def test_archive_members_and_rejects(spark, folder):
    lines = {(r["source_file"], r["line_no"]): r["value"] for r in brute.rows(folder, "tweet_archive")}
    objects = {k: brute.json_object(v) for k, v in lines.items()}
    for member, job in (("text", ingest_jobs.extract_text), ("created_at", ingest_jobs.extract_created_at)):
        want = [(*k, v if isinstance(v := (o or {}).get(member), str) else None) for k, o in objects.items()]
        assert rows_of_spark(job(spark, folder)) == _sorted(want)
    reasons = Counter(
        "not_json" if o is None else "no_created_at" if not isinstance(o.get("created_at"), str)
        else "no_text" if not isinstance(o.get("text"), str)
        else "bad_time" if brute.archive_time(o["created_at"]) is None else None for o in objects.values())
    found = {r["reason"]: r["records"] for r in ingest_jobs.ingest_reject_summary(spark, folder).collect()
             if r["feed"] == "archive"}
    assert found == {k: n for k, n in reasons.items() if k}


def test_verified_followers(spark, folder):
    polls = {(r["query"], r["polled_at"]): r for r in brute.rows(folder, "search_responses")}
    count, matched, best = Counter(), Counter(), {}
    for (query, at), r in polls.items():
        name = query.strip(brute.SPACE).lower()
        key = (name, _floor(_naive(at), 3600))
        count[key] += 1
        items = ((r["response"] or {}).get("artists") or {}).get("items") or []
        hit = next((x for x in items if x and (x["name"] or "").strip(brute.SPACE).lower() == name), None)
        if r["http_status"] == 200 and hit:
            matched[key] += 1
            f = (hit["followers"] or {}).get("total")
            best[key] = max((x for x in (best.get(key), f) if x is not None), default=None)
    assert rows_of_spark(ingest_jobs.verified_follower_series(spark, folder)) == _sorted(
        (*key, n, matched[key], best.get(key)) for key, n in count.items())


def test_volume_and_repeats(spark, folder):
    messages = {(r["topic"], r["partition"], r["offset"]): r for r in brute.rows(folder, "topic_messages")}
    volume = Counter((r["topic"], _floor(_naive(r["timestamp"]), 60)) for r in messages.values())
    assert rows_of_spark(topic_jobs.topic_message_volume(spark, folder)) == _sorted((*k, n) for k, n in volume.items())
    values = defaultdict(list)
    for (topic, _, _), r in messages.items():
        if r["value"] is not None:
            values[topic, r["value"]].append(_naive(r["timestamp"]))
    want = [(t, v.decode("utf-8", "replace"), len(at), min(at), max(at)) for (t, v), at in values.items() if len(at) > 1]
    assert rows_of_spark(topic_jobs.duplicate_message_report(spark, folder)) == _sorted(want)
