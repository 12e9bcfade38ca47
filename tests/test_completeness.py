"""Nothing is lost or repeated: batches, archives, rejects, alerts and late posts."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import rows_of_spark
from test_streaming import BASE, _dictionary, _land, _post
from tunepulse.functions.json_members import parse_members, string_value
from tunepulse.operators.stats import least_squares
from tunepulse.operators.store import stored_table
from tunepulse.plans import analytics_jobs, ingest_jobs, topic_jobs
from tunepulse.sources.files import read_archive
from tunepulse.sources.sinks import compact_keyed, keyed_batch_writer, read_current, read_keyed, write_version
from tunepulse.streaming import archive, keyed_jobs
from tunepulse.streaming.archive import stream_archive_backfill
from tunepulse.streaming.jobs import stream_mention_counts
from tunepulse.streaming.runner import run_keyed


def _tweet(text, minute=0):
    at = BASE + dt.timedelta(minutes=minute)
    return json.dumps({"created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": text})


def _archive(folder, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({"value": [r[1] for r in rows], "source_file": ["f.json"] * len(rows),
                             "line_no": pa.array([r[0] for r in rows], pa.int64())}),
                   f"{folder}/tweet_archive.parquet")
    _dictionary(folder, ["vexa"])


def test_malformed_json_is_no_object(spark):
    # Deliberately malformed texts, made up for the test.
    bad = ["{'text':'x'}", '{"text":"x"}{"a":1}', '{"text":"x","a":NaN}', '{"text":"x"}}', '{"text":"x"}]}',
           '{"text":"x"', "[]", "", None]
    good = ['{"text":"x"}', ' {"a":[{}],"text":"x"} \n']
    df = spark.createDataFrame([(t,) for t in bad + good], "value string")
    found = [r[0] for r in df.select(string_value(parse_members(F.col("value"), ["text"])["text"])).collect()]
    assert found == [None] * len(bad) + ["x"] * len(good)


def test_follower_ties_go_to_the_larger_followers(spark):
    at = BASE.replace(tzinfo=None)
    rows = [("spotifytrend", "Vexa", at, 9, 100, at), ("spotifytrend", "vexa", at, 1, 300, at)]
    df = spark.createDataFrame(rows, "table_name string, name string, time timestamp, count long,"
                                     " followers long, written_at timestamp")
    assert [r["followers"] for r in stored_table(df, "spotifytrend").collect()] == [300]


def test_large_features_are_no_singular_system(spark):
    df = spark.range(1, 200).select((F.lit(3e8) + F.col("id")).alias("a"), (F.col("id") % 7).alias("b")).withColumn(
        "y", 2 * F.col("a") - 5 * F.col("b") + 1)
    (_, slope_a, slope_b), rows = least_squares(df, "y", ["a", "b"])
    assert rows == 199 and abs(slope_a - 2) < 1e-6 and abs(slope_b + 5) < 1e-6


def test_report_counts_more_batches_than_spark_remembers(spark, scratch_dir):
    source = f"{scratch_dir}/in"
    os.makedirs(source)
    for i in range(110):
        _land(source, f"m{i:03}.parquet", [_post(i, i % 5, "vexa")])
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        report = run_keyed(stream_mention_counts(stream, ["vexa"], "10 minutes"),
                           f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert report.input_rows == 110 and report.batches >= 110


def test_archives_that_share_a_date_keep_their_counts(spark, scratch_dir):
    first, second, out = (f"{scratch_dir}/{x}" for x in ("a", "b", "out"))
    _archive(first, [(1, _tweet("vexa one")), (2, ""), (2, ""), (3, _tweet("nothing"))])
    _archive(second, [(1, _tweet("vexa two")), (2, _tweet("VEXA three", 15))])
    for folder in (first, second, second):
        ingest_jobs.archive_mention_backfill(spark, folder, out, rejects_to=f"{scratch_dir}/rejects{folder[-1]}")
    counts = {r["time"].minute: r["count"] for r in ingest_jobs.read_backfill(spark, out).collect()}
    assert counts == {0: 2, 10: 1}
    assert [r["line_no"] for r in spark.read.parquet(f"{scratch_dir}/rejectsa").collect()] == [2]


def test_publishing_again_adds_nothing(spark, scratch_dir):
    folder, topic = f"{scratch_dir}/a", f"{scratch_dir}/topic"
    _archive(folder, [(1, _tweet("vexa one")), (2, _tweet("two"))])
    for _ in range(2):
        ingest_jobs.archive_backfill(spark, folder, publish_to=topic)
    assert read_current(spark, topic).count() == 2


def test_versions_replace_and_compaction_keeps_the_newest_rows(spark, scratch_dir):
    target, schema = f"{scratch_dir}/table", "name string, count long"
    for count in (1, 2):
        write_version(spark.createDataFrame([("ash", count)], schema), target)
    os.makedirs(f"{target}/version=00000003")  # a run that stopped before it finished
    assert rows_of_spark(read_current(spark, target)) == [("ash", 2)]
    write_version(spark.createDataFrame([("ash", 4)], schema), target)
    assert rows_of_spark(read_current(spark, target)) == [("ash", 4)]

    write = keyed_batch_writer(f"{scratch_dir}/keyed")
    for batch, rows in enumerate([[("ash", 1), ("nova", 1)], [("ash", 7)]]):
        write(spark.createDataFrame(rows, schema), batch)
    compact_keyed(spark, f"{scratch_dir}/keyed", ["name"], f"{scratch_dir}/compact")
    assert rows_of_spark(read_keyed(spark, f"{scratch_dir}/compact", ["name"])) == [("ash", 7), ("nova", 1)]


def test_backfill_reads_its_files_once(spark, scratch_dir, monkeypatch):
    """Posts and rejects are both written from the lines decoded before."""
    os.makedirs(f"{scratch_dir}/raw")
    with open(f"{scratch_dir}/raw/a.json", "w") as f:
        f.write("\n".join([_tweet("vexa one"), "no tweet", _tweet("vexa two")]) + "\n")
    sources = []

    def writer(path):
        def write(rows, batch_id):
            leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
            sources.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
            keyed_batch_writer(path)(rows, batch_id)

        return write

    monkeypatch.setattr(archive, "keyed_batch_writer", writer)
    posts, rejects = f"{scratch_dir}/posts", f"{scratch_dir}/rejects"
    stream_archive_backfill(spark, f"{scratch_dir}/raw", posts, rejects, f"{scratch_dir}/checkpoint")
    assert set(sources) == {"InMemoryRelation"}
    assert sorted(r["line_no"] for r in read_current(spark, posts).collect()) == [1, 3]
    assert [(r["line_no"], r["reason"]) for r in read_current(spark, rejects).collect()] == [(2, "not_json")]


def test_raw_files_keep_blank_lines_and_odd_names(spark, scratch_dir):
    source = f"{scratch_dir}/raw"
    os.makedirs(source)
    with open(f"{source}/a b.json", "w") as f:
        f.write("\n".join([_tweet("vexa one"), "", _tweet("vexa two")]) + "\n")
    assert [r["line_no"] for r in read_archive(spark, source).orderBy("line_no").collect()] == [1, 2, 3]
    for _ in range(2):
        stream_archive_backfill(spark, source, f"{scratch_dir}/posts", f"{scratch_dir}/rejects",
                                f"{scratch_dir}/checkpoint")
    assert spark.read.parquet(f"{scratch_dir}/posts").count() == 2
    assert [(r["line_no"], r["reason"]) for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == [
        (2, "not_json")]


def test_rejects_are_kept_once_also_after_a_restart(spark, scratch_dir):
    def message(offset, value, topic="twitter"):
        return _post(offset, 0, "x") | {"value": value, "topic": topic}

    # Unusable messages, made up for the test.
    bad = [message(1, b"{"), message(2, b'{"time":"2026-03-14 00:00:00"}'), message(3, b'{"text":"x","time":"soon"}'),
           message(4, None), message(5, b'{"text":"\xff"}'), message(1, b'{"name":""}', "spotify")]
    land, work = f"{scratch_dir}/in", f"{scratch_dir}/work"
    os.makedirs(land)
    _dictionary(land, ["vexa"])
    _land(land, "topic_messages.parquet", [*bad, bad[0], _post(9, 0, "fine")])
    keyed_jobs.rejected_messages_stream(spark, land, work)
    _land(land, "topic_messages_2.parquet", [bad[1], message(6, b"[]")])
    found = keyed_jobs.rejected_messages_stream(spark, land, work).collect()
    reasons = {(r["topic"], r["offset"]): (r["reason"], r["value"] and bytes(r["value"])) for r in found}
    assert len(found) == 7
    assert reasons["twitter", 3] == ("bad_time", bad[2]["value"]) and reasons["twitter", 2][0] == "no_text"
    assert {reasons["twitter", i][0] for i in (1, 4, 5, 6)} == {"not_json"} and reasons["spotify", 1][0] == "no_name"
    assert keyed_jobs.reject_counts(spark, work).agg(F.sum("messages")).first()[0] == 7


def test_alerts_and_joined_minutes_go_out_once(spark, medium, scratch_dir):
    alerts = keyed_jobs.spike_alerts_stream(spark, medium, f"{scratch_dir}/alerts")
    assert rows_of_spark(alerts) == rows_of_spark(analytics_jobs.mention_spike_alerts(spark, medium))
    again = keyed_jobs.spike_alerts_stream(spark, medium, f"{scratch_dir}/alerts")
    assert rows_of_spark(again) == rows_of_spark(analytics_jobs.mention_spike_alerts(spark, medium))
    open_end = keyed_jobs.mention_audience_left_join_stream_1m(spark, medium, f"{scratch_dir}/join", complete=False)
    early = open_end.count()
    everything = keyed_jobs.mention_audience_left_join_stream_1m(spark, medium, f"{scratch_dir}/join")
    batch = topic_jobs.mention_audience_left_join(spark, medium)
    assert early < everything.count() and rows_of_spark(everything) == rows_of_spark(batch)


def test_late_posts_match_a_plain_replay(spark, medium, scratch_dir):
    def replay(folder):
        posts = [(r["timestamp"], r["time"]) for r in topic_jobs._mentions(spark, folder).collect()]
        ten = dt.timedelta(minutes=10)

        def start(t):
            return t.replace(minute=t.minute // 10 * 10, second=0, microsecond=0)

        arrivals = defaultdict(list)
        for arrived, time in posts:
            arrivals[start(arrived)].append(time)
        kept, dropped, latest = Counter(), Counter(), None
        for arrived in sorted(arrivals):
            for time in arrivals[arrived]:
                late = latest is not None and start(time) + ten <= latest - ten
                (dropped if late else kept)[start(time)] += 1
            latest = max([latest or arrivals[arrived][0], *arrivals[arrived]])
        return {t: (kept[t], dropped[t]) for t in kept | dropped}

    land = f"{scratch_dir}/late"
    os.makedirs(land)
    _dictionary(land, ["vexa"])
    _land(land, "topic_messages.parquet", [_post(1, 0, "vexa"), _post(2, 45, "vexa"), _post(3, 5, "vexa", 61),
                                           _post(4, 41, "vexa", 62)])
    for folder in (land, medium):
        found = {r["time"]: (r["kept"], r["dropped"]) for r in topic_jobs.late_post_drop_report(spark, folder).collect()}
        assert found == replay(folder) and sum(d for _, d in found.values())
