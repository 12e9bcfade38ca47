"""Streaming jobs: equal to batch, late rows, restarts and retried batches."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import rows_of_spark
from tunepulse.plans import topic_jobs
from tunepulse.sources.sinks import compact_keyed, keyed_batch_writer, read_keyed
from tunepulse.streaming import keyed_jobs
from tunepulse.streaming.jobs import message_stream, stream_mention_counts
from tunepulse.streaming.runner import run_keyed

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 14, 0, 0, tzinfo=UTC)
SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _post(offset, minute, text, arrive_minute=None):
    t = BASE + dt.timedelta(minutes=minute)
    value = json.dumps({"text": text, "time": t.strftime("%Y-%m-%d %H:%M:%S")}).encode()
    at = BASE + dt.timedelta(minutes=arrive_minute if arrive_minute is not None else minute)
    return {"key": None, "value": value, "topic": "twitter", "partition": 0, "offset": offset,
            "timestamp": at, "timestampType": 0}


def _reading(offset, minute, name, followers):
    value = json.dumps({"name": name, "followers": followers, "popularity": 1, "url": "u"}).encode()
    return {"key": None, "value": value, "topic": "spotify", "partition": 1, "offset": offset,
            "timestamp": BASE + dt.timedelta(minutes=minute), "timestampType": 0}


def _land(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), os.path.join(folder, name))


def _dictionary(folder, names):
    pq.write_table(pa.table({"line_no": pa.array(range(1, len(names) + 1), pa.int64()),
                             "line": pa.array(names)}), os.path.join(folder, "artist_lines.parquet"))


def test_stream_equals_batch(spark, medium):
    for stream_fn, batch in [
        (keyed_jobs.mention_counts_stream_10m, lambda: topic_jobs.mention_counts_batch(spark, medium, "10 minutes")),
        (keyed_jobs.audience_trend_stream_1h, lambda: topic_jobs.hourly_followers(spark, medium)),
        (keyed_jobs.mention_audience_join_stream_1m, lambda: topic_jobs.mention_audience_join_batch(spark, medium)),
        (keyed_jobs.mention_audience_left_join_stream_1m, lambda: topic_jobs.mention_audience_left_join(spark, medium)),
    ]:
        assert rows_of_spark(stream_fn(spark, medium)) == rows_of_spark(batch()), stream_fn.__name__


def test_seconds_sum_to_hours(spark, medium):
    seconds = keyed_jobs.live_mentions_stream_1s(spark, medium)
    hours = seconds.groupBy("name", F.date_trunc("hour", "time").alias("time")).agg(F.sum("count").alias("count"))
    assert rows_of_spark(hours) == rows_of_spark(keyed_jobs.mention_trend_stream_1h(spark, medium))


def test_restart_and_late_rows(spark, scratch_dir):
    # Made-up posts and readings for the test.
    inputs = os.path.join(scratch_dir, "in")
    os.makedirs(inputs)
    _dictionary(inputs, ["nova", "ash"])
    _land(inputs, "topic_messages.parquet",
          [_post(0, 0, "Nova live"), _post(1, 1, "nova again"), _post(1, 1, "nova again"),
           _post(2, 30, "ASH meets Nova"), _post(3, 31, "cash only"), _post(4, 32, "nothing"),
           _reading(0, 1, "Nova", 10), _reading(1, 1, "NOVA", 12)])
    work = os.path.join(scratch_dir, "job")
    first = keyed_jobs.mention_counts_stream(spark, inputs, "10 minutes", "10 minutes", workdir=work,
                                             label="t-late")
    assert rows_of_spark(first) == [("ash", dt.datetime(2026, 3, 14, 0, 30), 1),
                                    ("nova", dt.datetime(2026, 3, 14, 0, 0), 2),
                                    ("nova", dt.datetime(2026, 3, 14, 0, 30), 1)]
    # A second landing: one post for the closed first bucket (late, dropped)
    # and new posts; the job resumes from its checkpoint.
    _land(inputs, "topic_messages-2.parquet",
          [_post(5, 2, "nova late", arrive_minute=40), _post(6, 35, "nova"), _post(7, 50, "ash")])
    second = keyed_jobs.mention_counts_stream(spark, inputs, "10 minutes", "10 minutes", workdir=work,
                                              label="t-late")
    assert rows_of_spark(second) == [("ash", dt.datetime(2026, 3, 14, 0, 30), 1),
                                     ("ash", dt.datetime(2026, 3, 14, 0, 50), 1),
                                     ("nova", dt.datetime(2026, 3, 14, 0, 0), 2),
                                     ("nova", dt.datetime(2026, 3, 14, 0, 30), 2)]
    assert keyed_jobs.LAST_REPORTS["t-late"].dropped_late == 1
    # Running again with nothing new changes nothing.
    third = keyed_jobs.mention_counts_stream(spark, inputs, "10 minutes", "10 minutes", workdir=work,
                                             label="t-late")
    assert rows_of_spark(third) == rows_of_spark(second)


def test_inner_and_left_join_streams(spark, scratch_dir):
    # Made-up posts and readings for the test.
    inputs = os.path.join(scratch_dir, "in")
    os.makedirs(inputs)
    _dictionary(inputs, ["nova", "ash"])
    _land(inputs, "topic_messages.parquet",
          [_post(0, 0, "nova"), _post(1, 0, "nova"), _post(2, 0, "ash"),
           _reading(0, 0, "Nova", 10), _reading(1, 0, "NOVA ", 12), _reading(2, 5, "ash", None)])
    inner = keyed_jobs.mention_audience_stream(spark, inputs, "inner", workdir=os.path.join(scratch_dir, "i"))
    left = keyed_jobs.mention_audience_stream(spark, inputs, "left", workdir=os.path.join(scratch_dir, "l"))
    minute = dt.datetime(2026, 3, 14, 0, 0)
    assert rows_of_spark(inner) == [("nova", minute, 2, 12)]
    assert rows_of_spark(left) == [("ash", minute, 1, None), ("nova", minute, 2, 12)]


def test_unordered_part_files_lose_no_message(spark, scratch_dir):
    # Made-up posts for the test: one file an hour, the newest hour first.
    table = os.path.join(scratch_dir, "topic_messages.parquet")
    os.makedirs(table)
    _dictionary(scratch_dir, ["nova"])
    hours = 2010
    for i in range(hours):
        _land(table, f"part-{i:05d}.parquet", [_post(i, 60 * (hours - i), "nova")])
        os.utime(os.path.join(table, f"part-{i:05d}.parquet"), (1_700_000_000 + i,) * 2)
    counts = keyed_jobs.mention_trend_stream_1h(spark, scratch_dir)
    assert counts.agg(F.count("*"), F.sum("count")).first() == (hours, hours)


def test_files_in_order_of_time_can_be_read_one_by_one(spark, scratch_dir):
    # Made-up posts for the test: names against the order of time, which modification times follow.
    table = os.path.join(scratch_dir, "topic_messages.parquet")
    os.makedirs(table)
    for i in range(4):
        path = f"part-{9 - i}.parquet"
        _land(table, path, [_post(i, 600 * i, "nova")])
        os.utime(os.path.join(table, path), (1_700_000_000 + i,) * 2)
    stream = stream_mention_counts(message_stream(spark, scratch_dir, files_per_trigger=1), ["nova"], "1 hour")
    report = run_keyed(stream, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"))
    assert report.batches >= 4 and report.dropped_late == 0
    assert read_keyed(spark, os.path.join(scratch_dir, "t"), ["name", "time"]).count() == 4


def test_retried_batch_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write = keyed_batch_writer(path)
    batch = spark.createDataFrame([("nova", 1), ("ash", 2)], "name string, count bigint")
    write(batch, 0)
    write(spark.createDataFrame([("nova", 5)], "name string, count bigint"), 1)
    before = rows_of_spark(read_keyed(spark, path, ["name"]))
    write(spark.createDataFrame([("nova", 5)], "name string, count bigint"), 1)
    assert rows_of_spark(read_keyed(spark, path, ["name"])) == before == [("ash", 2), ("nova", 5)]


def test_volume_is_observed(spark, medium, scratch_dir):
    stream = stream_mention_counts(message_stream(spark, medium), ["nova"], "10 minutes")
    rep = run_keyed(stream, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c"))
    total = sum(m["volume"]["messages"] for m in rep.observed)
    assert total == spark.read.parquet(f"{medium}/topic_messages.parquet").count()


def test_archive_file_stream_resumes_without_republishing(spark, scratch_dir):
    from tunepulse.streaming.archive import stream_archive_backfill
    archive = os.path.join(scratch_dir, "archive")
    os.makedirs(archive)
    # Made-up archive lines for the test: two tweets, a delete notice and a truncated line.
    tweet = lambda text, minute: json.dumps(
        {"created_at": f"Sat Mar 14 00:{minute:02d}:00 +0000 2026", "id": minute, "text": text})
    with open(os.path.join(archive, "a.json"), "w") as f:
        f.write("\n".join([tweet("Café nova", 1), '{"delete":{"status":{"id":1}}}', '{"created_at":"Sat']) + "\n")
    out, rej, ck = (os.path.join(scratch_dir, x) for x in ("out", "rejects", "ck"))
    stream_archive_backfill(spark, archive, out, rej, ck)
    first = spark.read.parquet(out).select("source_file", "line_no", "value", "batch_id").collect()
    assert [(r["line_no"], json.loads(r["value"])) for r in first] == [
        (1, {"text": "Cafe nova", "time": "2026-03-14 00:01:00"})]
    reasons = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(rej).collect())
    assert reasons == [(2, "no_created_at"), (3, "not_json")]
    with open(os.path.join(archive, "b.json"), "w") as f:
        f.write(tweet("ash", 2) + "\n")
    stream_archive_backfill(spark, archive, out, rej, ck)
    rows = spark.read.parquet(out).collect()
    assert sorted((r["source_file"].rsplit("/", 1)[-1], r["line_no"]) for r in rows) == [("a.json", 1), ("b.json", 1)]
    assert len({r["batch_id"] for r in rows}) == 2


def test_every_job_takes_a_message_stream(spark, scratch_dir):
    # Made-up posts and readings for the test; the folder itself holds only the dictionary.
    inputs = os.path.join(scratch_dir, "landed")
    os.makedirs(inputs)
    _dictionary(scratch_dir, ["nova"])
    _land(inputs, "topic_messages.parquet",
          [_post(0, 0, "nova"), _post(1, 0, "Nova!"), _reading(0, 0, "Nova", 7), {**_post(2, 0, ""), "value": b"{"}])
    start, hour = dt.datetime(2026, 3, 14), [("nova", dt.datetime(2026, 3, 14), 2)]
    for job, want in [
        (keyed_jobs.mention_counts_stream_10m, hour), (keyed_jobs.mention_trend_stream_1h, hour),
        (keyed_jobs.live_mentions_stream_1s, hour), (keyed_jobs.late_post_drop_stream, hour),
        (keyed_jobs.audience_rollup_stream_1m, [("nova", start, 7, 1, 1)]),
        (keyed_jobs.audience_trend_stream_1h, [("nova", start, 7)]),
        (keyed_jobs.mention_audience_join_stream_1m, [("nova", start, 2, 7)]),
        (keyed_jobs.mention_audience_left_join_stream_1m, [("nova", start, 2, 7)]),
        (keyed_jobs.spike_alerts_stream, []),
    ]:
        assert rows_of_spark(job(spark, scratch_dir, messages=message_stream(spark, inputs))) == want, job.__name__
    rejects = keyed_jobs.rejected_messages_stream(spark, scratch_dir, messages=message_stream(spark, inputs))
    assert [bytes(r["value"]) for r in rejects.collect()] == [b"{"]


def test_a_running_job_is_compacted_between_batches(spark, scratch_dir):
    # Made-up posts for the test.
    _dictionary(scratch_dir, ["nova", "ash"])
    _land(scratch_dir, "topic_messages.parquet", [_post(0, 0, "nova"), _post(1, 0, "ash")])
    work = os.path.join(scratch_dir, "job")
    query = keyed_jobs.start_mention_counts(spark, scratch_dir, work, interval="1 second")
    try:
        query.processAllAvailable()
        compact_keyed(spark, f"{work}/table", ["name", "time"])
        first = dt.datetime(2026, 3, 14)
        assert rows_of_spark(keyed_jobs.current_rows(spark, work)) == [("ash", first, 1), ("nova", first, 1)]
        _land(scratch_dir, "topic_messages-2.parquet", [_post(2, 1, "nova")])
        query.processAllAvailable()
        assert query.isActive
        rows = keyed_jobs.current_rows(spark, work)
        assert rows_of_spark(rows) == [("ash", first, 1), ("nova", first, 2)]
        # Only the settled part and the batches after it are read.
        assert sum("batch_id=0" in f and "settled" not in f for f in rows.inputFiles()) == 0
    finally:
        query.stop()


def test_tables_settle_their_batches_from_time_to_time(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write = keyed_batch_writer(path, ["name"], settle_every=2)
    for i in (0, 1, 2, 3, 3, 4):  # the fourth batch is written twice, as after a failure
        write(spark.createDataFrame([("nova", i), (f"n{i}", i)], "name string, count bigint"), i)
    rows = read_keyed(spark, path, ["name"])
    assert rows_of_spark(rows) == sorted([("nova", 4)] + [(f"n{i}", i) for i in range(5)], key=repr)
    assert {f.split("table/")[1].split("/version")[0] for f in rows.inputFiles()} == {"settled/batch_id=3", "batch_id=4"}


def test_state_is_kept_on_disk(spark, scratch_dir, small):
    base = os.path.join(scratch_dir, "job")
    keyed_jobs.mention_counts_stream_10m(spark, small, workdir=base)
    offsets = open(os.path.join(base, "checkpoint", "offsets", "0")).read()
    assert "RocksDBStateStoreProvider" in offsets
