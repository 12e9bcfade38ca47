"""The archive backfill as a file stream over raw archive text files.

Spark's file source records in its checkpoint which files it has handed to
a micro-batch, so a stopped backfill resumes with the first unfinished file
and never publishes a finished file twice.  Each micro-batch reads its files
once, decodes and numbers their lines exactly as the batch backfill does, and
writes its own part of the published messages and of the rejects; a retried
batch replaces its part.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.functions.times import parse_live_time
from tunepulse.operators.feeds import archive_posts, archive_rejects, decode_archive
from tunepulse.plans.ingest_jobs import encode_posts
from tunepulse.sources.files import numbered_lines, placed_lines, raw_lines
from tunepulse.sources.sinks import keyed_batch_writer, read_current
from tunepulse.streaming.runner import StreamReport, finish


def _batch_writer(publish_to: str, rejects_to: str):
    publish, reject = keyed_batch_writer(publish_to), keyed_batch_writer(rejects_to)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Posts and rejects share what was decoded; it is far shorter than the lines and stays on disk for this batch.
        decoded = decode_archive(placed_lines(batch)).drop("created_at").persist(StorageLevel.DISK_ONLY)
        try:
            lines = numbered_lines(decoded)
            publish(encode_posts(archive_posts(lines)).select("source_file", "line_no", "value"), batch_id)
            reject(archive_rejects(lines), batch_id)
        finally:
            decoded.unpersist()

    return write


def stream_archive_backfill(spark: SparkSession, archive_path: str, publish_to: str,
                            rejects_to: str, checkpoint: str,
                            files_per_trigger: int = 100) -> StreamReport:
    """Backfill every archive file not yet done, then stop.

    ``archive_path`` is a folder of archive text files, one tweet per line,
    also in subfolders.  Posts are landed at ``publish_to`` as JSON messages with
    their file and line number; rejected lines at ``rejects_to`` with their reason.
    """
    text = (spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", True).text(archive_path))
    writer = (raw_lines(text).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(publish_to, rejects_to)).trigger(availableNow=True))
    return finish(spark, writer.start)


def published_posts(spark: SparkSession, publish_to: str) -> DataFrame:
    """The posts that backfills have published: source_file, line_no, text, time."""
    message = F.from_json("value", "text string, time string")
    return (read_current(spark, publish_to).withColumn("message", message)
            .select("source_file", "line_no", "message.text", parse_live_time(F.col("message.time")).alias("time")))
