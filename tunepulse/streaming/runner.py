"""Running streaming jobs into keyed tables with checkpoints.

A job's micro-batches go through ``foreachBatch`` into a keyed table (see
:mod:`tunepulse.sources.sinks`): each batch overwrites its own partition, so
a batch retried after a failure rewrites the same rows, and the checkpoint
lets a stopped job resume at the first unfinished batch without losing or
double-counting input.
"""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tunepulse.sources.sinks import has_files, keyed_batch_writer


LOG = logging.getLogger(__name__)
PREVIEW_ROWS = 20
# Keeps state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    # A batch then saves what it changed instead of the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamReport:
    """What a run did: batches, input rows, rows dropped as late, observed metrics, last watermark."""

    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0
    observed: list[dict] = field(default_factory=list)
    watermark: str | None = None


class _Totals(StreamingQueryListener):
    """Adds up every progress event; a query itself remembers only its latest ones."""

    def __init__(self) -> None:
        self.reports: dict[str, StreamReport] = defaultdict(StreamReport)
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        out = self.reports[str(progress.runId)]
        out.batches += 1
        out.input_rows += int(progress.numInputRows or 0)
        out.dropped_late += sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators or [])
        out.watermark = (progress.eventTime or {}).get("watermark", out.watermark)
        if progress.observedMetrics:
            out.observed.append({k: v.asDict() for k, v in progress.observedMetrics.items()})

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def finish(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamReport:
    """Start a query, wait for its end and report on all of its batches."""
    totals = _Totals()
    spark.streams.addListener(totals)
    try:
        query = start()
        query.awaitTermination()
        # Events arrive in order, the end of the query last.
        totals.ended[str(query.runId)].wait(60)
        return totals.reports[str(query.runId)]
    finally:
        spark.streams.removeListener(totals)


def _logged(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write``, with the first rows of each batch in the log when it shows INFO."""
    def batch_writer(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if LOG.isEnabledFor(logging.INFO):
            LOG.info("batch %d: %s", batch_id, batch.limit(PREVIEW_ROWS).collect())

    return batch_writer


def start_keyed(stream: DataFrame, table_path: str, checkpoint: str, output_mode: str = "update",
                available_now: bool = True, interval: str | None = None,
                query_name: str | None = None, keys: Sequence[str] = ()) -> StreamingQuery:
    """Start a streaming query writing into a keyed table.

    ``available_now`` processes everything available and stops; otherwise the
    query runs on a processing-time trigger of ``interval``.  With ``keys`` the
    table is compacted from time to time.  A resumed query keeps the kind of
    state store it began with.
    """
    for name, value in STATE_CONF.items():
        stream.sparkSession.conf.set(name, value)
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_logged(keyed_batch_writer(table_path, keys))))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_keyed(stream: DataFrame, table_path: str, checkpoint: str,
              output_mode: str = "update", keys: Sequence[str] = ()) -> StreamReport:
    """Process all available input into the keyed table and report."""
    return finish(stream.sparkSession,
                  lambda: start_keyed(stream, table_path, checkpoint, output_mode, keys=keys))


def emit_once(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Add the rows whose key has not been emitted before to ``path``; return all emitted rows.

    A row that has gone out never changes or repeats, also after a restart.
    """
    spark = rows.sparkSession
    if has_files(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*keys), list(keys), "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
