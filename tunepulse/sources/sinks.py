"""Sinks: keyed tables, topics, reject sets and dictionary lists.

No sink overwrites or deletes a file.  :func:`write_version` puts each
result into a new version folder, and :func:`read_current` reads the newest
finished one, so a rerun or a retried batch replaces what it wrote before, and
a run that stops half-way leaves the table as it was.  Old versions stay until
an operator of the cluster removes them.

Keyed tables hold the results of the streaming jobs: every micro-batch is a
part of its own, and :func:`read_keyed` resolves the newest value per key.
:func:`compact_keyed` settles the batches so far into one part, also while the
job goes on writing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"
VERSION_COLUMN = "version"
# Folder of a keyed table that holds its settled batches.
SETTLED = "settled"


def _folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths below ``root`` that match a pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    return [found.getPath().toString() for found in fs.globStatus(path(path(root), pattern)) or []]


def write_version(rows: DataFrame, target: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> str:
    """Write ``rows`` as the next version of the table, or part of a table, at ``target``; returns its folder."""
    taken = [int(f.rsplit("=", 1)[1]) for f in _folders(rows.sparkSession, target, f"{VERSION_COLUMN}=*")]
    version = f"{target}/{VERSION_COLUMN}={max(taken, default=0) + 1:08d}"
    rows.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(version)
    return version


def has_version(spark: SparkSession, target: str) -> bool:
    """Whether a finished version of the table at ``target`` exists."""
    return bool(_folders(spark, target, f"{VERSION_COLUMN}=*/_SUCCESS"))


def read_current(spark: SparkSession, target: str, fmt: str = "parquet",
                 schema: StructType | None = None) -> DataFrame:
    """The newest finished version of a table, or of each of its parts (``target/<part>=<value>``).

    ``schema`` gives a table its columns when nothing has been written yet.
    """
    return _load(spark, target, _newest(spark, target).values(), fmt, schema)


def _newest(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of the newest finished version of a table and of each of its parts, by the part's folder."""
    newest: dict[str, str] = {}
    for pattern in (f"{VERSION_COLUMN}=*/_SUCCESS", f"*/{VERSION_COLUMN}=*/_SUCCESS"):
        for marker in sorted(_folders(spark, target, pattern)):
            folder = marker.rsplit("/", 1)[0]
            newest[folder.rsplit("/", 1)[0]] = folder
    return newest


def _load(spark: SparkSession, target: str, versions: Iterable[str], fmt: str = "parquet",
          schema: StructType | None = None) -> DataFrame:
    versions = sorted(versions)
    if not versions and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).option("basePath", target)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(versions).drop(VERSION_COLUMN)


def read_parts(spark: SparkSession, target: str, partition_by: Sequence[str],
               parts: Sequence[tuple] | None, schema: StructType | str) -> DataFrame:
    """A table whose versions each hold some partitions: every partition from the newest version that has it.

    ``parts`` limits the table to the partitions with these values, and only
    their folders are read.  ``schema`` includes the partition columns.
    """
    finished = {marker.rsplit("/", 1)[0] for marker in _folders(spark, target, f"{VERSION_COLUMN}=*/_SUCCESS")}
    newest = {}
    for folder in sorted(_folders(spark, target, "/".join([f"{VERSION_COLUMN}=*", *(f"{c}=*" for c in partition_by)]))):
        version, *values = folder.rsplit("/", len(partition_by))
        if version in finished:
            newest[tuple(value.split("=", 1)[1] for value in values)] = folder
    if parts is not None:
        wanted = {tuple(map(str, part)) for part in parts}
        newest = {values: folder for values, folder in newest.items() if values in wanted}
    if not newest:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", target).parquet(*newest.values()).drop(VERSION_COLUMN))


def keyed_batch_writer(path: str, keys: Sequence[str] = (), settle_every: int = 100):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    With ``keys`` the table is compacted after every ``settle_every`` batches,
    so reading it never opens more parts than that.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{path}/{BATCH_COLUMN}={batch_id}")
        if keys and (batch_id + 1) % settle_every == 0:
            compact_keyed(batch.sparkSession, path, keys)

    return write


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds a Parquet file."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str],
               schema: StructType | None = None) -> DataFrame:
    """Current contents of a keyed table: the newest batch's row per key.

    ``schema`` (the rows' schema, without the batch column) gives the empty
    table its columns when no batch has written a row yet.
    """
    return _resolved(_batches(spark, path, schema), keys)


def _last_batch(parts: Iterable[str]) -> int | None:
    return max((int(part.rsplit("=", 1)[1]) for part in parts), default=None)


def _batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of a keyed table's settled part and of all batches after it, with their batch."""
    parts, settled = _newest(spark, path), _newest(spark, f"{path}/{SETTLED}")
    last = _last_batch(settled)
    if last is None:
        return _load(spark, path, parts.values(), schema=schema)
    rows = _load(spark, f"{path}/{SETTLED}", [v for part, v in settled.items() if _last_batch([part]) == last],
                 schema=schema)
    later = [v for part, v in parts.items() if _last_batch([part]) > last]
    return rows.unionByName(_load(spark, path, later, schema=schema)) if later else rows


def _resolved(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    if BATCH_COLUMN not in table.columns:
        return table
    values = [c for c in table.columns if c not in keys and c != BATCH_COLUMN]
    # A batch writes each key at most once, so taking every value column from
    # the key's newest batch gives that batch's whole row.
    return table.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col(BATCH_COLUMN)).alias(c) for c in values])


def compact_keyed(spark: SparkSession, path: str, keys: Sequence[str], target: str | None = None) -> None:
    """Settle the batches of a keyed table into one part that holds each key once.

    Readers take this part and the batches after it.  The job may go on
    writing meanwhile, and a batch written again after a failure brings the same
    rows.  With ``target`` the rows go to a table there instead, as its first batch.
    """
    if target:
        write_version(read_keyed(spark, path, keys), f"{target}/{BATCH_COLUMN}=0")
        return
    last = _last_batch(_newest(spark, path))
    if last is not None:
        rows = _batches(spark, path).where(F.col(BATCH_COLUMN) <= last)
        write_version(_resolved(rows, keys), f"{path}/{SETTLED}/{BATCH_COLUMN}={last}")


def feed_id(name: str) -> str:
    """A short folder name for a feed, the same in every run."""
    return hashlib.sha256(name.encode()).hexdigest()[:16]


def publish(messages: DataFrame, target: str, fmt: str = "parquet",
            options: dict[str, str] | None = None, feed: str = "") -> None:
    """Publish a DataFrame with a ``value`` column as topic messages.

    With ``fmt="kafka"`` the rows go to the topic named in ``options``
    (``kafka.bootstrap.servers``, ``topic``); the connector must be on the
    class path.  Any other format lands the messages as files at ``target``,
    in a part of their ``feed``; publishing a feed again replaces them.
    """
    if fmt == "kafka":
        messages.select("value").write.format("kafka").options(**(options or {})).save()
    else:
        write_version(messages.select("value"), f"{target}/feed={feed_id(feed)}", fmt=fmt, options=options)


def write_rejects(rejects: DataFrame, target: str) -> None:
    """Land set-aside records with their reason, partitioned by reason."""
    write_version(rejects, target, ["reason"])


def write_name_lists(names: DataFrame, target: str) -> None:
    """Write the as-written, lower-case and upper-case name lists.

    One text folder per variant under the version folder (``variant=name``,
    ``variant=name_lower``, ``variant=name_upper``), one name per line, each
    sorted ascending across its files.
    """
    long = names.select(F.explode(F.array(
        F.struct(F.lit("name").alias("variant"), F.col("name").alias("value")),
        F.struct(F.lit("name_lower").alias("variant"), F.col("name_lower").alias("value")),
        F.struct(F.lit("name_upper").alias("variant"), F.col("name_upper").alias("value")),
    )).alias("r")).select("r.variant", "r.value")
    ordered = long.repartitionByRange("variant", "value").sortWithinPartitions("variant", "value")
    write_version(ordered, target, ["variant"], "text")
