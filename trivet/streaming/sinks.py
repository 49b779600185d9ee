"""Idempotent per-batch sinks and readers that fold them into current tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = {"availableNow": True}


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, exactly once.

    A micro-batch replayed after a failure has the same rows (its offsets and
    state are fixed by the checkpoint).  If an earlier attempt finished, the
    replay writes nothing; if it stopped half way, its partial folder is
    replaced.
    """
    path = f"{sink.rstrip('/')}/batch_id={batch_id}"
    if _committed(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(path)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch, with progress in ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """All rows written by the micro-batches of a sink, with their ``batch_id``."""
    return spark.read.parquet(sink)


def _finished(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """The finished folders ``<prefix>=<number>`` of ``folder`` by their number."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(f.getPath()) for f in fs.listStatus(path)] if fs.exists(path) else []
    named = [f for f in found if f.rsplit("/", 1)[1].startswith(f"{prefix}=")]
    return {int(f.rsplit("=", 1)[1]): f for f in named if _committed(spark, f)}


def committed_batches(spark: SparkSession, sink: str) -> list[int]:
    """The batches that a sink holds in full."""
    return sorted(_finished(spark, sink, "batch_id"))


def _snapshots(spark: SparkSession, sink: str) -> dict[int, str]:
    """Finished snapshots of a sink by the last batch that they hold."""
    return _finished(spark, f"{sink.rstrip('/')}/_snapshots", "upto")


def _latest_versions(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The last row of each key with its ``batch_id``, from the newest snapshot and the batches after it."""
    rows, snapshots = read_batches(spark, sink), _snapshots(spark, sink)
    if snapshots:
        upto = max(snapshots)
        rows = spark.read.schema(rows.schema).parquet(snapshots[upto]).unionByName(rows.where(F.col("batch_id") > upto))
    cols = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r")).select(*keys, "_r.*")


def compact(spark: SparkSession, sink: str, keys: list[str], live: str | None = None) -> None:
    """Fold the batches of a change sink into a snapshot, so that readers skip them.

    Run it between runs of the stream, or from another job while it runs: it only adds a folder, and
    batches that come later are read on top.  With ``live`` set, tombstones are left out; the
    deleted keys come back only with a later batch.  A compaction that stopped half way is ignored
    by readers and done again by the next one.
    """
    last = read_batches(spark, sink).agg(F.max("batch_id")).first()[0]
    if last is None or last in _snapshots(spark, sink):
        return
    # Batches that arrive meanwhile belong to the next snapshot.
    rows = _latest_versions(spark, sink, keys).where(F.col("batch_id") <= last)
    (rows.where(F.col(live)) if live else rows).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/_snapshots/upto={last}")


def latest_rows(spark: SparkSession, sink: str, keys: list[str], live: str | None = None) -> DataFrame:
    """The current table of a change sink: per key, the row of the latest batch.

    Batches that a snapshot holds (see :func:`compact`) are not read.  With
    ``live`` set, rows whose flag is false are tombstones and are dropped
    after the latest version is chosen, so a delete is never undone by an
    older version.
    """
    latest = _latest_versions(spark, sink, keys).drop("batch_id")
    return latest.where(F.col(live)).drop(live) if live else latest
