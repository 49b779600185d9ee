"""Streaming feed jobs: timeline fan-out and follow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trivet.operators import feed as fd
from trivet.streaming.sinks import start_batches, write_batch


def start_fan_out(
    posts: DataFrame,
    followers: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedupe_delay: str | None = None,
) -> StreamingQuery:
    """Append timeline rows for posts as they arrive, one folder per micro-batch under ``sink``.

    Repeated deliveries are dropped by a stateful ``dropDuplicates`` on
    ``tweet_id`` before fan-out, so a post reaches each reader once whatever
    the batch boundaries.  Without ``dedupe_delay`` the seen ids are kept for
    the life of the query (exact under any lateness).  With it, a watermark on
    ``received_at`` lets old ids expire; a copy delivered later than that
    delay is then treated as late and dropped, which is only safe when the
    first delivery is never later than the delay.  Each micro-batch of new
    posts is fanned out with the batch operator against the follower table
    (pass a stored table); the deduplicated stream is computed once per batch.
    """
    if dedupe_delay:
        unique = posts.withWatermark("received_at", dedupe_delay).dropDuplicatesWithinWatermark(["tweet_id"])
    else:
        unique = posts.dropDuplicates(["tweet_id"])
    userline = unique.select("username", F.lower("time").alias("time"), "tweet_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(fd.fan_out(batch, followers), sink, batch_id)
        finally:
            batch.unpersist()

    return start_batches(userline, handle, checkpoint, "append", trigger)


def start_follow_tables(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``friends`` and ``followers`` current from follow events.

    A streaming aggregation keeps, per ``(follower, followee)``, the ``since``
    of the event with the largest ``event_id``; each batch emits the pairs it
    changed, written to ``<sink>/friends`` and ``<sink>/followers``.
    """
    pairs = events.groupBy("follower", "followee").agg(F.max(F.struct("event_id", "since")).alias("_latest"))
    current = pairs.select("follower", "followee", F.col("_latest.since").alias("since"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is computed once, written as friends, and the followers
        # rows are derived from what was written.
        write_batch(fd.friends_table(batch), f"{sink}/friends", batch_id)
        written = batch.sparkSession.read.parquet(f"{sink}/friends/batch_id={batch_id}")
        write_batch(
            written.select(F.col("friend").alias("username"), F.col("username").alias("follower"), "since"),
            f"{sink}/followers",
            batch_id,
        )

    return start_batches(current, handle, checkpoint, "update", trigger)
