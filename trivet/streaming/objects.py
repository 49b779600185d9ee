"""Streaming object store: current objects from a request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trivet.operators.objects import ADDRESS, TERM_TYPE, state_changes
from trivet.streaming.sinks import start_batches, write_batch


def start_apply_changes(requests: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-object state from requests arriving in any order.

    The state per object is the change with the largest ``seq`` and the latest
    put-or-delete (for the index terms an update keeps); both are ``max_by``
    aggregates, so a late request with a smaller ``seq`` never wins and a
    delete stays in state as a tombstone that an older put cannot revive.
    Each batch emits the objects it touched, deletes included (``live`` false),
    for the sink to apply.
    """
    changes = state_changes(requests)
    state = changes.groupBy(*ADDRESS).agg(
        F.max_by(F.struct("live", "content_type", "value", "seq"), "seq").alias("last"),
        F.max_by(F.struct("op", "index_terms"), F.when(F.col("op") != "update", F.col("seq"))).alias("base"),
    )
    out = state.select(
        *ADDRESS,
        F.col("last.live").alias("live"),
        F.col("last.content_type").alias("content_type"),
        F.col("last.value").alias("value"),
        F.col("last.seq").alias("last_seq"),
        F.when(F.col("base.op") == "put", F.col("base.index_terms")).otherwise(F.array().cast(TERM_TYPE)).alias(
            "index_terms"
        ),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return start_batches(out, handle, checkpoint, "update", trigger)
