"""Streaming upserts into the keyed people table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trivet.streaming.sinks import committed_batches, start_batches, write_batch


def start_people_upserts(
    writes: DataFrame,
    base: DataFrame,
    sink: str,
    checkpoint: str,
    columns: tuple[str, ...] = ("fname", "lname"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply inserts to ``base`` as they arrive, writing the current table after each batch.

    State per key holds, for each column, the ``(write_seq, value)`` of the
    latest write that lists it.  Each batch joins the keys it touched with the
    starting table, and their complete rows replace those of the table that the batch before wrote.
    :func:`current_people` reads the newest table.
    """
    state = writes.groupBy("user_id").agg(
        *[
            F.max(F.when(F.array_contains("listed", c), F.struct(F.col("write_seq").alias("o"), F.col(c).alias("v")))).alias(
                f"_w_{c}"
            )
            for c in columns
        ]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(base.select("user_id", *columns), "user_id", "left").select(
            "user_id",
            *[F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(c)).alias(c) for c in columns],
        )
        write_batch(_replace_people(current_people(base, sink, before=batch_id), rows), sink, batch_id)

    return start_batches(state, handle, checkpoint, "update", trigger)


def _replace_people(table: DataFrame, changed: DataFrame) -> DataFrame:
    """``table`` with the changed rows in place of those of their keys."""
    return table.join(changed.select("user_id"), "user_id", "left_anti").unionByName(changed.select(*table.columns))


def current_people(base: DataFrame, sink: str, before: int | None = None) -> DataFrame:
    """The people table after the latest batch (``before`` a given one), or ``base`` if there is none."""
    batches = [n for n in committed_batches(base.sparkSession, sink) if before is None or n < before]
    if not batches:
        return base
    return base.sparkSession.read.schema(base.schema).parquet(f"{sink.rstrip('/')}/batch_id={max(batches)}")
