"""Keyed-table operators: upserts with listed columns and secondary-index postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(
    base: DataFrame,
    writes: DataFrame,
    key: str,
    columns: list[str],
    order_by: str,
    listed: str = "listed",
) -> DataFrame:
    """Apply inserts to a keyed table; each write sets only the columns it lists.

    Per key and column, the write with the largest ``order_by`` that lists the
    column decides its value (an explicit null included); unlisted columns
    keep the stored value, and a new key starts with every column null.  The
    latest value is a ``max`` over ``(order, value)`` structs, so it is found by
    partial aggregation before the shuffle and the result does not depend on
    the order rows arrive in.  Applying the same batch twice changes nothing.
    """
    latest = writes.groupBy(key).agg(
        *[
            F.max(
                F.when(F.array_contains(F.col(listed), c), F.struct(F.col(order_by).alias("o"), F.col(c).alias("v")))
            ).alias(f"_w_{c}")
            for c in columns
        ]
    )
    joined = base.select(key, *columns).join(latest, key, "full_outer")
    return joined.select(
        key,
        *[F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(c)).alias(c) for c in columns],
    )


def build_index(df: DataFrame, key: str, column: str, term: str = "term") -> DataFrame:
    """Value-to-key postings over the rows whose ``column`` is not null."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(term), F.col(key))


def write_index(postings: DataFrame, path: str, *order: str) -> None:
    """Store postings range-partitioned and sorted by ``order`` (default ``term``), so Parquet
    min/max statistics let an equality or range lookup skip most row groups.  End the order
    with the key to spread a term that has very many postings over several files."""
    order = order or ("term",)
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
