"""Numbering rows within groups without sorting any group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivet.session import materialize


def rank_within(df: DataFrame, keys: list[str], order: list[Column], rank: str = "rank", partitions: int | None = None) -> DataFrame:
    """Row numbers from 1 within each group of ``keys``, in ``order`` (which must be total).

    The rows are range-partitioned on ``(keys, order)``, so a group larger than
    a partition is spread over consecutive partitions in order.  Each row gets
    its number within its partition and group; the counts of a group's earlier
    partitions (one small row per partition and group) are then added.  A
    group holding a third of all rows is therefore sorted by many tasks, and
    only per-partition counts meet in one place.  The numbered rows are
    materialized before the counts are joined back, so both sides see the
    same range boundaries (they come from a sample of the input).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn("_part", F.spark_partition_id())
    local = materialize(
        ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order)))
    )
    counts = local.groupBy("_part", *keys).agg(F.max("_local").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    joined = local.join(offsets, ["_part", *keys])
    return joined.withColumn(rank, (F.col("_local") + F.col("_off")).cast("int")).drop("_part", "_local", "_off")


def last_before(df: DataFrame, keys: list[str], order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null in the rows before each row of its ``keys``.

    Rows are ordered by ``order``, which must differ within the keys.  They are range-partitioned on
    both, so one key's rows are scanned by many tasks in order; the last value of its earlier
    partitions (one small row each) is then carried over the border.  The scanned rows are
    materialized first, so both steps see the same borders.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, order).withColumn("_part", F.spark_partition_id())
    earlier = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = materialize(ranged.withColumn("_here", F.last(value, ignorenulls=True).over(earlier)))
    ends = local.groupBy("_part", *keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", *keys, F.last("_end", ignorenulls=True).over(before).alias("_carried")).where("_carried is not null")
    joined = local.join(carried, ["_part", *keys], "left")
    return joined.withColumn(name, F.coalesce("_here", "_carried")).drop("_part", "_here", "_carried")
