"""Backups of an object store: one full snapshot, daily increments, and restoring from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trivet.operators.objects import ADDRESS, TERM_TYPE, put_objects, state_changes

BACKUP_SCHEMA = (
    "bucket_type string, bucket string, key string, live boolean, content_type string, value binary, "
    f"last_seq bigint, index_terms {TERM_TYPE}, kind string, day date"
)


def daily_states(requests: DataFrame, full: date) -> DataFrame:
    """Each object as it stood at the end of every UTC day that brought requests for it.

    All days up to ``full`` count as one.  A day's state takes in all requests written by then, in the
    order of ``seq``.  The requests are first reduced to one row for each object and day, on every task
    before the shuffle, so that a busy object has no more rows to order than there are days.
    """
    written = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int"))
    dated = requests.withColumn("day", F.greatest(written, F.lit(full)))
    by_day = state_changes(dated, keep=["day"]).groupBy(*ADDRESS, "day").agg(
        F.max_by(F.struct("live", "content_type", "value", "seq"), "seq").alias("last"),
        F.max_by(F.struct("op", "index_terms", "seq"), F.when(F.col("op") != "update", F.col("seq"))).alias("base"),
    )
    so_far = Window.partitionBy(*ADDRESS).orderBy("day")
    states = by_day.select(
        *ADDRESS, "day", F.max_by("last", "last.seq").over(so_far).alias("last"), F.max_by("base", "base.seq").over(so_far).alias("base")
    )
    terms = F.when(F.col("last.live") & (F.col("base.op") == "put"), F.col("base.index_terms")).otherwise(F.array().cast(TERM_TYPE))
    return states.select(
        *ADDRESS, "last.live", "last.content_type", "last.value", F.col("last.seq").alias("last_seq"), terms.alias("index_terms"), "day"
    )


def write_backup(requests: DataFrame, path: str, full: date) -> None:
    """Write the state at the end of ``full``, and for each later day what changed since the day before.

    An increment holds the objects set and, with ``live`` false, the addresses of those removed.  Each
    day is a folder of its own, which a restore to an earlier day doesn't read.
    """
    states = daily_states(requests, full)
    before = Window.partitionBy(*ADDRESS).orderBy("day")
    states = states.withColumn("before", F.lag(F.struct("live", "last_seq", "index_terms")).over(before))
    was_live = F.coalesce("before.live", F.lit(False))
    same = was_live & (F.col("before.last_seq") == F.col("last_seq")) & (F.col("before.index_terms") == F.col("index_terms"))
    changed = F.when(F.col("live"), ~same).otherwise(was_live)
    parts = states.where(changed).drop("before").withColumn("kind", F.when(F.col("day") == F.lit(full), "full").otherwise("increment"))
    parts.hint("rebalance", "day").write.mode("errorifexists").partitionBy("kind", "day").parquet(path)


def restore_backup(spark: SparkSession, path: str, day: date) -> DataFrame:
    """The live objects at the end of ``day``, from the backup alone.

    Fails if ``day`` lies before the full snapshot.
    """
    rows = spark.read.schema(BACKUP_SCHEMA).parquet(path)
    full = rows.where(F.col("kind") == "full")
    snapshot = full.select("day").first()
    if snapshot and snapshot.day > day:
        raise ValueError(f"the backup starts on {snapshot.day}, after {day}")
    increments = rows.where((F.col("kind") == "increment") & (F.col("day") <= F.lit(day)))
    return put_objects(full.drop("kind", "day"), increments, order_by="day").where("live").drop("live")
