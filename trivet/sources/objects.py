"""Object snapshots on disk: one folder per bucket type and bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("value_bytes", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField(
            "index_terms",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("int_term", T.LongType()),
                        T.StructField("str_term", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("bucket_type", T.StringType()),
        T.StructField("bucket", T.StringType()),
        # Folder names, declared as strings so a bucket named 007 stays "007".
        T.StructField("in_type", T.StringType()),
        T.StructField("in_bucket", T.StringType()),
    ]
)


def to_objects(df: DataFrame, bucket: str, key, content_type: str, value, bucket_type: str = "default") -> DataFrame:
    """Wrap rows as objects: a fixed bucket, a string key and UTF-8 bytes of ``value``."""
    return df.select(
        F.lit(bucket_type).alias("bucket_type"),
        F.lit(bucket).alias("bucket"),
        key.cast("string").alias("key"),
        F.lit(content_type).alias("content_type"),
        F.encode(value, "UTF-8").alias("value"),
    )


def write_objects(objects: DataFrame, path: str) -> None:
    """Store objects in a new snapshot folder, in one folder for each bucket type and bucket.

    The names stand in the rows too, since a folder can't have an empty name.  Tasks are given to
    buckets by size: a small bucket is one file, and a large one is shared by as many tasks as it
    fills, each writing one file of it.
    """
    placed = objects.withColumns({"in_type": F.col("bucket_type"), "in_bucket": F.col("bucket")})
    placed.hint("rebalance", "bucket_type", "bucket").write.mode("errorifexists").partitionBy("in_type", "in_bucket").parquet(path)


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Every object of a snapshot."""
    return spark.read.schema(OBJECT_SCHEMA).parquet(path).drop("in_type", "in_bucket")


def read_bucket(spark: SparkSession, path: str, bucket: str, bucket_type: str = "default") -> DataFrame:
    """One bucket of a snapshot; the other folders are not read."""
    folder = (F.coalesce("in_type", F.lit("")) == bucket_type) & (F.coalesce("in_bucket", F.lit("")) == bucket)
    return spark.read.schema(OBJECT_SCHEMA).parquet(path).where(folder).drop("in_type", "in_bucket")
