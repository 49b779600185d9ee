"""Edge-list text and key-tab-value text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of one or more text paths as ``(file, block, position, line)``.

    A line ends at LF, CR or CR LF; the last one of a file may lack its end.  Large files are read
    by several tasks: ``block`` is where a task's part of the file starts, and ``position`` counts
    its lines.  :func:`number_lines` turns the two into line numbers.
    """
    return spark.read.text(paths).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("position"), F.col("value").alias("line"),
    )


def number_lines(some: DataFrame, every: DataFrame) -> DataFrame:
    """Replace ``block`` and ``position`` of ``some`` rows by their ``line_no`` in the file, from 1.

    ``every`` holds a row for each line of the files, blank ones too, and must be a written table,
    since another read may split the files elsewhere.  Only one row a block is needed from it, so
    no file is ever held by one task.
    """
    blocks = every.groupBy("file", "block").agg(F.min("position").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("position") - F.col("_first") + 1
    return some.join(starts, ["file", "block"]).withColumn("line_no", number).drop("block", "position", "_first", "_before")


def write_pairs(df: DataFrame, key: Column, value: Column, path: str) -> None:
    """Write ``key<TAB>value`` text lines to a new folder."""
    df.select(F.concat_ws("\t", key.cast("string"), value.cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def read_pairs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``key<TAB>value`` text back as ``(key, value)``, splitting at the first tab."""
    text = spark.read.text(paths)
    pattern = r"^([^\t]*)\t(.*)$"
    return text.select(
        F.regexp_extract("value", pattern, 1).alias("key"),
        F.regexp_extract("value", pattern, 2).alias("value"),
    )


def encode_key(*cols: str | Column) -> Column:
    """Numbers to a comma-joined string key."""
    return F.concat_ws(",", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])


def decode_key(key: Column) -> Column:
    """A comma-joined key back to an array of 64-bit integers."""
    return F.transform(F.split(key, ","), lambda t: t.try_cast("bigint"))
