"""How tables are laid out in files, and what joins of them need not shuffle."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows
from trivet.functions.json import encode_record
from trivet.operators.ranking import last_before
from trivet.sources.objects import read_objects, write_objects


def hot_rows(spark):
    """Rows of which a third have one key."""
    return spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("name"), "id")


@pytest.fixture
def many_tasks(spark):
    """Keep small partitions apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_small_buckets_are_one_file(spark, tmp_path):
    objects = spark.range(400).select(
        F.lit("default").alias("bucket_type"), F.concat(F.lit("b"), F.col("id") % 5).alias("bucket"), F.col("id").cast("string").alias("key"),
        F.lit("text/plain").alias("content_type"), F.encode(F.lit("x"), "UTF-8").alias("value"), F.lit(1).cast("long").alias("value_bytes"),
        F.col("id").alias("last_seq"), F.lit(None).cast("array<struct<name:string,int_term:bigint,str_term:string>>").alias("index_terms"),
    ).repartition(8)
    write_objects(objects, str(tmp_path / "s"))
    assert [len(list(folder.glob("part-*"))) for folder in (tmp_path / "s" / "in_type=default").iterdir()] == [1] * 5
    assert read_objects(spark, str(tmp_path / "s")).count() == 400


def test_last_value_before_each_row(spark):
    table = [("hot" if i % 3 else f"k{i % 7}", i, f"v{i}" if i % 5 == 0 else None) for i in range(600)]
    scanned = last_before(spark.createDataFrame(table, "name string, seq long, value string"), ["name"], "seq", "value", "before")
    expected, last = [], {}
    for name, seq, value in table:
        expected.append((name, seq, last.get(name)))
        last[name] = value or last.get(name)
    assert sorted(rows(scanned, "name", "seq", "before"), key=lambda r: r[1]) == expected


@pytest.mark.parametrize("number,text", [
    (12345678.9, "12345678.9"), (0.0, "0.0"), (415.98, "415.98"), (1e7, "10000000.0"), (-0.0001, "-0.0001"), (1e30, "1.0E30"), (None, "null"), (123456789012.0, "123456789012.0"),
])
def test_numbers_in_plain_decimal(spark, number, text):
    df = spark.createDataFrame([([(number, 'a "1.0E7"')], number)], "items array<struct<price:double,title:string>>, total double")
    assert df.select(encode_record(df)).first()[0] == f'{{"items":[{{"price":{text},"title":"a \\"1.0E7\\""}}],"total":{text}}}'
