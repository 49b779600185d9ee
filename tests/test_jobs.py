"""Jobs that write: repeatable runs, snapshots that never overwrite their input, stored layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows
from trivet.plans.feed_jobs import write_feed_tables
from trivet.plans.order_jobs import store_order_documents
from trivet.plans.people_jobs import store_people
from trivet.sources.objects import read_bucket
from trivet.sources.tables import read_table


def test_feed_tables_repeat_exactly(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    args = [read_table(spark, root, t) for t in ("accounts", "follow_events", "posts")]
    first = write_feed_tables(*args, str(tmp_path / "a"))
    second = write_feed_tables(*args, str(tmp_path / "b"))
    for name in first:
        assert rows(spark.read.parquet(first[name])) == rows(spark.read.parquet(second[name])), name
    assert spark.read.parquet(first["timeline"]).columns == ["username", "time", "tweet_id"]


def test_people_job_leaves_input_and_repeats(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    people, writes = read_table(spark, root, "people"), read_table(spark, root, "people_writes")
    before = rows(people)
    once = store_people(people, writes, str(tmp_path / "p1"))
    twice = store_people(once, writes, str(tmp_path / "p2"))
    assert rows(once) == rows(twice)
    assert rows(read_table(spark, root, "people")) == before


def test_order_documents_are_json_objects_with_postings(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    docs = store_order_documents(
        read_table(spark, root, "buyers"), read_table(spark, root, "purchase_orders"), read_table(spark, root, "order_lines"),
        str(tmp_path / "docs"),
    )
    orders = read_bucket(spark, str(tmp_path / "docs/objects"), "orders")
    assert orders.where(F.col("content_type") != "application/json").count() == 0
    assert orders.count() == read_table(spark, root, "purchase_orders").count()
    postings = spark.read.parquet(str(tmp_path / "docs/postings"))
    assert set(r.index_name for r in postings.select("index_name").distinct().collect()) == {"SalespersonId", "OrderDate"}
    assert docs.select("bucket").distinct().count() == 3
