"""Rules on single values and small logs, with expected rows written by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from conftest import rows
from trivet.functions.values import parse_utc_datetime
from trivet.operators.graph import global_clustering_coefficient, triangle_count


def test_date_times_need_the_exact_layout(spark):
    texts = ["2021-03-04 10:00:59", "2021-03-04 10:00:60", "2021-03-04 10:00:00\n", "2021/03/04 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(F.unix_timestamp(parse_utc_datetime(F.col("t"))).alias("s")).collect()]
    assert got == [int(datetime(2021, 3, 4, 10, 0, 59, tzinfo=timezone.utc).timestamp()), None, None, None]


def test_triangles_around_a_hub(spark):
    # Vertex 0 touches every other vertex; the pairs (1, 2), (3, 4), ... close one triangle each.
    hub = [(0, i) for i in range(1, 401)] + [(i, i + 1) for i in range(1, 400, 2)]
    edges = spark.createDataFrame(hub, "src long, dst long")
    assert triangle_count(edges).first()[0] == 200
    one = global_clustering_coefficient(edges).first()
    assert (one.triangles, one.connected_triples) == (200, 400 * 399 // 2 + 400)
