"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivet.session import stored


def _pull(edges: DataFrame, small: bool) -> DataFrame:
    """Hang each vertex's larger (or, for ``small``, its smaller) neighbours on its least neighbour."""
    if not small:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    pulled = edges.join(least, "a")
    if small:
        moved = pulled.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()
    return pulled.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id, root`` for every vertex of ``edges`` (``a, b``) other than the roots themselves.

    A component's root is its least vertex.  The number of passes grows with the logarithm of
    the number of vertices; every pass works on written edges.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(ordered, "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        current = stored(_pull(_pull(current, small=False), small=True), "edges")
