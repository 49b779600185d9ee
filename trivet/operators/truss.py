"""Truss numbers: how firmly the edges of an undirected graph are held by triangles.

An edge's truss number minus 2 is the largest ``h`` for which it lies in ``h`` triangles whose
other two edges have at least ``h`` as well.  Starting from the number of triangles of each edge,
every round lowers all edges at once to the ``h`` that their triangles still support, until none
changes.  This reaches the same numbers as removing the weakest edges one by one, in far fewer
rounds (Sariyüce, Seshadhri and Pinar, 2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trivet.operators.graph import TriangleInputs
from trivet.session import materialize, stored

EDGE = ["src", "dst"]


def _supported(members: DataFrame, held: DataFrame) -> DataFrame:
    """``(src, dst, held)``: for each edge the largest ``h`` that ``h`` of its triangles support.

    A triangle supports an edge as much as the weaker of its other two edges is held.  The
    triangles of an edge are counted by support before any edge is looked at as a whole, so an
    edge of very many triangles is one short list.
    """
    edge = F.struct("held", *EDGE)
    triangles = members.join(held.hint("merge"), EDGE).groupBy("triangle").agg(F.sort_array(F.collect_list(edge)).alias("e"))
    e, weaker = F.col("e"), (1, 0, 0)  # the weakest edge meets the second, the others meet the weakest
    each = F.array(*(F.struct(e[i]["src"].alias("src"), e[i]["dst"].alias("dst"), e[w]["held"].alias("by")) for i, w in enumerate(weaker)))
    support = triangles.select(F.inline(each))
    counts = support.groupBy(*EDGE, "by").agg(F.count("*").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy(*EDGE).orderBy(F.desc("by")))
    return counts.withColumn("h", F.least("by", at_least)).groupBy(*EDGE).agg(F.max("h").alias("held"))


def truss_numbers(edges: DataFrame) -> DataFrame:
    """``(src, dst, truss)`` for each undirected edge, lower id first; self-loops are dropped.

    ``truss`` is the largest ``k`` for which the edge is in a set of edges that each lie in ``k - 2``
    triangles within the set; an edge in no triangle has 2.  Triangles are listed once, numbered and
    written by edge, so that no round has to shuffle or sort them to look up their edges.
    """
    inputs = TriangleInputs(edges)
    a, b, c = map(F.col, "abc")
    sides = F.array(*(F.struct(x.alias("src"), y.alias("dst")) for x, y in ((a, b), (a, c), (b, c))))
    numbered = inputs.triangles().select(F.monotonically_increasing_id().alias("triangle"), sides.alias("sides"))
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = numbered.select("triangle", F.inline("sides")).repartition(tasks, *EDGE)
    members = materialize(dealt.sortWithinPartitions(*EDGE))
    held, before = stored(members.groupBy(*EDGE).agg(F.count("*").alias("held")), "held-edges"), None
    while (total := held.agg(F.sum("held")).first()[0]) != before:
        held, before = stored(_supported(members, held), "held-edges"), total
    truss = (F.coalesce("held", F.lit(0)) + 2).cast("int").alias("truss")
    return inputs.undirected.join(held, EDGE, "left").select(*EDGE, truss)
