"""Connected components of an undirected graph by randomised contraction.

Every round puts the vertices in a new random order and merges each one into the first of itself
and its neighbours.  That removes a constant share of the vertices whatever the graph looks like,
so a path of a million vertices takes about a dozen rounds, and each round has less to do
(Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivet.operators.graph import orient_edges, symmetrize
from trivet.session import stored


def _merge_into_first(edges: DataFrame, seed: int) -> DataFrame:
    """``(vertex, head)``: the first of each vertex and its neighbours in the order that ``seed`` gives."""

    def place(vertex: str) -> Column:
        return F.struct(F.xxhash64(vertex, F.lit(seed)).alias("place"), F.col(vertex).alias("id"))

    first = symmetrize(edges).groupBy(F.col("src").alias("vertex")).agg(F.min(place("dst")).alias("first"))
    return first.select("vertex", F.least("first", place("vertex"))["id"].alias("head"))


def _contract(edges: DataFrame, heads: DataFrame) -> DataFrame:
    """The edges between heads that remain once every vertex is merged into its head."""
    src = heads.select(F.col("vertex").alias("src"), F.col("head").alias("a"))
    dst = heads.select(F.col("vertex").alias("dst"), F.col("head").alias("b"))
    return orient_edges(edges.join(src, "src").join(dst, "dst").select(F.col("a").alias("src"), F.col("b").alias("dst")))


def components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges``; a component is named by its least vertex.

    A vertex seen only in self-loops is a component of its own.  Edges with a null end are
    ignored, and no edges give no rows.  Every round's vertices and edges are written, which cuts
    the lineage and lets adaptive execution split the rows of a hub.
    """
    whole = edges.where("src is not null and dst is not null")
    vertices = stored(whole.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct(), "vertices")
    left, rounds = stored(orient_edges(whole), "edges"), []
    while not left.isEmpty():
        rounds.append(stored(_merge_into_first(left, seed=len(rounds)), "heads"))
        left = stored(_contract(left, rounds[-1]), "edges")

    # Follow the heads back from the last round, which has the fewest, to the first.
    roots = None
    for heads in reversed(rounds):
        if roots is not None:
            later = roots.select(F.col("vertex").alias("head"), "root")
            heads = heads.join(later, "head", "left").select("vertex", F.coalesce("root", "head").alias("root"))
        roots = stored(heads.withColumnsRenamed({"head": "root"}), "roots")
    if roots is None:
        return vertices.select("vertex", F.col("vertex").alias("component"))
    least = roots.groupBy("root").agg(F.min("vertex").alias("least"))
    named = roots.join(least, "root").select("vertex", "least")
    return vertices.join(named, "vertex", "left").select("vertex", F.coalesce("least", "vertex").alias("component"))
