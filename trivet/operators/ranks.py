"""Influence in a directed graph, where a link from an influential vertex counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivet.session import stored

# Scores may still change by this share when the last round ends.
TOLERANCE = 1e-5
MOST_ROUNDS = 200


def link_ranks(links: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE) -> DataFrame:
    """``(vertex, score)`` for every vertex of ``links`` (``src``, ``dst``); the scores sum to 1.

    A vertex passes the share ``damping`` of its score on, in equal parts to those it links to, or
    to all vertices if it links to none; what is not passed on is dealt out equally.  Repeated
    links count once; self-loops and links with a null end are ignored, and no links give no rows.

    Every round joins the written links with the last scores and sums the parts by target on each
    task before the shuffle, so a vertex that very many link to is no burden.  The scores are never
    broadcast, since that would collect them all on the driver in every round.  The rounds end when
    no score changed by more than ``tolerance`` of itself; a RuntimeError says if they don't.
    """
    pairs = stored(links.where("src != dst").select("src", "dst").distinct(), "links")
    out = stored(pairs.groupBy("src").agg((1 / F.count("*")).alias("part")), "link-parts")
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    vertices = stored(ends.join(out.withColumnRenamed("src", "vertex"), "vertex", "left"), "link-vertices")
    n = vertices.count()
    if not n:
        return vertices.select("vertex", F.lit(0.0).alias("score"))
    scores = vertices.withColumn("score", F.lit(1 / n))
    for _ in range(MOST_ROUNDS):
        lost = scores.where("part is null").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        base = (1 - damping) / n + damping * lost / n
        sent = scores.where("part is not null").select(F.col("vertex").alias("src"), (damping * F.col("score") * F.col("part")).alias("gain"))
        nothing = F.lit(None).cast("double")
        gains = pairs.join(sent.hint("merge"), "src").select(F.col("dst").alias("vertex"), "gain", nothing.alias("part"), nothing.alias("old"))
        known = scores.select("vertex", F.lit(base).alias("gain"), "part", F.col("score").alias("old"))
        new = gains.unionByName(known).groupBy("vertex").agg(F.sum("gain").alias("score"), F.max("part").alias("part"), F.max("old").alias("old"))
        scores = stored(new, "link-ranks")
        if scores.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] <= tolerance:
            return scores.select("vertex", "score")
    raise RuntimeError(f"the scores still change after {MOST_ROUNDS} rounds")
