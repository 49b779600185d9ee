"""Undirected-graph operators: parsing, orientation, triangles and clustering.

Edges are DataFrames with columns ``src`` and ``dst`` of any orderable type
(64-bit ids for edge lists, strings for the follow graph).

Triangle finding orients every undirected edge from the endpoint of lower
(degree, id) rank to the higher one, or simply by id when no vertex has more
than sqrt(2m) neighbours.  Each vertex then keeps at most O(sqrt(m))
out-neighbours, so the per-vertex lists that are intersected are bounded no
matter how large a hub gets, and the total work is O(m^1.5) (the "curse of
the last reducer" remedy of Suri and Vassilvitskii, 2011).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivet.functions.edges import edge_tokens, parse_vertex_id
from trivet.operators.ranking import rank_within
from trivet.session import setting, stored

# Neighbours of a vertex that are paired at a time.
WEDGE_BLOCK = 2048
# Edges between two blocks of vertices that one task holds while it looks for triangles.
SEARCHED_EDGES = 8_000_000
# Whether Spark shuffles again for a join whose sides are already partitioned by some of its keys.
SHARED_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


# ---------------------------------------------------------------- parsing

def classify_edge_lines(lines: DataFrame, line_col: str = "line", keep_blank: bool = False) -> DataFrame:
    """Tokenise each line and decide whether it is an edge.

    Adds ``src``, ``dst`` (null unless accepted) and ``reason``: null for an
    accepted line, ``too_few_tokens`` for a line with exactly one token and
    ``not_integer`` otherwise.  Lines without any token are dropped, or kept
    with the reason ``blank`` if ``keep_blank`` is set.

    The tokens are computed inside a generator, so later filters on ``src``
    or ``dst`` run on the parsed values instead of being pushed down as
    copies of the whole parsing expression.
    """
    toks = edge_tokens(F.col(line_col))
    parsed = F.struct(
        F.size(toks).alias("_n"),
        parse_vertex_id(F.get(toks, 0)).alias("_a"),
        parse_vertex_id(F.get(toks, 1)).alias("_b"),
    )
    tokenised = lines.select(*lines.columns, F.inline(F.array(parsed)))
    n = F.col("_n")
    reason = F.when(n == 0, F.lit("blank")).when(n == 1, F.lit("too_few_tokens")).when(
        F.col("_a").isNull() | F.col("_b").isNull(), F.lit("not_integer")
    )
    return (tokenised if keep_blank else tokenised.where(n > 0)).select(
        *lines.columns,
        F.when(reason.isNull(), F.col("_a")).alias("src"),
        F.when(reason.isNull(), F.col("_b")).alias("dst"),
        reason.alias("reason"),
    )


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Accepted lines with their ``src`` and ``dst`` ids, as written (no reordering)."""
    return classify_edge_lines(lines, line_col).where(F.col("reason").isNull()).drop("reason", line_col)


def edge_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with tokens that are not an edge, with the reason, for quarantine."""
    return classify_edge_lines(lines, line_col).where(F.col("reason").isNotNull()).drop("src", "dst")


def edges_from_lines(lines: DataFrame, on_error: str = "fail", line_col: str = "line") -> DataFrame:
    """``(src, dst)`` of edge-list lines; blank lines are skipped.

    ``on_error="fail"`` makes the job fail on the first line that is not an
    edge (raised inside the task, no extra pass); ``"drop"`` leaves such lines
    out.  Use :func:`edge_line_rejects` to quarantine them instead.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    classified = classify_edge_lines(lines, line_col)
    if on_error == "drop":
        return classified.where(F.col("reason").isNull()).select("src", "dst")
    message = F.concat(F.lit("not an edge ("), F.col("reason"), F.lit("): "), F.col(line_col))
    checked = classified.withColumn("_ok", F.when(F.col("reason").isNotNull(), F.raise_error(message)))
    return checked.select("src", "dst", "_ok").where(F.col("_ok").isNull()).select("src", "dst")


# ---------------------------------------------------------------- edge sets

def symmetrize(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, as a bag (repeats and self-loops kept)."""
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(both))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs as ``(src, dst)`` with ``src <= dst`` (self-loops kept)."""
    return edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct directed pair after emitting each edge both ways.

    Deduplicates the unordered pairs first (half the shuffle of deduplicating
    both directions) and then expands; a self-loop yields a single row.
    """
    pairs = undirected_pairs(edges)
    fwd = F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"))
    rev = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.select(
        F.inline(F.when(F.col("src") == F.col("dst"), F.array(fwd)).otherwise(F.array(fwd, rev)))
    )


def orient_edges(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, lower id first, self-loops dropped."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def adjacency(oriented: DataFrame) -> DataFrame:
    """For each vertex, its higher-id neighbours sorted ascending."""
    return oriented.groupBy(F.col("src").alias("vertex")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbours")
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Distinct neighbours of every vertex seen on an edge; self-loops count zero.

    Partial aggregation keeps a hub's count a single running sum per task.
    """
    pairs = undirected_pairs(edges)
    ends = pairs.select(
        F.inline(
            F.when(F.col("src") == F.col("dst"), F.array(F.struct(F.col("src").alias("vertex"), F.lit(0).alias("n"))))
            .otherwise(F.array(
                F.struct(F.col("src").alias("vertex"), F.lit(1).alias("n")),
                F.struct(F.col("dst").alias("vertex"), F.lit(1).alias("n")),
            ))
        )
    )
    return ends.groupBy("vertex").agg(F.sum("n").cast("bigint").alias("degree"))


def wedges(oriented: DataFrame, block: int = WEDGE_BLOCK) -> DataFrame:
    """``(apex, b, c)`` for each pair ``b < c`` of an apex's higher neighbours.

    The result is quadratic in the largest out-degree by definition.  A hub's neighbours are
    dealt into blocks of about ``block``, and every two blocks meet in a group of their own, so a
    hub's pairs are listed by all tasks, from two short arrays at a time.
    """
    edges = stored(oriented.select(F.col("src").alias("apex"), F.col("dst").alias("id")), "edges")
    hubs = edges.groupBy("apex").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = edges.join(F.broadcast(hubs), "apex", "left").fillna(1, ["blocks"])
    mine = F.pmod(F.xxhash64("id"), "blocks")
    lists = dealt.groupBy("apex", "blocks", mine.alias("mine")).agg(F.collect_list("id").alias("ids"))
    met = lists.select("apex", "mine", "ids", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # A fixed number of partitions, as the groups are far smaller than what they give.
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["apex", F.least("mine", "other").alias("first"), F.greatest("mine", "other").alias("second")]
    pairs = met.select(*keys, "ids").repartition(tasks, "apex", "first", "second").groupBy("apex", "first", "second").agg(F.collect_list("ids").alias("ids"))
    # A block that meets itself is there once, and so is one whose partner got no neighbours.
    same = F.col("first") == F.col("second")
    sides = pairs.where(same | (F.size("ids") == 2)).select("apex", same.alias("same"), F.get("ids", 0).alias("x"), F.get("ids", F.size("ids") - 1).alias("y"))
    each = sides.select("apex", "same", "y", F.explode("x").alias("x")).select("apex", "same", "x", F.explode("y").alias("y"))
    return each.where("not same or x < y").select("apex", F.least("x", "y").alias("b"), F.greatest("x", "y").alias("c"))


# ---------------------------------------------------------------- triangles

def _endpoint_degrees(und: DataFrame) -> DataFrame:
    ends = und.select(F.col("src").alias("x")).unionByName(und.select(F.col("dst").alias("x")))
    return ends.groupBy("x").agg(F.count(F.lit(1)).alias("d"))


def _ranked_vertices(und: DataFrame) -> DataFrame:
    """``(x, d, place)``: every vertex, its degree and its number in ``(degree, id)`` order, from 1."""
    return rank_within(_endpoint_degrees(und), [], [F.asc("d"), F.asc("x")], rank="place")


def _rank_orient(und: DataFrame, ranked: DataFrame) -> DataFrame:
    """Orient distinct undirected pairs from lower to higher rank, as ``(u, v, place_u, place_v)``."""
    e = (
        und.join(ranked.select(F.col("x").alias("src"), F.col("place").alias("p_src")), "src")
        .join(ranked.select(F.col("x").alias("dst"), F.col("place").alias("p_dst")), "dst")
    )
    src_low = F.col("p_src") < F.col("p_dst")
    return e.select(
        F.when(src_low, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_low, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.least("p_src", "p_dst").alias("place_u"),
        F.greatest("p_src", "p_dst").alias("place_v"),
    )


def degree_oriented(edges: DataFrame) -> DataFrame:
    """Undirected edges oriented from lower to higher ``(degree, id)`` rank, as ``(u, v)``."""
    und = orient_edges(edges)
    return _rank_orient(und, _ranked_vertices(und)).select("u", "v")


def _blocks(edges: int) -> int:
    """Blocks to deal the vertices of ``edges`` edges into, so that two blocks share few edges."""
    return max(min(8, 1 + edges // 50_000), math.ceil(math.sqrt(2 * edges / SEARCHED_EDGES)))


def _closing(oriented: DataFrame, blocks: int | None = None) -> DataFrame:
    """``(u, v, common)``: for rank-oriented edges, the out-neighbours shared by both ends.

    Every triangle appears exactly once, at its two lowest-ranked vertices.  Out-lists hold
    O(sqrt(m)) ids at most, whatever the largest degree.  Vertices are dealt into blocks, and the
    edges between two blocks are searched in one place: an out-list is sent once to each pair of
    blocks instead of once to each of its vertices.  An edge has a row for each block with third
    vertices to look for.
    """
    out = stored(oriented.groupBy("u").agg(F.collect_list("v").alias("out")), "out-lists")
    blocks = blocks or _blocks(out.agg(F.sum(F.size("out"))).first()[0] or 0)

    def block(vertex: Column) -> Column:
        return F.pmod(F.xxhash64(vertex), F.lit(blocks)).cast("int")

    def pair(x: Column, y: Column) -> Column:
        return F.least(x, y) * blocks + F.greatest(x, y)

    parts = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.filter("out", lambda x: block(x) == b))
    dealt = out.select("u", parts.alias("parts"))
    # Both sides are partitioned by the pair of blocks.  With SHARED_KEY off, the join takes them so.
    tasks = blocks * (blocks + 1)
    first = dealt.select("u", "parts", F.posexplode("parts").alias("i", "x")).where(F.size("x") > 0)
    both = first.select("u", "i", "x", F.posexplode("parts").alias("j", "y")).where(
        (F.size("y") > 0) & ((F.col("i") < F.col("j")) | (F.col("i") == F.col("j")) & (F.size("x") > 1))
    )
    sent = both.select(pair(F.col("i"), F.col("j")).alias("pair"), "u", "x", F.when(F.col("i") < F.col("j"), F.col("y")).alias("y")).repartition(tasks, "pair")
    sides = F.when(F.col("y").isNull(), F.array(F.struct(F.col("x").alias("vs"), F.col("x").alias("ws")))).otherwise(
        F.array(F.struct(F.col("x").alias("vs"), F.col("y").alias("ws")), F.struct(F.col("y").alias("vs"), F.col("x").alias("ws")))
    )
    asked = sent.select("pair", "u", F.inline(sides)).select("pair", "u", F.explode("vs").alias("v"), "ws")
    known = dealt.select(F.col("u").alias("v"), F.posexplode("parts").alias("j", "out_v")).where(F.size("out_v") > 0).select(
        pair(block(F.col("v")), F.col("j")).alias("pair"), "v", "out_v"
    ).repartition(tasks, "pair")
    return asked.join(known.hint("shuffle_hash"), ["pair", "v"]).select("u", "v", F.array_intersect("ws", "out_v").alias("common"))


class TriangleInputs:
    """The distinct undirected edges and their rank orientation, each computed once.

    Both feed several branches (degree counts, joins, adjacency lists), so
    they are written to the checkpoint folder: the edge input is parsed
    once, and later stages read the written copies in parallel splits.
    Out-lists hold at most ``sqrt(2m)`` ids.
    """

    def __init__(self, edges: DataFrame):
        self.undirected = stored(orient_edges(edges), "edges")
        # Written tables join straight from a shuffle, which lets adaptive
        # execution split the rows of a hub.
        self._deg = stored(_ranked_vertices(self.undirected), "degrees")
        self.oriented = _rank_orient(self.undirected, self._deg)

    def closing(self) -> DataFrame:
        """``(u, v, common)``: for each rank-oriented edge, the out-neighbours shared by both ends."""
        return _closing(self.oriented)

    def triangles(self) -> DataFrame:
        """Every triangle once, as ``(a, b, c)`` with ``a < b < c``."""
        with setting(self.undirected.sparkSession, SHARED_KEY, "false"):
            closing = stored(self.closing().where(F.size("common") > 0), "closing")
        tri = closing.select("u", "v", F.explode("common").alias("w"))
        s = F.array_sort(F.array("u", "v", "w"))
        return tri.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))

    def count(self) -> DataFrame:
        """One row ``triangles`` (0 when none), summing list intersections without expanding them.

        Vertices are counted by their places, which are short whatever the ids are.
        """
        short = "int" if self._deg.count() < 1 << 31 else "bigint"
        places = self.oriented.select(F.col("place_u").cast(short).alias("u"), F.col("place_v").cast(short).alias("v"))
        total = F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("triangles")
        with setting(self.undirected.sparkSession, SHARED_KEY, "false"):
            return stored(_closing(places).agg(total), "count")

    def degrees(self) -> DataFrame:
        """Distinct neighbours of every vertex with at least one neighbour other than itself."""
        return self._deg.select(F.col("x").alias("vertex"), F.col("d").alias("degree"))

    def per_vertex(self) -> DataFrame:
        """``(vertex, degree, triangles)`` for every vertex with a neighbour."""
        members = self.triangles().select(F.explode(F.array("a", "b", "c")).alias("vertex"))
        counts = members.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
        return self.degrees().join(counts, "vertex", "left").select(
            "vertex", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
        )


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as ``(a, b, c)`` with ``a < b < c``."""
    return TriangleInputs(edges).triangles()


def triangle_count(edges: DataFrame) -> DataFrame:
    """Exactly one row ``triangles``: the number of triangles (0 when none)."""
    return TriangleInputs(edges).count()


def triangles_with(new: DataFrame, edges: DataFrame, label: str) -> DataFrame:
    """``(a, b, c, label)``: triangles of ``edges`` that have an edge in ``new``, with its label.

    ``new`` holds distinct edges ``src < dst`` of ``edges``; of several labels a triangle gets the
    largest.  Only edges that touch a vertex of ``new`` are searched.
    """
    touched = stored(new.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct(), "touched")
    near = [edges.join(touched.withColumnRenamed("vertex", end), end, "left_semi").select("src", "dst") for end in ("src", "dst")]
    found = triangles(near[0].unionByName(near[1]))
    sides = [F.struct(F.col(x).alias("src"), F.col(y).alias("dst")) for x, y in ("ab", "ac", "bc")]
    labelled = found.select("a", "b", "c", F.inline(F.array(*sides))).join(new, ["src", "dst"])
    return labelled.groupBy("a", "b", "c").agg(F.max(label).alias(label))


def triangles_per_apex(tris: DataFrame) -> DataFrame:
    """Triangles counted at their lowest vertex id."""
    return tris.groupBy(F.col("a").alias("apex")).agg(F.count(F.lit(1)).alias("triangles"))


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """For every vertex with a neighbour other than itself, the triangles containing it."""
    return TriangleInputs(edges).per_vertex().select("vertex", "triangles")


def local_clustering_coefficient(edges: DataFrame) -> DataFrame:
    """Degree, triangles and the share of neighbour pairs that are joined, per vertex."""
    d = F.col("degree")
    return TriangleInputs(edges).per_vertex().select(
        "vertex",
        "degree",
        "triangles",
        F.when(d >= 2, (F.lit(2.0) * F.col("triangles")) / (d * (d - 1))).alias("coefficient"),
    )


def global_clustering_coefficient(edges: DataFrame) -> DataFrame:
    """Triangles, connected triples and transitivity ``3T / triples`` in one row."""
    inputs = TriangleInputs(edges)
    triples = inputs.degrees().agg(
        F.coalesce(F.sum(F.call_function("div", F.col("degree") * (F.col("degree") - 1), F.lit(2))), F.lit(0)).cast("bigint").alias("connected_triples")
    )
    both = inputs.count().select("triangles", F.lit(None).cast("bigint").alias("connected_triples")).unionByName(
        triples.select(F.lit(None).cast("bigint").alias("triangles"), "connected_triples")
    )
    one = both.agg(F.max("triangles").alias("triangles"), F.max("connected_triples").alias("connected_triples"))
    return one.select(
        "triangles",
        "connected_triples",
        F.when(F.col("connected_triples") > 0, F.lit(3.0) * F.col("triangles") / F.col("connected_triples")).alias(
            "transitivity"
        ),
    )


def approx_triangle_count(edges: DataFrame, keep: float = 0.6, seed: int = 17) -> DataFrame:
    """Estimate the triangle count from a hash sample of the edges (DOULION).

    Each undirected edge is kept when a seeded hash of its ends falls below
    ``keep``; triangles of the sample are counted exactly and scaled by
    ``1 / keep**3``.  The sample is a pure function of the edges and the seed,
    so a run is repeatable, and the work shrinks with ``keep**1.5``.
    """
    und = orient_edges(edges)
    h = F.xxhash64(F.col("src"), F.col("dst"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    sample = und.where(u < F.lit(keep))
    return triangle_count(sample).select(
        (F.col("triangles") / F.lit(keep ** 3)).cast("double").alias("triangles_estimate")
    )
