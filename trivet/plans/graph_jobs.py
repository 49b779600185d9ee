"""Graph jobs over edge-list text: files, the lines in ``edge_lines``, and whole texts in ``edge_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivet.operators import connected, truss
from trivet.operators import graph as g
from trivet.session import materialize, new_output_dir, stored
from trivet.sources.tables import read_table
from trivet.sources.text import decode_key, encode_key, number_lines, read_lines, read_pairs, write_pairs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_lines").select("file", "line_no", "line")


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return g.parse_edge_lines(_lines(spark, root)).select("src", "dst")


def write_triangle_count(edges: DataFrame, path: str) -> DataFrame:
    """Write the triangles of ``edges`` as one text line, ``Triangle<TAB>n``, and read the count back."""
    write_pairs(g.triangle_count(edges).coalesce(1), F.lit("Triangle"), F.col("triangles"), path)
    back = read_pairs(edges.sparkSession, path)
    return back.where(F.col("key") == "Triangle").select(F.col("value").cast("bigint").alias("triangles"))


def count_triangles_to_text(lines: DataFrame, output_path: str) -> DataFrame:
    """Count triangles of edge-list lines, quarantine bad lines, write ``Triangle<TAB>n``.

    Writes ``<output>/rejects`` (Parquet: file, line_no, line, reason) and
    ``<output>/count`` (one text line).  The lines are parsed once: the parsed
    ids, plus the text of rejected lines only, are materialized and feed both
    outputs.  Returns the count read back from the text.
    """
    classified = g.classify_edge_lines(lines).select(
        "file", "line_no", "src", "dst", "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    )
    parsed = materialize(classified)
    parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason").write.parquet(
        f"{output_path}/rejects"
    )
    return write_triangle_count(parsed.where(F.col("reason").isNull()).select("src", "dst"), f"{output_path}/count")


def count_triangles_in_files(spark: SparkSession, paths: str | list[str], output_path: str) -> DataFrame:
    """Count the triangles of edge-list text files; the outputs are those of :func:`count_triangles_to_text`.

    ``file`` of a rejected line is the URI that Spark read it from.
    """
    classified = g.classify_edge_lines(read_lines(spark, paths), keep_blank=True)
    rejected = F.col("reason") != "blank"
    parsed = stored(classified.withColumn("line", F.when(rejected, F.col("line"))), "edge-lines")
    rejects = number_lines(parsed.where(rejected).drop("src", "dst"), parsed)
    rejects.select("file", "line_no", "line", "reason").write.parquet(f"{output_path}/rejects")
    return write_triangle_count(parsed.where(F.col("reason").isNull()).select("src", "dst"), f"{output_path}/count")


def triangle_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Triangles of the undirected graph in ``edge_lines``, written as one text line."""
    return count_triangles_to_text(_lines(spark, root), new_output_dir(spark, "triangle-count"))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """The connected part of the graph in ``edge_text`` that each vertex belongs to."""
    texts = read_table(spark, root, "edge_text").select(F.explode(F.split("content", "\r\n|\r|\n")).alias("line"))
    return connected.components(g.edges_from_lines(texts, on_error="drop"))


def truss_numbers(spark: SparkSession, root: str) -> DataFrame:
    """How firmly triangles hold each edge of ``edge_lines``."""
    return truss.truss_numbers(_edges(spark, root))


def parse_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted edge-list lines as 64-bit ``(src, dst)`` with their file and line number."""
    return g.parse_edge_lines(_lines(spark, root)).select("file", "line_no", "src", "dst")


def edge_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be read as an edge, with the reason."""
    return g.edge_line_rejects(_lines(spark, root)).select("file", "line_no", "line", "reason")


def symmetrize_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted edge in both directions, repeats kept."""
    return g.symmetrize(_edges(spark, root))


def distinct_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed pairs of the symmetrized edges."""
    return g.distinct_edges(_edges(spark, root))


def orient_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each undirected edge once, lower id first, no self-loops."""
    return g.orient_edges(_edges(spark, root))


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    """Higher-id neighbours of each vertex."""
    return g.adjacency(g.orient_edges(_edges(spark, root)))


def wedges(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of higher neighbours of each vertex (id order)."""
    return g.wedges(g.orient_edges(_edges(spark, root)))


def triangles(spark: SparkSession, root: str) -> DataFrame:
    """Every triangle once as ``a < b < c``."""
    return g.triangles(_edges(spark, root))


def triangles_per_apex(spark: SparkSession, root: str) -> DataFrame:
    """Triangles per lowest vertex id."""
    return g.triangles_per_apex(g.triangles(_edges(spark, root)))


def triangles_per_vertex(spark: SparkSession, root: str) -> DataFrame:
    """Triangles containing each vertex."""
    return g.triangles_per_vertex(_edges(spark, root))


def local_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    """Per-vertex clustering coefficient."""
    return g.local_clustering_coefficient(_edges(spark, root))


def global_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    """Transitivity of the whole graph."""
    return g.global_clustering_coefficient(_edges(spark, root))


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct neighbours per vertex."""
    return g.vertex_degrees(_edges(spark, root))


def approx_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Sampled estimate of the triangle count."""
    return g.approx_triangle_count(_edges(spark, root))


def edge_pairs_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed edges written as ``src,dst<TAB>X`` text and read back."""
    out = new_output_dir(spark, "edge-pairs")
    pairs = g.distinct_edges(_edges(spark, root))
    write_pairs(pairs, encode_key("src", "dst"), F.lit("X"), f"{out}/prep")
    back = read_pairs(spark, f"{out}/prep").withColumn("_ids", decode_key(F.col("key")))
    return back.select(F.col("_ids")[0].alias("src"), F.col("_ids")[1].alias("dst"), "value")


def follow_graph_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Triangles of the undirected graph of follow relations (usernames as vertices)."""
    follows = read_table(spark, root, "follow_events").select(
        F.col("follower").alias("src"), F.col("followee").alias("dst")
    )
    return g.triangle_count(follows)


def co_purchase_triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Triples of items pairwise bought in a common order.

    Two items are joined when some order has lines with both; the pairs of an
    order are the edges of the graph itself, generated by a self join on the
    order id over its distinct items.
    """
    lines = read_table(spark, root, "order_lines").select("OrderId", "ItemId").where(
        F.col("OrderId").isNotNull() & F.col("ItemId").isNotNull()
    ).distinct()
    x = lines.select("OrderId", F.col("ItemId").alias("src"))
    y = lines.select("OrderId", F.col("ItemId").alias("dst"))
    pairs = x.join(y, "OrderId").where(F.col("src") < F.col("dst")).select("src", "dst")
    return g.triangle_count(pairs)


def part_co_purchase_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Triples of parts bought pairwise in common orders, from ``lineitem``.

    Each pair of lines of one order joins their parts (in line-number order,
    so the pairs arrive mixed in direction, repeated and with self-loops);
    the triangle count treats them as an undirected graph.
    """
    items = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey")
    a = items.select("l_orderkey", F.col("l_linenumber").alias("la"), F.col("l_partkey").alias("src"))
    b = items.select("l_orderkey", F.col("l_linenumber").alias("lb"), F.col("l_partkey").alias("dst"))
    pairs = a.join(b, "l_orderkey").where(F.col("la") < F.col("lb")).select("src", "dst")
    return g.triangle_count(pairs)


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

_ACCEPTED_EDGES_SQL = r"""
WITH toks AS (
  SELECT file, line_no, line, regexp_extract_all(coalesce(line, ''), '[^ \t\r\n\f]+') AS t FROM edge_lines
), typed AS (
  SELECT file, line_no, line, len(t) AS n,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS dst
  FROM toks
)
"""

PARSE_EDGE_LINES_SQL = _ACCEPTED_EDGES_SQL + """
SELECT file, line_no, src, dst FROM typed WHERE n >= 2 AND src IS NOT NULL AND dst IS NOT NULL
"""

EDGE_LINE_REJECTS_SQL = _ACCEPTED_EDGES_SQL + """
SELECT file, line_no, line, CASE WHEN n = 1 THEN 'too_few_tokens' ELSE 'not_integer' END AS reason
FROM typed WHERE n >= 1 AND NOT (n >= 2 AND src IS NOT NULL AND dst IS NOT NULL)
"""

_EDGES_SQL = _ACCEPTED_EDGES_SQL + """
, e AS (SELECT src, dst FROM typed WHERE n >= 2 AND src IS NOT NULL AND dst IS NOT NULL)
, o AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM e WHERE src <> dst)
"""

SYMMETRIZED_EDGES_SQL = _EDGES_SQL + """
SELECT src, dst FROM e UNION ALL SELECT dst AS src, src AS dst FROM e
"""

DISTINCT_EDGES_SQL = _EDGES_SQL + """
SELECT DISTINCT * FROM (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e)
"""

ORIENTED_EDGES_SQL = _EDGES_SQL + "SELECT src, dst FROM o"

ADJACENCY_LISTS_SQL = _EDGES_SQL + """
SELECT src AS vertex, list_sort(list(dst)) AS neighbours FROM o GROUP BY src
"""

WEDGES_SQL = _EDGES_SQL + """
SELECT x.src AS apex, x.dst AS b, y.dst AS c FROM o x JOIN o y ON x.src = y.src AND x.dst < y.dst
"""

_TRIANGLES_SQL = _EDGES_SQL + """
, t AS (SELECT x.src AS a, x.dst AS b, y.dst AS c
        FROM o x JOIN o y ON x.src = y.src AND x.dst < y.dst
        JOIN o z ON z.src = x.dst AND z.dst = y.dst)
"""

TRIANGLES_SQL = _TRIANGLES_SQL + "SELECT a, b, c FROM t"

TRIANGLE_COUNT_SQL = _TRIANGLES_SQL + "SELECT CAST(count(*) AS BIGINT) AS triangles FROM t"

TRIANGLES_PER_APEX_SQL = _TRIANGLES_SQL + "SELECT a AS apex, CAST(count(*) AS BIGINT) AS triangles FROM t GROUP BY a"

_DEGREES_SQL = """
, ends AS (SELECT src AS vertex FROM e UNION ALL SELECT dst FROM e)
, nb AS (SELECT src AS vertex, dst AS nbr FROM o UNION ALL SELECT dst, src FROM o)
, deg AS (SELECT v.vertex, CAST(count(DISTINCT nb.nbr) AS BIGINT) AS degree
          FROM (SELECT DISTINCT vertex FROM ends) v LEFT JOIN nb ON v.vertex = nb.vertex GROUP BY v.vertex)
, tv AS (SELECT vertex, count(*) AS tri FROM (SELECT a AS vertex FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY vertex)
"""

VERTEX_DEGREES_SQL = _TRIANGLES_SQL + _DEGREES_SQL + "SELECT vertex, degree FROM deg"

TRIANGLES_PER_VERTEX_SQL = _TRIANGLES_SQL + _DEGREES_SQL + """
SELECT deg.vertex, CAST(coalesce(tv.tri, 0) AS BIGINT) AS triangles
FROM deg LEFT JOIN tv ON deg.vertex = tv.vertex WHERE deg.degree > 0
"""

LOCAL_CLUSTERING_SQL = _TRIANGLES_SQL + _DEGREES_SQL + """
SELECT deg.vertex, deg.degree, CAST(coalesce(tv.tri, 0) AS BIGINT) AS triangles,
       CASE WHEN deg.degree >= 2 THEN 2.0 * coalesce(tv.tri, 0) / (deg.degree * (deg.degree - 1)) END AS coefficient
FROM deg LEFT JOIN tv ON deg.vertex = tv.vertex WHERE deg.degree > 0
"""

GLOBAL_CLUSTERING_SQL = _TRIANGLES_SQL + _DEGREES_SQL + """
, s AS (SELECT (SELECT count(*) FROM t) AS triangles,
               CAST(coalesce(sum(degree * (degree - 1) / 2), 0) AS BIGINT) AS connected_triples FROM deg)
SELECT CAST(triangles AS BIGINT) AS triangles, connected_triples,
       CASE WHEN connected_triples > 0 THEN 3.0 * triangles / connected_triples END AS transitivity FROM s
"""

EDGE_PAIRS_ROUNDTRIP_SQL = _EDGES_SQL + """
SELECT DISTINCT src, dst, 'X' AS value FROM (SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e)
"""

FOLLOW_GRAPH_TRIANGLES_SQL = """
WITH o AS (SELECT DISTINCT least(follower, followee) AS src, greatest(follower, followee) AS dst
           FROM follow_events WHERE follower <> followee)
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM o x JOIN o y ON x.src = y.src AND x.dst < y.dst JOIN o z ON z.src = x.dst AND z.dst = y.dst
"""

CO_PURCHASE_TRIANGLES_SQL = """
WITH l AS (SELECT DISTINCT OrderId, ItemId FROM order_lines),
o AS (SELECT DISTINCT a.ItemId AS src, b.ItemId AS dst FROM l a JOIN l b ON a.OrderId = b.OrderId AND a.ItemId < b.ItemId)
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM o x JOIN o y ON x.src = y.src AND x.dst < y.dst JOIN o z ON z.src = x.dst AND z.dst = y.dst
"""

PART_CO_PURCHASE_TRIANGLES_SQL = """
WITH e AS (SELECT a.l_partkey AS src, b.l_partkey AS dst FROM lineitem a JOIN lineitem b
           ON a.l_orderkey = b.l_orderkey AND a.l_linenumber < b.l_linenumber),
o AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM e WHERE src <> dst)
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM o x JOIN o y ON x.src = y.src AND x.dst < y.dst JOIN o z ON z.src = x.dst AND z.dst = y.dst
"""
