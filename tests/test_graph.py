"""Triangle analytics on edge lists: goldens, edge cases and brute-force properties."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows
from trivet.operators import graph as g
from trivet.plans.graph_jobs import count_triangles_in_files
from trivet.session import setting, stored
from trivet.sources.text import number_lines, read_lines, read_pairs

# The eight-line graph: a reversed edge (6,1) and a reversed repeat (2,1).
EIGHT = [(1, 2), (2, 3), (1, 3), (1, 4), (2, 4), (1, 5), (6, 1), (2, 1)]


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def lines(spark, texts, file="f.txt"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")


def brute_force_triangles(pairs):
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    out = set()
    for a in adj:
        for b, c in itertools.combinations(sorted(adj[a]), 2):
            if c in adj.get(b, ()):
                out.add(tuple(sorted((a, b, c))))
    return sorted(out)


def test_eight_edge_golden(spark):
    e = edges(spark, EIGHT)
    assert g.symmetrize(e).count() == 16
    assert g.distinct_edges(e).count() == 14
    assert rows(g.orient_edges(e)) == [(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 3), (2, 4)]
    assert rows(g.adjacency(g.orient_edges(e))) == [(1, [2, 3, 4, 5, 6]), (2, [3, 4])]
    w = g.wedges(g.orient_edges(e))
    assert w.count() == 11 and w.where("apex = 1").count() == 10
    assert rows(g.triangles(e)) == [(1, 2, 3), (1, 2, 4)]
    assert rows(g.triangles_per_apex(g.triangles(e))) == [(1, 2)]
    assert g.triangle_count(e).first()["triangles"] == 2


def test_files_to_triangle_line_and_rejects(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "part-0.txt").write_text("\n".join(f"{a}    {b}" for a, b in EIGHT[:5]))
    (src / "part-1.txt").write_bytes(b"\r".join(b"%d\t%d" % pair for pair in EIGHT[5:]) + b"\r\r \t\rnot an edge\r7")
    (src / "part-2.txt").write_bytes(b"")
    (src / "part-3.txt").write_bytes(b"# note\r\n\r\n1 2 9\r\n+3 04\r\n1 1.5\r\n1 99999999999999999999\r\n")
    out = str(tmp_path / "out")
    paths = [str(src / f"part-{i}.txt") for i in range(4)]
    assert count_triangles_in_files(spark, paths, out).first()["triangles"] == 4  # 3-4 closes two more
    assert [r.value for r in spark.read.text(f"{out}/count").collect()] == ["Triangle\t4"]
    rejects = {(r.file[-5], r.line_no): (r.line, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {
        ("1", 6): ("not an edge", "not_integer"),
        ("1", 7): ("7", "too_few_tokens"),
        ("3", 1): ("# note", "not_integer"),
        ("3", 5): ("1 1.5", "not_integer"),
        ("3", 6): ("1 99999999999999999999", "not_integer"),
    }


@pytest.mark.parametrize("pairs", [[], [(1, 2), (2, 3)], [(0, i) for i in range(1, 30)]])
def test_no_triangles_gives_one_zero_row(spark, pairs):
    assert g.triangle_count(edges(spark, pairs)).collect()[0]["triangles"] == 0


@pytest.mark.parametrize("n", [3, 4, 7, 12])
def test_complete_graph(spark, n):
    pairs = list(itertools.combinations(range(n), 2))
    assert g.triangle_count(edges(spark, pairs)).first()["triangles"] == n * (n - 1) * (n - 2) // 6


def test_count_ignores_loops_repeats_direction_and_labels(spark):
    base = g.triangle_count(edges(spark, EIGHT)).first()[0]
    noisy = EIGHT + [(3, 3), (2, 3), (3, 2), (4, 1)]
    assert g.triangle_count(edges(spark, noisy)).first()[0] == base
    relabel = [(a * 1000 + 7, b * 1000 + 7) for a, b in EIGHT]
    assert g.triangle_count(edges(spark, relabel)).first()[0] == base


def test_ids_order_numerically(spark):
    big = 2**31 + 5
    e = edges(spark, [(10, 2), (100, 10), (2, 100), (-5, big), (big, 2), (-5, 2)])
    assert rows(g.orient_edges(e)) == [(-5, 2), (-5, big), (2, 10), (2, 100), (2, big), (10, 100)]
    assert rows(g.triangles(e)) == [(-5, 2, big), (2, 10, 100)]


def test_line_parsing_rules(spark):
    texts = ["01 +2", "\t3 4", "5 6 0.25", "7\t\t8\r", "", "   ", "1", "a b", "1.5 2", "# note",
             "9223372036854775807 -9223372036854775808", "9223372036854775808 1"]
    c = g.classify_edge_lines(lines(spark, texts))
    got = {r.line_no: (r.src, r.dst, r.reason) for r in c.collect()}
    assert got[1] == (1, 2, None)
    assert got[2] == (3, 4, None)
    assert got[3] == (5, 6, None)
    assert got[4] == (7, 8, None)
    assert 5 not in got and 6 not in got
    assert got[7] == (None, None, "too_few_tokens")
    for i in (8, 9, 10, 12):
        assert got[i] == (None, None, "not_integer")
    assert got[11] == (2**63 - 1, -(2**63), None)


def test_vertex_degrees_count_self_loops_as_zero(spark):
    e = edges(spark, [(1, 1), (1, 2), (2, 1), (3, 3), (2, 4)])
    assert rows(g.vertex_degrees(e)) == [(1, 1), (2, 2), (3, 0), (4, 1)]


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    for trial in range(4):
        n = rng.randint(5, 25)
        pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(0, 80))]
        df = edges(spark, pairs)
        expected = brute_force_triangles(pairs)
        assert rows(g.triangles(df)) == expected
        assert g.triangle_count(df).first()[0] == len(expected)
        per = {}
        for t in expected:
            for v in t:
                per[v] = per.get(v, 0) + 1
        got = {r.vertex: r.triangles for r in g.triangles_per_vertex(df).collect()}
        assert {k: v for k, v in got.items() if v} == per


def test_hub_heavy_graph(spark):
    # A hub joined to everything plus a ring: every ring edge closes one triangle with the hub.
    n = 400
    pairs = [(0, i) for i in range(1, n)] + [(i, i % (n - 1) + 1) for i in range(1, n)]
    df = edges(spark, pairs)
    expected = len(brute_force_triangles(pairs))
    assert g.triangle_count(df).first()[0] == expected
    out_lists = g.degree_oriented(df).groupBy("u").count().agg(F.max("count")).first()[0]
    assert out_lists <= 3


def test_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(300)]
    df = edges(spark, pairs)
    counts = {g.triangle_count(df.repartition(k)).first()[0] for k in (1, 3, 11)}
    assert len(counts) == 1


def test_string_vertices(spark):
    df = spark.createDataFrame([("ana", "bo"), ("bo", "cy"), ("cy", "ana"), ("Ana", "bo")], "src string, dst string")
    assert g.triangle_count(df).first()[0] == 1


def test_clustering_coefficients(spark):
    e = edges(spark, EIGHT)
    local = {r.vertex: (r.degree, r.triangles, r.coefficient) for r in g.local_clustering_coefficient(e).collect()}
    assert local[1] == (5, 2, pytest.approx(0.2))
    assert local[5] == (1, 0, None)
    glob = g.global_clustering_coefficient(e).first()
    assert glob.triangles == 2
    assert glob.connected_triples == 10 + 3 + 1 + 1  # degrees 5, 3, 2, 2, 1, 1
    assert glob.transitivity == pytest.approx(6 / 15)


def test_pairs_text_roundtrip(spark, tmp_path):
    from trivet.sources.text import decode_key, encode_key, write_pairs

    e = g.distinct_edges(edges(spark, [(2**40, -3), (5, 5)]))
    write_pairs(e, encode_key("src", "dst"), F.lit("X"), str(tmp_path / "p"))
    back = read_pairs(spark, str(tmp_path / "p")).select(decode_key(F.col("key")).alias("k"), "value")
    assert sorted((r.k[0], r.k[1], r.value) for r in back.collect()) == [(-3, 2**40, "X"), (5, 5, "X"), (2**40, -3, "X")]


def test_approx_count_within_bound_on_table(spark, data_dir):
    from trivet.plans.graph_jobs import _edges

    e = _edges(spark, f"{data_dir}/sf0.01")
    exact = g.triangle_count(e).first()[0]
    est = g.approx_triangle_count(e).first()[0]
    allowed = 0.1 * exact if exact >= 10_000 else 1_000
    assert abs(est - exact) <= allowed


def test_edges_from_lines_fail_or_drop(spark):
    good = lines(spark, ["1 2", "", "2 3"])
    assert rows(g.edges_from_lines(good)) == [(1, 2), (2, 3)]
    bad = lines(spark, ["1 2", "a b"])
    assert rows(g.edges_from_lines(bad, on_error="drop")) == [(1, 2)]
    with pytest.raises(Exception, match="not an edge"):
        g.edges_from_lines(bad).collect()


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_line_numbers_across_file_splits(spark, tmp_path, end):
    path = tmp_path / "big.txt"
    texts = [f"{i}   {i + 1}" if i % 97 else "" for i in range(1, 5001)]
    path.write_bytes((end.join(texts) + end).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = stored(read_lines(spark, str(path)), "lines")
        assert lines.select("block").distinct().count() > 5
        numbered = sorted((r.line_no, r.line) for r in number_lines(lines, lines).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert numbered == list(enumerate(texts, 1))


def test_read_pairs_splits_at_first_tab(spark, tmp_path):
    (tmp_path / "p").mkdir()
    (tmp_path / "p" / "part-0").write_text("1,2\tX\n3,4\tvalue\twith tab\n")
    got = rows(read_pairs(spark, str(tmp_path / "p")))
    assert got == [("1,2", "X"), ("3,4", "value\twith tab")]


def test_pairs_of_a_hub_are_listed_by_several_tasks(spark):
    pairs = [(0, i) for i in range(1, 60)] + [(1, 2), (1, 5), (1, 9), (3, 4)]
    oriented = spark.createDataFrame(pairs, "src long, dst long")
    found = g.wedges(oriented, block=8)
    higher = {}
    for a, b in pairs:
        higher.setdefault(a, []).append(b)
    expected = [(a, *two) for a, ids in higher.items() for two in itertools.combinations(sorted(ids), 2)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sorted(map(tuple, g.wedges(oriented, block=1).collect())) == sorted(expected)  # some blocks are empty
    assert found.where("apex = 0").select(F.spark_partition_id()).distinct().count() > 4


def test_neighbour_lists_are_not_broadcast(spark):
    pairs = [(f"i{a}", f"i{b}") for a in range(12) for b in range(a)]
    inputs = g.TriangleInputs(spark.createDataFrame(pairs, "src string, dst string"))
    assert "Broadcast" not in inputs.closing()._jdf.queryExecution().executedPlan().toString()
    assert inputs.count().first().triangles == inputs.triangles().count() == 220


def test_neighbour_lists_are_sent_once_to_a_pair_of_blocks(spark):
    pairs = [(a, b) for a in range(30) for b in range(a + 1, 30) if (a * b) % 3 != 1]
    oriented = spark.createDataFrame(pairs, "u long, v long")
    joined = set(pairs)
    expected = sorted(t for t in itertools.combinations(range(30), 3) if joined >= set(itertools.combinations(t, 2)))
    for blocks in (1, 3, 8):
        with setting(spark, g.SHARED_KEY, "false"):
            closing = g._closing(oriented, blocks)
            plan = closing._jdf.queryExecution().executedPlan().toString()
            found = closing.select("u", "v", F.explode("common").alias("w")).collect()
        # The lists are spread over their vertices after the shuffle, not before it.
        assert plan.count("Exchange") == 2 and "ENSURE_REQUIREMENTS" not in plan
        assert sorted(map(tuple, found)) == expected
