"""Components, truss numbers, account ranks and suggestions against plain versions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from trivet import session
from trivet.operators import ranks, truss
from trivet.operators.connected import components
from trivet.operators.documents import bought_together
from trivet.operators.feed import follow_suggestions, trending_words
from trivet.operators.ranks import link_ranks
from trivet.operators.truss import truss_numbers

# Odd edges: repeated, reversed, self-loops and null ends.
ODD = [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None)]


def edges(spark, pairs, kind="bigint"):
    return spark.createDataFrame(pairs, f"src {kind}, dst {kind}")


def test_components_of_a_path_a_hub_and_loops(spark):
    rng = random.Random(3)
    path = list(range(10_000, 10_400))
    rng.shuffle(path)
    joined = list(zip(path, path[1:])) + [(7, i) for i in range(-300, 0)] + ODD
    got = {r.vertex: r.component for r in components(edges(spark, joined)).collect()}
    expected = {i: 10_000 for i in path} | {i: -300 for i in [7, *range(-300, 0)]} | {1: 1, 2: 1, 3: 3}
    assert got == expected


@pytest.mark.parametrize("pairs,expected", [([], {}), ([(4, 4)], {4: 4})])
def test_components_without_joined_vertices(spark, pairs, expected):
    assert {r.vertex: r.component for r in components(edges(spark, pairs)).collect()} == expected


def plain_truss(pairs):
    """Truss numbers by removing the edges with too few triangles for each ``k`` in turn."""
    left = {(min(p), max(p)) for p in pairs if None not in p and p[0] != p[1]}
    numbers, k = dict.fromkeys(left, 2), 3
    while left:
        def triangles(edge):
            ends = [{a for pair in left if end in pair for a in pair} - set(edge) for end in edge]
            return len(ends[0] & ends[1])

        weak = {edge for edge in left if triangles(edge) < k - 2}
        left -= weak
        if not weak:
            numbers |= dict.fromkeys(left, k)
            k += 1
    return numbers


def test_truss_numbers_equal_peeling(spark):
    rng = random.Random(5)
    groups = list(itertools.combinations(range(100, 107), 2))  # all joined: at least 7
    strip = [(i, i + step) for i in range(200, 216) for step in (1, 2)]  # weakens from its ends
    pairs = groups + strip + ODD + [(rng.randrange(28), rng.randrange(28)) for _ in range(170)] + [(100, i) for i in range(200, 230)]
    got = {(r.src, r.dst): r.truss for r in truss_numbers(edges(spark, pairs)).collect()}
    assert got == plain_truss(pairs)
    assert got[(100, 101)] == 7
    assert truss_numbers(edges(spark, [])).count() == 0
    assert [tuple(r) for r in truss_numbers(edges(spark, [(2, 1)])).collect()] == [(1, 2, 2)]


def test_truss_rounds_do_not_broadcast_edges(spark, monkeypatch):
    rounds = []

    def stored(df, name):
        rounds.append(df._jdf.queryExecution().executedPlan().toString())
        return session.stored(df, name)

    monkeypatch.setattr(truss, "stored", stored)
    truss_numbers(edges(spark, list(itertools.combinations(range(5), 2))))
    assert len(rounds) > 1 and not any("Broadcast" in plan for plan in rounds)


def test_ranks_equal_exact_solution(spark):
    rng = random.Random(9)
    links = [(f"u{rng.randrange(40)}", f"u{min(rng.randrange(60), rng.randrange(60))}") for _ in range(200)]
    links += [(f"u{i}", "star") for i in range(40)] + [("a", "b"), ("b", "a"), ("end", "star"), ("end", "end"), (None, "a"), links[0]]
    pairs = {p for p in links if None not in p and p[0] != p[1]}
    names = sorted({n for p in pairs for n in p})
    n, at = len(names), {name: i for i, name in enumerate(names)}
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[at[b], at[a]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r.vertex: r.score for r in link_ranks(edges(spark, links, "string")).collect()}
    assert sorted(got) == names
    assert np.allclose([got[name] for name in names], exact, rtol=1e-4)
    assert link_ranks(edges(spark, [("x", "x")], "string")).count() == 0


def test_scores_are_not_broadcast_in_every_round(spark, monkeypatch):
    rounds = []

    def stored(df, name):
        if name == "link-ranks":
            rounds.append(df._jdf.queryExecution().executedPlan().toString())
        return session.stored(df, name)

    monkeypatch.setattr(ranks, "stored", stored)
    link_ranks(edges(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "string"))
    assert rounds and not any("Broadcast" in plan for plan in rounds)


def test_suggestions_equal_plain_counts(spark):
    rng = random.Random(2)
    follows = [(f"u{rng.randrange(30)}", f"u{rng.randrange(30)}") for _ in range(150)] + [(f"u{i}", "hot") for i in range(30)]
    follows += [("hot", f"u{i}") for i in range(30)] + follows[:9]
    table = spark.createDataFrame(follows, "follower string, followee string")
    theirs = {}
    for a, b in follows:
        theirs.setdefault(a, set()).add(b)
    expected = []
    for user, mine in theirs.items():
        shared = {}
        for via in mine:
            for other in theirs.get(via, ()):
                if other != user and other not in mine:
                    shared[other] = shared.get(other, 0) + 1
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:4]
        expected += [(user, rank, name, n) for rank, (name, n) in enumerate(best, 1)]
    assert sorted(map(tuple, follow_suggestions(table, limit=4).collect())) == sorted(expected)


def test_items_bought_together(spark):
    lines = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "d"), (4, "a"), (4, "c"), (1, "a")]
    got = bought_together(spark.createDataFrame(lines, "OrderId long, ItemId string"), limit=1)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "b", 2), ("b", 1, "a", 2), ("c", 1, "a", 2)]


def test_words_that_gain_authors(spark):
    # Time UUIDs of 2024-01-01 and 2024-01-02, 12:00 UTC.
    first, second = "4a016000-a89d-11ee-8000-000000000001", "746b2000-a966-11ee-8000-000000000001"
    posts = [("1", "ann", "Tea tea!", first), ("2", "bob", "tea, cake", first), ("3", "ann", "TEA cake", second), ("4", "bob", "cake é9", second), ("5", "cat", None, second), ("4", "bob", "cake é9", second)]
    got = trending_words(spark.createDataFrame(posts, "tweet_id string, username string, body string, time string"), limit=2)
    assert sorted((str(r.day), *r[1:]) for r in got.collect()) == [
        ("2024-01-01", 1, "tea", 2, 0), ("2024-01-01", 2, "cake", 1, 0), ("2024-01-02", 1, "cake", 2, 1), ("2024-01-02", 2, "é9", 1, 0),
    ]
