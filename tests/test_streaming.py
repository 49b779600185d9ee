"""Streams equal their batch twins across micro-batches, shuffled and repeated input, and a restart."""

from __future__ import annotations

import random
from itertools import combinations

from conftest import rows
from trivet.operators import feed as fd
from trivet.operators.keyed import upsert_rows
from trivet.streaming.feed import start_fan_out, start_follow_tables
from trivet.streaming.graph import start_triangle_count
from trivet.streaming.people import current_people, start_people_upserts
from trivet.streaming.sinks import compact, latest_rows, read_batches, write_batch


def run_in_two_sessions(spark, df, chunks, workdir, start):
    """Land ``df`` as ``chunks`` files in two rounds; run the query to completion after each."""
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    data = df.collect()
    size = -(-len(data) // chunks)
    pieces = [data[i:i + size] for i in range(0, len(data), size)]
    half = len(pieces) // 2
    for group in (pieces[:half], pieces[half:]):
        for piece in group:
            spark.createDataFrame(piece, df.schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, checkpoint).awaitTermination()


def shuffled_with_copies(rows_, seed):
    rng = random.Random(seed)
    out = list(rows_) + rng.sample(list(rows_), max(1, len(rows_) // 5))
    rng.shuffle(out)
    return out


def test_stream_fan_out_equals_batch(spark, tmp_path):
    follows = spark.createDataFrame(
        [(1, "b", "a", None), (2, "c", "a", None), (3, "a", "a", None), (4, "a", "b", None)],
        "event_id bigint, follower string, followee string, since timestamp",
    )
    followers = fd.followers_table(fd.follow_pairs(follows))
    posts = [(f"t{i}", rng_user, f"body {i}", f"0000000{i % 10}-0000-11ee-8000-000000000000", None)
             for i, rng_user in enumerate(["a", "b", "c", "a", "d"] * 6)]
    df = spark.createDataFrame(shuffled_with_copies(posts, 2),
                               "tweet_id string, username string, body string, time string, received_at timestamp")
    sink = str(tmp_path / "timeline")
    run_in_two_sessions(spark, df, 5, str(tmp_path), lambda s, c: start_fan_out(s, followers, sink, c))
    got = read_batches(spark, sink).select("username", "time", "tweet_id")
    expected = fd.fan_out(fd.userline_table(df), followers)
    assert rows(got) == rows(expected)
    assert got.count() == got.distinct().count()


def test_stream_follow_tables_equal_batch(spark, tmp_path):
    import datetime as dt

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(9)
    events = [(i, f"u{rng.randrange(6)}", f"u{rng.randrange(6)}", None if i % 7 == 0 else base + dt.timedelta(days=rng.randrange(50)))
              for i in range(1, 80)]
    df = spark.createDataFrame(shuffled_with_copies(events, 3), "event_id bigint, follower string, followee string, since timestamp")
    sink = str(tmp_path / "tables")
    run_in_two_sessions(spark, df, 6, str(tmp_path), lambda s, c: start_follow_tables(s, sink, c))
    pairs = fd.follow_pairs(df)
    assert rows(latest_rows(spark, f"{sink}/friends", ["username", "friend"])) == rows(fd.friends_table(pairs))
    assert rows(latest_rows(spark, f"{sink}/followers", ["username", "follower"])) == rows(fd.followers_table(pairs))


def test_stream_people_upserts_equal_batch(spark, tmp_path):
    people = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, None, "z")], "user_id bigint, fname string, lname string")
    rng = random.Random(4)
    writes = [(s, rng.randrange(1, 6), rng.choice(["p", None, "q"]), rng.choice(["r", None]),
               rng.choice([["fname"], ["lname"], ["fname", "lname"]])) for s in range(1, 40)]
    df = spark.createDataFrame(writes, "write_seq bigint, user_id bigint, fname string, lname string, listed array<string>")
    df = df.orderBy((df.write_seq * 7919) % 101)
    sink = str(tmp_path / "people")
    run_in_two_sessions(spark, df, 5, str(tmp_path), lambda s, c: start_people_upserts(s, people, sink, c))
    got = current_people(people, sink)
    assert rows(got) == rows(upsert_rows(people, df, "user_id", ["fname", "lname"], "write_seq"))


def test_stream_fan_out_with_bounded_dedupe_state(spark, tmp_path):
    import datetime as dt

    follows = spark.createDataFrame([(1, "b", "a", None), (2, "c", "a", None)],
                                    "event_id bigint, follower string, followee string, since timestamp")
    followers = fd.followers_table(fd.follow_pairs(follows))
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    posts = [(f"t{i}", ["a", "b"][i % 2], "x", f"0000000{i % 10}-0000-11ee-8000-000000000000", base + dt.timedelta(minutes=i))
             for i in range(12)]
    # Copies arrive right after their first delivery, in arrival order.
    arrivals = [p for p in posts for _ in (0, 1)]
    df = spark.createDataFrame(arrivals, "tweet_id string, username string, body string, time string, received_at timestamp")
    sink = str(tmp_path / "timeline")
    run_in_two_sessions(spark, df, 4, str(tmp_path),
                        lambda s, c: start_fan_out(s, followers, sink, c, dedupe_delay="1 hour"))
    got = read_batches(spark, sink).select("username", "time", "tweet_id")
    assert rows(got) == rows(fd.fan_out(fd.userline_table(df), followers))


def test_compacted_batches_are_not_read_again(spark, tmp_path):
    sink = str(tmp_path / "store")

    def write(batch_id, *changes):
        write_batch(spark.createDataFrame(changes, "key string, value int, live boolean"), sink, batch_id)

    def current():
        return rows(latest_rows(spark, sink, ["key"], live="live"))

    write(0, ("a", 1, True), ("b", 1, True), ("c", 1, True))
    write(1, ("a", 2, True), ("b", None, False))
    expected = current()
    compact(spark, sink, ["key"], live="live")
    assert current() == expected == [("a", 2), ("c", 1)]
    write(2, ("b", 3, True), ("c", None, False))
    assert current() == [("a", 2), ("b", 3)]
    (tmp_path / "store" / "batch_id=0").rename(tmp_path / "gone")  # readers no longer need it
    assert current() == [("a", 2), ("b", 3)]
    (tmp_path / "store" / "_snapshots" / "upto=2").mkdir()  # as a compaction that was stopped leaves it
    assert current() == [("a", 2), ("b", 3)]
    compact(spark, sink, ["key"], live="live")
    compact(spark, sink, ["key"], live="live")
    assert current() == [("a", 2), ("b", 3)]


def test_triangle_count_after_each_file_equals_brute_force(spark, tmp_path):
    rng = random.Random(8)
    texts = [(f"f{i}", "\n".join(f"{rng.randrange(9)}\t{rng.randrange(9)}" for _ in range(7))) for i in range(6)]
    texts[2] = ("f2", "")
    sink, graph, want = str(tmp_path / "graph"), set(), []
    for file, content in texts:
        edges = {tuple(sorted(map(int, line.split()))) for line in content.split("\n") if line} - graph
        edges = {e for e in edges if e[0] != e[1]}
        graph |= edges
        count = sum({(a, b), (b, c), (a, c)} <= graph for a, b, c in combinations(range(9), 3))
        want.append((file, len(edges), count - (want[-1][3] if want else 0), count))
    for half in (texts[:2], texts[2:]):
        spark.createDataFrame(half, "file string, content string").write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("file string, content string").parquet(str(tmp_path / "in"))
        start_triangle_count(stream, sink, str(tmp_path / "progress")).awaitTermination()
    got = read_batches(spark, f"{sink}/counts").select("file", "new_edges", "new_triangles", "triangles")
    assert sorted(map(tuple, got.collect())) == want
