"""Keyed tables and the social feed: goldens, overwrite rules and time-UUID order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows
from trivet.operators import feed as fd
from trivet.operators.keyed import build_index, upsert_rows

USERS = [(1745, "john", "smith"), (1744, "john", "doe"), (1746, "john", "smith")]
WRITE_SCHEMA = "write_seq bigint, user_id bigint, fname string, lname string, listed array<string>"


def users(spark):
    return spark.createDataFrame(USERS, "user_id bigint, fname string, lname string")


def test_scan_and_filter(spark):
    u = users(spark)
    assert rows(u, "user_id") == [(1744,), (1745,), (1746,)]
    assert rows(u.where(F.col("lname") == "smith"), "user_id") == [(1745,), (1746,)]


def test_upsert_new_key_and_listed_columns(spark):
    writes = spark.createDataFrame(
        [
            (1, 1234, "dog", "smith", ["fname", "lname"]),
            (2, 1744, None, "smith", ["lname"]),  # fname not listed: stored value stays
            (3, 1745, None, None, ["fname"]),  # fname listed as null: becomes null
        ],
        WRITE_SCHEMA,
    )
    out = upsert_rows(users(spark), writes, "user_id", ["fname", "lname"], "write_seq")
    assert rows(out) == [(1234, "dog", "smith"), (1744, "john", "smith"), (1745, None, "smith"), (1746, "john", "smith")]
    assert rows(out.where(F.col("lname") == "smith"), "user_id") == [(1234,), (1744,), (1745,), (1746,)]
    again = upsert_rows(out, writes, "user_id", ["fname", "lname"], "write_seq")
    assert rows(again) == rows(out)


def test_upsert_latest_write_per_column_wins_in_any_order(spark):
    writes = spark.createDataFrame(
        [(9, 7, "late", None, ["fname"]), (3, 7, "early", "x", ["fname", "lname"]), (5, 7, None, "mid", ["lname"])],
        WRITE_SCHEMA,
    ).repartition(3)
    base = spark.createDataFrame([], "user_id bigint, fname string, lname string")
    assert rows(upsert_rows(base, writes, "user_id", ["fname", "lname"], "write_seq")) == [(7, "late", "mid")]


def test_index_postings_equal_filter(spark):
    people = spark.createDataFrame(
        [(1, "a", "halden"), (2, "b", "Halden"), (3, "c", "halden "), (4, "d", None), (5, "e", "halden")],
        "user_id bigint, fname string, lname string",
    )
    idx = build_index(people, "user_id", "lname")
    assert idx.count() == 4
    assert rows(idx.where(F.col("term") == "halden"), "user_id") == rows(people.where(F.col("lname") == "halden"), "user_id")


def feed_inputs(spark):
    since = dt.datetime(2018, 10, 20, 16, 20, tzinfo=dt.timezone.utc)
    follows = spark.createDataFrame(
        [(1, "ana", "bo", since), (2, "bo", "ana", since)], "event_id bigint, follower string, followee string, since timestamp"
    )
    posts = spark.createDataFrame(
        [("00000000-0000-0000-0000-000000000001", "ana", "hello", "d2177dd0-eaa2-11de-a572-001b779c76e3")],
        "tweet_id string, username string, body string, time string",
    )
    return follows, posts


def test_feed_golden(spark):
    follows, posts = feed_inputs(spark)
    pairs = fd.follow_pairs(follows)
    assert fd.friends_table(pairs).count() == 2 and fd.followers_table(pairs).count() == 2
    userline = fd.userline_table(posts)
    assert rows(userline, "username") == [("ana",)]
    timeline = fd.fan_out(userline, fd.followers_table(pairs))
    assert rows(timeline, "username") == [("ana",), ("bo",)]
    resolved = fd.resolve_posts(timeline.where("username = 'bo'"), fd.tweets_table(posts))
    assert rows(resolved, "author", "body") == [("ana", "hello")]


def test_one_way_self_and_repeated_follows(spark):
    follows = spark.createDataFrame(
        [(1, "cy", "ana", None), (2, "ana", "ana", None), (3, "cy", "ana", None)],
        "event_id bigint, follower string, followee string, since timestamp",
    )
    posts = spark.createDataFrame(
        [("t1", "ana", "x", "d2177dd0-eaa2-11de-a572-001b779c76e3"), ("t2", "cy", "y", "d2177dd0-eaa2-11de-a572-001b779c76e4"),
         ("t1", "ana", "x", "d2177dd0-eaa2-11de-a572-001b779c76e3")],
        "tweet_id string, username string, body string, time string",
    )
    pairs = fd.follow_pairs(follows)
    assert rows(fd.friends_table(pairs), "username", "friend") == [("ana", "ana"), ("cy", "ana")]
    timeline = fd.fan_out(fd.userline_table(posts), fd.followers_table(pairs))
    assert rows(timeline, "username", "tweet_id") == [("ana", "t1"), ("cy", "t1"), ("cy", "t2")]
    assert rows(fd.follower_counts(fd.followers_table(pairs))) == [("ana", 1)]


def test_latest_event_decides_since(spark):
    t1, t2 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    follows = spark.createDataFrame(
        [(1, "a", "b", t1), (2, "a", "b", t2), (3, "b", "a", t1), (4, "b", "a", None)],
        "event_id bigint, follower string, followee string, since timestamp",
    )
    got = {(r.username, r.friend): r.since for r in fd.friends_table(fd.follow_pairs(follows)).collect()}
    assert got[("a", "b")].replace(tzinfo=None) == dt.datetime(2024, 1, 1) and got[("b", "a")] is None
    assert rows(fd.mutual_follows(fd.friends_table(fd.follow_pairs(follows)))) == [("a", "b")]


def test_clustering_order_newest_first_and_limit(spark):
    tl = spark.createDataFrame(
        [("r", "00000000-0001-11ee-8000-000000000000", "a"), ("r", "ffffffff-0000-11ee-8000-000000000000", "b"),
         ("r", "00000000-0001-11ee-8000-000000000000", "c"), ("s", "ffffffff-0000-11ee-8000-000000000000", "d")],
        "username string, time string, tweet_id string",
    )
    ranked = fd.clustering_order(tl, ["username"], fd.feed_order())
    assert rows(ranked, "username", "rank", "tweet_id") == [("r", 1, "a"), ("r", 2, "c"), ("r", 3, "b"), ("s", 1, "d")]
    assert fd.clustering_order(tl, ["username"], fd.feed_order(), limit=1).count() == 2


def test_rank_within_matches_window_with_a_hot_group(spark):
    import random

    from pyspark.sql import Window

    from trivet.operators.ranking import rank_within

    rng = random.Random(2)
    data = [("hot" if rng.random() < 0.4 else f"g{rng.randrange(30)}", rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v int, id int")
    order = [F.desc("v"), F.asc("id")]
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert rows(rank_within(df, ["g"], order, partitions=7)) == rows(expected)


def test_fan_out_splits_popular_authors(spark):
    followers = spark.createDataFrame(
        [("star", f"f{i}", None) for i in range(50)] + [("solo", "f1", None), ("star", "star", None)],
        "username string, follower string, since timestamp",
    )
    posts = spark.createDataFrame(
        [("star", "00000000-0000-11ee-8000-000000000000", "p1"), ("star", "00000001-0000-11ee-8000-000000000000", "p2"),
         ("solo", "00000002-0000-11ee-8000-000000000000", "p3")],
        "username string, time string, tweet_id string",
    )
    plain = fd.fan_out(posts, followers)
    split = fd.fan_out(posts, followers, split=7)
    assert rows(split) == rows(plain)
    assert split.count() == 2 * 51 + 2


def test_written_postings_are_sorted_and_answer_lookups(spark, tmp_path):
    from trivet.operators.keyed import write_index

    people = spark.createDataFrame([(i, f"f{i}", f"s{i % 13}") for i in range(200)], "user_id bigint, fname string, lname string")
    write_index(build_index(people, "user_id", "lname"), str(tmp_path / "idx"))
    stored = spark.read.parquet(str(tmp_path / "idx"))
    files = stored.select("term", F.input_file_name().alias("f")).collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append(r.term)
    assert all(terms == sorted(terms) for terms in by_file.values())
    assert rows(stored.where(F.col("term") == "s3"), "user_id") == rows(people.where(F.col("lname") == "s3"), "user_id")


def test_followers_of_a_popular_author_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        posts = spark.range(40).selectExpr("cast(id as string) as tweet_id", "concat('a', id) as username")
        followers = spark.range(40_000).selectExpr("if(id % 3 > 0, 'a1', concat('a', id % 40)) as username", "concat('reader', id) as follower")
        sizes = fd.timeline_sizes(posts, followers.repartition(8))
        assert sizes.count() == 40_040 and {r.entries for r in sizes.select("entries").distinct().collect()} == {1}
        sizes.collect()
        assert "skew=true" in sizes._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
