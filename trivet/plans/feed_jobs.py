"""Social-feed jobs over ``accounts``, ``follow_events`` and ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivet.operators import feed as fd
from trivet.operators import ranks
from trivet.operators.ranking import rank_within
from trivet.session import materialize, new_output_dir
from trivet.sources.keyed import create_keyspace, save_table, write_keyed
from trivet.sources.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return fd.follow_pairs(read_table(spark, root, "follow_events"))


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts").select("tweet_id", "username", "body", "time")


def feed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The users table."""
    return fd.latest_accounts(read_table(spark, root, "accounts"))


def feed_friends(spark: SparkSession, root: str) -> DataFrame:
    """The friends table."""
    return fd.friends_table(_pairs(spark, root))


def feed_followers(spark: SparkSession, root: str) -> DataFrame:
    """The followers table."""
    return fd.followers_table(_pairs(spark, root))


def feed_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The tweets table."""
    return fd.tweets_table(_posts(spark, root))


def feed_userline(spark: SparkSession, root: str) -> DataFrame:
    """The userline table."""
    return fd.userline_table(_posts(spark, root))


def feed_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every post fanned out to its author and the author's followers."""
    return fd.fan_out(fd.userline_table(_posts(spark, root)), fd.followers_table(_pairs(spark, root)))


def _timeline_with_ticks(spark: SparkSession, root: str) -> DataFrame:
    userline = fd.with_ticks(fd.userline_table(_posts(spark, root)))
    return fd.fan_out(userline, fd.followers_table(_pairs(spark, root)))


def feed_user_posts(spark: SparkSession, root: str, author: str = "celeb_nova") -> DataFrame:
    """Posts of one author."""
    return fd.tweets_table(_posts(spark, root).where(F.col("username") == F.lit(author)))


def feed_user_timeline(spark: SparkSession, root: str, reader: str = "celeb_nova") -> DataFrame:
    """One reader's timeline, newest first, with its rank."""
    line = _timeline_with_ticks(spark, root).where(F.col("username") == F.lit(reader))
    ranked = rank_within(line, ["username"], fd.feed_order("ticks"))
    return ranked.select("username", "time", "tweet_id", "rank")


def feed_timeline_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest entries of every reader's timeline.

    All readers of an author get the same posts, so only each author's 20 newest can be among them.
    """
    userline = fd.with_ticks(fd.userline_table(_posts(spark, root)))
    newest = fd.clustering_order(userline, ["username"], fd.feed_order("ticks"), limit=20).drop("rank")
    timeline = fd.fan_out(newest, fd.followers_table(_pairs(spark, root)))
    ranked = fd.clustering_order(timeline, ["username"], fd.feed_order("ticks"), limit=20)
    return ranked.select("username", "rank", "time", "tweet_id")


def feed_resolve_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline rows with author and body.

    The author and body ride along the fan-out as post columns, which gives
    the same rows as joining the finished timeline with the tweets table but
    saves a second shuffle of the whole timeline.
    """
    posts = fd.distinct_posts(_posts(spark, root)).select(
        "username", F.lower("time").alias("time"), "tweet_id", F.col("username").alias("author"), "body"
    )
    return fd.fan_out(posts, fd.followers_table(_pairs(spark, root))).select("username", "time", "tweet_id", "author", "body")


def follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct followers per user."""
    return fd.follower_counts(feed_followers(spark, root))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Pairs who follow each other."""
    return fd.mutual_follows(feed_friends(spark, root))


def account_rank(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every account in the follow graph; all scores sum to 1."""
    follows = read_table(spark, root, "follow_events").select(F.col("follower").alias("src"), F.col("followee").alias("dst"))
    return ranks.link_ranks(follows).select(F.col("vertex").alias("username"), "score")


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten accounts for each user to follow, by how many of those they follow do."""
    return fd.follow_suggestions(read_table(spark, root, "follow_events"), limit=10)


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the ten words in posts whose use rose most since the day before."""
    return fd.trending_words(_posts(spark, root), limit=10)


def post_time_decode(spark: SparkSession, root: str) -> DataFrame:
    """Instant carried by each post's time UUID."""
    return fd.decode_post_times(_posts(spark, root))


def follow_timeuuids(spark: SparkSession, root: str) -> DataFrame:
    """A time UUID per follow event."""
    return fd.follow_timeuuids(read_table(spark, root, "follow_events"))


def follow_lists_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Follow lists ranked by friend name."""
    ranked = rank_within(feed_friends(spark, root), ["username"], [F.asc("friend")])
    return ranked.select("username", "friend", "since", "rank")


def timeline_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Timeline rows per reader, sized from post counts and follow pairs."""
    return fd.timeline_sizes(_posts(spark, root), fd.followers_table(_pairs(spark, root)))


def feed_tables(accounts: DataFrame, follows: DataFrame, posts: DataFrame) -> dict[str, tuple[DataFrame, str, list]]:
    """The feed tables by name, each with its key and the order of a key's rows.

    ``users`` is keyed by username; ``friends`` and ``followers`` by username
    and clustered by the other name; ``tweets`` by tweet_id; ``userline`` and
    ``timeline`` by username, newest first by ``ticks``, which are not to be stored.
    """
    # Distinct posts and follow pairs each feed three tables: compute them once.
    posts = materialize(fd.distinct_posts(posts.select("tweet_id", "username", "body", "time")))
    pairs = materialize(fd.follow_pairs(follows))
    userline = fd.with_ticks(fd.userline_table(posts))
    followers = fd.followers_table(pairs)
    newest = [F.desc("ticks"), F.desc("time")]
    return {
        "users": (fd.latest_accounts(accounts), "username", []),
        "friends": (fd.friends_table(pairs), "username", [F.asc("friend")]),
        "followers": (followers, "username", [F.asc("follower")]),
        "tweets": (fd.tweets_table(posts), "tweet_id", []),
        "userline": (userline, "username", newest),
        "timeline": (fd.fan_out(userline, followers), "username", newest),
    }


def write_feed_tables(accounts: DataFrame, follows: DataFrame, posts: DataFrame, out: str) -> dict[str, str]:
    """Write the six feed tables under ``out``; returns each table's folder.

    The same inputs always give the same tables.
    """
    tables = feed_tables(accounts, follows, posts)
    for name, (df, key, clustering) in tables.items():
        write_keyed(df, f"{out}/{name}", [key], clustering, drop=["ticks"])
    return {name: f"{out}/{name}" for name in tables}


def user_profiles(spark: SparkSession, keyspace: str) -> DataFrame:
    """Friends, followers, posts and the newest post of every user, from the stored tables of a keyspace.

    All tables but ``tweets`` are bucketed by username, so only the newest posts are shuffled.
    """
    def counted(table: str) -> DataFrame:
        return spark.table(f"{keyspace}.{table}").groupBy("username").agg(F.count("*").alias("n"))

    def number(table: DataFrame, name: str) -> DataFrame:
        return table.withColumnRenamed("n", name)

    lines = fd.with_ticks(spark.table(f"{keyspace}.userline"))
    newest = F.struct("ticks", "time", "tweet_id")
    # The largest time text among the latest ticks, then the least tweet id.
    latest = lines.groupBy("username", "ticks", "time").agg(F.count("*").alias("n"), F.min("tweet_id").alias("tweet_id"))
    posts = latest.groupBy("username").agg(F.sum("n").alias("posts"), F.max(newest)["tweet_id"].alias("last_tweet_id"))
    bodies = spark.table(f"{keyspace}.tweets").select(F.col("tweet_id").alias("last_tweet_id"), F.col("body").alias("last_body"))
    profiles = spark.table(f"{keyspace}.users").select("username")
    for table in (number(counted("friends"), "friends"), number(counted("followers"), "followers"), posts):
        profiles = profiles.join(table, "username", "left")
    whole = profiles.join(bodies, "last_tweet_id", "left").fillna(0, ["friends", "followers", "posts"])
    return whole.select("username", "friends", "followers", "posts", "last_tweet_id", "last_body")


def feed_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the feed as tables of a new keyspace and build every user's profile from them."""
    out = new_output_dir(spark, "feed-keyspace")
    keyspace = f"feed_{out.rsplit('-', 1)[-1]}"
    create_keyspace(spark, keyspace, out)
    tables = feed_tables(read_table(spark, root, "accounts"), read_table(spark, root, "follow_events"), _posts(spark, root))
    clustering = {"users": [], "friends": ["friend"], "followers": ["follower"], "tweets": [], "userline": []}
    for name, order in clustering.items():
        df, key, _ = tables[name]
        save_table(df.drop("ticks"), f"{keyspace}.{name}", key, order)
    return user_profiles(spark, keyspace)


def social_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the six feed tables; returns each table's written row count."""
    paths = write_feed_tables(
        read_table(spark, root, "accounts"), read_table(spark, root, "follow_events"), _posts(spark, root),
        new_output_dir(spark, "feed"),
    )
    counts = [spark.read.parquet(path).select(F.lit(name).alias("table_name")) for name, path in paths.items()]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

_TICKS = "CAST('0x' || substr(lower({t}), 16, 3) || substr(lower({t}), 10, 4) || substr(lower({t}), 1, 8) AS BIGINT)"

FEED_ACCOUNTS_SQL = """
SELECT username, password FROM (
  SELECT username, password, row_number() OVER (PARTITION BY username ORDER BY registered_at DESC, password DESC) r
  FROM accounts) WHERE r = 1
"""

_PAIRS_SQL = """
WITH pairs AS (SELECT follower, followee, since FROM (
  SELECT *, row_number() OVER (PARTITION BY follower, followee ORDER BY event_id DESC) r FROM follow_events) WHERE r = 1)
"""

FEED_FRIENDS_SQL = _PAIRS_SQL + "SELECT follower AS username, followee AS friend, since FROM pairs"

FEED_FOLLOWERS_SQL = _PAIRS_SQL + "SELECT followee AS username, follower, since FROM pairs"

_POSTS_SQL = """
, p AS (SELECT tweet_id, username, body, time FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id) r FROM posts) WHERE r = 1)
"""

FEED_TWEETS_SQL = _PAIRS_SQL + _POSTS_SQL + "SELECT tweet_id, username, body FROM p"

FEED_USERLINE_SQL = _PAIRS_SQL + _POSTS_SQL + "SELECT username, lower(time) AS time, tweet_id FROM p"

_TIMELINE_SQL = _PAIRS_SQL + _POSTS_SQL + """
, tl AS (SELECT username, lower(time) AS time, tweet_id FROM p
         UNION SELECT f.follower AS username, lower(p.time) AS time, p.tweet_id FROM p JOIN pairs f ON f.followee = p.username)
"""

FEED_TIMELINE_SQL = _TIMELINE_SQL + "SELECT username, time, tweet_id FROM tl"

FEED_USER_POSTS_SQL = _PAIRS_SQL + _POSTS_SQL + "SELECT tweet_id, username, body FROM p WHERE username = 'celeb_nova'"

_RANKED_SQL = _TIMELINE_SQL + f"""
, rk AS (SELECT username, time, tweet_id, CAST(row_number() OVER (PARTITION BY username
         ORDER BY {_TICKS.format(t='time')} DESC, time DESC, tweet_id ASC) AS INTEGER) AS rank FROM tl)
"""

FEED_USER_TIMELINE_SQL = _RANKED_SQL + "SELECT username, time, tweet_id, rank FROM rk WHERE username = 'celeb_nova'"

FEED_TIMELINE_TOP20_SQL = _RANKED_SQL + "SELECT username, rank, time, tweet_id FROM rk WHERE rank <= 20"

FEED_RESOLVE_TIMELINE_SQL = _TIMELINE_SQL + """
SELECT tl.username, tl.time, tl.tweet_id, p.username AS author, p.body FROM tl JOIN p ON tl.tweet_id = p.tweet_id
"""

FOLLOWER_COUNTS_SQL = _PAIRS_SQL + """
SELECT followee AS username, CAST(count(*) AS BIGINT) AS followers FROM pairs WHERE follower <> followee GROUP BY followee
"""

MUTUAL_FOLLOWS_SQL = _PAIRS_SQL + """
SELECT a.follower AS user_a, a.followee AS user_b FROM pairs a JOIN pairs b
  ON a.follower = b.followee AND a.followee = b.follower WHERE a.follower < a.followee
"""

POST_TIME_DECODE_SQL = _PAIRS_SQL + _POSTS_SQL + f"""
, d AS (SELECT tweet_id, {_TICKS.format(t='time')} AS ticks FROM p)
SELECT tweet_id, ticks, make_timestamp(CAST(floor((ticks - 122192928000000000) / 10) AS BIGINT)) AS posted_at FROM d
"""

FOLLOW_LISTS_ORDERED_SQL = _PAIRS_SQL + """
SELECT follower AS username, followee AS friend, since,
       CAST(row_number() OVER (PARTITION BY follower ORDER BY followee) AS INTEGER) AS rank FROM pairs
"""

FOLLOW_TIMEUUIDS_SQL = """
WITH e AS (SELECT DISTINCT event_id, since FROM follow_events WHERE since IS NOT NULL),
t AS (SELECT event_id, lpad(lower(to_hex(epoch_us(since) * 10 + 122192928000000000)), 15, '0') AS h FROM e)
SELECT event_id, substr(h, 8, 8) || '-' || substr(h, 4, 4) || '-1' || substr(h, 1, 3) || '-8000-'
       || lpad(lower(to_hex(event_id)), 12, '0') AS time_uuid FROM t
"""

SOCIAL_FEED_COUNTS_SQL = f"""
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({FEED_ACCOUNTS_SQL})
UNION ALL SELECT 'friends', count(*) FROM ({FEED_FRIENDS_SQL})
UNION ALL SELECT 'followers', count(*) FROM ({FEED_FOLLOWERS_SQL})
UNION ALL SELECT 'tweets', count(*) FROM ({FEED_TWEETS_SQL})
UNION ALL SELECT 'userline', count(*) FROM ({FEED_USERLINE_SQL})
UNION ALL SELECT 'timeline', count(*) FROM ({FEED_TIMELINE_SQL})
"""

TIMELINE_SIZES_SQL = _TIMELINE_SQL + "SELECT username, CAST(count(*) AS BIGINT) AS entries FROM tl GROUP BY username"

FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT follower AS u, followee AS v FROM follow_events)
, shared AS (
  SELECT a.u, b.v AS suggestion, count(*) AS shared FROM f a JOIN f b ON b.u = a.v
  WHERE b.v <> a.u AND NOT EXISTS (SELECT 1 FROM f x WHERE x.u = a.u AND x.v = b.v) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY shared DESC, suggestion) AS rank FROM shared
)
SELECT u AS username, rank::INT AS rank, suggestion, shared FROM ranked WHERE rank <= 10
"""

TRENDING_WORDS_SQL = POST_TIME_DECODE_SQL.replace("SELECT tweet_id, ticks, make_timestamp", ", w AS (SELECT tweet_id, make_timestamp") + r"""
), said AS (
  SELECT DISTINCT posted_at::DATE AS day, username,
         unnest(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM w JOIN (SELECT DISTINCT tweet_id, username, body FROM posts) USING (tweet_id)
), n AS (SELECT day, word, count(*) AS authors FROM said GROUP BY ALL)
, rose AS (
  SELECT n.day, n.word, n.authors, coalesce(b.authors, 0) AS before
  FROM n LEFT JOIN n b ON b.word = n.word AND b.day = n.day - 1 WHERE n.authors > coalesce(b.authors, 0)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY authors - before DESC, authors DESC, word) AS rank FROM rose
)
SELECT day, rank::INT AS rank, word, authors, before FROM ranked WHERE rank <= 10
"""

FEED_PROFILES_SQL = _PAIRS_SQL + _POSTS_SQL + f"""
, d AS (SELECT username, tweet_id, body, row_number() OVER (
         PARTITION BY username ORDER BY {_TICKS.format(t='time')} DESC, lower(time) DESC, tweet_id) AS r FROM p)
SELECT u.username,
       (SELECT count(*) FROM pairs WHERE follower = u.username) AS friends,
       (SELECT count(*) FROM pairs WHERE followee = u.username) AS followers,
       (SELECT count(*) FROM p WHERE p.username = u.username) AS posts,
       d.tweet_id AS last_tweet_id, d.body AS last_body
FROM (SELECT DISTINCT username FROM accounts) u LEFT JOIN d ON d.username = u.username AND d.r = 1
"""
