"""Social-feed operators: accounts, follow tables, posts and timeline fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trivet.functions.timeuuid import make_timeuuid, ticks_to_timestamp, timeuuid_ticks
from trivet.session import stored


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """One row per username with the password of its latest sign-up (ties: larger password)."""
    return accounts.groupBy("username").agg(
        F.max(F.struct("registered_at", "password")).getField("password").alias("password")
    )


def follow_pairs(events: DataFrame) -> DataFrame:
    """Distinct ``(follower, followee)`` pairs; ``since`` comes from the pair's largest ``event_id``."""
    return events.groupBy("follower", "followee").agg(
        F.max_by("since", "event_id").alias("since")
    )


def friends_table(pairs: DataFrame) -> DataFrame:
    """Whom each user follows: ``(username, friend, since)``."""
    return pairs.select(F.col("follower").alias("username"), F.col("followee").alias("friend"), "since")


def followers_table(pairs: DataFrame) -> DataFrame:
    """Who follows each user: ``(username, follower, since)``."""
    return pairs.select(F.col("followee").alias("username"), F.col("follower").alias("follower"), "since")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``tweet_id``; repeated deliveries of a post are identical copies."""
    return posts.dropDuplicates(["tweet_id"])


def tweets_table(posts: DataFrame) -> DataFrame:
    """The tweets table: ``(tweet_id, username, body)``."""
    return distinct_posts(posts).select("tweet_id", "username", "body")


def userline_table(posts: DataFrame) -> DataFrame:
    """Each author's own posts with their time UUID in lower case."""
    return distinct_posts(posts).select("username", F.lower("time").alias("time"), "tweet_id")


# Followers one task fans a single post out to before the author is split.
FAN_OUT_SPLIT = 2_000_000


def fan_out(userline: DataFrame, followers: DataFrame, split: int = FAN_OUT_SPLIT) -> DataFrame:
    """One timeline row for the author and one for every other follower of the author.

    ``userline`` holds ``(username, time, tweet_id)`` and may carry more post
    columns (such as decoded ticks), which are copied to every reader's row.
    The fan-out is an equi-join on the author, never a per-author array.
    Authors with more than ``split`` followers are split: their posts are
    replicated over ``ceil(followers / split)`` salt values and their
    followers spread over the same values by a hash, so a celebrity's rows are
    produced by many tasks.  The list of split authors has at most
    ``followers / split`` rows, which bounds the broadcast of it.
    Self-follows are excluded from the join side because the author's own row
    comes from the union.
    """
    others = followers.where(F.col("follower") != F.col("username")).select(
        F.col("username").alias("_author"), F.col("follower").alias("_reader")
    )
    hot = (
        others.groupBy("_author")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > split)
        .select("_author", F.ceil(F.col("_n") / F.lit(split)).cast("int").alias("_splits"))
    )
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    salted_readers = others.join(F.broadcast(hot), "_author", "left").select(
        "_author", "_reader", F.pmod(F.xxhash64("_reader"), splits).cast("int").alias("_salt")
    )
    post_cols = [c for c in userline.columns if c != "username"]
    posts = userline.select(F.col("username").alias("_author"), *post_cols)
    salted_posts = posts.join(F.broadcast(hot), "_author", "left").select(
        "_author", *post_cols, F.explode(F.sequence(F.lit(0), splits - 1)).alias("_salt")
    )
    fanned = salted_posts.join(salted_readers, ["_author", "_salt"]).select(
        F.col("_reader").alias("username"), *post_cols
    )
    return userline.select("username", *post_cols).unionByName(fanned)


def with_ticks(line: DataFrame, ticks: str = "ticks") -> DataFrame:
    """Adds the time UUID's 60-bit timestamp (decode once per post, before fanning out)."""
    return line.withColumn(ticks, timeuuid_ticks(F.col("time")))


def timeline_sizes(posts: DataFrame, followers: DataFrame) -> DataFrame:
    """Timeline rows each reader will hold, computed without fanning posts out.

    Posts are counted per author first; each follow pair then contributes
    its author's count, and every author its own.  The work grows with the
    follow pairs, not with the timeline.  Both sides of the join are written first, so that
    adaptive execution can split the followers of a popular author.
    """
    counts = distinct_posts(posts).groupBy(F.col("username").alias("author")).agg(F.count(F.lit(1)).alias("n"))
    per_author = stored(counts, "post-counts")
    others = stored(followers.where(F.col("follower") != F.col("username")).select("username", "follower"), "follow-pairs")
    via_follows = others.join(per_author, others["username"] == per_author["author"]).select(
        F.col("follower").alias("username"), "n"
    )
    own = per_author.select(F.col("author").alias("username"), "n")
    return own.unionByName(via_follows).groupBy("username").agg(F.sum("n").cast("bigint").alias("entries"))


def resolve_posts(line: DataFrame, tweets: DataFrame) -> DataFrame:
    """Timeline or userline rows with the author and body of each post."""
    t = tweets.select("tweet_id", F.col("username").alias("author"), "body")
    return line.join(t, "tweet_id").select("username", "time", "tweet_id", "author", "body")


def feed_order(ticks: str | None = None):
    """Newest first by the time UUID's instant, then larger time text, then smaller tweet id.

    Timeline and userline rows carry the time text in lower case already.

    Pass the name of a ticks column (see :func:`with_ticks`) to sort on the
    decoded number instead of decoding per row.
    """
    instant = F.col(ticks) if ticks else timeuuid_ticks(F.col("time"))
    return [F.desc(instant), F.desc(F.col("time")), F.asc(F.col("tweet_id"))]


def clustering_order(df: DataFrame, partition_key: list[str], order, limit: int | None = None, rank: str = "rank") -> DataFrame:
    """Number the rows of each partition key in clustering order, optionally keeping the first ``limit``.

    With a limit Spark applies the row-number cut on each task before the
    shuffle (a partial window group limit), so at most ``limit`` rows per key
    and task are moved.
    """
    w = Window.partitionBy(*partition_key).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= limit) if limit else ranked


def follower_counts(followers: DataFrame) -> DataFrame:
    """Distinct followers other than the user itself."""
    return followers.where(F.col("follower") != F.col("username")).groupBy("username").agg(
        F.count(F.lit(1)).alias("followers")
    )


def mutual_follows(friends: DataFrame) -> DataFrame:
    """Unordered pairs of distinct users who follow each other.

    Groups each pair under its sorted ends: both directions present means
    mutual.  One shuffle, with partial counts, and no self join.
    """
    return (
        friends.where(F.col("username") != F.col("friend"))
        .groupBy(F.least("username", "friend").alias("user_a"), F.greatest("username", "friend").alias("user_b"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 2)
        .drop("_n")
    )


def follow_suggestions(events: DataFrame, limit: int = 10) -> DataFrame:
    """Up to ``limit`` accounts for each user to follow, as ``(username, rank, suggestion, shared)``.

    ``shared`` counts the accounts that the user follows and that follow the suggestion; ties go to
    the name that sorts first.  Accounts that the user follows already travel with the counts as
    marked rows, which saves a second shuffle to take them out.  The follow pairs are written
    first, so that adaptive execution can split an account with very many follows on both sides.
    """
    pairs = stored(events.select("follower", "followee").distinct(), "follow-pairs")
    via = pairs.select("follower", F.col("followee").alias("_via"))
    theirs = pairs.select(F.col("follower").alias("_via"), F.col("followee").alias("suggestion"))
    found = via.join(theirs, "_via").select(F.col("follower").alias("username"), "suggestion", F.lit(False).alias("_followed"))
    known = pairs.select(F.col("follower").alias("username"), F.col("followee").alias("suggestion"), F.lit(True).alias("_followed"))
    counted = found.unionByName(known).where("username != suggestion").groupBy("username", "suggestion").agg(
        F.count(F.lit(1)).alias("shared"), F.max("_followed").alias("_followed")
    )
    ranked = clustering_order(counted.where("not _followed"), ["username"], [F.desc("shared"), "suggestion"], limit)
    return ranked.select("username", "rank", "suggestion", "shared")


# A word is a run of letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def trending_words(posts: DataFrame, limit: int = 10) -> DataFrame:
    """The words of each UTC day that most more authors used than the day before.

    Returns ``(day, rank, word, authors, before)``: ``authors`` counts the users of the lower-case
    word that day, ``before`` those of the previous day.  Only words that gained authors are
    ranked; ties go to more authors, then to the word that sorts first.  Each day's counts are also
    sent to the next day, where they meet its own, so no table is joined with itself.
    """
    instant = ticks_to_timestamp(timeuuid_ticks(F.col("time")))
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(WORD_PATTERN), F.lit(0)))
    said = distinct_posts(posts).select(F.to_date(instant).alias("day"), "username", F.explode(words).alias("word")).distinct()
    counts = said.groupBy("day", "word").agg(F.count("*").alias("n"))
    both = F.array(
        F.struct(F.col("day").alias("day"), F.col("n").alias("authors"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("authors"), F.col("n").alias("before")),
    )
    daily = counts.select("word", F.inline(both)).groupBy("day", "word").agg(F.sum("authors").alias("authors"), F.sum("before").alias("before"))
    order = [F.desc(F.col("authors") - F.col("before")), F.desc("authors"), "word"]
    ranked = clustering_order(daily.where("authors > before"), ["day"], order, limit)
    return ranked.select("day", "rank", "word", "authors", "before")


def decode_post_times(posts: DataFrame) -> DataFrame:
    """Ticks and instant carried by each distinct post's time UUID."""
    p = distinct_posts(posts).select("tweet_id", timeuuid_ticks(F.col("time")).alias("ticks"))
    return p.select("tweet_id", "ticks", ticks_to_timestamp(F.col("ticks")).alias("posted_at"))


def follow_timeuuids(events: DataFrame) -> DataFrame:
    """A deterministic time UUID per follow event with a ``since``."""
    e = events.where(F.col("since").isNotNull()).dropDuplicates(["event_id"])
    return e.select("event_id", make_timeuuid(F.col("since"), F.col("event_id")).alias("time_uuid"))
