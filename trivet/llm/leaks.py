"""Benchmark questions that occur in documents, also with other numbers, names or units.

Texts are reduced to templates: words lower-cased, numbers, units and names inside sentences
replaced by typed placeholders.  Windows of eight template words of the benchmark are
hash-joined with those of the documents.  Where at least four windows match in line, the
passage is read again.  It counts if as many windows are equal word for word, or if the slots
in the matched windows agree: a value of the question must stand for one value in the document
throughout, and the other way round.  So a question asked again with new figures is found, also
if some of its other words are changed, and an unrelated sentence of the same build mostly is not.

Windows with fewer than five words besides placeholders say little.  An item with fewer than four
better ones, such as a short question full of figures, must be found whole: all its words in
place, and its slots filled as above.  Items of four to seven words count only word for word, and
shorter ones are left out, since they occur by chance.

Only built-in functions are used.  Documents without words match nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivet.session import stored

WINDOW = 8
SHORT_WINDOW = 4
LEAST_WORDS = 5
LEAST_WINDOWS = 4
# A name starts with a capital and follows a word or comma; "^" marks it.
NAME = r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce ounces pound pounds ml l liter liters litre "
    "litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros usd eur gbp percent degree degrees watt watts volt volts"
).split()
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = 1, 2, 3
# Windows of a benchmark up to this number (some 30 MB) are sent to every executor.
BROADCAST_WINDOWS = 500_000


def template_words(text: Column) -> Column:
    """Lower-cased words of a text, names marked with ``^``."""
    marked = F.lower(F.regexp_replace(text, NAME, "^"))
    return F.split(F.trim(F.regexp_replace(marked, r"[^\p{L}\p{N}^]+", " ")), " ")


def _slot(word: Column) -> Column:
    """The type of slot that a word fills; null for an ordinary word."""
    return (
        F.when((word >= "0") & (word < ":"), NUMBER_SLOT)
        .when(F.startswith(word, F.lit("^")), NAME_SLOT)
        .when(word.isin(UNITS), UNIT_SLOT)
    )


def _template(words: Column) -> Column:
    """A number for each word: its type if it fills a slot, else its hash."""
    return F.transform(words, lambda word: F.coalesce(_slot(word).cast("long"), F.xxhash64(word)))


def _with_windows(texts: DataFrame, size: int) -> DataFrame:
    """Add ``template`` and ``windows``, the hash of each run of ``size`` template words, to ``words``."""
    df = texts.withColumn("template", _template(F.col("words"))).withColumn("windows", F.col("template"))
    for step in (2**i for i in range(size.bit_length() - 1)):  # hashes of 2, 4 and 8 words from pairs of shorter ones
        df = df.withColumn("windows", F.expr(f"transform(windows, (h, i) -> xxhash64(h, get(windows, i + {step})))"))
    return df.withColumn("windows", F.expr(f"slice(windows, 1, greatest(size(windows) - {size - 1}, 0))"))


def text_key(text: Column) -> Column:
    """What identifies a text: documents of one text have the same leaks."""
    return F.md5(text)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id, size, window, at, enough, whole``: what to look for, and how many of an item's windows must be met.

    ``whole`` is the number of words of an item that must be found whole, else null.
    """
    words = items.select("item_id", template_words(F.col("text")).alias("words")).withColumn("n", F.size("words"))

    # The outer form keeps Spark from inferring a filter on the windows, which would compute
    # them once more, and for each word anew.
    def placed(size: int, df: DataFrame) -> DataFrame:
        return _with_windows(df, size).select("item_id", "n", "template", F.lit(size).alias("size"), F.posexplode_outer("windows").alias("at", "window"))

    literal = F.expr(f"size(filter(slice(template, at + 1, {WINDOW}), t -> t not in ({NUMBER_SLOT}, {NAME_SLOT}, {UNIT_SLOT})))")
    long = placed(WINDOW, words.where(F.col("n") >= WINDOW)).withColumn("good", literal >= LEAST_WORDS)
    short = placed(SHORT_WINDOW, words.where(F.col("n").between(SHORT_WINDOW, WINDOW - 1))).withColumn("good", F.lit(False))
    of_item = Window.partitionBy("item_id")
    counted = long.unionByName(short).withColumn("n_good", F.count_if("good").over(of_item))
    enough = F.col("n_good") >= LEAST_WINDOWS
    return counted.where(F.col("good") | (F.col("n_good") == 0)).select(
        "item_id", "size", "window", "at", F.when(enough, LEAST_WINDOWS).otherwise(1).alias("enough"), F.when(~enough, F.col("n")).alias("whole")
    )


def leaked_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key, item_id, n_words, exact`` for each text (``text``) that holds a benchmark item.

    ``key`` is ``text_key`` of the text, ``n_words`` the length of the longest passage in
    common, and ``exact`` tells whether its slots hold the benchmark's own values.
    """
    benchmark = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    windows = stored(_benchmark_windows(benchmark), "benchmark-windows")
    sizes = [row[0] for row in windows.select("size").distinct().collect()]  # of the two there are
    few = windows.count() <= BROADCAST_WINDOWS
    keyed = docs.select(text_key(F.col("text")).alias("key"), "text").where("text is not null")

    def met(size: int) -> DataFrame:
        sought = windows.where(F.col("size") == size).drop("size")
        searched = _with_windows(keyed.select("key", template_words(F.col("text")).alias("words")), size)
        return searched.select("key", F.posexplode_outer("windows").alias("place", "window")).join(F.broadcast(sought) if few else sought, "window")

    aligned = (
        reduce(DataFrame.unionByName, map(met, sizes or [WINDOW]))
        .groupBy("key", "item_id", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("matched"), F.min("at").alias("first"), F.max("at").alias("last"), F.min("enough").alias("enough"), F.min("whole").alias("whole"))
        .where((F.size("matched") >= F.col("enough")) & (F.col("whole").isNull() | (F.col("shift") >= 0)))
        .withColumn("length", F.coalesce("whole", F.col("last") - F.col("first") + WINDOW))
        .withColumn("first", F.when(F.col("whole").isNull(), F.col("first")).otherwise(0))
    )
    passages = stored(aligned, "passages")
    # The few texts with passages are read again to compare the words in the slots.
    texts = keyed.join(passages.select("key"), "key", "left_semi").dropDuplicates(["key"])
    sides = (
        passages.join(texts.select("key", template_words(F.col("text")).alias("found")), "key")
        .join(benchmark.select("item_id", template_words(F.col("text")).alias("asked")), "item_id")
        .withColumn("asked", F.slice("asked", F.col("first") + 1, F.col("length")))
        .withColumn("found", F.slice("found", F.col("first") + F.col("shift") + 1, F.col("length")))
        .withColumn("pairs", F.arrays_zip("asked", "found"))
        .withColumn("windows", F.transform("matched", lambda at: F.slice("pairs", at - F.col("first") + 1, F.lit(WINDOW))))
        .withColumn("windows", F.when(F.col("whole").isNull(), F.col("windows")).otherwise(F.array("pairs")))
        .withColumn("compared", F.array_distinct(F.flatten("windows")))
        .withColumn("slots", F.filter("compared", lambda p: _slot(p["asked"]).isNotNull()))
    )

    def same(pairs: Column | str) -> Column:
        return F.forall(pairs, lambda p: p["asked"].eqNullSafe(p["found"]))

    def alike(pair: Column) -> Column:
        return pair["asked"].eqNullSafe(pair["found"]) | F.coalesce(_slot(pair["asked"]) == _slot(pair["found"]), F.lit(False))

    literal = F.size(F.filter("windows", same)) >= F.col("enough")
    values = F.size("slots")
    consistent = (F.size(F.array_distinct("slots.asked")) == values) & (F.size(F.array_distinct("slots.found")) == values)
    free = F.coalesce(F.col("whole") >= WINDOW, F.lit(True))  # short items have no free slots
    return sides.where(literal | (free & consistent & F.forall("compared", alike))).groupBy("key", "item_id").agg(
        F.max("length").alias("n_words"), F.bool_or(same("slots")).alias("exact")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_words, exact``: a row for each document and benchmark item that it holds."""
    keys = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return keys.join(stored(leaked_texts(docs, benchmark), "leaked-texts"), "key").select("doc_id", "item_id", "n_words", "exact")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    leaked = stored(leaked_texts(docs, benchmark).select("key").distinct(), "leaked-texts")
    return docs.join(leaked, text_key(docs["text"]) == leaked["key"], "left_anti")
