"""Find and remove personal data: direct identifiers, and terms that give their owners away.

E-mail addresses, IP addresses, payment card and phone numbers are found by their form.
They are the protected entities.  How much a word discloses of one of them is estimated from the
whole corpus: the share of the documents with the word in which it stands near the entity, and
the information in bits that the word adds about it.  A word beyond both thresholds, near the
entity in several different documents, is found wherever it occurs and generalised (``<TERM>``)
like the identifiers.

Documents count as different by how varied they are: a sketch of its words stands for each, and
``n`` documents of which shares ``p`` have the same sketch count as ``1 / sum(p * p)``.  So thousands
of edited copies of one text count as one or two, and mails with the same signature as many.

Only built-in functions are used.  Offsets are code points, ends exclusive.  Null and empty
texts have no spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivet.session import stored

# Each pattern matches what its plain form in the comment does, without going back over a run
# of characters that cannot match.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these hold no valid match.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
STRIDE = 256
CONTEXT = 48  # characters on either side of an entity
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.5
LEAST_BITS = 5.0
BROADCAST_TERMS = 200_000
SKETCHED_WORDS = 4


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        plain = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(plain, lambda p: (F.length(p) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _with_matches(df: DataFrame, kind: str, pattern: Column, needed: Column) -> DataFrame:
    """Add column ``kind``: structs ``start, end, value, before, after`` of the valid matches.

    A text is cut at the matches; a match starts where the pieces before it end.  Lengths are
    added up in strides, so that texts with very many matches stay cheap.
    """
    df = df.withColumn("_found", F.when(needed, F.regexp_extract_all("text", pattern, F.lit(0))))
    df = df.withColumn("_gaps", F.when(F.size("_found") > 0, F.split("text", pattern, -1)))
    df = df.withColumn("_steps", F.zip_with("_found", "_gaps", lambda f, g: F.length(g) + F.coalesce(F.length(f), F.lit(0))))
    strides = F.sequence(F.lit(0), F.expr(f"(size(_steps) - 1) div {STRIDE}"))
    df = df.withColumn("_strides", F.transform(strides, lambda s: _total(F.slice("_steps", s * STRIDE + 1, F.lit(STRIDE)))))
    df = df.withColumn("_before", F.expr("transform(_strides, (x, i) -> aggregate(slice(_strides, 1, i), 0, (a, b) -> a + b))"))

    def span(value: Column, i: Column) -> Column:
        end = F.get("_before", F.floor(i / STRIDE).cast("int")) + _total(F.slice("_steps", i - i % STRIDE + 1, i % STRIDE + 1))
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.right(F.get("_gaps", i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get("_gaps", i + 1), F.lit(CONTEXT)).alias("after"),
        )

    spans = F.when(F.size("_found") > 0, F.filter(F.transform("_found", span), lambda s: _valid(kind, s["value"])))
    return df.withColumn(kind, spans).drop("_found", "_gaps", "_steps", "_strides", "_before")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Add a column of matches for each kind of direct identifier (null or empty if none)."""
    for kind, pattern in PATTERNS.items():
        docs = _with_matches(docs, kind, F.lit(pattern), F.col("text").rlike(NEEDED[kind]))
    return docs


def _words(text: Column) -> Column:
    """Distinct lower-case words; an empty one stands for other characters at the start or end."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def _sketch(text: Column) -> Column:
    """The same number for most near copies of a text: a hash of the words whose hashes come first."""
    return F.xxhash64(F.slice(F.sort_array(F.transform(_words(text), lambda w: F.xxhash64(w))), 1, SKETCHED_WORDS))


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Like ``select``, but works each column out once a row, whatever later steps filter or explode.

    The columns come out of a generator, since Spark otherwise copies a column's expression into
    filters on it, and works it out again for every row that an ``explode`` beside it gives.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that give a protected entity away: ``term, entity, share, bits``.

    ``found`` is the result of ``find_identifiers`` on ``docs``.  A word counts once for each
    document, and not if it is cut off at the edge of an entity's surroundings.
    """
    matches = F.concat(*(F.coalesce(F.col(k), F.array()) for k in PATTERNS))

    def near(match: Column) -> Column:
        before = F.regexp_replace(match["before"], r"^[\p{L}\p{N}]+", "")
        after = F.regexp_replace(match["after"], r"[\p{L}\p{N}]+$", "")
        return F.transform(_words(F.concat(before, F.lit(" "), after)), lambda w: F.struct(match["value"].alias("entity"), w.alias("term")))

    # The empty word is near every entity, so its pairs count the documents of each.
    held = _once(found, matches.alias("m"), F.col("text")).where(F.size("m") > 0)
    near_words = F.array_distinct(F.flatten(F.transform("m", near)))
    pairs = _once(held, _sketch(F.col("text")).alias("sketch"), near_words.alias("pairs")).select("sketch", F.explode("pairs").alias("pair"))
    by_sketch = pairs.groupBy("pair.entity", "pair.term", "sketch").agg(F.count("*").alias("n"))
    counted = stored(
        by_sketch.groupBy("entity", "term").agg(F.sum("n").alias("together"), (F.sum("n") * F.sum("n") / F.sum(F.col("n") * F.col("n"))).alias("different")), "near-terms"
    )
    likely = counted.where((F.col("different") >= LEAST_DOCUMENTS) & (F.length("term") > 0))
    terms = stored(likely.select("term").distinct(), "likely-terms")
    words = docs.select(F.explode_outer(_words(F.col("text"))).alias("term"))
    counts = words.join(_small(terms), "term").groupBy("term").agg(F.count("*").alias("documents"))
    entities = counted.where("term = ''").select("entity", F.col("together").alias("mentions"))
    every = entities.agg(F.coalesce(F.sum("mentions"), F.lit(0))).first()[0]
    share = F.col("together") / F.col("documents")
    return (
        likely.join(counts, "term")
        .join(entities, "entity")
        .select("term", "entity", share.alias("share"), F.log2(share * every / F.col("mentions")).alias("bits"))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("bits") >= LEAST_BITS))
    )


def _small(terms: DataFrame) -> DataFrame:
    """``terms``, to be sent to all tasks if there are few enough."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a column of matches for each of ``KINDS`` to every row of ``docs`` (with ``text``).

    The terms are sent to the texts and looked for there, so that only a text's hash and the
    places of its terms are shuffled.  Only if there are more than ``BROADCAST_TERMS`` are the texts
    that hold one shuffled, too.
    """
    found = find_identifiers(docs)
    terms = stored(disclosing_terms(docs, found).select("term").distinct(), "disclosing-terms")
    if terms.isEmpty():
        return found.withColumn("term", F.lit(None).cast(found.schema["email"].dataType))
    key = F.md5("text")
    texts = docs.select("text", F.explode_outer(_words(F.col("text"))).alias("_term"))
    if terms.count() > BROADCAST_TERMS:
        words = docs.select(key.alias("_key"), F.explode_outer(_words(F.col("text"))).alias("term"))
        held = stored(words.join(terms, "term").distinct(), "held-terms").withColumnRenamed("term", "_term")
        texts = docs.withColumn("_key", key).join(held, "_key").select("text", "_term")
    else:
        texts = texts.join(F.broadcast(terms.withColumnRenamed("term", "_term")), "_term")
    pattern = F.concat(F.lit(r"(?i)(?u)(?<![\p{L}\p{N}])"), F.col("_term"), F.lit(r"(?![\p{L}\p{N}])"))
    placed = _once(_with_matches(texts, "term", pattern, F.lit(True)), key.alias("_key"), F.col("term"))
    places = placed.select("_key", F.explode("term").alias("place"))
    # Copies of a text have the same places.
    spans = stored(places.groupBy("_key").agg(F.sort_array(F.collect_set("place")).alias("term")), "term-places")
    return found.withColumn("_key", key).join(spans, "_key", "left").drop("_key")


def generalise(found: DataFrame) -> DataFrame:
    """Replace each match in ``text`` by its kind, such as ``<EMAIL>``; drops the match columns.

    Of overlapping matches the first, and of those the longest, is replaced.
    """
    def placed(kind: str) -> Column:
        label = F.lit(f"<{kind.upper()}>").alias("kind")
        return F.transform(F.coalesce(kind, F.array()), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), label))

    spans = F.array_sort(F.concat(*map(placed, KINDS)))

    def append(done: Column, span: Column) -> Column:
        until = -span["end"]
        added = F.concat(done["text"], F.substring("text", done["at"] + 1, span["start"] - done["at"]), span["kind"])
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(added.alias("text"), until.alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate(spans, start, append, lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).drop(*KINDS)


def written_spans(kinds: list[str]) -> Column:
    """Matches as text, by kind and start: ``kind:start:end``, comma-joined."""

    def written(kind: str) -> Column:
        return F.transform(F.coalesce(kind, F.array()), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(written, kinds)), ",")
