"""Near-duplicate documents by a chosen-path join on word shingles.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is
at least 0.8.  The join works on distinct texts:

1. Every run splits the texts on a sampled shingle, the one that a seeded hash puts first in
   a text's set, so that similar texts mostly choose the same.  Buckets that are still large
   are split again on the next sampled shingle.  Small buckets are compared by brute force on
   sketches; a bucket that no shingle splits is dealt to several tasks, each with the same
   few texts of it to hold the parts together.  Ten runs leave a chance of one in ten million
   that a pair at the threshold never meets in a first split.  Texts from large buckets, which
   later splits can part again, take 17 further runs, so that a pair that has to agree at all
   four splits is still missed with a chance below one in a million.
2. Texts connected by these comparisons form a group of suspects.  Within each group every
   pair is compared exactly, in tiles of bounded size that return one row for each text.

So links of large groups are counted without writing down their pairs.  Null texts and texts
without words take no part: each is a class of its own with no links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trivet.llm.components import components
from trivet.session import stored

WORDS = 5
SIMILARITY = 0.8
RUNS = 10
FURTHER_RUNS = 17  # (1 - 0.8**4) ** 27 < 1e-6
LEVELS = 4
SUSPECT = 0.55  # least share of equal sketch values; at similarity 0.8 fewer than one pair in a million has less
BUCKET = 256
TILE_TEXTS = 1024
TILE_SHINGLES = 1_000_000
COMMON = 8  # shingles in more texts of a tile than this are compared by a matrix product

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 2**63, (RUNS + FURTHER_RUNS) * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, (RUNS + FURTHER_RUNS) * LEVELS, dtype=np.uint64)
PLACES = _random.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    """Hash of each lower-cased word; null for texts without words."""
    clean = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(F.length(clean) > 0, F.transform(F.split(clean, " "), lambda w: F.xxhash64(w)))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words (of all words, if there are fewer)."""
    w = np.asarray(words, np.int64).view(np.uint64)
    n = max(1, len(w) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for place, factor in enumerate(PLACES[: len(w)]):
        total += (w[place : place + n] ^ (w[place : place + n] >> np.uint64(29))) * factor
    total ^= total >> np.uint64(32)
    return np.unique(total * MIX)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the least value over the set (32 bits)."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 8192):
        part = shingles[i : i + 8192, None] * FACTORS + OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def paths(values: np.ndarray) -> np.ndarray:
    """For each run, the hashes of its first 1, 2, ... sampled shingles."""
    by_run = values.astype(np.uint64).reshape(-1, LEVELS)
    path, found = np.arange(1, len(by_run) + 1, dtype=np.uint64) * MIX, []
    for level in range(LEVELS):
        path = (path ^ (path >> np.uint64(31))) * PLACES[0] + by_run[:, level] * MIX
        found.append(path)
    return np.stack(found, axis=1).view(np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """Least position that each position is connected to in a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        reached = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1))
        reached = reached[reached]
        if (reached == root).all():
            return root
        root = reached


def text_ids(docs: DataFrame) -> DataFrame:
    """Add ``text_id``, a hash of the lower-cased text, null for texts without words."""
    lowered = F.lower("text")
    return docs.withColumn("text_id", F.when(F.col("text").rlike(r"\S"), F.xxhash64(lowered, F.length("text"))))


def _sketched(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: ``text_id, copies, first_doc, shingles, sketch, paths``."""

    @F.pandas_udf("struct<shingles: int, sketch: binary, paths: array<array<bigint>>>")
    def describe(words: pd.Series) -> pd.DataFrame:
        rows = []
        for w in words:
            shingles = shingle_set(w)
            values = sketch(shingles)
            # Half of each value is enough to compare texts.
            rows.append((len(shingles), values.astype(np.uint16).tobytes(), paths(values).tolist()))
        return pd.DataFrame(rows, columns=["shingles", "sketch", "paths"])

    described = docs.where("text_id is not null").select("text_id", "doc_id", describe(word_hashes(F.col("text"))).alias("d"))
    return (
        described.groupBy("text_id")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.first("d").alias("d"))
        .select("text_id", "copies", "first_doc", "d.*")
    )


def _buckets(texts: DataFrame) -> DataFrame:
    """Texts that share a path: ``bucket, part, text_id``, with at most some 256 to a part."""
    active = texts.select("text_id", F.explode(F.slice("paths", 1, RUNS)).alias("path"))
    found = None
    for level in range(1, LEVELS + 1):
        bucket = F.element_at("path", level)
        sizes = active.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(active.withColumn("bucket", bucket).join(sizes, "bucket"), "buckets")
        last = level == LEVELS
        done = shared if last else shared.where(F.col("size") <= BUCKET)
        done = done.select("bucket", "size", "text_id")
        found = done if found is None else found.unionByName(done)
        active = shared.where(F.col("size") > BUCKET).select("text_id", "path")
        if last or active.isEmpty():
            break
        if level == 1:
            further = F.explode(F.slice("paths", RUNS + 1, FURTHER_RUNS)).alias("path")
            active = active.unionByName(texts.join(active.select("text_id").distinct(), "text_id").select("text_id", further))
    parts = F.ceil(F.col("size") / BUCKET)
    dealt = found.select("bucket", F.pmod(F.xxhash64("text_id", "bucket"), parts).alias("part"), "text_id")
    # The same few texts go to every part of a large bucket and so connect the parts.
    anchors = (
        found.where(F.col("size") > BUCKET)
        .groupBy("bucket", "size")
        .agg(F.array_distinct(F.array(*(F.min_by("text_id", F.xxhash64("text_id", F.lit(i))) for i in range(4)))).alias("anchors"))
        .select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "anchors")
        .select("bucket", "part", F.explode("anchors").alias("text_id"))
    )
    return dealt.unionByName(anchors)


def _suspects(texts: DataFrame) -> DataFrame:
    """Edges ``a, b`` between texts whose sketches look alike, a spanning forest for each bucket."""

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def compare(buckets: pd.Series) -> pd.Series:
        def links(members: list) -> list[dict]:
            ids = [m["text_id"] for m in members]
            values = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint16).reshape(len(ids), -1)
            least = SUSPECT * values.shape[1]
            if len(ids) == 2:
                return [{"a": ids[0], "b": ids[1]}] if (values[0] == values[1]).sum() >= least else []
            equal = np.zeros((len(ids), len(ids)), np.uint8)
            for column in values.T:
                equal += column[:, None] == column[None, :]
            roots = _roots(equal >= least)
            return [{"a": ids[i], "b": ids[r]} for i, r in enumerate(roots) if ids[i] != ids[r]]

        return buckets.map(links)

    members = _buckets(texts).join(texts.select("text_id", "sketch"), "text_id")
    grouped = members.groupBy("bucket", "part").agg(F.collect_list(F.struct("text_id", "sketch")).alias("members"))
    return grouped.where(F.size("members") > 1).select(F.explode(compare("members")).alias("e")).select("e.a", "e.b")


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    frequent = np.flatnonzero(spread > COMMON)
    column = np.full(len(spread), -1)
    column[frequent] = np.arange(len(frequent))
    at = column[shingle]
    for start in range(0, len(frequent), 4096):
        here = (at >= start) & (at < start + 4096)
        block = np.zeros((len(sets), min(4096, len(frequent) - start)), np.float32)
        block[owner[here], at[here] - start] = 1
        common += block @ block.T
    order = np.argsort(shingle, kind="stable")
    for n in range(2, COMMON + 1):  # all shingles found in n texts at once
        owners = owner[order][spread[shingle[order]] == n].reshape(-1, n)
        for i in range(n):
            for j in range(i + 1, n):
                np.add.at(common, (owners[:, i], owners[:, j]), 1)
                np.add.at(common, (owners[:, j], owners[:, i]), 1)
    sizes = np.array([len(s) for s in sets])
    np.fill_diagonal(common, sizes)
    return common


def _compare_tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each text of one tile, weighted by copies, and the text it is connected to."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["set"]]
    common = shared_shingles(sets)
    sizes = np.array([len(s) for s in sets], float)
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if key[1] != key[2]:  # pairs within a block are left to the block's own tile
        block = rows["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    ids = rows["text_id"].to_numpy()
    links = linked @ rows["copies"].to_numpy().astype(float)
    return pd.DataFrame({"text_id": ids, "root": ids[_roots(linked)], "links": links.astype(np.int64)})


def _exact_links(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare all pairs within each group of suspects: ``text_id, root, links`` for each tile."""

    @F.pandas_udf("binary")
    def packed_set(words: pd.Series) -> pd.Series:
        return words.map(lambda w: shingle_set(w).tobytes())

    members = groups.unionByName(groups.select(F.col("root").alias("id"), "root").distinct()).withColumnRenamed("id", "text_id")
    members = members.join(texts.select("text_id", "copies", "shingles"), "text_id")
    volumes = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("shingles") / TILE_SHINGLES)).cast("int").alias("blocks")
    )
    members = members.join(volumes, "root").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    needed = docs.select("text_id", "text").join(members.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"])
    sets = needed.join(members, "text_id").select(
        "root", "text_id", "copies", "block", "blocks", packed_set(word_hashes(F.col("text"))).alias("set")
    )
    tiles = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "text_id", "copies", "block", "set"
    )
    return tiles.groupBy("root", "i", "j").applyInPandas(_compare_tile, "text_id long, root long, links long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest ``doc_id`` of the documents connected by links, ``n_links``
    the number of other rows linked to the document, exact copies included.
    """
    docs = text_ids(docs.select("doc_id", "text"))
    texts = stored(_sketched(docs), "texts")
    exact = stored(_exact_links(docs, texts, components(_suspects(texts))), "links")
    links = exact.groupBy("text_id").agg(F.sum("links").alias("links"))
    roots = components(exact.select(F.col("text_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "text_id")
    classed = (
        texts.select("text_id", "copies", "first_doc")
        .join(links, "text_id", "left")
        .join(roots, "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    first = classed.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    # Written, so that the join below can split the rows of a text with very many copies.
    by_text = stored(classed.join(first, "root").select("text_id", "class_id", "n_links"), "classes")
    return docs.select("doc_id", "text_id").join(by_text, "text_id", "left").select(
        "doc_id", F.when(F.col("text_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate class, with all its columns.

    Rows are told apart by a hash of all their columns, so missing or repeated ids do no harm.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
