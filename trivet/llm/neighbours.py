"""Nearest neighbours by inner product, as a matrix join of blocks.

Queries and candidates are packed into blocks of vectors with 8-bit codes.  Each pair of
blocks is one tile: the product of the codes gives every inner product up to a known error,
pairs whose upper bound falls short of the query's k-th lower bound are dropped, and the
rest are computed again in double precision from the original vectors.  Each task merges
its tiles with heaps and hands on one short list for each query, so the result is exact.

Vectors that are null, all zero, or hold a null or non-finite component take no part.
Repeated rows of one id count once (the smallest vector, if they differ).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is finite throughout and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(rows: pd.DataFrame) -> dict[str, bytes]:
    """Ids in ascending order and their vectors, as bytes."""
    rows = rows.assign(vector=rows["vector"].map(tuple)).sort_values(["id", "vector"]).drop_duplicates("id")
    return {"ids": rows["id"].to_numpy(np.int64).tobytes(), "vectors": np.array(rows["vector"].tolist(), np.float32).tobytes()}


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Pack rows ``id, vector`` into blocks ``block, width, ids, vectors`` of about ``size`` rows."""
    blocks = max(1, -(-vectors.count() // size))

    def pack(key, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"block": key[0], "width": key[1], **_pack(rows)}])

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("width"), "id", "vector")
    packed = dealt.groupBy("block", "width").applyInPandas(pack, "block long, width int, ids binary, vectors binary")
    return packed, blocks


class Coded:
    """A block of vectors as 8-bit codes with one scale each, and what the codes leave out."""

    def __init__(self, ids: bytes, vectors: bytes, width: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = np.frombuffer(vectors, np.float32).reshape(-1, width).astype(np.float64)
        scale = np.abs(self.exact).max(axis=1) / 127.0
        codes = np.rint(self.exact / scale[:, None]).astype(np.int8)
        restored = codes * scale[:, None]
        self.codes, self.scale = codes, scale
        self.length = np.sqrt(np.square(restored).sum(axis=1))
        self.rest = np.sqrt(np.square(self.exact - restored).sum(axis=1))


def tile_nearest(queries: Coded, candidates: Coded, k: int) -> list[list[tuple[float, int]]]:
    """Each query's ``k`` best ``(-score, id)`` among the candidates, best first; own ids left out."""
    # Products of 8-bit codes are whole numbers that single precision adds exactly up to
    # 2**24, and so for a thousand components; beyond that the sum needs double precision.
    kind = np.float32 if queries.codes.shape[1] <= 1000 else np.float64
    about = (queries.codes.astype(kind) @ candidates.codes.T.astype(kind)).astype(np.float64)
    about *= queries.scale[:, None] * candidates.scale[None, :]
    error = queries.rest[:, None] * (candidates.length + candidates.rest)[None, :] + queries.length[:, None] * candidates.rest[None, :]
    error = error * (1 + 1e-9) + 1e-12 * np.outer(queries.length, candidates.length)
    own = queries.ids[:, None] == candidates.ids[None, :]
    lower = np.where(own, -np.inf, about - error)
    enough = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
    keep = (about + error >= enough[:, None]) & ~own
    found = []
    for q, row in enumerate(keep):
        at = np.flatnonzero(row)
        # Summed row by row, so that equal vectors have equal scores wherever they stand.
        scores = (candidates.exact[at] * queries.exact[q]).sum(axis=1)
        best = np.lexsort((candidates.ids[at], -scores))[:k]
        found.append([(-float(scores[i]), int(candidates.ids[at[i]])) for i in best])
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates of largest inner product for each query: ``query_id, rank, id, score``.

    Both inputs have ``id`` and ``vector``.  Ranks start at 1; ties go to the smaller id.
    Only vectors of the query's own width are compared.  Fewer candidates than ``k`` are all
    returned; empty inputs give an empty result.
    """
    vectors, queries = (d.select("id", "vector").where(F.col("id").isNotNull() & usable(F.col("vector"))) for d in (vectors, queries))
    left, n_left = _blocks(queries, QUERY_BLOCK)
    right, n_right = _blocks(vectors, CANDIDATE_BLOCK)
    # Every block meets each block of the other side in a cell of its own.
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_right - 1).cast("long"))))
    right = right.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_left - 1).cast("long"))))
    tiles = (
        left.alias("q")
        .join(right.alias("c"), F.expr("q.block = c.other AND q.other = c.block AND q.width = c.width"))
        .select("q.block", "q.width", "q.ids", "q.vectors", F.col("c.ids").alias("other_ids"), F.col("c.vectors").alias("other_vectors"))
        .sortWithinPartitions("block", "width")
    )

    def merge_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, block, best = None, None, []

        def lists() -> pd.DataFrame:
            rows = [(int(i), [{"order": s, "id": v} for s, v in found]) for i, found in zip(block.ids, best, strict=True) if found]
            return pd.DataFrame(rows, columns=["query_id", "found"])

        for batch in batches:
            for row in batch.itertuples(index=False):
                if (row.block, row.width) != current:
                    if current is not None:
                        yield lists()
                    current, block = (row.block, row.width), Coded(row.ids, row.vectors, row.width)
                    best = [[] for _ in block.ids]
                tile = tile_nearest(block, Coded(row.other_ids, row.other_vectors, row.width), k)
                best = [heapq.nsmallest(k, heapq.merge(a, b)) for a, b in zip(best, tile, strict=True)]
        if current is not None:
            yield lists()

    # One list of at most k for each query and task, merged by sorting.
    short = tiles.mapInPandas(merge_tiles, "query_id long, found array<struct<order: double, id: long>>")
    merged = short.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return merged.select("query_id", F.posexplode("found").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.order")).alias("score")
    )
