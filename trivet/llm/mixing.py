"""Mix sources to target weights, with each source's word budget met by a subset sum.

Every source gets a target number of words.  Whole passes over the source cover most of it;
the rest is a subset of its documents whose sizes add up to the remaining budget.  That
subset is fitted on the counts of documents by exact size: a share of every size first, then
a bounded knapsack over what is left.  Which documents of a size are taken follows a seeded
hash, so that reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Words left to the exact fit at most; larger remainders are first filled with long documents.
EXACT_BUDGET = 200_000
# Documents of one source and size are dealt to this many groups, so that no group is large.
GROUPS = 512


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn and share all words by
    them.  No target exceeds ``most`` times its source; what that leaves over is shared again.
    Works on one row for each source.
    """
    spread = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(spread) - 1, F.lit(len(weights))) + 1).cast("int"))
    # With the sources sorted by the level at which they reach their limit, the level that
    # spends all words is the largest of those that assume the first k sources are at it.
    rising = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit_per_weight", most * F.col("source_size") / F.col("weight"))
        .withColumn("at_limit", F.coalesce(F.sum(most * F.col("source_size")).over(rising), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0)))
        .withColumn("level", F.max((F.sum("source_size").over(everything) - F.col("at_limit")) / F.col("weight_left")).over(everything))
        .select("source", "source_size", F.least(F.col("level") * F.col("weight"), (most * F.col("source_size")).cast("double")).alias("target"))
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, exact_budget: int = EXACT_BUDGET) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget``.

    ``sizes`` are distinct and positive.  Reaches the budget exactly if the knapsack over the
    documents left by the proportional share can, else comes as near below it as that allows.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    if budget >= total:
        return counts.astype(np.int64)
    order = np.argsort(sizes)[::-1]
    # Some words stay for the exact fit, which needs room to combine sizes.
    room = min(int(budget), exact_budget, 8 * total // int(counts.sum()))
    due, left, budget = 0.0, int(budget) - room, budget - room
    for i in order:  # a share of each size, carrying what rounding leaves to shorter ones
        size, n = int(sizes[i]), int(counts[i])
        due += n * size * (budget / total)
        k = max(0, min(n, int(due // size), left // size))
        taken[i], due, left = k, due - k * size, left - k * size
    left += room
    for i in order:
        if left <= exact_budget:
            break
        k = min(int(counts[i] - taken[i]), left // int(sizes[i]))
        taken[i], left = taken[i] + k, left - k * int(sizes[i])
    # Reachable sums as the bits of one integer; counts are split into powers of two.
    limit = min(left, exact_budget)
    mask, reached, steps = (1 << (limit + 1)) - 1, 1, []
    for i in np.argsort(sizes):
        size, spare = int(sizes[i]), min(int(counts[i] - taken[i]), limit // int(sizes[i]))
        part = 1
        while spare > 0 and not reached >> limit & 1:
            k = min(part, spare)
            steps.append((i, k, reached))
            reached |= (reached << (k * size)) & mask
            spare, part = spare - k, part * 2
        if size > limit or reached >> limit & 1:
            break
    at = reached.bit_length() - 1
    for i, k, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += k
            at -= k * int(sizes[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    whole, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(min(target // whole, MOST_REPEATS)) if whole else 0
    positive = (rows["size"] > 0).to_numpy()
    extra = np.zeros(len(rows), np.int64)
    extra[positive] = fit_budget(
        rows["size"].to_numpy()[positive], rows["documents"].to_numpy()[positive], round(target) - passes * whole
    )
    return rows.assign(passes=passes, extra=extra)


def mix_sources(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (see ``word_count``); other columns pass
    through.  ``taken`` is the number of words that the mix takes from the document: its size
    times the number of times it is repeated, 0 to 3.  Rows of size 0 are never taken.  An
    empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(GROUPS)).cast("int")
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    docs = docs.select(*kept).withColumn("_group", group)
    by_group = docs.groupBy("source", "size", "_group").agg(F.count("*").alias("_in_group"))
    by_size = by_group.groupBy("source", "size").agg(F.sum("_in_group").alias("documents"))
    targets = source_targets(by_size.select("source", (F.col("size") * F.col("documents")).alias("size")))
    counted = by_size.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "t.source_size", "t.target")

    fitted = counted.groupBy("source").applyInPandas(
        _fit_source, "source string, size long, documents long, source_size long, target double, passes int, extra long"
    )
    # The documents to take of a size come from its groups in order: all of the first ones,
    # some of one, none of the rest.
    before = Window.partitionBy("source", "size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        by_group.withColumn("_before", F.coalesce(F.sum("_in_group").over(before), F.lit(0)))
        .alias("g")
        .join(fitted.alias("f"), F.expr("g.source <=> f.source AND g.size = f.size"))
        .select("g.source", "g.size", "g._group", "source_size", "target", "passes", (F.col("extra") - F.col("_before")).alias("_quota"))
    )
    nth = Window.partitionBy("d.source", "d.size", "d._group").orderBy(F.xxhash64("d.doc_id", F.lit(seed + 1)), "d.doc_id")
    return (
        docs.alias("d")
        .join(quota.alias("q"), F.expr("d.source <=> q.source AND d.size = q.size AND d._group = q._group"))
        .withColumn("_nth", F.row_number().over(nth))
        .select(
            *(F.col(f"d.{c}") for c in kept),
            F.col("source_size"),
            F.col("target"),
            (F.col("d.size") * (F.col("passes") + (F.col("_nth") <= F.col("_quota")).cast("int"))).alias("taken"),
        )
    )
