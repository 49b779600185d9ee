"""How the filters of a corpus interact: what each removes at each place in any order.

Every row fails some of the filters.  Spark counts the rows of each part by their combination of
failures; for ``n`` filters that is a tensor of ``2^n`` counts a part.  The number of rows that a
step keeps, removes or finds gone is then a sum over the tensor with one entry, the other or both
chosen along each filter's axis, so all orders are worked out from the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from trivet.session import stored

PASSES, FAILS, ANY = (1, 0), (0, 1), (1, 1)
CHANNELS = ["rows", "good", "toxic"]
PARTS_A_BATCH = 64
RESULT = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


@F.pandas_udf(IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    """Bits of the rules that a text fails: 1 short, 2 repetitive, 4 shouting, 8 markup; null is an empty text.

    Short: under 50 words.  Repetitive: under 65 in 100 words differ.  Shouting: over 5 in 100
    characters are ``A`` to ``Z``.  Markup: holds one of ``#$%&*|``.  Words lie between ASCII white space.
    """
    capitals, marks = ascii_uppercase.encode(), b"#$%&*|"

    def failures(text: str | None) -> int:
        data = (text or "").encode()
        words = data.split()
        shouted = len(data) - len(data.translate(None, capitals))
        return (
            (len(words) < 50)
            + 2 * (100 * len(set(words)) < 65 * len(words))
            + 4 * (100 * shouted > 5 * len(text or ""))
            + 8 * (len(data.translate(None, marks)) < len(data))
        )

    return texts.map(failures, na_action=None).astype("int32")


def failure_counts(rows: DataFrame, copy_bit: int) -> DataFrame:
    """Rows by ``part``, ``failures``, ``good`` and ``toxic``, with ``copy_bit`` set in all but the first of equal texts.

    ``rows`` has these columns, ``id`` and ``digest``, which stands for the text.  The first is the
    one with the least ``id``; a null id comes last, and of rows that repeat an id one is first.
    Only counts and one row a digest are shuffled, each combined on every task before, so a text
    with very many copies is no burden.
    """
    kind = ["part", "failures", "good", "toxic"]
    everything = rows.groupBy(*kind).count()
    first = rows.groupBy("digest").agg(F.min(F.struct(F.isnull("id"), "id", *kind)).alias("first"))
    firsts = first.select("first.*").groupBy(*kind).count()
    copies = everything.unionByName(firsts.withColumn("count", -F.col("count")))
    copies = copies.withColumn("failures", F.col("failures").bitwiseOR(F.lit(copy_bit)))
    return firsts.unionByName(copies).groupBy(*kind).agg(F.sum("count").alias("count"))


def selectors(filters: str) -> tuple[list[tuple[str, int, int]], dict[str, np.ndarray]]:
    """Every order and step with its filter's place, and for each figure what to choose along each axis."""
    steps, chosen = [], {"kept": [], "removed": [], "fails": [], "alone": []}
    for order in permutations(range(len(filters))):
        name = "".join(filters[i] for i in order)
        for step, at in enumerate(order):
            before = order[:step]
            steps.append((name, step + 1, at))
            axes = range(len(filters))
            chosen["kept"].append([PASSES if i in before or i == at else ANY for i in axes])
            chosen["removed"].append([PASSES if i in before else FAILS if i == at else ANY for i in axes])
            chosen["fails"].append([FAILS if i == at else ANY for i in axes])
            chosen["alone"].append([FAILS if i == at else PASSES for i in axes])
    return steps, {figure: np.array(table) for figure, table in chosen.items()}


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (parts, then one axis of pass and fail a filter) for each row of ``chosen``."""
    n = chosen.shape[1]
    operands = [counts.reshape(len(counts), *[2] * n), [0, *range(2, n + 2)]]
    for axis in range(n):
        operands += [chosen[:, axis], [1, axis + 2]]
    return np.einsum(*operands, [0, 1], optimize="greedy")


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter does to each part, for every order of the filters and every step of it.

    ``counts`` has ``part``, ``failures`` (bit ``i`` set: filter ``i`` of ``filters`` fails), ``good``
    and ``toxic`` (booleans) and ``count``.  Returns ``part``, ``filter_order``, ``step`` and, as
    numbers of rows of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it,
    but are gone by then), ``unique_fails`` (fail it alone), ``good_lost`` and ``toxic_lost`` (good
    and toxic ones removed by it), and ``shapley``, the filter's ``removed`` summed over all orders.
    An empty table gives no rows.
    """
    n = len(filters)

    def cell(channel: str, failures: int) -> Column:
        met = (F.col("failures") == failures) & (F.lit(True) if channel == "rows" else F.col(channel))
        return F.coalesce(F.sum(F.when(met, F.col("count"))), F.lit(0))

    tensors = counts.groupBy("part").agg(F.array(*(cell(c, i) for c in CHANNELS for i in range(2**n))).alias("cells"))

    def work_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, chosen = selectors(filters)
        order, step, at = (np.array(column) for column in zip(*steps))
        for batch in batches:
            for start in range(0, len(batch), PARTS_A_BATCH):
                some = batch.iloc[start : start + PARTS_A_BATCH]
                cells = np.stack(some["cells"].to_numpy()).reshape(len(some), len(CHANNELS), 2**n)
                # Bit 0 is the first filter, and the last axis of a reshaped array moves fastest.
                cells = cells.reshape(len(some), len(CHANNELS), *[2] * n).transpose(0, 1, *range(n + 1, 1, -1))
                rows, good, toxic = (np.ascontiguousarray(cells[:, c]) for c in range(len(CHANNELS)))
                removed = contract(rows, chosen["removed"])
                shares = np.stack([removed[:, at == i].sum(axis=1) for i in range(n)], axis=1)
                figures = [
                    contract(rows, chosen["kept"]),
                    removed,
                    contract(rows, chosen["fails"]) - removed,
                    contract(rows, chosen["alone"]),
                    contract(good, chosen["removed"]),
                    contract(toxic, chosen["removed"]),
                    shares[:, at],
                ]
                result = {"part": np.repeat(some["part"].to_numpy(), len(steps)), "filter_order": np.tile(order, len(some)), "step": np.tile(step, len(some))}
                names = [column.split()[0] for column in RESULT.split(", ")]
                yield pd.DataFrame(result | {name: figure.ravel() for name, figure in zip(names, figures)})

    return tensors.mapInPandas(work_out, f"part string, filter_order string, step int, {RESULT}")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters on ``docs``: A short, B repetitive, C shouting, D markup, E copy of an earlier text.

    The parts are the values of ``source``, null as an empty string.  ``labels`` names good
    (``quality`` 1) and toxic (``toxic`` 1) documents by ``doc_id``; a repeated id counts as what any
    of its rows says, and documents without labels as neither.  Texts are equal if their SHA-256
    is.  A row of a few numbers for each document is written before it is counted.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures("text").alias("failures"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    marked = rows.join(marks.where("good or toxic"), "id", "left").fillna(False, ["good", "toxic"])
    return audit(failure_counts(stored(marked, "filter-failures"), copy_bit=16), "ABCDE")
