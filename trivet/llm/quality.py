"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents is described by a mean and a covariance of transformed
text statistics.  The covariances are shrunk towards the pooled one and towards its
diagonal, so that a class with few documents still gives a usable inverse.  A document's
score is the logistic of the difference of its two log densities, scaled on the labelled
rows; the Cholesky factors are computed once and sent along with the task.

Nulls and empty texts have all statistics at zero and are scored like any other text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = ["words", "upper", "digits", "marks", "odd_marks", "bare_marks", "repeats", "variety", "word_length", "line_words"]
PLAIN_MARKS = b".,;:'\"()-?"
BARE_MARKS = re.compile(rb"[!-/:-@\[-`{-~]+")


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: 0 letter, 1 capital, 2 digit, 3 space, 4 plain mark, 5 other mark."""
    kinds = np.zeros(256, np.uint8)
    for b in range(128):
        c = chr(b)
        if c.isupper():
            kinds[b] = 1
        elif c.isdigit():
            kinds[b] = 2
        elif c.isspace() or b < 32:
            kinds[b] = 3
        elif not c.isalpha():
            kinds[b] = 4 if b in PLAIN_MARKS else 5
    return kinds


BYTE_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """Log-scaled statistics of one whole text, in the order of ``STATISTICS``."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    counts = np.bincount(BYTE_CLASSES[np.frombuffer(raw, np.uint8)], minlength=6)
    letters, capitals, digits, _, plain, odd = (int(x) for x in counts)
    solid = letters + capitals + digits + plain + odd

    def rate(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole + 20.0)))

    seen = Counter(words)
    bare = sum(k for w, k in seen.items() if BARE_MARKS.fullmatch(w))
    return [
        float(np.log1p(n)),
        rate(capitals, letters + capitals),
        rate(digits, solid),
        rate(plain, solid),
        rate(odd, solid),
        rate(bare, n),
        rate(sum(map(eq, words, words[1:])), n),
        float(np.log((len(seen) + 5.0) / (n + 5.0))),
        float(np.log((solid + 20.0) / (n + 5.0))),
        float(np.log((n + 5.0) / (raw.count(b"\n") + 1.0))),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics_column(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics, na_action=None)


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes over the statistics, with the scale of their log-density difference."""

    means: np.ndarray  # (2, d): the rejected class, then the wanted one
    factors: np.ndarray  # (2, d, d): inverse Cholesky factors of the covariances
    log_volumes: np.ndarray  # (2,)
    slope: float
    offset: float

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density under the wanted class less that under the rejected one."""
        density = [
            -0.5 * np.square((x - m) @ f.T).sum(axis=1) - v
            for m, f, v in zip(self.means, self.factors, self.log_volumes, strict=True)
        ]
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.clip(self.slope * self.difference(x) + self.offset, -35, 35)
        return 1.0 / (1.0 + np.exp(-z))


def _covariance(x: np.ndarray, pooled: np.ndarray, shrink: float, ridge: float) -> np.ndarray:
    own = np.cov(x, rowvar=False, bias=True) if len(x) > 1 else pooled
    mixed = (1 - shrink) * own + shrink * pooled
    return (1 - ridge) * mixed + ridge * np.diag(np.diag(mixed)) + 1e-4 * np.eye(x.shape[1])


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrink: float = 0.1, ridge: float = 0.05) -> Discriminant:
    """Fit both classes and the logistic scale.  A class without rows leaves a constant score.

    ``shrink`` moves each covariance towards the pooled one, ``ridge`` towards its diagonal.
    """
    d = len(STATISTICS)
    y = np.asarray(y, dtype=float)
    if len(y) == 0 or y.min() == y.max():
        share = 0.5 if len(y) == 0 else float(np.clip(y[0], 0.01, 0.99))
        return Discriminant(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2), 0.0, float(np.log(share / (1 - share))))
    groups = [x[y == k] for k in (0, 1)]
    pooled = sum(np.cov(g, rowvar=False, bias=True) * len(g) if len(g) > 1 else np.eye(d) for g in groups) / len(x)
    lower = [np.linalg.cholesky(_covariance(g, pooled, shrink, ridge)) for g in groups]
    model = Discriminant(
        np.stack([g.mean(axis=0) for g in groups]),
        np.stack([np.linalg.inv(c) for c in lower]),
        np.array([np.log(np.diag(c)).sum() for c in lower]),
        1.0,
        0.0,
    )
    # One-dimensional logistic fit by Newton steps; the small penalty keeps separable labels finite.
    z = np.clip(model.difference(x), -50, 50) / 10.0
    a, b = 1.0, float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(a * z + b, -35, 35)))
        w = p * (1 - p)
        gradient = np.array([((p - y) * z).sum() + 0.1 * a, (p - y).sum() + 0.1 * b])
        hessian = np.array([[(w * z * z).sum() + 0.1, (w * z).sum()], [(w * z).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(hessian, gradient)
        a, b = a - float(np.clip(step[0], -2, 2)), b - float(np.clip(step[1], -2, 2))
    return Discriminant(model.means, model.factors, model.log_volumes, max(a, 0.0) / 10.0, b)


def held_out(doc_id):
    """Whether a row is kept back from learning: crc32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 7) -> Discriminant:
    """Fit on at most ``max_rows`` labelled documents, taken in the order of a seeded hash of the id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``.  Rows that
    ``held_out`` names are never read.  Ids labelled both ways count as rejected.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows ids of 12 bytes each: small enough to broadcast at any input size.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")
        .select(text_statistics_column("text").alias("x"), "quality")
        .limit(2 * max_rows)
        .toPandas()
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_discriminant(x, rows["quality"].to_numpy(dtype=float) > 0)


def score_quality(docs: DataFrame, model: Discriminant, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``) to every row.

    Existing columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_statistics(t) for t in texts], dtype=float).reshape(-1, len(STATISTICS))
        return pd.Series(model.score(x))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
