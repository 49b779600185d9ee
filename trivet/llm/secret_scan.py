"""Find secrets in text: fixed patterns, and a linear-chain conditional random field.

The patterns catch assigned passwords and tokens, access key ids and long hexadecimal
strings.  The field adds what they miss.  It labels code-like tokens (8 characters or more with
a digit and a letter, or 12 or more that often change from lower to upper case) as the begin of a
secret, inside one, or outside; every other token is outside
by definition, which cuts a text into short chains that are decoded by themselves.  Features
are the token's shape, the words and marks around it, and what the whole text looks like.
Its weights are learnt from texts whose tokens the patterns have labelled, with the
patterns' own cue hidden from part of them, so that shape and context count too.

Offsets are code points, ends exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Runs are matched greedily, so a minimal length is the same as dropping short matches.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "learnt"]

TOKEN_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=~-"
FROM_DIGIT = re.compile(r"[0-9][A-Za-z0-9+/_.=~-]*")
LETTER = re.compile(r"[A-Za-z]")
# Four changes to upper case, closer together than in names written in camel case.
MIXED_CASE = re.compile(r"(?:[a-z][A-Z]{1,3}[a-z]{0,3}){4}")
REST_OF_TOKEN = re.compile(r"[A-Za-z0-9+/_.=~-]*")
SHORTEST_TOKEN = 8
SHORTEST_WITHOUT_DIGIT = 12
CUE = re.compile(r"pass|secret|token|key|auth|bearer|credential|private|login", re.IGNORECASE)
KNOWN_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "pk_", "xox", "eyJ", "AIza", "glpat-")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
SPAN = "array<struct<kind: string, start: int, end: int>>"
N_FEATURES = 40


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of all pattern matches."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(spans)


def _token_start(text: str, last: int, at: int) -> int:
    """Where the token that covers ``at`` starts, not before ``last``."""
    before = text[last:at]
    return at - (len(before) - len(before.rstrip(TOKEN_CHARACTERS)))


def code_tokens(text: str) -> list[tuple[int, int]]:
    """Runs of at least 8 token characters with a digit and a letter, or of 12 with very mixed case."""
    found, last = [], 0
    for m in FROM_DIGIT.finditer(text):
        start, last = _token_start(text, last, m.start()), m.end()
        if last - start >= SHORTEST_TOKEN and LETTER.search(text, start, last):
            found.append((start, last))
    with_digit, last = set(found), 0
    for m in MIXED_CASE.finditer(text):
        if m.start() < last:
            continue
        start, last = _token_start(text, last, m.start()), REST_OF_TOKEN.match(text, m.end()).end()
        if last - start >= SHORTEST_WITHOUT_DIGIT and (start, last) not in with_digit:
            found.append((start, last))
    return sorted(found)


def token_features(text: str, tokens: list[tuple[int, int]], hide_cues: bool = False) -> list[list[int]]:
    """Indices of the features that hold for each token."""
    crowded = int(len(tokens) * 400 > len(text)) + int(len(tokens) * 80 > len(text))
    cued = int(not hide_cues and CUE.search(text) is not None)
    rows = []
    for start, end in tokens:
        token = text[start:end].strip("=.")
        n = max(1, len(token))
        digits, lower, upper = (sum(map(kind, token)) for kind in (str.isdigit, str.islower, str.isupper))
        marks = len(token) - digits - lower - upper
        kinds = [(c.isdigit(), c.isupper()) for c in token]
        changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
        before, after = text[max(0, start - 24) : start], text[end : end + 2]
        only_hex = all(c in "0123456789abcdef" for c in token)
        row = [0, 1 + min(5, (n - 4) // 6), 8 + min(3, 4 * digits // n), 12 + min(4, changes // 2), 20 + crowded, 24 + cued]
        row += [17] * (marks == 0) + [18] * (lower > 0 and upper > 0) + [19] * (marks > 2)
        row += [26] * only_hex + [27] * (digits + marks == len(token)) + [28] * token.startswith(KNOWN_STARTS)
        row += [29] * before.rstrip(" ").endswith(("=", ":")) + [30] * before.endswith(("'", '"'))
        row += [31] * (not hide_cues and CUE.search(before) is not None)
        row += [32] * ("@" in after or before.endswith("@")) + [33] * before.rstrip(" ").endswith((")", "+"))
        row += [34] * ("/" in token) + [35] * (lower == 0 and upper > 0) + [36] * (upper == 0 and lower > 0)
        rows.append(row)
    return rows


def chains(tokens: list[tuple[int, int]]) -> list[list[int]]:
    """Positions of tokens with at most one character between neighbours."""
    found: list[list[int]] = []
    for i, (start, _) in enumerate(tokens):
        if found and start - tokens[i - 1][1] <= 1:
            found[-1].append(i)
        else:
            found.append([i])
    return found


@dataclass(frozen=True)
class SecretField:
    """Weights of the field: ``emission[feature, label]`` and ``transition[label, next label]``."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: list[list[int]]) -> list[int]:
        """The best labels of one chain (Viterbi).  A chain starts outside, so never inside."""
        score = self.transition[OUTSIDE] + self.emission[features[0]].sum(axis=0)
        back = []
        for row in features[1:]:
            options = score[:, None] + self.transition
            back.append(options.argmax(axis=0))
            score = options.max(axis=0) + self.emission[row].sum(axis=0)
        labels = [int(score.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


FORBIDDEN = np.array([[0.0, 0.0, -1e4], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_field(sequences: list[tuple[list[list[int]], list[int]]], steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> SecretField:
    """Maximise the penalised conditional likelihood of labelled chains by gradient steps (Adam).

    Without any sequence the field labels everything outside.
    """
    if not sequences:
        emission = np.zeros((N_FEATURES, 3))
        emission[0, OUTSIDE] = 10.0
        return SecretField(emission, FORBIDDEN)
    longest = max(len(y) for _, y in sequences)
    x = np.zeros((len(sequences), longest, N_FEATURES))
    y = np.zeros((len(sequences), longest), int)
    there = np.zeros((len(sequences), longest), bool)
    for i, (rows, labels) in enumerate(sequences):
        for t, row in enumerate(rows):
            x[i, t, row] = 1.0
        y[i, : len(labels)], there[i, : len(labels)] = labels, True
    gold = np.eye(3)[y] * there[..., None]
    before = np.concatenate([np.zeros((len(y), 1), int), y[:, :-1]], axis=1)
    gold_moves = np.zeros((3, 3))
    np.add.at(gold_moves, (before[there], y[there]), 1.0)
    weights = [np.zeros((N_FEATURES, 3)), np.zeros((3, 3))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        emit, move = x @ weights[0], weights[1] + FORBIDDEN
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = move[OUTSIDE] + emit[:, 0]
        for t in range(1, longest):
            onward = _log_sum(forward[:, t - 1, :, None] + move, 1) + emit[:, t]
            forward[:, t] = np.where(there[:, t, None], onward, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(move + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None], onward, 0.0)
        total = _log_sum(forward[:, -1], 1)
        share = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        moves = np.exp(move[OUTSIDE] + emit[:, 0] + backward[:, 0] - total[:, None]).sum(axis=0)[None, :] * np.eye(3)[:, :1]
        for t in range(1, longest):
            pair = forward[:, t - 1, :, None] + move + (emit[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
            moves = moves + (np.exp(pair) * there[:, t, None, None]).sum(axis=0)
        slopes = [np.einsum("ntf,ntl->fl", x, gold - share), gold_moves - moves]
        for k, slope in enumerate(slopes):
            slope = slope / len(sequences) - penalty * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            weights[k] = weights[k] + rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return SecretField(weights[0], weights[1] + FORBIDDEN)


def labelled_chains(text: str, longest: int = 20) -> list[tuple[list[list[int]], list[int]]]:
    """Chains of a text with the labels that the patterns give them, for learning."""
    tokens, spans = code_tokens(text), pattern_spans(text)
    labels, last = [], None
    for start, end in tokens:
        cover = next((s for s in spans if s[0] < end and start < s[2]), None)
        labels.append(OUTSIDE if cover is None else INSIDE if cover is last else BEGIN)
        last = cover
    features = token_features(text, tokens, hide_cues=len(text) % 3 == 0)
    parts = (c[i : i + longest] for c in chains(tokens) for i in range(0, len(c), longest))
    return [([features[i] for i in p], [BEGIN if k == 0 and labels[i] == INSIDE else labels[i] for k, i in enumerate(p)]) for p in parts]


def learn_secrets(docs: DataFrame, max_rows: int = 2000, longest: int = 20_000, seed: int = 5) -> SecretField:
    """Fit the field on at most ``max_rows`` different texts that hold a digit, taken in the order of a seeded hash.

    Texts of more than ``longest`` characters are not learnt from, which bounds the sample's size.
    The texts are sought among about ``20 * max_rows`` rows, so that what is sorted for the sample
    does not grow with the table.
    """

    @F.pandas_udf("array<struct<features: array<array<int>>, labels: array<int>>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"features": x, "labels": y} for x, y in labelled_chains(t)[:50]])

    share = min(1.0, 20 * max_rows / max(1, docs.count()))
    last = min(int(share * 2**64) - 2**63, 2**63 - 1)  # hashes are spread evenly over 64 signed bits
    sample = (
        docs.select("text", F.xxhash64("text", F.lit(seed)).alias("order"))
        .where((F.col("order") <= last) & (F.length("text") <= longest) & F.col("text").rlike("[0-9]"))
        .distinct()
        .orderBy("order", "text")
        .limit(max_rows)
        .select(F.explode(examples("text")).alias("e"))
        .select("e.*")
        .toPandas()
    )
    return fit_field([([list(map(int, r)) for r in x], list(map(int, y))) for x, y in zip(sample["features"], sample["labels"], strict=True)])


def secret_spans(text: str | None, field: SecretField) -> list[dict]:
    """All spans of a text by start, then kind.  Learnt ones don't touch the patterns' spans."""
    if not text:
        return []
    spans = pattern_spans(text)
    tokens = code_tokens(text)
    if tokens:
        features, covered, at = token_features(text, tokens), [], 0
        for start, _, end in spans:
            if covered and start <= covered[-1][1]:
                covered[-1][1] = max(covered[-1][1], end)
            else:
                covered.append([start, end])
        for chain in chains(tokens):
            labels = field.decode([features[i] for i in chain])
            k = 0
            while k < len(chain):
                if labels[k] == OUTSIDE:
                    k += 1
                    continue
                start, k = tokens[chain[k]][0], k + 1
                while k < len(chain) and labels[k] == INSIDE:
                    k += 1
                end = tokens[chain[k - 1]][1]
                while at < len(covered) and covered[at][1] <= start:
                    at += 1
                if at == len(covered) or covered[at][0] >= end:
                    spans.append((start, 3, end))
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """Add ``spans`` to every row: kind, start and end of each secret in the whole text."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: secret_spans(t, field), na_action=None)

    return docs.withColumn("spans", spans("text"))


def redact_secrets(docs: DataFrame, field: SecretField, replacement: str = "<SECRET>") -> DataFrame:
    """Replace every secret in ``text``; overlapping spans are replaced as one."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for span in secret_spans(text, field):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], replacement]
                at = max(at, span["end"])
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(clean, na_action=None)

    return docs.withColumn("text", redacted("text"))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
