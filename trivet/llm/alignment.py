"""Align the tokens of two tokenizers over the same texts, and count which token ids match.

Tokens of a text are rows of a sparse matrix whose columns are the text's bytes.  The product of
one tokenizer's matrix with the other's transpose pairs the tokens that overlap.  Where two of
them end together, both tokenizers have a border, and these borders cut the tokens into groups.  A
second pair of matrices, tokens by the groups that they close, gives the links: pairs of tokens
whose byte ranges end together.  The matrices are in compressed rows and multiplied row by row.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trivet.session import stored

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space that the fast encoder's matcher can't backtrack over.
LONG_SPACE = re.compile(r"\s{500}")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
BYTES_AT_ONCE = 200_000
ROWS_AT_ONCE = 100_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE of the ``tokenizers`` library whose ids are in the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        reserved = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): n for entry, n in spec["model"]["vocab"].items() if entry not in reserved}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, n in ranks.items():
            self.pieces[n] = piece

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Pieces:
    """A ``sentencepiece`` model with byte fallback; it puts a space before the text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = self.model.encode
        self.pieces = [self.piece_bytes(self.model.id_to_piece(n)) for n in range(self.model.get_piece_size())]

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


class Side:
    """What the aligner looks up for each id of one tokenizer: bytes, their number, and how it is written."""

    def __init__(self, tokenizer: ByteLevel | Pieces, close: str):
        self.encode = tokenizer.encode
        self.bytes = tokenizer.pieces
        self.sizes = np.array([len(piece) for piece in self.bytes])
        # Entry 2n is id n inside a group, entry 2n + 1 the same id at its end.
        self.written = [f"{n}{mark}" for n in range(len(self.bytes)) for mark in (",", close)]


@lru_cache(maxsize=1)
def both_sides(first: str, second: str) -> tuple[Side, Side]:
    """The two tokenizers, kept for the life of the worker process."""
    return Side(ByteLevel(first), "|"), Side(Pieces(second), ";")


class Rows:
    """A sparse matrix of ones in compressed rows: row ``i`` has the columns ``columns[starts[i]:starts[i + 1]]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray):
        self.starts, self.columns = starts, columns

    @classmethod
    def from_sizes(cls, sizes: np.ndarray) -> Rows:
        """Each row holds the next ``sizes[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]))

    @classmethod
    def one_a_row(cls, columns: np.ndarray) -> Rows:
        return cls(np.arange(len(columns) + 1), columns)

    def transposed(self, width: int) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")])

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's entries, in order, worked out for some rows at a time."""
        found, width = [], int(other.columns.max(initial=0)) + 1
        for top in range(0, len(self.starts) - 1, ROWS_AT_ONCE):
            starts = self.starts[top : top + ROWS_AT_ONCE + 1]
            inner = self.columns[starts[0] : starts[-1]]
            sizes = other.starts[inner + 1] - other.starts[inner]
            ends = np.cumsum(sizes)
            rows = np.repeat(np.repeat(np.arange(top, top + len(starts) - 1), np.diff(starts)), sizes)
            # Where each of the other matrix's rows is read from, one entry after another.
            places = np.arange(len(rows)) + np.repeat(other.starts[inner] - ends + sizes, sizes)
            # Equal entries add up; the sort is quick, as tokens come in the order of their bytes.
            entries = rows * width + other.columns[places]
            entries.sort(kind="stable")
            first = np.flatnonzero(np.diff(entries, prepend=-1))
            found.append((entries[first] // width, entries[first] % width, np.diff(first, append=len(rows))))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int),) * 3


def align_tokens(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two token streams over the same bytes, given the bytes of each token.

    Returns the group of every token of either stream, and the two tokens of each link.
    """
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    width = int(ends_a[-1]) if len(ends_a) else 0
    over_a, over_b, _ = Rows.from_sizes(sizes_a).times(Rows.from_sizes(sizes_b).transposed(width))
    borders = ends_a[over_a][ends_a[over_a] == ends_b[over_b]]
    group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
    closing_a, closing_b = np.flatnonzero(ends_a == borders[group_a]), np.flatnonzero(ends_b == borders[group_b])
    closes = Rows.one_a_row(group_a[closing_a]), Rows.one_a_row(group_b[closing_b])
    link_a, link_b, _ = closes[0].times(closes[1].transposed(len(borders)))
    return group_a, group_b, closing_a[link_a], closing_b[link_b]


def align_some(keys: list, tokens: list[tuple[list[int], list[int]]], sides: tuple[Side, Side]) -> pd.DataFrame:
    """Rows of the aligned texts, whose tokens are laid end to end and aligned at once."""
    a, b = (np.array([n for pair in tokens for n in pair[i]], dtype=int) for i in (0, 1))
    from_a, from_b = (np.cumsum([0, *(len(pair[i]) for pair in tokens)]) for i in (0, 1))
    group_a, group_b, link_a, link_b = align_tokens(sides[0].sizes[a], sides[1].sizes[b])
    closed_a, closed_b = np.zeros(len(a), int), np.zeros(len(b), int)
    closed_a[link_a] = closed_b[link_b] = 1
    # A group is written as its tokens of the first side, then those of the second.
    entries = np.empty(len(a) + len(b), int)
    entries[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + closed_a
    entries[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 2 * b + closed_b + len(sides[0].written)
    written = (sides[0].written + sides[1].written).__getitem__
    links = np.searchsorted(link_a, from_a)
    ids_a, ids_b = a[link_a].astype("int32"), b[link_b].astype("int32")
    rows = []
    for i, key in enumerate(keys):
        groups = "".join(map(written, entries[from_a[i] + from_b[i] : from_a[i + 1] + from_b[i + 1]].tolist()))
        some = slice(links[i], links[i + 1])
        rows.append((key, len(tokens[i][0]), len(tokens[i][1]), groups[:-1], ids_a[some], ids_b[some]))
    return pd.DataFrame(rows, columns=["key", "n_a", "n_b", "groups", "ids_a", "ids_b"])


def align_texts(docs: DataFrame, first: str, second: str, key: str = "doc_id") -> DataFrame:
    """Tokens of every ``text`` by two tokenizers, in groups that end at borders of both.

    ``first`` is a byte-level BPE file of the ``tokenizers`` library, which is given a space and the
    text; ``second`` is a ``sentencepiece`` model, which adds the space.  Strings of special tokens
    are plain text to both.  Returns a row for each of ``docs``: ``key``, the numbers of tokens ``n_a``
    and ``n_b``, ``groups`` written as ``a1,a2|b1;a3|b2,b3`` in token ids, and the ids of linked
    tokens, ``ids_a`` and ``ids_b``.  A text that is null or empty, or that either tokenizer changes,
    has no tokens.  Other columns are not read; rows that repeat a key stay apart.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = both_sides(first, second)
        keys, tokens, size = [], [], 0
        for batch in batches:
            for k, text in zip(batch["key"], batch["text"]):
                spaced = " " + (text or "")
                pair = (sides[0].encode(spaced), sides[1].encode(spaced[1:])) if text else ([], [])
                data = spaced.encode() if text else b""
                if any(b"".join(map(side.bytes.__getitem__, ids)) != data for side, ids in zip(sides, pair)):
                    pair = ([], [])
                keys.append(k)
                tokens.append(pair)
                size += len(data)
                if size >= BYTES_AT_ONCE:
                    yield align_some(keys, tokens, sides)
                    keys, tokens, size = [], [], 0
        yield align_some(keys, tokens, sides)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    schema = f"key {kind}, n_a long, n_b long, groups string, ids_a array<int>, ids_b array<int>"
    return rows.mapInPandas(align, schema).withColumnRenamed("key", key)


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with ``ids_a`` and ``ids_b``, which are dropped.

    The strength of a pair of ids is the number of links that hold it, over all rows.  ``count_sum``
    adds up the strengths of a row's links, and ``n_best`` counts those whose pair is the strongest,
    or ties for it, among the pairs of its second id.  Rows without links have 0 for both.

    The pairs are broadcast, and can be at any size of corpus: the bytes of one token of a pair end
    with those of the other, so a vocabulary of ``v`` tokens of ``n`` bytes on average adds no more
    than ``v * n`` pairs for each way to write a token.  ``aligned`` is written first.
    """
    rest = [c for c in aligned.columns if c not in ("ids_a", "ids_b")]
    kept = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = F.arrays_zip(F.col("ids_a").alias("a"), F.col("ids_b").alias("b"))
    strengths = kept.select(F.inline(pairs)).groupBy("a", "b").agg(F.count("*").alias("_count"))
    best = F.col("_count") == F.max("_count").over(Window.partitionBy("b"))
    strengths = stored(strengths.withColumn("_best", best.cast("long")), "token-pairs")
    links = kept.select("_row", F.inline(pairs)).join(F.broadcast(strengths), ["a", "b"])
    sums = links.groupBy("_row").agg(F.sum("_best").alias("n_best"), F.sum("_count").alias("count_sum"))
    return kept.select("_row", *rest).join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the piece vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
