"""Pack token sequences into training windows by minimum bin slack.

A document is its token ids and an end id.  What exceeds a window is cut off in whole windows;
the pieces that remain wait in a pool.  Each window takes the longest waiting piece and the
multiset of other lengths that comes closest to filling it: a subset sum over the lengths and
their counts, held as bits of one integer, gives the best sum, and going back through its steps
gives the counts.  If no lengths fit exactly, one more piece is cut to close the gap.

Every task packs the rows that it reads, with a pool of bounded size, so no row is shuffled.  The
tokens left at the end of a task become sequences whose lengths are powers of two, which are
used as they are.  So nothing is padded, however many tasks there are.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trivet.llm.token_counts import LONGEST_REMEMBERED, REMEMBERED_WORDS, TokenCounter

WINDOW = 4096
END_ID = 2
POOLED_PIECES = 512
PIECES_A_BATCH = 4096


class TokenIds(TokenCounter):
    """Token ids of each normalised word, as packed 32-bit numbers, worked out when first looked up."""

    def __init__(self, path: str):
        super().__init__(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.reserved_ids = {token.content: struct.pack("<I", number) for number, token in added.items()}

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() and word.isalpha()
        pieces = [word] if plain else [piece for piece, _ in self.cut(word)]
        ids = [token.id for piece in pieces for token in self.merge(piece)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; a reserved string inside it is its own token, as the library has it."""
        text, out, at = text or "", [], 0
        for match in self.reserved.finditer(text):
            out += map(self.__getitem__, self.words(text[at : match.start()]))
            out.append(self.reserved_ids[match[0]])
            at = match.end()
        out += map(self.__getitem__, self.words(text[at:]))
        return b"".join(out)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept for the life of the worker process."""
    return TokenIds(path)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is the largest one up to ``room``.

    ``counts`` says how many there are of each length.  Longer ones are tried first, and the
    search ends once ``room`` itself is reached.
    """
    sums, steps = 1, []  # bit s of ``sums``: some choice so far adds up to s
    within = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            some = min(some, left)
            steps.append((length, some, sums))
            sums |= sums << length * some & within
            left -= some
            some *= 2
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += some
            total -= length * some
    return dict(taken)


class Pool:
    """Pieces that wait for a window, by length; a piece is ``(key, start, ids, document tokens)``."""

    def __init__(self, window: int):
        self.window = window
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.pieces = self.tokens = 0

    def put(self, piece: tuple) -> None:
        self.waiting[len(piece[2]) // 4].append(piece)
        self.pieces += 1
        self.tokens += len(piece[2]) // 4

    def take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def head(self, length: int) -> tuple:
        """The first ``length`` tokens of the shortest piece that has as many; the rest goes on waiting."""
        key, start, ids, of = self.take(min(n for n in self.waiting if n >= length))
        if len(ids) > 4 * length:
            self.put((key, start + length, ids[4 * length :], of))
        return key, start, ids[: 4 * length], of

    def fill(self) -> list[tuple]:
        """A full window; at least one window of tokens must be waiting."""
        chosen = [self.take(max(self.waiting))]
        room = self.window - len(chosen[0][2]) // 4
        for length, some in fullest({n: len(p) for n, p in self.waiting.items()}, room).items():
            chosen += (self.take(length) for _ in range(some))
            room -= length * some
        return chosen + [self.head(room)] if room else chosen

    def rest(self) -> Iterator[list[tuple]]:
        """What is left, less than a window, as sequences whose lengths are powers of two."""
        while self.tokens:
            room, chosen = 1 << self.tokens.bit_length() - 1, []
            while room:
                length = min(room, max(self.waiting))
                chosen.append(self.head(length))
                room -= length
            yield chosen


def sequences(documents: Iterator[tuple], window: int) -> Iterator[list[tuple]]:
    """Lists of pieces, one a sequence, from ``(key, packed ids)`` of documents."""
    pool = Pool(window)
    for key, ids in documents:
        n = len(ids) // 4
        whole = n - n % window
        for start in range(0, whole, window):
            yield [(key, start, ids[4 * start : 4 * (start + window)], n)]
        if whole < n:
            pool.put((key, whole, ids[4 * whole :], n))
        while pool.pieces > POOLED_PIECES and pool.tokens >= window:
            yield pool.fill()
    while pool.tokens >= window:
        yield pool.fill()
    yield from pool.rest()


def pack_documents(docs: DataFrame, key: str = "doc_id", tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut and pack every ``text`` into sequences of ``window`` tokens or, at a task's end, a power of two.

    Returns a row for each piece: ``key``, ``start`` (tokens of its document before it), ``ids``
    (packed little-endian 32-bit numbers), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset`` there.  Each token is in exactly one piece.  A null or empty text is its end id
    alone; rows that repeat a key are packed as documents of their own; other columns are not
    read.  ``tokenizer`` is a file that every executor can read, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.

    Sequences depend on which rows a task reads: write the result before using it twice.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if window & window - 1:
        raise ValueError("the window must be a power of two")
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_ids(path).encode
        documents = ((k, encode(text) + end) for batch in batches for k, text in zip(batch["key"], batch["text"]))
        number, rows = TaskContext.get().partitionId() << 32, []
        for number, pieces in enumerate(sequences(documents, window), number):
            offset = 0
            for piece in pieces:
                rows.append((*piece, number, offset))
                offset += len(piece[2]) // 4
            if len(rows) >= PIECES_A_BATCH:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    packed = rows.mapInPandas(pack, f"key {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("key", key)
