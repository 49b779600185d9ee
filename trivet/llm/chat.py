"""Format conversations for training, token by token.

Every turn's text is encoded by itself and put between reserved ids, so that no text can
produce a control token:

    system       [SYS] text [/SYS]
    user         [INST] text [/INST]
    assistant    <s> text </s>
    other roles  [ROLE] role [/ROLE] text </s>

Where a text holds one of these strings, a backslash goes after its first character (one
more if there are some), which reading takes away again; the decoded stream is therefore
unambiguous too.  The loss mask covers the assistants' texts.

A conversation comes out as one or more parts of whole turns, written while its turns
stream by in order, so that memory doesn't grow with a conversation.  Null texts and roles
count as empty ones.  Rows of one turn number are ordered by role, then by token ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]"]
FIRST_RESERVED = 50_257
OPEN_TURN, END_TURN, OPEN_USER, END_USER, OPEN_SYSTEM, END_SYSTEM, OPEN_ROLE, END_ROLE = range(FIRST_RESERVED, FIRST_RESERVED + len(CONTROLS))
AROUND = {"system": (OPEN_SYSTEM, END_SYSTEM), "user": (OPEN_USER, END_USER), "assistant": (OPEN_TURN, END_TURN)}
ROLE_OF = {opening: role for role, (opening, _) in AROUND.items()}

# The split pattern published with the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
PLAIN, ESCAPED = re.compile(rf"([<\[])(\\*)({RESTS})"), re.compile(rf"([<\[])\\(\\*)({RESTS})")
# Longer texts are encoded piece by piece, which decodes to the same text.
LONGEST_PIECE = 100_000
PART_TOKENS = 1 << 20


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(path: str, text: str | None) -> list[int]:
    safe = escape(text or "")
    pieces = (safe[i : i + LONGEST_PIECE] for i in range(0, len(safe), LONGEST_PIECE))
    return [token for piece in pieces for token in encoding(path).encode_ordinary(piece)]


def assemble(turns: list[tuple[str, list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of turns ``(role, role ids, text ids)``.

    The mask is the running sum of +1 where an assistant's text starts and -1 where it ends.
    """
    segments, learnt = [], []
    for role, role_ids, text_ids in turns:
        if role in AROUND:
            opening, closing = AROUND[role]
            head = [opening]
        else:
            closing = END_TURN
            head = [OPEN_ROLE, *role_ids, END_ROLE]
        segments += [head, text_ids, [closing]]
        learnt += [0, int(role == "assistant"), 0]
    ends = np.cumsum([len(s) for s in segments])
    starts = ends - [len(s) for s in segments]
    edges = np.zeros(int(ends[-1]) + 1, np.int32)
    np.add.at(edges, starts, learnt)
    np.subtract.at(edges, ends, learnt)
    return np.concatenate([np.asarray(s, np.int32) for s in segments]), np.cumsum(edges)[:-1] > 0


def _tokenizer(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def format_conversations(turns: DataFrame, tokenizer: str | None = None, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Turn rows ``conv_id, turn, role, text`` into ``conv_id, part, ids, loss``.

    ``ids`` are the token ids of some whole turns and ``loss`` marks those to learn from; the
    parts of a conversation, in order, are its token stream.
    """
    path = _tokenizer(tokenizer)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encode_text(path, text), na_action=None)

    role = F.coalesce("role", F.lit(""))
    segments = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), encoded(role).alias("role_ids"), encoded("text").alias("text_ids"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text_ids")
    )

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, part, waiting, tokens, done = None, 0, [], 0, []

        def finish() -> None:
            ids, loss = assemble(waiting)
            done.append((current, part, ids, loss))

        for batch in batches:
            for conv, role, role_ids, text_ids in zip(batch["conv_id"].astype("Int64"), batch["role"], batch["role_ids"], batch["text_ids"], strict=True):
                conv = None if conv is pd.NA else int(conv)
                if waiting and (conv != current or tokens >= part_tokens):
                    finish()
                    part, waiting, tokens = (part + 1 if conv == current else 0), [], 0
                current = conv
                waiting.append((role, role_ids, text_ids))
                tokens += len(text_ids) + len(role_ids) + 3
            if done:
                yield _frame(done)
                done = []
        if waiting:
            finish()
            yield _frame(done)

    return segments.mapInPandas(stream, "conv_id long, part int, ids array<int>, loss array<boolean>")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "part", "ids", "loss"])
    return frame.astype({"conv_id": "Int64"})


def read_turns(path: str, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple[str, str, str, int]]:
    """Turns of one part as ``(role, text, text under the mask, characters as formatted)``."""
    decode = encoding(path).decode_bytes
    marks = np.flatnonzero(ids >= FIRST_RESERVED)
    role, length = "", 0
    for at, following in zip(marks, [*marks[1:], len(ids)], strict=True):
        mark = int(ids[at])
        length += len(CONTROLS[mark - FIRST_RESERVED])
        if mark in (END_TURN, END_USER, END_SYSTEM):
            yield role, text, learnt, length
            length = 0
            continue
        written = decode(ids[at + 1 : following].tolist()).decode()
        length += len(written)
        if mark == OPEN_ROLE:
            role = unescape(written)
            continue
        role = ROLE_OF.get(mark, role)
        text = unescape(written)
        masked = loss[at + 1 : following]
        learnt = text if masked.all() else unescape(decode(ids[at + 1 : following][masked].tolist()).decode())


def conversation_digests(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Read formatted conversations back and describe each one by counts and digests.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn; ``loss_sha256``
    and ``loss_chars`` over the texts under the loss mask; ``formatted_chars`` counts the
    characters of the decoded stream with its control strings.
    """
    path = _tokenizer(tokenizer)

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, None, []

        def finish() -> None:
            turns, learnt, n, n_learnt, n_formatted = state
            done.append((current, n, turns.hexdigest(), n_learnt, learnt.hexdigest(), n_formatted))

        def frame() -> pd.DataFrame:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})

        for batch in batches:
            for conv, ids, loss in zip(batch["conv_id"].astype("Int64"), batch["ids"], batch["loss"], strict=True):
                conv = None if conv is pd.NA else int(conv)
                if state is None or conv != current:
                    if state is not None:
                        finish()
                    current, state = conv, [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                for role, text, learnt, length in read_turns(path, np.asarray(ids), np.asarray(loss, dtype=bool)):
                    state[0].update(f"{role}\n{text}\n".encode())
                    state[1].update(learnt.encode())
                    state[2], state[3], state[4] = state[2] + 1, state[3] + len(learnt), state[4] + length
            if done:
                yield frame()
                done = []
        if state is not None:
            finish()
            yield frame()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(stream, schema)
