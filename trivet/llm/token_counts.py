"""Exact token counts of whole texts for a BPE vocabulary of whole words.

Most words of ordinary text are single entries of the vocabulary.  Which entries the merges
turn into one token is proved once for each tokenizer file, by running every entry through
them.  Counting a text then means looking its words up: a pre-token that is a proved entry
adds 1, only the others are merged, and a word's count is remembered for the next text.  No
pre-token crosses white space, so the counts equal the tokenizer library's for every text.

Null and empty texts have 0 tokens.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Texts of these characters only are normalised by lower-casing; others, such as those with
# combining marks or control characters, go through the tokenizer's own normalizer.
UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-ſ]")
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64


class TokenCounter(dict):
    """Tokens of each normalised word, worked out when a word is first looked up."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.merge = self.tokenizer.model.tokenize
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        suffix = spec["model"].get("end_of_word_suffix") or ""
        ends = (entry.removesuffix(suffix) for entry in spec["model"]["vocab"] if entry.endswith(suffix))
        self.whole = {entry for entry in ends if entry and len(self.merge(entry)) == 1}
        self.reserved = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def __missing__(self, word: str) -> int:
        n = sum(1 if piece in self.whole else len(self.merge(piece)) for piece, _ in self.cut(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n

    def words(self, text: str) -> list[str]:
        if UNUSUAL.search(text):
            return self.tokenizer.normalizer.normalize_str(text).split(" ")
        return text.lower().split()

    def count(self, text: str | None) -> int:
        """Tokens of a text; a reserved string inside it is one token, as the library has it."""
        parts = self.reserved.split(text or "")
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in parts)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept for the life of the worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    ``tokenizer`` is a file that every executor can read; by default ``word_bpe_49k.json`` in
    the folder that ``TOKENIZER_DIR`` names.  Existing columns of the three names are replaced.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(token_counter(path).count, na_action=None).astype("int64")

    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("n_tokens", tokens("text"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
