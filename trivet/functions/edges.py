"""Parsing edge-list text lines into vertex-id pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by space, tab, carriage return, line feed or form feed.
TOKEN_PATTERN = r"[^ \t\r\n\f]+"
# A vertex id is an optionally signed run of decimal digits (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def edge_tokens(line: Column) -> Column:
    """The white-space separated tokens of a line, in order."""
    return F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def parse_vertex_id(token: Column) -> Column:
    """A token as a 64-bit id, or null when it is not a signed decimal integer that fits."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))
