"""Object store: request-log replay, as-of reads against a brute-force replay, and indexes."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

REQ_SCHEMA = (
    "seq bigint, bucket_type string, bucket string, key string, op string, content_type string, value binary, "
    "index_terms array<struct<name:string,int_term:bigint,str_term:string>>"
)


def req(seq, key, op, value=None, bucket="quotes", ctype="text/plain", terms=None, btype="default"):
    data = value.encode() if isinstance(value, str) else value
    live_ct = ctype if op in ("put", "update") else None
    return (seq, btype, bucket, key, op, live_ct, data, terms if op == "put" else None)


def log(spark, reqs):
    return spark.createDataFrame(reqs, REQ_SCHEMA)


def brute_force_gets(reqs):
    """Replay requests one by one in seq order and answer each get."""
    state, answers = {}, {}
    for r in sorted(set(reqs), key=lambda x: x[0]):
        seq, _, bucket, key, op, ctype, value, _ = r
        addr = (bucket, key)
        if op == "get":
            answers[seq] = state.get(addr)
        elif op == "put":
            state[addr] = (ctype, value, seq)
        elif op == "delete":
            state.pop(addr, None)
    return answers


OBJ_SCHEMA = "bucket_type string, bucket string, key string, content_type string, value binary"


def test_to_objects_wraps_rows(spark):
    from trivet.sources.objects import to_objects

    df = spark.createDataFrame([(7, "héllo")], "id bigint, text string")
    obj = to_objects(df, "quotes", F.col("id"), "text/plain", F.col("text")).first()
    assert (obj.bucket_type, obj.bucket, obj.key, obj.content_type, bytes(obj.value)) == (
        "default", "quotes", "7", "text/plain", "héllo".encode())
