"""Prepare a text corpus for training: ``run(spark, root)`` on a folder of Parquet tables.

The stages of ``STAGES`` run in order.  Each takes ``(spark, docs, root)`` and returns a table
that is written as Parquet and read again as the next one's ``docs``.  All but the last return
the columns of ``docs``.

``docs`` has the columns of ``documents`` and may have others.  They are kept as they are, whatever
their names.  If one is named ``repeats``, the last stage calls its own column ``repeats_``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivet.llm import leaks, mixing, near_duplicates, quality, secret_scan
from trivet.llm.shipping import ship_package
from trivet.session import stored
from trivet.sources.tables import read_table


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Put the other columns of ``docs`` out of the stage's way, and back where they were."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, root)
        known = [c for c in docs.columns if c in COLUMNS]
        packed = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
        done = stage(spark, docs.select(*known, packed.alias("other_columns")), root)
        back = [F.col(f"other_columns.c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns]
        added = [F.col(c).alias(f"{c}_" if c in others else c) for c in done.columns if c not in [*known, "other_columns"]]
        return done.select(*back, *added)

    return run_stage


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    ship_package(spark)
    model = quality.learn_quality(docs, read_table(spark, root, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


@keeps_columns
def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return near_duplicates.one_of_each(docs)


@keeps_columns
def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


@keeps_columns
def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts and bring ``n_chars`` up to date."""
    ship_package(spark)
    clean = secret_scan.redact_secrets(docs, secret_scan.learn_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents so that the sources have their weights; ``repeats`` says how often to use each."""
    ship_package(spark)
    mixed = mixing.mix_sources(docs.withColumn("size", mixing.word_count("text")))
    return mixed.where("taken > 0").withColumn("repeats", (F.col("taken") / F.col("size")).cast("int")).select(*docs.columns, "repeats")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
