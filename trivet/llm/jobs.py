"""The operators applied to whole tables: each job takes a session and a folder of ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivet.llm import alignment, filter_audit, leaks, mixing, near_duplicates, neighbours, packing, page_text, personal_data, quality, secret_scan, token_counts
from trivet.llm.shipping import ship_package
from trivet.session import stored
from trivet.sources.tables import read_table


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the pattern matches, and all spans."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.learn_secrets(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "learnt")
    return found.select(
        "doc_id",
        *(F.size(F.filter(F.col("spans")["kind"], F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]),
        F.sha2(secret_scan.written_spans(fixed), 256).alias("base_sha256"),
        secret_scan.written_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that aren't held out."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, read_table(spark, root, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    ship_package(spark)
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where(F.col("id") % 20 == 0), k=20)
    return found.withColumnRenamed("id", "vec_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from every document."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(stored(docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and the number of its links."""
    ship_package(spark)
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, as it is or with other values."""
    return leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the direct identifiers, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    direct = list(personal_data.PATTERNS)
    return found.select(
        "doc_id",
        *(F.size(F.coalesce(kind, F.array())).cast("long").alias(f"n_{kind}") for kind in direct),
        F.sha2(personal_data.written_spans(direct), 256).alias("base_sha256"),
        personal_data.written_spans(personal_data.KINDS).alias("spans"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in pieces, packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    ship_package(spark)
    pieces = packing.pack_documents(read_table(spark, root, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order that they can be applied in."""
    ship_package(spark)
    return filter_audit.audit_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of tokens are."""
    ship_package(spark)
    aligned = alignment.align_texts(read_table(spark, root, "documents"), *alignment.tokenizer_files())
    linked = F.size("ids_a").cast("long")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    narrow = aligned.select("doc_id", "n_a", "n_b", linked.alias("n_groups"), linked.alias("n_links"), groups.alias("groups_sha256"), "ids_a", "ids_b")
    return alignment.link_strengths(narrow).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
