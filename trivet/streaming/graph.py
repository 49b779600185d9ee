"""A graph and its triangle count, kept current as edge files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trivet.operators.graph import parse_edge_lines, triangles_with
from trivet.streaming.sinks import committed_batches, read_batches, start_batches, write_batch


def first_files(texts: DataFrame) -> DataFrame:
    """``(src, dst, file)``: each undirected edge of the texts with the first file that has it."""
    lines = texts.select("file", F.explode(F.split("content", "\r\n|\r|\n")).alias("line"))
    edges = parse_edge_lines(lines).where("src != dst")
    return edges.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.min("file").alias("file"))


def start_triangle_count(texts: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the files of ``texts`` (``file, content``) to a stored graph and count its triangles after each.

    Files must arrive in ascending order of ``file``, in batches of any size.  ``<sink>/edges`` holds
    the new edges of every batch, and ``<sink>/counts`` a row for each file: ``file, new_edges,
    new_triangles, triangles``.  A batch only looks at edges that touch its new ones.  Both writes
    happen once for each batch, whenever the job is stopped.
    """
    edges, counts = f"{sink.rstrip('/')}/edges", f"{sink.rstrip('/')}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in committed_batches(spark, counts):
            return
        first = first_files(batch)
        earlier = None
        if any(b < batch_id for b in committed_batches(spark, edges)):
            earlier = read_batches(spark, edges).where(F.col("batch_id") < batch_id).select("src", "dst")
        write_batch(first.join(earlier, ["src", "dst"], "left_anti") if earlier else first, edges, batch_id)
        new = spark.read.schema(first.schema).parquet(f"{edges}/batch_id={batch_id}")
        whole = new.select("src", "dst").unionByName(earlier) if earlier else new.select("src", "dst")

        before = 0
        if committed_batches(spark, counts):
            done = read_batches(spark, counts).where(F.col("batch_id") < batch_id)
            before = done.agg(F.coalesce(F.max("triangles"), F.lit(0))).first()[0]
        found = triangles_with(new, whole, "file").groupBy("file").agg(F.count("*").alias("new_triangles"))
        added = new.groupBy("file").agg(F.count("*").alias("new_edges"))
        # One row for each file of the batch, so that adding them up in order is little work.
        rows = batch.select("file").distinct().join(added, "file", "left").join(found, "file", "left").na.fill(0)
        total = F.lit(before) + F.sum("new_triangles").over(Window.orderBy("file"))
        write_batch(rows.select("file", "new_edges", "new_triangles", total.cast("bigint").alias("triangles")), counts, batch_id)

    return start_batches(texts, handle, checkpoint, "append", trigger)
