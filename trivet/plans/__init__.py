"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, root)``: a session and the folder that
holds the input tables as ``<name>.parquet``.  Jobs that must write output do
so under a fresh folder below the session's ``spark.checkpoint.dir``.
"""
