"""trivet: graph, keyed-table, feed, object-store, document and telemetry jobs on Spark.

Every operator is a lazy function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst can prune columns, push filters into the Parquet scans and
pick join strategies at run time.  Sub-packages:

* ``functions``  column expressions (edge-line parsing, time UUIDs, JSON, money)
* ``operators``  table-level operators grouped by domain
* ``sources``    readers and writers for tables, edge text, pair text and objects
* ``plans``      end-to-end jobs that read a folder of tables and write results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
