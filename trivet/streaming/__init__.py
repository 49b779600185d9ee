"""Structured Streaming versions of the incremental jobs.

Every query writes through ``foreachBatch`` into ``<sink>/batch_id=<n>``; a
micro-batch replayed after a failure finds its committed folder and writes
nothing, or replaces a partial one, so together with the checkpointed
offsets and state the output is exactly once.
Stateful queries emit the full current state of every key a batch touched
(deletes included, as tombstones); :func:`trivet.streaming.sinks.latest_rows`
folds those batches into the current table.
"""
