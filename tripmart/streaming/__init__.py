"""Structured Streaming jobs: trip rows and landing objects arriving as files.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and restarted without losing or repeating rows.  Appends go through
``foreachBatch`` into partitions keyed by the micro-batch id and written with
dynamic partition overwrite: a batch that is replayed after a failure
rewrites exactly its own partitions.  Running reports use stateful
aggregations over bounded keys (days, files and rules) and republish their
table whole after each batch.  Streamed rows continue their delivered file's
row numbering (a small per-file counter table is written after each batch),
so streamed trip keys follow the same scheme as batch loads.
"""
