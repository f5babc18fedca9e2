"""Incremental jobs over arriving files, and idempotent merges of file batches into stored tables.

Arriving files are Parquet line tables (``file``, ``line_no``, ``value``) dropped into a landing folder.
Running totals are Structured Streaming aggregations whose state lives in the checkpoint; each
micro-batch's updated totals are written by ``foreachBatch`` under their batch id, so a replayed batch
overwrites itself and a restart neither loses nor double-counts a file. The published table holds, per
key, the row of the latest batch.
"""
