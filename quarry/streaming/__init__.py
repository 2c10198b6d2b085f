"""Structured Streaming versions of the ingest and of the event metrics.

Each stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with keyed upserts, so a replayed micro-batch (after a
failure or restart) rewrites the same rows instead of adding any.  None of
them uses a watermark to drop late rows: backfills weeks old must still
land, and an event may move to an earlier window when an older copy of it
arrives late, which Spark's built-in streaming aggregation cannot retract.
"""
