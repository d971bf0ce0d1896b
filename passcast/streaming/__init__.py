"""Structured Streaming jobs: feed ingestion, ingest progress and failure alarms.

Every stream reads a folder of arriving files, keeps its progress in a
checkpoint and writes through ``foreachBatch`` into folders keyed by the batch
id, so a replayed batch overwrites its own output and a restart neither loses
nor duplicates data.  Results that change over time (window counts, progress
counts) are kept as an update log; the current value of a key is its row from
the latest batch.
"""
