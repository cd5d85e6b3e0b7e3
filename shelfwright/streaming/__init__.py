"""Structured Streaming jobs that ingest Parquet files from landing folders.

Each job returns its running query and stores its checkpoint and results in a state folder. When restarted with
the same folder, it resumes from the checkpoint. Batch replays are idempotent.
"""
