"""Streaming jobs that incrementally update a result as Parquet files arrive in a table's directory.

Each job processes the available files and returns the current result; with `every_seconds` it keeps running at that
trigger interval instead. Rerunning with the same `output_dir` resumes from the checkpoint. Late rows are never dropped,
and results do not depend on batch boundaries or restarts.
"""
