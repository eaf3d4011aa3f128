"""Structured Streaming jobs that read Parquet files from an input folder.

Each job checkpoints to its output folder and writes ``VersionedTable``s using the micro-batch ID
as the version. When restarted with the same output, it resumes from the checkpoint with
exactly-once semantics. No job uses a watermark, so late data is never dropped.
"""
