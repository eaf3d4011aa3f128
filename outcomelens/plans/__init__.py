"""Batch jobs. Each reads from its input paths and writes to an output directory; a rerun overwrites its tables."""
