"""Helpers for paths and small JSON files, using the same Hadoop FileSystem as Spark."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from outcomelens.errors import MissingInputError


def join(folder: str, *parts: str) -> str:
    """Append path components to a directory, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists or, for a glob pattern, has any matches."""
    return next(matching(spark, location), None) is not None


def require_exists(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``MissingInputError`` with the input's description and expected path if it does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"No {description} at {location}")


def matching(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, in descending name order."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(path) or []):
        yield status.getPath().toString()


def get_file_size(spark: SparkSession, location: str) -> int | None:
    """Return the size of a single file in bytes, or None for a directory, glob pattern or missing path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).getLen() if fs.isFile(path) else None


def get_size_if_few_files(
    spark: SparkSession, location: str, max_files: int
) -> int | None:
    """Return the size in bytes of a file or a flat directory with 1 to ``max_files`` entries; otherwise None."""
    fs, path = _resolve_hadoop_path(spark, location)
    entries = fs.listStatus(path) if fs.exists(path) else []
    if not 0 < len(entries) <= max_files or any(
        entry.isDirectory() for entry in entries
    ):
        return None
    return sum(entry.getLen() for entry in entries)


def compute_fingerprint(spark: SparkSession, location: str) -> list[int]:
    """Return the file count, total bytes and latest modification time of a path or glob, for change detection."""
    fs, path = _resolve_hadoop_path(spark, location)
    matches = list(fs.globStatus(path) or [])
    summaries = [fs.getContentSummary(status.getPath()) for status in matches]
    return [
        sum(summary.getFileCount() for summary in summaries),
        sum(summary.getLength() for summary in summaries),
        max((status.getModificationTime() for status in matches), default=0),
    ]


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file into driver memory. Use only for small files."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_document(spark: SparkSession, location: str) -> Any:
    """Read a JSON document written by ``write_document``, or return None if the file is missing or empty."""
    return (
        json.loads(read_bytes(spark, location))
        if get_file_size(spark, location)
        else None
    )


def write_document(spark: SparkSession, location: str, document: Any) -> None:
    """Write a fixed-size document as a single indented JSON file."""
    write_bytes(spark, location, (json.dumps(document, indent=2) + "\n").encode())


def create_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
