"""File sources, sinks, deduplication and query execution for streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from outcomelens.session import is_local
from outcomelens.sources import files
from outcomelens.sources.tables import repartition_small_input
from outcomelens.sources.versioned import VersionedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Sink:
    """A stream and its micro-batch writer. ``write_batch(batch_id, batch)`` must be idempotent."""

    stream: DataFrame
    write_batch: Callable[[int, DataFrame], object]
    output_mode: str = "append"

    @classmethod
    def summary(cls, stream: DataFrame, table: VersionedTable) -> "Sink":
        """Create a complete-mode sink that rewrites a small aggregate (a row per day or model) as a single file."""
        return cls(stream.repartition(1), table.replace, "complete")

    def writer(self, checkpoint_path: str) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts the query."""
        writer = self.stream.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint_path
        )
        return writer.foreachBatch(
            lambda batch, batch_id: self.write_batch(batch_id, batch)
        )


@dataclass(frozen=True)
class FileStreamSource:
    """Input location and trigger settings for a streaming file source.

    Without a ``poll_interval`` (such as '1 minute'), a job processes the available files and returns.
    """

    location: str
    files_per_batch: int = 1_000
    poll_interval: str | None = None

    def read(
        self, spark: SparkSession, schema: str, *, spread: bool = False
    ) -> DataFrame:
        """Read the source as a stream with the given schema. ``spread`` repartitions a small single-file input."""
        location = str(self.location)
        files.require_exists(spark, location, "stream input")
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        if files.get_file_size(spark, location) is None:
            return reader.parquet(location)
        # The file source only accepts directories and globs, so pass a single file as a glob.
        folder, separator, file_name = location.rpartition("/")
        stream = reader.parquet(f"{folder}{separator}{{{file_name}}}")
        return repartition_small_input(stream, location) if spread else stream

    def run(self, output: str, **sinks: Sink) -> None:
        """Run one query per named sink until all have finished; if one fails, stop the others and raise."""
        spark = next(iter(sinks.values())).stream.sparkSession
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        queries = []
        try:
            with _use_state_store_defaults(spark):
                for name, sink in sinks.items():
                    queries.append(
                        sink.writer(files.join(output, "checkpoints", name))
                        .trigger(**trigger)
                        .start()
                    )
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late or how often duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a key would be shuffled to one task.
    To limit skew, each Arrow batch is deduplicated first. The state store holds only the keys.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].to_numpy())

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(key_columns)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs. Queries copy them at startup.

    State grows with the number of records seen, so it is stored on disk in RocksDB with changelog checkpointing.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Stateful queries cannot coalesce small shuffle partitions, and each partition opens its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
