"""Hash-bucketed storage for large lookup tables, so that small key lookups avoid a full scan."""

import hashlib
import math
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from outcomelens.functions.sql import with_columns
from outcomelens.operators.joins import filter_by_increment_keys
from outcomelens.sources import files
from outcomelens.sources.scratch import cached
from outcomelens.sources.tables import write_table

BUCKET_ROWS = 500_000
_MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by ``bucket``. Its files are immutable, so they are safe for long-running readers."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, base_dir: str, bucket_rows: int = BUCKET_ROWS
    ) -> "BucketedTable":
        """Load the bucketed copy of ``df`` from ``base_dir``, writing it first if none matches its fingerprint."""
        spark = df.sparkSession
        table_path = files.join(base_dir, _compute_table_fingerprint(df))
        metadata_path = files.join(table_path, "buckets.json")
        num_buckets = files.read_document(spark, metadata_path)
        if num_buckets is None:
            with cached(df):
                num_buckets = min(
                    max(math.ceil(df.count() / bucket_rows), 1), _MAX_BUCKETS
                )
                bucketed_df = with_columns(
                    df, bucket=_bucket_id_sql(key, num_buckets)
                ).repartition("bucket")
                write_table(
                    bucketed_df, files.join(table_path, "rows"), partition_by="bucket"
                )
            files.write_document(spark, metadata_path, num_buckets)
        schema = with_columns(df, bucket="0").schema
        return cls(
            spark.read.schema(schema).parquet(files.join(table_path, "rows")),
            key,
            num_buckets,
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, using partition pruning to read only their buckets."""
        bucket_ids = [
            str(row[0])
            for row in keys_df.selectExpr(_bucket_id_sql(self.key, self.buckets))
            .distinct()
            .collect()
        ]
        candidates_df = self.rows.filter(
            f"bucket IN ({', '.join(bucket_ids) or 'NULL'})"
        ).drop("bucket")
        return filter_by_increment_keys(candidates_df, keys_df, self.key)


def _bucket_id_sql(key: str, num_buckets: int) -> str:
    return f"int(pmod(xxhash64({key}), {num_buckets}))"


def _compute_table_fingerprint(df: DataFrame) -> str:
    """Return a hash that changes when the query plan or its input files change."""
    normalized_plan = re.sub(
        r"#\d+", "", df._jdf.queryExecution().analyzed().toString()
    )
    input_files = sorted(df.inputFiles())
    # Spark generates new file names on every write, so only a single-file input can be overwritten in place.
    content_fingerprint = (
        files.compute_fingerprint(df.sparkSession, unquote(input_files[0]))
        if input_files
        else df.semanticHash()
    )
    return hashlib.sha256(
        repr((normalized_plan, input_files, content_fingerprint)).encode()
    ).hexdigest()[:16]
