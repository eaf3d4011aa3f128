"""Skew-resistant left joins against lookup tables with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit, xxhash64

from outcomelens.functions.sql import constant, identifier, with_columns
from outcomelens.schema import get_row_key
from outcomelens.sources.tables import create_small_dataframe

# A key-value lookup with unique string keys: a mapping or a two-column DataFrame.
Lookup = Mapping[str, object] | DataFrame

# Spark scans map literals linearly, so larger lookups use a join.
MAX_INLINE_ENTRIES = 256
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 2_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Spark's Bloom filter has a false positive rate of about 2% at 8 bits per key. Below 4, most non-matching keys pass.
_BLOOM_BITS_PER_KEY = 8
_MIN_BLOOM_BITS_PER_KEY = 4


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str] = (),
    like: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join a lookup of any size, salting hot keys to distribute their rows across tasks.

    Hot keys are detected by sampling, and only their lookup rows are replicated. Sampling affects
    only partitioning, so the result equals a plain left join. ``spread_by`` lists the SQL expressions
    hashed into the salt; they should vary within a key and default to the table's id columns.
    ``like`` is a cheaper-to-scan table with the same keys, sampled instead of ``facts``.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_source = facts if like is None else like
    is_hot = (
        None
        if sample_source.isStreaming
        else build_hot_key_condition(sample_source, key, num_partitions, hot_key_rows)
    )
    if is_hot is None:
        return facts.join(lookup, key, "left")
    num_salts = f"IF({is_hot}, {4 * num_partitions}, 1)"
    salted = with_columns(
        facts,
        _salt=f"int(pmod(xxhash64({', '.join(spread_by or get_row_key(facts))}), {num_salts}))",
    )
    replicated = with_columns(lookup, _salt=f"explode(sequence(0, {num_salts} - 1))")
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def join_broadcast_or_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str] = (),
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a materialized, usually small lookup: broadcast it if it fits, otherwise use a salted join."""
    if fits_broadcast(lookup, max_rows):
        return facts.join(broadcast(lookup), key, "left")
    return join_salted(facts, lookup, key, spread_by=spread_by)


def filter_by_increment_keys(
    existing: DataFrame, increment: DataFrame, key: str
) -> DataFrame:
    """Semi-join a large one-row-per-key table to the keys of an increment, such as a micro-batch.

    If the increment's keys are small enough to broadcast, the large table is scanned without a shuffle.
    """
    keys = increment.select(key)
    return existing.join(
        broadcast(keys) if fits_broadcast(keys) else keys.distinct(), key, "left_semi"
    )


def apply_bloom_filter(
    table: DataFrame, keys: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Keep rows whose key is among the ``num_keys`` rows of ``keys``, plus a few false positives.

    This prefilters a table before an exact join without shuffling it. Tasks receive only a Bloom filter,
    whose size the session caps (8 MB by default). If there are too many keys to fit, all rows are returned.
    """
    spark = table.sparkSession
    max_bits = int(spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.maxNumBits"))
    key_types_match = table.schema[key].dataType == keys.schema[key].dataType
    if not key_types_match or num_keys * _MIN_BLOOM_BITS_PER_KEY > max_bits:
        return table
    key_hash = xxhash64(key)
    num_items = lit(max(num_keys, 1)).cast("bigint")
    bloom = _call_catalyst_expression(
        spark,
        "aggregate.BloomFilterAggregate",
        key_hash,
        num_items,
        num_items * _BLOOM_BITS_PER_KEY,
    )
    return table.filter(
        _call_catalyst_expression(
            spark, "BloomFilterMightContain", keys.select(bloom).scalar(), key_hash
        )
    )


def fits_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check row count and uncompressed size against the broadcast limits; file sizes can greatly understate both."""
    row_count, text_bytes = table.selectExpr(
        "count(*)", "coalesce(sum(octet_length(string(struct(*)))), 0)"
    ).first()
    return row_count <= max_rows and text_bytes <= MAX_BROADCAST_BYTES


def as_lookup(table: DataFrame) -> Lookup:
    """Collect a two-column table into a mapping if it is small enough to inline; otherwise return it unchanged."""
    rows = table.take(MAX_INLINE_ENTRIES + 1)
    return dict(rows) if len(rows) <= MAX_INLINE_ENTRIES else table


def with_lookup(
    table: DataFrame, name: str, key: str, lookup: Lookup, value_type: str
) -> DataFrame:
    """Add column ``name`` with the lookup value for the SQL expression ``key``, or null if there is no match."""
    if isinstance(lookup, Mapping):
        if len(lookup) <= MAX_INLINE_ENTRIES:
            map_literal = constant(dict(lookup), f"map<string, {value_type}>")
            return with_columns(
                table, **{name: f"try_element_at({map_literal}, {key})"}
            )
        lookup = create_small_dataframe(
            table.sparkSession, lookup.items(), f"key string, value {value_type}"
        )
    joined = join_broadcast_or_salted(
        with_columns(table, _key=key), lookup.toDF("_key", "_value"), "_key"
    )
    return with_columns(joined, **{name: f"CAST(_value AS {value_type})"}).drop(
        "_key", "_value"
    )


def build_hot_key_condition(
    facts: DataFrame, key: str, num_partitions: int, hot_key_rows: int = HOT_KEY_ROWS
) -> str | None:
    """Build a SQL predicate matching hot keys, which may include null, or return None if there are none.

    A key is hot if its estimated row count reaches both ``hot_key_rows`` and half an average partition.
    Only the ``MAX_HOT_KEYS`` most frequent keys are matched; the rest are too small to cause significant skew.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    sampled = facts.sample(fraction, seed=0).selectExpr(
        f"xxhash64({identifier(key)}) AS key_hash"
    )
    frequent_keys = (
        sampled.rollup("key_hash").count().filter(f"count >= {hot_key_rows * fraction}")
    )
    counts = dict(frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    sample_size = counts.pop(None, 0)
    hot_hashes = [
        str(key_hash)
        for key_hash, count in counts.items()
        if 2 * num_partitions * count >= sample_size
    ]
    return (
        f"xxhash64({identifier(key)}) IN ({', '.join(hot_hashes)})"
        if hot_hashes
        else None
    )


def _call_catalyst_expression(
    spark: SparkSession, name: str, *arguments: Column
) -> Column:
    """Build a Column from an internal Catalyst expression that neither SQL nor PySpark exposes."""
    sql = spark._jvm.org.apache.spark.sql
    expression = getattr(sql.catalyst.expressions, name)(
        *(spark._jsparkSession.expression(a._jc) for a in arguments)
    )
    return Column(sql.classic.ExpressionUtils.column(expression))
