"""Word shingle sets, with each set's shingles ranked by ascending document frequency across the corpus.

Documents are hash-partitioned into blocks of a few megabytes, and shingles into the same number of
buckets. Each block sends each bucket one packed row of local shingle counts and receives one packed
row of corpus-wide counts. This shuffles about five bytes per shingle and limits skew: even a shingle
that occurs in every document reaches its bucket only once per block.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.llm.words import (
    NON_SPACE,
    ngram_hashes,
    run_start_mask,
    split_words,
    text_slices,
)
from outcomelens.operators.joins import build_hot_key_condition

BITMAP_WORDS = 8
_MIN_BLOCK_BYTES = 4 << 20
_MAX_BLOCK_BYTES = 64 << 20
# A packed row should cover at least this much text, or the row overhead outweighs the payload.
_PACKED_TEXT_BYTES = 100
_HOT_KEY_ROWS = 1_000
_ROW_BYTES = 64
# Corpus-wide counts are quantized to one byte, on a log scale with this many steps per doubling.
_RANKS_PER_DOUBLING = 4
_HALF_BITS = np.uint64(32)
_PROFILE_TYPE = "struct<unshared:long,scan_cost:double,prefix:array<long>,bitmap:array<long>,shingles:array<long>>"
_PROFILE_ARROW_TYPE = pa.struct(
    {"unshared": pa.int64(), "scan_cost": pa.float64()}
    | dict.fromkeys(("prefix", "bitmap", "shingles"), pa.list_(pa.int64()))
)


def build_shingle_profiles(
    documents: DataFrame, width: int, threshold: Fraction, block_bytes: int | None
) -> DataFrame:
    """Return one row per doc_id with n_rows, n_shingles, and its shingle set's ``digest`` and ``profile``.

    The digest is null if too many shingles are unique to the document for any other set to reach the
    threshold. Otherwise, at least the lowest doc_id of each digest has a profile:

    - ``shingles``: the shingle hashes, of which ``unshared`` occur in no other document;
    - ``prefix``: the rarest shared shingles, enough that any similar set has two of them in its own prefix;
    - ``scan_cost``: the estimated number of other documents containing those shingles;
    - ``bitmap``: hash bucket parities; their Hamming distance is at most the size of the sets' symmetric difference.
    """
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id)", "coalesce(string(text), '') AS text"
    )
    total_bytes = (
        texts.selectExpr(f"sum(octet_length(text) + {_ROW_BYTES})").first()[0] or 0
    )
    block_bytes = block_bytes or choose_block_bytes(total_bytes)
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = with_columns(
        _preaggregate_hot_keys(texts, num_blocks),
        block=f"pmod(xxhash64(doc_id), {num_blocks})",
    ).groupBy("block")

    def count_block_shingles(block: pa.Table) -> pa.Table:
        hashes, _ = _shingle_sets(_deduplicate_by_id(block)["text"], width)
        keys, counts = np.unique(
            _build_count_keys(hashes, num_blocks), return_counts=True
        )
        bucket_starts = np.flatnonzero(run_start_mask(keys >> _HALF_BITS))
        return pa.table(
            {
                "bucket": (keys[bucket_starts] >> _HALF_BITS).view(np.int64),
                "block": np.full(len(bucket_starts), block["block"][0].as_py()),
                "keys": _pack_binary_rows(keys.astype(np.uint32), bucket_starts),
                "counts": _pack_binary_rows(counts.astype(np.uint32), bucket_starts),
            }
        )

    def build_block_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _deduplicate_by_id(block)
        hashes, bounds = _shingle_sets(rows["text"], width)
        # Once sorted by bucket, the responses align with the block's sorted keys.
        _, key_indices = np.unique(
            _build_count_keys(hashes, num_blocks), return_inverse=True
        )
        ranks = _unpack_binary_rows(responses.sort_by("bucket")["ranks"], np.uint8)[
            key_indices
        ]
        digests, profiles = _build_profile_arrays(hashes, ranks, bounds, threshold)
        profile_columns = {
            "n_shingles": np.diff(bounds),
            "digest": digests,
            "profile": profiles,
        }
        return pa.table(
            {"doc_id": rows["doc_id"], "n_rows": rows["n_rows"], **profile_columns}
        )

    requests = blocks.applyInArrow(
        count_block_shingles, "bucket long, block long, keys binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _rank_bucket, "bucket long, block long, ranks binary"
    )
    schema = f"doc_id long, n_rows long, n_shingles long, digest binary, profile {_PROFILE_TYPE}"
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        build_block_profiles, schema
    )


def choose_block_bytes(total_bytes: int) -> int:
    """Scale the block size with the square root of the corpus size, since every block writes to every bucket."""
    return min(
        max(math.isqrt(_PACKED_TEXT_BYTES * total_bytes), _MIN_BLOCK_BYTES),
        _MAX_BLOCK_BYTES,
    )


def _preaggregate_hot_keys(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Collapse each doc_id that would overflow its block into one row, and add the input row count as ``n_rows``."""
    unaggregated = with_columns(texts, n_rows="1L")
    is_hot = build_hot_key_condition(texts, "doc_id", num_blocks, _HOT_KEY_ROWS)
    if is_hot is None:
        return unaggregated
    aggregated = aggregate(
        texts.filter(is_hot), ["doc_id"], text="min(text)", n_rows="count(*)"
    )
    return unaggregated.filter(f"NOT {is_hot}").unionByName(aggregated)


def _deduplicate_by_id(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    group_starts = np.flatnonzero(run_start_mask(sorted_block["doc_id"].to_numpy()))
    n_rows = np.add.reduceat(sorted_block["n_rows"].to_numpy(), group_starts)
    return (
        sorted_block.select(["doc_id", "text"])
        .take(group_starts)
        .append_column("n_rows", pa.array(n_rows))
    )


def _shingle_sets(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    texts, shingle_sets = column.combine_chunks(), []
    for text_slice in text_slices(texts):
        words = split_words(texts[text_slice], NON_SPACE)
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        ngrams = ngram_hashes(hashes, width)
        for start, end in zip(bounds, bounds[1:]):
            if end - start < width:
                shingle_sets.append(ngram_hashes(hashes[start:end], end - start)[:1])
            else:
                shingles = np.sort(ngrams[start : end - width + 1])
                shingle_sets.append(shingles[run_start_mask(shingles)])
    return np.concatenate(shingle_sets), np.cumsum([0, *map(len, shingle_sets)])


def _build_count_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys with the bucket in the high 32 bits and the truncated hash in the low 32 bits.

    Colliding shingles are counted together. This overestimates their frequency but never drops a similar pair.
    """
    bucket = (hashes >> _HALF_BITS) * np.uint64(num_buckets) >> _HALF_BITS
    return bucket << _HALF_BITS | hashes.astype(np.uint32)


def _rank_bucket(requests: pa.Table) -> pa.Table:
    """Return the frequency ranks of each block's keys; rank 0 means the shingle occurs in only one document."""
    _, key_indices = np.unique(
        _unpack_binary_rows(requests["keys"], np.uint32), return_inverse=True
    )
    totals = np.bincount(
        key_indices, _unpack_binary_rows(requests["counts"], np.uint32)
    )
    ranks = np.rint(_RANKS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)[key_indices]
    lengths = (
        pc.binary_length(requests["keys"]).to_numpy() // np.dtype(np.uint32).itemsize
    )
    packed_ranks = _pack_binary_rows(ranks, np.cumsum(lengths) - lengths)
    return requests.select(["bucket", "block"]).append_column("ranks", packed_ranks)


def _build_profile_arrays(
    hashes: np.ndarray, ranks: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> tuple[pa.Array, ...]:
    sizes = np.diff(bounds)
    num_shared = np.diff(np.searchsorted(np.flatnonzero(ranks), bounds))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    digests = [None] * len(sizes)
    profiles = [None] * len(sizes)
    seen = set()
    for row in np.flatnonzero((sizes > 0) & (num_shared >= min_overlap)):
        shingles = hashes[bounds[row] : bounds[row + 1]]
        row_ranks = ranks[bounds[row] : bounds[row + 1]]
        digests[row] = hashlib.blake2b(shingles, digest_size=16).digest()
        if digests[row] in seen:
            continue
        seen.add(digests[row])
        num_unshared = sizes[row] - num_shared[row]
        prefix_indices = np.argsort(row_ranks, kind="stable")[
            num_unshared : sizes[row] - min_overlap[row] + 2
        ]
        parities = (
            np.bincount(
                shingles.view(np.int64) % (64 * BITMAP_WORDS),
                minlength=64 * BITMAP_WORDS,
            )
            % 2
        )
        profiles[row] = {
            "unshared": num_unshared,
            "scan_cost": (
                np.exp2(row_ranks[prefix_indices] / _RANKS_PER_DOUBLING) - 1
            ).sum(),
            "prefix": shingles[prefix_indices].view(np.int64),
            "bitmap": np.packbits(parities).view(np.int64),
            "shingles": shingles.view(np.int64),
        }
    return pa.array(digests, pa.binary()), pa.array(profiles, _PROFILE_ARROW_TYPE)


def _pack_binary_rows(values: np.ndarray, row_starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array, starting a new row at each index in ``row_starts``."""
    offsets = (np.append(row_starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack_binary_rows(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy()), dtype)
