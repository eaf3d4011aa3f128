"""Encoders that convert text of any length to an L2-normalised embedding."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from outcomelens.functions.kernels import (
    sum_rows_by_group,
    to_lists,
    to_matrix,
    normalize_rows,
)
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.functions.text import tokens
from outcomelens.functions.vectors import l2_norm, fill_missing_elements
from outcomelens.modeling.sentence_network import BATCH_SIZE, SentenceNetwork
from outcomelens.operators.joins import join_salted
from outcomelens.schema import VECTOR_COLUMN, VECTOR_DIMENSIONS, get_row_key
from outcomelens.sources import files
from outcomelens.sources.tables import read_table

MAX_BROADCAST_VALUES = 40_000_000
MAX_BROADCAST_FILE_BYTES = 256 * 1024**2


class TextEncoder(Protocol):
    """Encoder interface used by the encoding and scoring jobs."""

    name: str
    dimensions: int

    def encode(
        self, table: DataFrame, text: str, element_type: str = "float"
    ) -> DataFrame:
        """Add ``embedding``, an array of 'float' or 'double', for the SQL expression ``text``."""


@dataclass(frozen=True)
class TokenTableEncoder:
    """Encodes text as the L2-normalised sum of its token embeddings; also adds ``known_tokens``.

    An embedding table with at most ``max_broadcast_values`` elements is broadcast, so texts are encoded
    without a shuffle. A larger table is joined to the per-text token counts.
    """

    name: str
    token_vectors: DataFrame
    dimensions: int = VECTOR_DIMENSIONS
    max_broadcast_values: int = MAX_BROADCAST_VALUES

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, dimensions: int = VECTOR_DIMENSIONS
    ) -> "TokenTableEncoder":
        """Load the encoder from a table with ``token`` and ``embedding`` columns."""
        files.require_exists(spark, location, "text encoder")
        return cls(
            str(location),
            read_table(spark, location, ("token", VECTOR_COLUMN)),
            dimensions,
        )

    def encode(
        self, table: DataFrame, text: str, element_type: str = "float"
    ) -> DataFrame:
        """Add ``known_tokens`` and ``embedding``. Text with no in-vocabulary tokens gets the zero vector."""
        vector_expr = fill_missing_elements(
            f"CAST({VECTOR_COLUMN} AS array<float>)", self.dimensions
        )
        vocab_df = self.token_vectors.selectExpr(
            "token", f"{vector_expr} AS token_vector"
        )
        max_tokens = self.max_broadcast_values // self.dimensions
        collected_vocab = vocab_df.limit(max_tokens + 1).toArrow()
        if len(collected_vocab) <= max_tokens:
            return self._encode_in_place(table, text, element_type, collected_vocab)
        return self._encode_by_join(table, text, element_type, vocab_df)

    def _encode_in_place(
        self, table: DataFrame, text: str, element_type: str, vocab: pa.Table
    ) -> DataFrame:
        matrix = to_matrix(vocab["token_vector"].combine_chunks(), self.dimensions)
        broadcast_vocab = table.sparkSession.sparkContext.broadcast(
            (vocab["token"].combine_chunks(), matrix)
        )
        dtype = _to_numpy_dtype(element_type)

        def lookup_tokens(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
            """Return the text index and vocabulary index of each in-vocabulary token occurrence."""
            ids = (
                pc.index_in(words.flatten(), broadcast_vocab.value[0])
                .fill_null(-1)
                .to_numpy()
            )
            return (
                np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())[
                    ids >= 0
                ],
                ids[ids >= 0],
            )

        @arrow_udf("int")
        def count_known(words: pa.Array) -> pa.Array:
            return pa.array(
                np.bincount(lookup_tokens(words)[0], minlength=len(words)), pa.int32()
            )

        # Use a separate UDF so Spark can chain it with embedding scoring in the same Python worker.
        @arrow_udf(f"array<{element_type}>")
        def pool_tokens(words: pa.Array) -> pa.Array:
            return to_lists(
                normalize_rows(
                    sum_rows_by_group(
                        broadcast_vocab.value[1], *lookup_tokens(words), len(words)
                    )
                ).astype(dtype)
            )

        words = expr(tokens(text))
        return table.withColumns(
            {"known_tokens": count_known(words), VECTOR_COLUMN: pool_tokens(words)}
        )

    def _encode_by_join(
        self, table: DataFrame, text: str, element_type: str, vocab_df: DataFrame
    ) -> DataFrame:
        key_cols = get_row_key(table)
        counts_df = aggregate(
            table.selectExpr(*key_cols, f"explode({tokens(text)}) AS token"),
            [*key_cols, "token"],
            uses="count(*)",
        )
        matched_df = join_salted(counts_df, vocab_df, "token").filter(
            "token_vector IS NOT NULL"
        )
        vector_sum = Summarizer.sum(
            array_to_vector(col("token_vector")), col("uses").cast("double")
        )
        sums_df = matched_df.groupBy(*key_cols).agg(
            F.sum("uses").alias("known_tokens"),
            vector_to_array(vector_sum).alias(VECTOR_COLUMN),
        )
        normalized_expr = f"transform({VECTOR_COLUMN}, element -> {element_type}(IF(length > 0, element / length, 0)))"
        vectors_df = with_columns(
            with_columns(sums_df, length=l2_norm(VECTOR_COLUMN)),
            **{VECTOR_COLUMN: normalized_expr},
        ).drop("length")
        return with_columns(
            table.drop(VECTOR_COLUMN, "known_tokens").join(
                vectors_df, key_cols, "left"
            ),
            known_tokens="int(coalesce(known_tokens, 0))",
            **{
                VECTOR_COLUMN: f"coalesce({VECTOR_COLUMN}, array_repeat({element_type}(0), {self.dimensions}))"
            },
        )


@dataclass(frozen=True)
class NeuralEncoder:
    """Wraps a sentence embedding model, loaded once per task and run on batches of similar-length texts.

    ``load_model`` runs on the executors and returns a function that maps a list of texts to a matrix
    with one row per text.
    """

    name: str
    load_model: Callable[[], Callable[[list[str]], np.ndarray]]
    dimensions: int = VECTOR_DIMENSIONS
    batch_size: int = BATCH_SIZE

    def encode(
        self, table: DataFrame, text: str, element_type: str = "float"
    ) -> DataFrame:
        """Add ``embedding``. Texts are deduplicated within each Arrow batch before encoding."""
        load_model = self.load_model
        dimensions = self.dimensions
        batch_size = self.batch_size
        dtype = _to_numpy_dtype(element_type)

        @arrow_udf(f"array<{element_type}>")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for batch in batches:
                encoded = batch.dictionary_encode()
                sorted_indices = pc.sort_indices(
                    pc.binary_length(encoded.dictionary)
                ).to_numpy()
                vectors = np.empty((len(sorted_indices), dimensions))
                for start in range(0, len(sorted_indices), batch_size):
                    batch_indices = sorted_indices[start : start + batch_size]
                    vectors[batch_indices] = model(
                        encoded.dictionary.take(batch_indices).to_pylist()
                    )
                yield to_lists(
                    normalize_rows(vectors).astype(dtype)[encoded.indices.to_numpy()]
                )

        return table.withColumn(VECTOR_COLUMN, run_model(expr(f"coalesce({text}, '')")))


def load_onnx_encoder(
    spark: SparkSession,
    folder: str,
    dimensions: int = VECTOR_DIMENSIONS,
    window_tokens: int = 256,
) -> NeuralEncoder:
    """A pretrained sentence encoder exported as ``model.onnx`` and ``tokenizer.json``, with mean pooling."""
    model_files = [
        _resolve_model_file(spark, folder, name)
        for name in ("model.onnx", "tokenizer.json")
    ]
    broadcast_files = spark.sparkContext.broadcast(model_files)
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    return NeuralEncoder(
        str(folder),
        lambda: SentenceNetwork.from_onnx(
            *broadcast_files.value, dimensions, window_tokens, threads
        ),
        dimensions,
    )


def load_encoder(
    spark: SparkSession, location: str, dimensions: int = VECTOR_DIMENSIONS
) -> TextEncoder:
    """Load an ONNX encoder if ``location`` contains ``model.onnx``, otherwise a token table encoder."""
    if files.exists(spark, files.join(location, "model.onnx")):
        return load_onnx_encoder(spark, location, dimensions)
    return TokenTableEncoder.load(spark, location, dimensions)


def _resolve_model_file(spark: SparkSession, folder: str, name: str) -> bytes | str:
    """Return the file's contents if small enough to broadcast, otherwise its URI for the executors to read."""
    location = files.join(folder, name)
    files.require_exists(spark, location, "encoder file")
    if files.get_file_size(spark, location) > MAX_BROADCAST_FILE_BYTES:
        return next(files.matching(spark, location))
    return bytes(spark.read.format("binaryFile").load(location).first().content)


def _to_numpy_dtype(element_type: str) -> type:
    return {"float": np.float32, "double": np.float64}[element_type]
