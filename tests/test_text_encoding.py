"""Tests for text concatenation, encoders and vector columns. All texts are synthetic."""

import json
import math
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from outcomelens.errors import MissingColumnsError, MissingInputError
from outcomelens.modeling import encoders
from outcomelens.modeling.encoders import NeuralEncoder, TokenTableEncoder, load_encoder
from outcomelens.modeling.sentence_network import SentenceNetwork
from outcomelens.modeling.stages import TextConcatenator
from outcomelens.operators.vectors import assemble_vector
from outcomelens.plans.encoding import attach_vectors, encode_companies
from outcomelens.sources.tables import create_small_dataframe
from tests.stand_in_network import export_stub_model
from tests.support import collect_by_key, get_physical_plan

VECTORS_SCHEMA = "profile_id bigint, embedding array<float>"


def make_descriptions_df(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "profile_id bigint, description string"
    )


def test_text_concatenator_round_trips_in_pipeline_and_treats_missing_columns_as_empty(
    spark, output
):
    df = create_small_dataframe(
        spark, [(" a ", None, "b\n")], "first string, second string, third string"
    )
    stage = TextConcatenator(
        inputCols=["first", "second", "absent", "third"],
        outputCol="text",
        collapse=False,
        skipNulls=True,
    )
    Pipeline(stages=[stage]).fit(df).save(output)
    assert PipelineModel.load(output).transform(df).first().text == "a   b"


@pytest.mark.parametrize("broadcast_limit", [1_000, 2])
def test_token_pooling_matches_for_broadcast_and_join_lookups(
    spark, broadcast_limit, capsys
):
    vocabulary = [("up", [3.0, math.nan]), ("right", [0.0, 1.0, 9.0]), ("down", [-3.0])]
    encoder = TokenTableEncoder(
        "test",
        create_small_dataframe(
            spark, vocabulary, "token string, embedding array<float>"
        ),
        2,
        broadcast_limit,
    )
    cases = {
        "Up, RIGHT right;right\nright é": (5, [0.6, 0.8]),
        "filler " * 30_000 + "down": (1, [-1, 0]),
        "up down": (2, [0, 0]),
        "upright": (0, [0, 0]),
        None: (0, [0, 0]),
    }
    encoded_df = encoder.encode(make_descriptions_df(spark, cases), "description")
    assert ("Join" in get_physical_plan(encoded_df, capsys)) == (broadcast_limit == 2)
    assert collect_by_key(encoded_df, "profile_id", "known_tokens", "embedding") == {
        i: (known_tokens, pytest.approx(vector))
        for i, (known_tokens, vector) in enumerate(cases.values())
    }


def test_neural_encoder_accepts_custom_sentence_model(spark, stored, output):
    def load_model():
        def count_letters(texts):
            assert len(texts) <= 2
            return np.array([[text.count("a"), text.count("b")] for text in texts])

        return count_letters

    input_path = stored(
        make_descriptions_df(
            spark, ["aaabbbb", None, "b", "aaabbbb", "a" * 50_000, "bb"]
        ).coalesce(1)
    )
    encoder = NeuralEncoder("letters", load_model, dimensions=2, batch_size=2)
    for _ in range(2):
        result = encode_companies(
            spark, input_path, output, encoder, text_columns=["description"]
        )
    expected = [[0.6, 0.8], [0, 0], [0, 1], [0.6, 0.8], [1, 0], [0, 1]]
    assert collect_by_key(result.table, "profile_id", "embedding") == dict(
        enumerate(map(pytest.approx, expected))
    )
    assert json.loads(Path(output, "metadata.json").read_text()) == {
        "encoder": "letters",
        "rows": 6,
        "dimensions": 2,
        "text_columns": ["description"],
        "output": f"{output}/companies",
    }


def test_long_text_is_chunked_without_truncation_and_padding_is_ignored():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[UNK]": 0, "[CLS]": 1, "a": 2, "z": 3}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )

    def one_hot_encode(inputs):
        assert inputs["input_ids"].shape[1] <= 4
        return np.eye(4)[inputs["input_ids"]]

    network = SentenceNetwork(tokenizer, one_hot_encode, dimensions=4, window_tokens=4)
    assert network(["a " * 300 + "z", "z", ""]).tolist() == [
        [0, 101, 300, 1],
        [0, 1, 0, 1],
        [0, 1, 0, 0],
    ]


def test_missing_encoder_raises_descriptive_error(spark, output):
    with pytest.raises(MissingInputError, match="text encoder"):
        load_encoder(spark, output)


def test_attach_vectors_classifies_vectors_and_separates_orphans(spark, stored, output):
    vector_rows = [
        (1, None),
        (2, [1.0, 0.0, 0.0]),
        (3, [math.inf, 1.0]),
        (4, [0.0, -0.0]),
        (5, [3.0, 4.0]),
        (9, [1.0, 0.0]),
    ]
    input_path = stored(make_descriptions_df(spark, "abcdef"))
    vectors_path = stored(create_small_dataframe(spark, vector_rows, VECTORS_SCHEMA))
    result = attach_vectors(spark, input_path, vectors_path, output, dimensions=2)
    assert collect_by_key(
        result.table, "profile_id", "vector_state", "vector_length"
    ) == {
        0: ("absent", 0),
        1: ("absent", 0),
        2: ("wrong_length", 1),
        3: ("damaged", 1),
        4: ("zero", 0),
        5: ("ok", 5),
        9: ("orphan", 1),
    }
    assert (
        spark.read.parquet(result.report["output"]).count()
        == result.report["rows"]
        == 6
    )


def test_assemble_vector_orders_columns_by_numeric_suffix(spark):
    wide_df = create_small_dataframe(
        spark,
        [(10.0, math.nan, 2.0, "kept")],
        "emb_10 double, emb_1 float, emb_2 float, emb_note string",
    )
    assert assemble_vector(wide_df).first().asDict() == {
        "emb_note": "kept",
        "embedding": [0, 2, 10],
        "filled_count": 1,
    }
    with pytest.raises(MissingColumnsError, match="vec_"):
        assemble_vector(wide_df, "vec_")


@pytest.mark.parametrize("max_broadcast_bytes", [0, encoders.MAX_BROADCAST_FILE_BYTES])
def test_onnx_encoder_encodes_full_texts_regardless_of_broadcast_limit(
    spark, rough, tmp_path, output, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(encoders, "MAX_BROADCAST_FILE_BYTES", max_broadcast_bytes)
    token_rows = rough.table("token_vectors").collect()
    vectors = {
        token: np.nan_to_num(np.array(vector, float), posinf=0, neginf=0)
        for token, vector in token_rows
    }
    export_stub_model(vectors, tmp_path)
    encoded_df = encode_companies(
        spark,
        rough.path("startup_profiles"),
        output,
        load_encoder(spark, str(tmp_path)),
    ).table
    assert encoded_df.count() == rough.profiles().count()
    hidden_states = {token: np.tanh(vector) for token, vector in vectors.items()}
    for text, embedding in encoded_df.select("combined_text", "embedding").collect():
        total = sum(
            (
                hidden_states.get(word, 0)
                for word in re.findall("[a-z0-9]+", text.lower())
            ),
            np.zeros(384),
        )
        np.testing.assert_allclose(
            embedding, total / (np.linalg.norm(total) or 1), atol=1e-5
        )
