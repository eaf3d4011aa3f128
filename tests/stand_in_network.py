"""A stub single-layer ONNX model and tokenizer for testing sentence encoder loading and inference."""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

_FLOAT, _INT64 = 1, 7


def export_stub_model(token_vectors: Mapping[str, np.ndarray], model_dir: Path) -> None:
    """Write a tokenizer and a model whose hidden state is the tanh of each token's vector (zero if unknown)."""
    vocab = {
        token: token_id for token_id, token in enumerate(["[UNK]", *token_vectors])
    }
    tokenizer = Tokenizer(models.WordLevel(vocab, "[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("[^a-z0-9]+"), "removed")
    weights = np.insert(np.array(list(token_vectors.values()), "<f4"), 0, 0, axis=0)
    (model_dir / "tokenizer.json").write_text(tokenizer.to_str())
    (model_dir / "model.onnx").write_bytes(_build_lookup_tanh_model(weights))


def _build_lookup_tanh_model(weights: np.ndarray) -> bytes:
    """Serialize the ONNX model ``tanh(weights[input_ids])`` manually, since the onnx package is not installed."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "looked_up"), (4, "Gather")
            ),
        ),
        (1, _encode_message((1, "looked_up"), (2, "last_hidden_state"), (4, "Tanh"))),
        (2, "stand_in"),
        (
            5,
            _encode_message(
                *((1, size) for size in weights.shape),
                (2, _FLOAT),
                (8, "weights"),
                (9, weights.tobytes())
            ),
        ),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("last_hidden_state", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(content))
                + content
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
