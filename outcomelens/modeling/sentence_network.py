"""Running an exported sentence network on whole texts, inside a task. The module travels with the tasks."""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SIZE = 32


@dataclass(frozen=True)
class SentenceNetwork:
    """A tokenizer and a function from padded token ids to one output state per token.

    Called with texts, it returns the sum of each text's states. A text longer than the network's
    window is run window by window, so all of it counts.
    """

    tokenizer: Any
    run: Callable[[Mapping[str, np.ndarray]], np.ndarray]
    dimensions: int
    window_tokens: int

    @classmethod
    def from_onnx(
        cls,
        model: bytes | str,
        tokenizer_json: bytes | str,
        dimensions: int,
        window_tokens: int,
        threads: int,
    ) -> "SentenceNetwork":
        """Load an ONNX export from its files' contents or URIs. Only this needs ``onnxruntime`` and ``tokenizers``."""
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = threads
        session = onnxruntime.InferenceSession(
            _read_file_bytes(model), options, providers=["CPUExecutionProvider"]
        )
        tokenizer = Tokenizer.from_str(_read_file_bytes(tokenizer_json).decode())
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def run(inputs: Mapping[str, np.ndarray]) -> np.ndarray:
            return session.run(
                None,
                {wanted.name: inputs[wanted.name] for wanted in session.get_inputs()},
            )[0]

        return cls(tokenizer, run, dimensions, window_tokens)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        sums = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(windows), BATCH_SIZE):
            rows, id_lists = zip(*windows[start : start + BATCH_SIZE])
            lengths = np.array([len(ids) for ids in id_lists])
            mask = np.arange(lengths.max()) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(id_lists)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            np.add.at(
                sums,
                list(rows),
                (self.run(inputs) * mask[:, :, None]).sum(axis=1, dtype=float),
            )
        return sums

    def _windows(self, text: str) -> list[list[int]]:
        whole = self.tokenizer.encode(text, add_special_tokens=False)
        # The tokens past the first window move to ``overflowing``; none is lost.
        whole.truncate(
            self.window_tokens - self.tokenizer.num_special_tokens_to_add(False)
        )
        framed = self.tokenizer.post_process(whole)
        return [window.ids for window in (framed, *framed.overflowing) if window.ids]


def _read_file_bytes(file: bytes | str) -> bytes:
    if isinstance(file, bytes):
        return file
    system, path = FileSystem.from_uri(file)
    with system.open_input_stream(path) as stream:
        return stream.read()
