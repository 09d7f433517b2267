"""An encoder for pretrained language models in ONNX format. Requires `onnxruntime` and `tokenizers`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from paymart.retrieval.encoders import DIMENSION, TEXTS_PER_CALL, Encoder
from paymart.retrieval.matrices import unit_rows


@dataclass
class _OnnxModel:
    """A lazily loaded ONNX model. Only its config is serialized; each task loads the files on its first call."""

    model_path: str
    tokenizer_path: str
    prefixes: Mapping[str, str]
    max_tokens: int

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model_path, options, providers=["CPUExecutionProvider"]
        )

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def __call__(self, texts: Sequence[str], mode: str) -> np.ndarray:
        windows = [
            self._windows(self.prefixes.get(mode, "") + text if text.strip() else "")
            for text in texts
        ]
        flattened = [window for text_windows in windows for window in text_windows]
        window_sums = np.concatenate(
            [
                self._token_sums(flattened[start : start + TEXTS_PER_CALL])
                for start in range(0, len(flattened), TEXTS_PER_CALL)
            ]
        )
        text_sums = np.add.reduceat(
            window_sums, np.cumsum([0, *map(len, windows[:-1])])
        )
        return unit_rows(text_sums * np.array([[bool(text.strip())] for text in texts]))

    def _windows(self, text: str) -> list[list[int]]:
        """Tokenize the full text into consecutive windows of at most `max_tokens` ids, including special tokens."""
        tokens = self._tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(
            self.max_tokens - self._tokenizer.num_special_tokens_to_add(False)
        )
        first_window = self._tokenizer.post_process(tokens)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _token_sums(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for window in windows for token in window]
        tensors = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            model_input.name: tensors[model_input.name]
            for model_input in self._session.get_inputs()
        }
        hidden_states = self._session.run(None, inputs)[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1)


def onnx_encoder(
    name: str,
    model_path: str,
    tokenizer_path: str,
    prefixes: Mapping[str, str] | None = None,
    max_tokens: int = 512,
    dimension: int = DIMENSION,
) -> Encoder:
    """Create an encoder that mean-pools a transformer's hidden states. Both paths must be readable on every executor.

    `prefixes` maps each mode (document or query) to the prefix that the model expects. Input is never
    truncated: a text longer than `max_tokens` is encoded in windows and pooled over all its tokens.
    Blank text is encoded as the zero vector, which matches nothing.
    """
    return Encoder(
        name,
        _OnnxModel(model_path, tokenizer_path, dict(prefixes or {}), max_tokens),
        dimension,
    )
