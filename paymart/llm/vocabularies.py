"""Load public tokenizer files for per-word encoding and token counting."""

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKEN_IDS = pa.list_(pa.int32())

_JOINED_WORDS = 64

# SentencePiece's whitespace marker.
_SPACE_MARK = "\u2581"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass
class Vocabulary:
    """The raw contents of a tokenizer file, serialized in the task closure and parsed once per task."""

    content: bytes

    @classmethod
    def read(cls, path: str):
        """Load the file at `path`."""
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def for_tasks(self, spark: SparkSession) -> "Vocabulary":
        """Return the vocabulary in a form suitable for distributing to many Spark tasks."""
        return self

    def encode(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word."""
        raise NotImplementedError

    def byte_flags(self) -> list[bool]:
        """Return whether each id is a byte-fallback token, i.e. a raw byte of an out-of-vocabulary character."""
        raise NotImplementedError


class ByteRanks(Vocabulary):
    """A byte-level BPE vocabulary loaded from a tiktoken rank file."""

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token bytes to token id."""
        entries = map(bytes.split, self.content.strip().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """Lookup table of token bytes indexed by id, with nulls for unassigned ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    @cached_property
    def _merge(self) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "words", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    def encode(self, words: list[str]) -> list[list[int]]:
        return list(map(self._merge, words))

    def byte_flags(self) -> list[bool]:
        return [
            token is not None and len(token) == 1 and not token.isascii()
            for token in self.token_bytes.to_pylist()
        ]


class SentencePieces(Vocabulary):
    """A SentencePiece model."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._model.encode(words, num_threads=1)

    def byte_flags(self) -> list[bool]:
        return [self._model.is_byte(piece_id) for piece_id in range(len(self._model))]

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return list(map(len, self.encode(texts)))

    def can_be_cut(self, boundary: re.Pattern, sample: str) -> bool:
        """Check that no piece spans `boundary` and that splitting `sample` on it preserves the token ids."""
        piece_ids = (
            piece_id
            for piece_id in range(len(self._model))
            if not self._model.is_byte(piece_id)
        )
        pieces = (
            self._model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in piece_ids
        )
        expected_ids, *chunk_ids = self.encode([sample, *boundary.split(sample)])
        return expected_ids == list(chain(*chunk_ids)) and not any(
            boundary.search(f"{piece}a") for piece in pieces
        )


class TokenizerFile(Vocabulary):
    """A Hugging Face tokenizers JSON file. Special tokens are never added, but those already in the text are kept."""

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._parsed()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _parsed(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_buffer(self.content)

    def for_tasks(self, spark: SparkSession) -> "TokenizerFile":
        """Broadcast the tokenizer so that each worker parses it once and reuses it across tasks.

        The library leaks a tokenizer's word cache when the tokenizer is garbage collected, so parsing one per task
        would grow worker memory by several megabytes each time.
        """
        return _BroadcastTokenizer(spark.sparkContext.broadcast(self._tokenizer))

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode words in space-joined batches to amortize per-call overhead, then split the ids by word offset."""
        encoded = []
        for batch in batched(words, _JOINED_WORDS):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids, offsets = encoding.ids, encoding.offsets
            space_offsets = accumulate((len(word) + 1 for word in batch), initial=-1)
            encoded += [
                ids[start:end]
                for start, end in pairwise(
                    bisect_left(offsets, (i,)) for i in space_offsets
                )
            ]
        return encoded

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text without materializing ids or offsets as Python objects."""
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def can_be_cut(self, boundary: re.Pattern, sample: str) -> bool:
        """Check that no added token spans `boundary` and that splitting `sample` on it preserves the pre-tokens."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.single_word or boundary.search(f"{token.content}a")
            for token in added_tokens
        ):
            return False
        return self._pre_tokens(sample) == list(
            chain(*map(self._pre_tokens, boundary.split(sample)))
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def id_limit(self) -> int:
        """Return the exclusive upper bound of the token ids."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def drops_white_space(self) -> bool:
        """Check that the tokenizer discards whitespace, so a text's ids are the concatenation of its words' ids."""
        combined, first, second = self._tokenizer.encode_batch(
            [" one \n\ttwo ", "one", "two"], add_special_tokens=False
        )
        return combined.ids == first.ids + second.ids


class _BroadcastTokenizer(TokenizerFile):
    """A `TokenizerFile` backed by a broadcast variable holding the parsed tokenizer."""

    content: Broadcast

    def _parsed(self) -> tokenizers.Tokenizer:
        return self.content.value
