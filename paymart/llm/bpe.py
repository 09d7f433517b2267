"""Byte-level BPE encoding via a global shuffle of distinct words, and decoding via a token-to-bytes lookup table."""

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import numbers
from paymart.llm.corpus import select_text_columns
from paymart.llm.distinct_words import (
    ExplodedWords,
    dictionary_encode_words,
    encode_distinct_words,
    gather_and_flatten,
)
from paymart.llm.vocabularies import ByteRanks
from paymart.llm.words import is_whitespace, string_array, text_bytes, text_slices
from paymart.session import create_local_dataframe

# Pre-tokenization regex of the public byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _split_at_whitespace(texts: pa.ChunkedArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a non-whitespace character. No pre-token spans such a split."""
    data, text_offsets = text_bytes(texts)
    is_space = is_whitespace(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = is_space[2:] & ~is_space[1:-1]
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_split[after_multibyte[np.isin(suffixes, _UNICODE_WHITESPACE_SUFFIXES)]] = False
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return string_array(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, text_offsets)
    )


def explode_pre_tokens(texts: pa.ChunkedArray) -> ExplodedWords:
    """Split texts into pre-tokens, running `SPLIT_PATTERN` only on distinct whitespace-delimited segments."""
    segments, segment_indices = dictionary_encode_words(
        _split_at_whitespace(texts[rows]) for rows in text_slices(texts)
    )
    if not len(segments):
        return segments, segment_indices
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    matches = (
        pa.array(list(map(pre_tokenize, segments[rows].to_pylist())))
        for rows in text_slices(segments)
    )
    words, word_indices = dictionary_encode_words(
        (batch.flatten(), numbers(batch.value_lengths())) for batch in matches
    )
    return words, gather_and_flatten(segment_indices, word_indices)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize `docs` using the tiktoken rank file at `ranks_path`, returning `doc_id` and `token_ids`.

    BPE merges run once per distinct pre-token in the corpus. Special token strings are treated as ordinary text.
    Null or empty text yields no token ids, and long text is not truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    return encode_distinct_words(
        select_text_columns(docs),
        explode_pre_tokens,
        ByteRanks.read(ranks_path).encode,
        lambda rows, token_ids: pa.table(
            {"doc_id": rows["doc_id"], "token_ids": token_ids}
        ),
        "doc_id bigint, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    The token-to-bytes table has one entry per vocabulary id, so the lookup runs locally in each task. It needs no
    Python worker, so a task that both encodes and decodes avoids holding a second worker and its batches.
    An empty array decodes to empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """
    token_bytes = ByteRanks.read(ranks_path).token_bytes.to_pylist()
    vocab_df = create_local_dataframe(
        encoded_df.sparkSession, [(token_bytes,)], "tokens array<binary>"
    )
    # array_join only accepts strings, but casting to and from string preserves all bytes, even partial characters.
    with_vocab_df = encoded_df.withColumn(
        "decoded", vocab_df.select(F.col("tokens").cast("array<string>")).scalar()
    )
    tokens = F.transform(
        "token_ids", lambda token_id: F.get("decoded", token_id.try_cast("int"))
    )
    text = F.when(F.forall("decoded", F.isnotnull), F.array_join("decoded", ""))
    return with_vocab_df.withColumn("decoded", tokens).withColumn(
        "decoded", text.cast("binary")
    )
