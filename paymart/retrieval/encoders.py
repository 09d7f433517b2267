"""Embed DataFrame text with a pluggable encoder. Includes a feature-hashing encoder that needs no model."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, FloatType, StructField, StructType

from paymart.functions.markdown import WHITESPACE
from paymart.retrieval.matrices import iter_row_blocks, to_column, to_packed_column
from paymart.sources import files

DIMENSION = 1_024
TEXTS_PER_CALL = 20

# Many embedding models encode documents and queries differently.
DOCUMENT_MODE = "document"
QUERY_MODE = "query"

_SIGNATURE_FILE = "encoder.json"
_TOKEN = re.compile(f"[^{WHITESPACE}]+")
_MAX_CACHED_TOKENS = 500_000


@dataclass(frozen=True)
class Encoder:
    """A text encoder that maps texts and a mode to one vector per text. `name` identifies it in store metadata.

    `encode` is serialized to the executors, so it should load its model or open its connection lazily on first call.
    """

    name: str
    encode: Callable[[Sequence[str], str], Sequence[Sequence[float]]] = field(
        repr=False
    )
    dimension: int = DIMENSION
    texts_per_call: int = TEXTS_PER_CALL

    def encode_all(self, texts: Sequence[str], mode: str) -> np.ndarray:
        """Encode texts in batches without truncation. Raise `ValueError` on a shape mismatch or non-finite value."""
        matrix = np.empty((len(texts), self.dimension), np.float32)
        for start in range(0, len(texts), self.texts_per_call):
            batch = texts[start : start + self.texts_per_call]
            vectors = self.encode(batch, mode)
            if len(vectors) != len(batch) or any(
                len(vector) != self.dimension for vector in vectors
            ):
                raise ValueError(
                    f"the encoder {self.name} must give one vector of {self.dimension} numbers per text"
                )
            matrix[start : start + len(batch)] = vectors
        if not np.isfinite(matrix).all():
            raise ValueError(
                f"the encoder {self.name} gave a number that is not finite"
            )
        return matrix


def sign(spark: SparkSession, folder: str, encoder: Encoder) -> None:
    """Write the encoder's name and dimension to the signature file in `folder`."""
    files.write_json(
        spark,
        f"{folder}/{_SIGNATURE_FILE}",
        {"name": encoder.name, "dimension": encoder.dimension},
    )


def check_signature(spark: SparkSession, folder: str, encoder: Encoder) -> None:
    """Raise `ValueError` if `folder` was built with a different encoder, as the embeddings would not be comparable."""
    signature = files.read_json(spark, f"{folder}/{_SIGNATURE_FILE}")
    if (signature["name"], signature["dimension"]) != (encoder.name, encoder.dimension):
        raise ValueError(
            f"{folder} was built with {signature['name']} in {signature['dimension']} dimensions"
        )


def embed(
    df: DataFrame, text_column: str, encoder: Encoder, mode: str, packed: bool = False
) -> DataFrame:
    """Add an `embedding` column for `text_column`, as a float array or, if `packed`, as binary for search-only use.

    Nulls are encoded as empty strings. Embeddings can be much larger than their texts, so they are computed in
    blocks to limit memory use.
    """
    to_arrow, vector_type = (
        (to_packed_column, BinaryType())
        if packed
        else (to_column, ArrayType(FloatType()))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_row_blocks(len(batch), encoder.dimension):
                vectors = encoder.encode_all(
                    [text or "" for text in batch[text_column][block].to_pylist()], mode
                )
                yield batch[block].append_column("embedding", to_arrow(vectors))

    return df.mapInArrow(
        encode_batches, StructType([*df.schema, StructField("embedding", vector_type)])
    )


class _TokenIndexCache(dict):
    """Map tokens to hashed vector indices, caching the results because most tokens recur."""

    def __init__(self, dimension: int):
        super().__init__()
        self.dimension = dimension

    def __missing__(self, token: str) -> int:
        if len(self) >= _MAX_CACHED_TOKENS:
            self.clear()
        digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
        self[token] = int.from_bytes(digest[:4]) % self.dimension
        return self[token]


def token_count_encoder(dimension: int = DIMENSION) -> Encoder:
    """Create a feature-hashing encoder to use in place of a language model. Matching is lexical, not semantic.

    It lowercases the text, splits it on whitespace and counts each token at an index derived from the first
    four bytes of its MD5 hash.
    """
    index_cache = _TokenIndexCache(dimension)

    def encode(texts: Sequence[str], mode: str) -> list[np.ndarray]:
        tokenized = (
            np.fromiter(
                map(index_cache.__getitem__, _TOKEN.findall(text.lower())), np.intp
            )
            for text in texts
        )
        return [np.bincount(token_ids, minlength=dimension) for token_ids in tokenized]

    return Encoder("token-counts", encode, dimension)
