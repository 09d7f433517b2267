"""A latent semantic analysis (LSA) encoder trained on the knowledge base itself.

Chunks are represented as TF-IDF vectors and projected onto their leading principal directions. Co-occurring
words get similar vectors, so a question can match a chunk that is worded differently. The directions are
computed by randomised subspace iteration (Halko, Martinsson and Tropp, SIAM Review, 2011).

Feature hashing maps every word to one of a fixed number of features (Weinberger et al., ICML, 2009), so rare words
are never dropped and the model size does not depend on the corpus. Each pass scans all chunks.
"""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paymart.retrieval.encoders import Encoder
from paymart.retrieval.matrices import to_column, to_matrix
from paymart.sources.raw import save

NUM_FEATURES = 2**16

# Number of latent factors recommended by Deerwester et al. (JASIS, 1990).
DIMENSION = 100

_WORD_PATTERN = re.compile(r"\w+")
_FEATURES_PER_BLOCK = 1_024


def _count_hashed_terms(text: str, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices of the words in `text` and the term count for each index."""
    hashes = np.fromiter(
        (zlib.crc32(word.encode()) for word in _WORD_PATTERN.findall(text.lower())),
        np.uint64,
    )
    # CRC32 is linear, so without this multiplicative mixing, groups of similar IDs would collide systematically.
    return np.unique(
        (hashes * np.uint64(0x9E3779B97F4A7C15) >> 32) % num_features,
        return_counts=True,
    )


@dataclass(frozen=True)
class LatentModel:
    """An LSA model with one vector per hashed feature. A text's embedding is the sum of its word vectors."""

    vectors: np.ndarray

    @classmethod
    def learn(
        cls,
        chunks: DataFrame,
        dimension: int = DIMENSION,
        num_features: int = NUM_FEATURES,
        passes: int = 2,
    ) -> Self:
        """Fit the model on all words in the `text` column."""

        def add_doc_frequencies(
            sums: np.ndarray, indices: np.ndarray, counts: np.ndarray
        ) -> None:
            sums[indices] += 1

        term_frequencies = _compute_term_frequencies(chunks, num_features).persist()
        try:
            doc_frequencies = _aggregate_matrix(
                term_frequencies, (num_features, 1), add_doc_frequencies
            )[:, 0]
            active_features = np.flatnonzero(doc_frequencies)
            idf = np.zeros(num_features, np.float32)
            basis = np.zeros(
                (num_features, min(dimension, max(len(active_features), 1))), np.float32
            )
            idf[active_features] = np.log(
                (term_frequencies.count() + 1) / doc_frequencies[active_features]
            )
            basis[active_features] = np.random.default_rng(0).standard_normal(
                (len(active_features), basis.shape[1])
            )
            for _ in range(passes if len(active_features) else 0):
                basis[active_features] = np.linalg.qr(
                    _multiply_gram_matrix(term_frequencies, idf, basis)[active_features]
                ).Q
        finally:
            term_frequencies.unpersist()
        return cls(basis * idf[:, None])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        table = (
            spark.read.schema("slot bigint, vector array<float>")
            .parquet(f"{folder}/slots")
            .toArrow()
        )
        return cls(
            to_matrix(table.sort_by("slot")["vector"], len(table["vector"][0])).astype(
                np.float32
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to `folder` as a Parquet table of feature indices and their vectors."""
        table = pa.table(
            {"slot": np.arange(len(self.vectors)), "vector": to_column(self.vectors)}
        )
        save(spark.createDataFrame(table), f"{folder}/slots")

    def encoder(self) -> Encoder:
        """Return the model as an encoder. A text with only unseen features gets the zero vector and matches nothing."""
        vectors = self.vectors

        def encode(texts: Sequence[str], mode: str) -> list[np.ndarray]:
            return [
                counts @ vectors[indices]
                for indices, counts in (
                    _count_hashed_terms(text, len(vectors)) for text in texts
                )
            ]

        return Encoder(
            f"latent-{zlib.crc32(vectors.tobytes()):08x}", encode, vectors.shape[1]
        )


def _compute_term_frequencies(chunks: DataFrame, num_features: int) -> DataFrame:
    """Convert each text to a bag of words, packed as binary feature indices and counts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [
                np.array(
                    _count_hashed_terms(text or "", num_features), np.int32
                ).tobytes()
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"bag": pa.array(bags, pa.binary())})

    return chunks.select("text").mapInArrow(pack, "bag binary")


def _multiply_gram_matrix(
    term_frequencies: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute XᵀX times `basis`, where X has one L2-normalized TF-IDF row per text."""

    def add_outer_product(
        sums: np.ndarray, indices: np.ndarray, counts: np.ndarray
    ) -> None:
        tfidf = counts * idf[indices]
        sums[indices] += np.outer(tfidf, tfidf @ basis[indices] / (tfidf @ tfidf))

    return _aggregate_matrix(term_frequencies, basis.shape, add_outer_product)


def _aggregate_matrix(
    term_frequencies: DataFrame, shape: tuple[int, int], accumulate: Callable[..., None]
) -> np.ndarray:
    """Build a matrix with one row per feature, calling `accumulate` to add each text's contribution.

    The input is coalesced to one partial sum per core, regardless of its partition count. The sums are merged by block.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for bag in (
            bag for batch in batches for bag in batch["bag"].to_pylist() if bag
        ):
            accumulate(sums, *np.frombuffer(bag, np.int32).reshape(2, -1))
        for start in range(0, len(sums), _FEATURES_PER_BLOCK):
            if (block := sums[start : start + _FEATURES_PER_BLOCK]).any():
                yield pa.record_batch(
                    {"start": [start], "sums": [block.astype(np.float32).tobytes()]}
                )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += sum(
                np.frombuffer(sums, np.float32).astype(np.float64)
                for sums in batch["sums"].to_pylist()
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "sums": [total.astype(np.float32).tobytes()]}
        )

    schema = "start bigint, sums binary"
    num_cores = term_frequencies.sparkSession.sparkContext.defaultParallelism
    blocks = (
        term_frequencies.coalesce(num_cores)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
    )
    matrix = np.zeros(shape)
    for start, sums in blocks.collect():
        matrix[start : start + _FEATURES_PER_BLOCK] = np.frombuffer(
            sums, np.float32
        ).reshape(-1, shape[1])
    return matrix
