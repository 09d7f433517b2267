"""Count tokens per document without materializing token ids in Spark.

A tokenizer uses on the order of 100 bytes of memory per input byte. To limit this, texts are chunked at boundaries that
do not affect tokenization and encoded in batches of similar byte size. The Arrow UDF returns only the counts.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import lengths_to_offsets, list_sums, iter_batch_slices
from paymart.llm.blocks import block_bytes
from paymart.llm.corpus import repartition_if_small, select_text_columns
from paymart.llm.vocabularies import SentencePieces, TokenizerFile
from paymart.llm.words import text_slices
from paymart.session import shuffle_partitions

PIECE_CHARS = 2_048
BATCH_BYTES = 1 << 15

# Texts larger than a block are split into this many segments per block and distributed across tasks.
_SEGMENTS_PER_BLOCK = 32

# Boundaries that many tokenizers never merge across, each mapped to a sample text for validating a tokenizer.
# Matched characters are dropped: the second pattern is for tokenizers that add a prefix space to every input.
_BOUNDARIES = {
    r"(?<=[^\W_])(?= [^\W_])": "It's a 3rd naïve try of 中文 words",
    r"(?<=[^\W_]) (?=[^\W_])": "It's a 3rd naïve try of 中文 words",
    r"(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[\n,.、。，])": "one,two.3.14,5\nsix\n\n中文。これは、好，end.",
    r"(?<=[0-9])(?=[A-Za-z])": "3rd 4K7x9Zq0ab",
}


class TokenCounter(NamedTuple):
    """A tokenizer and a `boundary` pattern where text can be split without affecting tokenization."""

    vocabulary: SentencePieces | TokenizerFile
    boundary: re.Pattern

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file and detect its safe boundaries."""
        vocabulary = (
            SentencePieces if path.endswith(".model") else TokenizerFile
        ).read(path)
        patterns = [
            regex
            for regex, sample in _BOUNDARIES.items()
            if vocabulary.can_be_cut(re.compile(regex), sample)
        ]
        return cls(vocabulary, re.compile("|".join(patterns) or "(?!)"))

    def pieces(self, text: str, chunk_chars: int) -> list[str]:
        """Split `text` into chunks, ending each at the first safe boundary after `chunk_chars` characters."""
        chunks, start = [], 0
        while match := self.boundary.search(text, start + chunk_chars):
            chunks.append(text[start : match.start()])
            start = match.end()
        return [*chunks, text[start:]]

    def count(
        self,
        texts: pa.Array,
        piece_chars: int = PIECE_CHARS,
        batch_bytes: int = BATCH_BYTES,
    ) -> np.ndarray:
        """Return the token count of each text. Runs inside a Spark task."""
        counts = np.zeros(len(texts), np.int64)
        for row_slice in text_slices(texts):
            chunks_by_text = [
                self.pieces(text or "", piece_chars)
                for text in texts[row_slice].to_pylist()
            ]
            chunks = [chunk for group in chunks_by_text for chunk in group]
            batches = iter_batch_slices(
                np.array([len(chunk.encode()) + 1 for chunk in chunks]), batch_bytes
            )
            lengths = np.concatenate(
                [self.vocabulary.lengths(chunks[batch]) for batch in batches]
            )
            counts[row_slice] = list_sums(
                lengths, lengths_to_offsets([len(group) for group in chunks_by_text])
            )
        return counts

    def column(
        self,
        text: str | Column,
        piece_chars: int = PIECE_CHARS,
        batch_bytes: int = BATCH_BYTES,
    ) -> Column:
        """Apply `count` to a column as an Arrow UDF. The tokenizer is parsed lazily, at most once per task."""

        @F.arrow_udf("bigint")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(self.count(texts, piece_chars, batch_bytes))

        return token_count(text)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    piece_chars: int = PIECE_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching the tokenizer library's count for the full text.

    No special tokens are added, and there is no truncation or padding. Special tokens in the text get the library's
    default handling. `piece_chars` and `batch_bytes` do not affect the counts. Texts are counted map-side; only those
    larger than a block are split into segments and shuffled. A segment with no safe boundary is encoded whole.

    Null text has zero bytes and tokens. Rows with null or duplicate ids each get their own result. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if min(piece_chars, batch_bytes) < 1:
        raise ValueError("pieces and batches must have a size of at least 1")
    counter = TokenCounter.read(tokenizer_path)
    max_bytes = block_bytes(docs.sparkSession)
    counter = counter._replace(
        vocabulary=counter.vocabulary.for_tasks(docs.sparkSession)
    )
    texts = select_text_columns(docs).withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")).cast("bigint")
    )
    n_tokens = counter.column("text", piece_chars, batch_bytes).alias("n_tokens")
    small_docs = repartition_if_small(
        texts.where(F.col("n_bytes") <= max_bytes)
    ).select("doc_id", "n_bytes", n_tokens)

    large_docs = texts.where(F.col("n_bytes") > max_bytes).withColumn(
        "digest", F.sha2("text", 256)
    )
    segment_counts = _split_distinct_texts(
        large_docs, counter, max(1, max_bytes // _SEGMENTS_PER_BLOCK)
    ).select("digest", n_tokens)
    totals = segment_counts.groupBy("digest").agg(F.sum("n_tokens").alias("n_tokens"))
    return small_docs.union(
        large_docs.join(totals, "digest").select(small_docs.columns)
    )


def _split_distinct_texts(
    large_docs: DataFrame, counter: TokenCounter, segment_chars: int
) -> DataFrame:
    """Split texts into segments and repartition by digest and position, deduplicating segments of identical texts."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for doc in (doc for batch in batches for doc in batch.to_struct_array()):
            if (digest := doc["digest"].as_py()) not in seen:
                seen.add(digest)
                texts = counter.pieces(doc["text"].as_py(), segment_chars)
                yield pa.record_batch(
                    {
                        "digest": [digest] * len(texts),
                        "place": np.arange(len(texts)),
                        "text": texts,
                    }
                )

    segments = large_docs.select("digest", "text").mapInArrow(
        split_texts, "digest string, place bigint, text string"
    )
    return segments.repartition(
        shuffle_partitions(large_docs.sparkSession), "digest", "place"
    ).distinct()
