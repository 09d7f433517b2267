"""Encode texts as sequences of integer symbols, one per word, and run aggregations over the encoded corpus.

A word is encoded as its 64-bit hash unless it is in the *lexicon*, a size-limited list of frequent words. Those are
dictionary-encoded by index, which takes a quarter of the space. The lexicon's contents only affect shuffle size.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.arrays import lengths_to_offsets, to_list_array, numbers, ranges
from paymart.llm.blocks import (
    PAYLOAD_SCHEMA,
    NumberedBlocks,
    Shards,
    block_bytes,
    unpack,
)
from paymart.llm.corpus import repartition_if_small, select_text_columns
from paymart.llm.planes import pack_planes
from paymart.llm.words import Words, text_slices
from paymart.session import create_local_dataframe
from paymart.sources.workspace import Materializer

# Sentinel symbol that is never assigned to a word.
NOTHING = np.uint64(0)

# End-of-text symbol. Also used as padding before a text's first word.
END = np.uint64(1)

# 4 MB per worker.
MAX_LEXICON_WORDS = 1 << 19

# The shuffle merges adjacent sender IDs. A task may have few chunks, so adjacent IDs are assigned across tasks.
_SENDERS_PER_TASK = 32
_TASK_NUMBERS = 1 << 24


class Symbols(NamedTuple):
    """Encoded words for a batch of ASCII-lowercased texts, with `END` after each text, and the per-text offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lexicon: Broadcast | None) -> Self:
        hashes, counts = [], []
        for row_slice in text_slices(texts):
            words = Words(pc.ascii_lower(texts[row_slice]))
            hashes.append(np.insert(words.hashes, words.bounds[1:], END))
            counts.append(words.counts + 1)
        values = np.concatenate(hashes)
        if lexicon:
            indices = lexicon.value.get_indexer(values)
            values = np.where(
                indices < 0, values, indices.astype(np.uint64) + (END + 1)
            )
        return cls(values, lengths_to_offsets(np.concatenate(counts)))

    def before(self, distance: int) -> np.ndarray:
        """Return the symbols lagged by `distance` positions within each text, padded with `END`."""
        lagged = np.roll(self.values, distance)
        lagged[ranges(self.bounds[:-1], np.minimum(np.diff(self.bounds), distance))] = (
            END
        )
        return lagged


def wave_count(spark: SparkSession, blocks: int, most: int) -> int:
    """Return the number of sequential passes, from 1 to `most`, limited so that each pass has a block per core."""
    return max(1, min(most, blocks // spark.sparkContext.defaultParallelism))


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], size)
    )


class Corpus:
    """Corpus scans that pre-aggregate counts within each chunk of texts before shuffling them to shards."""

    def __init__(self, docs: DataFrame):
        self.texts = repartition_if_small(select_text_columns(docs)).select("text")
        self.run_bytes = block_bytes(docs.sparkSession)
        self.shards = replace(
            Shards.for_texts(select_text_columns(docs), self.run_bytes),
            packed=pack_planes,
        )

    def symbol_total(self) -> int:
        def count_symbols(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in (batch["text"] for batch in batches):
                yield pa.record_batch(
                    {
                        "n": [
                            len(texts)
                            + sum(
                                len(Words(texts[row_slice]))
                                for row_slice in text_slices(texts)
                            )
                        ]
                    }
                )

        return (
            self.texts.mapInArrow(count_symbols, "n bigint").agg(F.sum("n")).first()[0]
            or 0
        )

    def sent(
        self,
        count: Callable[[Symbols], tuple[pa.Table, np.ndarray]],
        lexicon: Broadcast | None,
    ) -> DataFrame:
        """Apply `count` to each chunk of texts and partition its rows into shard payloads by the keys it returns."""
        shards, chunk_bytes = self.shards, self.run_bytes

        def build_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk_index, chunk in enumerate(_split_batches(batches, chunk_bytes)):
                rows, keys = count(Symbols.of(chunk["text"], lexicon))
                sender = (
                    chunk_index % _SENDERS_PER_TASK * _TASK_NUMBERS
                    + TaskContext.get().partitionId()
                )
                payloads = shards.send(rows, shards.of(keys), sender)
                del rows, keys
                yield from payloads.to_batches()

        return self.texts.mapInArrow(build_payloads, PAYLOAD_SCHEMA)

    def lexicon(self) -> Broadcast:
        """Broadcast the hashes of each shard's most frequent words, sorted by descending frequency."""
        words_per_shard = MAX_LEXICON_WORDS // self.shards.count

        def count_words(symbols: Symbols) -> tuple[pa.Table, np.ndarray]:
            words, counts = np.unique(
                symbols.values[symbols.values != END], return_counts=True
            )
            return pa.table({"word": words.view(np.int64), "count": counts}), words

        def select_top_words(_: int, rows: pa.Table) -> pa.Table:
            words, inverse = np.unique(numbers(rows["word"]), return_inverse=True)
            counts = np.bincount(inverse, numbers(rows["count"])).astype(np.int64)
            return pa.table({"word": words, "count": counts}).take(
                np.argsort(-counts, kind="stable")[:words_per_shard]
            )

        top_words = self.shards.apply(
            self.sent(count_words, None), select_top_words, "word bigint, count bigint"
        ).toArrow()
        words = numbers(
            top_words.sort_by([("count", "descending"), ("word", "ascending")])["word"]
        )
        return self.texts.sparkSession.sparkContext.broadcast(
            pd.Index(words.astype(np.uint64))
        )


def write_symbol_blocks(
    docs: DataFrame,
    lexicon: Broadcast,
    shard_template: Shards,
    max_passes: int,
    materialize: Materializer,
) -> list[NumberedBlocks]:
    """Tokenize the texts once and materialize blocks of `doc_id` and `symbols`, split into up to `max_passes` passes.

    A block is a chunk of texts in read order. Materializing it guarantees the same contents when a task rereads it.
    """
    spark = docs.sparkSession
    chunk_bytes = block_bytes(docs.sparkSession)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(_split_batches(batches, chunk_bytes)):
            payload = pack_planes(
                pa.table({"symbol": Symbols.of(chunk["text"], lexicon).values})
            )
            chunk_key = {
                "task": [TaskContext.get().partitionId()],
                "run": [chunk_index],
            }
            yield pa.record_batch(
                chunk_key
                | {
                    "doc_ids": to_list_array(chunk["doc_id"], [0, len(chunk)]),
                    "parcel": [payload],
                }
            )

    def decode_block(encoded: pa.Table) -> pa.Table:
        values = numbers(unpack(encoded)["symbol"])
        symbols = to_list_array(values, np.append(0, np.flatnonzero(values == END) + 1))
        return pa.table({"doc_id": encoded["doc_ids"][0].values, "symbols": symbols})

    schema = "task bigint, run bigint, doc_ids array<bigint>, parcel binary"
    chunks = materialize(
        repartition_if_small(select_text_columns(docs)).mapInArrow(
            encode_chunks, schema
        )
    )
    # Collects only one row per input task.
    chunks_per_task = dict(chunks.groupBy("task").count().collect())
    *task_starts, n_chunks = accumulate(chunks_per_task.values(), initial=0)
    offsets = F.broadcast(
        create_local_dataframe(
            spark,
            zip(chunks_per_task, task_starts, strict=True),
            "task bigint, first bigint",
        )
    )
    indexed_chunks, n_passes = chunks.join(offsets, "task"), wave_count(
        spark, n_chunks, max_passes
    )
    indexed_chunks = indexed_chunks.withColumn(
        "target", F.expr(f"int((first + run) DIV {n_passes})")
    )
    chunks_by_pass = (
        indexed_chunks.where(f"(first + run) % {n_passes} = {pass_index}")
        for pass_index in range(n_passes)
    )
    block_shards = replace(shard_template, count=n_chunks // n_passes + 1)
    return [
        NumberedBlocks(
            block_shards, df.select("target", "doc_ids", "parcel"), decode_block
        )
        for df in chunks_by_pass
    ]
