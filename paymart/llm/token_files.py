"""Read and write a tokenized corpus as Huffman-coded files, sorted by ascending `doc_id`.

A token dataset is a directory of three Parquet tables:

- ``code``: the code length of each token id, which determines the canonical code, and the number of tokens per block.
- ``frames``: batches of whole documents, each with its bitstream and the bit offset of every block.
- ``shards``: the global token offset of each frame file. This table is written last.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    numbers,
    iter_batch_slices,
)
from paymart.llm.corpus import select_text_columns
from paymart.llm.distinct_words import encode_distinct_words, explode_words
from paymart.llm.huffman import HuffmanCode, limited_code_lengths
from paymart.llm.vocabularies import TokenizerFile
from paymart.session import create_local_dataframe
from paymart.sources.workspace import scratch_tables, short_lived_shuffles

_FRAME_SCHEMA = "shard int, start long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"
_TOKENISED_SCHEMA = "doc_id bigint, ids binary"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _id_dtype(id_limit: int) -> np.dtype:
    return np.min_scalar_type(id_limit - 1)


def _pack_ids(ids: np.ndarray, offsets: np.ndarray, dtype: np.dtype) -> pa.BinaryArray:
    """Pack each list of token ids, delimited by `offsets`, into a single binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * dtype.itemsize).astype(np.int32)),
        pa.py_buffer(ids.astype(dtype)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_id_batches(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield document batches of roughly `size` tokens, each with its flattened token ids."""
    for batch in batches:
        for rows in iter_batch_slices(
            numbers(pc.binary_length(batch["ids"])), size * dtype.itemsize
        ):
            yield batch[rows], np.frombuffer(
                b"".join(batch["ids"][rows].to_pylist()), dtype
            )


def _append_end_id(
    rows: pa.Table | pa.RecordBatch, lists: pa.ListArray, end_id: int, dtype: np.dtype
) -> pa.Table:
    ids, offsets = from_list_array(lists)
    packed_ids = _pack_ids(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets)), dtype
    )
    return pa.table({"doc_id": rows["doc_id"], "ids": packed_ids})


def _count_token_ids(
    tokenized: DataFrame, dtype: np.dtype, id_limit: int
) -> np.ndarray:
    """Return the corpus-wide frequency of each token id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for _, ids in _iter_id_batches(batches, dtype, 1 << 20):
            counts += np.bincount(ids, minlength=id_limit)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenized.select("ids")
        .mapInArrow(count, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(id_limit, np.int64)
    counts[numbers(totals[0])] = numbers(totals[1])
    return counts


def _encode_frames(
    tokenized: DataFrame, code: HuffmanCode, dtype: np.dtype, frame_ids: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, list_type = 0, pa.list_(pa.int64())
        for rows, ids in _iter_id_batches(batches, dtype, frame_ids):
            bits, checkpoints = code.encode(ids)
            yield pa.record_batch(
                {
                    "shard": rows["shard"][:1],
                    "start": [start],
                    "doc_ids": pa.array([rows["doc_id"].to_pylist()], list_type),
                    "lengths": pa.array(
                        [
                            (
                                numbers(pc.binary_length(rows["ids"])) // dtype.itemsize
                            ).tolist()
                        ],
                        list_type,
                    ),
                    "checkpoints": pa.array([checkpoints], list_type),
                    "bits": [bits],
                }
            )
            start += len(ids)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("ids")]
    sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode, _FRAME_SCHEMA
    )


def _frame_size() -> Column:
    return F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _write(
    tokenized: DataFrame,
    path: str,
    id_limit: int,
    max_bits: int,
    block_ids: int,
    frame_ids: int,
) -> None:
    spark = tokenized.sparkSession
    dtype = _id_dtype(id_limit)
    with scratch_tables(spark) as materialize, short_lived_shuffles(spark):
        tokenized = materialize(tokenized)
        code = HuffmanCode(
            limited_code_lengths(
                _count_token_ids(tokenized, dtype, id_limit), max_bits
            ),
            block_ids,
        )
        header = create_local_dataframe(
            spark,
            [(code.lengths.tobytes(), block_ids)],
            "lengths binary, block_ids int",
        )
        header.write.parquet(f"{path}/code")
        writer = _encode_frames(tokenized, code, dtype, frame_ids).write.option(
            "parquet.enable.dictionary", "false"
        )
        writer.parquet(f"{path}/frames", compression="none")
    shards = sorted(
        _read_frames(spark, path).groupBy("shard").agg(F.sum(_frame_size())).collect()
    )
    offsets = zip(
        [shard for shard, _ in shards],
        lengths_to_offsets([size for _, size in shards])[:-1].tolist(),
        strict=True,
    )
    create_local_dataframe(spark, offsets, "shard int, start bigint").coalesce(
        1
    ).write.parquet(f"{path}/shards")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
    frame_ids: int = 1 << 19,
) -> None:
    """Tokenize `docs`, append `end_id` to each document, and write the token ids to a new directory at `path`.

    The Huffman code is optimal for the corpus-wide token frequencies, subject to a maximum code length of `max_bits`.
    Each block of `block_ids` tokens is independently decodable, and each frame holds whole documents totalling roughly
    `frame_ids` tokens. The tokenizer must discard whitespace, because each distinct word is encoded only once. Use
    `write_token_ids` for other tokenizers.

    Null or empty text produces only `end_id`, and long text is not truncated. Duplicate rows are kept. Rows with the
    same `doc_id` are ordered by a hash of their token ids, and a null `doc_id` sorts last. Other columns are ignored.
    Empty input produces a readable, empty dataset.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    if not tokenizer.drops_white_space():
        raise ValueError(
            f"{tokenizer_path} encodes white space, so its words cannot be encoded one by one"
        )
    id_limit = max(tokenizer.id_limit(), end_id + 1)
    append_end = partial(_append_end_id, end_id=end_id, dtype=_id_dtype(id_limit))
    encode = tokenizer.for_tasks(docs.sparkSession).encode
    tokenized = encode_distinct_words(
        select_text_columns(docs), explode_words, encode, append_end, _TOKENISED_SCHEMA
    )
    _write(tokenized, path, id_limit, max_bits, block_ids, frame_ids)


def write_token_ids(
    encoded: DataFrame,
    path: str,
    vocabulary_size: int,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
    frame_ids: int = 1 << 19,
) -> None:
    """Write already tokenized `doc_id` and `token_ids` rows (e.g. from `bpe.encode`) like `write_token_files`.

    A null or empty list produces only `end_id`. A null or out-of-vocabulary token id fails the job before anything is
    written to `path`.
    """
    id_limit = max(vocabulary_size, end_id + 1)

    def validate_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = numbers(batch["token_ids"].flatten().fill_null(-1))
            if ((ids < 0) | (ids >= vocabulary_size)).any():
                raise ValueError(
                    f"a token id is null or outside the vocabulary of {vocabulary_size}"
                )
            yield from _append_end_id(
                batch, batch["token_ids"], end_id, _id_dtype(id_limit)
            ).to_batches()

    docs = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")
    )
    _write(
        docs.mapInArrow(validate_and_pack, _TOKENISED_SCHEMA),
        path,
        id_limit,
        max_bits,
        block_ids,
        frame_ids,
    )


def _read_header(spark: SparkSession, path: str) -> tuple[HuffmanCode, dict[int, int]]:
    """Return the dataset's Huffman code and the global token offset of each shard, in ascending shard order."""
    header = spark.read.parquet(f"{path}/code").first()
    code = HuffmanCode(np.frombuffer(header.lengths, np.uint8), header.block_ids)
    return code, dict(sorted(spark.read.parquet(f"{path}/shards").collect()))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset as one row per document.

    `start` is the document's global token offset and `n_tokens` is its token count. `ids` holds the token ids as
    little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
    """
    code, shard_offsets = _read_header(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            offsets = lengths_to_offsets(numbers(frame["lengths"].values))
            ids = code.decode(
                frame["bits"].as_py(), numbers(frame["checkpoints"].values), offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": shard_offsets[frame["shard"].as_py()]
                    + frame["start"].as_py()
                    + offsets[:-1],
                    "n_tokens": frame["lengths"].values,
                    "ids": _pack_ids(ids, offsets, np.dtype("<u4")),
                }
            )

    return _read_frames(spark, path).mapInArrow(decode, _DOCUMENT_SCHEMA)


def read_token_range(spark: SparkSession, path: str, begin: int, end: int) -> DataFrame:
    """Read the token ids at global offsets [`begin`, `end`), so that training can resume from any position.

    Returns one row of `start` and `ids` per overlapping frame, with `ids` encoded as in `read_token_files`. Only the
    blocks overlapping the range are decoded, starting from their checkpoints. Out-of-bounds offsets are ignored.
    """
    code, shard_offsets = _read_header(spark, path)
    begin, schema = max(begin, 0), "start bigint, ids binary"
    if begin >= end or not shard_offsets:
        return create_local_dataframe(spark, [], schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            frame_start = shard_offsets[frame["shard"].as_py()] + frame["start"].as_py()
            low = max(begin - frame_start, 0)
            high = min(end - frame_start, int(numbers(frame["lengths"].values).sum()))
            first_block, num_skipped = divmod(low, code.block_ids)
            checkpoints = numbers(frame["checkpoints"].values)[
                first_block : (high - 1) // code.block_ids + 1
            ]
            ids = code.decode(
                frame["bits"].as_py(), checkpoints, num_skipped + high - low
            )[num_skipped:]
            yield pa.record_batch(
                {"start": [frame_start + low], "ids": [ids.astype("<u4").tobytes()]}
            )

    shards, offsets = zip(*shard_offsets.items(), strict=True)
    first_shard, last_shard = (
        shards[bisect_right(offsets, position) - 1] for position in (begin, end - 1)
    )
    shard, start = F.col("shard"), F.col("start")
    ends_after = (shard > first_shard) | (
        start + _frame_size() > begin - shard_offsets[first_shard]
    )
    starts_before = (shard < last_shard) | (start < end - shard_offsets[last_shard])
    frames = _read_frames(spark, path).where(
        shard.between(first_shard, last_shard) & ends_after & starts_before
    )
    return frames.mapInArrow(decode, schema)
