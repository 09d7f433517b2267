"""Join the words or n-grams of a corpus with corpus-level data without shuffling one row per occurrence.

Documents are hash-partitioned into *blocks* of bounded size, and keys into the same number of *shards*. Each block
sends one lookup request per distinct key, each shard responds for its keys, and Spark cogroups the responses with the
blocks. Even for a hot key, a shard receives only one row per block. Rows with the same target are shuffled as a single
compressed *payload* (the `parcel` column). Routing depends only on row content, so a retried task sends the same rows.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paymart.llm.arrays import numbers, find_run_offsets
from paymart.llm.copies import replicate_rows
from paymart.llm.planes import MAGIC, unpack_planes
from paymart.operators.skew import MAX_HOT_KEYS
from paymart.session import shuffle_partitions

BLOCK_BYTES_SETTING = "spark.paymart.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20

# Maximum number of payloads a task splits its rows into. Larger target counts use a multi-step shuffle, so that
# payloads do not shrink to single rows as the corpus grows.
FAN_OUT_SETTING = "spark.paymart.llm.fanOut"
DEFAULT_FAN_OUT = 512

PAYLOAD_SCHEMA = "target int, sender int, parcel binary"
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "sender": pa.int32(), "parcel": pa.binary()}
)

# Estimated size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 64

# Approximate number of blocks' worth of documents to buffer before partitioning, however small the input batches are.
_DEALT_BLOCKS = 4

# Below this row count, the Parquet footer costs more space than the format saves.
_PARQUET_ROWS = 512
_ZSTD_LEVEL = 3


def block_bytes(spark: SparkSession) -> int:
    """Return the configured block size: the number of bytes of text a task processes at once."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def _estimate_row_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_OVERHEAD_BYTES


def pack(rows: pa.Table) -> bytes:
    """Serialize and compress rows as an Arrow stream, or as Parquet if string and list offsets would dominate."""
    sink = pa.BufferOutputStream()
    if len(rows) >= _PARQUET_ROWS and not all(
        map(pa.types.is_primitive, rows.schema.types)
    ):
        options = dict.fromkeys(
            ["use_dictionary", "write_statistics", "use_compliant_nested_type"], False
        )
        pq.write_table(
            rows, sink, compression="zstd", compression_level=_ZSTD_LEVEL, **options
        )
        return sink.getvalue().to_pybytes()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write(rows)
    return zstandard.compress(memoryview(sink.getvalue()), _ZSTD_LEVEL)


def _opened(parcel: bytes) -> pa.Table:
    if parcel.startswith(MAGIC):
        return unpack_planes(parcel)
    if parcel.startswith(zstandard.FRAME_HEADER):
        return pa.ipc.open_stream(zstandard.decompress(parcel)).read_all()
    return pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)


def unpack(parcels: pa.Table | pa.RecordBatch) -> pa.Table:
    """Deserialize one or more payloads into a single table."""
    return pa.concat_tables(
        _opened(payload.as_py()) for payload in parcels["parcel"]
    ).combine_chunks()


def _argsort_by_target(targets: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the targets. Downcasting to the narrowest dtype lets NumPy use radix sort."""
    return np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )


def _build_payloads(
    rows: pa.Table,
    targets: np.ndarray,
    sender: int,
    packed: Callable[[pa.Table], bytes] = pack,
    stride: int = 1,
) -> pa.Table:
    """Build one payload per range of `stride` consecutive targets, preserving row order within each target."""
    rows, order, targets = (
        rows.combine_chunks(),
        _argsort_by_target(targets),
        targets // stride,
    )
    groups = np.split(order, find_run_offsets(targets[order])[1:])[:-1]
    payloads = [packed(rows.take(group)) for group in groups]
    return pa.table(
        [
            [int(targets[group[0]]) for group in groups],
            [sender] * len(groups),
            payloads,
        ],
        _PAYLOAD_ARROW_SCHEMA,
    )


def _cast_and_release_memory(rows: pa.Table, arrow_schema: pa.Schema) -> pa.Table:
    """Cast a group's result to the declared schema and release unused Arrow memory to the OS."""
    pa.default_memory_pool().release_unused()
    return rows.select(arrow_schema.names).cast(arrow_schema)


def _as_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


@dataclass(frozen=True)
class Shards:
    """Partitioner that routes rows to `count` numbered shards."""

    count: int
    fan_out: int = DEFAULT_FAN_OUT
    packed: Callable[[pa.Table], bytes] = pack

    @classmethod
    def for_texts(cls, docs: DataFrame, size: float) -> "Shards":
        """Create shards based on the estimated size of `docs` in bytes."""
        return cls.for_bytes(
            docs.sparkSession,
            docs.agg(F.sum(_estimate_row_bytes())).first()[0] or 1,
            size,
        )

    @classmethod
    def for_bytes(cls, spark: SparkSession, total: int, size: float) -> "Shards":
        """Create one shard per `size` bytes of `total`, or up to 16 times as many to keep all cores busy."""
        count = max(
            math.ceil(total / size),
            min(spark.sparkContext.defaultParallelism, math.ceil(16 * total / size)),
        )
        return cls(count, int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))))

    @property
    def steps(self) -> int:
        """Number of shuffle steps needed for a row to reach its target."""
        steps = 1
        while self.fan_out**steps < self.count:
            steps += 1
        return steps

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's shard id by range-partitioning the upper half of its 64-bit hash."""
        return ((hashes >> 32) * np.uint64(self.count) >> 32).astype(np.int32)

    def send(self, rows: pa.Table, targets: np.ndarray, sender: int) -> pa.Table:
        """Add `target` and `sender` columns and serialize the rows into payloads by target. Runs inside a task."""
        routed_rows = rows.append_column("target", pa.array(targets, pa.int32()))
        routed_rows = routed_rows.append_column(
            "sender", pa.array(np.full(len(rows), sender, np.int32))
        )
        return _build_payloads(
            routed_rows, targets, sender, self.packed, self._radix ** (self.steps - 1)
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle payloads to their final targets and group them by target.

        Each intermediate step merges as many senders as there are payloads per sender, so a group holds about as
        much data as one sender did.
        """
        for steps_left in reversed(range(self.steps - 1)):
            bucketed_df = parcels.withColumn(
                "sender", F.floor(F.col("sender") / self._radix)
            )
            parcels = bucketed_df.groupBy("target", "sender").applyInArrow(
                self._repacker(self._radix**steps_left), PAYLOAD_SCHEMA
            )
        return self.grouped(parcels)

    def grouped(self, parcels: DataFrame) -> GroupedData:
        """Group single-target payloads by target, distributing the targets evenly across partitions."""
        spark = parcels.sparkSession
        num_partitions = min(
            self.count,
            max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        )
        return parcels.repartitionById(num_partitions, F.col("target")).groupBy(
            "target"
        )

    def apply(
        self, parcels: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call `func` with the id and rows of each non-empty shard."""
        arrow_schema = _as_arrow_schema(schema)
        return self.deliver(parcels).applyInArrow(
            lambda key, group: _cast_and_release_memory(
                func(key[0].as_py(), unpack(group)), arrow_schema
            ),
            schema,
        )

    @property
    def _radix(self) -> int:
        """Smallest per-step fan-out that reaches all targets by the final step."""
        return bisect_left(
            range(self.fan_out), self.count, lo=1, key=lambda radix: radix**self.steps
        )

    def _repacker(self, stride: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def repack(key, group):
            rows = unpack(group)
            return _build_payloads(
                rows, numbers(rows["target"]), key[1].as_py(), self.packed, stride
            )

        return lambda key, group: _cast_and_release_memory(
            repack(key, group), _PAYLOAD_ARROW_SCHEMA
        )


class LookupRequest(NamedTuple):
    """A block's lookup request: one row per distinct key, the key hashes, and any intermediate state to reuse."""

    questions: pa.Table
    hashes: np.ndarray
    notes: Any


class Block(NamedTuple):
    """The documents of one block, in deterministic order."""

    number: int
    docs: pa.Table


def _unpack_sorted(parcels: pa.Table) -> pa.Table:
    return unpack(parcels).sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing if another batch of the last size would exceed `max_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes + batch.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _salt_skewed_keys(keyed_df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Give each row with a hot key its own salted key. Salt every row if there are more than `MAX_HOT_KEYS`."""
    hot_keys = [row.key for row in hot_keys_df.take(MAX_HOT_KEYS + 1)]
    needs_salt = (
        F.col("key").isin(hot_keys) if len(hot_keys) <= MAX_HOT_KEYS else F.lit(True)
    )
    replicated_df = replicate_rows(
        keyed_df.where(needs_salt).groupBy("doc", "key").count(), "key"
    )
    return keyed_df.where(~needs_salt).union(
        replicated_df.select("doc", F.xxhash64(F.to_json("doc"), "copy"))
    )


class NumberedBlocks:
    """Document blocks built from `rows` whose `target` is the block id. `load_docs` converts a block's rows to docs."""

    def __init__(
        self, shards: Shards, rows: DataFrame, load_docs: Callable[[pa.Table], pa.Table]
    ):
        self.shards = shards
        self._grouped = shards.grouped(rows)
        self._opened = load_docs

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block."""
        arrow_schema = _as_arrow_schema(schema)
        load_docs = self._opened
        return self._grouped.applyInArrow(
            lambda key, docs: _cast_and_release_memory(
                func(Block(key[0].as_py(), load_docs(docs))), arrow_schema
            ),
            schema,
        )

    def join(
        self,
        parcels: DataFrame,
        func: Callable[[Block, pa.Table | None], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Call `func` with each block and the rows routed to it, or None if there are none."""
        arrow_schema = _as_arrow_schema(schema)
        load_docs = self._opened

        def join_block(key, docs, payloads):
            block = Block(key[0].as_py(), load_docs(docs))
            return _cast_and_release_memory(
                func(block, unpack(payloads) if len(payloads) else None), arrow_schema
            )

        return self._grouped.cogroup(self.shards.deliver(parcels)).applyInArrow(
            join_block, schema
        )

    def look_up(
        self,
        build_request: Callable[[pa.Table], LookupRequest],
        resolve: Callable[..., pa.Table],
        finalize: Callable[[Block, LookupRequest, pa.Table], pa.Table],
        schema: str | StructType,
        lookup_table: tuple[Shards, DataFrame] | None = None,
    ) -> DataFrame:
        """Run a distributed lookup and join each block with its responses.

        `build_request` builds a block's request, and is called again when the responses arrive. `resolve` receives
        the request rows of all blocks for one shard and returns one row for each. If `lookup_table` (payloads by
        shard) is given, it also receives the shard's stored rows or None. `finalize` receives the responses in
        request order.
        """
        block_shards = self.shards
        key_shards, empty_lookup_args = (
            (lookup_table[0], [None]) if lookup_table else (block_shards, [])
        )

        def send_requests(block: Block) -> pa.Table:
            request = build_request(block.docs)
            return key_shards.send(
                request.questions, key_shards.of(request.hashes), block.number
            )

        def respond(
            shard_id: int, requests: pa.Table, *stored_rows: pa.Table | None
        ) -> pa.Table:
            return block_shards.send(
                resolve(requests, *stored_rows), numbers(requests["sender"]), shard_id
            )

        def respond_from_table(key, requests, stored):
            if not len(requests):
                return _PAYLOAD_ARROW_SCHEMA.empty_table()
            return _cast_and_release_memory(
                respond(
                    key[0].as_py(),
                    unpack(requests),
                    unpack(stored) if len(stored) else None,
                ),
                _PAYLOAD_ARROW_SCHEMA,
            )

        def merge_responses(block: Block, responses: pa.Table | None) -> pa.Table:
            request = build_request(block.docs)
            if responses is None:
                return finalize(
                    block, request, resolve(request.questions, *empty_lookup_args)
                )
            indices = np.empty(len(responses), np.int32)
            indices[_argsort_by_target(key_shards.of(request.hashes))] = (
                _argsort_by_target(numbers(responses["sender"]))
            )
            return finalize(
                block,
                request,
                responses.drop_columns(["target", "sender"]).take(indices),
            )

        requests_df = self.apply(send_requests, PAYLOAD_SCHEMA)
        if lookup_table:
            responses_df = (
                key_shards.deliver(requests_df)
                .cogroup(key_shards.grouped(lookup_table[1]))
                .applyInArrow(respond_from_table, PAYLOAD_SCHEMA)
            )
        else:
            responses_df = key_shards.apply(requests_df, respond, PAYLOAD_SCHEMA)
        return self.join(responses_df, merge_responses, schema)


class Blocks(NumberedBlocks):
    """Documents with `doc_id`, `text` and any other columns, hash-partitioned into blocks of roughly equal size.

    Duplicate rows (same id and text) whose combined size exceeds a block are salted to spread them across blocks.
    `scale` multiplies the session's block size, for workloads that need less or more memory per byte than usual.
    """

    def __init__(self, docs: DataFrame, scale: float = 1):
        block_size = block_bytes(docs.sparkSession) * scale
        key = F.xxhash64("doc_id", "text").alias("key")
        key_stats_df = docs.groupBy(key).agg(
            F.sum(_estimate_row_bytes()).alias("bytes"), F.count("*").alias("rows")
        )
        is_hot_key = (F.col("rows") > 1) & (F.col("bytes") > block_size)
        total_bytes, has_hot_keys = key_stats_df.agg(
            F.sum("bytes"), F.bool_or(is_hot_key)
        ).first()
        shards = Shards.for_bytes(docs.sparkSession, total_bytes or 1, block_size)
        keyed_df = docs.select(F.struct("*").alias("doc"), key)
        if has_hot_keys:
            keyed_df = _salt_skewed_keys(keyed_df, key_stats_df.where(is_hot_key))
        max_buffer_bytes = _DEALT_BLOCKS * block_bytes(docs.sparkSession)

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _coalesce_batches(batches, max_buffer_bytes):
                payloads = _build_payloads(
                    pa.Table.from_struct_array(rows["doc"]), numbers(rows["block"]), 0
                )
                del rows
                yield from _cast_and_release_memory(
                    payloads, _PAYLOAD_ARROW_SCHEMA
                ).to_batches()

        payloads_df = keyed_df.select(
            "doc", F.pmod("key", F.lit(shards.count)).alias("block")
        ).mapInArrow(partition_batches, PAYLOAD_SCHEMA)
        super().__init__(shards, payloads_df, _unpack_sorted)

    def with_counts[T](
        self,
        keys: Callable[[pa.Table], tuple[np.ndarray, T]],
        finalize: Callable[[Block, np.ndarray, T, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `finalize` with each block, the hashes and state that `keys` returns, and each hash's corpus count.

        Within a shard, hashes are compared on their lower 32 bits. Counts are therefore never underestimated and are
        consistent across occurrences of a hash, but collisions inflate about one in a few thousand.
        """

        def build_request(docs: pa.Table) -> LookupRequest:
            hashes, state = keys(docs)
            unique_hashes, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            partial_counts = pa.table(
                {
                    "key": unique_hashes.astype(np.uint32),
                    "count": counts.astype(np.int32),
                }
            )
            return LookupRequest(
                partial_counts, unique_hashes, (hashes, state, inverse)
            )

        def sum_counts(requests: pa.Table) -> pa.Table:
            inverse = np.unique(numbers(requests["key"]), return_inverse=True)[1]
            return pa.table(
                {
                    "total": np.bincount(inverse, numbers(requests["count"])).astype(
                        np.int64
                    )[inverse]
                }
            )

        def finalize_with_counts(
            block: Block, request: LookupRequest, responses: pa.Table
        ) -> pa.Table:
            hashes, state, inverse = request.notes
            return finalize(block, hashes, state, numbers(responses["total"])[inverse])

        return self.look_up(build_request, sum_counts, finalize_with_counts, schema)
