"""The vector store: every chunk of the knowledge base with its embedding.

An embedding depends only on its text, so texts are deduplicated and stored with their vectors, keyed by text hash.
A narrow mapping table links each document chunk to its hash. Copying, renaming or renumbering a chunk changes only
that table, and an edit re-encodes only the chunks whose text changed.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.frames import union_by_name
from paymart.operators.lookups import having_keys, exclude_keys
from paymart.operators.skew import skew_join, spread
from paymart.retrieval.chunking import document_chunks
from paymart.retrieval.encoders import (
    DOCUMENT_MODE,
    Encoder,
    check_signature,
    embed,
    sign,
)
from paymart.retrieval.pieces import PIECE_KEY, has_pieces
from paymart.session import map_concurrently, create_local_dataframe
from paymart.sources import files, workspace
from paymart.sources.partitioned import PartitionedTable

CHUNK_KEY = ("source", "chunk_no")

_METADATA_FIELDS = ("source", "heading_path", "heading", "document_type")
_CHUNKS_SCHEMA = (
    f"source string, chunk_no int, metadata struct<{', '.join(f'{name}: string' for name in _METADATA_FIELDS)}>, "
    "text_hash string, bucket int"
)
_VECTORS_SCHEMA = "text_hash string, chunks string, embedding array<float>, encoded_in int, bucket int"
_FINGERPRINTS_SCHEMA = "source string, fingerprint string, bucket int"
_HISTORY_SCHEMA = "edition int, texts_encoded bigint, vectors_written bigint"

# Embeddings are several times larger than their text, so this yields files of a few hundred megabytes.
_TEXT_BYTES_PER_BUCKET = 64 * 2**20
_MAX_BUCKETS = 2**17

# A document rolls over to the next chunk table bucket after this many chunks, so long documents do not cause skew.
_CHUNKS_PER_GROUP = 128


def _build_chunk_rows(documents: DataFrame) -> DataFrame:
    """Split documents into one row per chunk, with the chunk text in the `chunks` column."""
    chunks = document_chunks(
        spread(documents, *(PIECE_KEY if has_pieces(documents) else ["source"]))
    )
    return chunks.select(
        *CHUNK_KEY,
        F.col("text").alias("chunks"),
        F.struct(*_METADATA_FIELDS).alias("metadata"),
    )


def encode_for_search(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Chunk documents and add packed embeddings, for searching or indexing without building a store."""
    return embed(
        spread(_build_chunk_rows(documents), *CHUNK_KEY),
        "chunks",
        encoder,
        DOCUMENT_MODE,
        packed=True,
    )


class VectorStore:
    """A directory of three tables: ``vectors`` by text hash, the ``chunks`` mapping and ``documents`` fingerprints.

    A refresh only appends to the vectors table. In the two narrow tables, it rewrites the buckets that contain a
    changed document. The store records its encoder's signature and rejects any other encoder.
    """

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder):
        self.spark = spark
        self.path = path
        self.encoder = encoder
        self._settings_path = f"{path}/store.json"
        self._vectors = PartitionedTable(
            spark, f"{path}/vectors", _VECTORS_SCHEMA, ["bucket"]
        )
        self._chunks = PartitionedTable(
            spark, f"{path}/chunks", _CHUNKS_SCHEMA, ["bucket"]
        )
        self._documents = PartitionedTable(
            spark, f"{path}/documents", _FINGERPRINTS_SCHEMA, ["bucket"]
        )

    def exists(self) -> bool:
        """Return whether the store has been fully built."""
        return (
            files.exists(self.spark, self._settings_path) and "history" in self._note()
        )

    def state(self) -> str:
        """Return a version token that changes before the chunks do, so that an index can detect it is stale."""
        return self._settings()["state"]

    def read(self, *extra_columns: str) -> DataFrame:
        """Return one row per chunk: id, source, chunk_no, chunks (its text), metadata and embedding.

        The `id` is derived from source and chunk number, so it is stable across runs. `extra_columns` may include
        `text_hash` and `encoded_in`, the edition in which the vector was computed.
        """
        chunks = self.chunk_list().withColumn(
            "id", F.sha2(F.concat_ws("#", *CHUNK_KEY), 256)
        )
        joined = skew_join(chunks, self._vectors.read(), ["text_hash"], "inner", "id")
        return joined.select(
            "id", *CHUNK_KEY, "chunks", "metadata", "embedding", *extra_columns
        )

    def chunk_list(self) -> DataFrame:
        """Return the source, chunk_no, metadata and `text_hash` of every chunk."""
        self._settings()
        return self._chunks.read().drop("bucket")

    def vectors(self) -> DataFrame:
        """Return the text_hash, chunks, embedding and encoded_in of each distinct text referenced by a chunk."""
        unused = workspace.written(self._unused().drop("bucket"))
        return exclude_keys(self._vectors.read(), unused, unused.count()).drop("bucket")

    def vectors_of(self, hashes: DataFrame, hash_count: int) -> DataFrame:
        """Look up the `vectors` rows for `hash_count` values of `text_hash`, reading only their buckets."""
        bucket_ids = hashes.select(
            _text_bucket(self._settings()["buckets"]).alias("bucket")
        )
        return having_keys(
            self._vectors.read(self._vectors.partitions_of(bucket_ids)),
            hashes,
            hash_count,
        ).drop("bucket")

    def history(self) -> DataFrame:
        """Return the number of distinct texts encoded and vectors written for each `edition`, starting at 1."""
        return create_local_dataframe(
            self.spark, self._settings()["history"], _HISTORY_SCHEMA
        )

    def build(self, documents: DataFrame, buckets: int | None = None) -> None:
        """Rebuild the whole store as edition 1. If encoding fails, the existing data is preserved."""
        with workspace.scratch_tables(self.spark) as materialize:
            document_stats = materialize(_compute_fingerprints(documents))
            if buckets is None:
                estimated_buckets = (
                    document_stats.agg(F.sum("bytes")).first()[0] or 0
                ) // _TEXT_BYTES_PER_BUCKET
                buckets = min(
                    max(estimated_buckets, self.spark.sparkContext.defaultParallelism),
                    _MAX_BUCKETS,
                )
            chunks = materialize(_build_hashed_chunks(documents, buckets))
            self._vectors.replace(self._encode(chunks, buckets, edition=1))
            files.write_json(self.spark, self._settings_path, {})
            fingerprints = document_stats.withColumn("bucket", _bucket(buckets))
            steps = [
                lambda: self._chunks.replace(chunks.repartitionById(buckets, "bucket")),
                lambda: self._documents.replace(
                    fingerprints.repartitionById(buckets, "bucket")
                ),
                chunks.select("text_hash").distinct().count,
                self._vectors.read().count,
            ]
            *_, text_count, vector_count = map_concurrently(
                self.spark, lambda step: step(), steps
            )
        sign(self.spark, self.path, self.encoder)
        self._save({"buckets": buckets, "history": [[1, text_count, vector_count]]})

    def refresh(self, documents: DataFrame) -> DataFrame:
        """Sync the store to `documents`, creating a new edition if anything changed, and return each `document_state`.

        The state is ``added``, ``changed``, ``removed`` or ``kept``. Only texts missing from the store are encoded.
        Vectors are written first and fingerprints last, so retrying a failed refresh detects the same changes and
        reuses the vectors already written.
        """
        settings = self._settings()
        buckets = settings["buckets"]
        edition = len(settings["history"]) + 1
        states = workspace.written(
            self._compare(documents).withColumn("bucket", _bucket(buckets))
        )
        changes = states.where("document_state <> 'kept'")
        if changes_by_bucket := dict(changes.groupBy("bucket").count().collect()):
            sources = changes.select("source")
            change_count = sum(changes_by_bucket.values())
            with workspace.scratch_tables(self.spark) as materialize:
                new_chunks = materialize(
                    _build_hashed_chunks(
                        having_keys(documents, sources, change_count), buckets
                    )
                )
                metrics = self._add_vectors(new_chunks, buckets, edition, materialize)
                self._save(settings)
                self._swap_chunks(sources, change_count, new_chunks, buckets)
            fingerprints = having_keys(
                states.dropna(subset="fingerprint"),
                changes.select("bucket"),
                change_count,
            )
            affected_partitions = {(str(bucket),) for bucket in changes_by_bucket}
            self._documents.replace(
                fingerprints.repartitionById(buckets, "bucket"), affected_partitions
            )
            self._save(
                settings | {"history": [*settings["history"], [edition, *metrics]]}
            )
        return states.select("source", "document_state")

    def purge(self) -> int:
        """Delete texts and vectors that are no longer referenced by any chunk, and return the number deleted.

        Until purged they cannot be retrieved, but they avoid re-encoding if the same text reappears.
        """
        with workspace.scratch_tables(self.spark) as materialize:
            unused = materialize(self._unused())
            if unused_count := unused.count():
                affected_partitions = self._vectors.partitions_of(unused)
                retained = exclude_keys(
                    self._vectors.read(affected_partitions),
                    unused.drop("bucket"),
                    unused_count,
                )
                self._vectors.replace(
                    retained.repartitionById(self._settings()["buckets"], "bucket"),
                    affected_partitions,
                )
            return unused_count

    def _note(self) -> dict:
        return files.read_json(self.spark, self._settings_path)

    def _settings(self) -> dict:
        if not self.exists():
            raise ValueError(f"{self.path} holds no complete vector store; build it")
        check_signature(self.spark, self.path, self.encoder)
        return self._note()

    def _save(self, settings: dict) -> None:
        files.write_json(
            self.spark, self._settings_path, settings | {"state": uuid.uuid4().hex}
        )

    def _unused(self) -> DataFrame:
        stored_hashes = self._vectors.read().select("text_hash", "bucket")
        return stored_hashes.join(
            self.chunk_list().select("text_hash").distinct(), "text_hash", "left_anti"
        )

    def _compare(self, documents: DataFrame) -> DataFrame:
        stored_fingerprints = self._documents.read().selectExpr(
            "source", "fingerprint AS stored"
        )
        state = (
            F.when(F.isnull("stored"), "added")
            .when(F.isnull("fingerprint"), "removed")
            .when(F.col("stored") != F.col("fingerprint"), "changed")
            .otherwise("kept")
        )
        joined = _compute_fingerprints(documents).join(
            stored_fingerprints, "source", "full"
        )
        return joined.select("source", "fingerprint", state.alias("document_state"))

    def _add_vectors(
        self,
        chunks: DataFrame,
        buckets: int,
        edition: int,
        materialize: workspace.Materializer,
    ) -> tuple[int, int]:
        """Encode and append the texts of `chunks` not yet stored. Return the counts of texts encoded and rows added."""
        stored_hashes = self._vectors.read().select("text_hash")
        matched_hashes = having_keys(
            stored_hashes, chunks.select("text_hash"), chunks.count()
        )
        new_texts = materialize(
            chunks.select("text_hash", "chunks")
            .distinct()
            .join(matched_hashes, "text_hash", "left_anti")
        )
        if not (text_count := new_texts.count()):
            return 0, 0
        count_before = stored_hashes.count()
        self._vectors.append(self._encode(new_texts, buckets, edition))
        return text_count, self._vectors.read().count() - count_before

    def _swap_chunks(
        self, sources: DataFrame, source_count: int, new_chunks: DataFrame, buckets: int
    ) -> None:
        """Replace all chunks of `sources` with `new_chunks`, rewriting only the affected buckets."""
        old_chunks = having_keys(
            self._chunks.read().select("source", "bucket"), sources, source_count
        )
        affected_partitions = self._chunks.partitions_of(
            union_by_name([old_chunks, new_chunks])
        )
        retained = exclude_keys(
            self._chunks.read(affected_partitions), sources, source_count
        )
        self._chunks.replace(
            union_by_name([retained, new_chunks]).repartitionById(buckets, "bucket"),
            affected_partitions,
        )

    def _encode(self, chunks: DataFrame, buckets: int, edition: int) -> DataFrame:
        """Encode each distinct text once, one task per bucket. Shuffle first, as embeddings are larger than text."""
        texts = chunks.select("text_hash", "chunks").distinct()
        bucketed = texts.withColumns(
            {"encoded_in": F.lit(edition), "bucket": _text_bucket(buckets)}
        )
        return embed(
            bucketed.repartitionById(buckets, "bucket"),
            "chunks",
            self.encoder,
            DOCUMENT_MODE,
        )


def _compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return each document's size in `bytes` and a `fingerprint` of its type and text, combining pieces in order."""
    fingerprint = F.sha2(F.concat_ws("", F.sha2("document_type", 256), "text"), 256)
    hashed = documents.withColumns(
        {"fingerprint": fingerprint, "bytes": F.octet_length("text")}
    )
    if not has_pieces(documents):
        return hashed.select("source", "fingerprint", "bytes")
    piece_hashes = F.sort_array(F.collect_list(F.struct("piece_no", "fingerprint")))[
        "fingerprint"
    ]
    combined_hash = F.when(F.size(piece_hashes) == 1, piece_hashes[0]).otherwise(
        F.sha2(F.array_join(piece_hashes, ""), 256)
    )
    return hashed.groupBy("source").agg(
        combined_hash.alias("fingerprint"), F.sum("bytes").alias("bytes")
    )


def _bucket(buckets: int, offset_expr: str = "0") -> Column:
    return F.expr(
        f"int((pmod(xxhash64(source), {buckets}) + {offset_expr}) % {buckets})"
    )


def _text_bucket(buckets: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(text_hash), {buckets}))")


def _build_hashed_chunks(documents: DataFrame, buckets: int) -> DataFrame:
    bucket = _bucket(buckets, f"chunk_no DIV {_CHUNKS_PER_GROUP}")
    return _build_chunk_rows(documents).withColumns(
        {"text_hash": F.sha2("chunks", 256), "bucket": bucket}
    )
