"""A queryable knowledge base: a vector store and an index kept in sync with it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.operators.lookups import having_keys, exclude_keys
from paymart.operators.skew import skew_join
from paymart.retrieval.encoders import Encoder, sign
from paymart.retrieval.index import TARGET_RECALL, VectorIndex
from paymart.retrieval.questions import encode_questions, retrieve_from_index
from paymart.retrieval.search import TOP_K
from paymart.retrieval.store import CHUNK_KEY, VectorStore
from paymart.retrieval.tuning import SearchParams
from paymart.sources import files, workspace
from paymart.sources.documents import RANGE_BYTES, with_document_type, read_files

_INDEX_COLUMNS = ["text_hash", "embedding"]


class KnowledgeBase:
    """The vector store at `path`, with an index of its distinct texts in ``<path>/index``."""

    def __init__(self, spark: SparkSession, path: str, encoder: Encoder):
        self.spark = spark
        self.store = VectorStore(spark, path, encoder)
        self._index_path = f"{path}/index"
        self._state_path = f"{path}/index/state.json"

    def build(self, documents: DataFrame) -> None:
        """Rebuild the store and its index from `documents`."""
        self.store.build(documents)
        self._reindex()

    def refresh(self, documents: DataFrame) -> DataFrame:
        """Sync the store and index with `documents`, and return each source's `document_state`.

        Both write vectors only for new texts, and the index tombstones texts that no chunk references any more.
        The index is rebuilt from the stored vectors if it has outgrown its lists or was already stale.
        """
        was_current = self._is_current()
        states = self.store.refresh(documents)
        if not was_current:
            self._reindex()
        elif not self._is_current():
            index = VectorIndex(self.spark, self._index_path)
            store_hashes = self.store.chunk_list().select("text_hash")
            joined = (
                store_hashes.distinct()
                .withColumn("is_wanted", F.lit(True))
                .join(index.members, "text_hash", "full")
            )
            with workspace.scratch_tables(self.spark) as materialize:
                changes = materialize(
                    joined.where("is_wanted IS NULL OR list_no IS NULL").select(
                        "text_hash", "is_wanted"
                    )
                )
                to_insert = changes.where("is_wanted").drop("is_wanted")
                to_delete = changes.where("is_wanted IS NULL")
                index.update(
                    self.store.vectors_of(to_insert, to_insert.count()).select(
                        _INDEX_COLUMNS
                    ),
                    to_delete,
                )
            self._note_current()
        return states

    def tune(
        self, questions: DataFrame, k: int = TOP_K, recall: float = TARGET_RECALL
    ) -> SearchParams | None:
        """Tune search parameters on a few hundred representative `questions` and cache them for later searches."""
        return self._index().tune(
            workspace.written(encode_questions(questions, self.store.encoder)),
            k,
            recall,
            True,
        )

    def ask(
        self,
        questions: DataFrame,
        k: int = TOP_K,
        probes: int | None = None,
        recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return `k` similar chunks, with their `text` and `metadata`, for each (case_id, question) row.

        Only the questions are encoded. See `VectorIndex.search` for `probes` and `recall`. Chunks with identical text
        are ranked consecutively, ordered by source and chunk number.
        """
        hits = workspace.written(
            retrieve_from_index(
                self._index(), questions, self.store.encoder, k, probes, recall
            )
        )
        hashes = hits.select("text_hash")
        num_hits = hits.count()
        # Among chunks with the same text, only the first `k` can appear in the results.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("text_hash").orderBy(*CHUNK_KEY)
        )
        chunks = having_keys(self.store.chunk_list(), hashes, num_hits).withColumn(
            "copy_no", duplicate_rank
        )
        texts = self.store.vectors_of(hashes, num_hits).selectExpr(
            "text_hash", "chunks AS text"
        )
        chunks = chunks.where(F.col("copy_no") <= k).join(texts, "text_hash")
        rank = F.row_number().over(
            Window.partitionBy("case_id").orderBy("rank", "copy_no")
        )
        results = skew_join(hits, chunks, ["text_hash"], "inner", "case_id").withColumn(
            "rank", rank
        )
        return results.where(F.col("rank") <= k).select(
            "case_id", "rank", *CHUNK_KEY, "text", "metadata", "similarity"
        )

    def _index(self) -> VectorIndex:
        if not self._is_current():
            raise ValueError(
                f"{self.store.path} has no current index; build or refresh it"
            )
        return VectorIndex(self.spark, self._index_path)

    def _reindex(self) -> None:
        encoder = self.store.encoder
        VectorIndex.build(
            self.store.vectors().select(_INDEX_COLUMNS),
            self._index_path,
            ["text_hash"],
            encoder.dimension,
        )
        sign(self.spark, self._index_path, encoder)
        self._note_current()

    def _is_current(self) -> bool:
        indexed_state = files.exists(self.spark, self._state_path) and files.read_json(
            self.spark, self._state_path
        )
        return indexed_state == {"state": self.store.state()}

    def _note_current(self) -> None:
        files.write_json(self.spark, self._state_path, {"state": self.store.state()})


def ingest_folder(
    folder: str,
    document_types: DataFrame | Mapping[str, str] | None,
    store: VectorStore,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Rebuild `store` from all Markdown files under `folder`, recursively, and return a per-file ingestion report.

    `document_types` maps paths to types. A file's `status` is ``stored``, ``no_chunks``, or ``unreadable`` if it is not
    UTF-8, which does not fail the job. Chunk counts, lengths in code points and embedding sums come from the store.
    """
    documents = workspace.written(
        with_document_type(
            read_files(store.spark, folder, range_bytes=range_bytes),
            document_types,
            None,
        )
    )
    unreadable_sources = documents.where("text IS NULL").select("source")
    store.build(exclude_keys(documents, unreadable_sources, unreadable_sources.count()))
    aggregations = {
        "chunk_count": F.count("*"),
        "chunk_chars": F.sum(F.length("chunks")),
        "embedding_sum": F.sum(
            F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x)
        ).cast("bigint"),
    }
    chunk_stats = (
        store.read()
        .groupBy("source")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    source_files = documents.groupBy("source", "document_type", "byte_count").agg(
        F.expr("bool_or(text IS NULL) AS unreadable")
    )
    status = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.isnull("chunk_count"), "no_chunks")
        .otherwise("stored")
    )
    return source_files.join(chunk_stats, "source", "left").select(
        F.col("source").alias("path"),
        "document_type",
        "byte_count",
        status.alias("status"),
        *(F.zeroifnull(name).alias(name) for name in aggregations),
    )
