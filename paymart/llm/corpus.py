"""Schemas, readers and helpers for text corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators.skew import estimate_size_bytes, spread
from paymart.sources.raw import RawZone

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        RawZone(spark, data_dir).path("documents")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `conversations` table, which has one row per turn, from `data_dir`."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        RawZone(spark, data_dir).path("conversations")
    )


def select_text_columns(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small to give each core an input split. Larger ones are returned unchanged."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        spread(docs, "doc_id")
        if estimate_size_bytes(docs) < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(*keys: str | Column, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on `keys` and `seed`, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
