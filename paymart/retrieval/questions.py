"""Batch retrieval from the knowledge base for a table of questions, and evaluation of the results.

Questions are rows of (case_id, question); test cases also have an `expected_topic`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.frames import with_totals
from paymart.retrieval.encoders import QUERY_MODE, Encoder, check_signature, embed, sign
from paymart.retrieval.index import TARGET_RECALL, VectorIndex
from paymart.retrieval.search import TOP_K, nearest
from paymart.retrieval.store import CHUNK_KEY


def encode_questions(questions: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode questions as search queries with the columns (query_id, embedding)."""
    queries = questions.selectExpr("case_id AS query_id", "question")
    return embed(queries, "question", encoder, QUERY_MODE, packed=True).drop("question")


def retrieve(
    chunks: DataFrame, questions: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Return the top `k` encoded `chunks` for each question, using exact search with no similarity threshold.

    A question without a valid embedding, such as a blank one, produces no rows.
    """
    corpus = chunks.selectExpr(*CHUNK_KEY, "chunks AS text", "metadata", "embedding")
    hits = nearest(
        corpus, encode_questions(questions, encoder), CHUNK_KEY, encoder.dimension, k
    )
    return hits.withColumnRenamed("query_id", "case_id")


def index_chunks(chunks: DataFrame, path: str, encoder: Encoder) -> VectorIndex:
    """Build a vector index of the encoded chunks, storing their keys and heading paths but not their text."""
    entries = chunks.select(*CHUNK_KEY, "metadata.heading_path", "embedding")
    index = VectorIndex.build(entries, path, CHUNK_KEY, encoder.dimension)
    sign(index.spark, path, encoder)
    return index


def retrieve_from_index(
    index: VectorIndex,
    questions: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
    probes: int | None = None,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return `k` index hits per question, searching the nearest `probes` lists or, if unset, targeting `recall`."""
    check_signature(index.spark, index.path, encoder)
    hits = index.search(encode_questions(questions, encoder), k, probes, recall=recall)
    return hits.withColumnRenamed("query_id", "case_id")


def evaluate_top_hits(
    chunks: DataFrame, cases: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return each case with its top hit. `passed` is true if the heading path contains the topic, ignoring case."""
    corpus = chunks.selectExpr(
        *CHUNK_KEY, "metadata.heading_path AS top_heading", "embedding"
    )
    top_hits = nearest(
        corpus, encode_questions(cases, encoder), CHUNK_KEY, encoder.dimension, k=1
    )
    contains_topic = F.contains(F.lower("top_heading"), F.lower("expected_topic"))
    return cases.join(
        top_hits.withColumnRenamed("query_id", "case_id"), "case_id", "left"
    ).select(
        "case_id",
        "question",
        *CHUNK_KEY,
        "top_heading",
        F.col("similarity").alias("top_score"),
        F.coalesce(contains_topic, F.lit(False)).alias("passed"),
    )


def _totals() -> dict[str, Column]:
    return {"total_passed": F.count_if("passed"), "total_cases": F.count("*")}


def _accuracy_percent() -> Column:
    """Return accuracy as an integer percentage, rounding half to even."""
    return F.bround(F.try_divide(F.col("total_passed") * 100, "total_cases")).cast(
        "int"
    )


def compute_accuracy(results: DataFrame) -> DataFrame:
    """Return one row with the passed count, the total case count and the accuracy percentage."""
    totals = results.agg(*[total.alias(name) for name, total in _totals().items()])
    return totals.withColumn("accuracy_pct", _accuracy_percent())


def with_accuracy(results: DataFrame) -> DataFrame:
    """Add the metrics from `compute_accuracy` to every evaluated case."""
    return with_totals(results, **_totals()).withColumn(
        "accuracy_pct", _accuracy_percent()
    )
