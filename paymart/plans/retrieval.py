"""Plans for the knowledge base and for vector search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paymart.operators.skew import spread
from paymart.retrieval import chunking, questions
from paymart.retrieval.encoders import Encoder, token_count_encoder
from paymart.retrieval.index import TARGET_RECALL, VectorIndex
from paymart.retrieval.latent import LatentModel
from paymart.retrieval.neighbours import build_neighbour_graph
from paymart.retrieval.search import TOP_K, nearest_to_vector
from paymart.retrieval.store import VectorStore, encode_for_search
from paymart.schema import EMBEDDINGS, KNOWLEDGE_DOCS, RETRIEVAL_CASES
from paymart.sources.raw import RawZone
from paymart.sources.workspace import new_folder

DEFAULT_ENCODER = token_count_encoder()
EMBEDDING_DIMENSION = 64


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawZone(spark, data_dir).read(KNOWLEDGE_DOCS)


def _encode_chunks(spark: SparkSession, data_dir: str, encoder: Encoder) -> DataFrame:
    return encode_for_search(_documents(spark, data_dir), encoder)


def _read_retrieval_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawZone(spark, data_dir).read(RETRIEVAL_CASES)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawZone(spark, data_dir).read(EMBEDDINGS)


def markdown_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sections by heading, each with its heading path."""
    return chunking.markdown_sections(spread(_documents(spark, data_dir), "source"))


def document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks prefixed with their heading path."""
    return chunking.document_chunks(spread(_documents(spark, data_dir), "source"))


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chunk counts and sizes per document and for the whole corpus."""
    return chunking.chunk_stats(spread(_documents(spark, data_dir), "source"))


def knowledge_base_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Chunk and encode every document, overwrite the vector store, and return its rows."""
    store = VectorStore(
        spark, output_dir or new_folder(spark, "knowledge-base"), encoder
    )
    store.build(_documents(spark, data_dir))
    return store.read()


def question_retrieval(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Retrieve the `k` most similar chunks for each question using exact search."""
    return questions.retrieve(
        _encode_chunks(spark, data_dir, encoder),
        _read_retrieval_cases(spark, data_dir),
        encoder,
        k,
    )


def retrieval_evaluation(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Check whether each test question's top hit mentions the expected topic, and add the overall accuracy."""
    evaluated_hits = questions.evaluate_top_hits(
        _encode_chunks(spark, data_dir, encoder),
        _read_retrieval_cases(spark, data_dir),
        encoder,
    )
    return questions.with_accuracy(evaluated_hits.drop("source", "chunk_no"))


def retrieval_accuracy(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Return top-1 accuracy as one row: the share of test questions whose top hit mentions the expected topic."""
    chunks = _encode_chunks(spark, data_dir, encoder)
    return questions.compute_accuracy(
        questions.evaluate_top_hits(
            chunks, _read_retrieval_cases(spark, data_dir), encoder
        )
    )


def approximate_question_retrieval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    num_probes: int | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index the knowledge base and retrieve the top `k` chunks per question, probing just enough to reach `recall`."""
    index_dir = output_dir or new_folder(spark, "chunk-index")
    cases = _read_retrieval_cases(spark, data_dir)
    index = questions.index_chunks(
        _encode_chunks(spark, data_dir, encoder), index_dir, encoder
    )
    return questions.retrieve_from_index(index, cases, encoder, k, num_probes, recall)


def exact_indexed_retrieval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Index the knowledge base and retrieve the exact top `k` per question, pruning clusters that cannot contain them."""
    return approximate_question_retrieval(
        spark, data_dir, output_dir, k, encoder=encoder, recall=1
    )


def learned_encoder_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an unsupervised encoder on the chunks, save it, and evaluate its top hit for each test question."""
    model = LatentModel.learn(document_chunks(spark, data_dir))
    model.save(spark, output_dir or new_folder(spark, "encoder"))
    encoder = model.encoder()
    chunks = _encode_chunks(spark, data_dir, encoder)
    return questions.evaluate_top_hits(
        chunks, _read_retrieval_cases(spark, data_dir), encoder
    ).drop("question")


def vector_search(
    spark: SparkSession,
    data_dir: str,
    query_vector: Sequence[float] = (1.0,) * EMBEDDING_DIMENSION,
    k: int = TOP_K,
) -> DataFrame:
    """Return the `k` stored vectors most similar to `query_vector`."""
    return nearest_to_vector(_vectors(spark, data_dir), query_vector, ["vec_id"], k)


def approximate_vector_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_K,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index the stored vectors and find each one's `k` approximate nearest neighbours at the target `recall`."""
    vectors = _vectors(spark, data_dir).drop("label")
    index_dir = output_dir or new_folder(spark, "vector-index")
    return build_neighbour_graph(
        VectorIndex.build(vectors, index_dir, ["vec_id"], EMBEDDING_DIMENSION),
        k,
        recall,
    ).hits


def vector_index_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, lists: int = 16
) -> DataFrame:
    """Train a vector index to convergence, save it, and return each vector's inverted list and centroid similarity."""
    vectors = _vectors(spark, data_dir).drop("label")
    index_dir = output_dir or new_folder(spark, "vector-index")
    index = VectorIndex.build(
        vectors, index_dir, ["vec_id"], EMBEDDING_DIMENSION, lists, settled=True
    )
    return index.members.selectExpr(
        "vec_id", "list_no", "centre_similarity AS similarity"
    )
