import numpy as np
import pytest

from paymart.plans.retrieval import learned_encoder_retrieval
from paymart.retrieval.encoders import DOCUMENT_MODE, Encoder, embed
from paymart.retrieval.latent import LatentModel
from paymart.retrieval.matrices import MAX_SCORE_CELLS
from paymart.retrieval.pretrained import onnx_encoder
from paymart.session import create_local_dataframe
from tests import brute_force
from tests.support import read_table_rows, tuples


def test_learned_encoder_meets_min_hit_rate_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    results = {
        row.case_id: row
        for row in learned_encoder_retrieval(spark, sample_dir, str(tmp_path)).collect()
    }
    cases = read_table_rows(sample_dir, "retrieval_cases")
    chunks = brute_force.chunks(sample_dir)
    paths = {chunk["heading_path"].lower() for chunk in chunks.values()}
    answerable = [
        c
        for c in cases
        if c["question"].strip()
        and any(c["expected_topic"].lower() in p for p in paths)
    ]
    assert len(results) == len(cases)
    assert len(answerable) >= 100
    assert np.mean([results[case["case_id"]].passed for case in answerable]) >= 0.7

    encoder = LatentModel.load(spark, str(tmp_path)).encoder()
    doc_vectors = brute_force.normalize(
        encoder.encode_all([chunk["text"] for chunk in chunks.values()], "document")
    )
    for case, vector in zip(
        cases,
        encoder.encode_all([case["question"] for case in cases], "query"),
        strict=True,
    ):
        expected_score = (
            pytest.approx((doc_vectors @ brute_force.normalize(vector)).max(), abs=1e-4)
            if vector.any()
            else None
        )
        assert results[case["case_id"]].top_score == expected_score


def test_cooccurring_words_have_similar_embeddings(harsh):
    texts = [
        "refund reversal",
        "reversal refund credit",
        "gateway timeout",
        "timeout gateway latency",
    ] * 30
    encoder = LatentModel.learn(
        create_local_dataframe(harsh, zip(texts), "text string"), dimension=2, passes=4
    ).encoder()
    credit, refund, latency = brute_force.normalize(
        encoder.encode_all(["Credit?", "refund", "latency"], "query")
    )
    assert credit @ refund > 0.95
    assert abs(credit @ latency) < 0.2


def test_large_vocabulary_is_not_truncated(spark):
    texts = [
        " ".join(f"w{number:06d}" for number in range(start, start + 100))
        for start in range(0, 100_000, 100)
    ]
    encoder = LatentModel.learn(
        create_local_dataframe(spark, zip(texts), "text string")
    ).encoder()
    doc_vectors = brute_force.normalize(encoder.encode_all(texts, "document"))
    query_vectors = encoder.encode_all([texts[0][:160], texts[-1][-160:]], "query")
    assert (query_vectors @ doc_vectors.T).argmax(axis=1).tolist() == [
        0,
        len(texts) - 1,
    ]


def test_learned_encoder_retrieval_returns_no_rows_for_empty_input(spark, empty_dir):
    assert learned_encoder_retrieval(spark, empty_dir).isEmpty()


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def one_hot_model(vocab_size: int) -> bytes:
    """Build a stub ONNX model whose hidden state for each token is its one-hot vector."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    weights = encode_protobuf(
        (1, vocab_size),
        (1, vocab_size),
        (2, 1),
        (8, "table"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    gather_node = encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    graph = encode_protobuf(
        (1, gather_node),
        (2, "lookup"),
        (5, weights),
        (11, encode_value_info("input_ids", 7)),
        (12, encode_value_info("states", 1)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_pretrained_encoder_does_not_truncate_long_text(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = ["[CLS]", "query", "fee", "tax"]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {word: n for n, word in enumerate(vocabulary)}, "fee"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(one_hot_model(len(vocabulary)))

    model_files = str(tmp_path / "model.onnx"), str(tmp_path / "tokenizer.json")
    encoder = onnx_encoder(
        "one-hot", *model_files, prefixes={"query": "query "}, max_tokens=3, dimension=4
    )
    texts_df = create_local_dataframe(
        spark, [("fee " * 99 + "tax",), (" ",), ("tax",)], "text string"
    )
    long_vector, blank_vector, short_vector = (
        vector for _, vector in tuples(embed(texts_df, "text", encoder, "document"))
    )
    assert long_vector == pytest.approx(brute_force.normalize([50, 0, 99, 1]))
    assert blank_vector == [0] * 4
    assert short_vector == pytest.approx(brute_force.normalize([1, 0, 0, 1]))
    assert encoder.encode_all(["tax"], "query")[0] == pytest.approx(
        brute_force.normalize([1, 1, 0, 1])
    )


def test_large_batch_is_encoded_in_bounded_blocks(spark):
    class BatchSizeEncoder(Encoder):
        """Stub encoder whose vectors hold the text parsed as an integer, followed by the batch size."""

        def encode_all(self, texts, mode):
            vectors = np.full((len(texts), self.dimension), len(texts), np.float32)
            vectors[:, 0] = list(map(int, texts))
            return vectors

    texts_df = spark.range(0, 2_500, 1, 1).selectExpr("id", "string(id) AS text")
    encoder = BatchSizeEncoder("telling", None)
    rows = tuples(
        embed(texts_df, "text", encoder, DOCUMENT_MODE).selectExpr(
            "id", "embedding[0]", "embedding[1]"
        )
    )
    assert [row[:2] for row in rows] == [(row_id, row_id) for row_id in range(2_500)]
    assert max(row[2] for row in rows) * encoder.dimension <= MAX_SCORE_CELLS
