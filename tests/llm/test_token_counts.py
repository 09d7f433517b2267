import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from paymart.llm import plans
from paymart.llm.token_counts import TokenCounter, count_tokens
from paymart.llm.vocabularies import vocabulary_path
from tests.llm import corpora
from tests.support import bag, physical_plan

TOKENIZER_FILES = [plans.BYTE_TOKENIZER, plans.WORD_TOKENIZER, plans.SENTENCE_PIECES]


def reference_token_counter(name: str):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_match_full_text_tokenization(corpus):
    spark, folder, docs = corpus
    count_fn = reference_token_counter(plans.BYTE_TOKENIZER)
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), count_fn(doc["text"] or ""))
        for doc in docs
    ]
    assert bag(plans.token_counts(spark, folder)) == Counter(
        (*row, row[2] > 1_024) for row in expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_every_safe_boundary_preserves_counts(name):
    # Synthetic fragments that combine to cover every boundary type.
    fragments = [
        *"aZ7 \n\t,.'é中。、は😀_²İ́ \x1c\x85▁",
        "  ",
        "'s",
        "the",
        " of",
        "<|endoftext|>",
        "</s>",
        "\r\n",
    ]
    rng = random.Random(0)
    counter = TokenCounter.read(vocabulary_path(name))
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3_000)
    ]
    assert sum(len(counter.pieces(text, 1)) - 1 for text in texts) > 1_000
    counts = counter.count(pa.array(texts), piece_chars=1, batch_bytes=50)
    assert counts.tolist() == list(map(reference_token_counter(name), texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_large_texts_and_duplicates_are_counted_in_chunks(cramped, name):
    text = " ".join(corpora.generate_words(0, 9_000, "de"))
    rows = [corpora.document(doc_id, text) for doc_id in (1, 1, 2, None)] + [
        corpora.document(3, None)
    ]
    docs = corpora.with_clashing_columns(corpora.create_documents_df(cramped, rows))
    full_text_counts = len(text.encode()), reference_token_counter(name)(text)
    expected = {
        (1, *full_text_counts): 2,
        (2, *full_text_counts): 1,
        (None, *full_text_counts): 1,
        (3, 0, 0): 1,
    }
    assert bag(count_tokens(docs, vocabulary_path(name))) == expected


def test_batch_byte_sizes_are_balanced_for_skewed_text_lengths():
    counter = TokenCounter.read(vocabulary_path(plans.BYTE_TOKENIZER))
    batch_sizes = []

    def record_batch_size(chunks: list[str]) -> list[int]:
        batch_sizes.append(len("".join(chunks).encode()))
        return [0] * len(chunks)

    counter.vocabulary.lengths = record_batch_size
    texts = [
        " ".join(corpora.generate_words(seed, length, "ru"))
        for seed, length in enumerate([5, 9_000, *[20] * 300, 3_000])
    ]
    counter.count(pa.array(texts), piece_chars=100, batch_bytes=4_000)
    assert len(batch_sizes) > 40 and all(
        3_600 < size < 4_400 for size in batch_sizes[:-1]
    )


def test_cross_word_tokenizer_encodes_full_texts_without_truncation(tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    )
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=3)
    tokenizer.save(str(tmp_path / "joining.json"))
    counter = TokenCounter.read(str(tmp_path / "joining.json"))
    assert counter.count(pa.array(["a " * 50, "a", None]), piece_chars=1).tolist() == [
        50,
        1,
        0,
    ]


def test_udf_returns_counts_instead_of_token_arrays(spark, sample_dir):
    plan = physical_plan(plans.token_counts(spark, sample_dir))
    assert "ArrowEvalPython" in plan and "array<" not in plan
    with pytest.raises(ValueError, match="at least 1"):
        count_tokens(
            corpora.create_documents_df(spark, []),
            vocabulary_path(plans.BYTE_TOKENIZER),
            piece_chars=0,
        )
