"""Corpus tokenisation that encodes each distinct word only once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    from_list_array,
    list_sums,
    numbers,
    whole,
)
from paymart.llm.blocks import Block, Blocks, Shards, LookupRequest, block_bytes
from paymart.llm.corpus import select_text_columns
from paymart.llm.vocabularies import TOKEN_IDS
from paymart.llm.words import Words, argsort_by_prefix, hash_strings, text_slices

# Dictionary-encoded texts: the distinct words, and each text as a list of indices into them.
ExplodedWords = tuple[pa.StringArray, pa.ListArray]

_WORDS_PER_CALL = 4096
_BLOCK_SCALE = 2


def dictionary_encode_words(
    chunks: Iterable[tuple[pa.StringArray, np.ndarray]],
) -> ExplodedWords:
    """Dictionary-encode consecutive chunks of texts, each given as (words, word count per text)."""
    words, counts = zip(*chunks, strict=True)
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return encoded.dictionary, to_list_array(
        encoded.indices, lengths_to_offsets(np.concatenate(counts))
    )


def explode_words(texts: pa.ChunkedArray) -> ExplodedWords:
    """Split texts on ASCII whitespace, which is dropped, and dictionary-encode the words."""
    chunks = (Words(texts[rows]) for rows in text_slices(texts))
    return dictionary_encode_words((words.strings(), words.counts) for words in chunks)


def gather_and_flatten(
    index_lists: pa.ListArray, value_lists: pa.ListArray
) -> pa.ListArray:
    """For each list in `index_lists`, concatenate the entries of `value_lists` at those indices."""
    indices, offsets = from_list_array(index_lists)
    gathered = value_lists.take(indices)
    return to_list_array(
        gathered.flatten(),
        lengths_to_offsets(list_sums(numbers(gathered.value_lengths()), offsets)),
    )


def split_document_batches(docs: DataFrame) -> list[DataFrame]:
    """Split `docs` into one batch per shuffle stage needed to route their words to their shards.

    Each stage keeps a copy of the words and token ids on disk. Processing the batches sequentially limits disk usage
    across all stages to what one stage would need for the whole input.
    """
    num_batches = Shards.for_texts(
        select_text_columns(docs), block_bytes(docs.sparkSession) * _BLOCK_SCALE
    ).steps
    batch_id = F.pmod(F.hash("doc_id", "text"), F.lit(num_batches))
    return (
        [docs.where(batch_id == i) for i in range(num_batches)]
        if num_batches > 1
        else [docs]
    )


def encode_distinct_words(
    docs: DataFrame,
    explode_fn: Callable[[pa.ChunkedArray], ExplodedWords],
    encode_fn: Callable[[list[str]], list[list[int]]],
    postprocess_fn: Callable[[pa.Table, pa.ListArray], pa.Table],
    schema: str,
) -> DataFrame:
    """Explode texts into words with positions, encode each distinct word once, and join the token ids back.

    Only distinct words and their token ids are shuffled by word; positions stay with their document block.
    `postprocess_fn` receives small batches of documents with their token ids in text order and returns rows of `schema`.
    """

    def build_lookup_request(block_docs: pa.Table) -> LookupRequest:
        words, word_indices = explode_fn(block_docs["text"])
        # Sorted words share byte and token id prefixes with their neighbours, so both compress better.
        sort_order = argsort_by_prefix(words)
        words = words.take(sort_order)
        return LookupRequest(
            pa.table({"word": words}), hash_strings(words), (word_indices, sort_order)
        )

    def encode_requested_words(requests: pa.Table) -> pa.Table:
        dict_array = whole(requests["word"]).dictionary_encode()
        batch_starts = range(0, len(dict_array.dictionary), _WORDS_PER_CALL)
        word_batches = (
            dict_array.dictionary.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in batch_starts
        )
        token_ids = pa.chunked_array(
            [pa.array(encode_fn(words), TOKEN_IDS) for words in word_batches], TOKEN_IDS
        )
        return pa.table({"ids": whole(token_ids).take(dict_array.indices)})

    def reassemble_documents(
        block: Block, request: LookupRequest, responses: pa.Table
    ) -> pa.Table:
        word_indices, sort_order = request.notes
        token_ids = whole(responses["ids"]).take(pc.inverse_permutation(sort_order))
        slices = text_slices(block.docs["text"])
        return pa.concat_tables(
            postprocess_fn(
                block.docs[rows], gather_and_flatten(word_indices[rows], token_ids)
            )
            for rows in slices
        )

    return Blocks(docs, scale=_BLOCK_SCALE).look_up(
        build_lookup_request, encode_requested_words, reassemble_documents, schema
    )
