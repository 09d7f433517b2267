"""Run each corpus operator on the tables in a data directory, producing results small enough to store and compare."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paymart.llm import bpe
from paymart.llm.chat import parse_chatml_turns, unescape
from paymart.llm.copies import with_group_row_numbers
from paymart.llm.corpus import in_fold, read_documents
from paymart.llm.jaccard import cluster_by_jaccard
from paymart.llm.language import identify_languages, train_language_model
from paymart.llm.mixing import Temperature, sample_mixture, word_count
from paymart.llm.prefix_trie import PrefixTrie
from paymart.llm.quality import evaluate_quality
from paymart.llm.substrings import remove_repeats
from paymart.llm.suffix_model import train_suffix_model
from paymart.llm.token_counts import count_tokens
from paymart.llm.token_files import read_token_files, write_token_files
from paymart.llm.topics import learn_topics, text_key, with_topics
from paymart.llm.vocabularies import ByteRanks, SentencePieces, vocabulary_path
from paymart.operators.lookups import having_keys, exclude_keys
from paymart.operators.skew import get_hot_key_threshold
from paymart.sources.workspace import new_folder, written

# Default mixture: sample 60% of the tokens, flattening the topic and language distributions slightly and sources more.
MIX_TARGETS = {
    "topic": Temperature(1.05),
    "lang": Temperature(1.2),
    "source": Temperature(1.4),
}
MIX_FRACTION = 0.6

BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECES = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 1_024


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture, returning each document with its learned topic, word count and probability."""
    docs = read_documents(spark, data_dir)
    doc_metadata = written(
        docs.select(
            "doc_id", "source", "lang", text_key(), word_count("text").alias("n_tokens")
        )
    )
    return sample_mixture(
        written(with_topics(doc_metadata, learn_topics(docs))),
        MIX_TARGETS,
        "n_tokens",
        MIX_FRACTION,
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read back each document's offset, length and checksum."""
    folder = folder or new_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        folder,
        vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_documents(spark, data_dir), count_links=False)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `near_duplicate_classes` plus each document's exact match count, which requires comparing more pairs."""
    return cluster_by_jaccard(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages found in an earlier document, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's quality metrics, token fertility under two public vocabularies, and filter decision."""
    vocabularies = {
        "piece": SentencePieces.read(vocabulary_path(SENTENCE_PIECES, tokenizer_dir)),
        "multi": ByteRanks.read(vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)),
    }
    quality_results = evaluate_quality(read_documents(spark, data_dir), vocabularies)
    return quality_results.withColumn("outside", F.array_join("outside", " "))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the corpus."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a suffix tree trained on a 90% split of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    scores = train_suffix_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def trie_digests(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a digest of the sorted, comma-separated ids of conversations ending there.

    For hot nodes, ids are sorted and concatenated in chunks across tasks. Only the final hashing is sequential.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.as_py() for batch in batches for chunk in batch.to_struct_array()
        )
        for node, node_chunks in groupby(chunks, lambda chunk: chunk["node"]):
            ids_hash = hashlib.sha256()
            for chunk in node_chunks:
                ids_hash.update(
                    f"{',' if chunk['part'] else ''}{chunk['ids']}".encode()
                )
            yield pa.record_batch(
                {"node": [node], "ends_sha256": [ids_hash.hexdigest()]}
            )

    ends = trie.ends.select("node", "conv_id")
    chunk_size = get_hot_key_threshold(trie.ends.sparkSession)
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    hot_nodes = (
        ends.groupBy("node").count().where(F.col("count") > chunk_size).select("node")
    )
    n_hot_nodes = hot_nodes.count()
    digests = (
        exclude_keys(ends, hot_nodes, n_hot_nodes)
        .groupBy("node")
        .agg(F.sha2(ids_csv, 256).alias("ends_sha256"))
    )
    if n_hot_nodes:
        ranked = with_group_row_numbers(
            having_keys(ends, hot_nodes, n_hot_nodes), "node", ["conv_id"]
        )
        chunks = ranked.groupBy("node", F.expr(f"place DIV {chunk_size} AS part")).agg(
            ids_csv.alias("ids")
        )
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "part")
        digests = digests.union(
            sorted_chunks.mapInArrow(hash_chunks, "node string, ends_sha256 string")
        )
    nodes = trie.nodes.join(digests, "node", "left").drop("node", "parent")
    return nodes.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return digests of each one's turns and of the text its loss mask selects.

    Hashing streams through a conversation's chunks in order, one at a time. Unsplit conversations are not shuffled.
    """
    schema = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
        formatted_chars bigint"""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def hash_conversation(conv_id: int | None, chunks: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for chunk in chunks:
            for role, text in parse_chatml_turns(chunk["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            loss_text = "".join(
                unescape(chunk["text"][span["start"] : span["end"]])
                for span in chunk["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            row["loss_chars"] += len(loss_text)
            row["formatted_chars"] += len(chunk["text"])
        return row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.as_py() for batch in batches for chunk in batch.to_struct_array()
        )
        for rows in batched(
            (
                hash_conversation(*group)
                for group in groupby(chunks, lambda chunk: chunk["conv_id"])
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    sorted_chunks = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        formatted.where("is_whole")
        .union(sorted_chunks)
        .mapInArrow(hash_batches, schema)
    )
