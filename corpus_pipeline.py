"""Corpus preprocessing pipeline: language filtering, deduplication, mixture sampling and tokenization.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return exactly the `documents` columns. Handling of nulls,
empty texts and duplicate rows is documented by each stage's operator. All stages accept an empty DataFrame.
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import bpe
from paymart.llm.corpus import DOCUMENT_COLUMNS, read_documents
from paymart.llm.jaccard import cluster_by_jaccard, deduplicate_by_cluster
from paymart.llm.language import LanguageModel, identify_languages, train_language_model
from paymart.llm.mixing import sample_mixture, word_count
from paymart.llm.plans import BYTE_RANKS, MIX_FRACTION, MIX_TARGETS
from paymart.llm.substrings import remove_repeats
from paymart.llm.topics import learn_topics, text_key, with_topics
from paymart.llm.vocabularies import vocabulary_path
from paymart.session import build_session
from paymart.sources.workspace import scratch_tables, short_lived_shuffles, written


def drop_unidentified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents rejected by the language ID model and fill null `lang` values with its prediction.

    The model is trained on `docs` by default. With no model and no labelled text, warn and keep all rows.
    """
    model = model or train_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no document has a language to learn from, so none is dropped for its language",
            stacklevel=2,
        )
        return docs.select(DOCUMENT_COLUMNS)
    accepted_df = identify_languages(docs.select(DOCUMENT_COLUMNS), model).where(
        ~F.col("rejected")
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest ID."""
    return deduplicate_by_cluster(
        docs.select(DOCUMENT_COLUMNS), cluster_by_jaccard(docs, count_links=False)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, recompute `n_chars`, and drop documents with every word removed."""
    deduped_df = remove_repeats(docs, carry=DOCUMENT_COLUMNS)
    is_unchanged = F.col("n_removed") == 0
    retained_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return retained_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mixture of sources, languages and topics, using a topic model trained on `docs`."""
    features_df = docs.select(
        *DOCUMENT_COLUMNS, text_key(), word_count("text").alias("n_tokens")
    )
    labelled_df = with_topics(features_df, learn_topics(docs))
    return sample_mixture(labelled_df, MIX_TARGETS, "n_tokens", MIX_FRACTION).select(
        DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE and return `doc_id`, `token_ids` and `n_tokens`."""
    return bpe.encode(docs, vocabulary_path(BYTE_RANKS)).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("language_id", drop_unidentified),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize, short_lived_shuffles(spark):
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds the table documents")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
