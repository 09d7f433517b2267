"""Unsupervised topic clustering: spherical k-means on hashed TF-IDF vectors, using only built-in Spark functions.

Plain k-means would cluster by language, so scores and memberships are both mean-centered per language. This is
equivalent to subtracting each language's mean vector before clustering. The centroid table has a bounded size. Sums
over texts use integer arithmetic so that the topics do not depend on how the corpus is partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.corpus import deterministic_uniform
from paymart.operators.skew import skew_join
from paymart.sources.workspace import (
    Materializer,
    scratch_tables,
    short_lived_shuffles,
    written,
)

# Number of hash buckets for terms and languages. These bound the size of the broadcast tables.
TERM_BUCKETS = 1 << 16
LANGUAGES = 1 << 12
MAX_TOPICS = 64

# Fixed-point scale factor for weights, scores and memberships.
UNIT = 1_000_000

# Approximate minimum mini-batch size. The sampling fraction doubles on each pass, and the last pass uses all texts.
_MIN_BATCH_SIZE = 20_000


def text_key() -> Column:
    """Hash `text` and `lang` into `text_key`, the join key for topic assignments."""
    return F.xxhash64("text", "lang", F.isnull("lang")).alias("text_key")


def hash_terms(text: str | Column) -> Column:
    """Return the distinct hash buckets of the lowercased words (sequences of letters) in `text`."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)
    return F.array_distinct(
        F.transform(words, lambda word: F.hash(word).bitwiseAND(TERM_BUCKETS - 1))
    )


def learn_topics(
    docs: DataFrame, num_topics: int = 6, passes: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster `docs` and return `text_key` and a `topic` in [0, `num_topics`) per distinct (`text`, `lang`) pair.

    Texts are deduplicated first, so heavy duplication cannot create a topic. Long texts are not truncated. Null texts
    and texts without letters get no topic. A null language is treated as its own language, and ties go to the lowest
    topic id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 2 <= num_topics <= MAX_TOPICS or passes < 1:
        raise ValueError(
            f"there must be 2 to {MAX_TOPICS} topics, and at least one pass"
        )
    topic_cols = [f"topic{i}" for i in range(num_topics)]
    language = F.hash("lang").bitwiseAND(LANGUAGES - 1).alias("language")
    with scratch_tables(docs.sparkSession) as materialize, short_lived_shuffles(
        docs.sparkSession
    ):
        texts = materialize(
            docs.select(
                text_key(), language, hash_terms("text").alias("terms")
            ).distinct()
        )
        num_texts = texts.count()
        squared_idf = (
            F.rint(UNIT * F.log((num_texts + 1) / F.count("*")) ** 2).cast("bigint") + 1
        )
        idf_weights = materialize(
            _explode_terms(texts).groupBy("term").agg(squared_idf.alias("rarity"))
        )
        random_signs = [
            (F.hash("term", F.lit(seed), F.lit(col)).bitwiseAND(2) - 1).alias(col)
            for col in topic_cols
        ]
        centroids = idf_weights.select("*", *random_signs)
        for passes_left in reversed(range(passes)):
            batch = texts.where(
                deterministic_uniform("text_key", seed=seed)
                < max(0.5**passes_left, _MIN_BATCH_SIZE / max(num_texts, 1))
            )
            sums = _centroid_sums(
                batch, _nearest(batch, centroids, topic_cols, materialize), topic_cols
            )
            centroids = materialize(sums.join(F.broadcast(idf_weights), "term"))
        return written(
            _nearest(texts, centroids, topic_cols, materialize).select(
                "text_key", "topic"
            )
        )


def with_topics(docs: DataFrame, topics: DataFrame) -> DataFrame:
    """Left join `topics` on `text_key`, replacing any existing `topic` column and dropping the join key.

    `docs` must have `doc_id` and `text_key`. Unmatched rows get a null topic.
    """
    return skew_join(docs.drop("topic"), topics, ["text_key"], "left", "doc_id").drop(
        "text_key"
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.withColumn("term", F.explode("terms")).drop("terms")


def _centre_by_language(df: DataFrame, cols: list[str]) -> DataFrame:
    """Subtract the per-language mean from each column in `cols`."""
    means = df.groupBy("language").agg(
        *(F.expr(f"sum({col}) DIV count(*) AS mean_{col}") for col in cols)
    )
    centered = (f"{col} - mean_{col} AS {col}" for col in cols)
    return df.join(F.broadcast(means), "language").selectExpr(
        *df.drop(*cols).columns, *centered
    )


def _nearest(
    texts: DataFrame,
    centroids: DataFrame,
    topic_cols: list[str],
    materialize: Materializer,
) -> DataFrame:
    """Return each text's nearest centroid by cosine similarity (`topic`) and its vector norm (`length`)."""
    norms = centroids.agg(
        *(F.expr(f"sqrt(sum(rarity * pow({col}, 2)))") for col in topic_cols)
    ).first()
    scales = {
        col: UNIT / (norm or 1) * F.col("rarity")
        for col, norm in zip(topic_cols, norms, strict=True)
    }
    weights = centroids.withColumns(
        {
            col: F.rint(F.col(col) * scale).cast("bigint")
            for col, scale in scales.items()
        }
    )
    by_text = (
        _explode_terms(texts)
        .join(F.broadcast(weights), "term")
        .groupBy("text_key", "language")
    )
    cosines = (
        F.expr(f"bigint(rint(sum({col}) / sqrt(sum(rarity)))) AS {col}")
        for col in topic_cols
    )
    scores = _centre_by_language(
        materialize(by_text.agg(F.sqrt(F.sum("rarity")).alias("length"), *cosines)),
        topic_cols,
    )
    topic = (F.array_position(F.array(*topic_cols), F.greatest(*topic_cols)) - 1).cast(
        "int"
    )
    return scores.select("text_key", "language", "length", topic.alias("topic"))


def _centroid_sums(
    texts: DataFrame, assignments: DataFrame, topic_cols: list[str]
) -> DataFrame:
    """For each term and topic, sum centered membership divided by vector norm over the texts containing the term."""
    one_hot = assignments.selectExpr(
        "*",
        *(f"IF(topic = {i}, {UNIT}L, 0) AS {col}" for i, col in enumerate(topic_cols)),
    )
    weights = (
        f"bigint(rint({col} * sqrt({UNIT}) / length)) AS {col}" for col in topic_cols
    )
    weighted_texts = texts.join(
        _centre_by_language(one_hot, topic_cols).selectExpr("text_key", *weights),
        "text_key",
    )
    return (
        _explode_terms(weighted_texts)
        .groupBy("term")
        .agg(*(F.sum(col).alias(col) for col in topic_cols))
    )
