"""Text quality rules based on repetition counts, symbol counts and tokenisation metrics from public vocabularies.

Normal prose in a given language has a stable characters-per-token ratio, few raw byte tokens and high token entropy.
Encoded data, broken encodings and filler fall outside the accepted ranges (bands) derived from texts in that language.
Fixed per-script hard limits also apply, so a group that is mostly low quality cannot pass on its own statistics.
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    list_sums,
    numbers,
    offsets_to_parent_indices,
    find_run_offsets,
    whole,
)
from paymart.llm.corpus import select_text_columns
from paymart.llm.distinct_words import (
    split_document_batches,
    encode_distinct_words,
    explode_words,
)
from paymart.llm.vocabularies import ByteRanks, Vocabulary
from paymart.llm.words import GOLDEN_GAMMA, WORD_PATTERN, Words, hash_strings
from paymart.operators.frames import union_by_name
from paymart.operators.skew import skew_join
from paymart.sources.workspace import short_lived_shuffles, written

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "entropy"]

# Minimum UTF-8 word bytes per token in prose of any language, for the scripts that public vocabularies cover.
# Random letters and encoded data average little more than one letter per token.
LEAST_BYTES_PER_TOKEN = {"LATIN": 1.5, "CYRILLIC": 2.4}


@dataclass(frozen=True)
class OutlierThresholds:
    """Allowed deviation from the group median, which is always at least `spreads` times the interquartile range.

    Groups smaller than `min_texts` get no bands. The last two fields are hard limits that override any group's bands.
    """

    chars_per_token_factor: float = 1.15
    added_byte_share: float = 0.05
    entropy_share: float = 0.8
    spreads: float = 4.0
    min_texts: int = 10
    least_entropy: float = 2.5
    least_bytes_per_token: Mapping[str, float] = field(
        default_factory=LEAST_BYTES_PER_TOKEN.copy
    )

    def floor(self, metric: str) -> Column:
        """Return a metric's hard lower limit. Requires the `script`, `word_chars` and `word_bytes` columns."""
        if metric != "chars_per_token":
            return F.lit(self.least_entropy if metric == "entropy" else 0.0)
        by_script = (
            F.when(F.col("script") == script, limit)
            for script, limit in self.least_bytes_per_token.items()
        )
        return F.coalesce(*by_script, F.lit(0.0)) * F.try_divide(
            "word_chars", "word_bytes"
        )

    def limits(self, metric: str, quartiles: Column) -> tuple[Column, Column]:
        """Return a metric's lower and upper bounds, falling back to the hard limits if `quartiles` is null."""
        median = quartiles[1]
        tolerance = self.spreads * (quartiles[2] - quartiles[0])
        unbounded = F.lit(float("inf"))
        low, high = {
            "chars_per_token": (
                median / self.chars_per_token_factor,
                median * self.chars_per_token_factor,
            ),
            "byte_share": (-unbounded, median + self.added_byte_share),
            "entropy": (median * self.entropy_share, unbounded),
        }[metric]
        low = F.least(low, median - tolerance)
        high = F.greatest(high, median + tolerance)
        return F.greatest(low, self.floor(metric)), F.coalesce(high, unbounded)


def _count_duplicate_lines(texts: pa.ChunkedArray) -> np.ndarray:
    lines = pc.split_pattern(whole(texts), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    doc_indices = numbers(lines.value_parent_indices().filter(has_word))
    keys = (
        hash_strings(lines.flatten().filter(has_word))
        + doc_indices.astype(np.uint64) * GOLDEN_GAMMA
    )
    return np.bincount(
        np.delete(doc_indices, np.unique(keys, return_index=True)[1]),
        minlength=len(texts),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = (
        words.window_hashes(starts, REPEAT_WINDOW)
        + words.owners[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    sorted_keys = np.sort(keys)
    repeat_starts = starts[
        numbers(
            pc.is_in(
                keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
            )
        )
    ]
    return list_sums(
        words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW), words.bounds
    )


def _compute_base_counts(texts: pa.ChunkedArray) -> dict[str, np.ndarray]:
    words = Words(texts)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": words.counts,
        "word_chars": list_sums(
            words.solid & (words.data & 0xC0 != 0x80), words.byte_bounds
        ),
        "word_bytes": list_sums(words.ends - words.starts, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _detect_main_script(text: str) -> str:
    """Return the most common script, taken from the first word of each letter's Unicode name."""
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    script_counts: dict[str, int] = {}
    for character, count in zip(
        map(chr, code_points.tolist()), counts.tolist(), strict=True
    ):
        if character.isalpha():
            script = unicodedata.name(character, "OTHER").split()[0]
            script_counts[script] = script_counts.get(script, 0) + count
    return max(script_counts, key=script_counts.get, default="NONE")


def _assign_band_groups(docs: pa.Table) -> dict[str, list[str]]:
    scripts = [_detect_main_script(text.as_py() or "") for text in docs["text"]]
    lang_script_pairs = zip(docs["lang"].to_pylist(), scripts, strict=True)
    groups = [
        f"script:{script}" if lang is None else f"lang:{lang}"
        for lang, script in lang_script_pairs
    ]
    return {"band_group": groups, "script": scripts}


def measure_texts(docs: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Compute each row's `band_group`, main `script`, base counts and three metrics per vocabulary.

    Each word is tokenised with one leading space. `<name>_chars_per_token` counts only the code points in words,
    `<name>_byte_share` is the fraction of tokens that are raw bytes, and `<name>_entropy` is in bits per token.
    """
    byte_flags = [vocabulary.byte_flags() for vocabulary in vocabularies.values()]
    # Give each vocabulary its own range in a common id space so that they can share one shuffle.
    id_offsets = lengths_to_offsets([len(flags) for flags in byte_flags]).tolist()
    is_byte = np.concatenate(byte_flags)

    def encode(words: list[str]) -> list[list[int]]:
        combined_ids: list[list[int]] = [[] for _ in words]
        for first_id, vocabulary in zip(
            id_offsets, vocabularies.values(), strict=False
        ):
            inputs = (
                [f" {word}" for word in words]
                if isinstance(vocabulary, ByteRanks)
                else words
            )
            for ids, vocab_ids in zip(
                combined_ids, vocabulary.encode(inputs), strict=True
            ):
                ids.extend(map(first_id.__add__, vocab_ids))
        return combined_ids

    def compute_metrics(batch: pa.Table, token_lists: pa.ListArray) -> pa.Table:
        columns = (
            {"doc_id": batch["doc_id"]}
            | _assign_band_groups(batch)
            | _compute_base_counts(batch["text"])
        )
        ids, offsets = from_list_array(token_lists)
        key_type = np.min_scalar_type(-len(batch) * id_offsets[-1] - 1)
        keys = np.sort(
            offsets_to_parent_indices(offsets).astype(key_type) * id_offsets[-1] + ids
        )
        run_offsets = find_run_offsets(keys)
        (doc_indices, ids), counts = np.divmod(
            keys[run_offsets[:-1]], id_offsets[-1]
        ), np.diff(run_offsets)
        for name, first_id, end_id in zip(
            vocabularies, id_offsets, id_offsets[1:], strict=False
        ):
            in_vocab = np.flatnonzero((ids >= first_id) & (ids < end_id))
            terms = (
                counts[in_vocab],
                counts[in_vocab] * is_byte[ids[in_vocab]],
                counts[in_vocab] * np.log2(counts[in_vocab]),
            )
            n_tokens, n_byte_tokens, weighted_log_sum = (
                np.bincount(doc_indices[in_vocab], term, len(batch)) for term in terms
            )
            total = np.maximum(n_tokens, 1)
            values = (
                columns["word_chars"] / total,
                n_byte_tokens / total,
                np.log2(total) - weighted_log_sum / total,
            )
            for metric, value in zip(MEASURES, values, strict=True):
                columns[f"{name}_{metric}"] = pa.array(value, mask=n_tokens == 0)
        return pa.table(columns)

    fields = ["doc_id bigint", "band_group string", "script string"]
    fields += [f"{name} bigint" for name in (*BASE_COUNTS, "word_bytes")]
    fields += [
        f"{name}_{metric} double" for name in vocabularies for metric in MEASURES
    ]
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = select_text_columns(docs, lang.cast("string").alias("lang"))
    return encode_distinct_words(
        texts, explode_words, encode, compute_metrics, ", ".join(fields)
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    thresholds: OutlierThresholds = OutlierThresholds(),
) -> DataFrame:
    """Return the metrics from `measure_texts` with `base_failed`, `kept` and the list of metrics `outside` their band.

    A text fails the base rules if it has fewer than 50 words or if more than half of them are in repeated trigrams.
    The remaining texts determine the bands of their group: their `lang`, or their main script if it is null or missing.
    A text is kept if it passes the base rules and is within every band (inclusive). Texts in undersized groups are only
    checked against the hard limits, which do not constrain characters per token for unlisted scripts.

    Null or blank texts get zero counts and null metrics, and fail. Long texts are not truncated. Each input row yields
    one output row, and duplicates and rows without an id still count towards the bands. Other columns are ignored, and
    empty input yields an empty result.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    with short_lived_shuffles(docs.sparkSession):
        metrics = union_by_name(
            [
                written(measure_texts(batch, vocabularies))
                for batch in split_document_batches(docs)
            ]
        )
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    metric_cols = {
        f"{name}_{metric}": metric for name in vocabularies for metric in MEASURES
    }

    # Round to limit cardinality, which bounds the exact percentile's aggregation state regardless of group size.
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
        for name in metric_cols
    ]
    group_stats = (
        metrics.where(~F.col("base_failed"))
        .groupBy("band_group")
        .agg(F.count("*").alias("texts"), *quartiles)
    )
    baselines = written(group_stats.where(F.col("texts") >= thresholds.min_texts))
    range_checks = {
        name: F.col(name).between(
            *thresholds.limits(metric, F.col(f"{name}_quartiles"))
        )
        for name, metric in metric_cols.items()
    }
    outlier_metrics = F.array_compact(
        F.array(
            *(F.when(~in_range, F.lit(name)) for name, in_range in range_checks.items())
        )
    )
    evaluated = skew_join(
        metrics, baselines, ["band_group"], "left", "doc_id"
    ).withColumn("outside", outlier_metrics)
    is_valid = ~F.col("base_failed") & (F.size("outside") == 0)
    return evaluated.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        is_valid.alias("kept"),
        "band_group",
        *metric_cols,
        "outside",
    )
