"""A homomorphic hash of the multiset of a document's paragraphs.

Each paragraph is hashed to a high-dimensional vector, and a fingerprint is the sum of these vectors modulo 2**32.
Fingerprints are therefore independent of paragraph order and can be updated incrementally after an edit. The vectors
are random with zero mean, so the cosine similarity of two fingerprints estimates that of their paragraph counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The estimated cosine similarity of unrelated texts has a standard deviation of 1 / sqrt(LANES).
LANES = 288
LANE_BITS = 32
ENTRY_BITS = 16

_HEX_DIGITS_PER_LANE = LANE_BITS // 4


def split_paragraphs(text: str | Column) -> Column:
    """Split a text into its non-empty lines, without trimming them. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def empty_fingerprint() -> Column:
    """Return the all-zero fingerprint of a text with no paragraphs."""
    return F.array_repeat(F.lit(0).cast("bigint"), LANES)


def _wrap_to_int32(lanes: Column) -> Column:
    """Wrap each lane modulo 2**32 into the signed 32-bit range."""
    return F.transform(
        lanes,
        lambda lane: F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS),
    )


def _accumulate_hashes(
    fingerprint: str | Column, paragraphs: str | Column, sign: int
) -> Column:
    def hash_lane(digest: Column, lane_index: Column) -> Column:
        return F.shiftright(F.xxhash64(lane_index, digest), 64 - ENTRY_BITS).bitwiseOR(
            1
        )

    def add_digest(lanes: Column, digest: Column) -> Column:
        return F.transform(lanes, lambda lane, i: lane + sign * hash_lane(digest, i))

    non_null = F.array_compact(F.coalesce(paragraphs, F.array().cast("array<string>")))
    return F.aggregate(
        F.transform(non_null, lambda x: F.unhex(F.sha2(x, 256))),
        fingerprint,
        add_digest,
        _wrap_to_int32,
    )


def inserted(fingerprint: str | Column, paragraphs: str | Column) -> Column:
    """Add an array of paragraphs to a fingerprint. Null arrays and null paragraphs are ignored."""
    return _accumulate_hashes(fingerprint, paragraphs, 1)


def subtract_paragraphs(fingerprint: str | Column, paragraphs: str | Column) -> Column:
    """Subtract an array of paragraphs from a fingerprint."""
    return _accumulate_hashes(fingerprint, paragraphs, -1)


def merge_fingerprints(left: str | Column, right: str | Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return _wrap_to_int32(F.zip_with(left, right, lambda x, y: x + y))


def update_fingerprint_suffix(
    fingerprint: str | Column,
    text: str | Column,
    prefix_length: Column,
    new_suffix: str | Column,
) -> Column:
    """Return the fingerprint of `text` with everything after `prefix_length` characters replaced by `new_suffix`.

    Only the paragraphs affected by the edit are hashed. A null text or suffix is treated as empty.
    """
    partial_paragraph = F.substring_index(F.left(text, prefix_length), "\n", -1)
    old, new = (
        split_paragraphs(F.concat_ws("", partial_paragraph, suffix))
        for suffix in (F.substr(text, prefix_length + 1), new_suffix)
    )
    return inserted(subtract_paragraphs(fingerprint, old), new)


def compute_fingerprint(text: str | Column) -> Column:
    """Compute the fingerprint of a full text as an array of lanes."""
    return inserted(empty_fingerprint(), split_paragraphs(text))


def likeness(left: str, right: str) -> Column:
    """Estimate paragraph overlap as cosine similarity clamped to [0, 1]. Only equal fingerprints score exactly 1."""

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(F.col(left) == F.col(right), 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1 - 1e-9))
    )


def to_hex(fingerprint: str | Column) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    hex_lanes = F.transform(
        fingerprint,
        lambda lane: F.lpad(
            F.hex(F.pmod(lane, F.lit(1 << LANE_BITS))), _HEX_DIGITS_PER_LANE, "0"
        ),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: str | Column) -> Column:
    """Decode a fingerprint from a hex string produced by `to_hex`."""
    hex_lanes = F.regexp_extract_all(
        hex_string, F.lit(f"(.{{{_HEX_DIGITS_PER_LANE}}})")
    )
    return _wrap_to_int32(
        F.transform(hex_lanes, lambda lane: F.conv(lane, 16, 10).cast("bigint"))
    )


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of `text_col` as `output_col`, replacing any existing column of that name.

    Null or empty texts get the all-zero fingerprint, and long texts are not truncated. Every occurrence of a repeated
    paragraph counts. Rows are hashed independently, without a shuffle, so duplicate rows and other columns have no
    effect. Empty input produces empty output.
    """
    return docs.withColumn(output_col, compute_fingerprint(text_col))
