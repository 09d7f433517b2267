import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paymart.llm import fingerprints
from paymart.llm.corpus import read_documents
from paymart.llm.fingerprints import compute_fingerprint, with_fingerprints
from tests.llm.corpora import with_clashing_columns
from tests.support import physical_plan, tuples


def of(text: str | None):
    return compute_fingerprint(F.lit(text))


def test_fingerprints_match_iff_paragraph_multisets_match(corpus):
    spark, corpus_dir, docs = corpus
    fingerprints_df = with_fingerprints(
        with_clashing_columns(read_documents(spark, corpus_dir))
    )
    rows = tuples(fingerprints_df.select("text", fingerprints.to_hex("fingerprint")))
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), digest)
        for text, digest in rows
    }
    assert len(rows) == len(docs)
    assert (
        len(pairs)
        == len({paragraphs for paragraphs, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert not any(
        operator in physical_plan(fingerprints_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ("a\nb\nc", "c\n\na\nb\n", True),
        (None, "", True),
        ("a\na\nb", "a\nb", False),
        ("a\na", "", False),
        ("a b", "a\nb", False),
    ],
)
def test_fingerprint_ignores_order_but_not_multiplicity(spark, left, right, equal):
    assert spark.range(1).select(of(left) == of(right)).first()[0] is equal


def test_fingerprint_updates_incrementally_without_original_text(spark):
    updated = fingerprints.inserted(
        fingerprints.subtract_paragraphs(of("a\nb\nb"), F.lit(["b", None])),
        F.lit(["c", "d"]),
    )
    invariants = [
        updated == of("d\na\nb\nc"),
        fingerprints.merge_fingerprints(of("a\nb"), of("b")) == of("b\nb\na"),
        fingerprints.subtract_paragraphs(of("a"), F.lit(["a"]))
        == fingerprints.empty_fingerprint(),
        fingerprints.inserted(of("a"), F.lit(None)) == of("a"),
        fingerprints.from_hex(fingerprints.to_hex(of("a\nb"))) == of("a\nb"),
    ]
    assert all(spark.range(1).select(F.array(*invariants)).first()[0])


@pytest.mark.parametrize("ending", [None, "", "x", "\nx\ny"])
def test_suffix_update_matches_recomputed_fingerprint(spark, ending):
    text = F.lit("ab\n\n😀c\nab\n")
    prefix_length = F.col("id").cast("int")
    updated = fingerprints.update_fingerprint_suffix(
        compute_fingerprint(text), text, prefix_length, F.lit(ending)
    )
    recomputed = compute_fingerprint(
        F.concat(F.left(text, prefix_length), F.lit(ending or ""))
    )
    assert spark.range(12).where(updated == recomputed).count() == 12


def test_lanes_wrap_on_overflow(spark):
    for lane, doubled_lane in (("7fffffff", "fffffffe"), ("80000003", "00000006")):
        lanes = fingerprints.from_hex(F.lit(lane * fingerprints.LANES))
        merged_hex = fingerprints.to_hex(fingerprints.merge_fingerprints(lanes, lanes))
        assert (
            spark.range(1).select(merged_hex).first()[0]
            == doubled_lane * fingerprints.LANES
        )


def test_similarity_approximates_paragraph_overlap(spark):
    def build_text(start: str):
        return F.expr(
            f"array_join(transform(sequence({start}, {start} + 19), n -> concat(id, ' ', n)), '\\n')"
        )

    pairs_df = spark.range(300).withColumn("shift", F.col("id") % 3 * 10)
    pairs_df = pairs_df.withColumns(
        {
            "left": compute_fingerprint(build_text("0")),
            "right": compute_fingerprint(build_text("shift")),
        }
    )
    means = dict(
        tuples(
            pairs_df.groupBy("shift").agg(F.avg(fingerprints.likeness("left", "right")))
        )
    )
    assert means == {
        0: 1,
        10: pytest.approx(0.5, abs=0.05),
        20: pytest.approx(0.05, abs=0.05),
    }


def test_unrelated_texts_have_low_similarity(spark):
    pairs_df = spark.range(2_000).withColumns(
        {side: compute_fingerprint(F.expr(f"'{side}' || id")) for side in ("a", "b")}
    )
    assert (
        np.percentile(tuples(pairs_df.select(fingerprints.likeness("a", "b"))), 99)
        < 0.15
    )


def plain_lanes(text: str) -> np.ndarray:
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        for lane in range(fingerprints.LANES)
    ]
    digests = [
        hashlib.sha256(line.encode()).digest() for line in text.split("\n") if line
    ]
    hashes = np.array(
        [
            [xxhash.xxh64_intdigest(digest, seed) for seed in seeds]
            for digest in digests
        ],
        np.uint64,
    )
    return (hashes.view(np.int64) >> 48 | 1).sum(axis=0)


def test_lanes_and_similarity_match_reference(spark):
    texts = {"a": "one\n\ntwö\none", "b": "one\nthree"}
    fingerprints_df = spark.range(1).select(
        *(of(text).alias(name) for name, text in texts.items())
    )
    a, b = map(plain_lanes, texts.values())
    expected = (
        a.tolist(),
        b.tolist(),
        pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b)),
    )
    assert tuples(
        fingerprints_df.withColumn("likeness", fingerprints.likeness("a", "b"))
    ) == [expected]
