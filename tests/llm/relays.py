"""Helpers for measuring peak task memory when payloads reach their shards through a multi-stage shuffle."""

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession

from paymart.llm import blocks
from tests.llm.corpora import document, create_documents_df, generate_words
from tests.support import bag, session_settings

NUM_BLOCKS = 12


def _run_with_peak_bytes(
    docs_df: DataFrame, job: Callable[[DataFrame], DataFrame], settings: dict[str, str]
) -> tuple[Counter, int]:
    """Run `job` and return its rows and the peak number of bytes that any task unpacked at once."""

    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(int), staticmethod(max)

    peak_bytes = docs_df.sparkSession.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_unpack = blocks.unpack

    def unpack_and_record_size(payloads):
        rows = original_unpack(payloads)
        peak_bytes.add(rows.nbytes)
        return rows

    with pytest.MonkeyPatch.context() as patch, session_settings(
        docs_df.sparkSession, settings
    ):
        patch.setattr(blocks, "unpack", unpack_and_record_size)
        return bag(job(docs_df)), peak_bytes.value


def assert_task_memory_bounded(
    spark: SparkSession, job: Callable[[DataFrame], DataFrame], scale: int = 1
) -> None:
    """Assert that `job` returns the same rows with similar peak memory when the block count exceeds fan-out by one."""
    rows = [document(doc_id, generate_words(doc_id % 500, 40)) for doc_id in range(600)]
    block_bytes = (
        sum(len(row[1].encode()) + 64 for row in rows) // (NUM_BLOCKS * scale) + 1
    )
    docs_df = create_documents_df(spark, rows).coalesce(1)
    settings = {blocks.BLOCK_BYTES_SETTING: str(block_bytes)}
    expected, one_stage_peak = _run_with_peak_bytes(docs_df, job, settings)
    actual, two_stage_peak = _run_with_peak_bytes(
        docs_df, job, settings | {blocks.FAN_OUT_SETTING: str(NUM_BLOCKS - 1)}
    )
    print(f"bytes held at once: {one_stage_peak} in one step, {two_stage_peak} in two")
    assert actual == expected
    assert 0 < two_stage_peak < 2 * one_stage_peak
