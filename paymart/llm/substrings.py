"""Substring deduplication: remove passages that appear in an earlier document, using seed-and-extend matching.

1. Winnowing selects an anchor in every window: the word n-gram with the smallest hash. Identical windows have the
   same anchor at the same offset, so no repeat is missed.
2. Documents are joined on anchors that occur more than once. Each occurrence (a seed) includes its surrounding words.
3. Each seed is extended left and right, word by word, against the earliest seed of its anchor. Text shared only among
   later seeds is then deduplicated by window hash, which avoids pairwise comparisons.
4. Matches that reach the length threshold are joined back to their documents and merged into maximal repeats.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paymart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    list_sums,
    numbers,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
)
from paymart.llm.blocks import PAYLOAD_SCHEMA, Block, Blocks, Shards
from paymart.llm.corpus import select_text_columns
from paymart.llm.words import GOLDEN_GAMMA, Words, mix64, string_array, text_slices

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_marked_runs(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and exclusive end of each maximal run of words selected by `mask`."""
    run_offsets = find_run_offsets(words.owners, mask)
    marked_runs = np.flatnonzero(mask[run_offsets[:-1]])
    return (
        words.owners[run_offsets[marked_runs]],
        run_offsets[marked_runs],
        run_offsets[marked_runs + 1],
    )


def _compute_match_lengths(
    hashes: np.ndarray,
    positions: np.ndarray,
    ref_positions: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in the direction of `step`, up to `max_lengths`."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        offsets = step * lengths[active]
        active = active[
            hashes[positions[active] + offsets]
            == hashes[ref_positions[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _has_earlier_duplicate(
    anchors: np.ndarray, window_hashes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that have a duplicate with a lower rank."""
    order = np.lexsort((ranks, anchors, window_hashes))
    run_offsets = find_run_offsets(anchors[order], window_hashes[order])
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = ranks[order] > np.repeat(
        ranks[order[run_offsets[:-1]]], np.diff(run_offsets)
    )
    return is_duplicate


@dataclass(frozen=True)
class _RepeatFinder:
    """Stages of the seed-and-extend search. Each stage processes a single block or shard."""

    min_words: int
    anchor_words: int
    seeds_per_group: int
    shards: Shards

    def winnow(self, docs: pa.Table) -> tuple[np.ndarray, pa.Table]:
        """Return a block's anchor hashes and, for each, the span of the consecutive windows that selected it.

        In periodic text, successive windows select different occurrences of the same anchor. These form a single seed.
        """
        hashes, seeds = [], []
        for row_slice in text_slices(docs["text"]):
            words = Words(docs["text"][row_slice])
            positions = np.arange(max(len(words) - self.anchor_words + 1, 0))
            ngram_hashes = words.window_hashes(positions, self.anchor_words)
            minima = _sliding_minimum(
                ngram_hashes << 32 | positions.view(np.uint64),
                self.min_words - self.anchor_words + 1,
            )
            windows = words.window_starts(self.min_words)
            selected = (minima[windows] & 0xFFFFFFFF).view(np.int64)
            run_offsets = find_run_offsets(
                words.owners[selected], ngram_hashes[selected]
            )
            anchors = selected[run_offsets[:-1]]
            starts = windows[run_offsets[:-1]]
            ends = windows[run_offsets[1:] - 1] + self.min_words
            doc_indices = words.owners[anchors]
            hashes.append(ngram_hashes[anchors])
            spans = {
                "row": doc_indices + row_slice.start,
                "start": starts - words.bounds[doc_indices],
                "lead": anchors - starts,
            }
            start_bytes, end_bytes = (
                np.array([words.starts[starts], words.ends[ends - 1]])
                - words.byte_bounds[doc_indices]
            )
            seeds.append(
                pa.table(spans | {"first_byte": start_bytes, "end_byte": end_bytes})
            )
        return np.concatenate(hashes), pa.concat_tables(seeds)

    def sow(
        self, block: Block, anchors: np.ndarray, seeds: pa.Table, counts: np.ndarray
    ) -> pa.Table:
        """Shard the seeds of repeated anchors, with their text, by anchor. Salt frequent anchors to limit skew."""
        repeated = np.flatnonzero(counts > 1)
        seeds, anchors, counts = (
            seeds.take(repeated),
            anchors[repeated],
            counts[repeated],
        )
        texts = block.docs["text"].cast(pa.binary()).to_pylist()
        byte_ranges = zip(
            *(seeds[name].to_pylist() for name in ("row", "first_byte", "end_byte")),
            strict=True
        )
        n_groups = ((counts - 1) // self.seeds_per_group + 1).astype(np.uint64)
        salts = (
            mix64(repeated.view(np.uint64) * GOLDEN_GAMMA + np.uint64(block.number))
            % n_groups
        )
        seed_columns = {name: seeds[name] for name in ("row", "start", "lead")} | {
            "anchor": anchors,
            "rank": block.docs["doc_id"]
            .fill_null(_NULL_ID_SENTINEL)
            .take(seeds["row"]),
            "split": n_groups > 1,
            "span": pa.array(
                [texts[row][start:end] for row, start, end in byte_ranges], pa.string()
            ),
        }
        return self.shards.send(
            pa.table(seed_columns), self.shards.of(mix64(anchors + salts)), block.number
        )

    def extend(self, shard: int, seeds: pa.Table) -> pa.Table:
        """Find repeats among a shard's seeds, in batches of whole anchors, and shuffle them to the next stage."""
        seeds = seeds.sort_by([("anchor", "ascending"), ("rank", "ascending")])
        group_offsets = find_run_offsets(numbers(seeds["anchor"]))
        batch_offsets = np.unique(
            group_offsets[
                np.searchsorted(
                    group_offsets,
                    [0, *(row_slice.stop for row_slice in text_slices(seeds["span"]))],
                )
            ]
        )
        matches = pa.concat_tables(
            self._matches(seeds[start:end])
            for start, end in zip(batch_offsets, batch_offsets[1:], strict=False)
        )
        targets = np.where(
            numbers(matches["sure"]),
            numbers(matches["block"]),
            self.shards.of(numbers(matches["window"])),
        )
        return self.shards.send(matches, targets, shard)

    def _matches(self, seeds: pa.Table) -> pa.Table:
        """Return confirmed repeats, plus the windows of salted anchors that must be checked against other groups."""
        words = Words(seeds["span"])
        anchors, ranks, left_lengths = (
            numbers(seeds[name]) for name in ("anchor", "rank", "lead")
        )
        group_offsets = find_run_offsets(anchors)
        earliest = group_offsets[offsets_to_parent_indices(group_offsets)]
        positions = words.bounds[:-1] + left_lengths
        right_lengths = words.counts - left_lengths
        is_later = ranks > ranks[earliest]
        max_left, max_right = (
            np.minimum(lengths, lengths[earliest]) * is_later
            for lengths in (left_lengths, right_lengths)
        )
        starts = positions - _compute_match_lengths(
            words.hashes, positions - 1, positions[earliest] - 1, max_left, -1
        )
        ends = positions + _compute_match_lengths(
            words.hashes, positions, positions[earliest], max_right, 1
        )
        is_long_enough = ends - starts >= self.min_words

        windows = words.window_starts(self.min_words)
        seed_indices = words.owners[windows]
        is_unmatched = (windows < starts[seed_indices]) | (
            windows + self.min_words > ends[seed_indices]
        )
        windows = windows[is_unmatched]
        seed_indices = seed_indices[is_unmatched]
        hashes = words.window_hashes(windows, self.min_words)
        is_duplicate = _has_earlier_duplicate(
            anchors[seed_indices], hashes, ranks[seed_indices]
        )
        is_unresolved = ~is_duplicate & numbers(seeds["split"])[seed_indices]

        def build_spans(
            confirmed: bool,
            indices: np.ndarray,
            span_starts: np.ndarray,
            span_ends: np.ndarray,
            window_hashes: np.ndarray,
        ) -> pa.Table:
            shift = numbers(seeds["start"])[indices] - words.bounds[indices]
            location_columns = {
                "block": seeds["sender"].take(indices),
                "row": seeds["row"].take(indices),
                "start": span_starts + shift,
            }
            match_columns = {
                "anchor": anchors[indices],
                "window": window_hashes,
                "rank": ranks[indices],
                "sure": np.full(len(indices), confirmed),
            }
            return pa.table(
                location_columns | {"end": span_ends + shift} | match_columns
            )

        covered = words.covered(starts[is_long_enough], ends[is_long_enough])
        covered |= words.covered(
            windows[is_duplicate], windows[is_duplicate] + self.min_words
        )
        runs = _find_marked_runs(words, covered)
        unresolved_starts = windows[is_unresolved]
        return pa.concat_tables(
            [
                build_spans(True, *runs, np.zeros(len(runs[0]), np.uint64)),
                build_spans(
                    False,
                    seed_indices[is_unresolved],
                    unresolved_starts,
                    unresolved_starts + self.min_words,
                    hashes[is_unresolved],
                ),
            ]
        )

    def settle(self, shard: int, spans: pa.Table) -> pa.Table:
        """Resolve duplicates across the groups of salted anchors and send all repeats to their documents' blocks."""
        is_repeat = numbers(spans["sure"]).copy()
        unresolved = spans.filter(~is_repeat)
        is_repeat[~is_repeat] = _has_earlier_duplicate(
            *(numbers(unresolved[name]) for name in ("anchor", "window", "rank"))
        )
        spans = spans.filter(is_repeat)
        return self.shards.send(
            spans.select(["row", "start", "end"]), numbers(spans["block"]), shard
        )


def _remove_spans(
    docs: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Remove the given word spans, along with their trailing whitespace, from `docs`."""
    words = Words(docs["text"])
    is_removed = words.covered(words.bounds[rows] + starts, words.bounds[rows] + ends)
    doc_indices, starts, ends = _find_marked_runs(words, is_removed)
    start_bytes = words.starts[starts]
    lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.byte_bounds[doc_indices + 1],
        )
        - start_bytes
    )
    repeat_offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
    remaining_bytes = np.delete(words.data, ranges(start_bytes, lengths))
    texts = string_array(
        remaining_bytes, words.byte_bounds - lengths_to_offsets(lengths)[repeat_offsets]
    )
    repeats = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_indices], ends - words.bounds[doc_indices]],
        ["start", "end"],
    )
    result_columns = {
        "text": texts.take(
            pa.array(np.arange(len(docs)), mask=numbers(docs["text"].is_null()))
        ),
        "n_words": words.counts,
        "n_removed": list_sums(is_removed, words.bounds),
        "repeats": to_list_array(repeats, repeat_offsets),
    }
    return pa.table({name: docs[name] for name in docs.column_names} | result_columns)


def _remove_block_repeats(block: Block, repeats: pa.Table | None) -> pa.Table:
    rows, starts, ends = (
        numbers(repeats[name]) if repeats else np.zeros(0, int)
        for name in ("row", "start", "end")
    )
    tables = []
    for row_slice in text_slices(block.docs["text"]):
        in_slice = (rows >= row_slice.start) & (rows < row_slice.stop)
        tables.append(
            _remove_spans(
                block.docs[row_slice],
                rows[in_slice] - row_slice.start,
                starts[in_slice],
                ends[in_slice],
            )
        )
    return pa.concat_tables(tables)


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 16,
    carry: Sequence[str] = (),
    seeds_per_group: int = 512,
) -> DataFrame:
    """Remove every window of `min_words` words that also appears in a document with a smaller ID.

    Returns `doc_id`, the remaining `text`, the pass-through columns in `carry`, `n_words` (before removal), `n_removed`
    and the maximal `repeats` as zero-based, end-exclusive word ranges. Windows are matched against the original input.
    Words are compared by 64-bit hash without normalization, and whitespace differences are ignored. `anchor_words` and
    `seeds_per_group` are performance settings and never affect the result.

    Texts without repeats are unchanged, nulls stay null, and long texts are not truncated. Repeats within a document,
    or between rows with the same ID, are kept. Null IDs rank last. Each input row produces one output row, other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    texts = select_text_columns(
        docs,
        *(name for name in carry if name not in ("doc_id", "text", *added_schema.names))
    )
    blocks = Blocks(texts)
    finder = _RepeatFinder(min_words, anchor_words, seeds_per_group, blocks.shards)
    seeds = blocks.with_counts(finder.winnow, finder.sow, PAYLOAD_SCHEMA)
    repeats = blocks.shards.apply(
        blocks.shards.apply(seeds, finder.extend, PAYLOAD_SCHEMA),
        finder.settle,
        PAYLOAD_SCHEMA,
    )
    return blocks.join(
        repeats,
        _remove_block_repeats,
        StructType([*texts.schema.toNullable(), *added_schema]),
    )
