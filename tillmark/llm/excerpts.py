"""Co-locate duplicate passages without shuffling every suffix of the corpus.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the smallest
hash of its fixed-length substrings. Identical windows therefore share an anchor, and adjacent
windows usually do. A window whose anchor occurs only once cannot be a duplicate.

Every other anchor is assigned a *home*: a grouping key derived from one of its locations, chosen
consistently for all anchors of a passage. Adjacent windows with the same home form an *excerpt*,
so all occurrences of a window fall in excerpts with the same home. Hashes are only used for
routing, so a collision adds work but does not affect correctness.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    byte_lengths,
    chunk_slices,
    flatten_struct_lists,
    joined_bytes,
    parent_indices_at,
    run_starts,
)
from tillmark.llm.corpus import CHUNK_BYTES
from tillmark.sources.scratch import coalesce_for_write, stage

_RUNS_SCHEMA = "anchor long, piece long, first int, end int, occurrences int"
_EXCERPTS_SCHEMA = (
    "home long, doc long, variant long, start long, text binary, "
    "before binary, after binary, home_before long"
)
_WINDOWS_PER_BATCH = 2**16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_excerpts(
    pieces: DataFrame, window: int, anchor: int, reach: int, context: int
) -> DataFrame:
    """Return the excerpts that may contain a duplicate window, each with its `home` key.

    Pieces and excerpts hold the `text` at offset `start` of the document (`doc`, `variant`). A home
    identifies a range of `reach` bytes, and an excerpt has at most that many windows.

    A repeat may extend into windows with other homes, so each excerpt includes up to `context`
    bytes of those in `after`. It includes the preceding byte in `before`, and the home of that
    byte's window in `home_before`, only if it lies within the context of every excerpt that leads
    up to it.
    """
    pieces = pieces.withColumn("piece", F.xxhash64("doc", "variant", "start"))
    runs_df = pieces.select("piece", "text").mapInArrow(
        partial(_anchor_runs, window, anchor), _RUNS_SCHEMA
    )
    location_key = F.shiftright("piece", 1) + F.floor(F.col("first") / reach)
    anchors_df = runs_df.groupBy("anchor").agg(
        F.min(location_key).alias("home"), F.sum("occurrences").alias("occurrences")
    )
    homes_df = stage(
        coalesce_for_write(
            anchors_df.filter("occurrences > 1").select("anchor", "home")
        )
    )
    candidates_df = (
        runs_df.join(homes_df, "anchor")
        .groupBy("piece")
        .agg(F.collect_set(F.struct("first", "end", "home")).alias("runs"))
    )
    return pieces.join(candidates_df, "piece").mapInArrow(
        partial(_extract_excerpts, window, reach, context), _EXCERPTS_SCHEMA
    )


def _anchor_runs(
    window: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. A run counts twice if its anchor recurs in it."""
    for batch in batches:
        data, offsets = joined_bytes(batch["text"])
        piece_ids = batch["piece"].to_numpy()
        for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            hashes = _substring_hashes(
                data[base : base + _WINDOWS_PER_BATCH + window - 1], anchor
            )
            anchors = _sliding_minimum(hashes, window - anchor + 1)
            is_run_start = run_starts(anchors)
            piece_slice = slice(*np.searchsorted(offsets, [base, base + len(anchors)]))
            is_run_start[offsets[piece_slice] - base] = True
            starts = np.flatnonzero(is_run_start)
            # An anchor recurs if it stays the same after its substring slides out of the window.
            recurrences = np.flatnonzero(
                (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start[1:]
            )
            occurrences = np.ones(len(starts), np.int32)
            occurrences[parent_indices_at(starts, recurrences)] = 2

            row_idx = parent_indices_at(offsets, base + starts)
            ends = base + np.append(starts[1:], len(anchors))
            ends = np.minimum(ends, offsets[row_idx + 1] - window + 1)
            runs = {
                "anchor": anchors[starts].view(np.int64),
                "piece": piece_ids[row_idx],
                "first": (base + starts - offsets[row_idx]).astype(np.int32),
                "end": (ends - offsets[row_idx]).astype(np.int32),
                "occurrences": occurrences,
            }
            yield pa.record_batch(runs).filter(base + starts < ends)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining half-length hashes."""
    hashed_length = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=1)
        * _GOLDEN_RATIO
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        prefix_hashes = hashes[:-step]
        suffix_hashes = hashes[step:]
        hashes = prefix_hashes >> np.uint64(29)
        hashes ^= prefix_hashes
        hashes *= _GOLDEN_RATIO + np.uint64(2 * hashed_length)
        hashes += suffix_hashes
        hashed_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_excerpts(
    window: int, reach: int, context: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each span of windows with the same home into excerpts of at most `reach` windows."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
            pieces, excerpts = batch[chunk], []
            texts = pieces["text"].to_pylist()
            for (
                row_idx,
                home,
                span_start,
                span_end,
                region_start,
                region_end,
            ) in _stretches(pieces["runs"]):
                text = texts[row_idx]
                for start in range(span_start, span_end, reach):
                    end = min(start + reach, span_end) + window - 1
                    has_left_context = (
                        region_start < start and end < region_start + context + window
                    )
                    home_before = excerpts[-1][1] if has_left_context else home
                    before = text[start - has_left_context : start]
                    after = text[end : min(end + context, region_end + window - 1)]
                    excerpts.append(
                        (
                            row_idx,
                            home,
                            start,
                            text[start:end],
                            before,
                            after,
                            home_before,
                        )
                    )
            row_indices, homes, starts, *content = map(list, zip(*excerpts))
            locations = pieces.select(["doc", "variant", "start"]).take(row_indices)
            yield pa.record_batch(
                {
                    "home": homes,
                    "doc": locations["doc"],
                    "variant": locations["variant"],
                    "start": locations["start"].to_numpy() + starts,
                    **dict(zip(("text", "before", "after", "home_before"), content)),
                }
            )


def _stretches(runs: pa.ListArray) -> list[list[int]]:
    """Merge adjacent runs with the same home into spans.

    Return each span's row index, home and window range, followed by the window range of its
    enclosing region of adjacent runs with any home.
    """
    row_idx, starts, ends, homes = flatten_struct_lists(runs)
    order = np.lexsort((starts, row_idx))
    starts = starts[order]
    ends = ends[order]
    homes = homes[order]
    is_region_start = run_starts(row_idx) | (starts != np.roll(ends, 1))
    is_span_start = is_region_start | run_starts(homes)
    region_idx = np.cumsum(is_region_start)[is_span_start] - 1
    spans = (
        row_idx[is_span_start],
        homes[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
    return np.stack(
        [
            *spans,
            starts[is_region_start][region_idx],
            ends[np.roll(is_region_start, -1)][region_idx],
        ],
        axis=1,
    ).tolist()
