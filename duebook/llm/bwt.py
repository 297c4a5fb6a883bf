"""Find repeated substrings by merging the Burrows-Wheeler transforms (BWTs) of small shards.

Suffixes are only sorted within a shard. The per-shard BWTs are then merged by refining their
interleave (Holt and McMillan, 2014): after ``h`` passes the rows of all shards are sorted by their
first ``h`` bytes. The pass that first separates two adjacent rows gives their longest common
prefix (Egidi and Manzini, 2017), so rows that are still tied after ``h`` passes form an interval
of suffixes with a common prefix of at least ``h`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from duebook.llm.batches import is_in_duplicate_run, is_run_start, chunk_slices

# Sentinel that precedes the first byte of a string. The BWT stores real bytes as value + 1.
_START = 0

# Small enough to pack four ranks into one sort key and to fit a shard in the CPU cache.
_SHARD_BYTES = 30_000


class Transform(NamedTuple):
    """The BWT of a collection of strings, with one row per suffix in sorted order."""

    symbols: np.ndarray  # symbol preceding the suffix
    longer: np.ndarray  # LF mapping: row of the suffix that starts at that symbol
    places: np.ndarray  # start offset of the suffix


def transform(data: np.ndarray, offsets: np.ndarray) -> Transform:
    """Compute the BWT of one shard: the strings in ``data`` delimited by ``offsets``."""
    num_strings = len(offsets) - 1
    ends = offsets[1:] - offsets[0]
    shard_data = data[offsets[0] : offsets[-1]].astype(np.int64)
    suffixes = _suffix_array(
        np.insert(shard_data + num_strings, ends, np.arange(num_strings))
    )
    symbols = np.insert(shard_data + 1, ends, _START)[suffixes - 1].astype(np.uint16)
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    positions = np.insert(np.arange(offsets[0], offsets[-1]), ends, offsets[1:])[
        suffixes
    ]
    return Transform(symbols, lf_mapping, positions.astype(np.int32))


def shard_transforms(
    data: np.ndarray, offsets: np.ndarray, shard_bytes: int = _SHARD_BYTES
) -> Transform:
    """Compute and concatenate the per-shard BWTs to form the initial interleave."""
    shards, row_offset = [], 0
    for shard_slice in chunk_slices(np.diff(offsets) + 1, shard_bytes):
        shard = transform(data, offsets[shard_slice.start : shard_slice.stop + 1])
        shards.append(shard._replace(longer=shard.longer + row_offset))
        row_offset += len(shard.symbols)
    return Transform(*map(np.concatenate, zip(*shards)))


def iter_repeated_intervals(
    shards: Transform, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the shards, starting from the given ascending ``rows``, and yield each pass's repeats.

    Pass ``h`` processes the suffixes that start ``h`` bytes before those rows. It yields the
    ones whose first ``h`` bytes occur more than once, in merged order, with a mask of interval
    starts. A row in a singleton interval cannot extend to a longer repeat and is dropped from
    the merge.
    """
    interval_ids = np.zeros(len(rows), np.int32)
    while True:
        symbols = shards.symbols.take(rows)
        order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == _START) :
        ]
        run_start_mask = is_run_start(symbols.take(order), interval_ids.take(order))
        repeat_indices = np.flatnonzero(is_in_duplicate_run(run_start_mask))
        rows = shards.longer.take(rows.take(order.take(repeat_indices)))
        run_start_mask = run_start_mask.take(repeat_indices)
        interval_ids = np.cumsum(run_start_mask, dtype=np.int32)
        yield rows, run_start_mask


def _suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalised prefix doubling. Strings need unique terminators."""
    size, prefix_length = len(ranks), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(size, np.int64)
        for offset in range(0, 63 // rank_bits * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        run_start_mask = is_run_start(keys[order])
        if run_start_mask.all():
            return order
        ranks[order] = np.cumsum(run_start_mask) - 1
        prefix_length *= 63 // rank_bits
