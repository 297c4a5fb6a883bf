"""Content-defined chunking of text into runs of windows, so identical windows get the same key.

A window is any ``span`` consecutive bytes. Its minimizer is the smallest hash among its substrings
of ``gram`` bytes (Roberts et al., 2004). Identical windows have the same minimizer regardless of
position, and adjacent windows usually share one too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from duebook.llm.batches import expand_ranges, is_run_start

_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=256, dtype=np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 15
_MAX_RUN_LENGTH = 127


class Runs(NamedTuple):
    """Runs of consecutive windows that share a minimizer key."""

    stretch: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray


def minimizer_runs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int, gram: int
) -> Runs:
    """Assign each window within a segment ``data[start:end]`` to exactly one run."""
    change_points, keys = _find_minimizer_changes(data, span, gram)
    stops = ends - span + 1
    first_change = np.searchsorted(change_points, starts, "right") - 1
    counts = np.where(
        stops > starts, np.searchsorted(change_points, stops) - first_change, 0
    )
    segment_indices = np.repeat(np.arange(len(starts)), counts)
    change_indices = expand_ranges(first_change, counts)
    start = np.maximum(change_points[change_indices], starts[segment_indices])
    stop = np.minimum(
        np.append(change_points, len(data))[change_indices + 1], stops[segment_indices]
    )

    # Repetitive text produces long runs. Split them into maximum-length runs plus a remainder.
    counts = -((start - stop) // _MAX_RUN_LENGTH)
    run_indices = np.repeat(np.arange(len(start)), counts)
    start = start[run_indices] + expand_ranges(0, counts) * _MAX_RUN_LENGTH
    return Runs(
        segment_indices[run_indices],
        start,
        np.minimum(stop[run_indices] - start, _MAX_RUN_LENGTH),
        keys[change_indices[run_indices]],
    )


def _find_minimizer_changes(
    data: np.ndarray, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the minimizer changes, each with a uniformly distributed key."""
    positions = [np.empty(0, np.int64)]
    chunk_minimizers = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - span + 1, _WINDOWS_PER_CHUNK):
        hashes = _BYTE_HASHES.take(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + span - 1]
        )
        for covered, step in _doubling_steps(gram):
            hashes = (
                hashes[:-step] * np.uint64(pow(_MULTIPLIER, covered, 2**64))
                + hashes[step:]
            )
        for _, step in _doubling_steps(span - gram + 1):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        changed = np.flatnonzero(is_run_start(hashes))
        positions.append(chunk_start + changed)
        chunk_minimizers.append(hashes[changed])
    minimizers = np.concatenate(chunk_minimizers)
    changed = is_run_start(minimizers)
    keys = (minimizers ^ minimizers >> np.uint64(32)) * np.uint64(_MULTIPLIER)
    return np.concatenate(positions)[changed], keys[changed]


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    """Yield ``(covered, step)`` pairs that grow a sliding aggregate to ``width`` by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield covered, step
        covered += step
