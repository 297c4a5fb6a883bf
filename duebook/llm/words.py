"""Word and shingle hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from duebook.llm.batches import sizes_to_offsets, expand_ranges, is_run_start

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def part_hashes(tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all non-empty tokens in order, and their count per list."""
    strings = tokens.flatten().cast(pa.large_binary())
    is_nonempty = pc.binary_length(strings).to_numpy() > 0
    encoded = strings.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_nonempty], minlength=len(tokens)
    )
    return vocab_hashes[encoded.indices.to_numpy()[is_nonempty]], counts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace, and hash with ``part_hashes``."""
    return part_hashes(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of ``width`` consecutive tokens.

    A text with fewer tokens yields a single shingle, and a text with no tokens yields none.
    """
    offsets = sizes_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[expand_ranges(offsets[:-1], counts)] = hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        shingles *= _MULTIPLIER
        shingles += padded[step : step + len(shingles)]
    sizes = np.maximum(counts - width + 1, counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size]) for start, size in zip(offsets, sizes)
    )
    return [
        text_shingles[is_run_start(text_shingles)] for text_shingles in sorted_shingles
    ]
