"""NumPy and Arrow helpers for processing batches within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any key differs from its previous value."""
    run_start_mask = np.zeros(len(keys[0]), bool)
    run_start_mask[:1] = True
    for key in keys:
        run_start_mask[1:] |= key[1:] != key[:-1]
    return run_start_mask


def is_in_duplicate_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Flag positions in runs longer than one, given the mask from ``is_run_start``."""
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Slice items into chunks. A chunk may exceed ``chunk_size`` by less than its last item."""
    chunk_starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // chunk_size)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)]))


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. They must be numeric and contain no nulls."""
    return [batch[name].to_numpy() for name in names]


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table, which may be empty, into a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def nest_by_keys(batch: pa.RecordBatch, *keys: str) -> pa.RecordBatch:
    """Collapse each run of equal ``keys`` into one row, collecting the other columns into lists.

    Small records going to the same partition shuffle several times faster when nested.
    """
    run_starts = np.flatnonzero(is_run_start(*columns(batch, *keys)))
    offsets = np.append(run_starts, len(batch))
    return pa.record_batch(
        {
            name: (
                batch[name].take(run_starts)
                if name in keys
                else to_list_array(batch[name], offsets)
            )
            for name in batch.column_names
        }
    )


def unnest_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode list columns back into rows, reversing ``nest_by_keys``."""
    list_columns = [
        field.name for field in batch.schema if pa.types.is_list(field.type)
    ]
    parent_indices = pc.list_parent_indices(batch[list_columns[0]])
    return pa.record_batch(
        {
            name: (
                batch[name].flatten()
                if name in list_columns
                else batch[name].take(parent_indices)
            )
            for name in batch.column_names
        }
    )


def to_bucket_tags(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to a bucket id in the high 32 bits and a tag in the low 32 bits.

    Bucket sizes are bounded, so 32-bit tags rarely collide within a bucket.
    """
    signed_hashes = hashes.view(np.int64)
    return pack_bucket_tag((signed_hashes >> 32) % num_buckets, signed_hashes)


def pack_bucket_tag(bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Pack each bucket id and tag into a single 64-bit integer."""
    return bucket.astype(np.int64) << 32 | tag.astype(np.uint32)


def unpack_bucket_tags(packed: np.ndarray) -> dict[str, np.ndarray]:
    """Unpack 64-bit integers into 32-bit ``bucket`` and ``tag`` columns."""
    return {"bucket": (packed >> 32).astype(np.int32), "tag": packed.astype(np.int32)}
