"""Exact substring deduplication: remove passages that occur in an earlier document.

A suffix array of the whole corpus does not fit in one task, so windows of ``min_bytes`` bytes are
partitioned by content and each bucket is indexed separately:

1. Sample windows by a long minimizer. A window whose minimizer is unique cannot be a duplicate,
   which filters out most text without shuffling it.
2. Split the remaining text into passages by a short minimizer, which is also the bucket key, so
   all copies of a window land in the same bucket. Identical passages are indexed once, for their
   earliest document; in later documents they are marked as duplicates directly.
3. In each bucket, merge the Burrows-Wheeler transforms of the passage shards. Each repeated
   interval lists the copies of one window; all but those in the earliest document are removed.

Hashes are used only for filtering and partitioning. Every removal is based on an exact byte match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from duebook.llm.batches import (
    sizes_to_offsets,
    nest_by_keys,
    to_binary_array,
    unpack_bucket_tags,
    to_bucket_tags,
    columns,
    expand_ranges,
    is_in_duplicate_run,
    is_run_start,
    chunk_slices,
    flatten_text_bytes,
    unnest_rows,
)
from duebook.llm.bwt import iter_repeated_intervals, shard_transforms
from duebook.llm.corpus import (
    BATCH_BYTES,
    DOC_KEY,
    MAX_ID,
    join_results,
    compute_bucket_count,
    repartition_by_bucket,
    select_keyed_texts,
    let,
    steps,
)
from duebook.llm.minimizers import minimizer_runs
from duebook.operators.joins import lookup_join
from duebook.storage.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_PLACES = "bucket int, doc array<bigint>, variant array<int>, start array<int>"
_SAMPLES = f"{_PLACES}, windows array<tinyint>, tag array<int>"
_PASSAGES = f"{_PLACES}, passage array<binary>"
_SPANS = f"{_PLACES}, end array<int>"

# Lengths of the two minimizers, as fractions of the window length.
_LONG_GRAM, _SHORT_GRAM = 0.6, 0.24

# Passages overlap, so their total size is about this multiple of the source text.
_OVERLAP = 3

# A sample bucket covers this many times as much text as a passage bucket.
_SAMPLED_TEXT = 8

# A bucket that exceeds its target size by this factor is too large to index.
_OVERFULL = 4


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, before any removal. Adds ``removed_spans``, the merged byte
    ranges as ``start`` and ``end`` offsets, and ``kept_bytes``, the remaining bytes. Replaces
    ``text`` with the remaining complete characters.

    A null text stays null and has no bytes. Duplicates within a document or between rows with the
    same id are kept, so duplicate rows get the same result. A null id is treated as the largest.
    Each index holds about ``bucket_bytes`` of passages, however long or repetitive the texts are.
    Empty input returns no rows.
    """
    with steps(docs.sparkSession) as store:
        texts = select_keyed_texts(docs)
        num_blocks = compute_bucket_count(
            texts, octet_length("text"), _SAMPLED_TEXT * bucket_bytes
        )
        candidates = store(
            _merge_spans_per_doc(_find_candidate_spans(texts, min_bytes, num_blocks))
        )

        candidate_bytes = expr(
            f"aggregate(spans, 0L, (n, s) -> n + s.end - s.start) * {_OVERLAP}"
        )
        num_buckets = compute_bucket_count(candidates, candidate_bytes, bucket_bytes)
        segments = texts.join(candidates, list(DOC_KEY)).select(
            *DOC_KEY, inline(_extract_span_bytes())
        )
        passages = store(
            _split_into_passages(segments, min_bytes, _SHORT_GRAM, num_buckets)
        )

        def find_duplicate_spans(batches: Batches) -> Batches:
            earliest = yield from _fold_bucket(
                batches, lambda rows: _drop_later_duplicates(rows, num_blocks)
            )
            yield _find_repeated_windows(earliest, min_bytes, num_blocks)

        spans = _apply_per_bucket(
            _split_skewed_buckets(passages, min_bytes, bucket_bytes),
            find_duplicate_spans,
            _SPANS,
        )
        removals = _merge_spans_per_doc(spans).withColumnRenamed(
            "spans", "removed_spans"
        )
        annotated = join_results(docs, materialize(removals))

    annotated = annotated.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    kept_bytes = coalesce(_remaining_text(whole_characters=False), lit("")).cast(
        "binary"
    )
    return annotated.withColumns(
        {"kept_bytes": kept_bytes, "text": _remaining_text(whole_characters=True)}
    )


def _find_candidate_spans(texts: DataFrame, span: int, num_buckets: int) -> DataFrame:
    """Return spans covering every window whose long minimizer occurs more than once."""

    def sample_windows(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_text_bytes(batch["text"])
            runs = minimizer_runs(
                data, offsets[:-1], offsets[1:], span, math.ceil(_LONG_GRAM * span)
            )
            order = np.argsort(runs.key)
            is_start = is_run_start(runs.key[order])
            bucket_tags = unpack_bucket_tags(to_bucket_tags(runs.key, num_buckets))
            rows = pa.record_batch(
                {
                    **{name: batch[name].take(runs.stretch) for name in DOC_KEY},
                    "start": np.int32(runs.start - offsets[runs.stretch]),
                    "windows": np.int8(runs.windows),
                    "tag": bucket_tags["tag"],
                }
            )
            yield _route_to_salted_buckets(
                rows,
                bucket_tags["bucket"],
                order[is_start],
                order[is_in_duplicate_run(is_start)],
                num_buckets,
            )

    def deduplicate_tags(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        order = np.argsort(rows["tag"].to_numpy())
        is_start = is_run_start(rows["tag"].to_numpy()[order])
        duplicates = rows.take(np.sort(order[is_in_duplicate_run(is_start)]))
        start, windows = columns(duplicates, "start", "windows")
        spans = _bucket_spans_by_doc(
            duplicates, start, start + windows + span - 1, num_buckets
        )
        return spans, rows.take(order[is_start])

    def find_candidates(batches: Batches) -> Batches:
        yield from _fold_bucket(batches, deduplicate_tags)

    return _apply_per_bucket(
        texts.mapInArrow(sample_windows, _SAMPLES), find_candidates, _SPANS
    )


def _extract_span_bytes() -> Column:
    def extract(data: Column, span: Column) -> Column:
        passage = substring(data, span.start + 1, span.end - span.start)
        return struct(span.start.alias("start"), passage.alias("passage"))

    encoded = col("text").cast("binary")
    return let(
        encoded, lambda data: transform("spans", lambda span: extract(data, span))
    )


def _split_into_passages(
    segments: DataFrame, span: int, gram_fraction: float, num_buckets: int
) -> DataFrame:
    """Split text segments wherever the minimizer changes, and bucket the passages by minimizer."""

    def split_segments(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_text_bytes(batch["passage"])
            runs = minimizer_runs(
                data, offsets[:-1], offsets[1:], span, math.ceil(gram_fraction * span)
            )
            for chunk in chunk_slices(runs.windows + span, BATCH_BYTES):
                segment_idx, start, windows, key = (field[chunk] for field in runs)
                sizes = windows + span - 1
                shift = batch["start"].to_numpy() - offsets[:-1]
                rows = pa.record_batch(
                    {
                        **{name: batch[name].take(segment_idx) for name in DOC_KEY},
                        "start": np.int32(start + shift[segment_idx]),
                        "passage": to_binary_array(
                            data[expand_ranges(start, sizes)], sizes_to_offsets(sizes)
                        ),
                    }
                )
                bucket_ids = unpack_bucket_tags(to_bucket_tags(key, num_buckets))[
                    "bucket"
                ]
                yield _route_to_salted_buckets(
                    rows, bucket_ids, *_find_earliest_and_duplicates(rows), num_buckets
                )

    size_expr = "aggregate(passage, 0L, (n, p) -> n + length(p)) AS bytes"
    return segments.mapInArrow(split_segments, _PASSAGES).selectExpr("*", size_expr)


def _route_to_salted_buckets(
    rows: pa.RecordBatch,
    bucket_ids: np.ndarray,
    first_idx: np.ndarray,
    copies: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Group rows by bucket, salting hot keys.

    Only a batch's first occurrences (``first_idx``) go to their unsalted ``bucket_ids``. Duplicates
    within the batch (``copies``) only need comparing with each other, so they get a per-batch salt.
    """
    first_idx = np.sort(first_idx)
    copies = np.sort(copies)
    salt = int(rows["doc"].to_numpy().sum()) % num_buckets
    targets = np.concatenate(
        [bucket_ids[first_idx], (bucket_ids[copies] + salt) % num_buckets]
    )
    order = np.argsort(targets.astype(np.min_scalar_type(num_buckets)), kind="stable")
    routed = rows.take(np.concatenate([first_idx, copies])[order])
    return nest_by_keys(
        routed.add_column(0, "bucket", pa.array(targets[order])), "bucket"
    )


def _split_skewed_buckets(
    passages: DataFrame, span: int, bucket_bytes: int
) -> DataFrame:
    """Split buckets skewed by a frequent minimizer into single windows and redistribute them."""
    sizes = passages.groupBy("bucket").agg(F.sum("bytes").alias("total"))
    oversized = sizes.filter(col("total") > _OVERFULL * bucket_bytes)
    if oversized.isEmpty():
        return passages.drop("bytes")
    skewed_passages = lookup_join(passages, oversized, ["bucket"], "left_semi")
    segments = skewed_passages.select(inline(arrays_zip(*DOC_KEY, "start", "passage")))
    num_buckets = compute_bucket_count(oversized, col("total") * span, bucket_bytes)
    windows = _split_into_passages(segments, span, 1, num_buckets)
    return (
        lookup_join(passages, oversized, ["bucket"], "left_anti")
        .union(windows)
        .drop("bytes")
    )


def _deduplicate_passages(
    rows: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct passages, each row's passage id, and each passage's earliest document."""
    encoded = rows["passage"].dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    earliest = np.full(len(encoded.dictionary), MAX_ID)
    np.minimum.at(earliest, passage_ids, rows["doc"].to_numpy())
    return encoded.dictionary, passage_ids, earliest


def _find_earliest_and_duplicates(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices for each passage's earliest document and for multi-document passages."""
    _, passage_ids, earliest = _deduplicate_passages(rows)
    first_idx = np.flatnonzero(rows["doc"].to_numpy() == earliest[passage_ids])
    return first_idx, np.flatnonzero(
        (np.bincount(passage_ids) > np.bincount(passage_ids[first_idx]))[passage_ids]
    )


def _drop_later_duplicates(
    rows: pa.RecordBatch, num_blocks: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    _, passage_ids, earliest = _deduplicate_passages(rows)
    is_duplicate = rows["doc"].to_numpy() > earliest[passage_ids]
    duplicates = rows.filter(is_duplicate)
    start = duplicates["start"].to_numpy()
    sizes = pc.binary_length(duplicates["passage"]).to_numpy()
    return _bucket_spans_by_doc(
        duplicates, start, start + sizes, num_blocks
    ), rows.filter(~is_duplicate)


def _find_repeated_windows(
    rows: pa.RecordBatch, span: int, num_blocks: int
) -> pa.RecordBatch:
    """Index a bucket's passages and return spans of windows that occur in an earlier document."""
    passages, passage_ids, earliest = _deduplicate_passages(rows)
    data, offsets = flatten_text_bytes(passages)
    shards = shard_transforms(data, offsets)
    is_window_end = np.zeros(len(data) + 1, bool)
    is_window_end[expand_ranges(offsets[:-1] + span, np.diff(offsets) - span + 1)] = (
        True
    )
    passes = iter_repeated_intervals(
        shards, np.flatnonzero(is_window_end[shards.places])
    )
    suffixes, is_start = next(islice(passes, span - 1, None))

    positions = shards.places[suffixes]
    docs = earliest.repeat(np.diff(offsets))[positions]
    first_docs = np.minimum.reduceat(docs, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    duplicate_pos = np.sort(positions[docs > first_docs])

    # Merge consecutive windows into one span, which applies to every row with that passage.
    is_start = is_run_start(duplicate_pos - np.arange(len(duplicate_pos)))
    starts = duplicate_pos[is_start]
    ends = duplicate_pos[np.roll(is_start, -1)] + span
    span_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(span_offsets)[passage_ids]
    row_idx = np.repeat(np.arange(len(rows)), counts)
    span_idx = expand_ranges(span_offsets[passage_ids], counts)
    shift = (rows["start"].to_numpy() - offsets[passage_ids])[row_idx]
    doc_keys = rows.select(DOC_KEY).take(row_idx)
    return _bucket_spans_by_doc(
        doc_keys, starts[span_idx] + shift, ends[span_idx] + shift, num_blocks
    )


def _bucket_spans_by_doc(
    rows: pa.RecordBatch, start: np.ndarray, end: np.ndarray, num_blocks: int
) -> pa.RecordBatch:
    """Merge the spans of each document in ``rows`` and bucket them by a hash of its key."""
    spans = _merge_spans(*columns(rows, *DOC_KEY), start, end)
    doc, variant = columns(spans, *DOC_KEY)
    bucket_ids = pa.array(np.int32((doc ^ variant) % num_blocks))
    return nest_by_keys(
        spans.add_column(0, "bucket", bucket_ids).sort_by("bucket"), "bucket"
    )


def _merge_spans(
    doc: np.ndarray, variant: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans and return them sorted by document and start offset."""
    order = np.lexsort((variant, doc))
    doc, variant = doc[order], variant[order]
    doc_offsets = np.cumsum(is_run_start(doc, variant)) << 32
    start = np.sort(doc_offsets + start[order])
    end = np.sort(doc_offsets + end[order])
    is_start = start > np.append(-1, end)[:-1]
    merged = (
        doc[is_start],
        variant[is_start],
        np.int32(start[is_start]),
        np.int32(end[np.roll(is_start, -1)]),
    )
    return pa.record_batch(list(merged), [*DOC_KEY, "start", "end"])


def _merge_spans_per_doc(spans: DataFrame) -> DataFrame:
    """Return one row per document that has spans, with the merged ranges in ``spans``."""

    def merge_bucket(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            rows = pa.concat_batches(
                [*buffer, unnest_rows(batch).drop_columns("bucket")]
            )
            buffer = [_merge_spans(*columns(rows, *DOC_KEY, "start", "end"))]
        yield nest_by_keys(*buffer, *DOC_KEY)

    merged = _apply_per_bucket(
        spans, merge_bucket, "doc bigint, variant int, start array<int>, end array<int>"
    )
    return merged.select(*DOC_KEY, arrays_zip("start", "end").alias("spans"))


def _apply_per_bucket(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    return (
        repartition_by_bucket(df, "bucket").groupBy("bucket").applyInArrow(func, schema)
    )


def _fold_bucket(
    batches: Batches,
    reducer: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.RecordBatch]],
) -> Generator[pa.RecordBatch, None, pa.RecordBatch]:
    """Stream a bucket through ``reducer``, yielding its spans and returning the rows it retains.

    Task memory therefore scales with the bucket's distinct rows, not the number of duplicates.
    """
    buffer, pending_bytes = [], 0
    for batch in batches:
        if pending_bytes > 8 * BATCH_BYTES:
            spans, retained = reducer(pa.concat_batches(buffer))
            buffer, pending_bytes = [retained], 0
            yield spans
        buffer.append(unnest_rows(batch))
        pending_bytes += batch.nbytes
    spans, retained = reducer(pa.concat_batches(buffer))
    yield spans
    return retained


def _remaining_text(whole_characters: bool) -> Column:
    """Concatenate the parts of ``text`` outside ``removed_spans``."""

    def align_offset(data: Column, offset: Column, step: int) -> Column:
        def is_continuation_byte(pos: Column) -> Column:
            return substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        candidates = (
            offset + step * distance for distance in range(4 * whole_characters)
        )
        return coalesce(
            *(when(~is_continuation_byte(pos), pos) for pos in candidates), offset
        )

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(data, start, 1)
            end = align_offset(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = array_prepend("removed_spans.end", 0)
        ends = array_append("removed_spans.start", length(data))
        return when(
            data.isNotNull(), array_join(zip_with(starts, ends, extract_gap), "")
        )

    return let(col("text").cast("binary"), concat_gaps)
