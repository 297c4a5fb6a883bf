"""Pack tokenized documents into training sequences using minimum bin slack.

Each document is split into full-length chunks and one remainder. The packing plan depends only on
the number of chunks of each length, so it is computed once for the whole corpus from a histogram of
at most ``capacity`` rows. Each chunk is then assigned a slot by its rank within its length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from duebook.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    expand_ranges,
    to_list_array,
)
from duebook.llm.byte_pairs import BytePairEncoder
from duebook.llm.corpus import limit_arrow_batch_size, unused_column_name, steps
from duebook.operators.ordered import with_running_totals
from duebook.storage.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer: str | os.PathLike, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize and pack documents: ``tokenize_into_chunks``, then ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        tokenize_into_chunks(docs, tokenizer, end_id, capacity), capacity
    )


def tokenize_into_chunks(
    docs: DataFrame, tokenizer: str | os.PathLike, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    ``tokenizer`` is the path to a ``tokenizers`` file. Returns one row per chunk with ``doc_id``,
    ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids`` (little-endian
    uint32). A null or empty text produces only ``end_id``. Every row is a separate document, even
    if it is a duplicate or has a null id. Other columns are ignored. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = BytePairEncoder(tokenizer_json)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(
                ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id
            )
            token_counts = np.diff(offsets).astype(np.int64) + 1
            chunk_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            start = expand_ranges(0, chunk_counts) * capacity
            length = np.minimum(token_counts[doc_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(
                        ids_with_eos.view(np.uint8),
                        sizes_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    ).mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other
    columns are preserved. Chunks are never split, so a document that fits in a sequence stays
    intact. Chunks of equal length are assigned in order of ``doc_id`` (nulls first) and ``start``.
    """
    spark = chunks.sparkSession
    row_id_col = unused_column_name(chunks, "piece")
    with steps(spark):
        indexed = chunks.withColumn(row_id_col, monotonically_increasing_id())
        materialized = materialize(indexed.drop("sequence_id", "offset"))
        valid_length = when(col("length").between(1, capacity), col("length"))
        length_counts = dict(materialized.groupBy(valid_length).count().collect())
        if None in length_counts:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        order_cols = ["doc_id", "start", row_id_col]
        ranked = with_running_totals(
            materialized.select("length", *order_cols), ["length"], order_cols, turn="1"
        )

    # Safe to broadcast: the number of slot runs depends on the capacity, not the chunk count.
    runs = np.array(list(_slot_runs(length_counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_RUN_COLUMNS)
    )
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_RUN_COLUMNS, runs.T))))
    assignments = (
        ranked.withColumn("rank", col("turn") - 1)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            row_id_col,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )
    return materialized.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build ``input_ids``, padded to ``capacity``, and ``piece_offsets`` for each ``sequence_id``.

    The offsets mark the attention mask boundaries. A sequence has at most ``capacity`` chunks.
    """

    @arrow_udf("array<int>")
    def concat_and_pad(chunk_lists: pa.Array) -> pa.Array:
        sequences = np.full((len(chunk_lists), capacity), pad_id, np.int32)
        for sequence, chunks in zip(sequences, chunk_lists.to_pylist()):
            ids = np.frombuffer(b"".join(chunks), _TOKEN_ID_DTYPE)
            sequence[: len(ids)] = ids
        return to_list_array(
            sequences.ravel(), np.arange(len(chunk_lists) + 1) * capacity
        )

    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concat_and_pad("parts.ids").alias("input_ids"),
            col("parts.offset").alias("piece_offsets"),
        )
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns and their repeat counts, covering all chunks in ``length_counts``.

    Each pattern is repeated while enough chunks remain, since it stays optimal until then.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        pattern = find_min_slack_pattern(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def find_min_slack_pattern(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the packing pattern with the least slack that includes the longest available chunk.

    This is the seeded variant of minimum bin slack (Fleszar and Hindi, 2002). ``reachable`` is a
    subset-sum bitset: bit ``s`` is set if some selection sums to ``s``. Each length is added in
    groups of 1, 2, 4, ... chunks, longest first, so short chunks are saved to fill later gaps.
    """
    lengths = sorted(length_counts, reverse=True)
    pattern = Counter(lengths[:1])
    free_space = capacity - lengths[0]
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length in lengths:
        if reachable >> free_space:
            break
        available = min(
            length_counts[length] - (length == lengths[0]), free_space // length
        )
        group_size = 1
        while available:
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            available -= group_size
            group_size = min(2 * group_size, available)

    target_sum = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> target_sum & 1:
            pattern[length] += group_size
            target_sum -= length * group_size
    return pattern


def _slot_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_RUN_COLUMNS`` row for each chunk length in each packing pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + count * repeats, count, sequence_id, offset
            assigned_counts[length] += count * repeats
            offset += length * count
        sequence_id += repeats
