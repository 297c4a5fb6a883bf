"""Substring deduplication with merged Burrows-Wheeler transforms matches a brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import substring_dedup
from duebook.llm.batches import flatten_text_bytes
from duebook.llm.bwt import iter_repeated_intervals, shard_transforms, transform
from duebook.llm.minimizers import minimizer_runs
from duebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    collect_checked_rows,
    documents,
    replace_random_words,
    id_order,
    prose,
    with_edge_case_rows,
)


def brute_force_substring_dedup(rows, span):
    """Yield the document ID, removed spans, kept bytes and kept text for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(encoded, key=lambda row: id_order(row[0])):
        for start in range(len(data) - span + 1):
            first_doc_ids.setdefault(data[start : start + span], doc_id)
    for (doc_id, data), (_, text) in zip(encoded, rows):
        mask = bytearray(len(data))
        for start in range(len(data) - span + 1):
            if first_doc_ids[data[start : start + span]] != doc_id:
                mask[start : start + span] = b"\1" * span
        kept_parts = [data[slice(*run.span())] for run in re.finditer(b"\0+", mask)]
        kept_text = text and "".join(
            part.decode(errors="ignore") for part in kept_parts
        )
        yield doc_id, tuple(run.span() for run in re.finditer(b"\1+", mask)), b"".join(
            kept_parts
        ), kept_text


def corpus():
    rng = random.Random(1)
    passage = prose(rng, 60, "ru")
    long_text = prose(rng, 15_000)
    texts = [
        f"{prose(rng, n)} {replace_random_words(rng, passage, n % 4)} {prose(rng, 9)}"
        for n in range(40)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        *(f"{n}{long_text[n : 2 * n]}{n}" for n in (49, 50, 51)),
    ]
    texts += ["ab" * 200, "b" + "ab" * 30, f"{passage[::-1]} twice {passage[::-1]}"]
    # A window whose only other occurrence would span a document boundary.
    texts += ["<" * 30, ">" * 30, "<" * 30 + ">" * 30]
    texts += ["".join(rng.choices("01", (9, 1), k=400)) for _ in range(30)]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "span, bucket_bytes", [(50, 1 << 20), (50, 3000), (7, 1 << 20)]
)
def test_deduplication_matches_brute_force(
    spark, as_if_large, monkeypatch, span, bucket_bytes
):
    # Low-entropy texts overflow small buckets, and small batches force repeated merges.
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", bucket_bytes // 2)
    rows = corpus()
    docs_df = documents(spark, [(*row, "old") for row in rows], "kept_bytes string")
    actual = Counter(
        (
            row.doc_id,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.text,
        )
        for row in collect_checked_rows(
            remove_repeated_passages(docs_df, span, bucket_bytes)
        )
    )
    assert actual == Counter(brute_force_substring_dedup(rows, span))


@pytest.mark.parametrize(
    "texts", [[], [None, "short", "short"], [prose(random.Random(2), 99)]]
)
def test_input_without_repeated_passages_is_unchanged(spark, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    rows = remove_repeated_passages(docs_df).sort("doc_id").collect()
    assert [(row.text, row.removed_spans) for row in rows] == [
        (text, []) for text in texts
    ]


def test_bwt_of_banana():
    symbols = transform(*flatten_text_bytes(pa.array(["banana"]))).symbols
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols) == "annb$aa"
    )


@settings(database=None, max_examples=300, deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), max_size=20).map(bytes), min_size=1
    ),
    shard_bytes=st.integers(1, 40),
)
def test_pass_n_yields_sorted_repeats_of_length_n(strings, shard_bytes):
    data, offsets = flatten_text_bytes(pa.array(strings, pa.binary()))
    shards = shard_transforms(data, offsets, shard_bytes)
    passes = iter_repeated_intervals(shards, np.arange(len(shards.symbols)))
    for length, (rows, is_interval_start) in zip(range(1, 8), passes):
        occurrences = defaultdict(list)
        for start, end in pairwise(offsets):
            for pos in range(start, end - length + 1):
                occurrences[data[pos : pos + length].tobytes()].append(pos)
        intervals = np.split(shards.places[rows], np.flatnonzero(is_interval_start))[1:]
        expected = [
            positions
            for _, positions in sorted(occurrences.items())
            if len(positions) > 1
        ]
        assert [sorted(interval) for interval in intervals] == expected


def test_equal_windows_share_a_minimizer_and_runs_cover_each_window_once():
    text = "".join(random.Random(3).choices("ab", (30, 1), k=70_000))
    data, offsets = flatten_text_bytes(pa.array([text, "short", text[5:]]))
    runs = minimizer_runs(data, offsets[:-1], offsets[1:], span=20, gram=6)
    key_by_window, seen = {}, []
    for _, start, num_windows, key in zip(*runs):
        for pos in range(start, start + num_windows):
            assert key_by_window.setdefault(data[pos : pos + 20].tobytes(), key) == key
            seen.append(pos)
    assert seen == [
        pos for start, end in pairwise(offsets) for pos in range(start, end - 19)
    ]
