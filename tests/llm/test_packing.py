"""Sequence packing preserves all tokens, minimizes padding, and finds minimum-slack patterns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm import byte_pairs
from duebook.llm.corpus import tokenizer_file
from duebook.llm.packing import (
    assemble_sequences,
    find_min_slack_pattern,
    pack_documents,
    assign_chunks_to_sequences,
    plan_sequences,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_edge_case_rows

FRAGMENTS = [
    *"ab1'.\n\t\xa0\x85\u3000éя日😀",
    " ",
    " ",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return byte_pairs.BytePairEncoder(vocabulary.read_text())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def encode_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, max_examples=500, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_encoding_is_correct_after_cache_reset(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MEMORY_BYTES", 1)
    for text in ("one two", "two three", None):
        assert encode_texts(encoder, [text]) == [encode_reference(tokenizer, text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    actual = encode_texts(
        byte_pairs.BytePairEncoder(word_tokenizer.to_str()), EDGE_CASE_TEXTS
    )
    assert actual == [
        encode_reference(word_tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


@settings(database=None, max_examples=300, deadline=None)
@given(lengths=st.lists(st.integers(1, 30), min_size=1, max_size=10))
def test_min_slack_pattern_matches_brute_force_optimum(lengths):
    longest, *others = sorted(lengths, reverse=True)
    sums = (
        sum(subset)
        for size in range(len(lengths))
        for subset in combinations(others, size)
    )
    pattern = find_min_slack_pattern(Counter(lengths), 30)
    assert pattern <= Counter(lengths) and longest in pattern
    assert sum(pattern.elements()) == max(
        longest + rest for rest in sums if longest + rest <= 30
    )


def test_plan_for_trillions_of_chunks_is_compact_with_little_padding():
    histogram = {length: 10**12 // length for length in range(20, 2049)}
    plan = list(plan_sequences(histogram, 2048))
    used = Counter()
    for pattern, repeats in plan:
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == histogram and len(plan) < 10_000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert 2048 * sum(repeats for _, repeats in plan) < 1.001 * total_tokens


def test_every_token_is_packed_exactly_once(spark, vocabulary, tokenizer, as_if_large):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 60), "fr") for _ in range(150)]
    rows = with_edge_case_rows([*texts, prose(rng, 30_000), " a" * 63, " a" * 64])
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, end_id=1, capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, -1, 64).collect()
    }

    filled, actual = defaultdict(int), Counter()
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.offset == filled[chunk.sequence_id]
            and chunk.offset in sequence.piece_offsets
        )
        filled[chunk.sequence_id] += chunk.length
        ids = sequence.input_ids[chunk.offset : chunk.offset + chunk.length]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids)] += 1
    assert actual == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 64]))
        for doc_id, ids in (
            (doc_id, [*encode_reference(tokenizer, text), 1]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    )
    assert all(
        row.input_ids.count(-1) == 64 - filled[seq_id]
        for seq_id, row in sequences.items()
    )
    assert sorted(filled) == list(range(len(filled)))
    assert 64 * len(filled) < 1.01 * sum(filled.values())


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, end_id=1).isEmpty()


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), capacity=8
        )
