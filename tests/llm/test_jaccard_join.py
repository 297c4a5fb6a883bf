"""Tests that the prefix-filtered Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from duebook.llm.jaccard_join import (
    choose_required_matches,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    collect_checked_rows,
    documents,
    replace_random_words,
    find_connected_components,
    id_order,
    jaccard,
    prose,
    with_edge_case_rows,
)
from tests.support import values


@cache
def shingles(text, width):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def make_near_duplicate_texts():
    """Generate edited copies, a transitive chain, shared passages and exact threshold matches."""
    rng, texts = random.Random(1), []
    for num_words in (12, 40, 120, 300):
        original = prose(rng, num_words)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 1 + num_words // 30))
            for _ in range(25)
        ]
        texts += [
            f"{original} {prose(rng, 1 + n * num_words // 40)}" for n in range(10)
        ]
        texts += [original.upper(), original.replace(" ", "\n ")]
    chain_words = prose(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    unique_words = [f"w{i}" for i in range(24)]
    texts += [" ".join(unique_words[:size]) for size in (20, 23)]
    texts += [" ".join(unique_words[::-1][:size]) for size in (20, 24)]
    long_text = prose(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        long_text[:90_000] + prose(rng, 15_000),
        "É b",
        "é b",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, similarity", [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_similar_groups_match_brute_force(spark, as_if_large, width, similarity):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    shingle_sets = {row: shingles(row[1], width) for row in rows}
    components = find_connected_components(
        rows,
        lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= Fraction(similarity),
    )
    component_ids = {
        row: min((doc_id for doc_id, _ in components[row]), key=id_order)
        for row in rows
    }
    docs = documents(spark, [(*row, "old") for row in rows], "component_id string")
    result = collect_checked_rows(
        find_similar_groups(docs, width, float(similarity), block_bytes=50_000)
    )
    assert Counter(
        (r.doc_id, r.text, r.n_shingles, r.component_id) for r in result
    ) == Counter(
        (*row, len(shingles(row[1], width)), component_ids[row]) for row in rows
    )
    representatives = {(row.doc_id, row.text) for row in result if row.is_first}
    assert all(
        len(component & representatives) == 1 for component in components.values()
    )
    assert all(row[0] == component_ids[row] for row in representatives)


def test_similar_pairs_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    canonical_ids = {}
    for doc_id, text in enumerate(texts):
        canonical_ids.setdefault(shingles(text, 3), doc_id)
    pairs, members = find_similar_pairs(
        documents(spark, list(enumerate(texts))), 3, 0.7
    )
    assert values(members, "*") == [
        (n, canonical_ids[shingles(text, 3)]) for n, text in enumerate(texts)
    ]
    assert values(pairs, "*") == [
        (
            canonical_ids[left],
            canonical_ids[right],
            pytest.approx(float(jaccard(left, right))),
        )
        for left, right in combinations(canonical_ids, 2)
        if jaccard(left, right) >= Fraction("0.7")
    ]


def test_prefix_extends_over_rare_shingles_but_not_frequent_ones():
    assert choose_required_matches(np.array([3] * 100), overlap=85) == 8
    assert choose_required_matches(np.array([3] * 18 + [9000] * 82), overlap=85) == 3
    assert choose_required_matches(np.array([3] * 16 + [9000] * 84), overlap=85) == 1
    assert choose_required_matches(np.array([3, 3, 3]), overlap=2) <= 2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert values(find_similar_groups(documents(spark, rows)), "component_id") == [
        (1,)
    ] * len(rows)
