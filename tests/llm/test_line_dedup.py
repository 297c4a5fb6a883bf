"""Tests for line deduplication against a brute-force reference, and for LSH recall."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest

from duebook.llm.line_dedup import dedup_lines
from duebook.llm.minhash import compute_lsh_bands, encode_fixed_width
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


@cache
def shingles(line):
    return {line[start : start + 9] for start in range(max(len(line) - 8, 1))}


def brute_force_line_dedup(rows):
    """Yield each row's ID, deduplicated text and removed line numbers."""
    first_occurrences = {}
    for row in sorted(rows, key=lambda row: id_order(row[0])):
        for line_number, line in enumerate((row[1] or "").split("\n")):
            if WORD_PATTERN.search(line):
                first_occurrences.setdefault(
                    line, (len(first_occurrences), row, line_number)
                )
    components = find_connected_components(
        first_occurrences,
        lambda a, b: jaccard(shingles(a), shingles(b)) >= Fraction("0.8"),
    )
    representatives = {
        min(map(first_occurrences.get, component))[1:]
        for component in components.values()
    }
    for row in rows:
        lines = dict(enumerate((row[1] or "").split("\n")))
        removed = tuple(
            n
            for n, line in lines.items()
            if line in first_occurrences and (row, n) not in representatives
        )
        yield row[0], row[1] and "\n".join(
            lines[n] for n in lines if n not in removed
        ), removed


def test_dedup_matches_brute_force(spark, as_if_large):
    rng, lines = (
        random.Random(1),
        ["", " \r", "ok", "menu | home", "-" * 40, "-" * 900] * 3,
    )
    for num_words, lang in ((8, "en"), (25, "ru"), (60, "fr"), (200, "en")):
        original = prose(rng, num_words, lang)
        lines += [
            replace_random_words(rng, original, rng.randint(0, 1 + num_words // 15))
            for _ in range(40)
        ]
    chain_text = prose(rng, 150)
    long_line = prose(rng, 20_000)
    lines += [chain_text[start : start + 300] for start in range(0, 500, 20)]
    # One pair shares 80 of 100 shingles (exactly at the threshold); the other shares 79.
    at_threshold, below_threshold = (
        prose(rng, 40, "ru").replace(" ", "😀")[:108] for _ in range(2)
    )
    lines += [
        at_threshold,
        at_threshold[:88],
        below_threshold,
        below_threshold[:87],
        *(prose(rng, 20) for _ in range(50)),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = with_edge_case_rows(
        [*texts, f"{long_line}\n{replace_random_words(rng, long_line, 50)}\n"]
    )
    docs = documents(spark, [(*row, "old") for row in rows], "removed_lines string")
    # Use enough bands to make LSH false negatives negligible.
    deduped_rows = collect_checked_rows(dedup_lines(docs, bands=24, band_size=2))
    actual = Counter(
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in deduped_rows
    )
    assert actual == Counter(brute_force_line_dedup(rows))


@pytest.mark.parametrize(
    "shingle_count, repeats", [(9, 1), (45, 1), (90, 1), (900, 1), (90, 20)]
)
def test_lsh_recalls_pairs_at_threshold_without_false_positives(
    spark, shingle_count, repeats
):
    rng, rows = random.Random(2), []
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x4F00)]
    for pair_id in range(1000):
        # One ninth of each line's shingles are unique to it, giving a Jaccard similarity of 0.8.
        suffix_length = shingle_count // 9 - 8 * (repeats > 1)
        shared_prefix = "".join(rng.choices(alphabet, k=shingle_count * 8 // 9 + 8))
        for side in "ab":
            rows.append(
                (
                    pair_id,
                    side,
                    (shared_prefix + "".join(rng.choices(alphabet, k=suffix_length)))
                    * repeats,
                )
            )
    lines = spark.createDataFrame(rows, "pair int, side string, line string")
    signatures = compute_lsh_bands(
        lines.withColumn("wide", encode_fixed_width("line")), ["pair", "side"], 9, 9, 4
    )
    band_counts = Counter(
        (band, row.pair) for row in signatures.collect() for band in row.bands if band
    )
    assert (
        len({pair_id for (_, pair_id), count in band_counts.items() if count == 2})
        >= 980
    )
    assert len({band for band, _ in band_counts}) == len(band_counts)


@pytest.mark.parametrize(
    "lengths, repeats, least",
    [((90, 120), (1, 5), 495), ((25, 40), (2, 20), 500), ((1, 1), (10, 900), 500)],
)
def test_lsh_matches_same_phrase_with_different_repeat_counts(
    spark, lengths, repeats, least
):
    rng, rows = random.Random(4), []
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x9F00)]
    for pair_id in range(500):
        phrase = "".join(rng.choices(alphabet, k=rng.randint(*lengths)))
        rows += [
            (pair_id, repeat_count, phrase * repeat_count) for repeat_count in repeats
        ]
    lines = spark.createDataFrame(rows, "pair int, times int, line string")
    signatures = compute_lsh_bands(
        lines.withColumn("wide", encode_fixed_width("line")), ["pair", "times"], 9, 9, 4
    )
    band_counts = Counter(
        (band, row.pair) for row in signatures.collect() for band in row.bands if band
    )
    assert (
        len({pair_id for (_, pair_id), count in band_counts.items() if count == 2})
        >= least
    )


def test_fixed_width_encoding_uses_two_bytes_per_character(spark):
    lines = spark.createDataFrame(
        [("",), ("aé語",), ("a😀é\U00010061",)], "line string"
    )
    encoded_hex = [
        row[0].hex() for row in lines.select(encode_fixed_width("line")).collect()
    ]
    assert encoded_hex == ["", "006100e98a9e", "0061f60000e90061"]


def test_encoding_collisions_are_not_treated_as_duplicates(spark):
    line = prose(random.Random(3), 40)
    colliding_line = "".join(chr(ord(character) + 0x10000) for character in line)
    docs = documents(
        spark,
        list(enumerate([line, colliding_line, f"{line}😀", f"{colliding_line}."])),
    )
    rows = dedup_lines(docs).sort("doc_id").collect()
    assert [row.removed_lines for row in rows] == [[], [], [0], [0]]


@pytest.mark.parametrize("texts", [[], [None, "\n"], ["one line\nand another"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    rows = (
        dedup_lines(documents(spark, list(enumerate(texts)))).sort("doc_id").collect()
    )
    assert [(row.text, row.removed_lines) for row in rows] == [
        (text, []) for text in texts
    ]
