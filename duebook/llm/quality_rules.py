"""Quality filtering based on text statistics and n-gram similarity to trusted documents.

Similarity is the log-likelihood ratio of two hashed unigram and bigram models, one fitted on
trusted documents and one on the whole corpus (Xie et al., NeurIPS 2023), divided by the
number of n-grams. Only built-in DataFrame functions are used, and only held-out text is shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from duebook.llm.corpus import let, steps, with_struct_fields

Step = Callable[[Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# A run of letters and digits, or a run of other non-whitespace characters.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

# Weights are fixed-point integers in units of this many nats, so sums are exact in any order.
_LOG_RATIO_UNIT = 1e-4

# Broadcast up to this many trusted ids (16 MB); above that, fall back to a shuffle join.
_MAX_BROADCAST_IDS = 2_000_000


class NgramRatio(NamedTuple):
    """The log ratio of each hash bucket in ``_LOG_RATIO_UNIT``, and the minimum passing score."""

    weights: tuple[int, ...]
    threshold: float


def fit_ngram_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 14,
    tail_quantile: float = 0.02,
) -> NgramRatio:
    """Fit n-gram log ratios of documents whose ``doc_id`` is in ``trusted`` to all of ``docs``.

    A hash-based 20% sample of the distinct trusted texts is held out to calibrate the threshold.
    One copy of each is subtracted from the trusted counts; duplicates remain, as in the raw counts.
    The threshold is as far below the ``tail_quantile`` of held-out scores as that is below the
    median, so it accepts the tail of clean text and is robust to outliers. With fewer than two
    held-out texts, every score passes. Null and duplicate ids in ``trusted`` have no effect.
    """
    with steps(docs.sparkSession) as store:
        trusted_ids = store(
            trusted.select("doc_id", lit(1).alias("trusted")).distinct()
        )
        if trusted_ids.count() <= _MAX_BROADCAST_IDS:
            trusted_ids = broadcast(trusted_ids)
        texts = docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left")
        trusted_sample = texts.filter("trusted = 1 AND hash(text) % 5 = 0")
        held_out = store(trusted_sample.select("text").distinct())
        counts = (
            texts.selectExpr("text", "1 AS raw", "coalesce(trusted, 0) AS trusted")
            .union(held_out.selectExpr("text", "0 AS raw", "-1 AS trusted"))
            .select(
                "raw", "trusted", explode(_hashed_ngrams(n_buckets)).alias("bucket")
            )
            .groupBy("bucket")
            .sum("raw", "trusted")
            .collect()
        )
        weights = _compute_log_ratios(counts, n_buckets)
        quantized_score = (
            F.round(_score(weights) / _LOG_RATIO_UNIT).cast("bigint").alias("units")
        )
        histogram = held_out.groupBy(quantized_score).count().collect()
    sorted_histogram = sorted(row for row in histogram if row.units is not None)
    return NgramRatio(weights, _compute_threshold(sorted_histogram, tail_quantile))


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRatio,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics for each ``text`` and flag passing rows as ``kept``.

    Words are delimited by ASCII whitespace. Adds these columns:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by repeated word trigrams;
    - ``base_failed``: the text has under ``min_words`` words or over ``max_repeat_percent`` repeat;
    - ``ngram_score``: the model's mean log ratio per n-gram;
    - ``kept``: the base rules pass and the score is at or above the model's threshold.

    A null or blank text has counts of 0 and a null score, and is not kept. Only ``text`` is
    read, and each row is evaluated independently, without truncation.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_trigram_words(words),
        }
        count_cols = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return struct(*count_cols, _score(model.weights).alias("ngram_score"))

    def add_quality_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < min_words) | is_repetitive
        meets_threshold = coalesce(metrics.ngram_score >= model.threshold, lit(False))
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & meets_threshold
        )

    metrics_col = let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_metrics)
    return with_struct_fields(docs, let(metrics_col, add_quality_flags))


def _hashed_ngrams(n_buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram in ``text``, padding the final bigram."""

    def to_ngram_buckets(token_hashes: Column) -> Column:
        bigram_hashes = transform(
            token_hashes,
            lambda token_hash, i: F.hash(token_hash, get(token_hashes, i + 1)),
        )
        return transform(
            concat(token_hashes, bigram_hashes),
            lambda ngram_hash: pmod(ngram_hash, lit(n_buckets)),
        )

    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    return let(transform(tokens, lambda token: F.hash(token)), to_ngram_buckets)


def _compute_log_ratios(
    counts: list[tuple[int, int, int]], n_buckets: int
) -> tuple[int, ...]:
    """Compute log ratios, smoothed towards the raw frequencies by one pseudo-count per bucket."""
    raw_total, trusted_total = (sum(row[column] for row in counts) for column in (1, 2))
    weights = [0] * n_buckets
    for bucket, raw_count, trusted_count in counts:
        raw_freq = raw_count / raw_total
        trusted_freq = (trusted_count + n_buckets * raw_freq) / (
            trusted_total + n_buckets
        )
        weights[bucket] = round(math.log(trusted_freq / raw_freq) / _LOG_RATIO_UNIT)
    return tuple(weights)


def _compute_threshold(histogram: list[tuple[int, int]], tail_quantile: float) -> float:
    """Compute the threshold by reflecting the median score about the ``tail_quantile`` score.

    The sorted ``histogram`` counts texts per quantized score, so the weight range bounds its size.
    """
    cumulative_counts = list(accumulate(count for _, count in histogram))
    if not cumulative_counts or cumulative_counts[-1] < 2:
        return -math.inf
    # Use at least rank 2: in a small sample the quantile would be the minimum, possibly an outlier.
    ranks = max(tail_quantile * cumulative_counts[-1], 2), cumulative_counts[-1] / 2
    tail_score, median = (
        histogram[bisect_left(cumulative_counts, rank)][0] for rank in ranks
    )
    return (tail_score - abs(median - tail_score) - 1) * _LOG_RATIO_UNIT


def _score(weights: tuple[int, ...]) -> Column:
    # Spark constant-folds this into one literal; a list would become thousands of expressions.
    weight_lookup = split(lit(",".join(map(str, weights))), ",").cast("array<bigint>")

    def mean_log_ratio(ngrams: Column) -> Column:
        total = aggregate(
            ngrams,
            lit(0).cast("bigint"),
            lambda acc, bucket: acc + weight_lookup[bucket],
        )
        return try_divide(total, size(ngrams)) * _LOG_RATIO_UNIT

    return let(_hashed_ngrams(len(weights)), mean_log_ratio)


def _repeated_trigram_words(words: Column) -> Column:
    """Count words in repeated trigrams, finding candidates by hash and verifying them by value."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    candidate_positions = _duplicate_positions(
        sequence(lit(0), size(words) - 3),
        entry=lambda pos: shiftleft(
            F.hash(*get_trigram(pos)).cast("bigint"), 32
        ).bitwiseOR(pos),
        key=lambda entry: shiftright(entry, 32),
        place=lambda entry: entry.bitwiseAND(2**32 - 1),
    )
    repeat_positions = _duplicate_positions(
        candidate_positions,
        entry=lambda pos: concat(concat_ws(" ", *get_trigram(pos)), lit("\n"), pos),
        key=lambda entry: substring_index(entry, "\n", 1),
        place=lambda entry: substring_index(entry, "\n", -1),
    )
    covered_positions = flatten(
        transform(repeat_positions, lambda pos: sequence(pos, pos + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _duplicate_positions(
    positions: Column, entry: Step, key: Step, place: Step
) -> Column:
    """Return the ``positions`` with a duplicate key, by sorting and comparing adjacent entries.

    ``entry`` packs a key and position into a sortable value; ``key`` and ``place`` extract them.
    """

    def find_duplicates(entries: Column) -> Column:
        def filter_adjacent_matches(keys: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: (keys[i] == get(keys, i - 1))
                | (keys[i] == get(keys, i + 1)),
            )

        return let(transform(entries, key), filter_adjacent_matches)

    duplicates = let(sort_array(transform(positions, entry)), find_duplicates)
    return transform(duplicates, lambda x: place(x).cast("int"))
