"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled text. Inference covers each text in full, in
consecutive windows of the training window length, and predicts language probabilities for every
byte. A document's probabilities are the mean over its bytes. Inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, when

from duebook.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    to_list_array,
    is_run_start,
    flatten_text_bytes,
)
from duebook.llm.corpus import limit_arrow_batch_size, with_struct_fields
from duebook.llm.gru import PADDING, Network, label_probabilities, init_network, train

UNDETERMINED = "und"

_EXCERPT_BYTES = 512
_TRAIN_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 512


class LanguageModel(NamedTuple):
    """A trained network, the language of each of its labels, and its window length in bytes."""

    network: Network
    languages: tuple[str, ...]
    window: int


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    units: int = 16,
    window: int = 64,
    lessons: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses one excerpt of up to 512 bytes from each of at most ``max_examples`` texts, with
    an equal quota per language. Texts and excerpts are sampled by text hash, so the model is
    independent of row order and duplicates count once. With many languages, increase ``units`` and
    ``lessons`` (the number of training steps). If no rows qualify, the model has no languages.
    """
    valid_docs = labelled.filter(col("lang").isNotNull() & _has_letter())
    lang_counts = dict(
        valid_docs.groupBy("lang").count().limit(max_examples + 1).collect()
    )
    if len(lang_counts) > max_examples:
        raise ValueError(f"{max_examples} examples are too few for this many languages")
    languages = tuple(sorted(lang_counts))
    rng = np.random.default_rng(seed)
    network = init_network(units, len(languages), rng)
    if languages:
        excerpts = _sample_excerpts(
            valid_docs, lang_counts, max_examples // len(languages)
        )
        batches = _iter_training_batches(
            [excerpts[language] for language in languages], window, rng
        )
        train(network, batches, np.linspace(0.03, 0.002, lessons).tolist())
    return LanguageModel(network, languages, window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each ``text``'s predicted language as ``lang_pred``, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties go to the language that sorts first. Only ``text`` is read, and each row is
    scored independently, regardless of length.
    """
    label_names = np.array([UNDETERMINED, *model.languages], object)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_text_bytes(texts)
        prob_sums = np.zeros((len(texts), len(label_names)))
        for text_indices, _, probabilities in _predict_batches(model, data, offsets):
            np.add.at(prob_sums[:, 1:], text_indices, probabilities.sum(1).T)
        scores = (
            (prob_sums.max(1) / np.maximum(np.diff(offsets), 1)).round(5).clip(0, 1)
        )
        predictions = pa.array(label_names[prob_sums.argmax(1)], pa.string())
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, predict_language(when(_has_letter(), col("text"))))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: single-language byte ranges, as ``start``, ``end`` and ``lang``.

    Use this for mixed-language texts. A text that would be labelled ``und`` has no spans.
    """
    label_names = pa.array(model.languages, pa.string())

    @arrow_udf("array<struct<start: bigint, end: bigint, lang: string>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_text_bytes(texts)
        batch_labels = [
            probs.argmax(0).T[windows.T != PADDING]
            for _, windows, probs in _predict_batches(model, data, offsets)
        ]
        labels = np.concatenate([np.empty(0, np.int16), *batch_labels], dtype=np.int16)
        is_span_start = is_run_start(labels)
        is_span_start[offsets[offsets < len(labels)]] = True
        boundaries = np.append(np.flatnonzero(is_span_start), len(labels))
        span_offsets = np.searchsorted(boundaries[:-1], offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        fields = [
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
            label_names.take(labels[is_span_start]),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]), span_offsets
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "lang_spans", predict_spans(when(_has_letter(), col("text")))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(
    docs: DataFrame, lang_counts: dict[str, int], max_per_lang: int
) -> dict[str, list[bytes]]:
    """Sample excerpts from between one and ``max_per_lang`` distinct texts per language."""
    start = (
        f"pmod(hash(text), greatest(octet_length(text) - {_EXCERPT_BYTES}, 0) + 1) + 1"
    )
    candidates = docs.selectExpr(
        "lang",
        "xxhash64(text) AS draw",
        f"substring(CAST(text AS binary), {start}, {_EXCERPT_BYTES}) AS excerpt",
    )
    # Safe to broadcast: one row per language, and the caller has checked the language count.
    # Filtering by hash range before the window keeps a common language from overloading one task.
    min_hashes = candidates.groupBy("lang").agg(
        F.min("draw").cast("double").alias("lowest")
    )
    range_widths = docs.sparkSession.createDataFrame(
        [
            (language, 2.0**65 * max_per_lang / count)
            for language, count in lang_counts.items()
        ],
        ["lang", "width"],
    )
    sampled = (
        candidates.join(broadcast(min_hashes.join(range_widths, "lang")), "lang")
        .filter("draw <= lowest + width")
        .select("lang", "draw", "excerpt")
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS turn")
        .filter(f"turn <= {max_per_lang}")
    )
    excerpts = {language: [] for language in lang_counts}
    for row in sorted(sampled.collect()):
        excerpts[row.lang].append(bytes(row.excerpt))
    return excerpts


def _iter_training_batches(
    excerpts: list[list[bytes]], window: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels indefinitely, sampling labels uniformly."""
    data, offsets = flatten_text_bytes(
        pa.array([excerpt for group in excerpts for excerpt in group], pa.binary())
    )
    label_offsets = sizes_to_offsets([len(group) for group in excerpts])
    while True:
        labels = rng.integers(len(excerpts), size=_TRAIN_BATCH_SIZE)
        excerpt_indices = rng.integers(label_offsets[labels], label_offsets[labels + 1])
        starts = offsets[excerpt_indices]
        ends = offsets[excerpt_indices + 1]
        window_starts = rng.integers(
            starts, np.maximum(ends - window, starts), endpoint=True
        )
        yield _extract_windows(data, window_starts, ends, window), labels


def _predict_batches(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run batched inference on all texts, yielding text indices, byte windows and probabilities."""
    if not model.languages:
        return
    window_counts = -(-np.diff(offsets) // model.window)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + expand_ranges(0, window_counts) * model.window
    for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1], model.window
        )
        yield text_indices[batch], windows, label_probabilities(model.network, windows)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
