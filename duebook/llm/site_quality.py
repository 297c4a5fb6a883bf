"""A document quality classifier that combines text features with a site-level prior.

Logistic regression maps a text's style features to a log-likelihood ratio. That ratio updates a
prior estimated from the site's other documents by hierarchical empirical Bayes: a host's rate of
good documents is shrunk towards the corpus rate, and a path's towards its host's. Shrinkage
strength is estimated from the variance between hosts and between paths within a host. Strong text
evidence therefore dominates the score, while ambiguous texts stay close to the site prior.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, exp, expr, lit, when

from duebook.llm.batches import to_list_array, flatten_text_bytes
from duebook.llm.corpus import (
    DOC_KEY,
    join_results,
    bounded_sample,
    select_keyed_texts,
    steps,
)
from duebook.llm.words import part_hashes, shingle_sets, word_hashes
from duebook.operators.joins import lookup_join
from duebook.storage.scratch import Materializer, materialize

# Byte classes whose relative frequencies are features: uppercase letters, digits, symbols, emphasis
# marks, other punctuation and whitespace.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>=+~^_\\{}[]@",
    b"!?",
    b".,;:",
    b" \t\n\v\f\r",
)

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25

# Minimum pseudo-count for a parent-level prior, regardless of the variance between sites.
_MIN_PRIOR_WEIGHT = 2.0


class Classifier(NamedTuple):
    """A linear model of the good-to-bad log-likelihood ratio, with the training base rate."""

    weights: np.ndarray
    intercept: float
    base_rate: float


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 50_000,
    min_score: float = 0.5,
) -> DataFrame:
    """Score each document using its ``text`` and the other documents on its ``host`` and ``path``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. The classifier is fitted
    on at most ``max_examples`` labelled documents; site statistics cover all documents. Adds three
    probabilities: ``text_score`` from the text alone, ``site_prior`` from the site's other
    documents, and ``quality_score`` from both. ``kept`` is true if that is at least ``min_score``.

    A null or blank text scores 0 and is excluded from site statistics. A null host or path is a
    regular grouping key. Null labels are ignored and duplicate labels averaged; unless both classes
    have examples, every log-likelihood ratio is 0. Rows with the same id, text and site are counted
    once and get the same result. An empty input returns no rows.
    """
    site_cols = {"host": host.cast("string"), "path": path.cast("string")}
    with steps(docs.sparkSession) as store:
        texts = select_keyed_texts(docs, **site_cols)
        features_df = store(
            texts.select(
                *DOC_KEY, *site_cols, _style_features_column("text").alias("style")
            ).distinct()
        )
        mean_labels_df = labels.groupBy(col("doc_id").alias("doc")).agg(
            avg("quality").alias("good")
        )
        labelled_df = lookup_join(features_df, mean_labels_df, ["doc"]).dropna(
            subset=["style", "good"]
        )
        examples = (
            bounded_sample(labelled_df, max_examples, *DOC_KEY)
            .select("style", "good")
            .toArrow()
        )
        model = fit_classifier(
            np.array(examples["style"].to_pylist()), examples["good"].to_numpy()
        )

        terms = (
            col("style")[i] * weight for i, weight in enumerate(model.weights.tolist())
        )
        log_ratio = when(col("style").isNotNull(), sum(terms, lit(model.intercept)))
        # Cast to decimal so sums do not depend on aggregation order.
        text_score = _posterior(lit(model.base_rate), log_ratio).cast("decimal(7, 6)")
        scored_df = features_df.select(
            *DOC_KEY, *site_cols, log_ratio.alias("evidence"), text_score.alias("score")
        )
        posterior = coalesce(_posterior(col("site_prior"), col("evidence")), lit(0.0))
        results_df = add_site_priors(scored_df, store).select(
            *DOC_KEY,
            coalesce(col("score").cast("double"), lit(0.0)).alias("text_score"),
            F.round("site_prior", 6).alias("site_prior"),
            F.round(posterior, 6).alias("quality_score"),
            (F.round(posterior, 6) >= min_score).alias("kept"),
        )
        return join_results(docs, materialize(results_df), **site_cols)


def add_site_priors(scored_df: DataFrame, store: Materializer) -> DataFrame:
    """Add a ``site_prior`` column computed from ``host``, ``path`` and a nullable ``score``.

    The prior is the leave-one-out posterior mean of nested beta distributions, with scores as soft
    counts. Excluding a row's own score avoids double counting. Only per-site sums are shuffled.
    """
    path_stats = store(
        scored_df.groupBy("host", "path").agg(
            expr("count(score) AS path_n"),
            expr("double(coalesce(sum(score), 0)) AS path_sum"),
            expr("double(sum(score * score)) AS squares"),
        )
    )
    host_aggs = F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")
    site_stats = store(
        lookup_join(path_stats, path_stats.groupBy("host").agg(*host_aggs), ["host"])
    )
    global_mean, host_weight, path_weight = _estimate_hyperparameters(site_stats)
    own_score = "coalesce(double(score), 0)"
    own_count = "int(score IS NOT NULL)"
    host_prior = f"({host_weight * global_mean}D + host_sum - {own_score}) / ({host_weight}D + host_n - {own_count})"
    path_prior = f"({path_weight}D * {host_prior} + path_sum - {own_score}) / ({path_weight}D + path_n - {own_count})"
    joined_df = lookup_join(scored_df, site_stats, ["host", "path"])
    return joined_df.selectExpr(*scored_df.columns, f"{path_prior} AS site_prior")


def fit_classifier(features: np.ndarray, labels: np.ndarray) -> Classifier:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    if not 0 < labels.sum() < len(labels):
        return Classifier(np.empty(0), 0.0, base_rate)
    mean = features.mean(0)
    scale = np.maximum(features.std(0), 1e-2)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    prior_log_odds = np.log(base_rate / (1 - base_rate))
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh((design @ weights + prior_log_odds) / 2)
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    coefficients = weights[:-1] / scale
    return Classifier(coefficients, float(weights[-1] - coefficients @ mean), base_rate)


def style_features(texts: pa.Array) -> pa.Array:
    """Extract byte class, repetition and length features per text; null if it has no words."""
    data, offsets = flatten_text_bytes(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    classes_per_text = np.split(byte_to_class[data], offsets[1:-1])
    class_counts = np.array(
        [
            np.bincount(classes, minlength=len(_BYTE_CLASSES) + 1)
            for classes in classes_per_text
        ]
    )
    words = word_hashes(texts)
    lines = part_hashes(pc.split_pattern(texts, "\n"))

    def duplicate_fraction(
        parts: tuple[np.ndarray, np.ndarray], shingle_size: int
    ) -> np.ndarray:
        distinct_counts = [
            len(shingles) for shingles in shingle_sets(*parts, shingle_size)
        ]
        return 1 - distinct_counts / np.maximum(parts[1] - shingle_size + 1, 1)

    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words[1], 1)
    features = np.column_stack(
        [
            np.sqrt(class_counts[:, :-1] / byte_counts[:, None]),
            duplicate_fraction(words, 1),
            duplicate_fraction(words, 3),
            duplicate_fraction(lines, 1),
            np.log(word_counts),
            np.log(byte_counts / word_counts),
        ]
    )
    feature_vectors = to_list_array(
        np.float32(features).ravel(), np.arange(len(texts) + 1) * features.shape[1]
    )
    return feature_vectors.take(pa.array(np.arange(len(texts)), mask=words[1] == 0))


def _style_features_column(text_col: str) -> Column:
    return arrow_udf(style_features, "array<float>")(text_col)


def _posterior(prior: Column, log_ratio: Column) -> Column:
    return 1 / (1 + (1 - prior) / prior * exp(-log_ratio))


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus-wide rate of good documents and the host and path prior weights.

    The weights are ratios of variance components from an unbalanced nested ANOVA.
    """
    totals_df = site_stats.filter("path_n > 0").selectExpr(
        "sum(path_n) AS n",
        "count(*) AS paths",
        "sum(path_n / host_n) AS hosts",
        "sum(path_sum) AS good",
        "sum(squares) AS by_doc",
        "sum(path_sum * path_sum / path_n) AS by_path",
        "sum(path_sum * host_sum / host_n) AS by_host",
        "sum(path_n / host_n * path_n) AS path_size_by_host",
        "sum(double(path_n) * path_n) / sum(path_n) AS path_size",
        "sum(double(path_n) * host_n) / sum(path_n) AS host_size",
    )
    totals = totals_df.first()
    if not totals.n:
        return 0.5, _MIN_PRIOR_WEIGHT, _MIN_PRIOR_WEIGHT

    def estimate_variance(excess_ss: float, coefficient: float) -> float:
        return max(excess_ss, 0) / coefficient if coefficient > 1e-6 * totals.n else 0.0

    doc_var = estimate_variance(totals.by_doc - totals.by_path, totals.n - totals.paths)
    explained_ss = (totals.paths - totals.hosts) * doc_var
    path_var = estimate_variance(
        totals.by_path - totals.by_host - explained_ss,
        totals.n - totals.path_size_by_host,
    )
    explained_ss = (totals.hosts - 1) * doc_var + (
        totals.path_size_by_host - totals.path_size
    ) * path_var
    host_var = estimate_variance(
        totals.by_host - totals.good**2 / totals.n - explained_ss,
        totals.n - totals.host_size,
    )

    global_mean = (totals.good + 1) / (totals.n + 2)
    bernoulli_var = global_mean * (1 - global_mean)
    weights = (
        bernoulli_var / max(host_var, 1e-9) - 1,
        (bernoulli_var - host_var) / max(path_var, 1e-9) - 1,
    )
    return global_mean, *(max(weight, _MIN_PRIOR_WEIGHT) for weight in weights)
