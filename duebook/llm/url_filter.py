"""URL filtering by host and path rules, with character n-gram models as a fallback.

Two character-level Markov models are trained, one on allowed URLs and one on blocked URLs. Each
interpolates contexts of every length up to its order with Witten-Bell smoothing, and skips contexts
below a minimum count. A URL's score is the log-likelihood ratio per character, calibrated to a
probability on held-out examples. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    expr,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    unhex,
    var_pop,
    when,
)

from duebook.llm.corpus import unused_column_name, steps
from duebook.operators.joins import repartition_for_fan_out, lookup_join
from duebook.storage.scratch import Materializer, materialize

_VERDICTS = ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Control characters that mark the start and end of a URL.
_BEFORE, _AFTER = "\x02", "\x03"

# Base probability that both models assign to an unseen character.
_UNSEEN_PROBABILITY = 1 / 256

# Lower bound on the within-class standard deviation of scores, in nats per character.
_MIN_STDDEV = 0.01


class Rule(NamedTuple):
    """A ``verdict`` for a lower-case host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def apply_url_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and its longest matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or lacks ``://``. Rule and verdict are null if no rule
    matches. Among rules of equal length, a block rule takes precedence.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )

    def select_first_match(values: Iterable[str]) -> Column:
        cases = (
            when(_matches_rule(rule), value)
            for rule, value in zip(sorted_rules, values)
        )
        return coalesce(*cases, lit(None).cast("string"))

    return pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": select_first_match(rule.host + rule.path for rule in sorted_rules),
            "verdict": select_first_match(rule.verdict for rule in sorted_rules),
        }
    )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    examples: DataFrame | None = None,
    order: int = 4,
    min_context_count: int = 2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_url_rules``, add ``block_score``, and use the model verdict if no rule matches.

    The models are trained on every distinct URL that matches a rule, plus any ``examples`` with a
    ``url`` and a ``verdict``; conflicting labels resolve to block. A fifth of them, chosen by hash,
    is held out for calibration. A context of up to ``order`` characters is used if its model has
    seen it at least ``min_context_count`` times. A URL is blocked if its score, the probability of
    the block class, is strictly above ``block_threshold``. If the models do not separate the two
    classes on the held-out URLs, every score is 0.

    A null URL is scored as an empty string. Duplicate URLs count once and get the same result.
    Only ``url`` is read, with no length limit. Empty input returns no rows.
    """
    rule_results = apply_url_rules(pages, rules)
    url = coalesce("url", lit(""))
    digest = unhex(md5(url))
    with steps(pages.sparkSession) as store:
        url_labels = rule_results.select("url", "verdict")
        if examples is not None:
            url_labels = url_labels.union(examples.select("url", "verdict"))
        urls = store(
            url_labels.groupBy(url.alias("url"))
            .agg(F.max("verdict").alias("verdict"))
            .select(
                "*", digest.alias("digest"), (F.hash("url") % 5 == 0).alias("held_out")
            )
        )
        scores = store(
            _score_urls(urls, order, min_context_count, store).join(
                urls.drop("url"), "digest"
            )
        )
        join_key = unused_column_name(rule_results, "digest")
        probability = F.round(
            _calibrated_probability(scores.filter("held_out")), 6
        ).alias("block_score")
        block_scores = materialize(
            scores.select(col("digest").alias(join_key), probability)
        )

    model_verdict = when(col("block_score") > block_threshold, BLOCK).otherwise(ALLOW)
    scored = (
        rule_results.drop("block_score")
        .withColumn(join_key, digest)
        .join(block_scores, join_key)
        .drop(join_key)
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _matches_rule(rule: Rule) -> Column:
    host = col("host")
    host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)


def _score_urls(
    urls: DataFrame, order: int, min_context_count: int, store: Materializer
) -> DataFrame:
    """Return the mean block/allow log-likelihood ratio per ``digest``, including the end marker."""
    padded = concat(lit(_BEFORE * order), "url", lit(_AFTER))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = repartition_for_fan_out(urls, "digest").select(
        "*", explode(ngram_array).alias("gram")
    )
    train_count_exprs = (
        f"count_if(verdict = '{label}' AND NOT held_out) AS n_{label}"
        for label in _VERDICTS
    )
    counts = ngrams.groupBy("gram").agg(*map(expr, train_count_exprs))
    ratios = store(_log_ratios(store(counts), order, min_context_count))
    return (
        ngrams.join(ratios, "gram").groupBy("digest").agg(avg("ratio").alias("score"))
    )


def _log_ratios(counts: DataFrame, order: int, min_context_count: int) -> DataFrame:
    """Return the log ``ratio`` of each ``gram``'s last character, as a decimal for exact sums."""
    suffixes = counts.withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    ).selectExpr(
        "*",
        "right(gram, depth + 1) AS ending",
        "left(right(gram, depth + 1), depth) AS context",
    )
    sums = (F.sum(f"n_{label}").alias(f"n_{label}") for label in _VERDICTS)
    suffix_counts = suffixes.groupBy("context", "ending").agg(*sums)
    context_counts = suffix_counts.groupBy("context").agg(
        *(expr(f"sum(n_{label}) AS total_{label}") for label in _VERDICTS),
        *(expr(f"count_if(n_{label} > 0) AS variety_{label}") for label in _VERDICTS),
    )
    model = lookup_join(suffix_counts, context_counts, ["context"]).drop("context")
    levels = sort_array(collect_list(struct("depth", *model.drop("ending").columns)))

    def build_probability_expr(label: str) -> str:
        smoothed = f"(l.n_{label} + l.variety_{label} * p) / (l.total_{label} + l.variety_{label})"
        has_min_count = f"l.total_{label} >= {max(min_context_count, 1)}"
        return f"aggregate(levels, {_UNSEEN_PROBABILITY}D, (p, l) -> if({has_min_count}, {smoothed}, p))"

    ratio = f"ln({build_probability_expr(BLOCK)} / {build_probability_expr(ALLOW)})"
    return (
        lookup_join(suffixes.select("gram", "depth", "ending"), model, ["ending"])
        .groupBy("gram")
        .agg(levels.alias("levels"))
        .selectExpr("gram", f"CAST({ratio} AS decimal(8, 5)) AS ratio")
    )


def _calibrated_probability(held_out: DataFrame) -> Column:
    """Return the block probability given ``score``, assuming equal-variance Gaussian classes."""
    labelled = held_out.filter(col("verdict").isin(*_VERDICTS))
    summary = labelled.groupBy("verdict").agg(
        count("*").alias("n"),
        avg("score").cast("double").alias("mean"),
        var_pop("score").alias("variance"),
    )
    class_stats = {row.verdict: row for row in summary.collect()}
    if len(class_stats) < 2 or class_stats[BLOCK].mean <= class_stats[ALLOW].mean:
        return lit(0.0)
    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    pooled_var = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    slope = (blocked.mean - allowed.mean) / max(pooled_var, _MIN_STDDEV**2)
    centred_score = col("score").cast("double") - (allowed.mean + blocked.mean) / 2
    return 1 / (1 + exp(-slope * centred_score - math.log(blocked.n / allowed.n)))
