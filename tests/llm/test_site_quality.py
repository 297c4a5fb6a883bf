"""The quality classifier generalizes to unseen texts, and site prior shrinkage is data-driven."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from duebook.llm.site_quality import classify_quality, add_site_priors
from duebook.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_checked_rows,
    documents,
    junk,
    prose,
)

SITES_SCHEMA = "source string, section string, kept string"


def run_quality_classifier(spark, rows, labels):
    docs_df = documents(spark, [(*row, "old") for row in rows], SITES_SCHEMA)
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    return collect_checked_rows(
        classify_quality(docs_df, labels_df, col("source"), col("section"), 300)
    )


def collect_site_priors(spark, rows):
    scored_df = spark.createDataFrame(rows, "host string, path string, score double")
    return {
        tuple(row)[:3]: row.site_prior
        for row in add_site_priors(scored_df, materialize).collect()
    }


def test_classifies_unlabelled_and_edge_case_documents(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(20, 200)), f"site{n % 7}", None)
        for n in range(600)
    ]
    rows += [
        (601, prose(rng, 50_000), None, None),
        rows[1],
        (None, rows[2][1], "site1", "a"),
    ]
    rows += [(3, rows[3][1], "x", None), (3, rows[3][1], None, "x")]
    edge_cases = [(1000, text, None, "a") for text in EDGE_CASE_TEXTS]
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [(1, 1), (2, None), (None, 0)]
    results = run_quality_classifier(spark, rows + edge_cases, labels)
    assert (
        len(results) == len(rows + edge_cases) and len(set(results)) == len(results) - 1
    )
    for row in results:
        assert 0 <= row.quality_score <= 1 and 0 < row.site_prior < 1
        if row.doc_id != 1000:
            assert row.kept == (row.doc_id is None or row.doc_id % 4 > 0)
        elif not WORD_PATTERN.search(row.text or ""):
            assert (row.text_score, row.quality_score, row.kept) == (0, 0, False)


def test_site_prior_determines_prediction_only_for_ambiguous_text(spark):
    rng, rows, labels = random.Random(2), [], []
    for n in range(400):
        label = n % 2
        text = "see below" if n % 20 < 2 else (prose if label else junk)(rng, 80)
        rows.append((n, text, f"site{n % 8}", "a"))
        labels.append((n, label))
    rows += [(1001, prose(rng, 80), "new", "a"), (1002, junk(rng, 80), "new", "a")]
    results = run_quality_classifier(spark, rows, labels)
    assert all(row.kept == row.doc_id % 2 for row in results)
    assert all(0.3 < row.text_score < 0.7 for row in results if row.text == "see below")


def test_only_sparse_sites_shrink_toward_parent_prior(spark):
    rng = random.Random(3)
    rows = [
        (
            f"host{host}",
            f"path{path}",
            float(rng.random() < 0.3 + host / 50 + path / 12),
        )
        for host in range(20)
        for path in range(4)
        for _ in range(100)
    ]
    rows += (
        [("large", "a", 0.0)] * 300 + [("small", "a", 0.0)] * 2 + [("single", "a", 0.0)]
    )
    priors = collect_site_priors(
        spark, [*rows, ("large", "new", 1.0), ("large", "new", None)]
    )
    global_mean = sum(score for *_, score in rows) / len(rows)
    assert priors["single", "a", 0] == pytest.approx(global_mean, abs=1e-3)
    assert (
        priors["large", "a", 0]
        < 0.01
        < 0.75 * global_mean
        < priors["small", "a", 0]
        < global_mean
    )
    assert priors["large", "new", 1] < priors["large", "new", None] < 0.1


def test_sites_with_equal_mean_scores_share_one_prior(spark):
    rows = [(f"host{n % 3}", f"path{n % 5}", float(n % 4 > 0)) for n in range(600)]
    assert all(
        prior == pytest.approx(451 / 602)
        for prior in collect_site_priors(spark, rows).values()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_all_documents_without_negative_labels(spark, labels):
    assert [
        row.kept
        for row in run_quality_classifier(spark, [(1, "text", "a", "b")], labels)
    ] == [True]


def test_empty_input_returns_no_rows(spark):
    assert run_quality_classifier(spark, [], []) == []
