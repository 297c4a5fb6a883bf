"""Rules take precedence, and Markov scores match a count-based reference. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from duebook.llm.queries import URL_RULES
from duebook.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules, filter_urls
from tests.llm.corpora import collect_checked_rows, documents, prose
from tests.support import sort_rows, values

CASES = [
    (
        "https://WWW.Example.COM/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://wwww.example.com/en/x",
        "wwww.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/en/\n", "example.com", "/en/\n", "example.com/en/", BLOCK),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/", BLOCK),
    ("http://example.com?q=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("://É.net/es", "É.net", "/es", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    rows = [(1, None, url, "old") for url in urls]
    return documents(spark, rows, "url string, block_score string")


def generate_urls(seed, count):
    """Yield four lists of ``count`` URLs: allowed, unmatched benign, blocked and unmatched spam."""
    rng = random.Random(seed)
    spam_words = ("casino", "pills", "win", "free", "bets", "xx")
    for domain in ("good", "open"):
        yield [
            f"https://{prose(rng, 1)}.{domain}/{prose(rng, 1)}" for _ in range(count)
        ]
    for domain in ("bad", "open"):
        yield [
            f"https://{'-'.join(rng.sample(spam_words, 3))}.{domain}/{n}"
            for n in range(count)
        ]


def build_log_likelihood_scorer(urls, order):
    transitions = defaultdict(Counter)

    def iter_steps(url):
        padded = "\x02" * order + url + "\x03"
        for pos in range(order, len(padded)):
            yield padded[pos], [padded[pos - depth : pos] for depth in range(order + 1)]

    def estimate_prob(character, contexts):
        estimate = 1 / 256
        for counts in (
            transitions[ctx] for ctx in contexts if transitions[ctx].total() >= 2
        ):
            estimate = (counts[character] + len(counts) * estimate) / (
                counts.total() + len(counts)
            )
        return estimate

    for url in urls:
        for character, contexts in iter_steps(url):
            for ctx in contexts:
                transitions[ctx][character] += 1
    return lambda url: statistics.fmean(
        math.log(estimate_prob(*step)) for step in iter_steps(url)
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_url_rules(pages(spark, [url for url, *_ in CASES]), URL_RULES)
    assert values(result_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        CASES
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/bc")]
    assert values(apply_url_rules(pages(spark, ["x://a.org/bc"]), rules), "rule") == [
        ("org/bc",)
    ]


def test_unmatched_urls_fall_back_to_markov_classifier(spark, as_if_large):
    allowed, benign, blocked, spam = generate_urls(1, 200)
    edge_cases = [
        None,
        None,
        "",
        "😀",
        "https://x.open/" + "casino-" * 5000,
        "https://casino-win.good/",
    ]
    urls = allowed + benign + blocked + spam + edge_cases
    rules = [Rule(ALLOW, "good", "/"), Rule(BLOCK, "bad", "/")]
    results = collect_checked_rows(filter_urls(pages(spark, urls), rules))
    verdicts = {row.url: row.verdict for row in results}
    assert len(results) == len(urls) and len(set(results)) == len(verdicts)
    assert {verdicts[url] for url in allowed + benign + edge_cases[-1:]} == {ALLOW}
    assert {verdicts[url] for url in blocked + spam + edge_cases[-2:-1]} == {BLOCK}
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_score <= 1 for row in results
    )


def test_block_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    labels = {
        "".join(rng.choices("ab/é😀", weights, k=8)): verdict
        for verdict, weights in ((ALLOW, (4, 3, 2, 1, 1)), (BLOCK, (2, 2, 2, 2, 3)))
        for _ in range(300)
    }
    examples_df = spark.createDataFrame(
        list(labels.items()), "url string, verdict string"
    )
    held_out = {row.url for row in examples_df.filter(F.hash("url") % 5 == 0).collect()}
    class_urls = [
        {url for url in labels if labels[url] == label} for label in (ALLOW, BLOCK)
    ]
    allow_model, block_model = (
        build_log_likelihood_scorer(urls - held_out, 2) for urls in class_urls
    )
    allow_scores, block_scores = (
        [block_model(url) - allow_model(url) for url in urls & held_out]
        for urls in class_urls
    )
    variance = sum(
        len(scores) * statistics.pvariance(scores)
        for scores in (allow_scores, block_scores)
    ) / len(held_out)

    unlabelled_df = pages(spark, ["ab/😀", "éé", "new", None])
    for row in filter_urls(unlabelled_df, [], examples_df, order=2).collect():
        score = block_model(row.url or "") - allow_model(row.url or "")
        allow_weight, block_weight = (
            len(scores)
            * statistics.NormalDist(statistics.fmean(scores), variance**0.5).pdf(score)
            for scores in (allow_scores, block_scores)
        )
        assert row.block_score == pytest.approx(
            block_weight / (allow_weight + block_weight), abs=1e-4
        )


@pytest.mark.parametrize("urls", [[], ["https://a.org/", "https://a.com/"]])
def test_allows_all_urls_without_blocked_examples(spark, urls):
    result_df = filter_urls(pages(spark, urls), URL_RULES)
    assert values(result_df, "verdict", "block_score") == [(ALLOW, 0)] * len(urls)
