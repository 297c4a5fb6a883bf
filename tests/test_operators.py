"""Test the generic operators against native window functions and brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from duebook.operators import similarity
from duebook.operators.components import connected_components, link_by_shared_key
from duebook.operators.joins import join_in_tiles, label_by_id, lookup_join
from duebook.operators.ordered import (
    fill_forward,
    with_rank,
    with_running_totals,
    with_previous,
)
from duebook.operators.periods import fill_periods
from duebook.operators.quantiles import day_histogram, histogram, quantile
from duebook.operators.ranges import covering
from duebook.operators.repeats import split_duplicates
from duebook.operators.similarity import one_edit_patterns, similar_texts
from tests.brute_force import (
    find_connected_components,
    find_similar_pairs,
    within_one_edit,
)
from tests.support import assert_results_equal, plan_of, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one large group, a large null group and many small groups."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 97 END AS team",
        "IF(id = 0, NULL, xxhash64(id)) AS place",
        "CAST(id % 7 - 3 AS DECIMAL(15, 2)) AS amount",
        "IF(id % 701 = 0, id, NULL) AS rare",
    )


def test_running_totals_match_window_function(lopsided):
    assert_results_equal(
        with_running_totals(
            lopsided, ["team"], ["place"], n="1", x="amount"
        ).selectExpr(
            "team",
            "place",
            "n",
            "n_total",
            "BIGINT(x) AS x",
            "BIGINT(x_total) AS x_total",
        ),
        lopsided.selectExpr(
            "team",
            "place",
            "count(*) OVER (PARTITION BY team ORDER BY place) AS n",
            "count(*) OVER (PARTITION BY team) AS n_total",
            "BIGINT(sum(amount) OVER (PARTITION BY team ORDER BY place)) AS x",
            "BIGINT(sum(amount) OVER (PARTITION BY team)) AS x_total",
        ),
    )


def test_fill_forward_crosses_all_null_slices(lopsided):
    assert_results_equal(
        fill_forward(lopsided, ["team"], ["place"], seen="rare"),
        lopsided.selectExpr(
            "*", "last(rare, true) OVER (PARTITION BY team ORDER BY place) AS seen"
        ),
    )


def test_with_previous_matches_lag_across_slices(lopsided):
    assert_results_equal(
        with_previous(lopsided, ["team"], ["place"], before="amount"),
        lopsided.selectExpr(
            "*", "lag(amount) OVER (PARTITION BY team ORDER BY place) AS before"
        ),
    )


@pytest.mark.parametrize("order", ["rare", "amount", "place"])
def test_rank_matches_window_function_regardless_of_ties(lopsided, order):
    assert_results_equal(
        with_rank(lopsided, ["team"], [order], "n"),
        lopsided.selectExpr(
            "*", f"BIGINT(rank() OVER (PARTITION BY team ORDER BY {order})) AS n"
        ),
    )


def test_lookup_matches_null_keys(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "left")
    assert values(joined_df, "*") == [(None, "none"), (1, "one"), (2, None)]


def test_missing_periods_are_filled_with_zeros(spark):
    months = [date(2024, month, 1) for month in range(1, 6)]
    df = spark.createDataFrame(
        [(1, months[1], 5), (1, months[3], 7)], "key int, m date, x int"
    )
    filled_df = fill_periods(df, ["key"], "m", months[0], months[-1], "1 MONTH")
    assert values(filled_df, "m", "x") == list(
        zip(months, [0, 5, 0, 7, 0], strict=True)
    )


@pytest.mark.parametrize("count", [day_histogram, histogram])
def test_median_is_lower_middle_value(spark, count):
    groups = {1: [4], 2: [9, 1], 3: [5, 5, 1, 9, 9], 4: [1, 2, 3, 3]}
    df = spark.createDataFrame(
        [(k, x) for k, xs in groups.items() for x in xs], "key int, x int"
    )
    medians_df = (
        count(df, ["key"], "x").groupBy("key").agg(quantile("x", 0.5, "median"))
    )
    assert values(medians_df, "*") == [(1, 4), (2, 1), (3, 5), (4, 2)]


def test_duplicates_are_split_and_distributed_across_partitions(spark):
    df = spark.range(100).selectExpr("IF(id < 90, NULL, id DIV 2) AS key")
    distinct_df, duplicates_df = split_duplicates(df, copies_per_task=7)
    assert_results_equal(distinct_df, df.distinct())
    assert_results_equal(distinct_df.union(duplicates_df), df)
    partitions_df = (
        duplicates_df.selectExpr("key", "spark_partition_id()")
        .filter("key IS NULL")
        .distinct()
    )
    assert partitions_df.count() > 1


def test_link_by_shared_key_builds_star_graph(spark):
    rows = [(3, "x"), (1, "x"), (2, "x"), (4, "y")]
    nodes_df = spark.createDataFrame(rows, "node long, via string")
    assert values(link_by_shared_key(nodes_df, "node", "via"), "a", "b") == [
        (1, 2),
        (1, 3),
    ]


@pytest.mark.parametrize("block", [20, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, configure, block):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(2)
    edges = [
        *pairwise(range(1500)),
        *((-1, -leaf) for leaf in range(2, 800)),
        (2**63 - 1, 0),
    ]
    edges += [tuple(rng.sample(range(5000, 6500), 2)) for _ in range(700)] * 2
    actual = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), block
    )
    for node, component in components_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("piece_length", [1, 2, 3, 64])
def test_texts_share_pattern_iff_within_one_edit(spark, piece_length):
    texts = [
        "".join(letters) for size in range(5) for letters in product("aб𝔠", repeat=size)
    ]
    texts += ["x" * 61 + text for text in texts[:40]]
    texts_by_pattern = defaultdict(set)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, pattern in one_edit_patterns(df, "text", piece_length).collect():
        texts_by_pattern[pattern].add(text)
    assert {
        pair
        for group in texts_by_pattern.values()
        for pair in combinations(sorted(group), 2)
    } == {pair for pair in combinations(sorted(texts), 2) if within_one_edit(*pair)}


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2), Fraction(1)])
def test_similar_texts_matches_brute_force_across_lengths(spark, threshold):
    rng = random.Random(3)
    texts = [
        "",
        "ab",
        "aaaa",
        "aaaaaaa",
        "ababab",
        "bababa",
        "abcabc",
        "abcabcd",
        "𝔠𝔡𝔢𝔣",
        "𝔠𝔡𝔢𝔣",
    ]
    for length in (8, 12, 20, 30, 41, 42, 45, 60, 80, 83, 90, 160, 170, 400):
        text = "".join(rng.choices("abcdefgñжコ𝔠", k=length))
        for _ in range(12):
            texts.append(text)
            start = rng.randrange(len(text))
            delete_count = rng.randrange(length // 10 + 2)
            text = (
                text[:start]
                + rng.choice(["", "x", "yz"])
                + text[start + delete_count :]
            )
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    matches_df = similar_texts(df, threshold)
    pairs = sorted(
        (min(a, b), max(a, b), score) for a, b, score in matches_df.collect()
    )
    assert pairs == find_similar_pairs(dict(enumerate(texts)), threshold)


def test_similarity_join_balances_partitions_for_near_identical_names(
    spark, monkeypatch
):
    def join_spy(*args):
        joined_dfs.append(join_in_tiles(*args))
        return joined_dfs[-1]

    joined_dfs = []
    monkeypatch.setattr(similarity, "join_in_tiles", join_spy)
    texts = {i: f"comercialdelsur{chr(0x4E00 + i)}" for i in range(300)}
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    matches = similar_texts(df, Fraction(13, 15), tile_side=16).collect()
    pairs = sorted((min(a, b), max(a, b), score) for a, b, score in matches)
    assert (
        pairs == find_similar_pairs(texts, Fraction(13, 15))
        and len(pairs) == 300 * 299 / 2
    )
    partition_ids = (
        joined_dfs[0].selectExpr("spark_partition_id() AS task").toArrow()["task"]
    )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 0.3 * len(
        partition_ids
    )


@pytest.mark.parametrize(
    "ranges, passing",
    [(4, [3, 500, 501, 502, 900, 2**62]), (3, [3, *range(500, 901), 2**62])],
)
def test_ranges_split_at_largest_gaps(spark, ranges, passing):
    ids_df = spark.createDataFrame(
        [(n,) for n in (3, 500, 502, 502, 900, 2**62, None)], "id long"
    )
    df = spark.range(1000).union(ids_df.filter("id > 1000 OR id IS NULL"))
    assert values(df.filter(covering(ids_df, "id", ranges + 1)), "id") == [
        (n,) for n in passing
    ]
    assert df.filter(covering(ids_df.filter("id IS NULL"), "id")).isEmpty()


@pytest.mark.parametrize("most_words, shuffled", [(100, False), (1, True)])
def test_label_by_id_matches_left_join(spark, as_if_large, most_words, shuffled):
    ids = [-(2**63), *range(-70, 200), 2**63 - 1]
    year_by_id = {n: 2022 + n % 2 for n in ids if n % 3}
    df = spark.createDataFrame([(n,) for n in (*ids, 64, None)], "id long")
    labels_df = spark.createDataFrame(list(year_by_id.items()), "id long, year int")
    labelled_df = label_by_id(df, labels_df, "id", most_words)
    assert values(labelled_df, "*") == values(df.join(labels_df, "id", "left"), "*")
    assert ("hashpartitioning" in plan_of(labelled_df)) == shuffled
