"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending document frequency, two sets that share ``n`` shingles also share
``m`` among their first ``size - n + m``. A longer prefix therefore produces more postings but can
require more matches, which leaves fewer candidate pairs to verify. Each document uses the prefix
length that minimizes its own estimated cost (Wang, Li and Feng, SIGMOD 2012).

Shingles are compared by 64-bit hash, and identical sets are deduplicated before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from duebook.llm.batches import (
    sizes_to_offsets,
    nest_by_keys,
    pack_bucket_tag,
    unpack_bucket_tags,
    to_bucket_tags,
    columns,
    to_single_batch,
    chunk_slices,
    unnest_rows,
)
from duebook.llm.candidates import (
    as_fraction,
    filter_multi_component_buckets,
    hub_pairs,
    overlap_upper_bound,
    select_node_pairs,
    cross_component_pairs,
    build_parity_bitmaps,
    meets_jaccard_threshold,
)
from duebook.llm.corpus import (
    BATCH_BYTES,
    DOC_KEY,
    MAX_ID,
    join_results,
    compute_bucket_count,
    repartition_by_bucket,
    select_keyed_texts,
    steps,
)
from duebook.llm.union_find import find
from duebook.llm.words import shingle_sets, word_hashes
from duebook.operators.components import connected_components
from duebook.operators.joins import lookup_join
from duebook.storage.scratch import Materializer, materialize

_MAX_PREFIX_MATCHES = 8

_COUNTS_SCHEMA = "bucket int, tag array<int>, block int, holders array<int>"

# A document's shingle set. The fields after ``size`` are null if too few of its shingles occur in
# other documents for it to match any. ``shared`` lists those that do, by ascending document
# frequency. Among near-duplicates, the one with the fewest edits has the lowest ``rarity``.
_SET_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int32(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "rarity": pa.float32(),
        "matches": pa.int32(),
        "shared": pa.list_(pa.int64()),
    }
)


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard >= ``similarity``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Adds ``n_shingles``, the
    size of the document's shingle set; ``component_id``, the smallest ``doc_id`` in its group; and
    ``is_first``, which is true for exactly one document per group, one with that id.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or wordless text has
    no shingles and matches nothing. The threshold is inclusive. Rows with the same id and text
    count as one document and get the same result; different texts with the same id are evaluated
    separately. Null ids sort last. Each task holds about ``block_bytes`` of text at a time, or a
    single text if that is larger. Empty input returns no rows.
    """
    threshold = as_fraction(similarity)
    with steps(docs.sparkSession) as store:
        doc_sets, sets, postings = _build_prefix_index(
            docs, shingle_words, threshold, block_bytes, store
        )
        forest = connected_components(_links_to_hubs(postings, sets, threshold))
        cross_links = _cross_component_links(
            find(postings, forest), sets, threshold, store
        )
        merged_forest = connected_components(
            find(find(cross_links, forest, "a", "a"), forest, "b", "b")
        )
        hub_components = find(sets.select("node", "digest", "first"), forest)
        components = store(find(hub_components, merged_forest, "component"))

        leaders = components.groupBy("component").agg(F.min("first").alias("leader"))
        set_leaders = lookup_join(components, leaders, ["component"]).select(
            "digest", "leader"
        )
        candidate_docs = doc_sets.join(set_leaders, "digest").select(
            *DOC_KEY, "size", "leader"
        )
        singletons = doc_sets.where("digest IS NULL").select(
            *DOC_KEY, "size", struct(*DOC_KEY)
        )
        results = candidate_docs.union(singletons).selectExpr(
            *DOC_KEY,
            "size AS n_shingles",
            f"nullif(leader.doc, {MAX_ID}) AS component_id",
            "leader = (doc, variant) AS is_first",
        )
        return join_results(docs, materialize(results))


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = 16 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set's id is the smallest ``doc_id`` with that set. Pairs have ``set_id``, ``other_set_id`` and
    ``similarity``; the mapping has ``doc_id`` and ``set_id``. Tokenization and edge cases are as in
    ``find_similar_groups``. Prefer that function when groups are enough: n near-duplicates produce
    about n^2 / 2 pairs.
    """
    threshold = as_fraction(similarity)
    with steps(docs.sparkSession) as store:
        doc_sets, sets, postings = _build_prefix_index(
            docs, shingle_words, threshold, block_bytes, store
        )
        ungrouped = postings.withColumn("component", col("node"))
        links = _cross_component_links(ungrouped, sets, threshold, store)
        for side in "ab":
            links = links.join(
                sets.selectExpr(f"node AS {side}", f"first.doc AS doc_{side}"), side
            )
        pairs = links.selectExpr(
            f"nullif(least(doc_a, doc_b), {MAX_ID}) AS set_id",
            f"nullif(greatest(doc_a, doc_b), {MAX_ID}) AS other_set_id",
            "similarity",
        )
        members = (
            doc_sets.join(sets.selectExpr("digest", "first.doc AS name"), "digest")
            .select("doc", "name")
            .union(doc_sets.where("digest IS NULL").select("doc", "doc"))
            .selectExpr(
                f"nullif(doc, {MAX_ID}) AS doc_id", f"nullif(name, {MAX_ID}) AS set_id"
            )
        )
        return materialize(pairs), materialize(members)


def choose_required_matches(doc_freqs: np.ndarray, overlap: int) -> int:
    """Return the cheapest prefix match count for a set that needs ``overlap`` common shingles.

    ``doc_freqs`` holds the document frequency of each shared shingle, in ascending order. Each
    posting scanned for the prefix costs one unit. At most one in ``m`` postings yields a candidate
    with ``m`` matches, and verifying a candidate costs one unit per shared shingle.
    """
    postings = np.cumsum(doc_freqs - 1.0)[len(doc_freqs) - overlap :][
        :_MAX_PREFIX_MATCHES
    ]
    matches = np.arange(1, len(postings) + 1)
    return int(matches[np.argmin(postings + postings / matches * len(doc_freqs))])


def _build_prefix_index(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document ``_SET_SCHEMA`` rows, distinct candidate sets and prefix postings."""
    doc_sets = store(
        _build_frequency_ordered_sets(
            select_keyed_texts(docs), shingle_words, threshold, block_bytes
        )
    )
    set_fields = (
        any_value(name).alias(name) for name in ("size", "rarity", "matches", "shared")
    )
    sets = store(
        doc_sets.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(struct(*DOC_KEY)).alias("first"), *set_fields)
        .withColumn("node", monotonically_increasing_id())
    )
    return doc_sets, sets, store(_build_postings(sets, threshold))


def _build_frequency_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute each shingle's document frequency and sort each document's set by it.

    Documents are hash-partitioned into blocks. Each block pre-aggregates to one count per distinct
    shingle before the shuffle, so even a shingle found in every document causes little bucket skew.
    Totals are sent back only for shingles in more than one document. Shingles that collide on
    bucket and tag get an inflated frequency, which affects the order but not the result.
    """
    num_buckets = compute_bucket_count(texts, octet_length("text"), block_bytes)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_deduplicate_texts, batches)

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = _shingle_texts(_deduplicate_texts(to_single_batch(block))["text"], width)
        bucket_tags, doc_freqs = np.unique(
            to_bucket_tags(np.concatenate(sets), num_buckets), return_counts=True
        )
        block_ids = np.full(len(bucket_tags), block["block"][0].as_py(), np.int32)
        rows = pa.record_batch(
            {
                **unpack_bucket_tags(bucket_tags),
                "block": block_ids,
                "holders": np.int32(doc_freqs),
            }
        )
        return pa.table(nest_by_keys(rows, "bucket", "block"))

    def merge_counts(bucket: pa.Table) -> pa.Table:
        rows = unnest_rows(to_single_batch(bucket))
        tags, counts = columns(rows, "tag", "holders")
        _, tag_indices = np.unique(tags, return_inverse=True)
        doc_freqs = (
            np.bincount(tag_indices, counts)
            .clip(max=2**31 - 1)
            .astype(np.int32)[tag_indices]
        )
        totals = rows.drop_columns("holders").append_column(
            "holders", pa.array(doc_freqs)
        )
        return pa.table(nest_by_keys(totals.filter(doc_freqs > 1), "bucket", "block"))

    def sort_by_frequency(block: pa.Table, totals: pa.Table) -> pa.Table:
        rows = _deduplicate_texts(to_single_batch(block))
        sets = _shingle_texts(rows["text"], width)
        doc_freqs = _lookup_doc_frequencies(
            to_bucket_tags(np.concatenate(sets), num_buckets),
            unnest_rows(to_single_batch(totals)),
        )
        freqs_by_set = np.split(
            doc_freqs, sizes_to_offsets([len(shingles) for shingles in sets])[1:-1]
        )
        set_fields = (
            _build_set_fields(*pair, threshold) for pair in zip(sets, freqs_by_set)
        )
        return pa.table(
            [rows["doc"], rows["variant"], *map(list, zip(*set_fields))], _SET_SCHEMA
        )

    batch_deduped = texts.mapInArrow(
        deduplicate_batches, "doc bigint, variant int, text string"
    )
    blocks = repartition_by_bucket(
        batch_deduped.withColumn("block", pmod(F.hash(*DOC_KEY), lit(num_buckets))),
        "block",
    )
    partial_counts = blocks.groupBy("block").applyInArrow(
        count_shingles, _COUNTS_SCHEMA
    )
    total_counts = (
        repartition_by_bucket(partial_counts, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        repartition_by_bucket(total_counts, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(sort_by_frequency, from_arrow_schema(_SET_SCHEMA))


def _deduplicate_texts(texts: pa.RecordBatch) -> pa.RecordBatch:
    _, first_indices = np.unique(
        np.stack(columns(texts, *DOC_KEY)), axis=1, return_index=True
    )
    return texts.take(first_indices)


def _shingle_texts(texts: pa.Array, width: int) -> list[np.ndarray]:
    chunks = chunk_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
    return [
        shingles
        for chunk in chunks
        for shingles in shingle_sets(*word_hashes(texts[chunk]), width)
    ]


def _lookup_doc_frequencies(
    bucket_tags: np.ndarray, totals: pa.RecordBatch
) -> np.ndarray:
    indices = pc.index_in(
        bucket_tags, pa.array(pack_bucket_tag(*columns(totals, "bucket", "tag")))
    )
    return totals["holders"].take(indices).fill_null(1).to_numpy()


def _build_set_fields(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> tuple:
    """Return the ``_SET_SCHEMA`` fields from ``size`` onward for one sorted shingle set."""
    overlap = math.ceil(threshold * len(shingles))
    shared = np.flatnonzero(doc_freqs > 1)
    if len(shared) < max(overlap, 1):
        return len(shingles), None, None, None, None
    shared = shared[np.argsort(doc_freqs[shared], kind="stable")]
    digest = xxh3_128_digest(shingles)
    rarity = np.mean(1 / doc_freqs)
    matches = choose_required_matches(doc_freqs[shared], overlap)
    return len(shingles), digest, rarity, matches, shingles[shared].view(np.int64)


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a posting for each prefix shingle that could yield a match, keyed as ``bucket``.

    ``common`` is the set's number of shared shingles; ``rest`` counts those from this one onward.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = f"int(common - ({numerator} * size + {denominator - 1}) DIV {denominator} + matches)"
    postings = (
        sets.withColumn("common", size("shared"))
        .selectExpr(
            "*", f"posexplode(slice(shared, 1, {prefix_length})) AS (place, bucket)"
        )
        .withColumn("rest", expr("common - place"))
        .select("bucket", "node", "size", "rarity", "matches", "common", "rest")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("size").alias("smallest"), count("*").alias("n")
    )
    can_match = meets_jaccard_threshold(
        "least(common, rest + matches - 1)", "size + smallest", threshold
    )
    return (
        lookup_join(postings, bucket_stats.where("n > 1"), ["bucket"])
        .where(can_match)
        .drop("smallest", "n")
    )


def _required_matches() -> Column:
    return least("one.matches", "other.matches").alias("needed")


def _passes_prefix_filter(threshold: Fraction) -> Column:
    """Check that a matched shingle lies within the prefixes required by the pair's set sizes."""
    positional_bound = (
        "least(one.rest, other.rest) + least(one.matches, other.matches) - 1"
    )
    overlap = f"least(one.common, other.common, {positional_bound})"
    return meets_jaccard_threshold(overlap, "one.size + other.size", threshold)


def _filter_by_match_count(prefix_matches: DataFrame) -> DataFrame:
    return prefix_matches.groupBy("a", "b", "needed").count().where("count >= needed")


def _links_to_hubs(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set with the hub it has the most prefix matches with, and keep verified pairs."""
    prefix_matches = hub_pairs(postings, col("rarity")).where(
        _passes_prefix_filter(threshold)
    )
    endpoints = col("one.node").alias("a"), col("other.node").alias("b")
    candidates = _filter_by_match_count(
        prefix_matches.select(*endpoints, _required_matches())
    )
    best_candidates = candidates.groupBy("a").agg(expr("max_by(b, (count, b)) AS b"))
    return _verify_pairs(best_candidates, sets, threshold)


def _cross_component_links(
    postings: DataFrame, sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return all similar pairs of sets whose postings have different ``component`` values."""
    members = store(filter_multi_component_buckets(postings))
    sketches = build_parity_bitmaps(
        sets.join(members, "node", "left_semi"), col("shared")
    )
    can_match = meets_jaccard_threshold(
        overlap_upper_bound(), "one.size + other.size", threshold
    )
    prefix_matches = cross_component_pairs(
        store(members.join(sketches, "node")),
        _passes_prefix_filter(threshold) & can_match,
    )
    return _verify_pairs(
        _filter_by_match_count(select_node_pairs(prefix_matches, _required_matches())),
        sets,
        threshold,
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (``a``, ``b``) that meet the threshold, with their exact ``similarity``."""
    for side in "ab":
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
        )
        pairs = lookup_join(pairs, side_sets, [side])
    return (
        pairs.withColumn("overlap", size(array_intersect("shared_a", "shared_b")))
        .where(meets_jaccard_threshold("overlap", "size_a + size_b", threshold))
        .selectExpr("a", "b", "overlap / (size_a + size_b - overlap) AS similarity")
    )
