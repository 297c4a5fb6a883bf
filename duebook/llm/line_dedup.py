"""Corpus-wide removal of exact and near-duplicate lines.

Each line gets a MinHash signature over its character shingles. Lines that collide in an LSH band
are compared by exact Jaccard similarity, and similar lines are grouped with union-find. Only
built-in DataFrame functions are used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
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
    DOC_KEY,
    join_results,
    select_keyed_texts,
    let,
    apply_bloom_filter,
    unused_column_name,
    steps,
    with_struct_fields,
)
from duebook.llm.minhash import compute_lsh_bands, shingle_hashes, encode_fixed_width
from duebook.llm.union_find import find, union
from duebook.operators.joins import lookup_join
from duebook.storage.scratch import Materializer, materialize

_LINE_POSITION_KEY = (*DOC_KEY, "line_no")

# Hot buckets are detected on a sample of one in ``_SAMPLED_ONE_IN`` lines. The count threshold
# scales with the sample size so that at most ``_MOST_SALTED`` buckets are broadcast.
_SAMPLED_ONE_IN, _MOST_SALTED = 64, 100_000


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_chars: int = 9,
    bands: int = 9,
    band_size: int = 4,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id`` and position.

    Text is split on line feeds, and lines are compared without normalization. Two lines match if
    their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at least
    ``similarity``; a shorter line is a single shingle. Every match is verified. With the default
    bands, recall is about 99% at similarity 0.8, 99.99% at 0.9, and 100% for identical sets.

    Replaces ``text`` with the remaining lines and adds ``removed_lines``, the zero-based numbers
    of the removed ones. Blank lines are always kept, a null text stays null, and a text can become
    empty. Rows with the same id and text count as one document and get the same result; if
    different texts with the same id share a line, only one keeps it. Null ids sort last. Lines may
    have any length. Empty input returns no rows.
    """
    threshold = as_fraction(similarity)
    retained_col = unused_column_name(docs, "kept")
    with steps(docs.sparkSession) as store:
        texts = select_keyed_texts(docs)
        lines = store(_distinct_lines(texts, shingle_chars, bands, band_size))
        members = store(_find_band_collisions(lines, bands))
        candidate_nodes = members.select("node").distinct().hint("shuffle_hash")
        positions = store(
            lines.join(candidate_nodes, "node").select("node", *_LINE_POSITION_KEY)
        )
        candidate_lines = store(_with_line_text(positions, texts))
        forest = _find_similar_groups(
            members, candidate_lines, shingle_chars, threshold, store
        )

        components = find(positions, forest)
        leaders = components.groupBy("component").agg(
            F.min(struct(*_LINE_POSITION_KEY)).alias("first")
        )
        duplicates = lookup_join(components, leaders, ["component"]).filter(
            struct(*_LINE_POSITION_KEY) != col("first")
        )
        retained_lines = _collect_line_numbers(
            lines, without=duplicates
        ).withColumnRenamed("numbers", retained_col)
        annotated_docs = join_results(docs, materialize(retained_lines))
    return with_struct_fields(
        annotated_docs, _rebuild_text(coalesce(retained_col, array()))
    ).drop(retained_col)


def _distinct_lines(
    texts: DataFrame, width: int, bands: int, band_size: int
) -> DataFrame:
    """Return each distinct non-blank line's first position, ``bands``, ``copies`` and ``node`` id.

    Signatures are computed map-side, and a 128-bit digest is shuffled instead of the line text.
    """

    def to_line_struct(line: Column, line_no: Column) -> Column:
        digest = (xxhash64(lit(half), line).alias(half) for half in ("high", "low"))
        fields = struct(
            *digest, line_no.alias("line_no"), encode_fixed_width(line).alias("wide")
        )
        return when(~_is_blank(line), fields)

    # Reverse each document's lines, because min_by breaks ties in favour of the last row it sees.
    # A min over a struct would be clearer, but cannot run in the same code-generated aggregate.
    lines = texts.select(
        *DOC_KEY, inline(reverse(transform(_split_lines(), to_line_struct)))
    ).dropna()
    return compute_lsh_bands(
        lines,
        ["high", "low"],
        width,
        bands,
        band_size,
        doc="min(doc)",
        place="min_by(shiftleft(bigint(variant), 32) | line_no, doc)",
        copies="count(*)",
    ).selectExpr(
        "doc",
        "int(shiftright(place, 32)) AS variant",
        f"int(place & {2**32 - 1}) AS line_no",
        "bands",
        "copies",
        "monotonically_increasing_id() AS node",
    )


def _find_band_collisions(lines: DataFrame, bands: int) -> DataFrame:
    """Return a row for each band a line shares with another line, with the band key as ``bucket``.

    Nearly all buckets have one member, so map-side aggregation would not reduce the shuffle.
    Instead, hot buckets detected in a sample are salted and bypass the count check.
    """
    member_cols = explode("bands").alias("bucket"), "node", "copies"
    sampled = lines.filter(F.hash("node") % _SAMPLED_ONE_IN == 0).select(*member_cols)
    hot_threshold = max(1, lines.count() * bands // (_SAMPLED_ONE_IN * _MOST_SALTED))
    hot_buckets = sampled.groupBy("bucket").count().filter(col("count") > hot_threshold)
    return (
        lines.select(*member_cols)
        .dropna()
        .join(broadcast(hot_buckets), "bucket", "left")
        .selectExpr(
            "*", "nvl2(count, node, bucket) AS lot", "nvl2(count, bucket, NULL) AS hot"
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY lot) AS together")
        .filter("hot IS NOT NULL OR together > 1")
        .selectExpr("coalesce(hot, lot) AS bucket", "node", "copies")
    )


def _with_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` at each position. Each collected list is bounded by document length."""
    positions_by_doc = positions.groupBy(*DOC_KEY).agg(
        expr("collect_list((line_no, node)) AS wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda position: position.withField("line", lines[position.line_no]),
        )

    matched_docs = lookup_join(
        apply_bloom_filter(texts, positions, "doc"), positions_by_doc, DOC_KEY
    )
    return matched_docs.select(inline(let(_split_lines(), extract_lines))).distinct()


def _find_similar_groups(
    members: DataFrame,
    candidate_lines: DataFrame,
    width: int,
    threshold: Fraction,
    store: Materializer,
) -> DataFrame:
    """Build the union-find forest of verified pairs. A bucket's hub is its most frequent line."""
    sketches = store(
        build_parity_bitmaps(
            candidate_lines, array_distinct(shingle_hashes("line", width))
        )
    )
    can_match = meets_jaccard_threshold(
        overlap_upper_bound(), "one.n_items + other.n_items", threshold
    )
    hub_edges = store(hub_pairs(members, -col("copies")))
    pairs = select_node_pairs(hub_edges).distinct()
    for side, alias in (("a", "one"), ("b", "other")):
        pairs = lookup_join(
            pairs,
            sketches.selectExpr(f"node AS {side}", f"struct(*) AS {alias}"),
            [side],
        )
    forest = union(
        _verify_pairs(
            pairs.filter(can_match), candidate_lines, width, threshold, store
        ),
        store,
    )

    # Each hub has been compared with its whole bucket, so only pairs of non-hub members remain.
    remaining_members = store(
        filter_multi_component_buckets(
            find(hub_edges.select("one.bucket", "one.node"), forest)
        )
    )
    remaining_pairs = cross_component_pairs(
        remaining_members.join(sketches, "node"), can_match
    )
    return union(
        _verify_pairs(remaining_pairs, candidate_lines, width, threshold, store),
        store,
        forest,
    )


def _verify_pairs(
    pairs: DataFrame,
    lines: DataFrame,
    width: int,
    threshold: Fraction,
    store: Materializer,
) -> DataFrame:
    """Return nodes ``a`` and ``b`` of the sketch pairs whose lines meet the Jaccard threshold."""
    pairs = select_node_pairs(
        pairs, expr("one.n_items + other.n_items AS sizes")
    ).distinct()
    for side in "ab":
        pairs = lookup_join(
            pairs, lines.selectExpr(f"node AS {side}", f"line AS line_{side}"), [side]
        )
    intersection = array_intersect(
        shingle_hashes("line_a", width), shingle_hashes("line_b", width)
    )
    overlaps = store(
        pairs.select("a", "b", "sizes", size(intersection).alias("common"))
    )
    return overlaps.filter(
        meets_jaccard_threshold("common", "sizes", threshold)
    ).select("a", "b")


def _collect_line_numbers(positions: DataFrame, without: DataFrame) -> DataFrame:
    """Collect each document's line ``numbers`` in ``positions``, excluding the subset ``without``.

    Positions are packed into 64-bit bitmaps before the shuffle; XOR cancels any that appear twice.
    """
    line_range = "sequence(first, first + length(bin(bits)) - 1)"
    line_numbers = f"filter({line_range}, n -> getbit(bits, n - first) = 1)"
    return (
        positions.select(*_LINE_POSITION_KEY)
        .union(without.select(*_LINE_POSITION_KEY))
        .groupBy(*DOC_KEY, expr("line_no & -64 AS first"))
        .agg(expr("bit_xor(shiftleft(1L, line_no & 63)) AS bits"))
        .groupBy(*DOC_KEY)
        .agg(expr(f"flatten(collect_list({line_numbers})) AS numbers"))
    )


def _rebuild_text(retained: Column) -> Column:
    """Rebuild ``text`` from ``retained`` and blank lines, listing the rest in ``removed_lines``."""

    def rebuild(lines: Column) -> Column:
        line_numbers = transform(lines, lambda _, line_no: line_no)

        def drop_lines(removed: Column) -> Column:
            remaining = transform(
                array_except(line_numbers, removed), lambda line_no: lines[line_no]
            )
            text = when(size(removed) > 0, array_join(remaining, "\n")).otherwise(
                col("text")
            )
            removed_lines = coalesce(removed, array())
            return struct(text.alias("text"), removed_lines.alias("removed_lines"))

        return let(
            F.filter(
                array_except(line_numbers, retained), lambda n: ~_is_blank(lines[n])
            ),
            drop_lines,
        )

    return let(_split_lines(), rebuild)


def _split_lines() -> Column:
    return split("text", "\n")


def _is_blank(line: Column) -> Column:
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"\S")
