"""Fuzzy text matching that uses blocking keys to avoid comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.operators.joins import repartition_for_fan_out, join_in_tiles, lookup_join
from duebook.storage.scratch import materialize

_GRAMS_PER_SIGNATURE = 3
_GRAMS_PER_CLASS = 20


def one_edit_patterns(rows: DataFrame, text: str, chunk_length: int = 64) -> DataFrame:
    """Emit one row per ``pattern``: the text with a '?' inserted or replacing one character.

    Two texts without '?' share a pattern if and only if their edit distance is at most one, so
    matches need no further verification. A long pattern stores only the chunk containing the '?'
    literally. The remainder is replaced by a hash that all patterns of that chunk share.
    """
    remainder = f"concat(left({text}, _start), '?', substr({text}, _start + {chunk_length} + _cut))"
    chunks = (
        repartition_for_fan_out(rows, text)
        .selectExpr("*", "explode(array(0, 1)) AS _cut")
        .selectExpr(
            "*", f"explode(sequence(0, length({text}), {chunk_length})) AS _start"
        )
        .selectExpr(
            "*",
            f"substr({text}, _start + 1, {chunk_length - 1} + _cut) AS _piece",
            f"IF({remainder} = '?', '', concat('?', sha2({remainder}, 256))) AS _rest",
        )
        .filter("length(_piece) >= _cut")
    )
    positions = chunks.selectExpr(
        "*", "explode(sequence(1, length(_piece) + 1 - _cut)) AS _place"
    )
    pattern = (
        "concat(overlay(_piece PLACING '?' FROM _place FOR _cut), _rest) AS pattern"
    )
    return positions.selectExpr(*rows.columns, pattern)


def similar_texts(
    texts: DataFrame, threshold: Fraction, tile_side: int = 256
) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for all pairs of ``(id, text)`` rows meeting a threshold.

    Similarity is the Jaccard index of the character trigram sets. The search is exact and uses
    prefix filtering with multi-token signatures (Wang et al., SIGMOD 2016). With each set sorted
    by ascending trigram frequency, two similar sets must share several trigrams in their prefixes.
    A combination of rare trigrams is a far more selective join key than any single trigram, and
    words common to many names rarely form one. When templated names make a signature a hot key,
    its pairs are distributed across tasks in tiles.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    gram_sets = materialize(_trigrams_by_frequency(texts))
    # Minimum fraction of its trigrams that the larger (a) and smaller (b) set of a match share.
    overlap_a = threshold
    overlap_b = 2 * threshold / (1 + threshold)
    repartitioned = repartition_for_fan_out(gram_sets, "id")
    larger = _prefix_signatures(
        repartitioned, overlap_a, smallest_partner=overlap_a, suffix="a"
    )
    smaller = _prefix_signatures(
        repartitioned, overlap_b, smallest_partner=Fraction(1), suffix="b"
    )
    min_shared = _ceil_share("(size_a + size_b)", overlap_b / 2)
    # Each bit that differs between two bitmaps implies at least one trigram that is not shared.
    candidates = (
        join_in_tiles(larger, smaller, "signature", tile_side)
        .filter("size_b < size_a OR size_b = size_a AND id_b < id_a")
        .filter(f"least(reach_a, reach_b, size_b) >= {min_shared}")
        .filter(f"size_a + size_b - bit_count(bitmap_a ^ bitmap_b) >= 2 * {min_shared}")
        .select("id_a", "id_b")
        .distinct()
    )
    grams = gram_sets.select("id", "grams", "size")
    return (
        candidates.join(grams.toDF("id_a", "grams_a", "size_a"), "id_a")
        .join(grams.toDF("id_b", "grams_b", "size_b"), "id_b")
        .selectExpr("*", "size(array_intersect(grams_a, grams_b)) AS shared")
        .filter(f"shared >= {min_shared}")
        .selectExpr("id_a", "id_b", "shared / (size_a + size_b - shared) AS similarity")
    )


def _trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text's distinct trigrams, rarest first, as code points packed into BIGINTs."""
    packed_gram = " + ".join(
        f"shiftleft(CAST(ascii(substr(gram, {i + 1}, 1)) AS BIGINT), {21 * i})"
        for i in range(3)
    )
    grams = (
        repartition_for_fan_out(texts, "id")
        .selectExpr(
            "id",
            "explode(array_distinct(regexp_extract_all(text, '(?s)(?=(...)).', 1))) AS gram",
        )
        .selectExpr("id", f"{packed_gram} AS gram")
    )
    return (
        lookup_join(grams, grams.groupBy("gram").count(), ["gram"])
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list((count, gram))).gram AS grams"),
            expr("bit_or(shiftleft(1L, pmod(hash(gram), 64))) AS bitmap"),
        )
        .selectExpr("*", "size(grams) AS size")
    )


def _prefix_signatures(
    gram_sets: DataFrame, overlap: Fraction, smallest_partner: Fraction, suffix: str
) -> DataFrame:
    """Generate each set's signatures: combinations of prefix trigrams used as join keys.

    To keep the signature count linear in the text length, trigrams are hashed into classes and
    combined only within a class. The smaller set of a pair determines the number of classes.
    ``reach`` is an upper bound on the overlap if this signature holds the first shared trigrams.
    """

    def level_expr(size: str) -> str:
        return f"length(bin(({size}) DIV {_GRAMS_PER_CLASS})) - 1"

    # Append the same padding to every set so that even the smallest sets have a signature.
    padding = ", ".join(f"{-i}L" for i in range(1, _GRAMS_PER_SIGNATURE))
    levels = f"sequence({level_expr(_ceil_share('size', smallest_partner))}, {level_expr('size')})"
    exploded = gram_sets.selectExpr("*", f"explode({levels}) AS level").selectExpr(
        "*",
        "shiftleft(1, level) AS classes",
        f"classes * {_GRAMS_PER_SIGNATURE - 1} + 1 AS surely_shared",
        f"slice(concat(grams, array({padding})), 1,"
        f" size - {_ceil_share('size', overlap)} + surely_shared) AS front",
    )
    gram_indices = range(_GRAMS_PER_SIGNATURE)
    for i in gram_indices:
        exploded = exploded.selectExpr(
            "*", f"posexplode(front) AS (place_{i}, gram_{i})"
        )
        if i > 0:
            exploded = exploded.filter(
                f"place_{i} > place_{i - 1}"
                f" AND pmod(hash(gram_{i}), classes) = pmod(hash(gram_0), classes)"
            )
    return exploded.selectExpr(
        f"xxhash64(level, {', '.join(f'gram_{i}' for i in gram_indices)}) AS signature",
        *(f"{name} AS {name}_{suffix}" for name in ("id", "size", "bitmap")),
        f"surely_shared + size - place_{gram_indices[-1]} - 1 AS reach_{suffix}",
    )


def _ceil_share(count: str, fraction: Fraction) -> str:
    """Return SQL for ``ceil(count * fraction)`` using integer arithmetic."""
    scaled = f"{count} * {fraction.numerator}L + {fraction.denominator - 1}"
    return f"CAST(({scaled}) DIV {fraction.denominator} AS INT)"
