"""Banded MinHash signatures of character shingles, using only built-in functions.

Uses one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash
selects a bin, and each bin keeps its minimum. The probability that two strings collide in a bin
equals their Jaccard similarity. An empty bin is filled from the first non-empty one in a fixed
random probe order (densification; Shrivastava, 2017). All shingles are included, so a signature
depends only on the shingle set, not on string length or repetition.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from duebook.llm.corpus import let

# Bytes per character in UTF-32, and in the fixed-width encoding used for signatures.
_CHAR_BYTES, _CODE_BYTES = 4, 2


def encode_fixed_width(string: Column | str) -> Column:
    """Encode each character as its low 16 bits, allowing constant-time indexing.

    This equals UTF-16 for most strings. A character beyond U+FFFF collides with a few others,
    which can produce false-positive candidates but does not affect ``shingle_hashes``.
    """
    low_bits = unhex(
        regexp_replace(F.hex(encode(string, "UTF-32")), ".{4}(.{4})", "$1")
    )

    def choose_encoding(utf16: Column) -> Column:
        is_fixed_width = length(utf16) == _CODE_BYTES * length(string)
        return when(is_fixed_width, utf16).otherwise(low_bits)

    return let(encode(string, "UTF-16BE"), choose_encoding)


def shingle_hashes(string: Column | str, width: int) -> Column:
    """Return a 64-bit hash per ``width``-character shingle. A shorter string is one shingle."""
    shingle_bytes = _CHAR_BYTES * width

    def hash_shingles(encoded: Column) -> Column:
        starts = _start_offsets(encoded, shingle_bytes, _CHAR_BYTES)
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, shingle_bytes))
        )

    return let(encode(string, "UTF-32"), hash_shingles)


def compute_lsh_bands(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    bands: int,
    band_size: int,
    **aggregates: str,
) -> DataFrame:
    """Group by ``keys`` and compute the LSH ``bands`` of each group's ``wide`` string.

    ``keys`` must determine ``wide``, which is the output of ``encode_fixed_width``. Each band is a
    64-bit key. Additional SQL ``aggregates`` are computed in the same shuffle. Shingles are
    aggregated map-side and never shuffled.
    """
    bins = range(bands * band_size)
    encoded = col("wide")
    shingle_bytes = _CODE_BYTES * width
    first_shingle_filter = "FILTER (WHERE start = 1)"
    minima = (
        df.withColumn(
            "start", explode(_start_offsets(encoded, shingle_bytes, _CODE_BYTES))
        )
        .withColumn("hash", xxhash64(substring(encoded, col("start"), shingle_bytes)))
        .withColumn("rank", expr("int(shiftright(hash, 32))"))
        .withColumn("bin", expr(f"(hash & {2**32 - 1}) % {len(bins)}"))
        .groupBy(*keys)
        .agg(
            *(expr(f"min(rank) FILTER (WHERE bin = {n}) AS least_{n}") for n in bins),
            *(
                expr(f"{aggregate} {first_shingle_filter} AS {name}")
                for name, aggregate in aggregates.items()
            ),
        )
    )
    bin_minima = array(*(f"least_{n}" for n in bins))
    # ``let`` makes densification run interpreted. It has too many branches for cheap codegen.
    signature = let(bin_minima, lambda values: _band_keys(values, bins, bands))
    return minima.select(*keys, *aggregates, signature.alias("bands"))


def _band_keys(minima: Column, bins: range, bands: int) -> Column:
    """Densify the ``minima`` array, in which empty bins are null, and hash each band to a key."""
    bin_minima = [minima[n] for n in bins]
    # All bins use the same probe offsets, so non-empty bins are reused about equally often.
    probe_offsets = [0, *random.Random(0).sample(bins[1:], len(bins) - 1)]
    densified = [
        coalesce(*(bin_minima[(n + offset) % len(bins)] for offset in probe_offsets))
        for n in bins
    ]
    return array(
        *(xxhash64(lit(band), *densified[band::bands]) for band in range(bands))
    )


def _start_offsets(encoded: Column, shingle_bytes: int, step: int) -> Column:
    last_start = greatest(length(encoded) - shingle_bytes + 1, lit(1))
    return sequence(lit(1), last_start, lit(step))
