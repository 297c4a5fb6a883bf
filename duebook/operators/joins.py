"""Join helpers for skewed keys and growing lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from duebook.session import get_shuffle_partitions
from duebook.storage.scratch import materialize

_MAX_BITMAP_WORDS = 2_000_000


def broadcast_if_small(df: DataFrame, source_tables: Sequence[DataFrame]) -> DataFrame:
    """Mark ``df`` for broadcast if its ``source_tables`` fit the session's broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it would shuffle a huge table
    just to join a lookup built from a few tiny ones. A lookup joined on unique keys has no more
    rows than its inputs combined, so their total size is checked instead. A larger lookup falls
    back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast_threshold(source_tables) else df


def fits_broadcast_threshold(tables: Sequence[DataFrame]) -> bool:
    """Whether the tables together are within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = tables[0].sparkSession._jsparkSession.sessionState().conf()
    sizes = (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for table in tables
    )
    return sum(int(str(size)) for size in sizes) <= conf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Use this when ``df`` may have skewed keys and ``lookup_df`` is an aggregate. AQE splits a skewed
    partition only if both sides come directly from a shuffle, and a plain join would run inside
    the aggregate's stage instead. Null-safe keys force separate shuffles for the join.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_membership(
    df: DataFrame, other_df: DataFrame, column: str, keep: bool = True
) -> DataFrame:
    """Return rows of ``df`` whose ``column`` occurs in ``other_df``, or the rest if ``keep=False``.

    The right side is deduplicated because Spark cannot split its hot keys in a semi or anti join.
    """
    distinct_keys = other_df.select(column).dropna().distinct()
    return lookup_join(
        df, distinct_keys, [column], "left_semi" if keep else "left_anti"
    )


def label_by_id(
    df: DataFrame, labels: DataFrame, key: str, max_words: int = _MAX_BITMAP_WORDS
) -> DataFrame:
    """Left join ``df`` to ``labels``, which has one row per id and low-cardinality values.

    To apply the same labels to several tables, call ``pack_labels`` once and reuse the result.
    """
    bitmaps = (
        labels if "_bits" in labels.columns else pack_labels(labels, key, max_words)
    )
    word, bit = _word_and_bit(key)
    condition = expr(f"{word} = _word AND getbit(_bits, {bit}) = 1")
    return df.join(bitmaps, condition, "left").drop("_word", "_bits")


def pack_labels(
    labels: DataFrame, key: str, max_words: int = _MAX_BITMAP_WORDS
) -> DataFrame:
    """Eagerly encode ``labels`` as bitmaps for ``label_by_id``.

    Ids that share a label are packed into 64-bit words. Sequential ids are then compact enough to
    broadcast, which avoids shuffling the wide rows. Above ``max_words``, the join falls back to a
    shuffle.
    """
    word, bit = _word_and_bit(key)
    bitmaps = materialize(
        labels.groupBy(expr(f"{word} AS _word"), *labels.drop(key).columns).agg(
            expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
        )
    )
    return broadcast(bitmaps) if bitmaps.count() <= max_words else bitmaps


def _word_and_bit(key: str) -> tuple[str, str]:
    return f"shiftright({key}, 6)", f"int({key} & 63)"


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a join or generator that multiplies the row count.

    AQE would otherwise size the partitions from the data before the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = 256
) -> DataFrame:
    """Run a many-to-many join, salting hot keys into tiles of about ``tile_size`` rows per side.

    AQE splits a join by input bytes, so a key with few input rows but very many output pairs would
    run in a single task. The inputs must share no column other than ``key``.
    """
    hot_keys = materialize(
        left.selectExpr(key, "true AS on_left")
        .union(right.selectExpr(key, "false"))
        .groupBy(key)
        .agg(
            expr(f"ceil(count_if(on_left) / {tile_size}) AS _down"),
            expr(f"ceil(count_if(NOT on_left) / {tile_size}) AS _across"),
        )
        .filter("_down * _across > 1")
    )
    join_keys = [key, "_down", "_across"]

    def add_salts(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salts = {
            hashed_col: pmod(xxhash64(*df.columns), expr(f"coalesce({hashed_col}, 1)")),
            exploded_col: expr(
                f"explode(sequence(0, coalesce({exploded_col}, 1) - 1))"
            ),
        }
        return repartition_for_fan_out(
            df.join(hot_keys, key, "left").withColumns(salts), *join_keys
        )

    # Force a sort-merge join: Spark uses the pre-explode size estimate and might broadcast.
    salted_right = add_salts(right, "_across", "_down").hint("merge")
    return (
        add_salts(left, "_down", "_across")
        .join(salted_right, join_keys)
        .drop("_down", "_across")
    )
