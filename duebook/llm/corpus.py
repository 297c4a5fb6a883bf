"""Shared Spark helpers for the operators: document keys, materialized steps and sizing."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)

from duebook.session import defaults, configure_session, get_shuffle_partitions
from duebook.storage.scratch import Materializer, workspace

# Composite document key: the id plus a hash of the text, since ids may not be unique.
DOC_KEY = ("doc", "variant")

# Sentinel for null ids, so that those documents sort last.
MAX_ID = 2**63 - 1

BATCH_BYTES = 4 << 20

_BLOOM_FILTER_WORDS = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile larger methods, so have Spark split up the generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Intermediate results are mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


def read_table(spark: SparkSession, source: str | os.PathLike, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``source``."""
    return spark.read.parquet(f"{os.fspath(source).rstrip('/')}/{name}.parquet")


def select_keyed_texts(docs_df: DataFrame, **extra_keys: Column) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` (null as empty) and the ``extra_keys`` hashed into the key."""
    doc, variant = _doc_key_columns(*extra_keys.values())
    return docs_df.select(
        doc.alias("doc"),
        variant.alias("variant"),
        coalesce("text", lit("")).alias("text"),
        *(column.alias(name) for name, column in extra_keys.items()),
    )


def join_results(
    docs_df: DataFrame, results_df: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``DOC_KEY``, onto the documents."""
    join_keys = [unused_column_name(docs_df, key) for key in DOC_KEY]
    result_columns = [name for name in results_df.columns if name not in DOC_KEY]
    keyed_df = docs_df.withColumns(
        dict(zip(join_keys, _doc_key_columns(*extra_keys.values())))
    ).drop(*result_columns)
    return keyed_df.join(
        results_df.withColumnsRenamed(dict(zip(DOC_KEY, join_keys))), join_keys, "left"
    ).drop(*join_keys)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct_column)
    field_columns = {
        field: col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.drop(*field_columns).withColumns(field_columns).drop(temp_name)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark can inline a plain column into the lambda of a higher-order array function, where it
    would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session has a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Configure the session and yield a function that materializes a step to shared storage.

    A materialized step survives executor loss. Its shuffle files are freed once it is written, and
    its output when the context exits, so disk usage is that of the largest step, not of all steps.
    """
    configure_session(spark)
    limit_arrow_batch_size(spark)
    with defaults(spark, _STEP_SETTINGS), workspace(spark) as materialize:
        yield materialize


def compute_bucket_count(df: DataFrame, row_size: Column, bucket_size: int) -> int:
    """Return a multiple of the partition count that keeps equal buckets within ``bucket_size``."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    total_size = df.agg(F.sum(row_size)).first()[0] or 1
    return num_partitions * math.ceil(total_size / (num_partitions * bucket_size))


def repartition_by_bucket(df: DataFrame, bucket_column: str) -> DataFrame:
    """Assign bucket ids to partitions round-robin, since hash partitioning would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), bucket_column)


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose ``keys`` are not in ``lookup_df``, without shuffling ``df``.

    The Bloom filter has a fixed size of 64 million bits and no false negatives. It avoids most of
    the shuffle in a subsequent join as long as there are fewer lookup keys than bits.
    """
    word_index = pmod(F.hash(*keys), lit(_BLOOM_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({', '.join(keys)}) & 63))")
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``keys``, independently of partitioning."""
    key_hash = xxhash64(*keys)
    sampled_df = df.filter(pmod(key_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return sampled_df.orderBy(key_hash).limit(max_rows)


def tokenizer_file(name: str, directory: str | os.PathLike | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def _doc_key_columns(*extra_keys: Column) -> tuple[Column, Column]:
    doc = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    # Spark's hash skips nulls, so also hash a null indicator for each extra key.
    return doc, F.hash("text", *extra_keys, *(column.isNull() for column in extra_keys))
