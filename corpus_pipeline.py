"""Pipeline that turns raw documents into packed training sequences. Part of ``duebook.llm``.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table
directory. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when

from duebook.llm.corpus import read_table, steps, tokenizer_file
from duebook.llm.jaccard_join import find_similar_groups
from duebook.llm.line_dedup import dedup_lines
from duebook.llm.packing import pack_documents
from duebook.llm.queries import BYTE_PAIR_VOCABULARY, END_ID
from duebook.llm.site_quality import classify_quality
from duebook.llm.substring_dedup import remove_repeated_passages
from duebook.storage.scratch import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier, dropping texts that are null or have no words.

    ``source`` is used as the host and ``lang`` as the path; null is a regular value in both.
    """
    labels = read_table(spark, sf_dir, "labels")
    classified = classify_quality(
        _nest_other_columns(docs), labels, col("others.source"), col("others.lang")
    )
    return _unnest_other_columns(classified.filter("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that become blank."""
    return _unnest_trimmed_docs(
        dedup_lines(_nest_other_columns(docs)), "removed_lines", docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Rows with the same id and text are deduplicated. Texts that are null or have no words are not
    clustered with other documents.
    """
    representatives = find_similar_groups(
        _nest_other_columns(docs), shingle_words=5, similarity=0.8
    ).filter("is_first")
    return _unnest_other_columns(
        representatives.dropDuplicates(["doc_id", "text"]), docs
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ bytes found in an earlier document. Drop documents that become blank."""
    return _unnest_trimmed_docs(
        remove_repeated_passages(_nest_other_columns(docs)), "removed_spans", docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's token ids and position.

    A null or empty text is encoded as a single ``END_ID`` token.
    """
    chunks = pack_documents(docs, tokenizer_file(BYTE_PAIR_VOCABULARY), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with steps(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    metadata = docs.drop("text")
    return docs.select(
        "doc_id", "text", struct(*map(_quoted_col, metadata.columns)).alias("others")
    )


def _unnest_other_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select("text", "others.*").select(*map(_quoted_col, original_df.columns))


def _unnest_trimmed_docs(
    df: DataFrame, removed_col: str, original_df: DataFrame
) -> DataFrame:
    is_unchanged = size(removed_col) == 0
    length = when(is_unchanged, col("others.n_chars")).otherwise(F.length("text"))
    filtered = df.filter(is_unchanged | col("text").rlike(r"\S"))
    return _unnest_other_columns(
        filtered.withColumn("others", col("others").withField("n_chars", length)),
        original_df,
    )


def _quoted_col(column: str) -> Column:
    return col(f"`{column.replace('`', '``')}`")
