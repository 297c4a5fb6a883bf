"""Queries that run each operator on a full table with production settings.

Results are summarised in columns suitable for comparison. ``source`` is a directory containing a
Parquet file or directory ``<table>.parquet`` for each of ``documents``, ``labels``,
``embeddings`` and ``pages``. ``tokenizers`` is a directory of vocabulary files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from duebook.llm.corpus import read_table, tokenizer_file
from duebook.llm.jaccard_join import find_similar_groups
from duebook.llm.language_id import fit_language_model, identify_languages
from duebook.llm.line_dedup import dedup_lines
from duebook.llm.packing import tokenize_into_chunks, assign_chunks_to_sequences
from duebook.llm.pivot_search import quantize, top_inner_products
from duebook.llm.quality_rules import apply_quality_rules, fit_ngram_ratio
from duebook.llm.sentence_pieces import decode_pieces, encode_pieces
from duebook.llm.site_quality import classify_quality
from duebook.llm.substring_dedup import remove_repeated_passages
from duebook.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    vocabulary = tokenizer_file(BYTE_PAIR_VOCABULARY, tokenizers)
    chunks = tokenize_into_chunks(
        read_table(spark, source, "documents"), vocabulary, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    grouped = find_similar_groups(read_table(spark, source, "documents"), 4, 0.85)
    return grouped.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 inner product matches for every 100th embedding, quantized to 1/1024."""
    vector = quantize(col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count the bytes in passages of 50+ bytes seen in an earlier document, and hash the rest."""
    n_bytes_expr = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    docs = read_table(spark, source, "documents").selectExpr(
        "doc_id", "text", n_bytes_expr
    )
    return remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def piece_round_trips(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and decoded text, and its byte span."""
    model_file = tokenizer_file(SENTENCE_PIECE_MODEL, tokenizers)
    encoded = encode_pieces(
        read_table(spark, source, "documents"), model_file
    ).selectExpr(
        "doc_id",
        "piece_ids",
        "bigint(coalesce(array_max(piece_ends) - array_min(piece_starts), 0)) AS spanned_bytes",
    )
    return decode_pieces(encoded, model_file).selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_tokens",
        "sha2(array_join(CAST(piece_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "spanned_bytes",
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return text statistics and quality flags, with documents labelled good as the trusted set."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    model = fit_ngram_ratio(
        docs, read_table(spark, source, "labels").filter("quality = 1")
    )
    return apply_quality_rules(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ngram_score",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality. The table has no URLs, so source and language act as host and path."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels, col("source"), col("lang")).select(
        "doc_id", "text_score", "site_prior", "quality_score", "kept"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on them."""
    return filter_urls(read_table(spark, source, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
