"""Validate queries on realistic tables against reference SQL, tokenizer libraries and labels."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duebook.llm import crosscheck_sql, queries
from duebook.llm.corpus import tokenizer_file
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_results_equal, plan_of, values
from tests.test_recovery import losing_shuffle_output

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


def read_column_by_doc_id(directory, table_name, column):
    table = pq.read_table(f"{directory}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def query_duckdb(directory, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


@pytest.fixture(scope="module")
def texts(sample):
    return read_column_by_doc_id(sample, "documents", "text")


@pytest.fixture
def run(spark, sample, monkeypatch):
    """Return a query runner that asserts no intermediate or final plan matches ``forbidden``."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    def run_and_check_plans(query, forbidden=UNSCALABLE_OPERATORS):
        captured_dfs.append(query(spark, sample))
        assert [
            plan for plan in map(plan_of, captured_dfs) if re.search(forbidden, plan)
        ] == []
        return captured_dfs[-1]

    monkeypatch.setattr(DataFrameWriter, "__init__", capturing_init)
    return run_and_check_plans


@pytest.fixture
def run_without_python(run):
    return lambda query: run(
        query, f"{UNSCALABLE_OPERATORS}|Python|Pandas|Arrow|ExistingRDD"
    )


def test_packed_pieces(run, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.BYTE_PAIR_VOCABULARY)))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {
        doc_id: np.array([*enc.ids, 1], "<u4") for doc_id, enc in zip(texts, encodings)
    }
    chunks = run(queries.packed_pieces).collect()
    total_tokens = sum(map(len, ids.values()))
    for chunk in chunks:
        token_ids = ids[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert (
            chunk.doc_tokens == len(token_ids) and chunk.offset + chunk.length <= 2048
        )
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert 2048 * len({chunk.sequence_id for chunk in chunks}) < 1.01 * total_tokens


def test_document_languages(run, sample):
    languages = read_column_by_doc_id(sample, "documents", "lang")
    rows = run(queries.document_languages).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_near_duplicate_groups(run, sample):
    expected = query_duckdb(sample, crosscheck_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert_results_equal(run(queries.near_duplicate_groups), expected)


def test_nearest_vectors(run, sample):
    expected = query_duckdb(sample, crosscheck_sql.NEAREST_VECTORS_SQL)
    assert_results_equal(run(queries.nearest_vectors), expected)


def test_repeated_passages_recovers_from_lost_shuffle_output(spark, run, texts):
    with losing_shuffle_output(spark) as injected_failures:
        actual = values(run(queries.repeated_passages), "*")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert injected_failures and actual == sorted(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept),
            len(spans),
            sha256(kept).hexdigest(),
        )
        for doc_id, spans, kept, _ in brute_force_substring_dedup(
            list(texts.items()), 50
        )
    )


def test_piece_round_trips(run, texts):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.SENTENCE_PIECE_MODEL))
    )

    def summarize_round_trip(text):
        ids = processor.encode(text)
        strings = ",".join(map(str, ids)), processor.decode(ids)
        digests = (sha256(value.encode()).hexdigest() for value in strings)
        return len(ids), *digests, len(text.encode())

    expected = sorted(
        (doc_id, *summarize_round_trip(text)) for doc_id, text in texts.items()
    )
    assert values(run(queries.piece_round_trips), "*") == expected


def test_rule_verdicts(run_without_python, sample):
    result_df = run_without_python(queries.rule_verdicts)
    labels = read_column_by_doc_id(sample, "labels", "quality")
    expected = query_duckdb(sample, crosscheck_sql.TEXT_STATISTICS_SQL)
    assert_results_equal(result_df.select(expected.column_names), expected)
    predictions = dict(values(result_df, "doc_id", "kept"))
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in labels.items()])
        > 0.95
    )


def test_quality_scores(run, sample):
    predictions = dict(values(run(queries.quality_scores), "doc_id", "kept"))
    labels = read_column_by_doc_id(sample, "labels", "quality")
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in labels.items()])
        > 0.98
    )


def test_deduplicated_lines(run_without_python, texts):
    rows = run_without_python(queries.deduplicated_lines).collect()
    before = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    after = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert (
        len(rows) == len(texts)
        and len(after) == len(set(after))
        and set(after) < set(before)
    )
    assert len(before) - len(after) == sum(row.n_removed_lines for row in rows)
    assert len(after) > 0.9 * len(set(before))


def test_url_verdicts(run_without_python, sample):
    result_df = run_without_python(queries.url_verdicts)
    rule_df = result_df.selectExpr(
        *result_df.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_results_equal(
        rule_df, query_duckdb(sample, crosscheck_sql.URL_RULE_MATCHES_SQL)
    )
    assert set(values(result_df.where("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }
