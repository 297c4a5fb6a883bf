"""Each pipeline stage removes the bad data it targets and leaves clean documents unchanged."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

import corpus_pipeline
from duebook.llm.corpus import read_table
from duebook.storage.scratch import materialize, get_checkpoint_dir
from tests.llm.corpora import (
    collect_checked_rows,
    documents,
    replace_random_words,
    junk,
    prose,
)
from tests.support import assert_results_equal

DETAILS_SCHEMA = (
    "lang string, source string, n_chars bigint, kept string, others string"
)


def write_corpus(spark, directory, rows, labels):
    doc_rows = [
        (n, text, "en", None, text and len(text) or 0, "old", "old") for n, text in rows
    ]
    documents(spark, doc_rows, DETAILS_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{directory}/labels.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def texts():
    """Return texts by ID: 0-99 clean, 100-139 junk, 200-203 duplicated, 204-205 null or empty."""
    rng = random.Random(1)
    by_id = {n: f"{prose(rng, 40 + n)}\n{prose(rng, 80)}" for n in range(100)}
    by_id |= {n: junk(rng, 100) for n in range(100, 140)}
    return by_id | {
        200: by_id[0],
        201: f"{prose(rng, 80)}\n{replace_random_words(rng, by_id[1].splitlines()[1], 1)}",
        202: replace_random_words(rng, by_id[50].replace("\n", " "), 1),
        203: f"{prose(rng, 150)} {by_id[3].splitlines()[1]}",
        204: None,
        205: "",
    }


@pytest.fixture(scope="module")
def source(spark, texts, tmp_path_factory):
    labels = [(n, int(n < 100)) for n in range(0, 140, 2)]
    rows = [*texts.items(), (5, texts[5]), (None, texts[6])]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def outputs(spark, source):
    results = [read_table(spark, source, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], source)))
    return results


def test_each_stage_removes_bad_data_and_preserves_clean_documents(outputs, texts):
    stages = [
        {row.doc_id: row.text for row in collect_checked_rows(df)}
        for df in outputs[:-1]
    ]
    dropped = [
        before.keys() - after.keys() for before, after in zip(stages, stages[1:])
    ]
    assert dropped == [{*range(100, 140), 204, 205}, {200, None}, {202}, set()]
    assert stages[2][201] == texts[201].splitlines()[0] and stages[3][203] == texts[203]
    assert stages[4][203] == texts[203].removesuffix(texts[3].splitlines()[1])
    assert all(stages[4][doc_id] == texts[doc_id] for doc_id in range(100))


def test_stages_preserve_input_columns(outputs):
    for df in outputs[1:-1]:
        assert df.dtypes == outputs[0].dtypes
        assert df.filter(
            "n_chars != length(text) OR kept != 'old' OR others != 'old'"
        ).isEmpty()


def test_run_packs_retained_documents_and_cleans_up_checkpoints(spark, source, outputs):
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).glob("work-*/rows-*"))
    packed_df = corpus_pipeline.run(spark, source)
    assert_results_equal(packed_df, outputs[-1])
    assert sorted(row.doc_id for row in packed_df.collect()) == [*range(100), 201, 203]
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("work-*/rows-*")) == checkpoints_before
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
