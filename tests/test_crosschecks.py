"""Check that every job runs on empty tables and matches its DuckDB reference query, if any."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from duebook.jobs import JOBS
from duebook.sources.schemas import SCHEMAS
from tests.support import (
    LARGE_SCALE_CONF,
    query_duckdb,
    assert_results_equal,
    plan_of,
    write_tables,
)

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for package in (
        "plans",
        "reports",
        "close",
        "treasury",
        "controls",
        "sources",
        "streaming",
    )
    for name, statement in vars(
        import_module(f"duebook.{package}.crosscheck_sql")
    ).items()
    if name.removesuffix("_SQL").lower() in JOBS
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|Exchange SinglePartition|BatchEvalPython"
)

# vendor_locality returns every vendor-company pair by design. Its plan is tested separately.
CROSS_JOIN_JOBS = {"vendor_locality"}


class ConcurrentJobRunner:
    """Run jobs concurrently, since a single job on small tables leaves most cores idle."""

    def __init__(self, spark, source_dirs, cases):
        self.folders = source_dirs
        self.frames = []
        self._spark = spark
        original_init = DataFrameWriter.__init__

        def capture_writer_df(writer, df):
            self.frames.append(df)
            original_init(writer, df)

        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
            patch.setattr(DataFrameWriter, "__init__", capture_writer_df)
            self._outcomes = {case: pool.submit(self._run, *case) for case in cases}

    def result(self, job, dataset):
        return self._outcomes[job, dataset].result()

    def _run(self, job, dataset):
        session = self._spark.newSession()
        for key, value in LARGE_SCALE_CONF.items() if dataset == "odd" else ():
            session.conf.set(key, value)
        result_df = JOBS[job](session, self.folders[dataset])
        if job not in CROSS_JOIN_JOBS:
            self.frames.append(result_df)
        return result_df.toArrow()


@pytest.fixture(scope="module")
def runs(request, spark, sample, odd, tmp_path_factory):
    empty_source = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )
    cases = [
        (item.callspec.params["job"], item.callspec.params.get("tables", "empty"))
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return ConcurrentJobRunner(
        spark, {"sample": sample, "odd": odd, "empty": empty_source}, cases
    )


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_reference_query(runs, job, tables):
    expected = query_duckdb(runs.folders[tables], STATEMENTS[job])
    assert expected.num_rows > 0
    assert_results_equal(runs.result(job, tables), expected)


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(runs, job):
    assert runs.result(job, "empty").num_rows == (
        16 if job == "broken_references" else 0
    )


def test_plans_avoid_cross_joins_single_partition_shuffles_and_row_wise_udfs(runs):
    assert [
        plan for plan in map(plan_of, runs.frames) if UNSCALABLE_OPERATORS.search(plan)
    ] == []
