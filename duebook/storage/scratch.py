"""Intermediate results, stored in the checkpoint directory shared by all executors."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from duebook.storage.files import HadoopPath

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, target: str | os.PathLike | None, job_name: str
) -> str:
    """Return a job's output directory: ``target``, or a new path in the checkpoint directory."""
    if target is not None:
        return os.fspath(target).rstrip("/")
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing to Parquet in the checkpoint directory and reading it back.

    The result has no lineage, survives executor loss, and has accurate size statistics for Spark
    to use when choosing join strategies.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        rows,
        HadoopPath(spark, get_checkpoint_dir(spark)).new_temporary_folder() / "rows",
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    counter = count()
    with HadoopPath(spark, get_checkpoint_dir(spark)).temporary_folder() as temp_dir:
        yield lambda rows: _write_and_read_back(
            rows, temp_dir / f"rows-{next(counter)}"
        )


def _write_and_read_back(rows: DataFrame, output_dir: HadoopPath) -> DataFrame:
    rows.write.parquet(output_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir.path)
