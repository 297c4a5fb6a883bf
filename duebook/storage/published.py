"""Output tables with atomic commits.

Every write goes to a new ``run=<id>`` directory of plain Parquet. It becomes visible only when a
numbered JSON commit file in ``_commits`` references it, so readers never see a partial write and
an interrupted job leaves the table unchanged. Nothing is deleted; ``unused_runs`` lists what a
retention policy may remove. A table supports only one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, greatest, lit, row_number, struct
from pyspark.sql.types import StructType

from duebook.operators.joins import fits_broadcast_threshold, lookup_join
from duebook.storage.files import HadoopPath

# The value Spark uses in the directory name when the partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _PublishedTable:
    """Base class that tracks a table's root directory and latest commit."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, path)
        commit_files = (self._root / "_commits").names()
        previous_version = (
            int(commit_files[-1].removesuffix(".json")) - 1 if commit_files else 0
        )
        self._latest: dict[str, Any] = {"number": previous_version, "runs": []}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._state()["number"] > 0

    def unused_runs(self) -> list[str]:
        """List directories of superseded or uncommitted writes, which no current reader needs."""
        active_runs = self._state()["runs"]
        runs = (name for name in self._root.names() if name.startswith("run="))
        return [f"{self._root.path}/{run}" for run in runs if run not in active_runs]

    def _note(self, version: int) -> HadoopPath:
        return self._root / f"_commits/{version:012}.json"

    def _state(self) -> dict[str, Any]:
        while (commit_file := self._note(self._latest["number"] + 1)).exists():
            self._latest = commit_file.read_json()
        return self._latest

    def _commit(
        self, prev_state: dict[str, Any], schema: StructType, **state: Any
    ) -> None:
        version = prev_state["number"] + 1
        self._note(version).create_json(
            {"number": version, "schema": schema.jsonValue(), **state}
        )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        run = f"run=r{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self._root.path}/{run}")
        return run

    def _scan(self, state: dict[str, Any], data_dirs: Sequence[str]) -> DataFrame:
        if "schema" not in state:
            raise FileNotFoundError(f"no table has been stored in {self._root.path}")
        schema = StructType.fromJson(state["schema"])
        if not data_dirs:
            return self._spark.createDataFrame([], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        paths = [f"{self._root.path}/{data_dir}" for data_dir in data_dirs]
        return reader.parquet(*paths).select(schema.names)


class PartitionedTable(_PublishedTable):
    """A table partitioned by one column and updated by overwriting whole partitions.

    Partition values must be ids, dates or plain words, which appear unescaped in directory names.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, partition_column: str
    ) -> None:
        super().__init__(spark, path)
        self._column = partition_column

    def parts(self) -> set[str]:
        """Return the values of all committed partitions, including empty ones."""
        return set(self._state().get("parts", ()))

    def replace(self, df: DataFrame, parts: Collection[object] | None = None) -> None:
        """Overwrite the partitions in ``parts``, or by default the whole table, with ``df``.

        A listed partition with no rows in ``df`` becomes empty; unlisted partitions are unchanged.
        """
        prev_state = self._state()
        run = self._write(df, self._column)
        data_dirs = {
            name.partition("=")[2]: f"{run}/{name}"
            for name in (self._root / run).names()
        }
        if parts is not None:
            replacements = {str(value): data_dirs.get(str(value)) for value in parts}
            if unexpected := data_dirs.keys() - replacements.keys():
                raise ValueError(
                    f"rows outside the parts being replaced: {sorted(unexpected)}"
                )
            data_dirs = prev_state.get("parts", {}) | replacements
        runs = sorted(
            {data_dir.partition("/")[0] for data_dir in data_dirs.values() if data_dir}
        )
        self._commit(prev_state, df.schema, parts=data_dirs, runs=runs)

    def read(self, parts: Collection[object] | None = None) -> DataFrame:
        """Read the partitions in ``parts``, or all by default. Other partitions are not scanned."""
        state = self._state()
        data_dirs = state.get("parts", {})
        values = data_dirs.keys() if parts is None else {str(value) for value in parts}
        return self._scan(
            state, sorted(data_dirs[value] for value in values if data_dirs.get(value))
        )


class StagedWrite(NamedTuple):
    """The schema and directories of data staged for a ``TableSet``."""

    schema: dict[str, Any]
    folders: list[str]

    def without(self, column: str) -> StagedWrite:
        """Return a copy with ``column`` dropped from the read schema."""
        fields = [field for field in self.schema["fields"] if field["name"] != column]
        return StagedWrite(self.schema | {"fields": fields}, self.folders)

    def split(self, values: Iterable[object]) -> tuple[StagedWrite, StagedWrite]:
        """Split into the partitions matching ``values`` and the remaining partitions."""
        dir_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        matched = [
            path for path in self.folders if path.rpartition("=")[2] in dir_values
        ]
        return StagedWrite(self.schema, matched), StagedWrite(
            self.schema, sorted({*self.folders} - {*matched})
        )


class TableSet(_PublishedTable):
    """Related tables grouped into named editions, each published or replaced atomically."""

    def draft(self, df: DataFrame, by: str | None = None) -> StagedWrite:
        """Stage ``df`` without making it visible to readers, optionally partitioned on ``by``."""
        run = self._write(df, by) if by else self._write(df)
        data_dirs = (
            [f"{run}/{name}" for name in (self._root / run).names()] if by else [run]
        )
        return StagedWrite(df.schema.jsonValue(), data_dirs)

    def open(self, staged_write: StagedWrite) -> DataFrame:
        """Read back the rows of a staged write."""
        return self._scan(staged_write._asdict(), staged_write.folders)

    def publish(self, edition: str, tables: Mapping[str, StagedWrite]) -> None:
        """Commit staged writes as the tables of an edition. Other editions are unchanged."""
        prev_state = self._state()
        editions = prev_state.get("editions", {}) | {edition: dict(tables)}
        runs = {run for writes in editions.values() for run in self._runs_of(writes)}
        self._commit(prev_state, StructType(), editions=editions, runs=sorted(runs))

    def read(self, edition: str, table: str) -> DataFrame:
        """Read one table of a published edition."""
        tables = self._state().get("editions", {}).get(edition, {})
        if table not in tables:
            raise FileNotFoundError(f"{self._root.path} has no {table} of {edition}")
        return self.open(StagedWrite(*tables[table]))

    def holds(self, edition: str, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` belongs to a run of the given edition."""
        runs = self._runs_of(self._state().get("editions", {}).get(edition, {}))
        return any(not runs.isdisjoint(path.split("/")) for path in df.inputFiles())

    @staticmethod
    def _runs_of(tables: Mapping[str, StagedWrite]) -> set[str]:
        return {
            path.partition("/")[0]
            for _, data_dirs in tables.values()
            for path in data_dirs
        }


class _BatchedTable(_PublishedTable):
    """Base class for tables updated idempotently by numbered batches.

    Files are sorted by ``order``, so filters on those columns can skip most of each file. The
    latest runs are compacted once the number of runs exceeds ``compact_after``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        order: Sequence[str] = (),
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.folder = self._root.path
        self._order = list(order)
        self._compact_after = compact_after

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        return self._state().get("batch")

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        last_batch = self.last_batch()
        return last_batch is not None and batch <= last_batch

    def _write_in_order(self, df: DataFrame) -> str:
        return self._write(df.sortWithinPartitions(self._order) if self._order else df)

    def _compacted(
        self, runs: Sequence[str], merge_runs: Callable[[Sequence[str]], DataFrame]
    ) -> Sequence[str]:
        """Compact the latest runs if there are too many, and return the resulting runs.

        An older run is rewritten only once the runs after it add up to at least its size.
        """
        if len(runs) <= self._compact_after:
            return runs
        sizes = [(self._root / run).size() for run in runs]
        merge_start = len(runs) - 2
        while merge_start > 0 and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        return [
            *runs[:merge_start],
            self._write_in_order(merge_runs(runs[merge_start:])),
        ]


class AppendOnlyTable(_BatchedTable):
    """An append-only table. The latest batch is always stored in its own run."""

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df``, unless this batch has already been committed."""
        if not self.has_batch(batch):
            prev_state = self._state()
            prev_runs = self._compacted(
                prev_state["runs"], lambda runs: self._scan(prev_state, runs)
            )
            runs = [*prev_runs, self._write_in_order(df)]
            self._commit(prev_state, df.schema, runs=runs, batch=batch)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        state = self._state()
        return self._scan(state, state["runs"])

    def read_last(self) -> DataFrame:
        """Read the rows of the latest batch."""
        state = self._state()
        return self._scan(state, state["runs"][-1:])


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per key. Files are sorted by key by default.

    Each batch writes only its own rows, which supersede earlier versions at read time. Key
    comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        key: Sequence[str],
        compact_after: int = 16,
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, order or key, compact_after)
        self.key = list(key)

    def progress(self) -> Any:
        """Return the ``progress`` metadata committed with the latest batch."""
        return self._state().get("progress")

    def upsert(
        self,
        df: DataFrame,
        batch: int,
        deleted: DataFrame | None = None,
        progress: Any = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys in ``deleted``."""
        if self.has_batch(batch):
            return
        prev_state = self._state()
        changes = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.selectExpr(*self.key, "true AS _deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        all_runs = [*prev_state["runs"], self._write_in_order(changes)]

        def merge_runs(runs: Sequence[str]) -> DataFrame:
            merged = self._newest(prev_state, runs, lit(True))
            return merged.filter("NOT _deleted") if runs == all_runs else merged

        runs = self._compacted(all_runs, merge_runs)
        self._commit(
            prev_state, changes.schema, runs=runs, batch=batch, progress=progress
        )

    def accumulate(
        self,
        df: DataFrame,
        batch: int,
        amounts: Sequence[str],
        max_columns: Sequence[str] = (),
        progress: Any = None,
        only: Column | None = None,
    ) -> None:
        """Upsert ``df``, keeping running sums of ``amounts`` and maximums of ``max_columns``.

        ``only`` is a predicate that every key in ``df`` must satisfy. Stored rows that do not
        match it are not read.
        """
        if self.exists():
            existing = self.read(only).select(
                *self.key, struct(*amounts, *max_columns).alias("_stored")
            )
            updates = {
                name: expr(f"{name} + coalesce(_stored.{name}, 0)") for name in amounts
            }
            updates |= {name: greatest(name, f"_stored.{name}") for name in max_columns}
            df = (
                lookup_join(df, existing, self.key, "left")
                .withColumns(updates)
                .drop("_stored")
            )
        self.upsert(df, batch, progress=progress)

    def read(self, only: Column | None = None, one_pass: bool = False) -> DataFrame:
        """Read the current row for each key, optionally filtered by ``only``.

        The ``only`` predicate must reference only immutable columns.

        With ``one_pass``, all runs are ranked together once the keys of the later runs exceed the
        broadcast threshold. The first run then needs a shuffle anyway, and this avoids scanning
        the others twice.
        """
        state = self._state()
        only = lit(True) if only is None else only
        base_runs = state["runs"][:1]
        delta_runs = state["runs"][1:]
        df = self._scan(state, base_runs).filter(only)
        if (
            delta_runs
            and one_pass
            and not fits_broadcast_threshold(
                [self._scan(state, delta_runs).select(self.key)]
            )
        ):
            df = self._newest(state, state["runs"], only)
        elif delta_runs:
            # The base run is the largest. An anti join avoids shuffling it if the deltas are small.
            changes = self._newest(state, delta_runs, only)
            df = lookup_join(df, changes, self.key, "left_anti").unionByName(changes)
        return df.filter("NOT _deleted").drop("_deleted")

    def versions(self, only: Column) -> DataFrame:
        """Read the row versions matching ``only``, including superseded ones not yet compacted.

        Unlike ``read``, this needs no shuffle. A key has at most one row in each run.
        """
        state = self._state()
        return (
            self._scan(state, state["runs"])
            .filter(only)
            .filter("NOT _deleted")
            .drop("_deleted")
        )

    def _newest(
        self, state: dict[str, Any], runs: Sequence[str], only: Column
    ) -> DataFrame:
        """Return the latest row for each key across ``runs``."""
        scans = [self._scan(state, [run]).filter(only) for run in runs]
        if len(scans) == 1:
            return scans[0]
        indexed_scans = (
            scan.withColumn("_run", lit(index)) for index, scan in enumerate(scans)
        )
        recency_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_run"))
        )
        ranked = reduce(DataFrame.union, indexed_scans).withColumn("_age", recency_rank)
        return ranked.filter("_age = 1").drop("_age", "_run")
