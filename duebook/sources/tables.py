"""Access to the source tables from Parquet files, a catalog or DataFrames."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from duebook.session import configure_session
from duebook.sources.schemas import SCHEMAS

# By default Spark skips a new file whose timestamp is a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


class Tables:
    """Provides the source tables by name, each with its declared schema.

    A table resolves to its DataFrame in ``frames``, falling back to the Parquet file or directory
    ``<base_dir>/<name>.parquet``. Only the tables that a job reads have to exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | os.PathLike | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        configure_session(spark)
        self.spark = spark
        self._folder = None if base_dir is None else os.fspath(base_dir).rstrip("/")
        self._given = dict(frames or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Resolve a job's ``source`` argument to a ``Tables`` instance."""
        return source if isinstance(source, Tables) else cls(spark, source)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespaces: Mapping[str, str] | None = None
    ) -> Tables:
        """Load the tables or views from the session catalog; see ``get_qualified_name``."""
        frames = {
            name: spark.table(get_qualified_name(name, namespaces)) for name in SCHEMAS
        }
        return cls(spark, frames=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = (
                self._given[name].to(SCHEMAS[name])
                if name in self._given
                else self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
            )
        return self._opened[name]

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with its actual schema, for validation against the declared one."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.option("mergeSchema", True).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of the files that arrive at its path."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # The file source treats a plain path as a directory, but a glob can also match one file.
        return reader.parquet(self._path("{" + name + "}"))

    def replacing(self, frames: Mapping[str, DataFrame]) -> Tables:
        """Return a copy in which ``frames`` override the tables of the same names."""
        return Tables(self.spark, self._folder, {**self._given, **frames})

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(f"there is no folder to read {name} from")
        return f"{self._folder}/{name}.parquet"


# The type of a job's ``source`` argument: a directory of Parquet tables, or ``Tables``.
Source = str | os.PathLike | Tables


def get_qualified_name(table: str, namespaces: Mapping[str, str] | None) -> str:
    """Qualify a table name with the namespace mapped to its prefix (gen, cxp or con), if any."""
    namespace = (namespaces or {}).get(table.partition("_")[0])
    return f"{namespace}.{table}" if namespace else table
