"""Command-line interface: ``duebook JOB --source FOLDER [options]``, plus two ingestion commands.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import JOBS
from duebook.options import to_moment
from duebook.session import start_session
from duebook.sources.database import Database, Snapshot, extract_tables, open_extract
from duebook.sources.delimited import EXPORT_FORMAT, load_export, read_export
from duebook.sources.schemas import SCHEMAS

# ``add_argument`` kwargs, keyed by the first type in the parameter's annotation.
_ARGUMENT_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {"type": str},
    "int": {"type": int, "metavar": "N"},
    "Decimal": {"type": Decimal, "metavar": "NUMBER"},
    "Moment": {"type": to_moment, "metavar": "D/M/YYYY"},
    "Collection[int]": {"type": int, "nargs": "+", "metavar": "ID"},
    "Sequence[Moment]": {"type": to_moment, "nargs": "+", "metavar": "D/M/YYYY"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    name, handler, output, file_format = map(
        options.pop, ("command", "run", "output", "format")
    )
    result = handler(start_session(f"duebook {name}"), **options)
    if output is None:
        result.show(truncate=False)
    else:
        write_options = EXPORT_FORMAT if file_format == "csv" else {}
        result.write.format(file_format).options(**write_options).save(output)


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    source: str,
    extracted: bool,
    **options: Any,
) -> DataFrame:
    return job(spark, open_extract(spark, source) if extracted else source, **options)


def _extract(spark: SparkSession, database: Path, target: str) -> DataFrame:
    """Extract the source tables from a database as a single snapshot; rerun to resume."""
    config = json.loads(database.read_text())
    snapshot = config.pop("snapshot", None)
    source_db = Database(**config, snapshot=Snapshot(**snapshot) if snapshot else None)
    return extract_tables(spark, source_db, target)


def _load(spark: SparkSession, files: str, table: str, target: str) -> DataFrame:
    """Load a table's CSV export, quarantining malformed records."""
    return load_export(read_export(spark, files, table), target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Accounts-payable jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable[..., DataFrame], description: str
    ) -> argparse.ArgumentParser:
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(run=handler)
        command.add_argument(
            "--output", help="new folder for the result; default: show some rows"
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        return command

    for name, job in JOBS.items():
        command = add_command(name, partial(_run_job, job), inspect.getdoc(job))
        command.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        command.add_argument(
            "--extracted", action="store_true", help="extract_tables wrote it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}",
                **_ARGUMENT_KWARGS_BY_TYPE[parameter.annotation.partition(" | ")[0]],
            )

    command = add_command("extract_tables", _extract, _extract.__doc__)
    command.add_argument(
        "--database", required=True, type=Path, help="JSON file of a Database"
    )
    command.add_argument("--target", required=True, help="folder for the copy")

    command = add_command("load_export", _load, _load.__doc__)
    command.add_argument(
        "--files", required=True, help="an export file, or a folder of them"
    )
    command.add_argument("--table", required=True, choices=SCHEMAS)
    command.add_argument(
        "--target", required=True, help="folder for the table and its quarantine"
    )
    return parser
