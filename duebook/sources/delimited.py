"""Ingestion of the accounting system's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from duebook.functions.text import filled
from duebook.sources.schemas import SCHEMAS
from duebook.sources.validation import ACCEPTED, get_load_table, write_by_outcome

# CSV options for exports. Quoted fields may contain commas, doubled quotes and line breaks.
EXPORT_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "d/M/yyyy H:mm:ss",
}


def read_export(
    spark: SparkSession, path: str, table: str, **csv_options: str
) -> DataFrame:
    """Read a table's CSV export files using its declared schema.

    ``raw_record`` contains the text of a malformed record and is null otherwise. A header that does
    not match the schema fails the job. ``csv_options`` override ``EXPORT_FORMAT``. Multiline CSV is
    not splittable, so each file is one task: a large export should be split into many files.
    """
    schema = SCHEMAS[table]
    records = spark.read.options(**EXPORT_FORMAT | csv_options).csv(
        path,
        schema=StructType([*schema, StructField("raw_record", StringType())]),
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_record",
    )
    return records.selectExpr(
        *(
            (
                f"{filled(name)} AS {name}"
                if schema[name].dataType == StringType()
                else name
            )
            for name in schema.names
        ),
        "raw_record",
    )


def load_export(records: DataFrame, target: str) -> DataFrame:
    """Write ``read_export`` output to the load table at ``target`` and return the valid records.

    The files are parsed once. Malformed records are quarantined with their raw text.
    """
    load_table = get_load_table(records.sparkSession, target)
    outcome_expr = f"IF(raw_record IS NULL, '{ACCEPTED}', 'unreadable') AS outcome"
    write_by_outcome(load_table, records.selectExpr("*", outcome_expr))
    return load_table.read([ACCEPTED]).drop("raw_record", "outcome", "zone")
