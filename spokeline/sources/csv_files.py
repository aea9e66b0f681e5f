"""Write and read CSV files with options that round-trip any string losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeline.schema import TIME_FORMAT
from spokeline.storage import WITH_SUCCESS_MARKER, check_replaceable, escape_glob

# Quotes are doubled, backslashes are literal, whitespace is preserved and timestamps are UTC.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable, so exports are capped at this many records per file.
RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Overwrite a table with CSV files, each with a header. Nulls are written as empty fields."""
    check_replaceable(df.sparkSession, folder)
    _overwrite(df, folder, records_per_file)


def write_report(report: DataFrame, folder: str) -> None:
    """Overwrite a folder with a single CSV file, preserving row order. Intended for aggregates."""
    _overwrite(report.coalesce(1), folder, records_per_file=0)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files, validating their headers against the schema.

    Without a schema, Spark infers one in an extra pass. An empty field is read as null, as is
    ``""`` unless ``keep_empty_text`` is set.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    if keep_empty_text:
        # Spark reads any value equal to nullValue as null, and the default is the empty string.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(escape_glob(path), schema=schema, inferSchema=schema is None)


def _overwrite(df: DataFrame, folder: str, records_per_file: int) -> None:
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS, **WITH_SUCCESS_MARKER)
    writer.option("maxRecordsPerFile", records_per_file).csv(folder)
