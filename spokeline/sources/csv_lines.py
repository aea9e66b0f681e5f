"""Read plain CSV files as numbered lines: ``file_name``, ``line_no`` and ``line_text``.

Each line is one record, and a file's lowest-numbered line is its header. Only headers are
aggregated per file and then joined back to the lines, so even one huge file is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    when,
)

from spokeline.functions.csv_text import (
    field_value,
    header_names,
    is_well_quoted,
    split_fields,
)
from spokeline.operators.inference import infer_column_types
from spokeline.operators.lookup import Measured, lookup, materialize
from spokeline.operators.spread import spread
from spokeline.sources.folders import read_files
from spokeline.storage import spill

LINE_KEY = ("file_name", "line_no")
BROKEN_QUOTING = "broken_quoting"


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files non-recursively, numbering each file's lines from 1."""
    raw_lines = read_files(spark, folder, ".csv", "text", lineSep="\n")
    # Materialize, because the generated IDs depend on how each scan partitions the files.
    lines = spill(
        raw_lines.select(
            "file_name",
            "split",
            monotonically_increasing_id().alias("serial"),
            regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line_text"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offset = (last_line_no - col("last_serial")).alias("shift")
    offsets = split_stats.select("file_name", "split", offset)
    return lookup(lines, offsets, ["file_name", "split"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_no`` and ``column_names``."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    return first_lines.withColumn("column_names", header_names(col("header")))


def extract_data_lines(lines: DataFrame, headers: DataFrame | Measured) -> DataFrame:
    """Return the non-empty lines after each header, joined to their file's row in ``headers``."""
    after_header = col("line_no") > col("header_no")
    return lookup(lines.where(col("line_text") != ""), headers, ["file_name"]).where(
        after_header
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with invalid quoting or a field count that differs from the header's.

    A permissive load would pad, truncate or drop these lines.
    """
    line_text, expected, actual = map(
        col, ("line_text", "expected_fields", "found_fields")
    )
    headers = extract_headers(lines).select(
        "file_name", "header_no", size("column_names").alias("expected_fields")
    )
    field_counts = extract_data_lines(lines, headers.where(expected > 0)).withColumn(
        "found_fields", when(is_well_quoted(line_text), size(split_fields(line_text)))
    )
    error_type = (
        when(actual.isNull(), BROKEN_QUOTING)
        .when(actual < expected, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return field_counts.where(~actual.eqNullSafe(expected)).select(
        "file_name", "line_no", error_type.alias("problem"), expected, actual, line_text
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its lines with valid quoting."""
    line_text = col("line_text")
    headers = materialize(extract_headers(lines).drop("header"))
    data_lines = extract_data_lines(
        spread(lines, *LINE_KEY), headers.select("file_name", "header_no")
    )
    valid_lines = data_lines.where(is_well_quoted(line_text))
    fields = valid_lines.select(
        "file_name", posexplode(split_fields(line_text)).alias("index", "value")
    )
    values = fields.withColumn("value", field_value(col("value")))
    header_fields = headers.rows.select(
        "file_name", posexplode("column_names"), lit(True)
    )
    return infer_column_types(
        values.withColumn("is_header", lit(False)).union(header_fields), ["file_name"]
    )
