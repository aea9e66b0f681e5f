"""Load plain CSV trip files into the canonical table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokeline.functions.csv_text import is_well_quoted
from spokeline.operators.layouts import check_layouts, parse_trip_records
from spokeline.operators.lookup import materialize
from spokeline.operators.spread import spread
from spokeline.sources.archives import MISSING_COLUMNS
from spokeline.sources.csv_lines import (
    BROKEN_QUOTING,
    LINE_KEY,
    extract_data_lines,
    extract_headers,
)
from spokeline.storage import replace_table


def load_csv_trips(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Parse CSV lines into trips, with ``file_name`` and ``line_no`` as the leading columns.

    Overwrites the Parquet table in ``quarantine_folder`` with the rejected input: the header of
    each file with missing columns, and each line with malformed quoting.
    """
    headers = materialize(check_layouts(extract_headers(lines), "file_name"))
    accepted = headers.where("accepted").select(
        "file_name", "header_no", "layout", "positions"
    )
    is_valid = is_well_quoted(col("line_text"))

    rejected_files = headers.rows.where(~col("accepted")).select(
        "file_name",
        col("header_no").alias("line_no"),
        col("header").alias("line_text"),
        lit(MISSING_COLUMNS).alias("reason"),
        "missing_columns",
    )
    malformed_lines = extract_data_lines(lines.where(~is_valid), accepted).select(
        "file_name", "line_no", "line_text", lit(BROKEN_QUOTING).alias("reason")
    )
    quarantine = rejected_files.unionByName(malformed_lines, allowMissingColumns=True)
    replace_table(quarantine.hint("rebalance"), quarantine_folder)

    valid_lines = extract_data_lines(spread(lines, *LINE_KEY).where(is_valid), accepted)
    return parse_trip_records(
        valid_lines.withColumnRenamed("line_text", "record"), keep=LINE_KEY
    )
