"""Validate trips and quarantine those that would distort the reports or be skipped by them."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, count_if, size, when

from spokeline.operators.prepare import AGE_REFERENCE_YEAR, MAX_AGE, MIN_AGE
from spokeline.storage import replace_table

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def violated_rules() -> Column:
    """Return an array column with the names of all rules that a canonical trip violates."""
    duration = col("tripduration")
    rules = {
        "no_ride_id": col("ride_id").isNull(),
        "bad_start": col("started_at").isNull(),
        "bad_end": col("ended_at").isNull(),
        "bad_duration": duration.isNull() | (duration <= 0),
        "no_start_station": col("start_station_id").isNull(),
        "bad_age": ~col("birthyear").between(
            AGE_REFERENCE_YEAR - MAX_AGE, AGE_REFERENCE_YEAR - MIN_AGE
        ),
    }
    violations = (
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    return array_remove(array(*violations), "")


def validate(trips: DataFrame, output_path: str) -> ValidationResult:
    """Store every trip under ``verdict=clean`` or, with its ``reasons``, ``verdict=quarantine``.

    Both come from one pass and one commit. They are then counted against the input.
    """
    verdict = when(size("reasons") == 0, "clean").otherwise("quarantine")
    validated_df = trips.withColumn("reasons", violated_rules()).withColumn(
        "verdict", verdict
    )
    stored_df = replace_table(validated_df, output_path, split_by=["verdict"])

    is_clean = col("verdict") == "clean"
    clean_count, quarantined_count = stored_df.agg(
        count_if(is_clean), count_if(~is_clean)
    ).first()
    input_count = trips.count()
    if clean_count + quarantined_count != input_count:
        raise RuntimeError(
            f"{clean_count} clean and {quarantined_count} quarantined trips aren't {input_count}"
        )
    log.info("%d trips are clean, %d are quarantined", clean_count, quarantined_count)
    return ValidationResult(
        clean=stored_df.where(is_clean).drop("verdict", "reasons"),
        quarantine=stored_df.where(~is_clean).drop("verdict"),
    )
