"""Data quality checks for the trip tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.quality import coverage
from spokeline.quality.clocks import audit_durations, with_utc_timestamps
from spokeline.quality.drift import monthly_drift
from spokeline.quality.duplicates import deduplicate, find_duplicate_entries
from spokeline.quality.feed import compute_daily_delays
from spokeline.quality.profile import profile_columns
from spokeline.quality.station_ids import find_id_variants
from spokeline.quality.validation import validate
from spokeline.schema import TRIP_COLUMNS
from spokeline.sources.archives import archive_trips, is_skewed
from spokeline.sources.tables import (
    TABLE_LAYOUTS,
    read_prepared_trips,
    read_table,
    read_trips,
)
from spokeline.storage import create_scratch_folder


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined trips with the validation rules they violate."""
    result = validate(
        read_trips(spark, data_dir), create_scratch_folder(spark, "job") + "/trips"
    )
    return result.quarantine.select("layout", "reasons", *TRIP_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per layout and canonical column."""
    return profile_columns(
        read_trips(spark, data_dir), [layout.name for layout in TABLE_LAYOUTS]
    )


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips and count the copies and distinct versions of each."""
    return deduplicate(read_trips(spark, data_dir))


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the L1 durations per day that are unparseable or don't match the timestamps."""
    return audit_durations(read_table(spark, data_dir, "trips_l1"))


def zone_aware_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's UTC start, UTC end and duration, accounting for DST transitions."""
    return with_utc_timestamps(read_trips(spark, data_dir)).select(
        "layout",
        "ride_id",
        "started_utc",
        "ended_utc",
        "clock_seconds",
        "elapsed_seconds",
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in durations, ages, stations, bike types and rider attributes."""
    return monthly_drift(read_prepared_trips(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips each standard report includes, and those it excludes by reason."""
    return coverage.report_coverage(read_prepared_trips(spark, data_dir))


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ID format variants, such as 094 for 94, which the reports count separately."""
    return find_id_variants(read_trips(spark, data_dir))


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily message counts, redelivery counts and delays from trip end."""
    return compute_daily_delays(read_table(spark, data_dir, "trip_feed"))


def archive_repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived CSV files that contain the same trips as another file, regardless of name."""
    archives = read_table(spark, data_dir, "trip_archives")
    return find_duplicate_entries(archive_trips(archives, deal_out=is_skewed(archives)))
