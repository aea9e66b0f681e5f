"""Detect inconsistently formatted station IDs, which every report treats as separate stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, regexp_extract, struct

from spokeline.operators.lookup import lookup
from spokeline.operators.prepare import sightings
from spokeline.storage import checkpoint

# Matches an integer in the formats that spreadsheets and exports produce: 94, 094, 94.0.
_NUMERIC_ID_PATTERN = r"^ *+0*([1-9]\d*+|0)(?:\.0*+)? *+\z"


def find_id_variants(trips: DataFrame) -> DataFrame:
    """Find each ``station_id`` that is numerically equal to a more frequent ``usual_id``.

    ``sightings`` counts the trip endpoints that use the variant, and ``usual_sightings`` those that
    use the most frequent format. Frequency ties go to the lexicographically smallest ID.
    """
    normalized_id = regexp_extract("station_id", _NUMERIC_ID_PATTERN, 1)
    counts = sightings(trips).groupBy("station_id").agg(count("*").alias("sightings"))
    numeric_ids = (
        checkpoint(counts)
        .withColumn("number", normalized_id)
        .where(col("number") != "")
    )
    canonical_ids = numeric_ids.groupBy("number").agg(
        min_by("station_id", struct(-col("sightings"), "station_id")).alias("usual_id"),
        F.max("sightings").alias("usual_sightings"),
    )
    variants = lookup(numeric_ids, canonical_ids, ["number"]).where(
        col("station_id") != col("usual_id")
    )
    return variants.select("station_id", "usual_id", "sightings", "usual_sightings")
