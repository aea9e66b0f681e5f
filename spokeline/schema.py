"""The canonical trip schema and the column mappings for each raw layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TRIP_TYPES = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
    "gender": "string",
    "birthyear": "int",
    "tripduration": "double",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


TRIP_SCHEMA = to_ddl(TRIP_TYPES)


@dataclass(frozen=True)
class Layout:
    """A mapping from one version of the trip file format to the canonical schema.

    A file matches if its base name contains ``file_marker``. ``sources`` maps canonical columns to
    raw columns, and ``constants`` supplies fixed values for columns that the files omit.
    Without a duration column, duration is derived from the timestamps. Other unmapped columns are null.
    """

    name: str
    file_marker: str
    sources: Mapping[str, str]
    constants: Mapping[str, str] = field(default_factory=dict)

    @property
    def needed_columns(self) -> list[str]:
        return sorted(self.sources.values())


L1 = Layout(
    name="l1",
    file_marker="Trips_2019_Q4.csv",
    sources={
        "ride_id": "trip_id",
        "started_at": "start_time",
        "ended_at": "end_time",
        "start_station_name": "from_station_name",
        "start_station_id": "from_station_id",
        "end_station_name": "to_station_name",
        "end_station_id": "to_station_id",
        "member_casual": "usertype",
        "gender": "gender",
        "birthyear": "birthyear",
        "tripduration": "tripduration",
    },
    constants={"rideable_type": "classic_bike"},
)
L2 = Layout(
    name="l2",
    file_marker="Trips_2020_Q1.csv",
    sources={
        c: c for c in TRIP_COLUMNS if c not in ("gender", "birthyear", "tripduration")
    },
)
CANONICAL = Layout(
    name="canonical", file_marker="", sources={c: c for c in TRIP_COLUMNS}
)

# In order of precedence. CANONICAL is the fallback: its empty marker matches every file name.
LAYOUTS = (L1, L2, CANONICAL)


def detect_layout(file_name: str) -> Layout:
    """Detect a file's layout from its base name."""
    base_name = file_name.rpartition("/")[2]
    return next(layout for layout in LAYOUTS if layout.file_marker in base_name)
