"""A slow, simple character-by-character reference loader for validating the production loader."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

from spokeline.schema import TRIP_TYPES, Layout, detect_layout


def parse_csv(text: str, one_line: bool = False) -> list[list[str | None]] | None:
    """Parse CSV text into records, skipping empty lines. Return None if quoting is malformed."""
    records = []
    fields = []
    value = ""
    state = "start"
    characters = [*text, None]
    for index, character in enumerate(characters):
        if state == "quoted":
            if character is None:
                return None
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == '"' and state != "plain":
            state, value = "quoted", value + ('"' if state == "closed" else "")
        elif character == ",":
            fields = [*fields, value or None]
            value = ""
            state = "start"
        elif character is None or (character == "\n" and not one_line):
            if fields or state != "start":
                records.append([*fields, value or None])
            fields, value, state = [], "", "start"
        elif character == "\r" and characters[index + 1] == "\n" and not one_line:
            continue
        elif state == "closed":
            return None
        else:
            state, value = "plain", value + character
    return records


@dataclass
class CsvFile:
    """A parsed file or archive entry. ``records`` includes the header, or is None if unreadable."""

    name: str
    records: list[list] | None
    archive: dict | None = None

    @property
    def key(self) -> tuple[str, str]:
        return self.archive["archive_path"], self.name

    @property
    def layout(self) -> Layout:
        return detect_layout(self.name)

    @property
    def header(self) -> list:
        return self.records[0] if self.records else []

    @property
    def rows(self) -> list[list]:
        num_cols = len(self.header)
        return [
            (record + [None] * num_cols)[:num_cols]
            for record in (self.records or [])[1:]
        ]

    @property
    def missing_columns(self) -> list[str]:
        return [name for name in self.layout.needed_columns if name not in self.header]

    def trips(self) -> list[tuple]:
        return [] if self.missing_columns else [self._trip(row) for row in self.rows]

    def _trip(self, row: list) -> tuple:
        trip = dict.fromkeys(TRIP_TYPES) | dict(self.layout.constants)
        for name, source in self.layout.sources.items():
            text = row[self.header.index(source)]
            if text is not None:
                text = text.replace(",", "") if name == "tripduration" else text
                trip[name] = parse_value(text, TRIP_TYPES[name])
        if self.layout.name == "l2" and trip["started_at"] and trip["ended_at"]:
            trip["tripduration"] = (
                trip["ended_at"] - trip["started_at"]
            ).total_seconds()
        return tuple(trip.values())


def parse_value(text: str, dtype: str):
    try:
        if dtype == "timestamp":
            timestamp = datetime.fromisoformat(text)
            return timestamp if len(text) == 19 and str(timestamp) == text else None
        if dtype != "string" and not set(text) <= set("0123456789+-.eE "):
            return None
        value = {"string": str, "int": int, "double": float}[dtype](text)
    except ValueError:
        return None
    if dtype == "int" and not -(2**31) <= value < 2**31:
        return None
    return None if dtype == "double" and not math.isfinite(value) else value


def is_corrupt_archive(archive: dict) -> bool:
    try:
        zipfile.ZipFile(io.BytesIO(archive["content"]))
    except zipfile.BadZipFile:
        return True
    return False


def filter_zip_archives(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if row["archive_path"].endswith(".zip")]


def iter_csv_entries(rows: Iterable[dict]) -> Iterator[CsvFile]:
    for archive in filter_zip_archives(rows):
        if is_corrupt_archive(archive):
            continue
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        for name in set(zip_file.namelist()):
            if name.endswith(".csv") and not name.startswith("__MACOSX"):
                try:
                    records = parse_csv(
                        zip_file.read(name).decode("utf-8-sig", "replace")
                    )
                except Exception:
                    records = None
                yield CsvFile(name, records, archive)


def load_archived_trips(rows: Iterable[dict]) -> list[tuple]:
    """Return (archive path, entry name, record number, *canonical columns) per accepted record."""
    return [
        (*entry.key, record_no, *trip)
        for entry in iter_csv_entries(rows)
        for record_no, trip in enumerate(entry.trips(), 1)
    ]
