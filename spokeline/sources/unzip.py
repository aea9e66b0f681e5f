"""Extract CSV records from ZIP bytes, the only ingestion step with no built-in Spark reader.

These functions run on executors. They only detect record boundaries; Spark splits and casts the
fields.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from lzma import LZMAError
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CHARS = 1 << 20
# Larger entries are decompressed twice (to validate, then to emit) instead of buffered in memory.
HELD_ENTRY_BYTES = 128 << 20
# A corrupt central directory can declare sizes that overflow a bigint.
_MAX_DECLARED_BYTES = 1 << 60

BROKEN_ARCHIVE = "broken_archive"
UNREADABLE_ENTRY = "unreadable_entry"

# Matches unquoted text, a quoted field, or a quote inside an unquoted field.
_CSV_PATTERN_TEMPLATE = (
    r'(?:{plain}++|(?<![^,\n])"(?:{quoted}++|"")*+"(?=,|\r?\n|\Z)|(?<=[^,\n])")*+'
)
_RECORD_PATTERN = _CSV_PATTERN_TEMPLATE.format(plain=r'[^"\n]', quoted=r'[^"]')
_ONE_LINE_RECORDS = re.compile(
    _CSV_PATTERN_TEMPLATE.format(plain=r'[^"]', quoted=r'[^"\n]')
)
_TERMINATED_RECORD = re.compile(rf"({_RECORD_PATTERN})\n")
_COMPLETE_RECORD = re.compile(_RECORD_PATTERN)
_PARTIAL_RECORD = re.compile(rf'{_RECORD_PATTERN}(?:"(?:[^"]++|"")*+(?:"\r)?)?')
_TERMINATED_FIELDS = re.compile(r'(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),)*+')


class StorageError(Exception):
    """A storage failure rather than archive corruption. The task must fail and be retried."""


# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    LZMAError,
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    OverflowError,
)


def list_entries(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Expand archives to one row per CSV entry with its sizes, reading only central directories."""
    for batch in batches:
        for archive in batch.to_pylist():
            with _open(archive) as source:
                try:
                    entries = _list_csv_entries(zipfile.ZipFile(source))
                except _CORRUPTION_ERRORS:
                    entries = []
            yield pa.RecordBatch.from_pylist(
                [archive | entry for entry in entries or [{}]], schema
            )


def unpack(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, preview: int | None
) -> Iterator[pa.RecordBatch]:
    """Unpack archives into record blocks, or one summary row per entry if ``preview`` is given."""
    rows, batch_chars = [], 0
    for batch in batches:
        for archive in batch.to_pylist():
            lineage = {name: archive[name] for name in ("archive_path", "modified_at")}
            for row in _unpack_archive(archive, preview):
                rows.append(lineage | row)
                batch_chars += 100 + sum(map(len, row.get("records", ())))
                if batch_chars >= BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_chars = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(
    text: io.TextIOBase,
    block_chars: int = BLOCK_CHARS,
    carry_over: Callable[[str], str] = str,
) -> Iterator[list[str]]:
    """Split CSV text into blocks of non-empty records. Raise ValueError on invalid quoting.

    ``carry_over`` maps a chunk's trailing partial record to the text prepended to the next chunk.
    """
    remainder = ""
    while chunk := text.read(max(block_chars, len(remainder))):
        lines, remainder = _split_records(remainder + chunk)
        if not _PARTIAL_RECORD.fullmatch(remainder):
            raise ValueError("broken quoting")
        yield [record for line in lines if (record := line.removesuffix("\r"))]
        remainder = carry_over(remainder)
    if not _COMPLETE_RECORD.fullmatch(remainder):
        raise ValueError("broken quoting")
    if remainder:
        yield [remainder]


def count_records(text: io.TextIOBase, block_chars: int = BLOCK_CHARS) -> int:
    """Count and validate records in constant memory, even with long records or unclosed quotes."""
    return sum(map(len, read_records(text, block_chars, _quote_state)))


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%:/@"))


def check_ranged_access(uri: str) -> None:
    _open({"location": uri}).close()


def _quote_state(open_record: str) -> str:
    """Reduce a partial record to the shortest string that leaves the parser in the same state."""
    last_field = open_record[_TERMINATED_FIELDS.match(open_record).end() :]
    if last_field.startswith('"'):
        _, closing_quote, suffix = last_field[1:].replace('""', "").partition('"')
        return f'"{closing_quote}{suffix}'
    if open_record in ("", "\r"):
        return open_record
    return "x" if last_field else ","


def _split_records(text: str) -> tuple[list[str], str]:
    """Split text into complete records and the unparsed remainder."""
    records, start = [], 0
    while True:
        # Up to the next quoted line break, every line is a record.
        end = _ONE_LINE_RECORDS.match(text, start).end()
        records += text[start:end].split("\n")
        start = end - len(records.pop())
        if not (multiline_match := _TERMINATED_RECORD.match(text, start)):
            return records, text[start:]
        records.append(multiline_match[1])
        start = multiline_match.end()


def _unpack_archive(archive: dict, preview: int | None) -> Iterator[dict]:
    """Unpack an archive into at least one row, so it is logged even if it has no CSV entries."""
    with _open(archive) as source:
        try:
            zipped = zipfile.ZipFile(source)
        except _CORRUPTION_ERRORS as error:
            yield {"problem": BROKEN_ARCHIVE, "detail": repr(error)}
            return
        if not (entries := _list_csv_entries(zipped)):
            yield {}
        for entry in entries:
            if archive.get("entry_name") in (None, entry["entry_name"]):
                yield from (
                    entry | row
                    for row in _unpack_entry(zipped, entry["entry_name"], preview)
                )


def _unpack_entry(
    zipped: zipfile.ZipFile, name: str, preview: int | None
) -> Iterator[dict]:
    """Yield an entry's record blocks, or a single error row if it is unreadable.

    The whole entry is validated first, since a checksum or quoting error can occur at the very end.
    """
    try:
        if zipped.getinfo(name).file_size <= HELD_ENTRY_BYTES:
            blocks = list(_read_entry(zipped, name))
            count = sum(map(len, blocks))
        else:
            with _open_entry(zipped, name) as text:
                blocks, count = _read_entry(zipped, name), count_records(text)
    except _CORRUPTION_ERRORS as error:
        yield {"problem": UNREADABLE_ENTRY, "detail": repr(error)}
        return

    blocks = filter(None, blocks)
    header, *first_block = next(blocks, [None])
    blocks = chain([first_block], blocks)
    entry = {"header": header, "row_count": max(count - 1, 0)}
    if preview is not None or count <= 1:
        preview_records = list(islice(chain.from_iterable(blocks), preview or 0))
        yield {**entry, "first_record_no": 1, "records": preview_records}
        return
    first_record_no = 1
    for records in filter(None, blocks):
        yield {**entry, "first_record_no": first_record_no, "records": records}
        first_record_no += len(records)


def _read_entry(zipped: zipfile.ZipFile, name: str) -> Iterator[list[str]]:
    with _open_entry(zipped, name) as text:
        yield from read_records(text)


def _open_entry(zipped: zipfile.ZipFile, name: str) -> io.TextIOBase:
    return io.TextIOWrapper(zipped.open(name), "utf-8-sig", "replace", newline="\n")


def _list_csv_entries(zipped: zipfile.ZipFile) -> list[dict]:
    """List CSV entries with their declared sizes, deduplicating by name and keeping the last."""
    sizes = {
        info.filename: min(info.file_size, _MAX_DECLARED_BYTES)
        for info in zipped.infolist()
        if info.filename.endswith(".csv") and not info.filename.startswith("__MACOSX")
    }
    total_bytes = min(sum(sizes.values()), _MAX_DECLARED_BYTES)
    return [
        {"entry_name": name, "entry_bytes": size, "archive_bytes": total_bytes}
        for name, size in sizes.items()
    ]


def _open(archive: dict) -> BinaryIO:
    if not (location := archive.get("location")):
        return io.BytesIO(archive["content"])
    try:
        file_system, path = arrow_file_system(location)
        return io.BufferedReader(
            _RangeReader(file_system.open_input_file(path)), BLOCK_CHARS
        )
    except (OSError, pa.ArrowException) as error:
        raise StorageError(
            f"{location} is too big for Spark's reader and has to be read in ranges by PyArrow, "
            f"which needs its own access to that storage: {error}"
        ) from error


class _RangeReader(io.RawIOBase):
    """A range reader that raises ``StorageError`` so I/O errors aren't mistaken for corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            # zipfile probes for optional records by seeking and expects OSError on an invalid seek.
            raise OSError(str(error)) from error

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
