"""Split CSV records into fields inside the JVM.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Here every file
has its own header, and malformed records must be reported rather than repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

# A field is either quoted, with inner quotes doubled, or doesn't start with a quote.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def is_well_quoted(record: Column) -> Column:
    """Check that every quoted field is closed and followed by a comma or the end of the record."""
    return ~record.contains('"') | record.rlike(
        rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Convert an empty field to null, whether or not it was quoted."""
    return when(field != "", field)


def field_values(record: Column, num_fields: Column) -> Column:
    """Return exactly ``num_fields`` values of a record, padding with nulls or truncating."""
    padded = concat(split_fields(record), array_repeat(lit(""), num_fields))
    return transform(F.slice(padded, 1, num_fields), field_value)


def header_names(header: Column) -> Column:
    """Return a header's column names, or an empty array if it is null, empty or malformed."""
    names = transform(split_fields(header), field_value)
    return when((header != "") & is_well_quoted(header), names).otherwise(array())


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
