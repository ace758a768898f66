"""Column expressions for message payloads.

Everything here is a built-in Spark expression, so it runs inside the JVM
and can take part in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trendlake.schemas import record_schema

# An ISO-8601 instant with an explicit zone: date, 'T', time, optional
# fraction, then 'Z' or an hour:minute offset.
ISO_INSTANT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# JSON parser options: only what the JSON standard allows is read, and timestamps
# only as ISO instants with a zone, so a local time is NULL instead of guessed.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Name of the field that is written after a text to see that the parser got there.
_AFTER = "\0"

DIGITS_PATTERN = r"\A[0-9]+\z"


def utf8_text(value: Column | str) -> Column:
    """Binary message bytes as text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def parse_json_object(text: Column, schema: str | StructType) -> Column:
    """Parse text under a schema; anything but one complete JSON object gives NULL.

    The text is parsed once, as the first field of an object whose second field
    only follows a text that is whole: cut, trailing or invalid text never gets
    there.  Parsing is permissive otherwise: inside a valid object a field of the
    wrong type is NULL while its siblings keep their values.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    around = StructType([StructField("value", schema), StructField(_AFTER, IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"\\u0000":0}')), around, JSON_OPTIONS)
    return F.get(F.filter(F.array(parsed), lambda p: p[_AFTER].isNotNull()), 0)["value"]


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    return parse_json_object(text, StructType([])).isNotNull()


def parse_record(text: Column, paths: list[str] | tuple[str, ...] | None = None) -> Column:
    """Parse a video record, keeping only the declared fields named in `paths`."""
    return parse_json_object(text, record_schema(paths))


def iso_instant(text: Column) -> Column:
    """Timestamp from an ISO-8601 instant with a zone; NULL for any other text."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def digits_to_long(text: Column) -> Column:
    """Whole number from text made only of digits; NULL otherwise or on overflow."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def trimmed_upper(text: Column) -> Column:
    """Text with surrounding white space removed and upper-cased."""
    return F.upper(F.trim(text))


def header_text(headers: Column | str, key: str) -> Column:
    """Text of the first message header with the given key, or NULL."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    match = F.filter(headers, lambda h: h["key"] == F.lit(key))
    return utf8_text(F.get(match, 0)["value"])
