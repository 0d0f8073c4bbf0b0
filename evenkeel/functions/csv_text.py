"""Parsing of CSV text stored in a column, where the number of fields varies by row.

Quoting follows RFC 4180. An unclosed quote is treated as a literal character, so one malformed
field cannot consume the rest of a file. All patterns use possessive quantifiers, so they run in
linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

BOM = "\N{BYTE ORDER MARK}"
_LINE_END = r"\r?\n"
_QUOTED = r'"(?:[^"]++|"")*+"'
_STRICT_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_FIELD_AND_COMMA = rf"\G((?:{_QUOTED})?+[^,]*+),"
_MULTILINE_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"

_LINE = r"(?:[^\r\n]++|\r(?!\n))++"
_MULTILINE_RECORD = rf"(?!{_LINE_END}|\z){_MULTILINE_FIELD}(?:,{_MULTILINE_FIELD})*+"


def strip_bom(text: Column) -> Column:
    return when(text.startswith(BOM), substr(text, lit(2))).otherwise(text)


def lines(text: Column) -> Column:
    """Split a file into lines, dropping line terminators and keeping empty lines."""
    return split(replace(strip_bom(text), lit("\r\n"), lit("\n")), "\n")


def records(text: Column, multiline: bool = False) -> Column:
    """Split a file into non-empty records, header first. ``multiline`` allows quoted newlines."""
    if multiline:
        return regexp_extract_all(strip_bom(text), lit(_MULTILINE_RECORD), 0)
    return array_remove(lines(text), "")


def extract_header_record(text: Column, multiline: bool = False) -> Column:
    """Extract the header without splitting the whole file; return an empty string if missing."""
    record_pattern = _MULTILINE_RECORD if multiline else _LINE
    return regexp_extract(text, rf"\A{BOM}?+(?:{_LINE_END})*+({record_pattern})", 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_header_fields(record: Column) -> Column:
    """Split a header record into fields; return an empty array if there is no header."""
    return when(record != "", fields(record)).otherwise(array().cast("array<string>"))


def field_count(line: Column) -> Column:
    """Count the fields in a line; return null if its quoting is invalid.

    Each field must either contain no quotes or be fully quoted, with inner quotes doubled.
    """
    has_valid_quoting = line.rlike(rf"\A{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z")
    stripped = when(~line.contains('"'), line).when(
        has_valid_quoting, regexp_replace(line, _QUOTED, "")
    )
    return array_size(split(stripped, ","))
