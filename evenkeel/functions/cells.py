"""Strict parsing of string cells as numbers, dates and timestamps.

Spark's casts accept many unintended inputs, such as ``4d``, padded digits or a bare year. Each
parser here first validates the whole cell against a regex and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, regexp_replace, when

from evenkeel.functions.columns import named

# A plain decimal number: an optional minus sign, digits, and an optional fractional part.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP = rf"\A{_DATE}({_TIME})?\z"
_PRECISE_TIMESTAMP = rf"\A{_DATE}({_TIME}(\.[0-9]{{1,6}})?)?\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_STRICT_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"
# Scientific notation, as Java and Python format very large or very small doubles.
_SCIENTIFIC = r"-?[0-9](\.[0-9]+E-?[0-9]+|(\.[0-9]+)?e[+-][0-9]{2,3})|NaN"
_INFINITY = r"[+-]?(?i:inf|infinity)"
_BOOLEAN = r"\A(?i:true|false)\z"

# Captures the sign (for nonzero values only), the integer part and the fractional part.
_NUMBER_PARTS = r"\A(?:(-)(?=[0.]*[1-9])|-?)0*([0-9]+)(?:(\.[0-9]*[1-9])0*|\.0+)?\z"

# Types that can be inferred for a CSV column, from most to least specific.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")


def is_number(cell: str | Column) -> Column:
    return named(cell).rlike(NUMBER_PATTERN)


def is_zero_padded(cell: str | Column) -> Column:
    text = named(cell)
    return text.startswith("0") & text.rlike(r"\A0[0-9]+\z")


def as_number(cell: str | Column) -> Column:
    return when(is_number(cell), named(cell).try_cast("double"))


def as_timestamp(cell: str | Column, allow_fractions: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as ``timestamp_ntz``; null if invalid."""
    pattern = _PRECISE_TIMESTAMP if allow_fractions else _TIMESTAMP
    return when(named(cell).rlike(pattern), named(cell).try_cast("timestamp_ntz"))


def as_date(cell: str | Column) -> Column:
    return as_timestamp(cell).cast("date")


PARSERS = {"double": as_number, "date": as_date, "timestamp": as_timestamp}


def canonical_number(cell: str | Column) -> Column:
    """Normalize a number losslessly (``007.50`` becomes ``7.5``); leave other text unchanged."""
    text = named(cell)
    # Most cells have no leading or trailing zeros to strip, so skip the regex for them.
    maybe_padded = (
        text.startswith("0")
        | text.startswith("-0")
        | (text.endswith("0") & text.contains("."))
    )
    return when(maybe_padded, regexp_replace(text, _NUMBER_PARTS, "$1$2$3")).otherwise(
        text
    )


def normalize_timestamp(cell: str | Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd HH:mm:ss``; return null for any other text."""
    return as_timestamp(cell).cast("string")


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in type_names)


def compatible_type_mask(
    cell: str | Column, exported: bool = False, strict: bool = False
) -> Column:
    """Return a bitmask of the ``INFERRED_TYPES`` compatible with a cell, or null for a null cell.

    Aggregating with ``bit_and`` gives the types compatible with a whole column. ``strict`` accepts
    only numbers that match ``NUMBER_PATTERN``. ``exported`` also accepts machine-generated formats:
    exponents, infinities and fractional seconds.
    """
    text = named(cell)
    # Failed casts are slow, so cast to bigint and check the int range on the result.
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    date_mask = when(
        length(text) == len("yyyy-MM-dd"), _type_bitmask("date", "timestamp")
    )
    decimal_pattern = NUMBER_PATTERN if strict else _DECIMAL
    if exported:
        decimal_pattern += f"|{_SCIENTIFIC}|{_INFINITY}"
    return (
        when(text.rlike(_STRICT_INTEGER if strict else _INTEGER), integer_mask)
        .when(text.rlike(rf"\A({decimal_pattern})\z"), _type_bitmask("double"))
        .when(
            as_timestamp(text, exported).isNotNull(),
            date_mask.otherwise(_type_bitmask("timestamp")),
        )
        .when(text.rlike(_BOOLEAN), _type_bitmask("boolean"))
        .when(text.isNotNull(), 0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the most specific type name in a ``compatible_type_mask``, or ``string`` if none."""
    candidates = [
        when(type_mask.bitwiseAND(_type_bitmask(name)) != 0, name)
        for name in INFERRED_TYPES
    ]
    return coalesce(*candidates, lit("string"))
