"""Strict parsing of CSV lines and numeric strings.

Spark's readers are too permissive for data validation: they parse ``20d`` and ``NaN`` as numbers,
accept unclosed quotes and drop some control characters. Every quantifier in the patterns below is
possessive, so matching runs in linear time and cannot overflow the stack.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# RFC 4180: a field is either quoted, with inner quotes doubled, or has no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_CSV_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'

# Temporary delimiter used while splitting. Safe because a line never contains a newline.
_FIELD_SEPARATOR = "\n"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid.

    Numbers may have surrounding spaces. An integer is an optional sign and ASCII digits, within the
    type's range. Other numbers may also have a decimal point or an exponent, and must be finite.
    """
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
    return value


def split_fields(line: Column) -> Column:
    """Split a CSV ``line`` into unquoted fields, returning null if its quoting is malformed.

    Most lines have no quotes, or a single pair around an inner field. A fast path splits these on
    the quotes, which is more than twice as fast as the regex fallback used for all other lines.
    """

    def replace_commas(unquoted: Column) -> Column:
        return F.replace(unquoted, F.lit(","), F.lit(_FIELD_SEPARATOR))

    line = F.when(~line.contains(_FIELD_SEPARATOR), line)
    parts = F.split(line, '"')
    prefix, quoted, suffix = (F.get(parts, index) for index in range(3))
    one_quoted_field = (
        (F.size(parts) == 3) & prefix.endswith(",") & suffix.startswith(",")
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    unescaped = F.replace(
        F.array_join(fields, _FIELD_SEPARATOR), F.lit('""'), F.lit('"')
    )
    delimited = (
        F.when(
            one_quoted_field,
            F.concat(replace_commas(prefix), quoted, replace_commas(suffix)),
        )
        .when(F.size(parts) == 1, replace_commas(line))
        .when(line.rlike(_VALID_CSV_LINE_PATTERN), unescaped)
    )
    return F.split(delimited, _FIELD_SEPARATOR)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
