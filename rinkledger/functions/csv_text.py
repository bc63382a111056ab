"""Strict CSV line parsing with built-in string functions.

Spark's `from_csv` binds fields by position and silently repairs malformed quoting. Neither suits
the exports: each file has its own column order, and malformed lines must be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Matches a quoted field, where quotes are escaped by doubling, or an unquoted field with no quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"\A *+{_DIGITS} *+\z"
_SCIENTIFIC = rf"\A *+{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"
_NONZERO_FRACTION = r"\.0*+[1-9]"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields; return null if a quote is unclosed or misplaced."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    simple_split = when(~line.contains('"'), split(line, ",", -1))
    return simple_split.when(line.rlike(_LINE), transform(raw_fields, _unquote))


def to_number(text: Column, data_type: str) -> Column:
    """Parse plain decimal text as `data_type`; return null for other text, such as N/A, NaN or 0,4.

    Overflow raises an error, since treating the value as missing would corrupt totals.
    """
    overflow_error = raise_error(
        concat(lit(f"A figure does not fit {data_type}: "), text)
    )
    return when(
        text.rlike(_DECIMAL), coalesce(text.try_cast(data_type), overflow_error)
    )


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null for other text."""
    return when(text.rlike(_SCIENTIFIC), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse decimal text as an int; return null on a nonzero fraction or int overflow. 2006.0 is accepted."""
    return when(
        ~text.rlike(_NONZERO_FRACTION), to_number(text, "double").try_cast("int")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
