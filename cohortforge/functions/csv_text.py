"""Expressions for parsing RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one header to all files and pads or truncates records to fit it. Parsing exports
requires each file's own header and each record's actual field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_records(text: Column) -> Column:
    """Split file contents into records, dropping a leading byte-order mark and empty lines."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(F.coalesce(text, F.lit("")))
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0), "")


def first_record(text: Column) -> Column:
    """Return the first record of ``split_records`` without scanning the rest, or null if there is none."""
    return F.nullif(
        F.regexp_extract(
            text, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?+\n)*+({_RECORD_PATTERN})", 1
        ),
        F.lit(""),
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)
