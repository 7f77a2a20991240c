"""Expressions for cleaning manually entered text and parsing numbers, yes/no values and TICI grades."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortforge.functions.constants import typed_literal

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# The characters with the Unicode White_Space property.
UNICODE_SPACES = " \t\n\r\v\f" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Lowercase tokens that centres use for missing, yes and no values.
MISSING_MARKERS = ("", "none", "na", "n/a", "nan", "?")
YES_TOKENS = ("yes", "ano", "1", "true", "y")
NO_TOKENS = ("no", "ne", "0", "false", "n")
YES_NO = {**dict.fromkeys(YES_TOKENS, True), **dict.fromkeys(NO_TOKENS, False)}

# TICI reperfusion grades from worst to best, and their accepted aliases.
TICI_GRADES = ("0", "1", "2a", "2b", "2c", "3")
TICI_ALIASES = {
    "tici2a": "2a",
    "tici2b": "2b",
    "tici2c": "2c",
    "tici3": "3",
    "2b/3": "2b",
    "≥2b": "2b",
    "=>2b": "2b",
}

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def trim_spaces(cell: Column) -> Column:
    """Replace no-break spaces with regular spaces and trim leading and trailing Unicode whitespace.

    This is expensive, so it is skipped for values that are already clean (the common case), including non-ASCII ones.
    """
    has_leading, has_trailing = (
        F.substring(cell, position, 1).isin(*UNICODE_SPACES) for position in (1, -1)
    )
    trimmed = F.btrim(
        F.replace(cell, F.lit(NO_BREAK_SPACE), F.lit(" ")), F.lit(UNICODE_SPACES)
    )
    return F.when(
        has_leading | has_trailing | cell.contains(NO_BREAK_SPACE), trimmed
    ).otherwise(cell)


def make_translator(translations: Mapping[str, str]) -> Callable[[Column], Column]:
    """Return a function that translates exact matches in a single pass and leaves other values unchanged."""
    if not translations:
        return lambda cell: cell
    lookup = typed_literal(translations, "map<string,string>")
    keys = [F.lit(key) for key in translations]
    # Spark scans maps linearly but uses a hash set for long IN lists, so the isin check lets most values skip the scan.
    return lambda cell: F.when(cell.isin(keys), lookup[cell]).otherwise(cell)


def blank_missing_marker(cell: Column) -> Column:
    """Replace missing-value markers with null (case-insensitive)."""
    is_short = F.octet_length(cell) <= max(map(len, MISSING_MARKERS))
    return F.when(~(is_short & F.lower(cell).isin(*MISSING_MARKERS)), cell)


def parse_decimal(cell: Column) -> Column:
    """Parse an ASCII number with optional sign, decimal point and exponent. Return null for any other text."""
    return F.when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))


def finite(number: Column) -> Column:
    """Replace NaN and infinity (for example, from exponent overflow) with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_yes_no(cell: Column, token_map: Mapping[str, bool | None] = YES_NO) -> Column:
    """Map yes tokens to 1, no tokens to 0 and anything else to null (case-insensitive)."""
    return typed_literal(token_map, "map<string,boolean>")[F.lower(cell)].cast("int")


def tici_grade(cell: Column) -> Column:
    """Return the canonical TICI grade, or null if unrecognized. A 2 without its subgrade letter is also null."""
    normalized = F.replace(
        F.translate(F.lower(cell), " _", ""), F.lit("ii"), F.lit("2")
    )
    grade_map = {**{grade: grade for grade in TICI_GRADES}, **TICI_ALIASES}
    return typed_literal(grade_map, "map<string,string>")[
        F.translate(normalized, "-–,.", "")
    ]


def tici_rank(grade: Column) -> Column:
    """Return the 1-based rank of a grade on the TICI scale."""
    return F.array_position(typed_literal(TICI_GRADES, "array<string>"), grade).cast(
        "int"
    )


def snake_case(header: Column) -> Column:
    """Trim and lowercase a header, replacing each whitespace run and each hyphen with an underscore."""
    return F.regexp_replace(
        F.lower(F.btrim(header, F.lit(UNICODE_SPACES))), f"[{UNICODE_SPACES}]+|-", "_"
    )
