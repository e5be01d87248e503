"""Column expressions that turn spreadsheet text into typed values.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage
codegen and never leaves the JVM.  Invalid text becomes NULL, never NaN, and never
raises under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet exports use for an empty cell.  They are matched exactly,
# as stored, in addition to NULL and the empty string.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# A decimal number with optional sign, fraction and exponent: 1, -1.5, .5, 1., 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinities in any letter case, with an optional sign.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?$"

DEFAULT_DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw cell is NULL, empty or one of the missing tokens."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """A text cell as stored, or NULL when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


# White space removed around numbers, dates and headers.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


# Characters a plain decimal or scientific number may contain.
NUMBER_CHARS = "0123456789+-.eE"
INFINITY_TOKENS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def number_from_trimmed(t: Column) -> Column:
    """Parse already trimmed text to double; see :func:`parse_number`.

    Text made only of digits, signs, dots and exponent letters is cast; the cast rejects
    any malformed arrangement of them.  Limiting the characters first rules out what a
    bare cast would also accept (``1d``, ``0x1p3``, ``NaN``, ``Infinity``) without a regular
    expression per cell; the infinity spellings are matched as words.
    """
    plain = F.translate(t, NUMBER_CHARS, "") == F.lit("")
    return (
        F.when(plain & (F.length(t) > 0), t.try_cast("double"))
        .when(F.lower(t).isin(*INFINITY_TOKENS), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_number(c: Column | str) -> Column:
    """Parse a raw cell to double.

    After trimming white space the text must be a plain decimal or scientific number, or an
    infinity.  Thousands separators, currency signs, units, percent signs, type suffixes such
    as ``1d`` (which a bare cast would accept) and NaN all become NULL.
    """
    return number_from_trimmed(strip_space(c))


# Pattern letters a date format may use, with their fixed width.
_FIELDS = {
    "yyyy": ("year", 4),
    "MM": ("month", 2),
    "dd": ("day", 2),
    "HH": ("hour", 2),
    "mm": ("minute", 2),
    "ss": ("second", 2),
}
_TOKEN = re.compile("yyyy|MM|dd|HH|mm|ss")
# Formats that a cast reads as they are, several times faster than field by field.
_CAST_FORMATS = {"yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"}


def _compile_format(fmt: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Translate a format such as ``dd/MM/yyyy`` into an anchored regex and field offsets."""
    pattern, fields, pos, offset = "^", {}, 0, 0
    for m in _TOKEN.finditer(fmt):
        literal = fmt[pos : m.start()]
        pattern += re.escape(literal)
        offset += len(literal)
        name, width = _FIELDS[m.group(0)]
        if name in fields:
            raise ValueError(f"date format {fmt!r} repeats {m.group(0)}")
        fields[name] = (offset + 1, width)
        pattern += f"[0-9]{{{width}}}"
        offset += width
        pos = m.end()
    pattern += re.escape(fmt[pos:]) + "$"
    if not {"year", "month", "day"} <= set(fields):
        raise ValueError(f"date format {fmt!r} needs yyyy, MM and dd")
    return pattern, fields


def timestamp_from_trimmed(t: Column, formats: list[str] | None = None) -> Column:
    """Parse already trimmed date text; see :func:`parse_timestamp`."""
    formats = formats or DEFAULT_DATE_FORMATS
    candidates = []
    for fmt in formats:
        pattern, fields = _compile_format(fmt)
        if fmt in _CAST_FORMATS:
            candidates.append(F.when(t.rlike(pattern), t.try_cast("timestamp_ntz")))
            continue

        def part(name: str) -> Column:
            if name not in fields:
                return F.lit(0)
            start, width = fields[name]
            return F.substring(t, start, width).try_cast("int")

        ts = F.try_make_timestamp_ntz(
            part("year"),
            part("month"),
            part("day"),
            part("hour"),
            part("minute"),
            part("second").cast("decimal(16,6)"),
        )
        # a second of 60 would roll over into the next minute
        valid = t.rlike(pattern) & (part("second") < 60) if "second" in fields else t.rlike(pattern)
        candidates.append(F.when(valid, ts))
    return F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]


def parse_timestamp(c: Column | str, formats: list[str] | None = None) -> Column:
    """Parse raw date text to a zone-less timestamp using the first format that matches.

    Formats are built from ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal
    characters.  The trimmed text must match the whole format and be a valid calendar date
    and time (so ``2021-02-31`` and ``2021-13-01`` are NULL, ``2020-02-29`` is valid).  A
    date without a time means midnight.  Missing tokens never match a format.  The result
    never depends on the session time zone.
    """
    return timestamp_from_trimmed(strip_space(c), formats)
