"""Typing of raw CSV cells, which land as text.

A cell is read the way a spreadsheet-style CSV reader reads it: a fixed list of tokens means
"missing", integer columns take whole-number text and number columns take finite decimal
text. Anything else becomes null rather than failing the job, so one bad cell never stops a
load. All of it is built from native expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing, matched exactly (no trimming).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]

# Finite decimal text with optional sign, fraction and exponent; ASCII spaces around allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# White space as Python's str.isspace sees it: ASCII controls, NEL, NBSP and the Unicode spaces.
BLANK_TEXT = (
    r"^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$"
)

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_LONG_LIMIT = 9.2233720368547e18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """The cell, or null when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


# Characters a decimal cell may hold: digits, sign, point, exponent and ASCII white space.
NUMBER_CHARS = "0123456789+-.eE \t\n\r\f\x0b"

# White space as Python's str.isspace sees it (the characters BLANK_TEXT names).
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _decimal(c: Column) -> tuple[Column, Column]:
    """(text made only of decimal characters, its value as a double or null)."""
    return F.translate(c, NUMBER_CHARS, "") == "", c.try_cast("double")


def number_cell(c: str | Column) -> Column:
    """A double from finite decimal text, else null.

    The character check rejects what the cast alone would take (``NaN``, ``inf``, ``7d``,
    hex floats); the cast rejects malformed text; the bound rejects overflow."""
    chars_ok, value = _decimal(null_tokens(c))
    return F.when(chars_ok & (F.abs(value) < float("inf")), value)


def int_cell(c: str | Column) -> Column:
    """A bigint from whole-number text such as ``7``, `` 7`` or ``7.0``, else null."""
    chars_ok, value = _decimal(null_tokens(c))
    whole = chars_ok & (value == F.floor(value)) & (F.abs(value) < _LONG_LIMIT)
    # Digits alone are read as they stand: a double holds only 53 bits of them.
    return F.when(whole, F.coalesce(null_tokens(c).try_cast("bigint"), value.cast("bigint")))


def is_blank(c: str | Column) -> Column:
    """True for text made only of white space, tabs and Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE)) == ""


def present(c: str | Column) -> Column:
    """True when the cell is neither a missing-value token nor blank."""
    c = null_tokens(c)
    return c.isNotNull() & ~is_blank(c)


def iso_date(c: str | Column) -> Column:
    """A date from ``yyyy-MM-dd`` text naming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_bad_date(c: str | Column) -> Column:
    """True for non-null text that is not a real ``yyyy-MM-dd`` date."""
    c = _col(c)
    return c.isNotNull() & iso_date(c).isNull()


def iso_date_or_fail(c: str | Column, what: str = "date") -> Column:
    """Parse ``yyyy-MM-dd``; any other non-null text fails the job that evaluates it."""
    c = _col(c)
    message = F.concat(F.lit(f"unparseable {what}: "), c)
    return F.when(is_bad_date(c), F.raise_error(message).cast("date")).otherwise(iso_date(c))


# The same cell rules as SQL templates for DuckDB, used by tests; ``{x}`` is
# the cell expression.
NULL_TOKENS_SQL = "CASE WHEN {x} IN (" + ", ".join(f"'{t}'" for t in NULL_TOKENS) + ") THEN NULL ELSE {x} END"
NUMBER_CELL_SQL = (
    "(CASE WHEN isfinite(TRY_CAST(trim({x}, ' \t\n\r\f') AS DOUBLE)) AND regexp_matches({x}, '"
    + DECIMAL_TEXT.replace("\\s", "[ \\t\\n\\r\\f\\v]")
    + "') THEN TRY_CAST(trim({x}, ' \t\n\r\f') AS DOUBLE) END)"
)
INT_CELL_SQL = (
    "(CASE WHEN {n} = floor({n}) AND abs({n}) < 9.2233720368547e18 THEN CAST({n} AS BIGINT) END)"
)
BLANK_SQL = "regexp_matches({x}, '" + BLANK_TEXT.replace("\\s", " \\t\\n\\v\\f\\r") + "')"


def sql_null_tokens(x: str) -> str:
    return NULL_TOKENS_SQL.format(x=x)


def sql_number(x: str) -> str:
    return NUMBER_CELL_SQL.format(x=sql_null_tokens(x))


def sql_int(x: str) -> str:
    return INT_CELL_SQL.format(n=sql_number(x))


def sql_present(x: str) -> str:
    return f"({sql_null_tokens(x)} IS NOT NULL AND NOT {BLANK_SQL.replace('{x}', x)})"
