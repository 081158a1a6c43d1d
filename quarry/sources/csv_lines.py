"""Parse CSV text that arrives as one row per physical line.

A field is either unquoted (no comma, no double quote) or enclosed in double
quotes, inside which a comma is literal and ``""`` stands for one quote.
Everything is built-in regular-expression and array functions, so parsing
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = r'"(?:[^"]|"")*+"'  # possessive: the matcher would otherwise nest once for every character
UNQUOTED = r'[^,"]*'
FIELD = f"(?:{QUOTED}|{UNQUOTED})"
FIELD_TOKEN = f',({QUOTED}|{UNQUOTED})'


def split_fields(line: Column) -> Column:
    """The raw field texts of a line, quotes still on. With a comma before the line every field follows one."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undo ``""``; an empty field becomes NULL."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    quoted = F.startswith(field, F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(F.length(value) > 0, value)


NUMBER_TEXT = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
}


def field_pattern(kind: str) -> str:
    """Regular expression for one field of ``kind``: a plain number (optionally quoted)
    or empty for numeric kinds, any well-formed field otherwise."""
    num = NUMBER_TEXT.get(kind)
    if num is None:
        return FIELD
    return f'(?:{num}|"{num}"|""|)'


def record_pattern(kinds: list[str]) -> str:
    """Whole-line pattern: exactly ``len(kinds)`` fields, each valid for its kind."""
    return "^" + ",".join(field_pattern(k) for k in kinds) + "$"


def typed(text: Column, kind: str) -> Column:
    """A field text (already unquoted and validated) as ``kind``; NULL when it does not fit."""
    if kind in NUMBER_TEXT:
        return text.try_cast(kind)
    return text


def fits(text: Column, value: Column) -> Column:
    """False when a non-empty numeric text did not convert (out of range for its type)."""
    return text.isNull() | value.isNotNull()
