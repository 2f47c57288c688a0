"""Column expressions for literal splitting, integer text and rounding.

Everything here builds JVM-side Catalyst expressions, so parsing runs inside
whole-stage code generation next to the scan instead of in Python workers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One integer field: optional surrounding white space, optional sign, ASCII digits.
INT_FIELD = r"[ \t\r]*[+-]?[0-9]+[ \t\r]*"

# \z, as $ would also match before a final line separator such as U+0085.
INT_FIELD_RE = "^" + INT_FIELD + r"\z"


def split_literal(column: Column | str, delimiter: str, limit: int = -1) -> Column:
    """Split on a literal delimiter, keeping empty tokens.

    Spark's ``split`` takes a regular expression, so the delimiter is escaped
    first (an unescaped ``|`` would split between every character). With a
    positive ``limit`` the last element holds the unsplit rest of the text.
    """
    return F.split(_col(column), re.escape(delimiter), limit)


def is_int_text(column: Column | str) -> Column:
    """True when the text is an integer literal with optional padding and sign."""
    return _col(column).rlike(INT_FIELD_RE)


def int_or_null(column: Column | str, type_name: str = "int") -> Column:
    """The integer value of integer text, or null when it is not one or overflows.

    ``try_cast`` alone would also accept forms such as ``1.0`` in some modes, so
    the text must first match the strict integer pattern.
    """
    c = _col(column)
    return F.when(is_int_text(c), c.try_cast(type_name))


def round_half_up(column: Column | str, scale: int | None = 0) -> Column:
    """Round halves away from zero (2.5 -> 3.0); ``scale=None`` leaves it as is."""
    if scale is None:
        return _col(column)
    return F.round(_col(column), scale)


def fail_unless(condition: Column, message: Column) -> Column:
    """A filter predicate that keeps every row but fails the job on a bad one.

    ``assert_true`` returns null when the condition holds and raises otherwise.
    Used as a filter it cannot be pruned away with the columns it checks, so a
    malformed field fails the job even when no output column reads it.
    """
    return F.assert_true(condition, message).isNull()


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
