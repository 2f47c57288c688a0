"""Typed records from raw ``::`` lines.

A landed line is split on the literal ``::`` with no quoting, escaping or
header handling. The strict parsers fail the whole job on any malformed line;
the lenient helpers turn bad fields into nulls or reasons instead, for feeds
that must be ingested without stopping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import INT_FIELD, fail_unless, int_or_null, is_int_text, split_literal

FIELD_DELIMITER = "::"
GENRE_DELIMITER = "|"

# A rating line: four integer fields, then any extra fields.
_RATING_LINE_RE = (
    "(?s)^" + INT_FIELD + ("::" + INT_FIELD) * 3 + r"(::.*)?\z"
)

# The same shape with fields too short to overflow: at most 9 digits for the
# 32-bit fields and 18 for the 64-bit timestamp. Nearly every line matches
# this one pattern; only the others pay for the split and the exact casts.
_SHORT_INT = r"[ \t\r]*[+-]?[0-9]{1,9}[ \t\r]*"
_SHORT_LONG = r"[ \t\r]*[+-]?[0-9]{1,18}[ \t\r]*"
_SHORT_RATING_LINE_RE = "(?s)^" + _SHORT_INT + ("::" + _SHORT_INT) * 2 + "::" + _SHORT_LONG + r"(::.*)?\z"

INT_MAX = 2147483647


def _fields(line: Column, n: int) -> list[Column]:
    parts = split_literal(line, FIELD_DELIMITER, n + 1)
    return [F.get(parts, i) for i in range(n)]


def rating_fields(line: Column | str = "line", format_checked: bool = False) -> dict[str, Column]:
    """Typed fields of a rating line; null where a field is absent or bad.

    With ``format_checked`` the caller has already matched the whole line
    against the integer-field pattern, so only the range check of the cast is
    left to do per field.
    """
    line = F.col(line) if isinstance(line, str) else line
    if format_checked:
        # The line has at least four fields, so literal substring cuts are
        # exact and avoid the per-row regular expression behind ``split``.
        u, m, r, t = (F.substring_index(F.substring_index(line, FIELD_DELIMITER, i), FIELD_DELIMITER, -1) for i in range(1, 5))

        def conv(field: Column, type_name: str) -> Column:
            return field.try_cast(type_name)
    else:
        u, m, r, t = _fields(line, 4)
        conv = int_or_null
    return {
        "UserID": conv(u, "int"),
        "MovieID": conv(m, "int"),
        "Ratings": conv(r, "int"),
        "ts": conv(t, "bigint"),
    }


def parse_ratings(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly parse rating lines into ``UserID, MovieID, Ratings, Timestamp``.

    Every line needs four integer fields (32-bit ids and rating, 64-bit
    timestamp); later fields are ignored. Any other line fails the job. The
    timestamp is kept as the canonical decimal text of its value. Columns named
    in ``keep`` (such as ``file_name``) are carried through unchanged.
    """
    line = F.col(line_col)
    f = rating_fields(line, format_checked=True)
    in_range = f["UserID"].isNotNull() & f["MovieID"].isNotNull() & f["Ratings"].isNotNull() & f["ts"].isNotNull()
    ok = line.rlike(_SHORT_RATING_LINE_RE) | (line.rlike(_RATING_LINE_RE) & in_range)
    checked = lines.where(fail_unless(ok, F.concat(F.lit("malformed rating line: "), line)))
    return checked.select(
        *keep,
        f["UserID"].alias("UserID"),
        f["MovieID"].alias("MovieID"),
        f["Ratings"].alias("Ratings"),
        f["ts"].cast("string").alias("Timestamp"),
    )


def parse_movies(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly parse catalogue lines into ``MovieID, Title, Genres``.

    At least three fields are needed and the first must be a 32-bit integer.
    Title and Genres are kept exactly as written; later fields are dropped, so
    a title that contains ``::`` pushes its tail into Genres.
    """
    line = F.col(line_col)
    parts = split_literal(line, FIELD_DELIMITER, 4)
    movie_id = int_or_null(F.get(parts, 0), "int")
    ok = (F.size(parts) >= 3) & movie_id.isNotNull()
    checked = lines.where(fail_unless(ok, F.concat(F.lit("malformed movie line: "), line)))
    return checked.select(
        *keep,
        movie_id.alias("MovieID"),
        F.get(parts, 1).alias("Title"),
        F.get(parts, 2).alias("Genres"),
    )


def parse_users(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly parse user lines into ``UserID, Gender, Age, Occupation, Zip``.

    Five fields are needed; UserID, Age and Occupation must be 32-bit integer
    text. Gender and Zip are kept exactly, empty text included.
    """
    line = F.col(line_col)
    parts = split_literal(line, FIELD_DELIMITER, 6)
    user_id = int_or_null(F.get(parts, 0), "int")
    age = int_or_null(F.get(parts, 2), "int")
    occupation = int_or_null(F.get(parts, 3), "int")
    ok = (F.size(parts) >= 5) & user_id.isNotNull() & age.isNotNull() & occupation.isNotNull()
    checked = lines.where(fail_unless(ok, F.concat(F.lit("malformed user line: "), line)))
    return checked.select(
        *keep,
        user_id.alias("UserID"),
        F.get(parts, 1).alias("Gender"),
        age.alias("Age"),
        occupation.alias("Occupation"),
        F.get(parts, 4).alias("Zip"),
    )


def rating_line_reason(line: Column | str = "line") -> Column:
    """The first reason a rating line is unusable, or null for a valid line.

    Checks in order: ``blank`` (empty or white space only), ``too_few_fields``
    (fewer than four ``::`` fields), ``bad_integer`` (a first-four field is not
    integer text), ``out_of_range`` (ids outside 1..2147483647, rating outside
    1..5, timestamp beyond 64 bits).
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = split_literal(line, FIELD_DELIMITER, 5)
    raw = [F.get(parts, i) for i in range(4)]
    is_int = [is_int_text(x) for x in raw]
    user = raw[0].try_cast("bigint")
    movie = raw[1].try_cast("bigint")
    rating = raw[2].try_cast("bigint")
    ts = raw[3].try_cast("bigint")
    in_range = (
        user.between(1, INT_MAX)
        & movie.between(1, INT_MAX)
        & rating.between(1, 5)
        & ts.isNotNull()
    )
    return (
        F.when(F.trim(line, F.lit(" \t\r\n\f\u000b")) == "", F.lit("blank"))
        .when(F.size(parts) < 4, F.lit("too_few_fields"))
        .when(~(is_int[0] & is_int[1] & is_int[2] & is_int[3]), F.lit("bad_integer"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
    )


def valid_rating_fields(line: Column | str = "line") -> dict[str, Column]:
    """Typed fields of a line that passed :func:`rating_line_reason`."""
    f = rating_fields(line)
    return {"UserID": f["UserID"], "MovieID": f["MovieID"], "Ratings": f["Ratings"], "Timestamp": f["ts"]}
