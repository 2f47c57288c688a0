"""DuckDB definitions of the parsed tables, shared by the SQL definitions of the queries.

Each SQL definition in the plans modules is plain SQL over the landed tables
(``rating_lines``, ``incoming_rating_lines``, ``movie_lines``, ``user_lines``)
registered as views. These fragments turn raw lines into typed rows the same
way the Spark parsers do, so the query SQL can start from typed tables. DuckDB's
own integer cast is looser (it rounds ``3.5`` and accepts ``1_0``), so every
cast is guarded by the strict integer-text pattern.
"""

# Integer text: optional surrounding space, tab or CR, optional sign, digits.
INT_TEXT = r"'[ \t\r]*[+-]?[0-9]+[ \t\r]*'"

WS = "' ' || chr(9) || chr(13)"


def int_field(expr: str, sql_type: str = "INTEGER") -> str:
    """SQL for the integer value of a text field, NULL unless it is integer text."""
    return (
        f"CASE WHEN regexp_full_match({expr}, {INT_TEXT}) "
        f"THEN TRY_CAST(trim({expr}, {WS}) AS {sql_type}) END"
    )


def field(i: int) -> str:
    """The i-th (1-based) ``::`` field of ``line``."""
    return f"string_split(line, '::')[{i}]"


PARSED_RATINGS = f"""
SELECT {int_field(field(1))} AS UserID,
       {int_field(field(2))} AS MovieID,
       {int_field(field(3))} AS Ratings,
       CAST({int_field(field(4), 'BIGINT')} AS VARCHAR) AS Timestamp
FROM rating_lines
"""

PARSED_RATING_POSITIONS = f"""
SELECT file_name, line_no, arrived_at,
       {int_field(field(1))} AS UserID,
       {int_field(field(2))} AS MovieID,
       {int_field(field(3))} AS Ratings,
       {int_field(field(4), 'BIGINT')} AS ts
FROM rating_lines
"""

PARSED_MOVIES = f"""
SELECT {int_field(field(1))} AS MovieID,
       {field(2)} AS Title,
       {field(3)} AS Genres
FROM movie_lines
"""

PARSED_MOVIE_POSITIONS = f"""
SELECT file_name, line_no,
       {int_field(field(1))} AS MovieID,
       {field(2)} AS Title,
       {field(3)} AS Genres
FROM movie_lines
"""

PARSED_USERS = f"""
SELECT file_name, line_no,
       {int_field(field(1))} AS UserID,
       {field(2)} AS Gender,
       {int_field(field(3))} AS Age,
       {int_field(field(4))} AS Occupation,
       {field(5)} AS Zip
FROM user_lines
"""

# Incoming lines, one per physical position, with the first failed check.
CHECKED_INCOMING = f"""
SELECT file_name, line_no, arrived_at, line,
       CASE
         WHEN trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank'
         WHEN len(string_split(line, '::')) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match({field(1)}, {INT_TEXT})
                   AND regexp_full_match({field(2)}, {INT_TEXT})
                   AND regexp_full_match({field(3)}, {INT_TEXT})
                   AND regexp_full_match({field(4)}, {INT_TEXT})) THEN 'bad_integer'
         WHEN NOT coalesce(TRY_CAST(trim({field(1)}, {WS}) AS HUGEINT) BETWEEN 1 AND 2147483647
                   AND TRY_CAST(trim({field(2)}, {WS}) AS HUGEINT) BETWEEN 1 AND 2147483647
                   AND TRY_CAST(trim({field(3)}, {WS}) AS HUGEINT) BETWEEN 1 AND 5
                   AND TRY_CAST(trim({field(4)}, {WS}) AS BIGINT) IS NOT NULL, false)
              THEN 'out_of_range'
       END AS reason,
       {int_field(field(1))} AS UserID,
       {int_field(field(2))} AS MovieID,
       {int_field(field(3))} AS Ratings,
       {int_field(field(4), 'BIGINT')} AS Timestamp
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM incoming_rating_lines)
"""


def with_views(body: str, **views: str) -> str:
    """Prefix ``body`` with the given common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"
