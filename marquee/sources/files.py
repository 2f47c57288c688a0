"""Reading and writing tables as CSV, JSON Lines, Parquet and plain text.

Format and save-mode names are matched in any letter case. CSV honours its
delimiter and header arguments on both read and write; the header option means
nothing to Parquet and JSON and is not sent to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("csv", "parquet", "json")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def normalize_format(file_type: str) -> str:
    """Lower-cased format name; an unknown name raises ``ValueError``."""
    fmt = (file_type or "").lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported file format {file_type!r}; use one of {', '.join(FORMATS)}")
    return fmt


def normalize_mode(mode: str) -> str:
    m = (mode or "").lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; use one of {', '.join(SAVE_MODES)}")
    return m


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line; a CR LF ending is one line break."""
    return spark.read.text(path)


def read_table(
    spark: SparkSession,
    path: str,
    file_type: str = "csv",
    delimiter: str = ",",
    header: bool | None = None,
    schema=None,
    **options,
) -> DataFrame:
    """Read a table. CSV columns are strings unless a schema is given."""
    fmt = normalize_format(file_type)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # Only a line feed ends a row, so that a value may end in a carriage return.
        reader = reader.option("sep", delimiter).option("lineSep", "\n")
        if header is not None:
            reader = reader.option("header", bool(header))
    return reader.options(**options).format(fmt).load(path)


def write_table(
    df: DataFrame,
    path: str,
    file_type: str = "csv",
    mode: str = "overwrite",
    single_file: bool = False,
    delimiter: str = ",",
    header: bool | None = None,
    **options,
) -> None:
    """Write a table into the folder ``path``.

    ``single_file`` produces exactly one part file. It shuffles the finished
    result into one partition rather than coalescing, so the work that builds
    the result keeps its parallelism and only the final write is one task; use
    it for small results only.
    """
    fmt = normalize_format(file_type)
    m = normalize_mode(mode)
    if single_file:
        df = df.repartition(1)
    writer = df.write.mode(m)
    if fmt == "csv":
        writer = writer.option("sep", delimiter)
        if header is not None:
            writer = writer.option("header", bool(header))
    writer.options(**options).format(fmt).save(path)


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files of a written table folder, hidden and marker files excluded.

    Uses the file listing of the binary-file source, which skips names that
    start with ``_`` or ``.``; only the path and length are read.
    """
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "length")
    )


def dealt(df: DataFrame) -> DataFrame:
    """The rows spread over as many partitions as the session's shuffles have, four at least."""
    return df.repartition(max(4, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row, each followed by ``\\n``."""
    lines.select(F.col(column).alias("value")).write.mode(normalize_mode(mode)).text(path)
