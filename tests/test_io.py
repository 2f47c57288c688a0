"""Readers and writers: formats, headers, delimiters, file counts and save modes."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from marquee.sources.files import data_files, normalize_format, read_table, write_table
from tests.helpers import same_rows, spark_rows

ROWS = [(1, "plain", "a|b"), (2, "  padded  ", ""), (3, 'quote " and, comma', None), (4, "tab\there", "Ümlaut 東京")]


def table(spark):
    return spark.createDataFrame(ROWS, "id int, `the title` string, genres string").repartition(4)


@pytest.mark.parametrize("name", ["csv", "CSV", "Parquet", "JSON", "json"])
def test_format_names_any_case(name):
    assert normalize_format(name) == name.lower()


def test_unknown_format_raises(spark, tmp_folder):
    with pytest.raises(ValueError):
        write_table(table(spark), tmp_folder + "/x", "orc")
    with pytest.raises(ValueError):
        read_table(spark, tmp_folder, "avro")


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_parquet_and_json_round_trip(spark, tmp_folder, fmt):
    out = tmp_folder + "/t"
    write_table(table(spark), out, fmt.upper(), header=True)
    back = read_table(spark, out, fmt, header=True)
    cols = sorted(back.columns) if fmt == "json" else back.columns
    assert same_rows(spark_rows(back.select(*["id", "the title", "genres"])), ROWS)
    assert set(cols) == {"id", "the title", "genres"}


@pytest.mark.parametrize("sep", [",", "\t", ";"])
def test_csv_delimiter_and_header(spark, tmp_folder, sep):
    out = tmp_folder + "/c"
    write_table(
        table(spark), out, "csv", delimiter=sep, header=True, nullValue="\\N",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.startswith("part-"))
    assert f"id{sep}the title{sep}genres" in text
    back = read_table(spark, out, "csv", delimiter=sep, header=True, nullValue="\\N")
    assert back.columns == ["id", "the title", "genres"]
    assert same_rows(spark_rows(back), [(str(a), b, c) for a, b, c in ROWS])


def test_csv_without_header_names_columns_positionally(spark, tmp_folder):
    out = tmp_folder + "/h"
    write_table(table(spark), out, "csv", header=True)
    back = read_table(spark, out, "csv")
    assert back.columns == ["_c0", "_c1", "_c2"]
    assert back.count() == len(ROWS) + 4 or back.where("_c0 = 'id'").count() >= 1


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_single_file_switch(spark, tmp_folder, fmt):
    one, many = tmp_folder + "/one", tmp_folder + "/many"
    write_table(table(spark), one, fmt, single_file=True)
    write_table(table(spark), many, fmt, single_file=False)
    assert data_files(spark, one).count() == 1
    assert data_files(spark, many).count() > 1
    assert read_table(spark, one, fmt).count() == len(ROWS)
    assert read_table(spark, many, fmt).count() == len(ROWS)


def test_save_modes(spark, tmp_folder):
    out = tmp_folder + "/m"
    df = table(spark)
    write_table(df, out, "parquet", "overwrite")
    write_table(df, out, "parquet", "OVERWRITE")
    assert spark.read.parquet(out).count() == len(ROWS)
    write_table(df, out, "parquet", "Append")
    assert spark.read.parquet(out).count() == 2 * len(ROWS)
    write_table(df, out, "parquet", "ignore")
    assert spark.read.parquet(out).count() == 2 * len(ROWS)
    before = sorted(os.listdir(out))
    with pytest.raises(PySparkException):
        write_table(df, out, "parquet", "error")
    assert sorted(os.listdir(out)) == before
    with pytest.raises(ValueError):
        write_table(df, out, "parquet", "upsert")


def test_text_lines_keep_blanks_and_drop_crlf(spark, tmp_folder):
    from marquee.plans.pipelines import read_landed_lines

    # Made-up landed file with CRLF and LF endings, a blank line and padding.
    path = os.path.join(tmp_folder, "landed")
    os.makedirs(path)
    with open(os.path.join(path, "ratings-1.dat"), "wb") as fh:
        fh.write(b"1::2::3::4\r\n\n 5 ::6::1::7  \n8::9::5::10::web")
    got = [r["line"] for r in read_landed_lines(spark, path).collect()]
    assert got == ["1::2::3::4", "", " 5 ::6::1::7  ", "8::9::5::10::web"]
