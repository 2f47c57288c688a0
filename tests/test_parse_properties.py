"""Property tests: the strict rating parser against a plain-Python reading of
the same rules, on generated lines including malformed ones."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from marquee.functions.records import parse_ratings, rating_line_reason

INT_TEXT = re.compile(r"[ \t\r]*[+-]?[0-9]+[ \t\r]*\Z")


def python_parse(line):
    f = line.split("::")
    if len(f) < 4 or not all(INT_TEXT.match(x) for x in f[:4]):
        return None
    vals = [int(x.strip(" \t\r")) for x in f[:4]]
    if not all(-(2**31) <= v < 2**31 for v in vals[:3]) or not -(2**63) <= vals[3] < 2**63:
        return None
    return (vals[0], vals[1], vals[2], str(vals[3]))


def python_reason(line):
    if line.strip(" \t\r\n\f\v") == "":
        return "blank"
    f = line.split("::")
    if len(f) < 4:
        return "too_few_fields"
    if not all(INT_TEXT.match(x) for x in f[:4]):
        return "bad_integer"
    u, m, r, t = (int(x.strip(" \t\r")) for x in f[:4])
    if not (1 <= u < 2**31 and 1 <= m < 2**31 and 1 <= r <= 5 and -(2**63) <= t < 2**63):
        return "out_of_range"
    return None


digits = st.one_of(
    st.integers(0, 6000).map(str),
    st.integers(2**31 - 3, 2**31 + 3).map(str),
    st.integers(2**63 - 2, 2**63 + 2).map(str),
    st.text("0123456789", min_size=1, max_size=25),
)
field = st.tuples(st.sampled_from(["", " ", "\t", "\r"]), st.sampled_from(["", "+", "-"]), digits, st.sampled_from(["", " ", "\r"])).map(
    lambda p: "".join(p)
)
odd_field = st.sampled_from(["", "3.5", "four", "1_0", "2019-01-01", " ", "x1", "1 2"])
line = st.one_of(
    st.lists(field, min_size=4, max_size=6).map("::".join),
    st.lists(st.one_of(field, odd_field), min_size=1, max_size=6).map("::".join),
    st.text(alphabet="0123456789:, \t\r", max_size=30),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=30))
def test_parser_and_reasons_match_python(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    reasons = [r[0] for r in df.select(rating_line_reason("line")).collect()]
    assert reasons == [python_reason(l) for l in lines]
    expected = [python_parse(l) for l in lines]
    parsed = parse_ratings(df)
    if any(e is None for e in expected):
        with pytest.raises(PySparkException):
            parsed.collect()
    else:
        assert [tuple(r) for r in parsed.collect()] == expected


score = st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-5, 5, allow_nan=False).map(lambda x: round(x, 1)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(score, min_size=1, max_size=60), st.integers(1, 9), st.booleans())
def test_distributed_dense_rank_matches_window(spark, scores, buckets, descending):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marquee.operators.ranking import dense_rank_all

    df = spark.createDataFrame(list(enumerate(scores)), "id int, s double")
    order = F.col("s").desc_nulls_last() if descending else F.col("s").asc_nulls_first()
    expected = {r[0]: r[1] for r in df.select("id", F.dense_rank().over(Window.orderBy(order))).collect()}
    got = {r[0]: r[1] for r in dense_rank_all(df, "s", "r", descending=descending, buckets=buckets).select("id", "r").collect()}
    assert got == expected

    from marquee.operators.ranking import top_dense_ranks

    top = {r[0]: r[1] for r in top_dense_ranks(df, "s", buckets, "r", descending=descending).select("id", "r").collect()}
    assert top == {k: v for k, v in expected.items() if v <= buckets}
