"""Column rules agree with plain-Python statements of the same rules on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.durations import whole_days
from orderlens.functions.parse import parse_number, parse_timestamp
from orderlens.functions.text import WHITESPACE, strip_ws, zip_prefix

_TS = re.compile(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?")


def _py_timestamp(text):
    if text is None:
        return None
    t = text.strip()
    if not _TS.fullmatch(t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace("T", " ")) if len(t) > 10 else \
            dt.datetime.fromisoformat(t + " 00:00:00")
    except ValueError:
        return None


def _py_zip(text):
    if text is None:
        return None
    head = text.strip().split(".")[0]
    return head.zfill(5)


_pieces = st.sampled_from(["2018-02-28", "2018-02-30", "2016-02-29", "2017-02-29", " ", "\t",
                           "12:30:45", "23:59:59", "24:00:00", "T", ".5", ".123456", "x", "",
                           "2018", "-", "0000-00-00 00:00:00", "　"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_pieces, max_size=4).map("".join), min_size=1, max_size=20))
def test_timestamps_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [_py_timestamp(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789. \t", max_size=9)),
                min_size=1, max_size=20))
def test_zip_prefix_matches_zfill(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(zip_prefix("t")).collect()]
    assert got == [_py_zip(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=WHITESPACE[:8] + "ab çé😀　", max_size=8), min_size=1,
                max_size=20))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_ws("t")).collect()] == [t.strip() for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(2000, 1, 1),
                                       max_value=dt.datetime(2030, 1, 1)),
                          st.datetimes(min_value=dt.datetime(2000, 1, 1),
                                       max_value=dt.datetime(2030, 1, 1))),
                min_size=1, max_size=20))
def test_whole_days_truncate(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days(df.a, df.b)).collect()]
    expected = [int((b - a) / dt.timedelta(days=1)) for a, b in pairs]
    assert got == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["1", "-3", "1e3", "2.5", ".5", "5.",
                                                      "nan", "inf", "1d", "0x10", " 7 ", "",
                                                      "1e400", "+4"])), min_size=1, max_size=15))
def test_numbers(spark, texts):
    def py(t):
        if t is None:
            return None
        s = t.strip()
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
            return None
        v = float(s)
        return v if v not in (float("inf"), float("-inf")) else None
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [py(t) for t in texts]
