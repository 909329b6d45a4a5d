"""Generated inputs: Spark expressions against plain Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import clock_minutes, parse_flight_date, round_quarter_hour

CLOCK = re.compile(r"(\d{1,2}):?(\d{2})")


def python_clock_minutes(text):
    if text is None:
        return None
    m = CLOCK.search(text)
    if m:
        h, mi = int(m.group(1)), int(m.group(2))
    else:
        run = re.search(r"\d+", text)
        if not run:
            return None
        padded = run.group(0).zfill(4)
        h, mi = int(padded[:2]), int(padded[2:4])
    if h == 24 and mi == 0:
        return 0
    return h * 60 + mi if 0 <= h <= 23 and 0 <= mi <= 59 else None


clock_text = st.one_of(
    st.none(),
    st.integers(0, 2500).map(str),
    st.integers(0, 2500).map(lambda n: f"{n}.0"),
    st.tuples(st.integers(0, 30), st.integers(0, 70)).map(lambda t: f"{t[0]}:{t[1]:02d}"),
    st.text(alphabet="0123456789:. ab", max_size=7),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(clock_text, min_size=50, max_size=200))
def test_clock_minutes_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(clock_minutes("c")).collect()]
    assert got == [python_clock_minutes(v) for v in values]


def python_round(t):
    secs = t.hour * 3600 + t.minute * 60 + t.second
    q = round(secs / 900)  # Python rounds halves to even
    return dt.datetime(t.year, t.month, t.day) + dt.timedelta(seconds=q * 900)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
                min_size=50, max_size=200))
def test_quarter_rounding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in df.select(round_quarter_hour("t")).collect()]
    assert got == [python_round(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(946684800, 1893456000), min_size=20, max_size=100))
def test_epoch_dates_follow_digit_count(spark, seconds):
    texts = [str(s) for s in seconds] + [str(s * 1000) for s in seconds] + [str(s * 10**9) for s in seconds]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(parse_flight_date("c")).collect()]
    expected = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in seconds] * 3
    assert got == expected
    assert df.select(F.count("c")).first()[0] == len(texts)


keys = st.one_of(st.none(), st.sampled_from(["", "a", "b", " a"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(keys, keys), min_size=1, max_size=60), st.booleans())
def test_keep_first_matches_python(spark, rows, null_as_empty):
    from contrail.operators.ordering import keep_first

    data = [(i, k1, k2) for i, (k1, k2) in enumerate(rows)]
    df = spark.createDataFrame(data, "o int, k1 string, k2 string")
    got = sorted(r.o for r in keep_first(df, ["k1", "k2"], ["o"], null_as_empty=null_as_empty).collect())

    def norm(k):
        return "" if (null_as_empty and k is None) else k

    first = {}
    for o, k1, k2 in data:
        first.setdefault((norm(k1), norm(k2)), o)
    assert got == sorted(first.values())
