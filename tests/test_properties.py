"""Property tests: random inputs, Spark against plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.dates import parse_date_text
from quayside.operators import transform
from quayside.operators.ranking import RANK, rank_within_groups

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_date(text):
    import re
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?"
                 r"(Z|[+-]\d{2}:\d{2})?)?\Z", text, re.A)
    if not m:
        return None
    y, mo, d, h, mi, s, f, z = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((f or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return value


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
date_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(1900, 2100), digits, digits),
    st.builds(lambda y, m, d, sep, h, mi, s, frac, zone: f"{y:04d}-{m}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
              st.integers(1900, 2100), digits, digits, st.sampled_from(["T", " ", "t", "_"]), digits, digits,
              digits, st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
              st.sampled_from(["", "Z", "+05:30", "-11:00", "+5:30", "z"])),
    st.text(max_size=12),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_parse_date_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == [python_date(t) for t in texts]


values = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan"), float("inf")]))
rows = st.lists(st.tuples(st.integers(0, 3), values, st.sampled_from([None, "a", "A", "a ", "é"]),
                          st.one_of(st.none(), st.lists(st.sampled_from(["x", "y"]), max_size=2))),
                min_size=1, max_size=40)


def python_key(row):
    def norm(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "nan"
            return 0.0 if v == 0 else v
        if isinstance(v, list):
            return tuple(v)
        return v
    return tuple(norm(v) for v in row)


@SETTINGS
@given(rows)
def test_dedup_matches_python(spark, data):
    df = spark.createDataFrame(data, "id int, score double, s string, tags array<string>")
    got = Counter(python_key(tuple(r)) for r in transform.dedup_rows(df).collect())
    assert got == Counter(set(python_key(r) for r in data))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.integers(0, 5)),
                min_size=1, max_size=60))
def test_rank_within_groups_matches_sorting(spark, data):
    numbered = [(i, g, v) for i, (g, v) in enumerate(data)]
    df = spark.createDataFrame(numbered, "id int, g string, v int").repartition(3)
    got = {r.id: r[RANK] for r in rank_within_groups(df, ["g"], [F.col("v").asc(), F.col("id").asc()]).collect()}
    want = {}
    for g in {g for _, g, _ in numbered}:
        members = sorted((v, i) for i, gg, v in numbered if gg == g)
        for rank, (_, i) in enumerate(members, start=1):
            want[i] = rank
    assert got == want


instants = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31),
                        timezones=st.just(dt.timezone.utc))


@SETTINGS
@given(st.lists(instants, min_size=1, max_size=50), st.sampled_from(["UTC", "Asia/Kolkata", "America/St_Johns"]))
def test_utc_date_parts_match_python_in_any_session_zone(spark, stamps, zone):
    df = spark.createDataFrame([(s,) for s in stamps], "date timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [(r.year, r.month, r.day) for r in transform.derive_date_parts(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(s.year, s.month, s.day) for s in stamps]
