"""Time parsing and slot numbering against Python's own calendar rules, on generated text."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.functions.timeslots import legacy_slot_of, parse_time, slot_key, slot_of

digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
# Text shaped like a time with any two-digit fields (many are not real times),
# plus real times and a few malformed shapes.
shaped = st.builds(lambda y, mo, d, h, mi, s: f"{y}-{mo}-{d} {h}:{mi}:{s}",
                   st.sampled_from(["2024", "2025", "0001", "9999"]), digits, digits, digits, digits, digits)
real = st.datetimes(min_value=datetime.datetime(2000, 1, 1), max_value=datetime.datetime(2030, 12, 31)).map(
    lambda t: t.strftime("%Y-%m-%d %H:%M:%S"))
malformed = st.sampled_from(["", " 2025-02-03 10:00:00", "2025-02-03T10:00:00", "2025-2-3 10:00:00",
                             "2025-02-03 10:00", "2025-02-03 10:00:00.5", "12025-02-03 10:00:00"])
texts = st.lists(st.one_of(shaped, real, malformed), min_size=1, max_size=200)


def expected(text: str):
    try:
        t = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if len(text) != 19:
        return None
    q = (t.hour * 60 + t.minute) // 10
    h12 = 0 if t.hour == 12 else t.hour
    lq = (h12 * 60 + t.minute) // 10
    slot = q + 1
    return t, slot, 0 if lq == 0 else lq + 1, f"{t:%Y-%m-%d}-{slot}"


@settings(max_examples=8, deadline=None)
@given(texts)
def test_parse_and_slot_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string").withColumn("ts", parse_time("t"))
    rows = df.select("t", "ts", slot_of("ts").alias("s"), legacy_slot_of("ts").alias("l"),
                     slot_key(df["ts"].cast("date"), slot_of("ts")).alias("k")).collect()
    for r in rows:
        want = expected(r["t"])
        if want is None:
            assert r["ts"] is None, r["t"]
        else:
            assert (r["ts"], r["s"], r["l"], r["k"]) == want, r["t"]
