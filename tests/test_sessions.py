"""Day-split sessions and gaps against a brute-force reading of the same times."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators.sessions import gap_stats, session_starts

BASE = dt.datetime(2023, 3, 1, 22, 0)


def _brute_sessions(times, gap):
    out = {}
    for key in {k for k, _ in times}:
        ordered = sorted({t for k, t in times if k == key})
        start = prev = None
        for t in ordered:
            if prev is None or (t - prev) > gap:
                start = t
            out[(key, t)] = start
            prev = t
    return out


def _brute_gaps(times):
    out = {}
    for key in {k for k, _ in times}:
        ordered = sorted({t for k, t in times if k == key})
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(ordered, ordered[1:])]
        if gaps:
            out[key] = (len(gaps), sum(gaps) / len(gaps), min(gaps), max(gaps))
    return out


_offsets = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6 * 24 * 60)), min_size=1, max_size=60
)


@settings(max_examples=25, deadline=None)
@given(_offsets)
def test_sessions_match_brute_force(spark, offsets):
    times = [(k, BASE + dt.timedelta(minutes=m)) for k, m in offsets]
    df = spark.createDataFrame(times, "k string, ts timestamp_ntz")
    got = {(r[0], r[1]): r[2] for r in session_starts(df, "k", "ts", 30).collect()}
    assert got == _brute_sessions(times, dt.timedelta(minutes=30))


def test_chain_over_several_midnights(spark):
    # Made-up purchases every 20 minutes from 23:00 on day one to 01:00 on day
    # three form one session, and a purchase exactly 30 minutes later joins it.
    start = dt.datetime(2023, 1, 1, 23, 0)
    times = [("c", start + dt.timedelta(minutes=20 * i)) for i in range(0, 3 * 26)]
    times.append(("c", times[-1][1] + dt.timedelta(minutes=30)))
    times.append(("c", times[-1][1] + dt.timedelta(minutes=31)))
    df = spark.createDataFrame(times, "k string, ts timestamp_ntz")
    got = {(r[0], r[1]): r[2] for r in session_starts(df, "k", "ts", 30).collect()}
    assert got == _brute_sessions(times, dt.timedelta(minutes=30))
    assert len(set(got.values())) == 2


@settings(max_examples=20, deadline=None)
@given(_offsets)
def test_gaps_match_brute_force(spark, offsets):
    times = [(k, BASE + dt.timedelta(minutes=m)) for k, m in offsets]
    df = spark.createDataFrame(times, "k string, ts timestamp_ntz")
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in gap_stats(df, "k", "ts").collect()}
    want = _brute_gaps(times)
    assert got.keys() == want.keys()
    for key, (n, mean, lo, hi) in want.items():
        g = got[key]
        assert g[0] == n and abs(g[1] - mean) < 1e-9 and abs(g[2] - lo) < 1e-9 and abs(g[3] - hi) < 1e-9


def test_wall_clock_arithmetic_ignores_the_session_time_zone(spark):
    from tillroll.functions.clock import micros_between
    from tillroll.streaming.common import as_instant, as_wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        # 01:30 on 26 March 2023 does not exist in London; wall-clock data still holds it.
        df = spark.createDataFrame(
            [(dt.datetime(2023, 3, 26, 0, 30), dt.datetime(2023, 3, 26, 1, 30))], "a timestamp_ntz, b timestamp_ntz"
        )
        row = df.select(micros_between("a", "b").alias("d"), as_wall_clock(as_instant("b")).alias("b2")).first()
        assert row["d"] == 3_600_000_000
        assert row["b2"] == dt.datetime(2023, 3, 26, 1, 30)
        starts = session_starts(
            spark.createDataFrame(
                [("k", dt.datetime(2023, 3, 26, 0, 50)), ("k", dt.datetime(2023, 3, 26, 1, 15))],
                "k string, ts timestamp_ntz",
            ),
            "k",
            "ts",
            30,
        )
        assert {r["session_start"] for r in starts.collect()} == {dt.datetime(2023, 3, 26, 0, 50)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
