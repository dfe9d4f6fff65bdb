"""Skew-safe per-key window operators against brute force on made-up events with ties and boundaries."""

import datetime as dt
import random

from pyspark.sql import functions as F

from casework.operators.timeline import episodes, max_before, max_in_window

T0 = dt.datetime(2024, 1, 1)


def events(spark, seed=3):
    rng = random.Random(seed)
    rows = []
    for key, n in (("HOT", 400), ("A", 5), ("B", 1)):
        for i in range(n):
            rows.append((key, f"{key}{i}", T0 + dt.timedelta(seconds=rng.choice([0, 3600, 86400 * rng.randint(0, 400)]))))
    # exact 30-day boundary and exact 14-day gap
    rows += [("C", "c1", T0), ("C", "c2", T0 + dt.timedelta(days=30)), ("C", "c3", T0 + dt.timedelta(days=44))]
    return spark.createDataFrame(rows, "k string, id string, t timestamp"), rows


def test_max_in_window_matches_brute_force(spark):
    df, rows = events(spark)
    got = {r["k"]: (r["max_count"], r["first_window_start"], r["total"]) for r in max_in_window(df, "k", "t", 30).collect()}
    by_key = {}
    for k, _, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        counts = [(sum(1 for u in ts if t <= u <= t + dt.timedelta(days=30)), t) for t in ts]
        best = max(c for c, _ in counts)
        assert got[k] == (best, min(t for c, t in counts if c == best), len(ts))


def test_episodes_match_brute_force(spark):
    df, rows = events(spark)
    got = sorted((r["k"], r["episode_no"], r["start_ts"], r["end_ts"], r["events"]) for r in episodes(df, "k", "t", 14 * 86400).collect())
    want = []
    by_key = {}
    for k, _, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        groups = [[ts[0]]]
        for prev, t in zip(ts, ts[1:]):
            if (t - prev).total_seconds() > 14 * 86400:
                groups.append([])
            groups[-1].append(t)
        want += [(k, i + 1, g[0], g[-1], len(g)) for i, g in enumerate(groups)]
    assert got == sorted(want)


def test_max_before_is_previous_row(spark):
    df, rows = events(spark)
    bucket = F.floor(F.unix_micros("t") / F.lit(30 * 86_400_000_000))
    out = max_before(df, "k", bucket, [F.col("t"), F.col("id")], F.struct("t", "id"))
    got = {r["id"]: (r["before"]["id"] if r["before"] else None) for r in out.collect()}
    by_key = {}
    for k, i, t in rows:
        by_key.setdefault(k, []).append((t, i))
    for items in by_key.values():
        items.sort()
        assert got[items[0][1]] is None
        for (_, prev), (_, cur) in zip(items, items[1:]):
            assert got[cur] == prev
