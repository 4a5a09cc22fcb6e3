"""Type-2 user history: golden cases and a brute-force check of the sliced scan."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cadence.operators.history import _slice, change_runs
from cadence.plans import models
from tests.conftest import data_dir
from tests.listens import D1, day, listen, listens_df

OPEN = dt.date(9999, 12, 31)


def d(n):
    return D1 + dt.timedelta(days=n - 1)


def versions(spark, rows, user):
    df = models.dim_users(listens_df(spark, rows)).where(f"userId = {user}")
    return sorted(
        (r.level, r.rowActivationDate, r.rowExpirationDate, r.currentRow, r.userKey) for r in df.collect()
    )


def test_plain_history(spark):
    rows = [listen(5, "free", day(1)), listen(5, "free", day(2)), listen(5, "paid", day(3)), listen(5, "free", day(5))]
    got = [(lv, a, e, c) for lv, a, e, c, _ in versions(spark, rows, 5)]
    assert sorted(got) == sorted([("free", d(1), d(3), 0), ("paid", d(3), d(5), 0), ("free", d(5), OPEN, 1)])


def test_late_events_rewrite_history(spark):
    rows = [listen(5, "free", day(1)), listen(5, "free", day(2)), listen(5, "paid", day(3)), listen(5, "free", day(5))]
    later = rows + [listen(5, "paid", day(4))]
    assert versions(spark, later, 5) == versions(spark, rows, 5)
    earlier = later + [listen(5, "paid", day(0))]
    got = [(lv, a, e) for lv, a, e, _, _ in versions(spark, earlier, 5)]
    assert ("paid", d(0), d(1)) in got and len(got) == 4


def test_same_day_flips(spark):
    rows = [listen(6, "free", day(1, 8)), listen(6, "paid", day(1, 9)), listen(6, "free", day(1, 10))]
    got = versions(spark, rows, 6)
    assert len(got) == 3
    assert sum(1 for lv, a, e, _, _ in got if a == e) == 2
    free_keys = {k for lv, _, _, _, k in got if lv == "free"}
    assert len(free_keys) == 1


def test_service_ids(spark):
    rows = [listen(0, "free", day(1)), listen(0, "paid", day(2)), listen(1, "free", day(1))]
    user0 = versions(spark, rows, 0)
    assert [(lv, a, e, c) for lv, a, e, c, _ in user0] == [("free", d(1), OPEN, 1), ("paid", d(2), OPEN, 1)]
    user1 = versions(spark, rows, 1)
    assert len(user1) == 2 and user1[0] == user1[1]


def test_rename_and_null_user(spark):
    rows = [listen(8, "free", day(1), last="A"), listen(8, "free", day(2), last="B"), listen(None, "free", day(1))]
    got = versions(spark, rows, 8)
    assert [c for *_, c, _ in got] == [1, 1]
    dim = models.dim_users(listens_df(spark, rows))
    assert dim.where("userId IS NULL").count() == 0


def brute_force_runs(rows):
    """change flags and runs with plain sorting, per (user, names, gender)."""
    groups = defaultdict(set)
    for r in rows:
        groups[(r["userId"], r["firstName"], r["lastName"], r["gender"])].add(
            (r["ts"], r["registration"], r["level"])
        )
    out = []
    for key, states in groups.items():
        ordered = sorted(states, key=lambda s: tuple((v is None, v) for v in s))
        prev, run, first = None, 0, True
        for ts, reg, level in ordered:
            before = "NA" if first else prev
            changed = 1 if (level is not None and before is not None and before != level) else 0
            run += changed
            out.append((*key, reg, level, ts, changed, run))
            prev, first = level, False
    return sorted(out, key=repr)


def test_sliced_scan_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    start = dt.datetime(2024, 3, 4, 0, 0)
    for _ in range(1500):
        user = rnd.choice([2, 3, 3, 3, 3, 4, None])
        rows.append(
            listen(
                user,
                rnd.choice(["free", "paid", None]),
                None if rnd.random() < 0.02 else start + dt.timedelta(seconds=rnd.randrange(400)),
                first=rnd.choice(["A", None]),
                registration=rnd.choice([1, 2]),
            )
        )
    rows += rows[:50]
    src = listens_df(spark, rows)
    df = src.withColumn("ts", src["ts"].cast("timestamp_ntz"))
    base = df.where("userId IS NOT NULL").select("userId", "firstName", "lastName", "gender", "registration", "level", "ts")
    for share, least in ((0.001, 5000), (0.001, 20), (0.2, 1), (0.0001, 1)):
        got = change_runs(
            base, ["userId", "firstName", "lastName", "gender"], ["registration"], "level", "ts",
            share=share, least_states=least,
        )
        got_rows = [
            (r.userId, r.firstName, r.lastName, r.gender, r.registration, r.level, r.ts, r.changed, r.run)
            for r in got.collect()
        ]
        want = brute_force_runs([r for r in rows if r["userId"] is not None])
        assert sorted(got_rows, key=repr) == want, (share, least)


def test_a_busy_account_is_spread_over_even_slices(spark):
    listens = spark.read.parquet(f"{data_dir('sf0.1')}/skewed_listens.parquet").where("userId > 1")
    states = listens.select("userId", F.col("ts").cast("timestamp_ntz").alias("ts"))
    sizes = [r["count"] for r in states.groupBy("userId", _slice(states, ["userId"], "ts", 0.001, 500).alias("slice")).count().where("userId = 501 AND slice IS NOT NULL").collect()]
    assert len(sizes) > 50 and max(sizes) < 500  # the account has some 17,000


def test_history_reads_its_events_once(spark):
    listens = spark.read.parquet(f"{data_dir('sf0.001')}/lake_listens.parquet")
    plan = models.scd2_history(listens)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_versions_end_where_the_next_one_starts(spark):
    rows = [
        listen(9, "free", day(1)), listen(9, "free", day(2), registration=7), listen(9, None, day(3)),
        listen(9, "paid", day(4)), listen(9, "free", day(5)), listen(9, "free", None),
    ]
    got = models.scd2_history(listens_df(spark, rows)).collect()
    # Within a run, versions follow each other by registration and level, NULLs last.
    assert {(r.registration, r.level, r.rowActivationDate, r.rowExpirationDate, r.currentRow) for r in got} == {
        (1, "free", d(1), d(4), 0), (1, "paid", d(4), d(3), 0), (1, None, d(3), d(2), 0),
        (7, "free", d(2), d(5), 0), (1, "free", d(5), OPEN, 1),
    }
    assert len(got) == 5


def test_versions_tile_time_for_ordinary_users(spark):
    rnd = random.Random(3)
    rows = [listen(9, rnd.choice(["free", "paid"]), day(rnd.randrange(1, 20), rnd.randrange(24))) for _ in range(200)]
    dim = models.dim_users(listens_df(spark, rows)).where("userId = 9").collect()
    spans = sorted((r.rowActivationDate, r.rowExpirationDate) for r in dim)
    assert sum(r.currentRow for r in dim) == 1
    for (a1, e1), (a2, _) in zip(spans, spans[1:]):
        assert e1 == a2
    assert spans[-1][1] == OPEN


def test_calendar_golden(spark):
    cal = {r.date: r for r in models.dim_datetime(spark, dt.date(2024, 12, 30)).collect()}
    first = cal[dt.datetime(2018, 10, 1)]
    assert first.dateKey == 1538352000
    sunday = cal[dt.datetime(2024, 1, 7, 5)]
    assert (sunday.dayOfWeek, sunday.weekendFlag) == (7, True)
    dec30 = cal[dt.datetime(2024, 12, 30, 23)]
    assert (dec30.weekOfYear, dec30.year, dec30.dayOfWeek) == (1, 2024, 1)
    assert max(cal) == dt.datetime(2024, 12, 30, 23)
    far = models.dim_datetime(spark, dt.date(2031, 5, 1)).agg({"date": "max", "dateKey": "count"}).first()
    assert (far["max(date)"], far["count(dateKey)"]) == (dt.datetime(2031, 5, 1, 23), (dt.date(2031, 5, 2) - dt.date(2018, 10, 1)).days * 24)
