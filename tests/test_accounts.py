"""Visitors, level movements and peaks against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from cadence.plans import accounts
from cadence.plans import activity_jobs as jobs
from tests.conftest import data_dir
from tests.listens import day, listen, listens_df
from tests.test_activity import FOLDERS, LAKES, rows

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_identify_visitors(spark, folder):
    listens, views, logins = (rows(spark, folder, name) for name in LAKES)
    users = defaultdict(set)
    for r in listens:
        users[r.sessionid].add(r.userId)
    for r in views + [r for r in logins if r.success]:
        users[r.sessionId].add(r.userId)
    want = Counter()
    for r in views:
        if r.userId is None:
            found = users[r.sessionId] - {None} if r.sessionId is not None else set()
            want[r.sessionId, r.ts, r.page, r.auth, min(found) if len(found) == 1 else None] += 1
    assert Counter(map(tuple, jobs.identify_visitors_job(spark, data_dir(folder)).collect())) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_level_movements(spark, folder):
    latest = defaultdict(dict)
    for name in LAKES:
        for r in rows(spark, folder, name):
            state = "cancelled" if "auth" in r and r.auth == "Cancelled" else r.level
            if None not in (r.userId, r.ts, state):
                ends = latest[r.ts.date()]
                old = ends.get(r.userId)
                if old is None or r.ts > old[0] or (r.ts == old[0] and state < old[1]):
                    ends[r.userId] = (r.ts, state)
    want, now, date = Counter(), {}, min(latest)
    while date <= max(latest):
        then = dict(now)
        now |= {user: state for user, (_, state) in latest.get(date, {}).items()}
        want.update((date, then.get(user, "none"), state) for user, state in now.items())
        date += DAY
    got = jobs.level_movements_job(spark, data_dir(folder)).collect()
    assert {tuple(r)[:3]: r.accounts for r in got} == want and len(got) == len(want)


def peaks(plays):
    """The peak of each date, by counting who listens at every start and midnight."""
    spans = []
    for r in plays:
        if None not in (r.userId, r.ts, r.duration) and math.isfinite(r.duration) and r.duration > 0:
            length = dt.timedelta(microseconds=math.floor(r.duration * 1e6 + 0.5))
            if length:
                spans.append((r.userId, r.ts, r.ts + length))
    moments = defaultdict(set)
    for _, start, end in spans:
        moments[start.date()].add(start)
        midnight = dt.datetime.combine(start.date() + DAY, dt.time())
        while midnight < end:
            moments[midnight.date()].add(midnight)
            midnight += DAY
    want = {}
    for date, found in moments.items():
        near = [s for s in spans if s[1].date() <= date <= s[2].date()]
        counts = {m: len({u for u, start, end in near if start <= m < end}) for m in found}
        top = max(counts.values())
        want[date] = (top, min(m for m, n in counts.items() if n == top))
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_peak_listeners(spark, folder):
    got = jobs.peak_listeners_job(spark, data_dir(folder)).collect()
    want = peaks(rows(spark, folder, "lake_listens"))
    assert {r.day: (r.peak_listeners, r.peak_at) for r in got} == want and len(got) == len(want)


def test_peaks_of_overlapping_plays(spark):
    plays = [
        (1, day(1, 10), 240.0), (2, day(1, 10, 3), 240.0), (3, day(1, 10, 4), 240.0),  # peak at 10:03
        (1, day(2, 23, 50), 1200.0), (1, day(2, 23, 55), 60.0), (2, day(2, 23, 58), 3000.0),  # across midnight
        (5, day(6), 90_000.0 * 2), (5, day(7), 10.0), (6, day(9), float("nan")), (6, day(9), -1.0), (6, day(9), float("inf")), (6, day(9), 1e-8),
    ]
    df = listens_df(spark, [listen(user, "free", ts, duration=length) for user, ts, length in plays])
    got = {r.day: (r.peak_listeners, r.peak_at) for r in accounts.peak_listeners(df).collect()}
    assert got == peaks(df.collect())
    assert got[day(1).date()] == (2, day(1, 10, 3)) and got[day(3).date()] == (2, day(3, 0))
    assert accounts.peak_listeners(df.limit(0)).count() == 0 and accounts.level_movements(df.limit(0)).count() == 0
