"""User activity, erasure and ingest audit against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from cadence.operators.erase import cancelled_accounts
from cadence.plans import activity
from cadence.plans import activity_jobs as jobs
from cadence.sources.tables import read_table
from tests.conftest import data_dir
from tests.listens import day, listen, listens_df

FOLDERS = ("odd", "sf0.001")
LAKES = ("lake_listens", "lake_page_views", "lake_auth")


def rows(spark, folder, name):
    return read_table(spark, data_dir(folder), name).collect()


def ranked(values, n):
    """Items with at most n - 1 others of a higher value, and their positions."""
    places = {k: 1 + sum(o > v for o in values.values()) for k, v in values.items()}
    return places, {k for k, p in places.items() if p <= n}


def clean(text):
    return text.replace('"', "").replace("\\", "")


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_users(spark, folder):
    days = defaultdict(set)
    for name in LAKES:
        for r in rows(spark, folder, name):
            if r.userId is not None and r.ts is not None:
                days[r.ts.date()].add(r.userId)
    want, seen = set(), set()
    for day in sorted(days):
        last = [set().union(*(days.get(day - dt.timedelta(k), set()) for k in range(n))) for n in (7, 28)]
        want.add((day, len(days[day]), len(last[0]), len(last[1]), len(days[day] - seen)))
        seen |= days[day]
    got = jobs.active_users_job(spark, data_dir(folder)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_sessions(spark, folder):
    events = defaultdict(list)
    for kind, name in enumerate(LAKES):
        for r in set(rows(spark, folder, name)):
            if r.userId is not None and r.ts is not None:
                song = (r.artist, r.song) if kind == 0 and None not in (r.artist, r.song) else None
                events[r.userId].append((r.ts, kind, song))
    want = Counter()
    for user, found in events.items():
        found.sort(key=lambda e: e[0])
        visits = []
        for e in found:
            if not visits or e[0] - visits[-1][-1][0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(e)
        for v in visits:
            kinds = Counter(e[1] for e in v)
            want[user, v[0][0], v[-1][0], kinds[0], kinds[1], kinds[2], len({e[2] for e in v} - {None})] += 1
    assert Counter(map(tuple, jobs.user_sessions_job(spark, data_dir(folder)).collect())) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_charts(spark, folder):
    users = defaultdict(lambda: defaultdict(set))
    for r in rows(spark, folder, "lake_listens"):
        if None not in (r.ts, r.userId, r.state, r.artist, r.song):
            week = r.ts.date() - dt.timedelta(r.ts.weekday())
            users[week, r.state][clean(r.artist), r.song].add(r.userId)
    places = {k: ranked({s: len(u) for s, u in songs.items()}, 10) for k, songs in users.items()}
    want = Counter()
    for (week, state), (place, top) in places.items():
        before = places.get((week - dt.timedelta(7), state), ({}, ()))[0]
        for s in top:
            want[week, state, *s, len(users[week, state][s]), place[s], before.get(s)] += 1
    assert Counter(map(tuple, jobs.weekly_charts_job(spark, data_dir(folder)).collect())) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_related_artists(spark, folder):
    fans = defaultdict(set)
    for r in rows(spark, folder, "lake_listens"):
        if None not in (r.artist, r.userId):
            fans[clean(r.artist)].add(r.userId)
    want = Counter()
    for a, own in fans.items():
        near = {b: len(own & others) / len(own | others) for b, others in fans.items() if b != a and own & others}
        place, top = ranked(near, 10)
        want.update((a, b, len(own & fans[b]), near[b], place[b]) for b in top)
    assert Counter(map(tuple, jobs.related_artists_job(spark, data_dir(folder)).collect())) == want


def test_churn_risk_ranks_and_is_calibrated(spark):
    got = jobs.churn_risk_job(spark, data_dir("sf0.1")).collect()
    gone, stayed = ([r.risk for r in got if r.churned is c] for c in (True, False))
    wins = sum((g > s) + (g == s) / 2 for g in gone for s in stayed)
    assert wins / (len(gone) * len(stayed)) >= 0.8
    assert abs(sum(gone + stayed) / len(got) - len(gone) / len(got)) <= 0.05
    assert len({r.userId for r in got}) == len(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_erase_cancelled_accounts(spark, folder):
    gone = {r.userId for r in cancelled_accounts(read_table(spark, data_dir(folder), "lake_page_views")).collect()}
    want = defaultdict(lambda: [0, 0])
    for dataset, name in zip(("listen_events", "page_view_events", "auth_events"), LAKES, strict=True):
        for r in rows(spark, folder, name):
            want[dataset, r.month, r.day, r.hour][r.userId not in gone] += 1
    got = jobs.erase_cancelled_accounts_job(spark, data_dir(folder)).collect()
    assert {tuple(r)[:4]: [r.removed, r.kept] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_audit(spark, folder):
    parts = defaultdict(list)
    for r in rows(spark, folder, "topic_records"):
        try:
            value = json.loads(r.value) if r.value is not None else None
        except ValueError:
            value = None
        parts[r.topic, r.partition].append((r, value if isinstance(value, dict) else None))
    want = Counter()
    for key, found in parts.items():
        offsets, first, delays = {r.offset for r, _ in found}, {}, []
        for r, value in found:
            if value is not None:
                first[bytes(r.value)] = min(r.offset, first.get(bytes(r.value), r.offset))
                if type(value.get("ts")) is int:
                    arrived = (r.timestamp - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
                    delays.append(arrived - value["ts"])
        again = sum(v is not None and r.offset > first[bytes(r.value)] for r, v in found)
        low, high = min(offsets), max(offsets)
        want[*key, len(found), low, high, high - low + 1 - len(offsets), sum(v is None for _, v in found), again, max(delays, default=None)] += 1
    assert Counter(map(tuple, jobs.ingest_audit_job(spark, data_dir(folder)).collect())) == want


def test_skewed_account_has_the_rows_it_has_alone(spark, tmp_path):
    busy = 501
    alone = read_table(spark, data_dir("sf0.001"), "skewed_listens").where(f"userId = {busy}")
    alone.write.parquet(str(tmp_path / "skewed_listens.parquet"))
    whole = jobs.dim_users_skewed_account_job(spark, data_dir("sf0.001")).where(f"userId = {busy}")
    assert Counter(whole.collect()) == Counter(jobs.dim_users_skewed_account_job(spark, str(tmp_path)).where(f"userId = {busy}").collect())


def test_visits_count_rows_that_differ_in_one_missing_value(spark):
    rows = [listen(1, "free", day(1), city=None, state="A"), listen(1, "free", day(1), city="A", state=None)]
    listens = listens_df(spark, rows + rows)
    (visit,) = activity.user_sessions(listens, listens.where("false"), listens.where("false")).collect()
    assert (visit.listens, visit.songs) == (2, 1)
