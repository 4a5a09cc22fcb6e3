"""Reports on the star schema against plain Python over its tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cadence.plans import jobs
from cadence.plans.reports import BREAKDOWN
from cadence.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ("odd", "sf0.001")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_totals(spark, folder):
    plays = defaultdict(set)
    for r in jobs.wide_streams_job(spark, data_dir(folder)).collect():
        for n in range(4):
            for used in combinations(BREAKDOWN, n):
                values = [r[c] if c in used else None for c in BREAKDOWN]
                plays[r.timestamp.date(), "+".join(used) or "total", *values].add((r.userId, r.timestamp))
    want = {(*group, len(found), len({u for u, _ in found})) for group, found in plays.items()}
    got = jobs.dashboard_totals_job(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_coverage(spark, folder):
    got = {r.day: r for r in jobs.report_coverage_job(spark, data_dir(folder)).collect()}
    listens = Counter(r.ts and r.ts.date() for r in read_table(spark, data_dir(folder), "lake_listens").collect())
    assert {day: r.listens for day, r in got.items()} == listens
    view = Counter(r.timestamp.date() for r in jobs.wide_streams_job(spark, data_dir(folder)).collect())
    assert {day: r.view_rows for day, r in got.items() if r.view_rows} == view
    # Facts of one time whose key is NULL in all rows are listens that the lookup misses.
    facts = defaultdict(lambda: [0] * 6)
    for r in jobs.fact_streams_job(spark, data_dir(folder)).collect():
        missing = [r[k] is None for k in ("userKey", "artistKey", "songKey", "locationKey", "dateKey", "userAgentKey")]
        facts[r.ts and r.ts.date()] = [a or b for a, b in zip(facts[r.ts and r.ts.date()], missing, strict=True)]
    for day, r in got.items():
        lost = (r.no_user, r.no_artist, r.no_song, r.no_location, r.no_hour, r.no_agent)
        assert [n > 0 for n in lost] == list(map(bool, facts[day]))
        assert max(0, r.listens - sum(lost)) <= r.reported <= min(r.listens - max(lost), r.view_rows)
