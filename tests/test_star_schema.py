"""The fact table and the wide view against plain Python loops over the same listens and dimensions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cadence.plans import jobs, models
from cadence.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def star(spark):
    folder = data_dir("sf0.001")
    listens, songs, codes = (read_table(spark, folder, t) for t in ("lake_listens", "songs", "state_codes"))
    frames = {
        "users": models.dim_users(listens), "artists": models.dim_artists(songs), "songs": models.dim_songs(songs),
        "locations": models.dim_location(listens, codes), "agents": models.dim_user_agents(listens), "hours": models.dim_datetime(spark, AS_OF),
    }
    return folder, models.listen_view(listens).collect(), {name: frame.collect() for name, frame in frames.items()}


def index(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        if None not in (key := tuple(r[k] for k in keys)):
            found[key].append(r)
    return found


def expected_fact(listens, dims):
    users, artists = index(dims["users"], "userId"), index(dims["artists"], "name")
    songs, agents = index(dims["songs"], "artistName", "title"), index(dims["agents"], "userAgent")
    places, hours = index(dims["locations"], "city", "stateCode", "latitude", "longitude"), index(dims["hours"], "date")
    for r in listens:
        name = r.artist and r.artist.replace('"', "").replace("\\", "")
        hour = r.ts and r.ts.replace(minute=0, second=0, microsecond=0)
        versions = [u for u in users[(r.userId,)] if r.ts and u.rowActivationDate <= r.ts.date() < u.rowExpirationDate]
        for u in versions or [None]:
            for a in artists[(name,)] or [None]:
                for s in songs[(name, r.song)] or [None]:
                    for p in places[(r.city, r.state, r.lat, r.lon)] or [None]:
                        for g in agents[(r.userAgent,)] or [None]:
                            h = (hours[(hour,)] or [None])[0]
                            yield u, a, s, h, p, g, r.ts


def test_fact_and_wide_match_loops(spark, star):
    folder, listens, dims = star
    combinations = list(expected_fact(listens, dims))
    keys = ("userKey", "artistKey", "songKey", "dateKey", "locationKey", "userAgentKey")
    expected = Counter((*(row and row[k] for row, k in zip(c, keys)), c[-1]) for c in combinations)
    assert Counter(map(tuple, jobs.fact_streams_job(spark, folder).collect())) == expected

    by_key = [index(dims[d], k) for d, k in zip(("users", "artists", "songs", "hours", "locations", "agents"), keys)]
    wide = Counter()
    for fact, n in expected.items():
        counts = [len(rows[(k,)]) for rows, k in zip(by_key, fact)]
        if all(counts):
            product = n
            for c in counts:
                product *= c
            wide[fact[:5] + fact[6:]] += product
    got = jobs.wide_streams_job(spark, folder).select("userKey", "artistKey", "songKey", "dateKey", "locationKey", "timestamp")
    assert Counter(map(tuple, got.collect())) == wide


def test_places_with_hyphens_have_their_own_keys(spark):
    listens = spark.createDataFrame([("A-1:B", "X", 1.0, 1.0), ("A", "Y", 1.0, 1.0)], "city string, state string, lat double, lon double")
    codes = spark.createDataFrame([("X\t", "C"), ("Y", "1:B-C")], "stateCode string, stateName string")
    rows = models.dim_location(listens, codes, trim_codes=True).collect()
    assert len({r.locationKey for r in rows}) == 3 and {r.stateName for r in rows} == {"C", "1:B-C", "NA"}
