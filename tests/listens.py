"""Building small listen tables for tests."""

from __future__ import annotations

import datetime as dt

from cadence.schemas import LISTEN_TOPIC, decoded_schema

D1 = dt.date(2024, 3, 4)


def day(n: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    """Noon (or the given time) of day ``n`` after D1, as a UTC instant."""
    return dt.datetime.combine(D1 + dt.timedelta(days=n - 1), dt.time(hour, minute))


def listen(user, level, ts, first="F", last="L", gender="M", registration=1, **extra):
    row = {
        "userId": user, "level": level, "ts": ts, "firstName": first, "lastName": last,
        "gender": gender, "registration": registration, "artist": "Band", "song": "Tune",
        "city": "Town", "state": "CA", "lat": 1.0, "lon": 2.0, "userAgent": "Agent/1",
    }
    row.update(extra)
    return row


def listens_df(spark, rows):
    """A lake-listens DataFrame from dicts (missing fields NULL)."""
    schema = decoded_schema(LISTEN_TOPIC)
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)
