"""Schemas of topic messages, lake folders, staging tables and seeds.

Message schemas are fixed and fully nullable.  Field names are matched
exactly when JSON is parsed, so the listen schema's ``sessionid`` stays
NULL for producers that spell it ``sessionId``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()

# Listen messages, in wire order.
LISTEN_MESSAGE = _struct(
    ("artist", S), ("song", S), ("duration", D), ("ts", L), ("sessionid", I), ("auth", S),
    ("level", S), ("itemInSession", I), ("city", S), ("zip", I), ("state", S),
    ("userAgent", S), ("lon", D), ("lat", D), ("userId", L), ("lastName", S),
    ("firstName", S), ("gender", S), ("registration", L),
)

# Page-view messages, in wire order; userId is 32-bit here.
PAGE_VIEW_MESSAGE = _struct(
    ("ts", L), ("sessionId", I), ("page", S), ("auth", S), ("method", S), ("status", I),
    ("level", S), ("itemInSession", I), ("city", S), ("zip", I), ("state", S),
    ("userAgent", S), ("lon", D), ("lat", D), ("userId", I), ("lastName", S),
    ("firstName", S), ("gender", S), ("registration", L), ("artist", S), ("song", S),
    ("duration", D),
)

# Login messages, in wire order.
AUTH_MESSAGE = _struct(
    ("ts", L), ("sessionId", I), ("level", S), ("itemInSession", I), ("city", S),
    ("zip", I), ("state", S), ("userAgent", S), ("lon", D), ("lat", D), ("userId", I),
    ("lastName", S), ("firstName", S), ("gender", S), ("registration", L), ("success", B),
)

LISTEN_TOPIC = "listen_events"
PAGE_VIEW_TOPIC = "page_view_events"
AUTH_TOPIC = "auth_events"

# Message schema per event topic.
MESSAGE_SCHEMAS = {
    LISTEN_TOPIC: LISTEN_MESSAGE,
    PAGE_VIEW_TOPIC: PAGE_VIEW_MESSAGE,
    AUTH_TOPIC: AUTH_MESSAGE,
}

# Topics whose artist and song text is repaired on decoding.
REPAIRED_TOPICS = (LISTEN_TOPIC, PAGE_VIEW_TOPIC)

# Time parts appended by decoding, in this order.
TIME_PARTS = ("year", "month", "hour", "day")

# Folders of the lake are partitioned by these; years share folders.
LAKE_PARTITIONS = ("month", "day", "hour")


def decoded_schema(topic: str) -> StructType:
    """The lake schema of a topic: ``ts`` as an instant plus the time parts."""
    fields = []
    for f in MESSAGE_SCHEMAS[topic].fields:
        typ = TimestampType() if f.name == "ts" else f.dataType
        fields.append(StructField(f.name, typ, True))
    fields += [StructField(p, I, True) for p in TIME_PARTS]
    return StructType(fields)


# Columns that staging drops from the lake rows.
STAGING_DROPPED = ("sessionid", "sessionId", "itemInSession", "zip") + TIME_PARTS

# Kafka's record schema; offline topic files use it too.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", S, True),
        StructField("partition", I, True),
        StructField("offset", L, True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", I, True),
    ]
)

# Taxi ride messages of the connectivity check.
RIDE_MESSAGE = _struct(
    ("vendorId", S), ("passenger_count", I), ("trip_distance", FloatType()),
    ("pickup_location", I), ("dropoff_location", I), ("payment_type", I),
    ("total_amount", FloatType()), ("pickup_datetime", TimestampType()),
)

RIDE_TOPIC = "yellow_taxi_ride.json"

SONGS = _struct(
    ("song_id", S), ("title", S), ("artist_id", S), ("artist_name", S), ("artist_location", S),
    ("artist_latitude", D), ("artist_longitude", D), ("duration", D), ("key", I),
    ("key_confidence", D), ("loudness", D), ("song_hotttnesss", D), ("tempo", D), ("year", I),
)

STATE_CODES = _struct(("stateCode", S), ("stateName", S))


NTZ = TimestampNTZType()

# Staging tables of the warehouse, in column order.
STAGING_LISTENS = _struct(
    ("artist", S), ("song", S), ("duration", D), ("ts", NTZ), ("auth", S), ("level", S),
    ("city", S), ("state", S), ("userAgent", S), ("lon", D), ("lat", D), ("userId", L),
    ("lastName", S), ("firstName", S), ("gender", S), ("registration", L),
)
STAGING_PAGE_VIEWS = _struct(
    ("ts", NTZ), ("page", S), ("auth", S), ("method", S), ("status", L), ("level", S),
    ("city", S), ("state", S), ("userAgent", S), ("lon", D), ("lat", D), ("userId", L),
    ("lastName", S), ("firstName", S), ("gender", S), ("registration", L), ("artist", S),
    ("song", S), ("duration", D),
)
STAGING_AUTH = _struct(
    ("ts", NTZ), ("level", S), ("city", S), ("state", S), ("userAgent", S), ("lon", D),
    ("lat", D), ("userId", L), ("lastName", S), ("firstName", S), ("gender", S),
    ("registration", L), ("success", B),
)
STAGING_SCHEMAS = {
    LISTEN_TOPIC: STAGING_LISTENS,
    PAGE_VIEW_TOPIC: STAGING_PAGE_VIEWS,
    AUTH_TOPIC: STAGING_AUTH,
}

# A warehouse page-view table whose column names differ from the lake's in
# case, with one column the lake does not have.
WAREHOUSE_PAGE_VIEWS = _struct(
    ("TS", NTZ), ("PAGE", S), ("AUTH", S), ("METHOD", S), ("STATUS", L), ("LEVEL", S),
    ("CITY", S), ("STATE", S), ("USERAGENT", S), ("LON", D), ("LAT", D), ("USERID", L),
    ("LASTNAME", S), ("FIRSTNAME", S), ("GENDER", S), ("REGISTRATION", L), ("ARTIST", S),
    ("SONG", S), ("DURATION", D), ("LOADED_FROM", S),
)
