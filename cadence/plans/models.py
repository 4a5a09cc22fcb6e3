"""The star schema: user history, catalogue and listen dimensions, an hourly
calendar, the point-in-time fact table and the wide reporting view.

Every model takes DataFrames and returns a DataFrame; listens may come from
the lake (``ts`` an instant) or from staging (``ts`` zone-less), and the
models work on ``ts`` as UTC wall-clock time either way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cadence.functions.keys import surrogate_key
from cadence.functions.text import clean_name
from cadence.operators.dimension import keyed_dimension, lookup_with_default
from cadence.operators.history import (
    change_runs,
    open_versions,
    scd2_versions,
)
from cadence.operators.joins import point_in_time_join, user_day_matches

USER_PARTITION = ("userId", "firstName", "lastName", "gender")
USER_EXTRAS = ("registration",)
SERVICE_IDS = (0, 1)
UNVERSIONED_IDS = (0,)

# Unknown members of the catalogue and listen dimensions.
UNKNOWN_ARTIST_ID = "N" * 15
UNKNOWN_SONG_ID = "N" * 19
UNKNOWN_ARTIST = {"artistId": UNKNOWN_ARTIST_ID, "latitude": 0, "longitude": 0, "location": "NA", "name": "NA"}
UNKNOWN_SONG = {
    "songId": UNKNOWN_SONG_ID, "artistName": "NA", "duration": 0, "key": -1, "keyConfidence": -1,
    "loudness": -1, "songHotness": -1, "tempo": -1, "title": "NA", "year": 0,
}
UNKNOWN_LOCATION = {"city": "NA", "stateCode": "NA", "stateName": "NA", "latitude": 0.0, "longitude": 0.0}
UNKNOWN_AGENT = {"userAgent": "NA"}

# The hourly calendar starts here.
CALENDAR_START = "2018-10-01 00:00:00"

def listen_view(listens: DataFrame) -> DataFrame:
    """Listens with ``ts`` as UTC wall-clock time and ``userId`` as bigint."""
    ts = F.col("ts")
    if isinstance(listens.schema["ts"].dataType, TimestampType):
        ts = ts.cast("timestamp_ntz")
    return listens.withColumn("ts", ts).withColumn("userId", F.col("userId").cast("long"))


# ---------------------------------------------------------------- user history


def user_states(listens: DataFrame, unversioned_ids: Sequence[int] = UNVERSIONED_IDS) -> DataFrame:
    """User states of listens whose userId is neither NULL nor excluded.

    Repeats are left in; the change scan counts each distinct state once.
    """
    base = listen_view(listens).where(~F.col("userId").isin(*unversioned_ids))
    return base.select(*USER_PARTITION, F.col("registration").cast("long").alias("registration"), "level", "ts")


def change_flags(listens: DataFrame, unversioned_ids: Sequence[int] = UNVERSIONED_IDS) -> DataFrame:
    """Each distinct user state with ``changed`` = 1 where its level changes."""
    runs = change_runs(user_states(listens, unversioned_ids), USER_PARTITION, USER_EXTRAS, "level", "ts")
    return runs.select(*USER_PARTITION, "registration", "level", "ts", "changed")


def run_ids(listens: DataFrame, unversioned_ids: Sequence[int] = UNVERSIONED_IDS) -> DataFrame:
    """Each distinct user state with its change flag and run number."""
    runs = change_runs(user_states(listens, unversioned_ids), USER_PARTITION, USER_EXTRAS, "level", "ts")
    return runs.select(*USER_PARTITION, "registration", "level", "ts", "changed", "run")


def scd2_history(
    listens: DataFrame, unversioned_ids: Sequence[int] = UNVERSIONED_IDS, grain: str = "day"
) -> DataFrame:
    """Type-2 versions of each user's level per (userId, names, gender)."""
    runs = change_runs(user_states(listens, unversioned_ids), USER_PARTITION, USER_EXTRAS, "level", "ts")
    versions = scd2_versions(runs, USER_PARTITION, USER_EXTRAS, "level", "ts", grain=grain)
    start, end = _bounds(grain)
    return versions.select(*USER_PARTITION, "level", "registration", start, end, "currentRow")


def first_seen(listens: DataFrame, service_ids: Sequence[int] = SERVICE_IDS, grain: str = "day") -> DataFrame:
    """One open, current row per attribute combination of the service ids."""
    base = listen_view(listens).where(F.col("userId").isin(*service_ids))
    base = base.withColumn("registration", F.col("registration").cast("long"))
    group = (*USER_PARTITION, "level", "registration")
    return open_versions(base, group, "ts", grain=grain)


def _bounds(grain: str) -> tuple[str, str]:
    if grain == "day":
        return "rowActivationDate", "rowExpirationDate"
    return "rowActivationTime", "rowExpirationTime"


def dim_users(
    listens: DataFrame,
    unversioned_ids: Sequence[int] = UNVERSIONED_IDS,
    service_ids: Sequence[int] = SERVICE_IDS,
    grain: str = "day",
) -> DataFrame:
    """User dimension: the level history plus open rows for the service ids.

    Both id lists are arguments; with the defaults, id 1 is in both parts
    and gets overlapping rows.  ``userKey`` hashes userId, the activation
    (date, or time with six fractional digits) and level.
    """
    start, end = _bounds(grain)
    history = scd2_history(listens, unversioned_ids, grain)
    opens = first_seen(listens, service_ids, grain)
    rows = history.unionByName(opens)
    start_text = (
        F.col(start) if grain == "day" else F.date_format(F.col(start), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )
    return rows.select(
        surrogate_key("userId", start_text, "level").alias("userKey"),
        *USER_PARTITION, "level", "registration", start, end, "currentRow",
    )


def current_users(users: DataFrame) -> DataFrame:
    """The user-dimension rows flagged current."""
    return users.where(F.col("currentRow") == 1)


# ------------------------------------------------------ catalogue dimensions


def dim_artists(songs: DataFrame, by_clean_name: bool = False) -> DataFrame:
    """One row per raw artist name (or per cleaned name) with maximum attributes."""
    group = clean_name("artist_name") if by_clean_name else F.col("artist_name")
    members = songs.groupBy(group.alias("_group")).agg(
        F.max("artist_id").alias("artistId"),
        F.max("artist_latitude").alias("latitude"),
        F.max("artist_longitude").alias("longitude"),
        F.max("artist_location").alias("location"),
    )
    name = F.col("_group") if by_clean_name else clean_name("_group")
    members = members.select("artistId", "latitude", "longitude", "location", name.alias("name"))
    return keyed_dimension(members, "artistKey", ["artistId"], UNKNOWN_ARTIST)


def dim_songs(songs: DataFrame) -> DataFrame:
    """Every catalogue song with the cleaned artist name, plus an unknown row."""
    members = songs.select(
        F.col("song_id").alias("songId"),
        clean_name("artist_name").alias("artistName"),
        "duration",
        "key",
        F.col("key_confidence").alias("keyConfidence"),
        "loudness",
        F.col("song_hotttnesss").alias("songHotness"),
        "tempo",
        "title",
        "year",
    )
    return keyed_dimension(members, "songKey", ["songId"], UNKNOWN_SONG)


# --------------------------------------------------------- listen dimensions


def _measured(name: str) -> Column:
    """A text with its length in front, so that a hyphen inside it cannot pass for one between parts."""
    return F.concat(F.length(name), F.lit(":"), name)


def dim_location(listens: DataFrame, state_codes: DataFrame, trim_codes: bool = False) -> DataFrame:
    """Distinct listen places with the state resolved through the seed.

    Places are reduced to distinct (city, state, lat, lon) before the
    lookup, so only distinct places meet the seed.
    """
    places = listens.select("city", "state", "lat", "lon").distinct()
    resolved = lookup_with_default(places, state_codes, "state", trim_codes=trim_codes)
    members = resolved.select(
        "city", "stateCode", "stateName", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    ).distinct()
    return keyed_dimension(
        members, "locationKey", ["latitude", "longitude", *map(_measured, ("city", "stateName"))], UNKNOWN_LOCATION
    )


def dim_user_agents(listens: DataFrame) -> DataFrame:
    """Each distinct agent text, NULL included, plus the unknown row."""
    members = listens.select("userAgent").distinct()
    return keyed_dimension(members, "userAgentKey", ["userAgent"], UNKNOWN_AGENT)


def agent_keys(listens: DataFrame) -> DataFrame:
    """Each distinct non-NULL agent with its hashed surrogate key."""
    agents = listens.select("userAgent").where(F.col("userAgent").isNotNull()).distinct()
    return agents.select("userAgent", surrogate_key("userAgent").alias("userAgentKey"))


def state_lookup(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Each distinct listen state with its seed code and name, NA if missing."""
    states = listens.select("state").distinct()
    return lookup_with_default(states, state_codes, "state")


# ------------------------------------------------------------------ calendar


def _calendar_end(as_of: dt.date | str) -> dt.datetime:
    return dt.datetime.combine(dt.date.fromisoformat(str(as_of)[:10]) + dt.timedelta(days=1), dt.time())


def dim_datetime(
    spark: SparkSession,
    as_of: dt.date | str,
    start: str = CALENDAR_START,
) -> DataFrame:
    """Hourly calendar from ``start`` to the end of ``as_of``.

    ``dateKey`` is seconds since 1970-01-01; ``dayOfWeek`` is ISO (Monday
    1); ``weekOfYear`` is the ISO week and ``year`` the calendar year.
    """
    hours = max(0, -(-int((_calendar_end(as_of) - dt.datetime.fromisoformat(start)).total_seconds()) // 3600))
    date = F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz"))
    hours_df = spark.range(hours).select(date.alias("date"))
    dow = F.weekday("date") + 1
    return hours_df.select(
        F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("date")).alias(
            "dateKey"
        ),
        "date",
        dow.alias("dayOfWeek"),
        F.dayofmonth("date").alias("dayOfMonth"),
        F.weekofyear("date").alias("weekOfYear"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        dow.isin(6, 7).alias("weekendFlag"),
    )


def calendar_key(
    ts, as_of: dt.date | str, start: str = CALENDAR_START
):
    """The calendar's ``dateKey`` for a wall-clock time, NULL outside the calendar.

    Equal to looking up ``date_trunc('hour', ts)`` in ``dim_datetime`` but
    computed in place, so the fact table needs no join for it.
    """
    end = _calendar_end(as_of)
    hour = F.date_trunc("hour", ts).cast("timestamp_ntz")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    inside = (hour >= F.lit(start).cast("timestamp_ntz")) & (
        hour < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    return F.when(inside, F.timestamp_diff("SECOND", epoch, hour))


# --------------------------------------------------------------- fact, wide


def point_in_time_users(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Each listen with every user version valid on its UTC day."""
    view = listen_view(listens).select("userId", "ts")
    joined = point_in_time_join(view, users, carry=("userKey", "level", "rowActivationDate"))
    return joined.select("userId", "ts", "userKey", "level", "rowActivationDate")


def user_matches(listens: DataFrame, users: DataFrame) -> DataFrame:
    """The user versions valid on each distinct (userId, UTC day) of the
    listens: ``userId, _day, userKey``.  Small next to the listens; jobs
    write it once and pass it to ``fact_streams``."""
    view = listen_view(listens).select("userId", F.to_date("ts").alias("_day"))
    return user_day_matches(view, users, day="_day", carry=("userKey",))


def fact_streams(
    listens: DataFrame,
    users: DataFrame,
    artists: DataFrame,
    songs: DataFrame,
    locations: DataFrame,
    agents: DataFrame,
    as_of: dt.date | str,
    unknown_members: bool = False,
    matches: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per listen and combination of matching dimension rows.

    The user lookup is a point-in-time match on (userId, day); the artist,
    song, location and agent lookups are plain equality (NULL matches
    nothing); the hour
    key is computed in place.  Unmatched lookups give NULL keys, or with
    ``unknown_members`` the unknown row's key (user and hour excepted).
    ``matches`` may carry ``user_matches(listens, users)`` computed earlier.
    ``carry`` names listen columns, such as ``userId``, to add at the end.
    """
    view = listen_view(listens).select(
        "userId", "ts", "artist", "song", "city", "state", "lat", "lon", "userAgent"
    )
    view = view.withColumn("_day", F.to_date("ts")).withColumn("_artist", clean_name("artist"))

    # Agents first: later shuffles then carry a short key instead of the long text.
    agt = agents.select(F.col("userAgent").alias("_u_agent"), "userAgentKey")
    rows = view.join(agt, view["userAgent"] == agt["_u_agent"], "left").drop("userAgent", "_u_agent")

    if matches is None:
        matches = user_matches(listens, users)
    rows = rows.join(matches, ["userId", "_day"], "left")

    loc = (
        locations.select(
            F.col("city").alias("_l_city"), F.col("stateCode").alias("_l_state"),
            F.col("latitude").alias("_l_lat"), F.col("longitude").alias("_l_lon"), "locationKey",
        )
    )
    rows = rows.join(
        loc,
        (rows["city"] == loc["_l_city"]) & (rows["state"] == loc["_l_state"])
        & (rows["lat"] == loc["_l_lat"]) & (rows["lon"] == loc["_l_lon"]),
        "left",
    )

    # Songs last: several may share artist and title, and multiply the listens.
    # The hour key is computed before that, once per listen.
    art = artists.select(F.col("name").alias("_a_name"), "artistKey")
    rows = rows.join(art, rows["_artist"] == art["_a_name"], "left").withColumn("dateKey", calendar_key(F.col("ts"), as_of))

    sng = (
        songs.select(F.col("artistName").alias("_s_artist"), F.col("title").alias("_s_title"), "songKey")
    )
    rows = rows.join(
        sng, (rows["_artist"] == sng["_s_artist"]) & (rows["song"] == sng["_s_title"]), "left"
    )

    keys = {
        "artistKey": F.col("artistKey"),
        "songKey": F.col("songKey"),
        "locationKey": F.col("locationKey"),
        "userAgentKey": F.col("userAgentKey"),
    }
    if unknown_members:
        unknown = unknown_member_keys()
        keys = {k: F.coalesce(c, F.lit(unknown[k])) for k, c in keys.items()}
    return rows.select(
        "userKey",
        keys["artistKey"].alias("artistKey"),
        keys["songKey"].alias("songKey"),
        "dateKey",
        keys["locationKey"].alias("locationKey"),
        keys["userAgentKey"].alias("userAgentKey"),
        "ts",
        *carry,
    )


def unknown_member_keys() -> dict[str, str]:
    """Keys of the unknown rows, computed as the dimensions compute them."""
    import hashlib

    from cadence.functions.keys import NULL_TOKEN

    def md5(*parts: object) -> str:
        text = "-".join(NULL_TOKEN if p is None else str(p) for p in parts)
        return hashlib.md5(text.encode("utf-8")).hexdigest()

    loc = UNKNOWN_LOCATION
    return {
        "artistKey": md5(UNKNOWN_ARTIST_ID),
        "songKey": md5(UNKNOWN_SONG_ID),
        "locationKey": md5(loc["latitude"], loc["longitude"], *(f"{len(loc[c])}:{loc[c]}" for c in ("city", "stateName"))),
        "userAgentKey": md5(UNKNOWN_AGENT["userAgent"]),
    }


WIDE_COLUMNS = (
    "userKey", "artistKey", "songKey", "dateKey", "locationKey", "timestamp", "firstName",
    "lastName", "gender", "level", "userId", "currentUserRow", "songDuration", "tempo", "songName",
    "city", "state", "latitude", "longitude", "dateHour", "dayOfMonth", "dayOfWeek",
    "artistLatitude", "artistLongitude", "artistName",
)


def wide_streams(
    fact: DataFrame,
    users: DataFrame,
    artists: DataFrame,
    songs: DataFrame,
    locations: DataFrame,
    calendar: DataFrame,
    agents: DataFrame,
) -> DataFrame:
    """Fact rows joined back (inner) to all six dimensions by key.

    Shared keys multiply rows and a NULL key drops the row.  Songs come late:
    the rows of one listen differ in their song alone, and until they part they
    lie together and compress well in every shuffle.
    """
    u = users.select(
        F.col("userKey").alias("_u_key"), "firstName", "lastName", "gender", "level", "userId",
        F.col("currentRow").alias("currentUserRow"),
    )
    s = songs.select(
        F.col("songKey").alias("_s_key"), F.col("duration").alias("songDuration"), "tempo",
        F.col("title").alias("songName"),
    )
    loc = locations.select(
        F.col("locationKey").alias("_l_key"), "city", F.col("stateName").alias("state"),
        "latitude", "longitude",
    )
    cal = (calendar.select(
        F.col("dateKey").alias("_d_key"), F.col("date").alias("dateHour"), "dayOfMonth", "dayOfWeek"
    ))
    art = artists.select(
        F.col("artistKey").alias("_a_key"), F.col("latitude").alias("artistLatitude"),
        F.col("longitude").alias("artistLongitude"), F.col("name").alias("artistName"),
    )
    agt = agents.select(F.col("userAgentKey").alias("_g_key"))
    rows = (
        fact.join(agt, fact["userAgentKey"] == agt["_g_key"])
        .join(cal, F.col("dateKey") == cal["_d_key"])
        .join(u, F.col("userKey") == u["_u_key"])
        .join(loc, F.col("locationKey") == loc["_l_key"])
        .join(art, F.col("artistKey") == art["_a_key"])
        .join(s, F.col("songKey") == s["_s_key"])
    )
    return rows.select(
        "userKey", "artistKey", "songKey", "dateKey", "locationKey", F.col("ts").alias("timestamp"),
        "firstName", "lastName", "gender", "level", "userId", "currentUserRow", "songDuration",
        "tempo", "songName", "city", "state", "latitude", "longitude", "dateHour", "dayOfMonth",
        "dayOfWeek", "artistLatitude", "artistLongitude", "artistName",
    )
