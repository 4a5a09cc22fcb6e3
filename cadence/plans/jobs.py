"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and the folder that holds the input tables
(``lake_listens.parquet``, ``songs.parquet``, ...), runs one piece of the
warehouse's work on the whole tables and returns the result as a
DataFrame.  Jobs that stream, stage or rewrite data do so in a fresh
folder under the session's work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.text import clean_name
from cadence.plans import models, reports
from cadence.session import run_concurrently, run_folder, use_utc
from cadence.sources.tables import read_table

# The warehouse's calendar ends with this day in the jobs below.
AS_OF = dt.date(2024, 3, 31)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _listens(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "lake_listens")


# ------------------------------------------------------------- user history


def change_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Level-change flags of every distinct user state."""
    return models.change_flags(_listens(spark, folder))


def run_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run numbers of equal levels per user, in time order."""
    return models.run_ids(_listens(spark, folder))


def scd2_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 level history per user and name, valid over day ranges."""
    return models.scd2_history(_listens(spark, folder))


def first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open rows of the service accounts, from their first listen day."""
    return models.first_seen(_listens(spark, folder))


def dim_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension over the listens."""
    return models.dim_users(_listens(spark, folder))


def dim_users_timestamp_grain_job(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension with versions valid over timestamps."""
    return models.dim_users(_listens(spark, folder), grain="timestamp")


def current_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of the user dimension."""
    return models.current_users(models.dim_users(_listens(spark, folder)))


def point_in_time_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listen with the user versions valid on its day."""
    listens = _listens(spark, folder)
    users = materialize(models.dim_users(listens), run_folder(spark, "point_in_time") + "/dim_users")
    return models.point_in_time_users(listens, users)


# ------------------------------------------------------- catalogue and seeds


def dim_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    """Artist dimension, one row per raw artist name."""
    use_utc(spark)
    return models.dim_artists(read_table(spark, folder, "songs"))


def dim_artists_by_clean_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Artist dimension, one row per cleaned artist name."""
    use_utc(spark)
    return models.dim_artists(read_table(spark, folder, "songs"), by_clean_name=True)


def dim_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Song dimension over the catalogue."""
    use_utc(spark)
    return models.dim_songs(read_table(spark, folder, "songs"))


def clean_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue artist names with double quotes and backslashes removed."""
    use_utc(spark)
    songs = read_table(spark, folder, "songs")
    return songs.select("song_id", "artist_name", clean_name("artist_name").alias("cleaned"))


# ------------------------------------------------------- listen dimensions


def dim_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension with exact seed matching."""
    return models.dim_location(_listens(spark, folder), read_table(spark, folder, "state_codes"))


def dim_location_trimmed_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension matching trimmed seed codes."""
    return models.dim_location(
        _listens(spark, folder), read_table(spark, folder, "state_codes"), trim_codes=True
    )


def dim_user_agents_job(spark: SparkSession, folder: str) -> DataFrame:
    """User-agent dimension."""
    return models.dim_user_agents(_listens(spark, folder))


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed keys of the distinct user agents."""
    return models.agent_keys(_listens(spark, folder))


def lookup_with_default_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listen state resolved through the state seed, NA when missing."""
    return models.state_lookup(_listens(spark, folder), read_table(spark, folder, "state_codes"))


# ---------------------------------------------------------------- fact, wide


def build_dimensions(
    spark: SparkSession, listens: DataFrame, songs: DataFrame, codes: DataFrame, out: str,
    as_of: dt.date = AS_OF, calendar: bool = True,
) -> dict[str, DataFrame]:
    """Write the dimensions under ``out`` (side by side) and return them read
    back; the calendar only when asked, as the fact computes its hour key."""
    dims = {
        "dim_users": models.dim_users(listens),
        "dim_artists": models.dim_artists(songs),
        "dim_songs": models.dim_songs(songs),
        "dim_location": models.dim_location(listens, codes),
        "dim_user_agents": models.dim_user_agents(listens),
    }
    if calendar:
        dims["dim_datetime"] = models.dim_datetime(spark, as_of)
    return run_concurrently(
        {name: (lambda df=df, name=name: materialize(df, f"{out}/{name}")) for name, df in dims.items()}
    )


def _fact(spark: SparkSession, folder: str, job: str, unknown_members: bool = False, calendar: bool = False):
    listens = _listens(spark, folder)
    out = run_folder(spark, job)
    dims = build_dimensions(
        spark, listens, read_table(spark, folder, "songs"), read_table(spark, folder, "state_codes"), out,
        calendar=calendar,
    )
    matches = materialize(models.user_matches(listens, dims["dim_users"]), f"{out}/user_matches")
    fact = models.fact_streams(
        listens, dims["dim_users"], dims["dim_artists"], dims["dim_songs"], dims["dim_location"],
        dims["dim_user_agents"], AS_OF, unknown_members=unknown_members, matches=matches,
    )
    return fact, dims, out


def fact_streams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time fact table; unmatched lookups give NULL keys."""
    return _fact(spark, folder, "fact_streams")[0]


def fact_streams_unknown_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table whose unmatched lookups take the unknown members' keys."""
    return _fact(spark, folder, "fact_unknown", unknown_members=True)[0]


def _wide(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, dict[str, DataFrame], str]:
    fact, dims, out = _fact(spark, folder, job, calendar=True)
    fact = materialize(fact, f"{out}/fact_streams")
    wide = models.wide_streams(
        fact, dims["dim_users"], dims["dim_artists"], dims["dim_songs"], dims["dim_location"],
        dims["dim_datetime"], dims["dim_user_agents"],
    )
    return wide, dims, out


def wide_streams_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide reporting view over the fact table and all dimensions."""
    return _wide(spark, folder, "wide_streams")[0]


def dashboard_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays and listeners of the wide view with every subtotal."""
    return reports.dashboard_totals(_wide(spark, folder, "dashboard")[0])


def report_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's listens the wide view holds, and why others are missing."""
    wide, dims, out = _wide(spark, folder, "coverage")
    return reports.report_coverage(
        _listens(spark, folder), spark.read.parquet(f"{out}/user_matches"), dims["dim_artists"], dims["dim_songs"],
        dims["dim_location"], dims["dim_user_agents"], wide, AS_OF,
    )


def dim_datetime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly calendar from its start through the last UTC day with listens."""
    listens = _listens(spark, folder)
    last = listens.select(F.max(F.to_date(F.col("ts").cast("timestamp_ntz")))).first()[0]
    return models.dim_datetime(spark, last or AS_OF)
