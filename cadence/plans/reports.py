"""Reports on the star schema: the dashboard's totals, and how many listens the wide view covers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import clean_name
from cadence.plans.models import calendar_key, listen_view

BREAKDOWN = ("state", "level", "gender")


def dashboard_totals(wide: DataFrame) -> DataFrame:
    """Daily plays and listeners by every choice of state, level and gender.

    A play is a distinct user and time.  A user's plays of a day are first counted
    by the set of values that they have; only these few counts are then repeated
    for every breakdown, and no task holds a group's users.
    """
    rows = wide.select(F.to_date("timestamp").alias("day"), "userId", "timestamp", *BREAKDOWN).distinct()
    values = F.sort_array(F.collect_list(F.struct(*BREAKDOWN))).alias("values")
    plays = rows.repartition("day", "userId").groupBy("day", "userId", "timestamp").agg(values)
    counted = plays.groupBy("day", "userId", "values").agg(F.count("*").alias("plays"))
    choices = [[c for i, c in enumerate(BREAKDOWN) if n >> i & 1] for n in range(2 ** len(BREAKDOWN))]

    def kept(used: list[str]) -> Column:
        """The different values of a play in the columns used, as groups."""
        return F.array_distinct(F.transform("values", lambda v: F.struct(
            F.lit("+".join(used) or "total").alias("breakdown"),
            *[(v[c] if c in used else F.lit(None).cast("string")).alias(c) for c in BREAKDOWN],
        )))

    group = ("day", "breakdown", *BREAKDOWN)
    each = counted.select("day", "userId", "plays", F.inline(F.flatten(F.array(*map(kept, choices)))))
    by_user = each.groupBy(*group, "userId").agg(F.sum("plays").alias("plays"))
    return by_user.groupBy(*group).agg(F.sum("plays").alias("plays"), F.count("userId").alias("listeners"))


def report_coverage(
    listens: DataFrame, matches: DataFrame, artists: DataFrame, songs: DataFrame, locations: DataFrame,
    agents: DataFrame, wide: DataFrame, as_of,
) -> DataFrame:
    """How many of each day's listens reach the wide view, and which lookups lose the others.

    ``matches`` are the user versions by user and day (``models.user_matches``).
    Every lookup side is reduced to distinct keys, so a listen stays one row.
    """
    rows = listen_view(listens).select(
        "userId", F.to_date("ts").alias("_day"), "ts", clean_name("artist").alias("name"), F.col("song").alias("title"),
        "city", F.col("state").alias("stateCode"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "userAgent",
    )
    lookups = {
        "no_user": (matches, ("userId", "_day")),
        "no_artist": (artists, ("name",)),
        "no_song": (songs.select(F.col("artistName").alias("name"), "title"), ("name", "title")),
        "no_location": (locations, ("city", "stateCode", "latitude", "longitude")),
        "no_agent": (agents, ("userAgent",)),
    }
    for lost, (side, keys) in lookups.items():
        known = side.select(*keys).dropna().distinct().withColumn(lost, F.lit(False))
        rows = rows.join(known, list(keys), "left").withColumn(lost, F.coalesce(lost, F.lit(True)))
    rows = rows.withColumn("no_hour", calendar_key(F.col("ts"), as_of).isNull())
    reasons = ("no_user", "no_artist", "no_song", "no_location", "no_hour", "no_agent")
    found = ~reduce(lambda a, b: a | b, [F.col(c) for c in reasons])
    zero = F.lit(0).cast("long")
    counted = rows.groupBy(F.col("_day").alias("day")).agg(
        F.count("*").alias("listens"), F.count_if(found).alias("reported"), *[F.count_if(F.col(c)).alias(c) for c in reasons]
    ).withColumn("view_rows", zero)
    seen = wide.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("view_rows"))
    both = counted.unionByName(seen, allowMissingColumns=True).groupBy("day")
    columns = ("listens", "reported", "view_rows", *reasons)
    return both.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in columns])
