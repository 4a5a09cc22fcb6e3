"""What users do on the site: active users, visits, charts, related artists and
the risk that an account falls silent.

All models count distinct users or rows, so repeated rows change nothing, and
reduce their input before any window, so that one very busy account is spread
over many tasks.  Times are read in the session's zone, which jobs set to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import clean_name

WEEK, MONTH = 7, 28


def active_users(*lakes: DataFrame) -> DataFrame:
    """Daily, weekly (7 days) and monthly (28 days) active users and newcomers
    of each date with an event.

    Each active day keeps its user in a span's count until the span ends or
    the user's next active day takes over.  The counts are therefore running
    totals of users who enter and leave, and no day is repeated for a span.
    """
    days = None
    for lake in lakes:
        part = lake.select(F.col("userId").cast("long").alias("userId"), F.to_date("ts").alias("day")).dropna()
        days = part if days is None else days.unionByName(part)
    by_user = Window.partitionBy("userId").orderBy("day")
    visits = days.distinct().select(
        "day", F.lead("day").over(by_user).alias("next"), F.lag("day").over(by_user).isNull().cast("long").alias("new")
    )

    def step(day: Column, daily, weekly, monthly, new) -> Column:
        values = zip(("daily", "weekly", "monthly", "new_users"), (daily, weekly, monthly, new), strict=True)
        return F.struct(day.alias("day"), *[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(k) for k, v in values])

    steps = F.array(
        step(F.col("day"), 1, 1, 1, F.col("new")),
        step(F.least(F.date_add("day", WEEK), "next"), 0, -1, 0, 0),
        step(F.least(F.date_add("day", MONTH), "next"), 0, 0, -1, 0),
    )
    changes = visits.select(F.inline(steps)).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly", "new_users")]
    )
    so_far = Window.orderBy("day")  # one row per calendar date
    totals = changes.select(
        "day", "daily", *[F.sum(c).over(so_far).alias(c) for c in ("weekly", "monthly")], "new_users"
    )
    return totals.where("daily > 0")


def user_sessions(listens: DataFrame, page_views: DataFrame, logins: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user: events of all three kinds with pauses of at most ``gap``.

    Events are first cut into stretches inside each hour; only the stretches,
    a few per user and hour, are then joined into visits across hours.  Of the
    columns that only tell repeated rows from others, a 128-bit digest is moved.
    """
    events = None
    for kind, lake in (("listens", listens), ("page_views", page_views), ("logins", logins)):
        song = [F.col(c) if kind == "listens" else F.lit(None).cast("string") for c in ("artist", "song")]
        # Hashes skip NULLs, so each column's NULL flag goes in as well.
        values = [v for c in lake.columns for v in (F.col(c), F.col(c).isNull())]
        rows = lake.where("userId IS NOT NULL AND ts IS NOT NULL").select(
            F.col("userId").cast("long").alias("userId"), "ts", F.lit(kind).alias("kind"),
            *[c.alias(n) for c, n in zip(song, ("artist", "song"), strict=True)],
            *[F.xxhash64(F.lit(seed), *values).alias(f"digest{seed}") for seed in (0, 1)],
        )
        events = rows if events is None else events.unionByName(rows)
    events = events.distinct().select("userId", "ts", F.date_trunc("hour", "ts").alias("hour"), "kind", "artist", "song")
    pause = F.expr(f"INTERVAL {gap}")
    hourly = Window.partitionBy("userId", "hour").orderBy("ts")
    before = F.lag("ts").over(hourly)
    opened = events.withColumn("opens", F.when(before.isNull() | (F.col("ts") > before + pause), F.col("ts")))
    # All rows of one instant take the same stretch: the frame ends with the instant's last row.
    stretched = opened.withColumn("stretch", F.max("opens").over(hourly.rangeBetween(Window.unboundedPreceding, 0)))
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in ("listens", "page_views", "logins")]
    # A stretch lies in one hour: grouped by the hour too, its events are together already.
    stretch = ("userId", "hour", "stretch")
    played = stretched.groupBy(*stretch, "artist", "song").agg(F.max("ts").alias("last"), *counts)

    by_user = Window.partitionBy("userId").orderBy("stretch")
    stretches = stretched.groupBy(*stretch).agg(F.max("ts").alias("last"))
    previous = F.lag("last").over(by_user)
    starts = stretches.select(
        "userId", "stretch",
        F.when(previous.isNull() | (F.col("stretch") > previous + pause), F.col("stretch")).alias("opens"),
    )
    visits = starts.select("userId", "stretch", F.max("opens").over(by_user).alias("session_start"))
    return played.join(visits, ["userId", "stretch"]).groupBy("userId", "session_start").agg(
        F.max("last").alias("session_end"),
        *[F.sum(k).alias(k) for k in ("listens", "page_views", "logins")],
        F.count_distinct("artist", "song").alias("songs"),
    )


def weekly_charts(listens: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs with most listeners of every state and week (from Monday),
    ties included, with each song's position in the week before.
    """
    plays = listens.select(
        F.to_date(F.date_trunc("week", "ts")).alias("week_start"), "state", clean_name("artist").alias("artist"), "song",
        F.col("userId").cast("long").alias("userId"),
    ).dropna()
    song = ("state", "artist", "song")
    counted = plays.distinct().groupBy("week_start", *song).agg(F.count("*").alias("listeners"))
    ranked = counted.withColumn(
        "position", F.rank().over(Window.partitionBy("week_start", "state").orderBy(F.desc("listeners")))
    )
    by_song = Window.partitionBy(*song).orderBy("week_start")
    last_week = F.lag("week_start").over(by_song) == F.date_sub("week_start", 7)
    charts = ranked.withColumn("previous_position", F.when(last_week, F.lag("position").over(by_song)))
    return charts.where(F.col("position") <= n).select(
        "week_start", *song, "listeners", "position", "previous_position"
    )


def related_artists(listens: DataFrame, n: int = 10) -> DataFrame:
    """For every artist the ``n`` artists, ties included, whose listeners overlap
    most with its own: common listeners divided by the listeners of either.

    Each pair of artists is counted once and then listed in both directions;
    pairs are summed inside each task before they are shuffled.
    """
    plays = listens.select(clean_name("artist").alias("artist"), F.col("userId").cast("long").alias("userId"))
    plays = plays.dropna().distinct()
    sizes = plays.groupBy("artist").agg(F.count("*").alias("size"))
    other = plays.select("userId", F.col("artist").alias("related_artist"))
    shared = plays.join(other, "userId").where("artist < related_artist").groupBy("artist", "related_artist").agg(
        F.count("*").alias("shared_listeners")
    )
    joined = shared.join(sizes, "artist").join(
        sizes.select(F.col("artist").alias("related_artist"), F.col("size").alias("other_size")), "related_artist"
    )
    similarity = F.col("shared_listeners") / (F.col("size") + F.col("other_size") - F.col("shared_listeners"))
    ends = (("artist", "related_artist"), ("related_artist", "artist"))
    both = joined.select(
        F.explode(F.array(*[F.struct(F.col(a).alias("artist"), F.col(b).alias("related_artist")) for a, b in ends])).alias("pair"),
        "shared_listeners", similarity.alias("similarity"),
    ).select("pair.*", "shared_listeners", "similarity")
    nearest = Window.partitionBy("artist").orderBy(F.desc("similarity"))
    return both.withColumn("position", F.rank().over(nearest)).where(F.col("position") <= n)


def _habits(listens: DataFrame, at: dt.datetime, horizon: int) -> DataFrame:
    """Each account's habits before ``at`` and whether it is silent for ``horizon`` days from then."""
    moment, day = F.lit(at), F.to_date(F.lit(at))
    past = F.col("ts") < moment
    recent = past & (F.col("ts") >= moment - F.make_dt_interval(F.lit(2 * horizon)))
    ahead = ~past & (F.col("ts") < moment + F.make_dt_interval(F.lit(horizon)))
    accounts = listens.groupBy("userId").agg(
        F.max(F.when(past, F.col("ts"))).alias("last"),
        F.log1p(F.count_if(recent)).alias("plays"),
        F.log1p(F.count_distinct(F.when(recent, F.to_date("ts")))).alias("days"),
        (F.count_if(ahead) == 0).alias("churned"),
    )
    return accounts.where("last IS NOT NULL").withColumn("silence", F.log1p(F.datediff(day, F.to_date("last"))))


def churn_risk(listens: DataFrame, cutoff: dt.datetime, horizon: int = WEEK) -> DataFrame:
    """Each account's estimated probability of no listen in the ``horizon`` days
    from ``cutoff``, and whether that came true.

    A logistic regression learns from the accounts as they were ``horizon``
    days before the cutoff, whose outcome was known by then.  Without any such
    account every risk is one half.
    """
    rows = listens.select(F.col("userId").cast("long").alias("userId"), "ts").dropna()
    known = _habits(rows.where(F.col("ts") < F.lit(cutoff)), cutoff - dt.timedelta(days=horizon), horizon)
    now = _habits(rows, cutoff, horizon)
    if known.isEmpty():
        return now.select("userId", "churned", F.lit(0.5).alias("risk"))
    features = VectorAssembler(inputCols=["plays", "days", "silence"], outputCol="features")
    labelled = features.transform(known.withColumn("label", F.col("churned").cast("double")))
    model = LogisticRegression(regParam=0.001).fit(labelled)
    scored = model.transform(features.transform(now))
    return scored.select("userId", "churned", F.element_at(vector_to_array("probability"), -1).alias("risk"))
