"""Accounts over all event kinds: who a visitor was, how accounts move between
levels, and how many listen at once.

Repeated rows change no result of this module.  Times are read in the session's
zone, which jobs set to UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _user() -> Column:
    return F.col("userId").cast("long")


def identify_visitors(page_views: DataFrame, listens: DataFrame, logins: DataFrame) -> DataFrame:
    """Page views without a user, with the account that used the same session.

    A session that several accounts used, or none, gives no account; failed
    logins do not count.  Sessions are reduced to their smallest and largest user
    inside each task, so a busy session is not gathered anywhere.
    """
    used = [
        page_views.select("sessionId", _user().alias("user")),
        listens.select(F.col("sessionid").alias("sessionId"), _user().alias("user")),
        logins.where("success").select("sessionId", _user().alias("user")),
    ]
    sessions = reduce(DataFrame.unionByName, used).dropna().groupBy("sessionId").agg(
        F.min("user").alias("accountId"), F.max("user").alias("other")
    )
    single = sessions.where("accountId = other").drop("other")
    visits = page_views.where("userId IS NULL").select("sessionId", "ts", "page", "auth")
    return visits.join(single, "sessionId", "left")


def level_movements(*lakes: DataFrame, cancelled: str = "Cancelled") -> DataFrame:
    """For every date, the accounts by their state at the end of the date before and of the date.

    A state is the level of the account's latest event, or ``cancelled``.  Only
    changes are counted one by one; accounts that stay where they are follow
    from the running balance of each state.
    """
    parts = []
    for lake in lakes:
        auth = F.col("auth") if "auth" in lake.columns else F.lit(None)
        state = F.when(auth == cancelled, "cancelled").otherwise(F.col("level"))
        parts.append(lake.select(_user().alias("user"), "ts", state.alias("state")).dropna())
    events = reduce(DataFrame.unionByName, parts).withColumn("day", F.to_date("ts"))
    moments = events.groupBy("user", "day", "ts").agg(F.min("state").alias("after"))
    ends = moments.groupBy("user", "day").agg(F.max_by("after", "ts").alias("after"))
    before = F.lag("after", 1, "none").over(Window.partitionBy("user").orderBy("day"))
    moves = ends.withColumn("before", before).where("before <> after")
    moved = moves.groupBy("day", "before", "after").agg(F.count("*").alias("accounts"))

    # What each state gains and loses; between two such days, all its accounts stay.
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("after").alias("state"), F.col("accounts").alias("gained"), none.alias("lost")),
        F.struct(F.col("before").alias("state"), none.alias("gained"), F.col("accounts").alias("lost")),
    )
    changes = moved.select("day", F.inline(sides)).where("state <> 'none'")
    daily = changes.groupBy("state", "day").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    by_state = Window.partitionBy("state").orderBy("day")  # one row per state and date
    balance = daily.select(
        "state", "day", "gained", F.sum(F.col("gained") - F.col("lost")).over(by_state).alias("total"),
        F.date_sub(F.lead("day").over(by_state), 1).alias("until"),
    )
    until = F.coalesce("until", ends.agg(F.max("day")).scalar())
    still = balance.select("state", "day", "gained", "total", F.explode(F.sequence("day", until)).alias("date")).select(
        F.col("date").alias("day"), F.col("state").alias("before"), F.col("state").alias("after"),
        (F.col("total") - F.when(F.col("date") == F.col("day"), F.col("gained")).otherwise(0)).alias("accounts"),
    )
    return moved.unionByName(still.where("accounts > 0"))


def peak_listeners(listens: DataFrame) -> DataFrame:
    """The largest number of accounts that listened at one moment of each date, and when first.

    An account's overlapping plays are joined into one span.  Starts and ends of
    spans are then counted in two steps: inside each minute, and over the sums of
    the minutes, so that no task sorts a whole day.
    """
    length = F.round(F.col("duration") * 1_000_000).cast("long")
    finite = F.col("duration").between(0, 1e12) & (length > 0)  # false for NaN and infinity
    start = F.unix_micros("ts")
    plays = listens.where("userId IS NOT NULL AND ts IS NOT NULL").where(finite).select(
        _user().alias("user"), start.alias("start"), (start + length).alias("end")
    )
    plays = plays.groupBy("user", "start").agg(F.max("end").alias("end"))
    day_length = 86_400_000_000
    number = F.floor(F.col("start") / day_length)
    last = F.floor((F.col("end") - 1) / day_length)
    # A play across midnight becomes one piece on each date.
    daily = plays.select("user", "start", "end", F.explode(F.sequence(number, last)).alias("date")).select(
        "user", "date", F.greatest("start", F.col("date") * day_length).alias("start"),
        F.least("end", (F.col("date") + 1) * day_length).alias("end"),
    )
    own = Window.partitionBy("user", "date").orderBy("start")
    covered = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    # Each piece adds what lies beyond all earlier ones of the account.
    fresh = daily.withColumn("start", F.greatest("start", F.coalesce(covered, "start"))).where("start < end")
    steps = fresh.select("date", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))
    )))
    steps = steps.groupBy("date", "at").agg(F.sum("step").alias("step")).withColumn("minute", F.floor(F.col("at") / 60_000_000))
    minutes = steps.groupBy("date", "minute").agg(F.sum("step").alias("change"))
    carried = F.sum("change").over(Window.partitionBy("date").orderBy("minute")) - F.col("change")
    levels = steps.withColumn("inside", F.sum("step").over(Window.partitionBy("date", "minute").orderBy("at")))
    counted = levels.join(minutes.select("date", "minute", carried.alias("carried")), ["date", "minute"]).select(
        "date", "at", (F.col("carried") + F.col("inside")).alias("listeners")
    )
    best = counted.groupBy("date").agg(F.max(F.struct("listeners", (-F.col("at")).alias("at"))).alias("best"))
    return best.select(
        F.date_from_unix_date(F.col("date").cast("int")).alias("day"), F.col("best.listeners").alias("peak_listeners"),
        F.timestamp_micros(-F.col("best.at")).alias("peak_at"),
    )
