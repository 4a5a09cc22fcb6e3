"""What newly arrived listens change in the user dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.plans.models import dim_users


def user_history_changes(listens: DataFrame, cutoff: dt.datetime, arrival: str = "timestamp") -> DataFrame:
    """The dimension rows that listens arriving from ``cutoff`` on add and remove.

    ``listens`` are all listens with their ``arrival`` time.  Returns each
    distinct row of the user dimension whose number differs with and without the
    new listens, and that difference as ``copies``: a copy of the dimension
    follows by adding and removing so many.  A late listen can move, split or
    join old versions; these changes are included.

    A user's versions depend on that user's listens alone, so only users with
    new listens are modelled again.
    """
    new = F.col(arrival) >= F.lit(cutoff)
    touched = listens.where(new & F.col("userId").isNotNull()).select("userId").distinct()
    affected = listens.join(touched, "userId", "left_semi")
    before = dim_users(affected.where(~new)).withColumn("copies", F.lit(-1))
    after = dim_users(affected).withColumn("copies", F.lit(1))
    every = before.unionByName(after)
    return every.groupBy(*[c for c in every.columns if c != "copies"]).agg(F.sum("copies").alias("copies")).where("copies != 0")
