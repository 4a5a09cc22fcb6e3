"""Erasing accounts from lakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = ("month", "day", "hour")


def cancelled_accounts(page_views: DataFrame) -> DataFrame:
    """The ids of accounts with a page view in the state ``Cancelled``."""
    return page_views.where("auth = 'Cancelled' AND userId IS NOT NULL").select("userId").distinct()


def erase_accounts(lakes: dict[str, DataFrame], accounts: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write each lake without the rows of ``accounts`` under ``path`` and read it back.

    Rows without a userId stay.  The files are laid out by month, day and
    hour; a busy hour is split over several tasks and files.
    """
    kept = {}
    for name, lake in lakes.items():
        rows = lake.join(accounts, "userId", "left_anti").select(lake.columns)
        rows.hint("rebalance", *PARTITION).write.partitionBy(*PARTITION).parquet(f"{path}/{name}")
        kept[name] = lake.sparkSession.read.schema(lake.schema).parquet(f"{path}/{name}").select(lake.columns)
    return kept


def erasure_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows removed from and kept in every partition that the lakes held before."""
    report = None
    for name in before:
        for lake, removed, kept in ((before[name], 1, 0), (after[name], -1, 1)):
            counts = lake.groupBy(*PARTITION).agg(F.count("*").alias("n"))
            part = counts.select(
                F.lit(name).alias("dataset"), *PARTITION,
                (F.col("n") * removed).alias("removed"), (F.col("n") * kept).alias("kept"),
            )
            report = part if report is None else report.unionByName(part)
    return report.groupBy("dataset", *PARTITION).agg(F.sum("removed").alias("removed"), F.sum("kept").alias("kept"))
