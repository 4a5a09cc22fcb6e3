"""Runnable jobs on user activity, account erasure and ingest quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.erase import cancelled_accounts, erase_accounts, erasure_report
from cadence.plans import accounts, activity, ingest_audit, models
from cadence.session import run_folder, use_utc
from cadence.sources.tables import read_table

# Accounts are scored for the week that starts here.
CUTOFF = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)


def _lakes(spark: SparkSession, folder: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in ("lake_listens", "lake_page_views", "lake_auth")]


def active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active users and each day's newcomers."""
    return activity.active_users(*_lakes(spark, folder))


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits over listens, page views and logins."""
    return activity.user_sessions(*_lakes(spark, folder))


def weekly_charts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten songs of every state and week."""
    return activity.weekly_charts(_lakes(spark, folder)[0])


def related_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten artists nearest to every artist by common listeners."""
    return activity.related_artists(_lakes(spark, folder)[0])


def churn_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's risk of falling silent in the week from the cutoff."""
    return activity.churn_risk(_lakes(spark, folder)[0], CUTOFF)


def identify_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page views without a user, with the account of their session."""
    listens, page_views, logins = _lakes(spark, folder)
    return accounts.identify_visitors(page_views, listens, logins)


def level_movements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that moved between free, paying and cancelled, or stayed, by date."""
    return accounts.level_movements(*_lakes(spark, folder))


def peak_listeners_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most accounts that listened at once on each date, and when."""
    return accounts.peak_listeners(_lakes(spark, folder)[0])


def erase_cancelled_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase cancelled accounts from all lakes, and count what went and what is left.

    A second pass over the result must find nothing more to remove.
    """
    lakes = dict(zip(("listen_events", "page_view_events", "auth_events"), _lakes(spark, folder), strict=True))
    kept = erase_accounts(lakes, cancelled_accounts(lakes["page_view_events"]), run_folder(spark, "erased"))
    if not cancelled_accounts(kept["page_view_events"]).isEmpty():
        raise RuntimeError("cancelled accounts are left after their erasure")
    return erasure_report(lakes, kept)


def ingest_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, undecodable, redelivered and late messages of every topic partition."""
    use_utc(spark)
    return ingest_audit.ingest_audit(read_table(spark, folder, "topic_records"))


def dim_users_skewed_account_job(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension of listens where one account holds a third of all rows."""
    use_utc(spark)
    return models.dim_users(read_table(spark, folder, "skewed_listens"))
