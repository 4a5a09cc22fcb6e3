"""Physical plans: no Python in decoding, no pairwise joins, no global windows."""

from __future__ import annotations

import re

from cadence.plans import activity_jobs, jobs, models
from cadence.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_has_no_pairwise_join(spark):
    plan = plan_text(jobs.fact_streams_job(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_history_windows_are_partitioned(spark):
    plan = plan_text(jobs.dim_users_job(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
    assert "Window [" in plan


def test_scans_are_pruned(spark):
    plan = plan_text(jobs.dim_users_job(spark, data_dir("sf0.001")))
    schemas = [part.split("\n", 1)[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all(s.startswith("struct<ts:timestamp,level:string,userId:bigint") for s in schemas)
    assert not any(name in s for s in schemas for name in ("artist", "song", "city", "userAgent"))


def test_building_the_fact_plan_measures_nothing(spark):
    listens, users = read_table(spark, data_dir("sf0.001"), "lake_listens"), spark.createDataFrame([], "userId long, userKey string, rowActivationDate date, rowExpirationDate date")
    spark.sparkContext.setJobGroup("planning", "no job may run")
    try:
        models.user_matches(listens, users)
        models.point_in_time_users(listens, users.selectExpr("*", "'free' AS level"))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_history_windows_are_cut_by_time_slice(spark):
    plan = plan_text(jobs.change_flags_job(spark, data_dir("sf0.1")))
    specs = re.findall(r"windowspecdefinition\(([^)]*?)(?:,\s*[a-z_]+#\d+\s+ASC|\s+ASC)", plan)
    partitioned = [s for s in specs if "_k0" in s]
    assert partitioned, "no window over the entity keys"
    # The row-level windows carry the time-slice pair (_tv, _tn) besides the
    # user's key pairs; only the summary window runs per user.
    assert any("_tv" in s and "_tn" in s for s in partitioned)


def grouped_columns(plan: str) -> list[str]:
    return re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)


def test_visits_move_no_unneeded_columns(spark):
    grouped = grouped_columns(plan_text(activity_jobs.user_sessions_job(spark, data_dir("sf0.001"))))
    assert grouped and not any("userAgent" in keys for keys in grouped)


def test_dashboard_repeats_counts_and_not_plays(spark):
    grouped = grouped_columns(plan_text(jobs.dashboard_totals_job(spark, data_dir("sf0.001"))))
    by_breakdown = [keys for keys in grouped if "breakdown" in keys]
    assert by_breakdown and not any("timestamp" in keys for keys in by_breakdown)


def test_songs_multiply_rows_after_the_other_large_joins(spark):
    # The outermost join comes first in the text.
    def keys(df) -> str:
        return " ".join(re.findall(r"Join \[.*", plan_text(df)))

    fact, wide = keys(jobs.fact_streams_job(spark, data_dir("sf0.001"))), keys(jobs.wide_streams_job(spark, data_dir("sf0.001")))
    assert fact.index("_s_title") < fact.index("_l_city") < fact.index("_u_agent")
    assert wide.index("_s_key") < wide.index("_l_key") < wide.index("_u_key")
