"""Type-2 history of a tracked attribute from an event log.

The history is built in four steps:

1. distinct entity states ``(partition columns, extras, tracked, ts)``,
   deduplicated after the shuffle that cuts them into time slices;
2. ``change_flags``: 1 where the tracked value differs from the previous
   state in time (the first state compares with ``'NA'``; a NULL value, and
   the state after it, never count as a change);
3. ``run_ids``: the running total of the flags numbers the runs of equal
   values (gaps and islands);
4. ``scd2_history``: one version per run and extras, valid from the day of
   its first state until the next version starts.

Skew.  One entity may hold a large share of all events, so no step puts a
whole busy entity into one task.  Steps 2 and 3 are a prefix scan in two
levels: the states of busy entities are cut into time slices, flags and running totals are
computed inside each slice, and a much smaller pass over per-slice
summaries carries the previous value and the run offset across slices.
Entities that stay whole need no summary, so their states are scanned once.
Step 4 works on runs, keyed by (entity, run), and uses the fact that run
numbers are consecutive: a version's successor is the first group of the
next run, which is also shown to the run before instead of ordering all of
an entity's runs in one window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


OPEN_END = "9999-12-31"
#: An entity with more than this share of all states is cut into slices of about a quarter of it,
#: but none with fewer states than the least.
SHARE, LEAST_STATES = 0.001, 5000
#: The slice of a cut entity's states without a time, which come last.
TIMELESS = 2**62


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _order(ts: str, extras: Sequence[str], tracked: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in (ts, *extras, tracked)]


def _grain(grain: str, ts: str):
    """Column names, first-state aggregate and open end of a version grain.

    ``ts`` is a zone-less time.  Its minimum is taken over microseconds since
    the epoch (a fixed-width buffer that hash aggregation supports, and no
    time zone involved) and turned back into a time.
    """
    micros = F.min(F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts)))
    earliest = F.timestamp_add("MICROSECOND", micros, _epoch())
    if grain == "day":
        return "rowActivationDate", "rowExpirationDate", F.to_date(earliest), F.lit(OPEN_END).cast("date")
    if grain == "timestamp":
        return (
            "rowActivationTime",
            "rowExpirationTime",
            earliest,
            F.lit(OPEN_END + " 00:00:00").cast("timestamp_ntz"),
        )
    raise ValueError(f"unknown grain {grain!r}")


def null_safe_keys(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str], list[Column]]:
    """Replace nullable key columns by non-null (value, is-NULL) column pairs.

    Equality on the pairs is NULL-safe equality on the originals, so the
    pairs serve as plain partitioning, grouping and join keys.  Returns the
    frame, the key column names and expressions restoring the originals.
    """
    keys, restore, pairs = [], [], []
    for i, c in enumerate(cols):
        typ = df.schema[c].dataType
        filler = F.lit("") if isinstance(typ, StringType) else F.lit(0).cast(typ)
        value, flag = f"_k{i}", f"_n{i}"
        pairs += [F.coalesce(F.col(c), filler).alias(value), F.col(c).isNull().alias(flag)]
        keys += [value, flag]
        restore.append(F.when(F.col(flag), F.lit(None).cast(typ)).otherwise(F.col(value)).alias(c))
    rest = [F.col(c) for c in df.columns if c not in cols]
    return df.select(*rest, *pairs), keys, restore


def _slice(keyed: DataFrame, entity: Sequence[str], ts: str, share: float, least: int) -> Column:
    """The number of a state's time slice within its entity; NULL for entities that stay whole.

    Counts the states of every entity first.  At most ``1 / share`` entities
    have that share, so what the caller gets is small at any input size.
    """
    micros = F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts))
    who = F.xxhash64(*entity)  # two entities of one hash would merely share their slices' width
    most = max(least, keyed.count() * share)
    sizes = keyed.select(who.alias("who"), micros.alias("t")).groupBy("who").agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high"))
    spans = []
    for busy in sizes.where((F.col("n") > most) & F.col("low").isNotNull()).collect():
        width = (busy.high - busy.low) // math.ceil(4 * busy.n / most) + 1
        spans += [F.lit(busy.who), F.struct(F.lit(busy.low).alias("low"), F.lit(width).alias("width"))]
    if not spans:
        return F.lit(None).cast("long")
    span = F.try_element_at(F.create_map(*spans), who)
    return F.when(span.isNotNull(), F.coalesce(F.floor((micros - span["low"]) / span["width"]), F.lit(TIMELESS)))


def change_runs(
    states: DataFrame,
    partition_cols: Sequence[str],
    extras: Sequence[str],
    tracked: str,
    ts: str,
    share: float = SHARE,
    least_states: int = LEAST_STATES,
    first_default: str = "NA",
) -> DataFrame:
    """Distinct states of ``(partition_cols, extras, tracked, ts)`` with
    ``changed`` (int 0/1) and ``run`` (bigint).

    Repeated rows of ``states`` count once.  Within a partition (NULLs
    equal) the order is ``ts``, then the extras, then the tracked value,
    NULLs last; that order is total, so the result is deterministic.

    An entity with more than ``share`` of all states (and ``least_states``) is
    cut into equal spans of time, so many that each holds about a quarter of
    that on average.  This bounds the work of one task whatever an entity's
    size; other entities stay whole.
    """
    order = _order(ts, extras, tracked)
    level = F.col(tracked)

    base = states.select(*partition_cols, *extras, tracked, ts)
    keyed, entity, restore = null_safe_keys(base, partition_cols)
    number = _slice(keyed, entity, ts, share, least_states)
    keyed = keyed.select(
        *entity, *extras, tracked, ts, F.coalesce(number, F.lit(0)).alias("_tv"), number.isNull().alias("_tn")
    )
    slice_keys = [*entity, "_tv", "_tn"]

    # Copies collapse before the shuffle.
    sliced = keyed.distinct()
    in_slice = Window.partitionBy(*slice_keys).orderBy(*order)
    prev = F.lag(level).over(in_slice)
    rn = F.row_number().over(in_slice)
    # Whether the first state of a slice is a change depends on the slice before.
    opening = F.when(F.col("_tn") & (F.lit(first_default) != level), 1).otherwise(0)
    local = F.when(rn == 1, opening).otherwise(F.when(prev != level, 1).otherwise(0))
    rows = sliced.withColumns({"_rn": rn, "_local": local}).withColumn(
        "_local_run", F.sum("_local").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    # One summary row per slice of the entities that are cut, read off the first
    # row of the sorted slice: its first and last value and the changes inside it.
    whole = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = (
        rows.where(~F.col("_tn"))
        .withColumns({"_last": F.last(level).over(whole), "_inner": F.sum("_local").over(whole)})
        .where(F.col("_rn") == 1)
        .select(*slice_keys, level.alias("_first"), "_last", "_inner")
    )
    across = Window.partitionBy(*entity).orderBy("_tv")
    first_flag = F.when(
        F.row_number().over(across) == 1,
        F.when(F.lit(first_default) != F.col("_first"), 1).otherwise(0),
    ).otherwise(F.when(F.lag("_last").over(across) != F.col("_first"), 1).otherwise(0))
    carried = (
        summary.withColumn("_first_changed", first_flag)
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_changed") + F.col("_inner")).over(
                    across.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*slice_keys, "_first_changed", "_offset")
    )

    # Few rows at any input size: see ``_slice``.
    return rows.join(F.broadcast(carried), slice_keys, "left").select(
        *restore,
        *extras,
        tracked,
        ts,
        F.coalesce(F.when(F.col("_rn") == 1, F.col("_first_changed")), F.col("_local")).cast("int").alias("changed"),
        (F.coalesce(F.col("_offset") + F.col("_first_changed"), F.lit(0)) + F.col("_local_run")).cast("long").alias("run"),
    )


def scd2_versions(
    runs: DataFrame,
    partition_cols: Sequence[str],
    extras: Sequence[str],
    tracked: str,
    ts: str,
    grain: str = "day",
) -> DataFrame:
    """One version per (partition, extras, tracked, run) with validity bounds.

    ``grain='day'``: ``rowActivationDate`` is the date of the run's first
    state and ``rowExpirationDate`` the next version's activation, else
    9999-12-31.  ``grain='timestamp'``: the same with the first state's
    time, as ``rowActivationTime`` / ``rowExpirationTime``.  Versions are
    ordered by run, then extras and tracked value NULLs last; the versions
    of the partition's last run are current.
    """
    start, end, first, open_end = _grain(grain, ts)
    keyed, entity, restore = null_safe_keys(runs.select(*partition_cols, *extras, tracked, ts, "run"), partition_cols)
    groups = keyed.groupBy(*entity, *extras, tracked, "run").agg(first.alias(start))
    # Every group also stands behind the groups of the run before its own: the
    # row that follows a version is then its successor, in this run or the next.
    shown = groups.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("run", F.col("run") - F.col("_later"))
    run = Window.partitionBy(*entity, "run")
    in_run = run.orderBy("_later", *[F.col(c).asc_nulls_last() for c in (*extras, tracked)])
    versions = shown.withColumns(
        {
            "_next": F.lead(start).over(in_run),
            "_has_next": F.lead("_later").over(in_run).isNotNull(),
            "_has_next_run": F.max("_later").over(run) == 1,
        }
    )
    return versions.where(F.col("_later") == 0).select(
        *restore,
        tracked,
        *extras,
        F.col(start),
        F.when(F.col("_has_next"), F.col("_next")).otherwise(open_end).alias(end),
        F.when(F.col("_has_next_run"), 0).otherwise(1).alias("currentRow"),
    )


def open_versions(
    events: DataFrame,
    group_cols: Sequence[str],
    ts: str,
    grain: str = "day",
) -> DataFrame:
    """One open, current version per distinct ``group_cols`` (NULLs as values).

    Active from the first event (its date for ``grain='day'``) to
    9999-12-31.  Used for accounts whose attribute is not versioned.
    """
    start, end, first, open_end = _grain(grain, ts)
    return events.groupBy(*group_cols).agg(first.alias(start)).select(
        *group_cols, start, open_end.alias(end), F.lit(1).alias("currentRow")
    )
