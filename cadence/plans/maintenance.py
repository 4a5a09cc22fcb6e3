"""Table maintenance: small-file compaction and snapshot retention.

Compaction rewrites a partitioned table into a new location with fewer,
larger files per partition, which then takes the table's name; rows never
change.  Retention works on a table of snapshot commits and a listing of
the files each snapshot references: it marks which snapshots expire and
lists the files only expired snapshots reference.  Nothing is deleted.
For Iceberg tables the same decisions are what ``rewrite_data_files`` and
``expire_snapshots`` carry out.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import remove_folder, run_folder, time_limit
from cadence.sources.tables import file_inventory

AS_OF = dt.datetime(2024, 4, 4, 0, 0, 0)
MAX_AGE = dt.timedelta(days=7)
RETAIN_LAST = 1
TARGET_FILE_BYTES = 128 * 1024 * 1024
TASK_BYTES = 16 * 1024 * 1024
TASK_ROWS = 500_000
STEP_LIMIT_SECONDS = 3600


# ------------------------------------------------------------------ retention


def expired_snapshots(
    snapshots: DataFrame,
    as_of: dt.datetime = AS_OF,
    max_age: dt.timedelta = MAX_AGE,
    retain_last: int = RETAIN_LAST,
) -> DataFrame:
    """Mark each snapshot expired or kept.

    Expired: committed strictly before ``as_of - max_age`` (UTC) and not
    among the ``retain_last`` newest of its table, where a snapshot is among
    them when fewer than ``retain_last`` snapshots of the table are strictly
    newer (so ties at an instant are kept together).  Tables are
    independent.

    The newest snapshots are found in two steps so that no table's history
    sits in one task: first the candidates within each (table, day), then
    the newest among the few candidates of each table.
    """
    cutoff = F.lit((as_of - max_age).isoformat(sep=" ")).cast("timestamp")
    newest_first = F.col("committed_at").desc()
    per_day = Window.partitionBy("table_name", F.to_date("committed_at")).orderBy(newest_first)
    candidates = (
        snapshots.select("snapshot_id", "table_name", "committed_at")
        .withColumn("_day_rank", F.rank().over(per_day))
        .where(F.col("_day_rank") <= retain_last)
    )
    per_table = Window.partitionBy("table_name").orderBy(newest_first)
    retained = (
        candidates.withColumn("_rank", F.rank().over(per_table))
        .where(F.col("_rank") <= retain_last)
        .select("snapshot_id", F.lit(True).alias("_retained"))
    )
    marked = snapshots.join(retained, "snapshot_id", "left")
    expired = (F.col("committed_at") < cutoff) & F.col("_retained").isNull()
    return marked.select("snapshot_id", "table_name", "committed_at", expired.alias("expired"))


def reclaimable_files(status: DataFrame, files: DataFrame) -> DataFrame:
    """Files referenced by expired snapshots of a table and by none of its
    kept snapshots, with size and record count from the listing."""
    marks = status.select("snapshot_id", "table_name", "expired")
    refs = files.join(marks, "snapshot_id")
    per_file = refs.groupBy("table_name", "file_path").agg(
        F.bool_and("expired").alias("_only_expired"),
        F.max("file_size").alias("file_size"),
        F.max("record_count").alias("record_count"),
    )
    return per_file.where("_only_expired").select("table_name", "file_path", "file_size", "record_count")


def retention_summary(status: DataFrame, reclaimable: DataFrame) -> DataFrame:
    """Per table: snapshots kept and expired, files freed and their bytes."""
    counts = status.groupBy("table_name").agg(
        F.sum(F.when(F.col("expired"), 0).otherwise(1)).cast("long").alias("kept"),
        F.sum(F.when(F.col("expired"), 1).otherwise(0)).cast("long").alias("expired"),
    )
    freed = reclaimable.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("freed_files"), F.sum("file_size").alias("freed_bytes")
    )
    return counts.join(freed, "table_name", "left").select(
        "table_name", "kept", "expired",
        F.coalesce("freed_files", F.lit(0)).cast("long").alias("freed_files"),
        F.coalesce("freed_bytes", F.lit(0)).cast("long").alias("freed_bytes"),
    )


# ------------------------------------------------------------------ compaction


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"{table} has no location")
    return rows[0]["data_type"]


def _writers_of(spark: SparkSession, location: str) -> list[str]:
    busy = []
    for q in spark.streams.active:
        progress = q.lastProgress or {}
        sink = (progress.get("sink") or {}).get("description", "")
        if location.rstrip("/") in sink:
            busy.append(q.name or str(q.id))
    return busy


def partition_file_stats(spark: SparkSession, location: str, partition_cols: Sequence[str]) -> DataFrame:
    """Files and bytes per partition, from the file listing (contents unread)."""
    inventory = file_inventory(spark, location)
    return inventory.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def _listing(spark: SparkSession, location: str) -> tuple:
    """The bytes of the data files under a location, and a digest of them: paths, sizes and times."""
    files = file_inventory(spark, location)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
    return tuple(files.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*"), digest).first())


def writing_tasks(spark: SparkSession, table_bytes: int, table_rows: int = 0) -> int:
    """How many tasks should write a table of so many bytes and rows.

    The number follows the table's size, not the session's number of shuffle
    partitions, so a task gathers no more rows of a larger table.  Bytes alone
    would not do: files of rows that resemble each other are many times smaller
    than the rows that a task receives.
    """
    sized = max(math.ceil(table_bytes / TASK_BYTES), math.ceil(table_rows / TASK_ROWS))
    return max(spark.sparkContext.defaultParallelism, sized)


def compact_table(
    spark: SparkSession,
    table: str,
    partition_cols: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    new_location: str | None = None,
) -> str:
    """Rewrite ``table`` with fewer, larger files per partition, and give the
    copy the table's name.  Returns the copy's location.  The old files stay,
    as a table named ``<table>_replaced_<tag>``.

    Each partition gets ``min(files, ceil(bytes / target_file_bytes))``
    output files, so no partition ends with more files than before.  Rows
    are assigned to files by a hash of the row and its input split, so a
    retried task writes the same rows.  Refuses while a streaming query in
    this session writes to the table.  Writers elsewhere are noticed by their
    files: if the listing changes during the rewrite, the copy is dropped, the
    table stays as it is, and an error says so.
    """
    location = table_location(spark, table)
    busy = _writers_of(spark, location)
    if busy:
        raise RuntimeError(f"{table} is being written by {busy}; compact after they stop")
    target = new_location or f"{location.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"

    listed = _listing(spark, location)
    stats = partition_file_stats(spark, location, partition_cols)
    slots = stats.select(
        *[F.col(c).alias(f"_p_{c}") for c in partition_cols],
        F.greatest(
            F.lit(1),
            F.least(F.col("files"), F.ceil(F.col("bytes") / F.lit(float(target_file_bytes)))),
        ).cast("int").alias("_files"),
    )
    data = spark.table(table)
    cond = None
    for c in partition_cols:
        part = data[c].eqNullSafe(F.col(f"_p_{c}"))
        cond = part if cond is None else cond & part
    # One row per partition folder: sent to the rows, which are then moved only once.
    sized = data.join(F.broadcast(slots), cond, "left")
    # The file of a row: a hash of the row and of the input split it was read
    # from.  Deterministic, so a retried task writes the same rows, and
    # identical rows from different splits spread over the partition's files,
    # so a group of copies cannot pile up in one task.
    row_hash = F.xxhash64(F.spark_partition_id(), *[data[c] for c in data.columns])
    slot = F.pmod(row_hash, F.coalesce(F.col("_files"), F.lit(1)))
    tasks = writing_tasks(spark, listed[0], data.count())
    laid_out = sized.withColumn("_slot", slot).repartition(tasks, *partition_cols, "_slot")
    # The catalog keeps a location for every partition, so the copy becomes a
    # table of its own and takes over the name.
    tag = uuid.uuid4().hex[:8]
    copy, old = f"{table}_compacted_{tag}", f"{table}_replaced_{tag}"
    laid_out.select(*data.columns).write.partitionBy(*partition_cols).option("path", target).saveAsTable(copy)
    if _listing(spark, location) != listed:
        spark.sql(f"DROP TABLE {copy}")
        remove_folder(spark, target)
        raise RuntimeError(f"{table} was written to during its compaction; it is unchanged, run again")
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {copy} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
        raise
    return target


def iceberg_maintenance_calls(table: str, as_of: dt.datetime, max_age: dt.timedelta = MAX_AGE, retain_last: int = RETAIN_LAST) -> list[str]:
    """The statements that compact an Iceberg table and then expire its old snapshots.

    ``table`` is ``catalog.namespace.name``; run the statements in order with ``spark.sql``.
    """
    catalog, name = table.split(".", 1)
    before = (as_of - max_age).isoformat(sep=" ")
    return [
        f"CALL {catalog}.system.rewrite_data_files(table => '{name}')",
        f"CALL {catalog}.system.expire_snapshots(table => '{name}', older_than => TIMESTAMP '{before}', retain_last => {retain_last})",
    ]


def maintain_table(
    spark: SparkSession,
    table: str,
    partition_cols: Sequence[str],
    snapshots: DataFrame,
    files: DataFrame,
    as_of: dt.datetime = AS_OF,
    limit_seconds: float = STEP_LIMIT_SECONDS,
) -> DataFrame:
    """Compact a table, then decide which snapshots expire; each step is cancelled at the limit.

    Returns the retention summary per table, computed within its limit.
    """
    with time_limit(spark, limit_seconds, "compact"):
        compact_table(spark, table, partition_cols)
    with time_limit(spark, limit_seconds, "expire"):
        status = expired_snapshots(snapshots, as_of)
        path = run_folder(spark, "retention")
        retention_summary(status, reclaimable_files(status, files)).write.parquet(path)
    return spark.read.parquet(path)
