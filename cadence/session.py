"""Session helpers: UTC time, the shared work folder, run locks and time limits.

Jobs that write intermediate tables, checkpoints or staging data put them
under the folder named by ``spark.checkpoint.dir``, which a cluster points
at shared storage.  Only a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import contextlib
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
import datetime as dt
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Evaluate times in UTC, the zone of the lake partitions and staging."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh folder is created and set; on a cluster an unset
    value is an error, since a machine-local folder is not visible to the
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cadence jobs")
    root = tempfile.mkdtemp(prefix="cadence-work-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


#: Folders named inside the innermost ``temporary_folders`` block.
_named: ContextVar[list[str] | None] = ContextVar("named", default=None)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if (named := _named.get()) is not None:
        named.append(path)
    return path


@contextlib.contextmanager
def temporary_folders(spark: SparkSession):
    """Remove at the end of the block all run folders that were named inside it.

    Jobs leave their intermediate tables in place, since the DataFrame they return
    still reads them. Write that result inside the block, to a path of your own.
    """
    token = _named.set([])
    try:
        yield
    finally:
        for path in _named.get():
            remove_folder(spark, path)
        _named.reset(token)


def namespace_name(job: str) -> str:
    """A unique catalog namespace name for one run of a job."""
    return f"{job}_{uuid.uuid4().hex[:10]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the session's file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file that must not exist yet."""
    fs, p = _fs_path(spark, path)
    if not fs.createNewFile(p):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


@contextlib.contextmanager
def exclusive_run(spark: SparkSession, lock_path: str):
    """Hold a lock file so that only one run of a job proceeds at a time.

    The lock is created atomically on the shared file system and removed on
    exit; a second run that finds it raises instead of waiting.  The error
    names the lock's owner and start, so that an operator can tell a running
    job from a crashed one, whose lock has to be removed by hand.
    """
    fs, p = _fs_path(spark, lock_path)
    if not fs.createNewFile(p):
        held = fs.getFileStatus(p)
        since = dt.datetime.fromtimestamp(held.getModificationTime() / 1000, dt.timezone.utc)
        raise RuntimeError(f"another run holds {lock_path}: started by {held.getOwner()} at {since:%Y-%m-%d %H:%M:%S} UTC")
    try:
        yield
    finally:
        fs.delete(p, False)


@contextlib.contextmanager
def time_limit(spark: SparkSession, seconds: float, label: str):
    """Cancel the Spark jobs started inside the block after ``seconds``."""
    sc = spark.sparkContext
    group = f"{label}-{uuid.uuid4().hex[:8]}"
    sc.setJobGroup(group, f"{label} (limit {seconds:.0f} s)", interruptOnCancel=True)
    timer = threading.Timer(seconds, sc.cancelJobGroup, args=(group,))
    timer.daemon = True
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)


def run_concurrently(tasks: dict, threads: int = 4) -> dict:
    """Run independent callables as concurrent Spark jobs; return their results.

    Each callable is submitted from its own thread, so Spark schedules the
    jobs side by side; the first failure is raised after all have finished.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def ensure_namespace(spark: SparkSession, table_or_namespace: str, is_table: bool = True) -> None:
    """Create the catalog namespace of a table if absent, located in the work
    root rather than in the session's default warehouse folder."""
    if is_table:
        if "." not in table_or_namespace:
            return
        namespace = table_or_namespace.rsplit(".", 1)[0]
    else:
        namespace = table_or_namespace
    location = f"{work_root(spark)}/namespaces/{namespace}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the work root; return the root."""
    root = work_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root
