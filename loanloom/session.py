"""Helpers for Spark sessions, the cluster's shared directory and concurrent job execution."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build compiles far more generated classes than the default cache size of 100, and many are reused.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``unless_set`` contexts using each (session, setting) pair.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTINGS_LOCK = Lock()


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. The library's results don't depend on them."""
    builder = SparkSession.builder.appName("loanloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. A setting then keeps its first value until the last context exits.
    """
    with _SETTINGS_LOCK:
        acquired = [
            name
            for name in settings
            if _SETTING_REF_COUNTS[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in acquired:
            if not _SETTING_REF_COUNTS[spark, name]:
                spark.conf.set(name, settings[name])
            _SETTING_REF_COUNTS[spark, name] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in acquired:
                _SETTING_REF_COUNTS[spark, name] -= 1
                if not _SETTING_REF_COUNTS[spark, name]:
                    del _SETTING_REF_COUNTS[spark, name]
                    spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can read and write"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/loanloom/{label}-{uuid.uuid4().hex}"


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable, *args
) -> Future:
    """Run ``job`` on a pool thread that inherits the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(job), *args)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Call ``job`` on all items concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [submit(pool, spark, job, item) for item in items]
    return [future.result() for future in futures]
