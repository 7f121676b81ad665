"""Helpers for Spark session configuration, shared scratch storage and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings do not affect results; they only improve performance and reduce console output.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to (reference count, original value).
_active_overrides: dict[tuple[JavaObject, str], tuple[int, str]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("subtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If contexts overlap, the last to exit restores it."""
    key = (spark._jsparkSession, name)
    with _settings_lock:
        ref_count, original_value = _active_overrides.get(key) or (
            0,
            spark.conf.get(name),
        )
        spark.conf.set(name, value)
        _active_overrides[key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_value = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = (ref_count - 1, original_value)
            else:
                spark.conf.set(name, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which tends to be high after joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a URI, using the session's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs in a single process may leave that unset. It gets a temporary folder,
    which is removed when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = Path(tempfile.mkdtemp(prefix="subtally-")).as_uri()
        _delete_on_exit(spark, temp_dir)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/subtally/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a new scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual size of the result. The directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    rows.write.parquet(scratch_path, mode="errorifexists")
    _delete_on_exit(spark, scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent actions concurrently, so that small jobs do not leave the cluster idle.

    If an action fails, those that have not started yet are skipped.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], Result]) -> Result | None:
        try:
            return None if failed.is_set() else action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), fn)
            for fn in actions
        ]
        return [future.result() for future in futures]


def _delete_on_exit(spark: SparkSession, uri: str) -> None:
    fs, path = resolve_hadoop_path(spark, uri)
    fs.deleteOnExit(path)
