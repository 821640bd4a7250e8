"""Scratch space under ``spark.checkpoint.dir``, the folder that all executors share.

This is the only module that removes anything, and only folders whose fresh names it has made up in this application.
"""

import tempfile
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from heapq import heappop, heappush

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources.files import resolve_hadoop_path

# Session config key for how long files are retained for in-flight readers once a table no longer references them.
RETENTION_SECONDS_CONF = "spark.pricetide.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 3600

_app_scratch_folders: dict[tuple[str, str], str] = {}
_app_scratch_folders_lock = threading.Lock()
_removable: set[str] = set()
_pending_removals: list[tuple[float, str]] = []
_pending_removals_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing ``step_scratch`` exits."""
    return f"{_step_folder.get() or _get_app_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_owned_path(parent: str, prefix: str) -> str:
    """Return a unique path registered as owned by this application, so that ``remove_if_owned`` may remove it."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _removable.add(path)
    return path


def rename_owned_folder(spark: SparkSession, folder: str, target: str) -> bool:
    """Rename a folder from ``new_owned_path``, unless ``target`` exists or a concurrent job creates it first."""
    fs, source = resolve_hadoop_path(spark, folder)
    destination = resolve_hadoop_path(spark, target)[1]
    if (
        folder not in _removable
        or fs.exists(destination)
        or not fs.rename(source, destination)
    ):
        return False
    _removable.discard(folder)
    # If the target was created concurrently, the rename moves the source folder inside it.
    nested_path = f"{target}/{source.getName()}"
    lost_race = fs.exists(resolve_hadoop_path(spark, nested_path)[1])
    _removable.add(nested_path if lost_race else target)
    if lost_race:
        remove_if_owned(spark, nested_path)
    return not lost_race


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Remove a folder if it or one of its ancestors came from ``new_owned_path`` in this application."""
    if _is_owned(path):
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _removable.discard(path)


def schedule_removal(spark: SparkSession, paths: Iterable[str]) -> None:
    """Defer ``remove_if_owned`` by the retention period so readers can finish. Each call removes expired paths."""
    now, expired_paths = time.monotonic(), []
    expires_at = now + float(
        spark.conf.get(RETENTION_SECONDS_CONF, str(DEFAULT_RETENTION_SECONDS))
    )
    with _pending_removals_lock:
        for path in filter(_is_owned, paths):
            heappush(_pending_removals, (expires_at, path))
        while _pending_removals and _pending_removals[0][0] <= now:
            expired_paths.append(heappop(_pending_removals)[1])
    for path in expired_paths:
        remove_if_owned(spark, path)


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write rows to scratch space and read them back, using ``reader_session`` if given.

    This computes them once, truncates their lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return (reader_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def step_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch files on exit, even on failure, so long-running jobs do not accumulate them."""
    folder = new_owned_path(
        _step_folder.get() or _get_app_scratch_folder(spark), "step"
    )
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        remove_if_owned(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_owned(path: str) -> bool:
    return path in _removable or ("/" in path and _is_owned(path.rpartition("/")[0]))


def _get_app_scratch_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    with _app_scratch_folders_lock:
        if cache_key not in _app_scratch_folders:
            folder = f"{scratch_root}/pricetide-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _app_scratch_folders[cache_key] = folder
        return _app_scratch_folders[cache_key]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-"))
    return sc.getCheckpointDir()
