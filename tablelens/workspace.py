"""Utilities for scratch space on shared storage and for running Spark actions concurrently."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablelens.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# File listing for each micro-batch of a file stream uses one task per file, capped by this setting.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_CONCURRENT_ACTIONS = 6

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    root = get_shared_folder(spark).rstrip("/")
    return f"{root}/tablelens-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, which truncates lineage and survives executor loss."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, int | str | None]
) -> SparkSession:
    """Clone the session with config overrides that don't affect the original. None values are ignored."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in overrides.items():
        if value is not None:
            session.conf.set(name, value)
    return session


def get_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Scale the task count with the row count, up to the session's parallelism, for work Spark can't size by bytes."""
    max_tasks = max(
        int(spark.conf.get(PARTITIONS_SETTING)), spark.sparkContext.defaultParallelism
    )
    return min(rows // rows_per_task + 1, max_tasks)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently. A failure is raised only after the others have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for name, source in _iter_module_sources(files(__package__), __package__):
                zip_file.writestr(name, source)
        path = f"{new_scratch_path(spark, 'package')}.zip"
        fs = FileSystem(spark, path)
        fs.write_new(path, archive.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
        _shipped_contexts.add(spark.sparkContext)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
