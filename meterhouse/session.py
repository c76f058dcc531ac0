"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MeterhouseError
from meterhouse.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size: each batch sent to Python has several copies held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}
# Each task writes to only a few month partitions, so it can keep a writer open for each and skip
# the sort.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# None of these settings affect query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **PARTITIONED_WRITE_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Store = Callable[[DataFrame], DataFrame]

_settings_lock = threading.Lock()
_setting_ref_counts = weakref.WeakKeyDictionary()
_PACKAGE_DIR = Path(__file__).resolve().parent
_package_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("meterhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets one that goes with the process.
    """
    sc = spark.sparkContext
    with _settings_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder and not sc.master.startswith("local"):
            raise MeterhouseError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
            )
        if not folder:
            folder = tempfile.mkdtemp(prefix="meterhouse-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared folder and return its path."""
    folder = Folder(spark, new_scratch_path(spark, "file"))
    folder.create_bytes(name, content)
    return folder / name


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was already distributed as an archive."""
    with _ship_lock:
        if spark.sparkContext in _package_shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        spark.sparkContext.addPyFile(
            write_shared_file(spark, "meterhouse-code.zip", buffer.getvalue())
        )
        _package_shipped_to.add(spark.sparkContext)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    Prefer this to :func:`materialize` for large DataFrames: Parquet is smaller and allows pruning.
    """
    return _as_table(frame, new_scratch_path(frame.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize_as_table` whose tables are deleted on context exit.

    Each table's shuffle files are cleaned up once it is written, so a multi-step job needs disk
    space only for its largest step rather than for all steps combined.
    """

    def write_scratch_table(frame: DataFrame) -> DataFrame:
        with default_settings(spark, _SCRATCH_SETTINGS):
            return _as_table(frame, f"{folder}/{uuid.uuid4().hex}")

    with Folder(spark, get_shared_folder(spark)).temporary_subfolder(
        "scratch"
    ) as folder:
        yield write_scratch_table


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the session has not set explicitly.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _settings_lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _settings_lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def _as_table(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
