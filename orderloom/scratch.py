"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Folder, TemporaryFolder

COMPRESSION = "zstd"

_SETUP_LOCK = threading.Lock()
_SCOPED_TEMP_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            Folder(spark, configured_dir).location
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, using the ``reader`` session if given.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics, so it
    is broadcast only if it really is small.
    """
    spark = reader or rows.sparkSession
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    _SCOPED_TEMP_FOLDERS.get([]).append(folder)
    path = f"{folder.location}/rows"
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that long-running streams do not accumulate them."""
    temp_folders: list[TemporaryFolder] = []
    token = _SCOPED_TEMP_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _SCOPED_TEMP_FOLDERS.reset(token)
        for folder in temp_folders:
            folder.remove()
