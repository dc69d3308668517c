"""Checkpoints and intermediate results, kept in shared storage to survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from phaseband.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory for intermediate results.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return _get_temp_dir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for output with no explicit destination."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@functools.cache
def _get_temp_dir() -> str:
    """Create one temporary directory per process and remove it on exit."""
    temp_dir = tempfile.mkdtemp(prefix="phaseband-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
