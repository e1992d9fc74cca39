"""Where jobs keep the tables they write and their checkpoints.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a job never
overwrites or deletes what another run wrote.
"""

from __future__ import annotations

import threading
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_writing: dict = {"now": 0, "before": None}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "their tables and checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tillwise/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one table inside a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


@contextmanager
def _shuffle_files_removed(spark: SparkSession):
    """Let Spark remove the shuffle files of each query as it ends.

    The setting belongs to the session, so the last of several threads puts the
    earlier value back.
    """
    with _lock:
        if _writing["now"] == 0:
            _writing["before"] = spark.conf.get(_CLEANUP, "false")
            spark.conf.set(_CLEANUP, "true")
        _writing["now"] += 1
    try:
        yield
    finally:
        with _lock:
            _writing["now"] -= 1
            if _writing["now"] == 0:
                spark.conf.set(_CLEANUP, _writing["before"])


def materialize(df, name: str = "stage"):
    """Write ``df`` once to a fresh folder under the shared folder and read
    it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (a reliable checkpoint of an unpersisted frame computes it twice),
    and a lost executor only means re-reading files. The written rows replace
    the shuffle files, which are removed at once.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'stages')}-{name}"
    with _shuffle_files_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
