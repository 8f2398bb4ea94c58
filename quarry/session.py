"""Session construction and the shared work folder.

Jobs that write (result folders, keyed tables, stream checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir``. On a local
master with no such setting, a fresh temporary folder is used instead; on a cluster
the setting is required, because a machine-local folder would not survive the loss
of an executor or be visible to other nodes.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(
    master: str | None = "local[*]",
    app_name: str = "quarry",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    ANSI mode stays on; every parse of raw text goes through ``try_cast``-style
    checks so bad input never fails a task. Adaptive execution coalesces small
    shuffle partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for everything the jobs write.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set with
    ``SparkContext.setCheckpointDir``). Only a local master may fall back to a
    temporary folder, created once per session.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for outputs and checkpoints"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the work root, unique to this run of ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/quarry/{name}/{stamp}-{uuid.uuid4().hex[:12]}"
