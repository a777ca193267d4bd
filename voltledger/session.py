"""Session helpers: a sensible local session and the shared work folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORK_SUBDIR = "voltledger"
# Work folders made for local sessions that name none, per application.
_LOCAL_ROOTS: dict[str, str] = {}
# Run folders made inside the innermost ``temporary_runs`` block of this thread.
_RUNS: ContextVar[list[str] | None] = ContextVar("voltledger_runs", default=None)


def local_session(app_name: str = "voltledger", cores: int = 8) -> SparkSession:
    """A local session configured like the cluster profile: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write intermediate tables, stores and checkpoints to.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh temporary folder of its own; on a
    cluster an unset folder is an error, since executors cannot share local disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        context = None
    if not configured and context is not None:
        configured = context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/" + WORK_SUBDIR
    master = context.master if context is not None else ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = context.applicationId
    if app not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="voltledger-")
        context.setCheckpointDir(os.path.join(folder, "rdd"))
        _LOCAL_ROOTS[app] = folder + "/" + WORK_SUBDIR
    return _LOCAL_ROOTS[app]


def _fresh(spark: SparkSession, kind: str, name: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{kind}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for the intermediate results of one run of ``job``."""
    path = _fresh(spark, "runs", job)
    made = _RUNS.get()
    if made is not None:
        made.append(path)
    return path


def new_store_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for a table that outlasts the run that makes it."""
    return _fresh(spark, "stores", name)


@contextmanager
def temporary_runs(spark: SparkSession) -> Iterator[None]:
    """Removes the run folders made inside the block when it ends, also after a failure.

    What the block returns must not read from them any more: write it elsewhere first.
    """
    made: list[str] = []
    token = _RUNS.set(made)
    try:
        yield
    finally:
        _RUNS.reset(token)
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
