"""Session helpers: a tuned local session and a shared working folder.

Jobs that store tables, cut lineage or keep streaming checkpoints need a
folder that every executor can reach.  On a cluster that is the folder named
by ``spark.checkpoint.dir``; it is read from the session and never invented.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_LOCAL_BASE: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "papergraph", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new private folder; a cluster session
    without one is an error, because a machine-local folder would not be seen
    by the executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_BASE:
        _LOCAL_BASE[key] = tempfile.mkdtemp(prefix="papergraph-")
        sc.setCheckpointDir(os.path.join(_LOCAL_BASE[key], "checkpoints"))
    return _LOCAL_BASE[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/papergraph-runs/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Operators that run pandas code on executors call this once per context;
    the package is zipped on the driver and distributed by Spark.
    """
    import zipfile

    sc = spark.sparkContext
    with _SHIPPING:  # jobs may start from several threads
        if id(sc) in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="papergraph-pkg-"), "papergraph.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, names in os.walk(pkg_dir):
                for name in names:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(out)
        _SHIPPED.add(id(sc))
