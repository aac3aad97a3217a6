"""Session-level settings: where jobs keep checkpoints and stored tables.

Checkpoints, stored tables, model files and streaming progress live under
the shared folder the cluster names in ``spark.checkpoint.dir``, so a job
restarted in a new session finds its earlier output and progress.  The
optional runtime setting ``tripcast.output.dir`` moves the stored tables
elsewhere (for example a fresh folder per benchmark run).  Only a local
session without any checkpoint folder gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "tripcast.output.dir"
_LOCAL_FALLBACK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of this session (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tripcast-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def store_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table or artefact: below ``tripcast.output.dir`` if set,
    else below the session's checkpoint folder."""
    root = work_dir(spark)
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or os.path.join(root, "tripcast")
    return os.path.join(base, *parts)


def session_builder(app_name: str = "tripcast", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; Arrow moves data to the
    pandas functions in batches.  Cluster-specific sizes (executor memory,
    ``spark.sql.shuffle.partitions`` of about input bytes / 128 MB,
    ``spark.checkpoint.dir`` on shared storage) are left to the caller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.parquet.filterPushdown", "true")
        .config("spark.ui.enabled", "false")
    )



_SHIPPED_APPS: set[str] = set()


def python_workers_can_import(spark: SparkSession) -> None:
    """In a local session, make sure Python workers can import ``tripcast``.

    Local workers inherit the driver's start folder and ``PYTHONPATH`` but not
    its ``sys.path``; when neither holds the package, it is zipped once per
    application and added with ``addPyFile``.  On a cluster the package is
    shipped with the job (``--py-files``) and nothing is done here.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED_APPS:
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    search = [os.getcwd()] + os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if any(p and os.path.abspath(p) == parent for p in search):
        _SHIPPED_APPS.add(sc.applicationId)
        return
    import shutil

    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="tripcast-lib-"), "tripcast"), "zip",
        root_dir=parent, base_dir="tripcast",
    )
    sc.addPyFile(archive)
    _SHIPPED_APPS.add(sc.applicationId)
