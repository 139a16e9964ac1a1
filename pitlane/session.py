"""Session helpers: a local session for scripts and tests, and the shared storage folder.

Jobs that write tables or checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage (HDFS, S3, ...) so files
survive the loss of an executor. Only a local-mode session without the setting gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def local_session(cores: int = 8, app_name: str = "pitlane", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local-mode session configured like a small cluster.

    AQE stays on so joins switch to broadcast only when the measured side is small, skewed
    partitions get split and small shuffle partitions get coalesced.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints written by jobs.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session without the
    setting gets a temporary folder of its own; any other session must set it, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="pitlane-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pitlane-runs/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pitlane`` importable in the Python workers of this application.

    Jobs with pandas UDFs run library functions on executors. When the package is not
    installed there, it is zipped once per application and distributed with
    ``addPyFile``, as ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import pitlane

    package_dir = os.path.dirname(os.path.abspath(pitlane.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="pitlane-lib-"), "pitlane.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
