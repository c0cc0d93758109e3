"""Session settings shared by every job.

All times in this library are UTC.  Jobs call :func:`ensure_utc` so that
calendar fields and timestamp parsing never depend on the host zone.
Intermediate tables and streaming checkpoints go below the folder the
cluster names in ``spark.checkpoint.dir``; :func:`shared_dir` reads it from
the session and only falls back to a caller-supplied default.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC, ship this package to the executors (both idempotent)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tickwright`` importable in Python workers (pandas UDFs unpickle by module name).

    The package is zipped once per application and added with ``addPyFile``,
    which distributes it to every executor, as for any cluster dependency.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tickwright-pkg-"), "tickwright.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql", ".cte")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "tickwright",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    if checkpoint_dir and not _configured_checkpoint(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession, purpose: str, default: str | None = None) -> str:
    """A fresh folder below the cluster's shared checkpoint folder.

    Each call returns a new sub-folder named after ``purpose`` so that runs
    never overwrite each other.  Raises when no shared folder is configured
    and no default is given, because a machine-local folder would not be
    visible to other executors.
    """
    root = _configured_checkpoint(spark) or default
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` so later branches read it instead of recomputing its sources.

    Uses a reliable ``checkpoint()`` into the shared checkpoint folder when
    one is configured, and a cache otherwise (lost blocks are recomputed).
    """
    sc = df.sparkSession.sparkContext
    if _configured_checkpoint(df.sparkSession):
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_configured_checkpoint(df.sparkSession))
        return df.checkpoint(eager=True)
    return df.persist()
