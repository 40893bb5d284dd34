"""Spark session settings, source tables and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas

# Per application: the checkpoint folder chosen in local mode, and whether its workers have the package.
_LOCAL_ROOTS: dict[str, str] = {}
_SHARED_WITH: set[str] = set()

# Settings the jobs rely on: UTC wall clock, adaptive execution with skew handling.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hirescope") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one source table of `source_dir` with its declared schema (never inferred)."""
    path = os.path.join(source_dir, f"{name}.parquet")
    share_package(spark)
    schema = schemas.SOURCES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    A session without that setting gets a fresh folder only in local mode, the same one for every call;
    on a cluster the setting is required, because a machine-local folder would not survive the loss of
    an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(context.applicationId)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="hirescope-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def share_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers, once per application.

    Functions that run in Python workers are looked up there by module name, so the package must be
    importable on every machine even when it is installed only where the session was started.
    """
    context = spark.sparkContext
    if context.applicationId in _SHARED_WITH:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="hirescope-package-"), "hirescope_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHARED_WITH.add(context.applicationId)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root, for state and staged tables of a job."""
    return "/".join([checkpoint_root(spark), *parts])


def source_state_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """State folder of a job over one source (checkpoints, change logs, commit records)."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_dir(spark, "state", job, digest)
