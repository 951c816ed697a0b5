"""Session settings and shared storage locations.

Every job takes the caller's ``SparkSession``.  The helpers here only set
options that are safe to change at run time, and they find a shared folder
for lineage cuts and job outputs from the session itself.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the run-time options every job relies on (UTC clock, AQE)."""
    for key, value in _RUNTIME_DEFAULTS.items():
        try:
            if spark.conf.get(key, None) != value:
                spark.conf.set(key, value)
        except Exception:
            # Some options are static on a given deployment; keep theirs.
            pass
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session.  Only a local session without one gets a
    fresh private folder, so that tests and notebooks work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    local = tempfile.mkdtemp(prefix="cairn-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared output root.

    The root is ``cairn.output.dir`` when set, else a ``cairn-out`` folder
    beside the checkpoints.  Each call gets its own sub-folder, so runs never
    overwrite each other unless a caller passes an explicit path.
    """
    root = spark.conf.get("cairn.output.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/cairn-out"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, sf_dir: str, tables: Sequence[str]) -> str:
    """The folder where ``job`` keeps what it derives from these tables.

    Its name depends on the tables' files, their sizes and times, so a later
    run finds what an earlier one stored, but never work on other data.
    """
    digest = hashlib.sha256()
    for name in tables:
        files = spark.read.parquet(table_path(sf_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        digest.update(str(files.select(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()).encode())
    root = spark.conf.get("cairn.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/cairn-out"
    return f"{root.rstrip('/')}/{job}/{digest.hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used between rounds of iterative jobs and before a result that several
    steps read.  The plan restarts at a plain Parquet scan: a lost executor
    recomputes one step, and size estimates come from the files instead of
    growing with every join of the earlier rounds.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
