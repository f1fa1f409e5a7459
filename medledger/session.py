"""Session helpers: where jobs keep the tables they write.

Jobs that persist results (fact partitions, extracts, report tables, stream
state) write below one shared root.  On a cluster that root is the folder the
cluster names in ``spark.checkpoint.dir``; every executor and the driver can
reach it, so written tables and checkpoints survive the loss of an executor.
Only a local session without that setting gets a fresh scratch folder of its
own, which is what tests use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


ROOT_CONF = "spark.medledger.root"


def shared_root(spark: SparkSession) -> str:
    """Folder below which jobs keep the tables and stream state they write.

    ``spark.medledger.root`` if set, else the configured ``spark.checkpoint.dir``
    itself (stable across applications, so a rerun or a restarted stream finds
    its tables and checkpoints), else the context's checkpoint folder.  Only a
    local session with none of these gets a fresh scratch folder.  The context
    always ends up with a checkpoint folder, for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="medledger-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for the tables they write"
            )
    explicit = spark.conf.get(ROOT_CONF, None)
    return explicit or configured or sc.getCheckpointDir()


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job-owned table below the shared root."""
    return os.path.join(shared_root(spark), "medledger", *parts)


def input_digest(path: str) -> str:
    """Short stable name for an input location, so per-input state (stream checkpoints) never mixes inputs."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def catalog_database(spark: SparkSession, name: str = "medledger") -> str:
    """Create the catalog database used for registered job tables, if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name
