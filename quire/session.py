"""Session helpers: recommended settings and the shared work folder.

Jobs that persist intermediate tables (snapshots, index parts, streaming
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which
on a cluster must be shared storage every executor can reach. Only a
local-mode session without that setting gets a private folder, created once
for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions)
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted state, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets one private folder, which
    is then also set as the session's checkpoint folder. A cluster session
    without it is an error: a machine-local folder would not survive the
    loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="quire-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/quire/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Rows that a job reads several times, written once to a fresh folder and read back."""
    folder = f"{new_work_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ship_package_code() -> None:
    """Serialize this package's functions by value in Python tasks.

    Grouped pandas steps then run on executors that do not have the package
    installed: their code travels with the task instead of being imported.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["quire"])
