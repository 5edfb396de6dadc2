"""Tables that are replaced as a whole.

Every version of a table has a folder of its own, ``v=1``, ``v=2``, …; Spark
marks a folder when its write is complete. Readers take the newest complete
one, so they find the old rows until the new ones are all there, and never what
a broken write left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def numbered(spark: SparkSession, folder: str, marker: str = "", name: str = "v") -> list[int]:
    """The numbers n of the folders ``<name>=n`` below a folder, ascending; with ``marker`` only of those that have such a file."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(f"{name}=")]
    return sorted(int(p.getName()[len(name) + 1 :]) for p in found if not marker or fs.exists(hadoop.Path(p, marker)))


def complete_versions(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[int]:
    """Versions whose write was completed, ascending."""
    return numbered(spark, folder, marker)


def next_version(spark: SparkSession, folder: str) -> str:
    """The folder for a new version; never one that a broken write has used."""
    return f"{folder}/v={max(numbered(spark, folder), default=0) + 1}"


def publish(table: DataFrame, folder: str) -> DataFrame:
    """Write the table as the newest version and return it as readers find it."""
    table.write.parquet(next_version(table.sparkSession, folder))
    return published(table.sparkSession, folder)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version."""
    return spark.read.parquet(f"{folder}/v={complete_versions(spark, folder)[-1]}")
