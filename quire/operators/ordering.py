"""Order-dependent numbering without gathering a group into one task.

A window partitioned by a group key sends the whole group to one task; a
group holding a third of all rows would then be one task's work. These
helpers range-partition on (group, order) instead, so a large group spans
many partitions, compute per-partition results, and shift them by totals of
the same group in earlier partitions (a table with one row per partition
and group). The partition-numbered rows are stored before they are
read twice, so both reads see one numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpoint_root, stored


def _ranged(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    return df.repartitionByRange(group, *order).withColumn("_pid", F.spark_partition_id())


def _fixed(df: DataFrame) -> DataFrame:
    """Materialise partition-numbered rows once, in the shared work folder.

    Partition numbers are only meaningful if the rows and the per-partition
    totals read the same numbering; re-planning or re-running the range
    shuffle could renumber them, so both read this copy.
    """
    return stored(df, "numbered")


def _shifted(local: DataFrame, sizes: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``_off``: the total of a row's group in earlier partitions.

    Only a group that goes on from one partition to the next has one: at most
    one row per partition, small enough to send to every task.
    """
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.withColumn("_off", F.sum(value).over(before)).where("_off > 0").select(F.col("_pid").alias("_p"), F.col(group).alias("_g"), "_off")
    same = (F.col("_pid") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    return local.join(F.broadcast(earlier), same, "left").withColumn("_off", F.coalesce("_off", F.lit(0))).drop("_p", "_g")


def number_in_order(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` = 1, 2, … within each group by ``order``."""
    parts = _ranged(df, group, order)
    local = _fixed(parts.withColumn("_r", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order))))
    sizes = local.groupBy("_pid", group).agg(F.count("*").alias("_n"))
    return (
        _shifted(local, sizes, group, "_n")
        .withColumn("place", (F.col("_off") + F.col("_r")).cast("int"))
        .drop("_pid", "_r", "_off")
    )


def running_count(df: DataFrame, group: str, order: list[str], flag: str) -> DataFrame:
    """Add ``running`` = number of rows with ``flag`` set up to and including each row, per group."""
    parts = _ranged(df, group, order)
    w = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ind = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    local = _fixed(parts.withColumn("_c", F.sum(ind).over(w)))
    sizes = local.groupBy("_pid", group).agg(F.sum(ind).alias("_n"))
    return (
        _shifted(local, sizes, group, "_n")
        .withColumn("running", (F.col("_off") + F.col("_c")).cast("long"))
        .drop("_pid", "_c", "_off")
    )


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(key, label): each node key labelled with the smallest key connected to it.

    ``nodes``: column ``key``; ``edges``: columns ``a``, ``b`` (undirected).
    Only edge endpoints take part in the rounds; every other node is its own
    component. Each round hangs all neighbours of a key (and the key itself)
    below the smallest of them, then below the smallest of their own smaller
    neighbours. This shortens long chains to half per round and never gives
    one key more links than it had, and it runs until no link changes: every
    key is then linked to the smallest key of its component and to nothing
    else. Each round is written to the shared checkpoint folder, so nothing
    is lost with an executor and the lineage does not grow.
    """
    checkpoint_root(nodes.sparkSession)
    links = _downward(edges.select("a", "b")).checkpoint()
    before = None
    while (state := _signature(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # larger neighbours of a key are hung below the smallest one around it
        wide = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        own = least.select("a", F.col("m").alias("b"))
        links = _downward(wide.unionByName(own))
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        # smaller neighbours of a key, and the key, are hung below the smallest of them
        narrow = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _downward(narrow.unionByName(lowest.select("a", F.col("m").alias("b")))).checkpoint()
    return nodes.select("key").distinct().join(links.select(F.col("a").alias("key"), F.col("b").alias("label")), "key", "left").select(
        "key", F.coalesce("label", "key").alias("label")
    )


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller key."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links (count and sum of row hashes)."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
