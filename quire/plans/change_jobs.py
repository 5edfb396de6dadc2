"""Batch jobs over the watcher's change events and the indexed notes.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.changes import acted_events, debounce, fold_outcomes, note_events
from quire.session import new_work_dir
from quire.sources.notes import latest_notes
from quire.sources.tables import read_table
from quire.sources.versions import publish


def event_kind_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """File events the store acts on (create, modify, remove), once per seq."""
    ev = acted_events(read_table(spark, data_dir, "file_changes"))
    return ev.select("seq", "path", "kind", "ts", F.col("content").isNotNull().alias("has_content"))


def debounce_changes(spark: SparkSession, data_dir: str, gap_ms: int = 100) -> DataFrame:
    """Bursts of events per path collapsed to their last event, fired after the gap."""
    return debounce(acted_events(read_table(spark, data_dir, "file_changes")), gap_ms)


def fold_changes(spark: SparkSession, data_dir: str, gap_ms: int = 100) -> DataFrame:
    """Final state of each touched note after the debounced events are applied."""
    notes = latest_notes(read_table(spark, data_dir, "indexed_notes"))
    bursts = debounce(note_events(acted_events(read_table(spark, data_dir, "file_changes"))), gap_ms)
    return fold_outcomes(notes, bursts)


def get_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed note, if any, for every path named by a change event."""
    paths = read_table(spark, data_dir, "file_changes").select("path").distinct()
    notes = latest_notes(read_table(spark, data_dir, "indexed_notes")).select(
        "path", "title", "content", F.lit(True).alias("hit")
    )
    return paths.join(notes, "path", "left").select(
        "path", F.coalesce("hit", F.lit(False)).alias("found"), "title", "content"
    )


def remove_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove every path a remove event names; report whether a row was removed.

    Publishes the notes table without the removed paths under ``out_dir``
    (a fresh folder below the session's checkpoint folder by default).
    """
    indexed = read_table(spark, data_dir, "indexed_notes")
    removed = (
        read_table(spark, data_dir, "file_changes").where(F.col("kind") == "remove").select("path").distinct()
    )
    held = indexed.select("path").distinct().withColumn("hit", F.lit(True))
    report = removed.join(held, "path", "left").select("path", F.coalesce("hit", F.lit(False)).alias("removed"))
    out = out_dir or new_work_dir(spark, "remove_notes")
    publish(latest_notes(indexed).join(removed, "path", "left_anti"), f"{out}/notes")
    return report
