"""The notes table: one row per path, derived from exported index rows.

The export overlaps itself (a path can appear several times, with older or
conflicting values). Every job that reads notes resolves repeats the same
way: the row with the latest ``updated_at`` (null counts oldest), then the
greatest ``id``, then the greatest content in binary order.

The choice is a ``max`` aggregation keyed by path, so Spark combines
rows map-side before the shuffle and a path with many repeats never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import title_from_path

NOTE_COLUMNS = ("path", "shelf", "id", "title", "content", "created_at", "updated_at")


def latest_notes(indexed: DataFrame, *, earliest_created: bool = False) -> DataFrame:
    """One row per path: the kept row of the exported index rows.

    With ``earliest_created`` the result's ``created_at`` is the earliest
    non-null ``created_at`` over all rows of the path (when the note was
    first written), otherwise the kept row's own value.
    """
    # The greatest row in this order of columns is the kept one, so its text travels once
    aggs = [F.max(F.struct("updated_at", "id", "content", "title", "shelf", "created_at")).alias("kept")]
    if earliest_created:
        aggs.append(F.min("created_at").alias("first_created"))
    out = indexed.groupBy("path").agg(*aggs).select("path", "kept.*", *(["first_created"] if earliest_created else []))
    if earliest_created:
        out = out.withColumn("created_at", F.col("first_created")).drop("first_created")
    return out.select(*NOTE_COLUMNS)


def clean_notes(indexed: DataFrame) -> DataFrame:
    """Kept rows with the store's constraints enforced.

    content NOT NULL DEFAULT '' and title NOT NULL (a missing title is taken
    from the path, as the store derives titles), created_at = first seen.
    """
    kept = latest_notes(indexed, earliest_created=True)
    return kept.select(
        "path",
        "shelf",
        F.coalesce("title", title_from_path("path")).alias("title"),
        F.coalesce("content", F.lit("")).alias("content"),
        "id",
        "created_at",
        "updated_at",
    )
