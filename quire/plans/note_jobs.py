"""Jobs over the notes table: loading, lookups, reports and keeping it in
line with the note files.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
produce a new notes table write it below ``out_dir`` (a fresh folder under
the session's checkpoint folder by default) and return what they wrote,
read back, so the result does not recompute its lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as X
from quire.operators import index as I
from quire.operators.changes import snapshot_diff as diff_op
from quire.operators.notes import compare_with_files, in_line, ingest_new, upsert_from_files
from quire.session import new_work_dir
from quire.sources.files import DEFAULT_SHELVES_BASE, classify_files, note_files_as_notes
from quire.sources.notes import clean_notes, latest_notes
from quire.sources.tables import read_table
from quire.sources.versions import publish

# Time stamped on rows the jobs create or replace, unless given.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_notes(read_table(spark, data_dir, "indexed_notes"))


def file_notes(spark: SparkSession, data_dir: str, base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Readable Markdown files of the listing as notes (path, shelf, title, content)."""
    return note_files_as_notes(read_table(spark, data_dir, "note_files"), base)


def _as_of(as_of: dt.datetime | None):
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp")


def _write_notes(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Publish a new version of the notes table below ``notes``; readers keep the old one until it is whole."""
    return publish(df, f"{out_dir or new_work_dir(spark, job)}/notes")


def load_notes_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean notes table from the exported index rows, constraints enforced.

    Alongside the table, a one-row report counts the rows dropped as repeats
    and the rows that violated NOT NULL on title or content.
    """
    raw = read_table(spark, data_dir, "indexed_notes")
    out = out_dir or new_work_dir(spark, "load_notes_table")
    notes = _write_notes(spark, clean_notes(raw), "load_notes_table", out)
    report = raw.agg(
        F.count("*").alias("rows"),
        F.count_distinct("path").alias("paths"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("content").isNull()).alias("null_content"),
    ).withColumn("dropped_repeats", F.col("rows") - F.col("paths"))
    report.write.mode("overwrite").parquet(f"{out}/load_report")
    return notes.select("path", "shelf", "title", "content", "id", "created_at", "updated_at")


def notes_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shelf: how far the exported rows break unique path and not-null rules."""
    raw = read_table(spark, data_dir, "indexed_notes")
    row = F.struct(*[F.col(c) for c in raw.columns])
    per_path = raw.groupBy("shelf", "path").agg(
        F.count("*").alias("rows"),
        F.count_distinct(row).alias("variants"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("content").isNull()).alias("null_content"),
        F.count_if(X.unicode_trim("title") == "").alias("blank_title"),
    )
    return per_path.groupBy("shelf").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("*").alias("paths"),
        (F.sum("rows") - F.count("*")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("variants") > 1).alias("conflicting_paths"),
        F.sum("null_title").cast("long").alias("null_title"),
        F.sum("null_content").cast("long").alias("null_content"),
        F.sum("blank_title").cast("long").alias("blank_title"),
    )


# An ad-hoc SQL report over the notes table, as a user would write it.
NOTES_PER_SHELF_SQL = """
SELECT shelf,
       count(*)                                  AS notes,
       CAST(sum(char_length(content)) AS BIGINT) AS content_chars,
       count_if(content = '')                    AS empty_notes,
       max(updated_at)                           AS last_updated
FROM {notes}
GROUP BY shelf
"""


def notes_per_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note count, text volume and latest change per shelf, in Spark SQL."""
    return spark.sql(NOTES_PER_SHELF_SQL, notes=_notes(spark, data_dir))


def exists_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed file: does the index hold a note at exactly that path?"""
    files = read_table(spark, data_dir, "note_files").select("path")
    held = read_table(spark, data_dir, "indexed_notes").select("path").distinct().withColumn("hit", F.lit(True))
    return files.join(held, "path", "left").select("path", F.coalesce("hit", F.lit(False)).alias("indexed"))


def _file_lookup(spark: SparkSession, data_dir: str, paths: DataFrame | None = None) -> DataFrame:
    """Every file's text and whether it can be read; with ``paths`` only of the files they name."""
    files = read_table(spark, data_dir, "note_files")
    if paths is not None:
        files = files.join(paths.select("path").distinct(), "path", "left_semi")
    ok = X.is_valid_utf8("content")
    return files.select(
        "path",
        F.lit(True).alias("exists"),
        ok.alias("readable"),
        F.when(ok, X.decode_utf8("content")).alias("text"),
    )


def _status() -> F.Column:
    return (
        F.when(F.col("exists").isNull(), F.lit("not_found"))
        .when(~F.col("readable"), F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )


def get_note(spark: SparkSession, data_dir: str, base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Fetch by title the notes update and delete requests address."""
    req = read_table(spark, data_dir, "note_requests").where(F.col("op").isin("update", "delete"))
    req = req.select("seq", X.note_path(base, "shelf", "title").alias("path"))
    j = req.join(_file_lookup(spark, data_dir, req), "path", "left")
    status = _status()
    return j.select("seq", "path", status.alias("status"), F.when(status == "ok", F.col("text")).alias("content"))


def reload_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indexed note refreshed from its file, with missing/unreadable ones reported."""
    notes = _notes(spark, data_dir).select("path", F.col("content").alias("indexed_content"))
    j = notes.join(_file_lookup(spark, data_dir), "path", "left")
    status = _status()
    return j.select(
        "path",
        X.title_from_path("path").alias("title"),
        F.when(status == "ok", F.col("text")).alias("content"),
        status.alias("status"),
        F.when(status == "ok", ~F.col("text").eqNullSafe(F.col("indexed_content"))).alias("changed"),
    )


def no_change_filter(spark: SparkSession, data_dir: str, base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Which content updates would really change their note file."""
    req = read_table(spark, data_dir, "note_requests").where(
        (F.col("op") == "update") & F.col("content").isNotNull()
    )
    req = req.select("seq", "content", X.note_path(base, "shelf", "title").alias("path"))
    j = req.join(_file_lookup(spark, data_dir, req), "path", "left")
    same = F.col("exists").isNotNull() & F.col("readable") & (F.col("text") == F.col("content"))
    return j.select("seq", (~F.coalesce(same, F.lit(False))).alias("changed"))


def ingest_note_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.datetime | None = None,
    base: str = DEFAULT_SHELVES_BASE,
) -> DataFrame:
    """Add every readable Markdown file not yet indexed; indexed rows stay as they are.

    Markdown-named files that are not valid UTF-8 are written to a
    quarantine table beside the new notes table.
    """
    out = out_dir or new_work_dir(spark, "ingest_note_files")
    listing = read_table(spark, data_dir, "note_files")
    c = classify_files(listing, base)
    c.where(F.col("is_markdown") & ~F.col("readable")).select("path", "length", "shelf").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    notes = ingest_new(_notes(spark, data_dir), note_files_as_notes(listing, base), _as_of(as_of))
    return _write_notes(spark, notes, "ingest_note_files", out)


def upsert_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Insert or replace index rows by path from the current note files."""
    notes = upsert_from_files(_notes(spark, data_dir), file_notes(spark, data_dir), _as_of(as_of))
    return _write_notes(spark, notes, "upsert_notes", out_dir)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes (create, modify, remove) that bring the indexed notes up to date."""
    return diff_op(_notes(spark, data_dir), file_notes(spark, data_dir))


def reconcile_notes_with_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.datetime | None = None, index_dir: str | None = None
) -> DataFrame:
    """Start-up reconciliation: new notes added, changed refreshed, vanished dropped.

    Notes and files are compared once, in the table ``compared``. From it follow
    the removals (indexed paths with no note file), the new notes table, and the
    index delta of the touched paths only. With ``index_dir``,
    that stored index is updated by the delta.
    """
    out = out_dir or new_work_dir(spark, "reconcile")
    before = _notes(spark, data_dir)
    files = file_notes(spark, data_dir)
    compare_with_files(before, files).write.mode("overwrite").parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    compared.where("change = 'remove'").select("path").write.mode("overwrite").parquet(f"{out}/removed")
    notes = _write_notes(spark, in_line(compared, _as_of(as_of)), "reconcile", out)
    delta = I.write_delta_of(compared.where("touched"), f"{out}/index_delta", I.choose_buckets(before))
    if index_dir:
        I.update_index(spark, index_dir, delta)
    return notes
