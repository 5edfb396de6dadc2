"""Note request batches: create, update, rename and delete note files in order.

Each function takes ``(spark, data_dir)`` and returns one row per request;
jobs that change files also write the resulting notes table (and the
change events of touched paths) below ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import is_markdown_name
from quire.operators.note_requests import apply_requests, resulting_notes, results
from quire.plans.shelf_jobs import apply_shelf_requests
from quire.session import new_work_dir
from quire.sources.files import DEFAULT_SHELVES_BASE
from quire.sources.tables import read_table
from quire.sources.versions import publish, published


def _inputs(spark: SparkSession, data_dir: str, ops: tuple[str, ...]):
    files = read_table(spark, data_dir, "note_files")
    req = read_table(spark, data_dir, "note_requests").where(F.col("op").isin(*ops))
    return files, req


def _persist(spark, files, req, out, job, out_dir, base, events: bool = False) -> DataFrame:
    folder = out_dir or new_work_dir(spark, job)
    out.write.mode("overwrite").parquet(f"{folder}/batch_output")
    done = spark.read.parquet(f"{folder}/batch_output")
    notes = publish(resulting_notes(files, req, done, base), f"{folder}/notes")
    if events:
        touched = done.where(F.col("rtype") == "state").select("path", "seq", "present")
        known = files.select("path", F.lit(True).alias("known")).distinct()
        texts = notes.select("path", "content")
        kind = F.when(~F.col("present"), "remove").when(F.col("known"), "modify").otherwise("create")
        touched.join(known, "path", "left").join(texts, "path", "left").join(
            req.select("seq", F.col("requested_at").alias("ts")), "seq"
        ).select("path", kind.alias("kind"), "ts", "seq", "content").write.mode("overwrite").parquet(f"{folder}/changes")
    return done


def _run(spark, data_dir, ops, job, out_dir, base, *, by_family=False, delete_checks_text=True, events=False,
         extra_filter=None):
    files, req = _inputs(spark, data_dir, ops)
    if extra_filter is not None:
        req = req.where(extra_filter)
    out = apply_requests(files, req, base, by_family=by_family, delete_checks_text=delete_checks_text)
    done = _persist(spark, files, req, out, job, out_dir, base, events)
    return results(done), req


def create_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Create the requested notes under collision-free names, in request order."""
    res, req = _run(spark, data_dir, ("create",), "create_notes", out_dir, base, by_family=True)
    return res.join(req.select("seq", "shelf", F.coalesce("content", F.lit("")).alias("content")), "seq").select(
        "seq", "shelf", "requested_title", F.col("name").alias("title"), "path", "content"
    )


def unique_names(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """The collision-free name each create request gets, in request order."""
    res, _ = _run(spark, data_dir, ("create",), "unique_names", out_dir, base, by_family=True)
    return res.select("seq", "name")


def apply_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Apply update requests in order; unchanged saves are refused with 'no_changes'."""
    res, _ = _run(spark, data_dir, ("update",), "apply_updates", out_dir, base)
    return res.select("seq", "status", "path")


def rename_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Rename notes on request to collision-free names, freeing the old ones.

    ``new_path`` is null for a missing note and the old path for one that stays,
    also because its text can't be read.
    """
    res, _ = _run(spark, data_dir, ("update",), "rename_notes", out_dir, base,
                  extra_filter=F.col("new_title").isNotNull())
    return res.select(
        "seq", "old_path", F.when(F.col("status") == "unreadable", F.col("old_path")).otherwise(F.col("path")).alias("new_path")
    )


def delete_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Delete notes by title in order; a missing note is reported 'not_found'."""
    res, _ = _run(spark, data_dir, ("delete",), "delete_notes", out_dir, base, delete_checks_text=False)
    return res.select("seq", F.col("old_path").alias("path"), "status")


def apply_note_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Apply a mixed batch of creates, updates and deletes in order, per shelf."""
    res, _ = _run(spark, data_dir, ("create", "update", "delete"), "apply_note_requests", out_dir, base,
                  events=True)
    return res.select("seq", "status", F.when(F.col("status").isin("ok", "no_changes"), F.col("path")).alias("path"))


def apply_all_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Apply the shelf requests, then the note requests, and return the notes that are left.

    Note requests for shelves that no longer exist do nothing. Statuses, the
    shelves table and the change events are written below ``out_dir``.
    """
    folder = out_dir or new_work_dir(spark, "apply_all_requests")
    apply_shelf_requests(spark, data_dir, f"{folder}/shelf_requests", base)
    files = spark.read.parquet(f"{folder}/shelf_requests/note_files")
    shelves = spark.read.parquet(f"{folder}/shelf_requests/shelves").select(F.col("name").alias("shelf"))
    req = read_table(spark, data_dir, "note_requests").join(shelves, "shelf", "left_semi")
    _persist(spark, files, req, apply_requests(files, req, base), "apply_all_requests", folder, base, events=True)
    notes = published(spark, f"{folder}/notes").where(is_markdown_name("path") & F.col("content").isNotNull())
    return notes.select("path", "shelf", "title", "content")
