"""Shelf request batches: create, open, ensure, rename and delete shelves in order.

Each function takes ``(spark, data_dir)`` and returns one row per request of
its kind; jobs that change shelves write the resulting shelves table (and,
for renames and deletes, the notes moved or dropped) below ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import shelf_of_path, shelf_root
from quire.operators import index as I
from quire.operators.shelf_requests import apply_shelf_requests as replay
from quire.session import checkpoint_root, new_work_dir
from quire.sources.files import DEFAULT_SHELVES_BASE
from quire.sources.notes import clean_notes
from quire.sources.tables import read_table
from quire.sources.versions import publish


SHELF_OPS = ("create", "open", "ensure", "rename", "delete")


def _replay(spark: SparkSession, data_dir: str, ops: tuple[str, ...], base: str) -> DataFrame:
    checkpoint_root(spark)
    shelves = read_table(spark, data_dir, "shelf_dirs")
    req = read_table(spark, data_dir, "shelf_requests").where(F.col("op").isin(*ops))
    files = read_table(spark, data_dir, "note_files").select("path")
    return replay(shelves, req, files, base)


def moved_shelves(replayed: DataFrame) -> DataFrame:
    """(name, now) of every shelf that a replayed batch renamed or deleted (``now`` null)."""
    changed = (F.col("rtype") == "state") & F.col("origin").isNotNull() & ~F.col("shelf").eqNullSafe(F.col("origin"))
    return replayed.where(changed).select(F.col("origin").alias("name"), F.col("shelf").alias("now"))


def _write_state(spark, data_dir, results: DataFrame, job: str, out_dir: str | None, base: str) -> DataFrame:
    """Persist the outcome: the shelves table and the note files as the batch leaves them.

    Rows are written once, then read back, so the replay runs a single time.
    A renamed shelf keeps its creation time. Returns the requests' results.
    """
    folder = out_dir or new_work_dir(spark, job)
    results.write.mode("overwrite").parquet(f"{folder}/results")
    done = spark.read.parquet(f"{folder}/results")
    state = done.where(F.col("rtype") == "state")
    changed = moved_shelves(done).withColumn("changed", F.lit(True))
    stays = F.col("changed").isNull() | F.col("now").isNotNull()
    old = read_table(spark, data_dir, "shelf_dirs").join(changed, "name", "left").where(stays)
    made = state.where(F.col("origin").isNull()).select(
        F.col("shelf").alias("name"), shelf_root(base, "shelf").alias("root"), F.lit(None).cast("timestamp").alias("created_at")
    )
    old.select(
        F.coalesce("now", "name").alias("name"), F.coalesce(shelf_root(base, "now"), "root").alias("root"), "created_at"
    ).unionByName(made).write.mode("overwrite").parquet(f"{folder}/shelves")
    files = read_table(spark, data_dir, "note_files").withColumn("name", shelf_of_path("path", base))
    below_shelf = F.expr(f"substring(path, length(name) + {len(base.rstrip('/')) + 2})")
    files.join(changed, "name", "left").where(stays).select(
        F.coalesce(F.concat(shelf_root(base, "now"), below_shelf), "path").alias("path"),
        F.coalesce("now", "name").alias("shelf"),
        "modification_time", "length", "content",
    ).write.mode("overwrite").parquet(f"{folder}/note_files")
    return done.where(F.col("rtype") == "result")


def apply_shelf_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Apply a mixed batch of shelf requests in order."""
    res = _write_state(spark, data_dir, _replay(spark, data_dir, SHELF_OPS, base),
                       "apply_shelf_requests", out_dir, base)
    return res.select("seq", "status", F.when(F.col("status").isin("ok", "created"), F.col("shelf")).alias("shelf"))


def reindex_changed_shelves(spark: SparkSession, data_dir: str, index_dir: str | None = None, out_dir: str | None = None,
                            base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Bring a stored index in line with the shelf requests; returns its postings afterwards.

    Renamed shelves' notes are found under their new paths, those of deleted
    shelves no longer. The stored index itself is updated, bucket by bucket.
    Without ``index_dir`` the notes are indexed first, below ``out_dir``.
    """
    folder = out_dir or new_work_dir(spark, "reindex_shelves")
    if index_dir is None:
        index_dir = f"{folder}/index"
        I.build_index(clean_notes(read_table(spark, data_dir, "indexed_notes"))).write(index_dir)
    _replay(spark, data_dir, SHELF_OPS, base).write.mode("overwrite").parquet(f"{folder}/results")
    return update_moved_shelves(spark, index_dir, moved_shelves(spark.read.parquet(f"{folder}/results")), f"{folder}/delta", base).postings.select("shelf", "path", "col", "term", "tf", "positions")


def update_moved_shelves(spark: SparkSession, index_dir: str, moves: DataFrame, delta_dir: str, base: str = DEFAULT_SHELVES_BASE) -> I.SearchIndex:
    """Update a stored index for renamed and deleted shelves (name, now); the delta is written to ``delta_dir`` first."""
    index = I.load_index(spark, index_dir)
    I.shelf_moves_delta(index, moves, base).write(delta_dir, index.buckets)
    return I.update_index(spark, index_dir, I.load_index_delta(spark, delta_dir))


def create_shelves(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Create shelves in order, rejecting invalid or taken names."""
    res = _write_state(spark, data_dir, _replay(spark, data_dir, ("create",), base), "create_shelves", out_dir, base)
    return res.select("seq", "status", "shelf")


def open_shelves(spark: SparkSession, data_dir: str, base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Open shelves by exact name; missing names are 'not_found'."""
    names = read_table(spark, data_dir, "shelf_dirs").select("name", F.lit(True).alias("hit"))
    req = read_table(spark, data_dir, "shelf_requests").where(F.col("op") == "open")
    j = req.join(names, "name", "left")
    return j.select(
        "seq",
        F.when(F.col("hit"), F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        F.when(F.col("hit"), F.col("name")).alias("shelf"),
    )


def ensure_shelves(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Make sure each requested shelf exists, creating missing ones."""
    res = _write_state(spark, data_dir, _replay(spark, data_dir, ("ensure",), base), "ensure_shelves", out_dir, base)
    return res.select("seq", "status", "shelf")


def rename_shelf(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Rename shelves in order, moving their notes; report how many notes moved."""
    res = _write_state(spark, data_dir, _replay(spark, data_dir, ("rename",), base), "rename_shelf", out_dir, base)
    return res.select(
        "seq", "status", F.when(F.col("status") == "ok", F.col("shelf")).alias("shelf"),
        F.col("moved_notes").cast("long").alias("moved_notes"),
    )


def delete_shelf(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 base: str = DEFAULT_SHELVES_BASE, index_dir: str | None = None) -> DataFrame:
    """Delete shelves with everything in them, reporting missing ones.

    The notes table without their notes is published below ``out_dir``. With
    ``index_dir``, the notes leave that stored index too.
    """
    folder = out_dir or new_work_dir(spark, "delete_shelf")
    res = _write_state(spark, data_dir, _replay(spark, data_dir, ("delete",), base), "delete_shelf", folder, base)
    gone = moved_shelves(spark.read.parquet(f"{folder}/results"))
    notes = clean_notes(read_table(spark, data_dir, "indexed_notes"))
    publish(notes.join(gone.select("name"), shelf_of_path("path", base) == F.col("name"), "left_anti"), f"{folder}/notes")
    if index_dir:
        update_moved_shelves(spark, index_dir, gone, f"{folder}/delta", base)
    return res.select(
        "seq", "status", F.when(F.col("status") == "ok", F.col("shelf")).alias("shelf"),
        F.col("deleted_files").cast("long").alias("deleted_files"),
    )
