"""The shelves' file listing, as a binary-file reader returns it.

A row per file: ``path``, ``modification_time``, ``length``, ``content``
(bytes). The store indexes a file as a note when its name ends in '.md'
exactly, does not start with '.', and its bytes are valid UTF-8; the text is
kept byte for byte (byte-order mark and CRLF included).

:func:`quire.sources.folder.read_folder` reads a real directory tree in this
shape; the jobs read it from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import (
    decode_utf8,
    file_name,
    is_markdown_name,
    is_valid_utf8,
    shelf_of_path,
    title_from_path,
)

# Where the note store keeps its shelves, one directory per shelf.
DEFAULT_SHELVES_BASE = "/srv/notes/shelves"


def classify_files(files: DataFrame, base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Listing rows with the store's view of each file.

    Adds ``name``, ``shelf``, ``ends_md``, ``hidden``, ``is_markdown``,
    ``readable`` (valid UTF-8) and ``text`` (decoded when readable).
    """
    name = file_name("path")
    readable = is_valid_utf8("content")
    return files.select(
        "*",
        name.alias("name"),
        shelf_of_path("path", base).alias("shelf"),
        name.endswith(".md").alias("ends_md"),
        name.startswith(".").alias("hidden"),
        is_markdown_name("path").alias("is_markdown"),
        readable.alias("readable"),
        F.when(readable, decode_utf8("content")).alias("text"),
    )


def note_files_as_notes(files: DataFrame, base: str = DEFAULT_SHELVES_BASE) -> DataFrame:
    """Readable Markdown files as notes: path, shelf, title, content."""
    c = classify_files(files, base)
    return c.where(F.col("is_markdown") & F.col("readable")).select(
        "path", "shelf", title_from_path("path").alias("title"), F.col("text").alias("content")
    )


def skip_reason(c: DataFrame) -> DataFrame:
    """Why indexing leaves a file out: not_markdown, hidden, unreadable; null if kept."""
    reason = (
        F.when(~F.col("ends_md"), F.lit("not_markdown"))
        .when(F.col("hidden"), F.lit("hidden"))
        .when(~F.col("readable"), F.lit("unreadable"))
    )
    return c.withColumn("reason", reason)
