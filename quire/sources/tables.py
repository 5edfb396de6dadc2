"""Fixed schemas and readers for the note store's tables.

Every table is read with an explicit schema, so no job depends on schema
inference and a streaming read of the same data gets the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHELF_DIRS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

NOTE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

INDEXED_NOTES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FILE_CHANGES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

SEARCH_LOG = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("result_limit", T.IntegerType()),
        T.StructField("result_offset", T.IntegerType()),
        T.StructField("include_snippets", T.BooleanType()),
        T.StructField("snippet_length", T.IntegerType()),
    ]
)

SAVED_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("result_limit", T.IntegerType()),
        T.StructField("result_offset", T.IntegerType()),
    ]
)

NOTE_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("new_title", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

SHELF_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("new_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "shelf_dirs": SHELF_DIRS,
    "note_files": NOTE_FILES,
    "indexed_notes": INDEXED_NOTES,
    "file_changes": FILE_CHANGES,
    "search_log": SEARCH_LOG,
    "saved_searches": SAVED_SEARCHES,
    "note_requests": NOTE_REQUESTS,
    "shelf_requests": SHELF_REQUESTS,
}

# Notes as the store keeps them (one row per path).
NOTES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the store's tables from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
