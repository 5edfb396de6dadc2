"""Debounce, fold and incremental index maintenance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from quire.sources.notes import latest_notes
from quire.sources.tables import FILE_CHANGES, read_table

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ev(spark, rows):
    return spark.createDataFrame(
        [(p, k, T0 + dt.timedelta(microseconds=us), s, c) for p, k, us, s, c in rows], FILE_CHANGES
    )


def test_count_equals_unlimited_search(spark, small_dir):
    from quire.plans import search_jobs

    counts = {r.query_id: r.matches for r in search_jobs.count_results(spark, small_dir).collect()}
    log = read_table(spark, small_dir, "search_log").where(F.col("kind") == "count").withColumn("kind", F.lit("search"))
    from quire.operators import search as S

    req = S.parse_requests(log)
    places = S.all_places(req, latest_notes(read_table(spark, small_dir, "indexed_notes")))
    n = {r.query_id: r.n for r in places.groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    assert all(counts[q] == n.get(q, 0) for q in counts)


def test_number_in_order_with_hot_group(spark):
    from pyspark.sql import Window

    from quire.operators.ordering import number_in_order

    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 7).alias("g"),
        (F.col("id") * 7919 % 1000).alias("r"), F.col("id").alias("k"),
    )
    want = df.withColumn("place", F.row_number().over(Window.partitionBy("g").orderBy("r", "k")).cast("int"))
    cols = ["g", "r", "k", "place"]
    assert spark_rows(number_in_order(df, "g", ["r", "k"]), cols) == spark_rows(want, cols)
