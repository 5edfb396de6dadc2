"""Searching from SQL gives what the search jobs give."""

import pytest
from pyspark.sql import functions as F

from quire.operators import query_language
from quire.operators.index import load_index
from quire.plans import search_jobs
from quire.sources.notes import clean_notes
from quire.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_saved_searches_by_month(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    notes = clean_notes(read_table(spark, data_dir, "indexed_notes"))
    saved = read_table(spark, data_dir, "saved_searches").withColumnRenamed("search_id", "query_id").withColumns({"result_limit": F.lit(1 << 30), "result_offset": F.lit(0)})
    updated = {r.path: r.updated_at for r in notes.select("path", "updated_at").collect()}
    expected = {}
    for r in query_language.advanced_search(saved, notes).orderBy("query_id", "place").collect():
        at = updated[r.path]
        month = expected.setdefault((r.query_id, at and at.date().replace(day=1)), [0, r.path, pytest.approx(r["rank"])])
        month[0] += 1
    got = {(r.search_id, r.month): [r.notes, r.best_path, r.best_rank] for r in search_jobs.search_in_sql(spark, data_dir).collect()}
    assert got == expected and len(got) > 5
