"""Plan shapes that matter at scale."""

from quire.operators.index import build_index, postings
from quire.plans import search_jobs
from quire.sources.notes import latest_notes
from quire.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_postings_need_no_second_shuffle(spark, small_dir):
    notes = latest_notes(read_table(spark, small_dir, "indexed_notes"))
    p = plan(build_index(notes).postings)
    assert p.count("Exchange") == 1  # only the per-path repeat resolution


def test_postings_of_stored_notes_need_no_shuffle(spark, small_dir):
    assert "Exchange" not in plan(postings(read_table(spark, small_dir, "indexed_notes")))


def test_searches_on_a_new_index_read_the_notes_once(spark, small_dir):
    assert "indexed_notes" not in search_jobs.search_batch_indexed(spark, small_dir)._jdf.queryExecution().toString()


def test_search_plans_have_no_cartesian_or_python(spark, small_dir):
    for job in (search_jobs.search_batch, search_jobs.search_phrase, search_jobs.search_near, search_jobs.suggest_titles):
        p = plan(job(spark, small_dir))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "Python" not in p and "ArrowEvalPython" not in p


def test_query_language_moves_matches_not_places(spark, small_dir):
    p = search_jobs.advanced_search(spark, small_dir)._jdf.queryExecution().toString()
    assert "FlatMapGroupsInArrow" in p and "phrases_found" not in p and "Generate" not in p.split("FlatMapGroupsInArrow")[0]
