"""Stored tables and indexes that are kept current equal ones made anew."""

import datetime as dt

from compare import spark_rows

from quire.operators import index as I
from quire.operators import search as S
from quire.operators.suggest import suggest
from quire.plans import change_jobs, mutation_jobs, note_jobs, search_jobs, shelf_jobs
from quire.sources.notes import latest_notes
from quire.sources.tables import SCHEMAS, read_table
from quire.sources.versions import complete_versions, next_version, publish, published

BASE = "/srv/notes/shelves"
MADE = dt.datetime(2026, 1, 1)
POSTINGS = ["shelf", "path", "col", "term", "tf", "positions"]


def same(a, b, cols=None):
    cols = cols or b.columns
    assert spark_rows(a.select(*cols), cols) == spark_rows(b.select(*cols), cols)


def same_index(kept: I.SearchIndex, fresh: I.SearchIndex):
    same(kept.postings, fresh.postings, POSTINGS)
    same(kept.doc_stats, fresh.doc_stats)
    same(kept.term_stats, fresh.term_stats)
    same(kept.corpus_stats, fresh.corpus_stats)


def test_readers_never_see_a_broken_version(spark, tmp_path):
    folder = f"{tmp_path}/t"
    before = publish(spark.range(5), folder)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(next_version(spark, folder))
    assert published(spark, folder).count() == 5
    assert publish(spark.range(7), folder).count() == 7 and before.count() == 5


def test_postings_of_a_few_notes(spark):
    notes = spark.createDataFrame([("p", "s", "b a b", "a c a"), ("q", "s", None, ""), ("r", None, "", "b")], "path string, shelf string, title string, content string")
    assert spark_rows(I.postings(notes), POSTINGS) == spark_rows(spark.createDataFrame([
        ("s", "p", "title", "a", 1, [1]), ("s", "p", "title", "b", 2, [0, 2]), ("s", "p", "content", "a", 2, [0, 2]),
        ("s", "p", "content", "c", 1, [1]), (None, "r", "content", "b", 1, [0]),
    ], "shelf string, path string, col string, term string, tf int, positions array<int>"), POSTINGS)


def test_only_touched_buckets_are_written_anew(spark, tmp_path):
    # made-up notes; a word per note keeps most buckets free of the changed ones
    rows = lambda r: spark.createDataFrame([(f"{BASE}/s/{p}.md", "s", p, t) for p, t in r.items()], "path string, shelf string, title string, content string")
    before = {f"n{i}": f"word{i} common" for i in range(20)}
    after = before | {"n3": "word3 changed words", "new": "fresh"}
    del after["n7"]
    folder = f"{tmp_path}/index"
    I.build_index(rows(before)).write(folder, 256)
    old_reader, old = I.load_index(spark, folder), I.stored_versions(spark, folder)
    delta = I.write_index_delta(rows(before), rows(after), f"{tmp_path}/delta")
    found = I.update_index(spark, folder, delta)
    same_index(found, I.build_index(rows(after)))
    same(found.notes, rows(after))
    same_index(old_reader, I.build_index(rows(before)))  # who has opened the index keeps what was there
    new = I.stored_versions(spark, folder)
    kept = {k for k in new if new[k] == old.get(k)}
    words = {b for (part, b) in kept if part == "postings"}
    assert len(words) >= 15 and len([k for k in kept if k[0] == "notes"]) >= 10
    assert search_jobs.answer_on_index(spark, folder, "s", "fresh").first().content == "fresh"
    assert search_jobs.answer_on_index(spark, folder, "s", "word7").isEmpty()
    I.update_index(spark, folder, I.write_index_delta(rows(after), rows(after), f"{tmp_path}/none"))
    assert I.stored_versions(spark, folder) == new


def test_reconciling_updates_the_stored_index(spark, small_dir, tmp_path):
    I.build_index(latest_notes(read_table(spark, small_dir, "indexed_notes"))).write(f"{tmp_path}/index")
    notes = note_jobs.reconcile_notes_with_files(spark, small_dir, f"{tmp_path}/out", index_dir=f"{tmp_path}/index")
    same_index(I.load_index(spark, f"{tmp_path}/index"), I.build_index(notes))


def test_jobs_leave_older_notes_tables_readable(spark, tmp_path, small_dir):
    note_jobs.load_notes_table(spark, small_dir, f"{tmp_path}")
    before = published(spark, f"{tmp_path}/notes")
    n = before.count()
    change_jobs.remove_notes(spark, small_dir, f"{tmp_path}")
    mutation_jobs.delete_notes(spark, small_dir, f"{tmp_path}")
    mutation_jobs.create_notes(spark, small_dir, f"{tmp_path}")
    assert complete_versions(spark, f"{tmp_path}/notes") == [1, 2, 3, 4] and before.count() == n


def tables(spark, folder, **rows):
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def shelf_tables(spark, folder):
    """Made-up shelves, notes and requests: a chain of renames, a swap, a deleted name that comes back."""
    paths = ["a/1.md", "a/sub/2.md", "kept/3.md", "gone/4.md", "x/5.md", "y/6.md"]
    asked = [("rename", "a", "b"), ("rename", "b", "c"), ("delete", "gone", None), ("create", "gone", None), ("rename", "x", "t"), ("rename", "y", "x"), ("rename", "t", "y")]
    tables(
        spark, folder,
        shelf_dirs=[(n, f"{BASE}/{n}", MADE) for n in ("a", "kept", "gone", "x", "y")],
        note_files=[(f"{BASE}/{p}", MADE, 9, f"text of {p}".encode()) for p in paths],
        indexed_notes=[(f"{BASE}/{p}", p.split("/")[0], i, p[-4], f"text of {p}", MADE, MADE) for i, p in enumerate(paths)],
        shelf_requests=[(i, MADE, *r) for i, r in enumerate(asked)],
    )


MOVED = {"c/1.md": "a/1.md", "c/sub/2.md": "a/sub/2.md", "kept/3.md": "kept/3.md", "y/5.md": "x/5.md", "x/6.md": "y/6.md"}


def test_index_follows_renamed_and_deleted_shelves(spark, tmp_path):
    shelf_tables(spark, tmp_path)
    got = shelf_jobs.reindex_changed_shelves(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    notes = spark.createDataFrame([(f"{BASE}/{new}", new.split("/")[0], new[-4], f"text of {old}") for new, old in MOVED.items()], "path string, shelf string, title string, content string")
    fresh = I.build_index(notes)
    same(got, fresh.postings, POSTINGS)
    same_index(I.load_index(spark, f"{tmp_path}/out/index"), fresh)
    I.build_index(latest_notes(read_table(spark, str(tmp_path), "indexed_notes"))).write(f"{tmp_path}/kept")
    shelf_jobs.delete_shelf(spark, str(tmp_path), f"{tmp_path}/deleted", index_dir=f"{tmp_path}/kept")
    left = published(spark, f"{tmp_path}/deleted/notes")
    assert sorted(r.shelf for r in left.collect()) == ["a", "a", "kept", "x", "y"]
    same_index(I.load_index(spark, f"{tmp_path}/kept"), I.build_index(left))


def test_note_requests_meet_the_shelves_as_they_then_are(spark, tmp_path):
    shelf_tables(spark, tmp_path)
    tables(spark, tmp_path, note_requests=[
        (1, MADE, "create", "a", "lost", None, "no such shelf any more"), (2, MADE, "create", "c", "1", None, "new"),
        (3, MADE, "update", "y", "5", "five", None), (4, MADE, "delete", "x", "6", None, None),
    ])
    got = {r.path.removeprefix(f"{BASE}/"): (r.shelf, r.title, r.content) for r in mutation_jobs.apply_all_requests(spark, str(tmp_path)).collect()}
    assert got == {
        "c/1.md": ("c", "1", "text of a/1.md"), "c/sub/2.md": ("c", "2", "text of a/sub/2.md"), "kept/3.md": ("kept", "3", "text of kept/3.md"),
        "c/1 1.md": ("c", "1 1", "new"), "y/five.md": ("y", "five", "text of x/5.md"),
    }


def test_one_search_from_the_stored_index(spark, small_dir):
    notes = latest_notes(read_table(spark, small_dir, "indexed_notes"))
    first = notes.where("title != ''").orderBy("path").first()
    log = spark.createDataFrame([(0, "search", first.shelf, first.title, None, None, None)], "query_id long, kind string, shelf string, query string, scope string, result_limit int, result_offset int")
    want = S.ranked_pages(S.parse_requests(log), notes).join(notes, "path").select("place", "path", "title", "content", "rank")
    assert want.count()
    same(search_jobs.search_basic_on_index(spark, small_dir, shelf=first.shelf, query=first.title), want)


def test_equal_prompts_are_answered_alike(spark):
    notes = spark.createDataFrame([("s", t) for t in ("b", "a", "A", "c", "a")] + [("other", "d")], "shelf string, title string")
    asked = spark.createDataFrame([(1, "s", "", 1), (2, "s", "", 3), (3, "s", None, None), (4, "s", "A", 9), (5, "s", "", 0)], "query_id long, shelf string, query string, result_limit int")
    got = {}
    for r in suggest(notes, asked).orderBy("query_id", "place").collect():
        got.setdefault(r.query_id, []).append(r.title)
    assert got == {1: ["A"], 2: ["A", "a", "b"], 3: ["A", "a", "b", "c"], 4: ["A", "a"]}


def test_an_index_without_rows_is_read_back(spark, tmp_path):
    none = spark.createDataFrame([], "path string, shelf string, title string, content string")
    I.build_index(none).write(f"{tmp_path}/index")
    I.write_index_delta(none, none, f"{tmp_path}/delta")
    same_index(I.apply_delta(I.load_index(spark, f"{tmp_path}/index"), I.load_index_delta(spark, f"{tmp_path}/delta")), I.build_index(none))
