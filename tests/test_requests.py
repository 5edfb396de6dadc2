"""Note and shelf request batches against a plain sequential model."""

import datetime as dt

import pandas as pd
import pytest

from quire.functions.text import WHITE_SPACE_CHARS
from quire.operators.note_requests import apply_requests, results
from quire.operators.shelf_requests import apply_shelf_requests as replay_shelves
from quire.plans import mutation_jobs, shelf_jobs

BASE = "/srv/notes/shelves"
FILES = "path string, modification_time timestamp, length long, content binary"
REQS = "seq long, op string, shelf string, title string, new_title string, content string"


def files_df(spark, paths):
    return spark.createDataFrame([(p, None, len(c), c) for p, c in paths], FILES)


def run_names(spark, existing, titles, shelf="s"):
    files = files_df(spark, [(f"{BASE}/{shelf}/{n}.md", b"x") for n in existing])
    req = spark.createDataFrame(
        [(i + 1, "create", shelf, t, None, None) for i, t in enumerate(titles)], REQS
    )
    out = results(apply_requests(files, req, BASE, by_family=True)).collect()
    return [r.name for r in sorted(out, key=lambda r: r.seq)]


@pytest.mark.parametrize(
    "existing,titles,names",
    [
        ([], ["Same Title"] * 3, ["Same Title", "Same Title 1", "Same Title 2"]),
        (["A", "A 2"], ["A", "A", "A"], ["A 1", "A 3", "A 4"]),
        ([], ["A 1", "A", "A"], ["A 1", "A", "A 2"]),
        ([], ["A", "A", "A 1"], ["A", "A 1", "A 1 1"]),
        ([], ["    ", "  padded ", "Note: Special Characters!"], ["Untitled", "padded", "Note: Special Characters!"]),
    ],
)
def test_unique_names(spark, existing, titles, names):
    assert run_names(spark, existing, titles) == names


def test_other_shelf_does_not_collide(spark):
    files = files_df(spark, [(f"{BASE}/other/A.md", b"x")])
    req = spark.createDataFrame([(1, "create", "s", "A", None, None)], REQS)
    assert results(apply_requests(files, req, BASE, by_family=True)).first().name == "A"


def test_update_rename_delete_statuses(spark):
    # made-up note files for the test
    files = files_df(spark, [(f"{BASE}/s/Content Note.md", b"Original"), (f"{BASE}/s/Bad.md", b"\xff\xfe"),
                             (f"{BASE}/s/Title Note.md", b"data")])
    req = spark.createDataFrame(
        [
            (1, "update", "s", "Content Note", None, "Updated"),
            (2, "update", "s", "Content Note", None, "Updated"),
            (3, "update", "s", "Title Note", "Renamed", None),
            (4, "update", "s", "Missing", None, "x"),
            (5, "update", "s", "Bad", None, "x"),
            (6, "delete", "s", "Renamed", None, None),
            (7, "delete", "s", "Renamed", None, None),
            (8, "create", "s", "Renamed", None, None),
        ],
        REQS,
    )
    got = {r.seq: (r.status, r.path) for r in results(apply_requests(files, req, BASE)).collect()}
    assert got[1] == ("ok", f"{BASE}/s/Content Note.md")
    assert got[2] == ("no_changes", f"{BASE}/s/Content Note.md")
    assert got[3] == ("ok", f"{BASE}/s/Renamed.md")
    assert got[4][0] == "not_found" and got[5][0] == "unreadable"
    assert got[6] == ("ok", f"{BASE}/s/Renamed.md") and got[7][0] == "not_found"
    assert got[8] == ("ok", f"{BASE}/s/Renamed.md")  # the name freed by the delete is reused


def _strip(t):
    return None if t is None else t.strip(WHITE_SPACE_CHARS)


def _norm(t):
    s = _strip(t)
    return s if s else "Untitled"


def note_model(files: pd.DataFrame, reqs: pd.DataFrame):
    """Apply all requests one by one over one dict of files (path -> bytes)."""
    state = {p: c for p, c in zip(files.path, files.content) if p.endswith(".md")}
    out = {}
    for r in reqs.sort_values("seq").itertuples():
        root = f"{BASE}/{r.shelf}"

        def free(t):
            if f"{root}/{t}.md" not in state:
                return t
            k = 1
            while f"{root}/{t} {k}.md" in state:
                k += 1
            return f"{t} {k}"

        if r.op == "create":
            p = f"{root}/{free(_norm(r.title))}.md"
            state[p] = (r.content or "").encode()
            out[r.seq] = ("ok", p)
            continue
        target = f"{root}/{r.title}.md"
        if target not in state:
            out[r.seq] = ("not_found", None)
            continue
        try:
            old = bytes(state[target]).decode("utf-8")
        except UnicodeDecodeError:
            out[r.seq] = ("unreadable", None)
            continue
        if r.op == "delete":
            del state[target]
            out[r.seq] = ("ok", target)
            continue
        text = r.content if r.content is not None else old
        if r.new_title is None or _norm(r.new_title) == _strip(r.title):
            if text == old:
                out[r.seq] = ("no_changes", target)
            else:
                state[target] = text.encode()
                out[r.seq] = ("ok", target)
            continue
        p = f"{root}/{free(_norm(r.new_title))}.md"
        state[p] = text.encode()
        del state[target]
        out[r.seq] = ("ok", p)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_note_requests_match_sequential_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    files = pd.read_parquet(f"{data_dir}/note_files.parquet")
    reqs = pd.read_parquet(f"{data_dir}/note_requests.parquet")
    reqs = reqs.astype(object).where(reqs.notna(), None)
    want = note_model(files, reqs)
    got = {r.seq: (r.status, r.path) for r in mutation_jobs.apply_note_requests(spark, data_dir).collect()}
    assert got == want


def shelf_model(names, counts, reqs: pd.DataFrame):
    import re

    bad = re.compile(r'[/\\:"*?<>|]')
    names = set(names)
    out = {}
    for r in reqs.sort_values("seq").itertuples():
        def valid(n):
            t = _strip(n)
            return t if t and not bad.search(t) else None

        if r.op == "create":
            t = valid(r.name)
            out[r.seq] = ("invalid_input", None) if t is None else ("already_exists", None) if t in names else ("created", t)
            if out[r.seq][0] == "created":
                names.add(t)
        elif r.op == "open":
            out[r.seq] = ("ok", r.name) if r.name in names else ("not_found", None)
        elif r.op == "ensure":
            out[r.seq] = ("ok", r.name) if r.name in names else ("created", r.name)
            names.add(r.name)
        elif r.op == "rename":
            t = valid(r.new_name)
            if r.name not in names:
                out[r.seq] = ("not_found", None)
            elif t is None:
                out[r.seq] = ("invalid_input", None)
            elif t in names:
                out[r.seq] = ("already_exists", None)
            else:
                names.discard(r.name)
                names.add(t)
                out[r.seq] = ("ok", t)
        elif r.op == "delete":
            out[r.seq] = ("ok", r.name) if r.name in names else ("not_found", None)
            names.discard(r.name)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_shelf_requests_match_sequential_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    dirs = pd.read_parquet(f"{data_dir}/shelf_dirs.parquet")
    reqs = pd.read_parquet(f"{data_dir}/shelf_requests.parquet")
    reqs = reqs.astype(object).where(reqs.notna(), None)
    want = shelf_model(dirs.name, {}, reqs)
    got = {r.seq: (r.status, r.shelf) for r in shelf_jobs.apply_shelf_requests(spark, data_dir).collect()}
    assert got == want


def test_shelf_renames_chain_and_collide(spark):
    # made-up shelves and requests for the test
    dirs = spark.createDataFrame([("a", f"{BASE}/a", None), ("b", f"{BASE}/b", None)], "name string, root string, created_at timestamp")
    files = files_df(spark, [(f"{BASE}/a/x.md", b"1"), (f"{BASE}/a/sub/y.md", b"2")])
    req = spark.createDataFrame(
        [
            (1, None, "rename", "a", "b"),
            (2, None, "rename", "a", " c "),
            (3, None, "rename", "c", "d"),
            (4, None, "create", " d ", None),
            (5, None, "rename", "d", "bad/name"),
            (6, None, "delete", "d", None),
            (7, None, "ensure", "d", None),
            (8, None, "create", "", None),
        ],
        "seq long, requested_at timestamp, op string, name string, new_name string",
    )
    got = {r.seq: (r.status, r.shelf, r.moved_notes, r.deleted_files) for r in replay_shelves(dirs, req, files.select("path"), BASE).collect()}
    assert got[1][0] == "already_exists"
    assert got[2] == ("ok", "c", 2, 0)
    assert got[3] == ("ok", "d", 2, 0)
    assert got[4][0] == "already_exists"
    assert got[5][0] == "invalid_input"
    assert got[6] == ("ok", "d", 0, 2)
    assert got[7][0] == "created"
    assert got[8][0] == "invalid_input"


def test_large_single_title_family_matches_model(spark):
    # made-up files and requests: one family takes most requests, with gaps and odd suffixes
    existing = ["Untitled", "Untitled 2", "Untitled 5", "Untitled 05", "Untitled 1 1", "Other"]
    titles = ["  ", "Untitled", "", "Untitled "] * 30
    want_model = note_model(
        pd.DataFrame({"path": [f"{BASE}/s/{n}.md" for n in existing], "content": [b"x"] * len(existing)}),
        pd.DataFrame({"seq": range(1, len(titles) + 1), "op": "create", "shelf": "s", "title": titles,
                      "new_title": None, "content": None}),
    )
    got = run_names(spark, existing, titles)
    assert [f"{BASE}/s/{n}.md" for n in got] == [want_model[i + 1][1] for i in range(len(titles))]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_create_batch_matches_sequential_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    files = pd.read_parquet(f"{data_dir}/note_files.parquet")
    reqs = pd.read_parquet(f"{data_dir}/note_requests.parquet")
    reqs = reqs.astype(object).where(reqs.notna(), None)
    want = note_model(files, reqs[reqs.op == "create"])
    got = {r.seq: ("ok", r.path) for r in mutation_jobs.create_notes(spark, data_dir).collect()}
    assert got == want


def test_written_shelves_and_files_follow_all_requests(spark, tmp_path):
    # made-up shelves, files and requests for the test
    made = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(n, f"{BASE}/{n}", made) for n in ("a", "kept", "gone", "x", "y")], "name string, root string, created_at timestamp").write.parquet(f"{tmp_path}/shelf_dirs.parquet")
    files_df(spark, [(f"{BASE}/{p}", p.encode()) for p in ("a/1.md", "a/sub/2.md", "kept/3.md", "gone/4.md", "x/5.md", "y/6.md")]).write.parquet(f"{tmp_path}/note_files.parquet")
    requests = [
        ("rename", "a", "b"), ("rename", "b", "c"),  # a chain
        ("create", "new", None), ("delete", "new", None),  # made and dropped again
        ("ensure", "kept", None), ("ensure", "fresh", None),
        ("delete", "gone", None), ("create", "gone", None),  # back, but empty
        ("rename", "x", "t"), ("rename", "y", "x"), ("rename", "t", "y"),  # two names swapped
    ]
    spark.createDataFrame([(i, made, *r) for i, r in enumerate(requests)], "seq long, requested_at timestamp, op string, name string, new_name string").write.parquet(f"{tmp_path}/shelf_requests.parquet")
    assert shelf_jobs.apply_shelf_requests(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == len(requests)
    shelves = sorted((r.name, r.root, r.created_at) for r in spark.read.parquet(f"{tmp_path}/out/shelves").collect())
    assert shelves == [(n, f"{BASE}/{n}", t) for n, t in (("c", made), ("fresh", None), ("gone", None), ("kept", made), ("x", made), ("y", made))]
    moved = {(r.path, r.shelf, bytes(r.content).decode()) for r in spark.read.parquet(f"{tmp_path}/out/note_files").collect()}
    assert moved == {
        (f"{BASE}/c/1.md", "c", "a/1.md"), (f"{BASE}/c/sub/2.md", "c", "a/sub/2.md"), (f"{BASE}/kept/3.md", "kept", "kept/3.md"),
        (f"{BASE}/y/5.md", "y", "x/5.md"), (f"{BASE}/x/6.md", "x", "y/6.md"),
    }


def test_change_events_carry_the_text(spark, small_dir, tmp_path):
    mutation_jobs.apply_note_requests(spark, small_dir, out_dir=str(tmp_path))
    before = {r.path for r in spark.read.parquet(f"{small_dir}/note_files.parquet").select("path").collect()}
    after = {r.path: r.content for r in spark.read.parquet(f"{tmp_path}/notes").collect()}
    events = spark.read.parquet(f"{tmp_path}/changes").collect()
    assert {e.kind for e in events} == {"create", "modify", "remove"}
    for e in events:
        assert e.kind == ("remove" if e.path not in after else "modify" if e.path in before else "create")
        assert e.content == after.get(e.path) and e.ts is not None and e.seq is not None


def test_files_of_a_folder_that_becomes_a_shelf_move_with_it(spark):
    dirs = spark.createDataFrame([("listed", f"{BASE}/listed", None)], "name string, root string, created_at timestamp")
    files = spark.createDataFrame([(f"{BASE}/{p}",) for p in ("loose/1.md", "gone/2.md", "untouched/3.md", "listed/4.md", "target/5.md")], "path string")
    asked = [("ensure", "loose", None), ("rename", "loose", "named"), ("ensure", "gone", None), ("delete", "gone", None), ("open", "untouched", None), ("rename", "listed", "target"), ("rename", "target", "last")]
    req = spark.createDataFrame([(i, None, *r) for i, r in enumerate(asked)], "seq long, requested_at timestamp, op string, name string, new_name string")
    rows = replay_shelves(dirs, req, files, BASE).collect()
    assert {r.seq: (r.status, r.moved_notes) for r in rows if r.rtype == "result"} == {0: ("created", 0), 1: ("ok", 1), 2: ("created", 0), 3: ("ok", 0), 4: ("not_found", 0), 5: ("ok", 1), 6: ("ok", 2)}
    moved = {r.origin: r.shelf for r in rows if r.rtype == "state" and r.origin and r.origin != r.shelf}
    assert moved == {"loose": "named", "gone": None, "listed": "last", "target": "last"}
    assert [r.shelf for r in rows if r.rtype == "state" and not r.origin] == ["named"]
