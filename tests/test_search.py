"""Search semantics on a small hand-made corpus (titles and contents below)."""

import math
import re

import pytest

from quire.functions.query_text import query_tokens
from quire.operators import search as S
from quire.operators.suggest import suggest

SHELF = "s"
CORPUS = [
    ("d1", "Rust Basics", "rust programming for the beginner"),
    ("d2", "Rust Tutorial", "Programming in Rust. A tutorial."),
    ("d3", "Cooking", "remove rust from a pan"),
    ("d4", "Café notes", "crème brûlée"),
    ("d5", "Empty", ""),
]


@pytest.fixture(scope="module")
def notes(spark):
    return spark.createDataFrame([(SHELF, p, t, c) for p, t, c in CORPUS], "shelf string, path string, title string, content string")


def requests(spark, queries, scope=None):
    rows = [(i, SHELF, q, scope, None, None) for i, q in enumerate(queries)]
    df = spark.createDataFrame(rows, "query_id long, shelf string, query string, scope string, result_limit int, result_offset int")
    return S.with_signature(df.withColumn("qtokens", query_tokens("query")))


def answer(spark, notes, matcher, query, scope=None):
    req = requests(spark, [query], scope)
    m = matcher(S.signatures(req), notes)
    return sorted(r.path for r in req.select("sig").join(m, "sig").select("path").collect())


@pytest.mark.parametrize(
    "matcher,query,scope,expected",
    [
        (S.match_first, "rust", None, ["d1", "d2", "d3"]),
        (S.match_first, "rust", "title", ["d1", "d2"]),
        (S.match_first, "rust", "content", ["d1", "d2", "d3"]),
        (S.match_phrase, "rust programming", None, ["d1"]),
        (S.match_all, "rust programming", None, ["d1", "d2"]),
        (S.match_any, "cooking tutorial", None, ["d2", "d3"]),
        (S.match_first_not_others, "rust beginner", None, ["d2", "d3"]),
        (S.match_first, "cafe", None, ["d4"]),
        (S.match_first, "CAFÉ", None, ["d4"]),
        (S.match_prefix, "prog", None, ["d1", "d2"]),
        (S.match_first, "missing", None, []),
        (S.match_initial, "rust", None, ["d1", "d2"]),
        (S.match_initial, "programming", "content", ["d2"]),
        (S.match_near, "rust beginner", None, ["d1"]),
        (S.match_phrase, "programming rust", None, []),
    ],
)
def test_matches(spark, notes, matcher, query, scope, expected):
    assert answer(spark, notes, matcher, query, scope) == expected


def test_near_distance(spark):
    words = ["a"] + ["x"] * 10 + ["b"] + ["x"] * 11 + ["c"]
    notes = spark.createDataFrame([(SHELF, "n", "t", " ".join(words))], "shelf string, path string, title string, content string")
    assert answer(spark, notes, S.match_near, "a b") == ["n"]       # 10 tokens between
    assert answer(spark, notes, S.match_near, "b c") == []          # 11 tokens between
    assert answer(spark, notes, S.match_near, "a b c") == []        # span too wide for three


def test_bm25_values(spark, notes):
    req = requests(spark, ["programming", "rust"])
    scored = {(r.sig, r.path): r.rank for r in S.relevance(S.signatures(req), notes).collect()}
    sig_of = {r.query_id: r.sig for r in req.collect()}
    idf = math.log(3.5 / 2.5)
    expected = -idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 7 / 5))
    assert scored[(sig_of[0], "d1")] == pytest.approx(expected, abs=1e-9)
    assert scored[(sig_of[0], "d1")] == scored[(sig_of[0], "d2")]
    # rust is in 3 of 5 notes: idf is negative and floored at 1e-6
    assert -1e-5 < scored[(sig_of[1], "d1")] < 0


def test_paging_concatenates_and_counts_agree(spark, notes):
    base = requests(spark, ["rust"]).collect()[0]
    rows = [(i, SHELF, "rust", None, 2, 2 * i) for i in range(3)] + [(9, SHELF, "rust", None, 0, None)]
    df = spark.createDataFrame(rows, "query_id long, shelf string, query string, scope string, result_limit int, result_offset int")
    req = S.with_signature(df.withColumn("qtokens", query_tokens("query")))
    pages = S.ranked_pages(req, notes).collect()
    by_q = {}
    for r in pages:
        by_q.setdefault(r.query_id, []).append((r.place, r.path))
    concatenated = [p for q in range(3) for _, p in sorted(by_q.get(q, []))]
    full = [r.path for r in sorted(S.all_places(req.where("query_id = 0"), notes).collect(), key=lambda r: r.place)]
    assert concatenated == full and len(full) == 3
    assert 9 not in by_q  # limit 0 gives nothing
    assert base.sig is not None


def test_suggest_by_letters(spark):
    # made-up titles; the model compares every title with every prompt
    titles = ["abc", "xabc", "Xabcd", "ab", "a_c", "zzabczz", "ABCabc", "éabc", "a%bcd", "", "x", "abd abc", "bcd", "bca bcd"]
    prompts = ["%abc", "_abc", "%bcd", "a%bcd", "%ab", "%", "_", "%abc%bcd", "%nothere", "ab%abc", "%ABC", "é%c", "a", "%bca%b", "abc"]
    notes = spark.createDataFrame([(shelf, f"{shelf}{i}", t) for shelf in "st" for i, t in enumerate(titles)], "shelf string, path string, title string")
    asked = spark.createDataFrame([(i, "s", p, 100) for i, p in enumerate(prompts)], "query_id long, shelf string, query string, result_limit int")
    got = {}
    for r in suggest(notes, asked).orderBy("query_id", "place").collect():
        got.setdefault(r.query_id, []).append(r.title)
    for i, prompt in enumerate(prompts):
        like = re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in prompt), re.IGNORECASE)
        assert got.get(i, []) == sorted((t for t in titles if like.match(t)), key=str.encode), prompt


def test_suggest(spark):
    titles = ["rust a", "Rust b", "Rust b", "RUSTY", "Trust", "100% x", "é", "É", "1000 y"]
    notes = spark.createDataFrame([(SHELF, f"p{i}", t) for i, t in enumerate(titles)], "shelf string, path string, title string")
    reqs = spark.createDataFrame(
        [(1, SHELF, "rust", None), (2, SHELF, "é", None), (3, SHELF, "100%", None), (4, SHELF, "rust", 2), (5, SHELF, "1_0", None)],
        "query_id long, shelf string, query string, result_limit int",
    )
    got = {}
    for r in suggest(notes, reqs).collect():
        got.setdefault(r.query_id, []).append((r.place, r.title))
    assert [t for _, t in sorted(got[1])] == ["RUSTY", "Rust b", "rust a"]
    assert [t for _, t in sorted(got[2])] == ["é"]
    assert [t for _, t in sorted(got[3])] == ["100% x", "1000 y"]  # '%' is a wildcard
    assert [t for _, t in sorted(got[4])] == ["RUSTY", "Rust b"]
    assert [t for _, t in sorted(got[5])] == ["100% x", "1000 y"]


@pytest.mark.parametrize(
    "query,expected",
    [
        ("title:rust AND (programming OR tutorial) NOT beginner", ["d2"]),
        ("rust NOT beginner", ["d2", "d3"]),
        ('"rust programming"', ["d1"]),
        ("cooking OR tutorial", ["d2", "d3"]),
        ("prog*", ["d1", "d2"]),
        ("^crème", ["d4"]),
        ("NEAR(rust beginner, 3)", ["d1"]),
        ("NEAR(rust beginner, 2)", []),
        ("content:rust title:cooking", ["d3"]),
        ("rust programming OR cafe", ["d1", "d2", "d4"]),
        ('"unbalanced', []),
        ("", []),
    ],
)
def test_query_language(spark, notes, query, expected):
    from quire.operators.query_language import advanced_search

    rows = [(1, SHELF, query, None, None, None)]
    req = spark.createDataFrame(rows, "query_id long, shelf string, query string, scope string, result_limit int, result_offset int")
    got = advanced_search(req, notes).collect()
    assert sorted(r.path for r in got) == expected
    ranks = [r.rank for r in sorted(got, key=lambda r: r.place)]
    assert ranks == sorted(ranks)


def test_one_search_equals_its_part_of_the_batch(spark, small_dir):
    from quire.plans import search_jobs

    batch = search_jobs.search_batch(spark, small_dir).collect()
    query = max(r.query_id for r in batch)
    one = search_jobs.search_one(spark, small_dir, query).collect()
    assert {(r.place, r.path, r.title) for r in one} == {(r.place, r.path, r.title) for r in batch if r.query_id == query}


def test_requests_meet_only_the_notes_with_their_rarest_word(spark):
    rows = [(SHELF, f"n{i:02}", "t", f"common w{i}") for i in range(20)]
    notes = spark.createDataFrame(rows, "shelf string, path string, title string, content string")
    sigs = S.signatures(requests(spark, [f"common w{i}" for i in range(20)]))
    nt = S.needed_postings(S.signature_terms(sigs), notes)
    met = S.meetings(S.holding_rarest(sigs, nt), nt, "tf_title", "tf_content")
    assert met.count() == 20  # not one row for each of the 20 notes with 'common'
    assert S.match_all(sigs, notes).count() == 20


def test_matches_name_all_requests_they_answer(spark, notes):
    sigs = S.signatures(requests(spark, ["rust tutorial", "Rust tutorial", "cooking"]), asked=True)
    for matches in (S.match_all(sigs, notes), S.relevance(sigs, notes)):
        assert sorted((r.path, sorted(r.asked)) for r in matches.collect()) == [("d2", [0, 1]), ("d3", [2])]


def test_deep_pages_of_one_request_leave_others_alone(spark, notes):
    rows = [(0, SHELF, "rust", None, 1, 2), (1, SHELF, "rust", None, 1, None), (2, SHELF, "programming", None, None, None)]
    df = spark.createDataFrame(rows, "query_id long, shelf string, query string, scope string, result_limit int, result_offset int")
    pages = S.ranked_pages(S.with_signature(df.withColumn("qtokens", query_tokens("query"))), notes).collect()
    assert sorted((r.query_id, r.place) for r in pages) == [(0, 3), (1, 1), (2, 1), (2, 2)]


def test_tasks_cut_matches_to_the_deepest_page_before_they_move(spark, notes):
    pages = S.ranked_pages(requests(spark, ["rust", "programming"]), notes)
    assert "WindowGroupLimit" in pages._jdf.queryExecution().executedPlan().toString()


def test_blocks_of_notes_and_parts_of_requests_give_the_same_matches(spark, monkeypatch):
    from quire.operators import blocks

    rows = [(SHELF, f"n{i:02}", f"w{i % 3}", f"common w{i % 5} x w{i % 7}") for i in range(40)]
    notes = spark.createDataFrame(rows, "shelf string, path string, title string, content string")
    sigs = S.signatures(requests(spark, ["common", "w1 w2", "common w3", "w4 common", "x w6", "w"])).cache()
    matchers = (S.match_all, S.match_any, S.match_phrase, S.match_near, S.match_first_not_others, S.match_prefix, S.relevance)
    whole = [sorted(map(tuple, m(sigs, notes).collect())) for m in matchers]
    monkeypatch.setattr(blocks, "TOKENS_PER_BLOCK", 50)
    monkeypatch.setattr(blocks, "REQUESTS_PER_PART", 2)
    assert [sorted(map(tuple, m(sigs, notes).collect())) for m in matchers] == whole
    assert all(whole)
