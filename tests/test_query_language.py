"""The full query language: trees and results written out by hand."""

from math import log

import pytest

from quire.operators.index import build_index, load_index
from quire.operators.query_language import Malformed, Query, advanced_search, malformed_queries, phrases_found, readable_queries, with_key
from quire.plans import search_jobs

REQUEST = "query_id long, shelf string, query string, scope string, result_limit int, result_offset int"
NOTE = "path string, shelf string, title string, content string"


@pytest.mark.parametrize(
    "query,tree",
    [
        ("a", 0),
        ("a b", ("AND", [0, 1])),
        ("a OR b AND c", ("OR", [0, ("AND", [1, 2])])),
        ("a AND b NOT c", ("AND", [0, ("NOT", [1, 2])])),
        ("a b NOT c d", ("NOT", [("AND", [0, 1]), ("AND", [2, 3])])),
        ("(a OR b) AND c", ("AND", [("OR", [0, 1]), 2])),
        ("a NOT b NOT c", ("NOT", [0, 1, 2])),
        ('a "..." b', ("AND", [0, 2])),  # a text without tokens doesn't count beside others
        ("NEAR near", ("AND", [0, 1])),
        (" ", None),
    ],
)
def test_trees(query, tree):
    assert Query(query).tree == tree


def test_parts():
    parts = Query('title:(content:a OR ^"b ""c"""*) NOT NEAR(d "e f" *, 3)').parts
    assert parts == [
        ([], None, False, [("a", False, False)]),
        (["title"], None, False, [('b "c"', True, True)]),
        (["title", "content"], 3, True, [("d", False, False), ("e f", True, False)]),
    ]


@pytest.mark.parametrize("query", ['"a', "(a", "a)", "a AND", "OR a", "a AND OR b", "a-b", "a, b", "(a) b", "a (b)", "body:a", "title:", "NEAR(a, b)", "NEAR()", "*", "a **", "()", "^", "a.", "NOT a"])
def test_malformed(query):
    with pytest.raises(Malformed):
        Query(query)


def test_deep_queries(spark):
    # made-up notes; the last query is nested more deeply than Python calls usually go
    notes = spark.createDataFrame([("p1", "s", "", "a b"), ("p2", "s", "", "c"), ("p3", "s", "", "b")], NOTE)
    deep = "(" * 400 + "a OR c" + ")" * 400
    mixed = "(b NOT " * 150 + "c" + ")" * 150
    got = answers(spark, notes, [(deep, None), (mixed, None), ("(b NOT a) OR c", None), ("b NOT (a OR c)", None)])
    assert [{path for path, _ in found} for found in got] == [{"p1", "p2"}, set(), {"p2", "p3"}, {"p3"}]
    assert malformed_queries(spark.createDataFrame([(1, "s", deep, None, None, None), (2, "s", "((a", None, None, None)], REQUEST)).count() == 1


def answers(spark, notes, searches):
    req = spark.createDataFrame([(i, "s", q, scope, None, None) for i, (q, scope) in enumerate(searches)], REQUEST)
    out = [[] for _ in searches]
    for r in advanced_search(req, notes).orderBy("query_id", "place").collect():
        out[r.query_id].append((r.path, r.rank))
    return out


def test_results(spark, tmp_path):
    # made-up notes and searches for the test
    notes = spark.createDataFrame(
        [
            ("p1", "s", "rust", "iron ore and more iron"), ("p2", "s", "iron", "rust never sleeps, rusty gate"), ("p3", "s", "a b", "c"),
            ("p4", "s", None, "a x x b x x x c a b"), ("p5", "other", "rust", "rust"), ("p6", "s", "", None),
        ], NOTE,
    )
    searches = {
        ("title:rust", None): {"p1"}, ("content:(rust)", None): {"p2"}, ("title:(content:rust)", None): set(), ("title:(rust OR content:rust)", None): {"p1"},
        ("title:rust", "content"): set(), ("iron AND content:rust", None): {"p2"}, ("rust NOT title:(content:rust)", None): {"p1", "p2"},
        ('"a b"', None): {"p3", "p4"}, ('"b c"', None): set(), ('"and mo"*', None): {"p1"}, ("^a", None): {"p3", "p4"}, ("^b", None): set(), ('"a b c"', None): set(),
        ("NEAR(a b, 1)", None): {"p3", "p4"}, ("NEAR(a c, 0)", None): {"p4"}, ('NEAR("x x" c "a b", 0)', None): set(), ('NEAR("x x" c "a b", 2)', None): {"p4"},
        ("NEAR(b c)", None): {"p4"}, ("rus* NOT iron", None): set(), ("sleeps OR ore", None): {"p1", "p2"}, ("a-b", None): set(), (None, None): set(), ("...", None): set(),
    }
    assert [{p for p, _ in found} for found in answers(spark, notes, searches)] == list(searches.values())
    build_index(notes).write(f"{tmp_path}/index")
    assert answers(spark, load_index(spark, f"{tmp_path}/index"), searches) == answers(spark, notes, searches)


def test_ranks_sum_over_phrases(spark):
    # made-up notes for the test
    texts = {"p1": ("red", "red wine red wine"), "p2": ("wine", "white wine"), "p3": ("", "beer"), "p4": ("", "water"), "p5": ("", "tea and redder milk"), "p6": ("", "x"), "p7": ("", "y")}
    notes = spark.createDataFrame([(p, "s", *t) for p, t in texts.items()], NOTE)
    mean = sum(len(f"{a} {b}".split()) for a, b in texts.values()) / len(texts)

    def weight(tf, holding, length):
        return log((len(texts) - holding + 0.5) / (holding + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))

    phrase, prefix, both, equal = answers(spark, notes, [('content:"red wine"', None), ("red*", None), ('"red wine" OR beer NOT tea', None), ("beer OR water", None)])
    assert phrase == [("p1", pytest.approx(-weight(2, 1, 5)))]
    assert dict(prefix) == {"p1": pytest.approx(-weight(3, 2, 5)), "p5": pytest.approx(-weight(1, 2, 4))}
    assert dict(both) == {"p1": pytest.approx(-weight(2, 1, 5)), "p3": pytest.approx(-weight(1, 1, 1))}
    assert [p for p, _ in equal] == ["p3", "p4"]


def test_malformed_queries_are_reported(spark, small_dir, tmp_path):
    req = spark.createDataFrame([(1, "s", "a AND", None, None, None), (2, "s", "a", None, None, None), (3, "s", "a AND", None, None, None)], REQUEST)
    assert {(r.query_id, r.query) for r in malformed_queries(req).collect()} == {(1, "a AND"), (3, "a AND")}
    found = search_jobs.advanced_search_results(spark, small_dir, out_dir=str(tmp_path))
    assert found.columns == ["search_id", "place", "path", "title", "rank"]
    wrong = {r.query_id for r in spark.read.parquet(f"{tmp_path}/errors").collect()}
    assert not wrong & {r.search_id for r in found.collect()}


def test_places_found_stay_small_for_long_queries(spark):
    # made-up notes and a query of 200 words
    notes = spark.createDataFrame([("p", "s", "t", "a b a")], NOTE)
    query = " OR ".join(["a", '"a b"', *(f"w{i}" for i in range(200))])
    found = phrases_found(readable_queries(with_key(spark.createDataFrame([(1, "s", query, None, None, None)], REQUEST))), notes).collect()
    assert sorted((r.number, r.part, r.col, r.start) for r in found) == [(0, 0, "content", 0), (0, 0, "content", 2), (0, 1, "content", 0)]
    assert max(len(str(r)) for r in found) < 300
