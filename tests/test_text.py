"""Row-level text rules: tokens, titles, paths, names."""

from pyspark.sql import functions as F

from quire.functions import text as X
from quire.functions.query_text import query_tokens


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tokens_fold_case_and_latin_accents(spark):
    got = one_col(spark, ["Crème CREME café", "it's snake_case", "", None, "Ωmega ёж 42x"], X.tokens)
    assert got[0] == ["creme", "creme", "cafe"]
    assert got[1] == ["it", "s", "snake", "case"]
    assert got[2] == [] and got[3] == []
    assert got[4] == ["ωmega", "ёж", "42x"]  # non-Latin letters keep their marks


def test_title_from_path(spark):
    paths = ["/r/a.b.md", "/r/ pad .md", "/r/Note: x.md", "/r/   .md", "/r/.x.md", "/r/.md", "/r/noext",
             "/r/ nbsp　.md"]
    assert one_col(spark, paths, X.title_from_path) == ["a.b", "pad", "Note: x", "", ".x", ".md", "noext", "nbsp"]


def test_normalize_title(spark):
    assert one_col(spark, ["  padded ", "    ", "Note: Special Characters!", None, "　x "],
                   X.normalize_title) == ["padded", "Untitled", "Note: Special Characters!", None, "x"]


def test_markdown_name(spark):
    paths = ["/r/A.md", "/r/.h.md", "/r/_u.md", "/r/X.MD", "/r/t.txt", "/r/.md", "/r/.hid/i.md", "/r/a.md.txt"]
    assert one_col(spark, paths, X.is_markdown_name) == [True, False, True, False, False, False, True, False]


def test_valid_shelf_name(spark):
    names = ["", "  ", "a/b", "a\\b", "a:b", 'a"b', "a*b", "a?b", "a<b", "a>b", "a|b", "  ok ", None]
    assert one_col(spark, names, X.valid_shelf_name) == [False] * 11 + [True, None]


def test_shelf_of_path(spark):
    got = one_col(spark, ["/srv/notes/shelves/inbox/a.md", "/srv/notes/shelves/Old Notes /x/y.md",
                          "/srv/notes/shelves/top.md", "/elsewhere/a.md"],
                  lambda c: X.shelf_of_path(c, "/srv/notes/shelves"))
    assert got == ["inbox", "Old Notes ", None, None]


def test_utf8_validity(spark):
    got = one_col(spark, [b"ok", b"\xef\xbb\xbfbom", b"", b"bad \xff", b"cut \xe2\x82"], X.is_valid_utf8, "binary")
    assert got == [True, True, True, False, False]


def test_query_tokens_drop_operators_and_prefixes(spark):
    queries = ['title:zelshi AND (zelshi OR elvenbra)', 'NEAR(a b, 5)', '"plavin', 'lu*', '^raplaost',
               'and Or not', '  ', 'content:Café NOT x']
    assert one_col(spark, queries, query_tokens) == [
        ["zelshi", "zelshi", "elvenbra"], ["a", "b", "5"], ["plavin"], ["lu"], ["raplaost"],
        ["and", "or", "not"], [], ["cafe", "x"],
    ]


def test_combining_marks_do_not_split_words(spark):
    for split in (X.tokens, query_tokens):
        assert one_col(spark, ["İstanbul re\u0301sume\u0301"], split) == [["istanbul", "resume"]]
