"""The full search query language, answered for many requests at once.

From loosest to tightest::

    query    := and ('OR' and)*
    and      := not ('AND' not)*
    not      := adjacent ('NOT' adjacent)*        left without right
    adjacent := [column ':'] '(' query ')' | part part*        parts side by side must all hold
    part     := [column ':'] (['^'] phrase | 'NEAR' '(' phrase+ [',' k] ')')
    phrase   := (word | '"' text '"') ['*']

A phrase's tokens stand side by side in one column; ``*`` makes its last token
a prefix, ``^`` demands that it begins the column. In NEAR one column holds all
phrases with at most k tokens between the end of any and the start of the last.
Column filters and the request's own scope only narrow each other. A blank
query finds nothing, and one that breaks these rules is reported as an error.

Python reads each distinct query once. Its phrases and its tree, as a list of
steps, then go to the blocks in which the notes lie, and only notes for which a
query holds move from there. The number of stages depends neither on the
requests nor on how deep they are nested.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens
from quire.operators import search as S
from quire.operators.blocks import COLUMN, NONE, NOTE, Block, among, bm25_term, in_blocks, match_batches, met
from quire.operators.index import SearchIndex, token_occurrences
from quire.session import checkpoint_root, ship_package_code, stored

ship_package_code()

COLUMNS = ("title", "content")
OPERATORS = ("OR", "AND", "NOT")  # loosest first
NEAR_DISTANCE = 10
SAME_RANK_DECIMALS = 12
_SPACE = r"[\x00-\x20\x7F]*"
_SYMBOL = re.compile(_SPACE + r'("(?:[^"]|"")*"|[():,*^]|[A-Za-z0-9_\x80-\U0010FFFF]+)')

PHRASE = "struct<text:string,prefix:boolean,initial:boolean>"
PARSED = f"error string, steps array<int>, parts array<struct<columns:array<string>,near:int,negated:boolean,phrases:array<{PHRASE}>>>"


class Malformed(ValueError):
    """A query that breaks the rules of the language."""


def symbols(query: str) -> list[str]:
    """Quoted texts, words and marks of a query."""
    found, at = [], 0
    end = len(re.sub(_SPACE + r"\Z", "", query))
    while at < end:
        symbol = _SYMBOL.match(query, at)
        if not symbol:
            raise Malformed(f"unexpected {query[at:].strip()[:1]!r}")
        found.append(symbol[1])
        at = symbol.end()
    return found


def has_token(text: str) -> bool:
    return any(unicodedata.category(c)[0] in "LN" or unicodedata.category(c) == "Co" for c in text)


class Query:
    """A query's tree and its parts.

    ``tree`` is a part's number or (operator, [trees]), null for a blank query;
    ``parts`` are (columns, near, negated, phrases) with phrases (text, prefix, initial).
    """

    def __init__(self, query: str | None):
        self.left, self.parts = symbols(query or "")[::-1], []
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(limit + 6 * len(self.left))  # a parenthesis takes five calls
        try:
            self.tree = self.operation(0, COLUMNS, False) if self.left else None
            self.steps = steps_of(self.tree) if self.left == [] else []
        finally:
            sys.setrecursionlimit(limit)
        if self.left:
            raise Malformed(f"no operator before {self.left[-1]!r}")

    def next(self, place: int = 0) -> str | None:
        return self.left[-1 - place] if place < len(self.left) else None

    def take(self, wanted: str | None = None) -> str:
        if not self.left or wanted not in (None, self.left[-1]):
            raise Malformed(f"{wanted or 'a word'} is missing")
        return self.left.pop()

    def operation(self, level: int, columns: tuple, negated: bool):
        if level == len(OPERATORS):
            return self.adjacent(columns, negated)
        sides = [self.operation(level + 1, columns, negated)]
        while self.next() == OPERATORS[level]:
            self.take()
            sides.append(self.operation(level + 1, columns, negated or OPERATORS[level] == "NOT"))
        return sides[0] if len(sides) == 1 else (OPERATORS[level], sides)

    def filtered(self, columns: tuple) -> tuple:
        if self.next(1) != ":":
            return columns
        if (name := self.take()) not in COLUMNS:
            raise Malformed(f"no column {name!r}")
        self.take(":")
        return tuple(c for c in columns if c == name)

    def adjacent(self, columns: tuple, negated: bool):
        own = self.filtered(columns)
        if self.next() == "(":
            self.take()
            inner = self.operation(0, own, negated)
            self.take(")")
            return inner
        found = [self.part(own, negated)]
        while self.next() not in (None, "(", ")", *OPERATORS):
            own = self.filtered(columns)
            found.append(self.part(own, negated))
        worded = [n for n in found if self.parts[n][3]] or found[:1]  # parts without any token don't count beside others
        return worded[0] if len(worded) == 1 else ("AND", worded)

    def part(self, columns: tuple, negated: bool) -> int:
        near = None
        if self.next() == "NEAR" and self.next(1) == "(":
            self.take(), self.take()
            near, phrases = NEAR_DISTANCE, [self.phrase()]
            while self.next() not in (",", ")"):
                phrases.append(self.phrase())
            if self.next() == ",":
                self.take()
                if not re.fullmatch("[0-9]{1,9}", distance := self.take()):
                    raise Malformed(f"{distance!r} is no distance")
                near = int(distance)
            self.take(")")
        else:
            initial = self.next() == "^" and bool(self.take())
            phrases = [self.phrase(initial)]
        self.parts.append((list(columns), near, negated, [p for p in phrases if has_token(p[0])]))
        return len(self.parts) - 1

    def phrase(self, initial: bool = False) -> tuple[str, bool, bool]:
        text = self.take()
        if text in OPERATORS or text in tuple("():,*^"):
            raise Malformed(f"a word is missing before {text!r}")
        if text.startswith('"'):
            text = text[1:-1].replace('""', '"')
        return text, self.next() == "*" and bool(self.take()), initial


def steps_of(tree) -> list[int]:
    """A tree as steps for ``HOLDS``: a part's number looks for the part, -1, -2 and -3 join the last two results by OR, AND and NOT."""
    if tree is None:
        return []
    if isinstance(tree, int):
        return [tree]
    operator, (first, *others) = tree
    steps = steps_of(first)
    for side in others:
        steps += [*steps_of(side), -1 - OPERATORS.index(operator)]
    return steps


#: In SQL, whether a query with these ``steps`` holds for a note that has the parts ``held``.
HOLDS = """
element_at(aggregate(steps, cast(array() AS array<boolean>), (done, at) -> CASE
  WHEN at >= 0 THEN concat(done, array(array_contains(held, at)))
  ELSE concat(slice(done, 1, size(done) - 2), array(CASE at
    WHEN -1 THEN element_at(done, -2) OR element_at(done, -1)
    WHEN -2 THEN element_at(done, -2) AND element_at(done, -1)
    ELSE element_at(done, -2) AND NOT element_at(done, -1) END)) END), -1)
"""


def _parsed(query: str | None) -> dict:
    try:
        read = Query(query)
    except Malformed as error:
        return {"error": str(error), "steps": [], "parts": []}
    phrases = lambda found: [dict(zip(("text", "prefix", "initial"), p, strict=True)) for p in found]
    return {"error": None, "steps": read.steps, "parts": [{"columns": c, "near": k, "negated": n, "phrases": phrases(ps)} for c, k, n, ps in read.parts]}


def parsed_queries(queries: pd.Series) -> pd.DataFrame:
    """What ``PARSED`` names, for each query string."""
    return pd.DataFrame([_parsed(q) for q in queries], columns=["error", "steps", "parts"])


def parse(requests: DataFrame) -> DataFrame:
    """A row per distinct (shelf, scope, query): ``key``, these columns, ``error``, ``steps`` and ``parts``."""
    read = F.pandas_udf(parsed_queries, PARSED)
    return requests.select("key", "shelf", "scope", "query").dropDuplicates(["key"]).withColumn("told", read("query")).select("key", "shelf", "scope", "query", "told.*")


def with_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("key", S.short_key("shelf", "scope", "query"))


def malformed_queries(requests: DataFrame) -> DataFrame:
    """query_id, query and error of the requests that can't be answered."""
    keyed = with_key(requests)
    return keyed.select("query_id", "key").join(parse(keyed).where("error is not null"), "key").select("query_id", "query", "error")


def phrase_places(phrases: DataFrame, notes: DataFrame | SearchIndex) -> DataFrame:
    """(phrase, path, col, start): where each phrase (phrase, shelf, words, prefix, initial) stands."""
    terms = phrases.select("phrase", "shelf", "initial", "prefix", F.size("words").alias("size"), F.posexplode("words").alias("at", "term"))
    is_open = F.col("prefix") & (F.col("at") == F.col("size") - 1)
    columns = ["phrase", "shelf", "initial", "size", "at", "term"]
    wanted = terms.where(~is_open).select(*columns).unionByName(S.completed(terms.where(is_open).select(*columns), notes))
    if isinstance(notes, SearchIndex):
        tokens_at = notes.postings.select("shelf", "path", "col", "term", F.explode("positions").alias("pos"))
    else:
        tokens_at = token_occurrences(notes)
    hits = lambda some: tokens_at.join(wanted.where(some), ["shelf", "term"]).withColumn("start", F.col("pos") - F.col("at"))
    begins = ~F.col("initial") | (F.col("start") == 0)
    alone = hits(F.col("size") == 1).where(begins)  # each hit of a single word is a place of its own
    votes = hits(F.col("size") > 1).where(begins).groupBy("phrase", "path", "col", "start", "size").agg(F.count("*").alias("votes"))
    return alone.select("phrase", "path", "col", "start").unionByName(votes.where("votes = size").select("phrase", "path", "col", "start"))


def near_enough(places: list, phrases: int, distance: int) -> bool:
    """Whether some place of a phrase has places of all others before it, ending at most ``distance`` tokens away.

    ``places`` are (start, end, number of the phrase), in order.
    """
    ends: dict[int, int] = {}
    for place in places:
        ends[place["number"]] = place["end"]
        if len(ends) == phrases and min(ends.values()) + distance >= place["start"]:
            return True
    return False


def readable_queries(requests: DataFrame) -> DataFrame:
    """The distinct well-formed queries of keyed requests, as ``parse`` gives them, read once."""
    checkpoint_root(requests.sparkSession)
    return parse(requests).where("error is null").checkpoint()


def phrases_found(queries: DataFrame, notes: DataFrame | SearchIndex) -> DataFrame:
    """Places of the queries' phrases in the columns allowed to them, a row per (key, part, number, path, col, start)."""
    phrases = (
        queries.select("key", "shelf", "scope", F.posexplode("parts").alias("part", "p"))
        .select("key", "shelf", "scope", "part", "p.near", "p.negated", "p.columns", F.size("p.phrases").alias("phrases"), F.posexplode("p.phrases").alias("number", "f"))
        .select("*", tokens("f.text").alias("words"), "f.prefix", "f.initial").drop("f")
        .withColumn("phrase", S.short_key("shelf", "words", "prefix", "initial"))
    )
    places = phrase_places(phrases.dropDuplicates(["phrase"]), notes)
    allowed = F.array_contains("columns", F.col("col")) & (F.col("scope").isNull() | (F.col("scope") == F.col("col")))
    found = phrases.withColumn("size", F.size("words")).join(places, "phrase").where(allowed)
    return stored(found.select("key", "shelf", "part", "near", "negated", "phrases", "number", "size", "path", "col", "start"), "phrases_found")


# Queries are answered where the notes are, in the blocks of quire.operators.blocks. There, places are numbers in order.


def starts_of(block: Block, phrase: dict, scope: str | None) -> np.ndarray:
    """The places in a block where a phrase begins."""
    found = []
    for i, word in enumerate(phrase["words"]):
        if phrase["prefix"] and i == len(phrase["words"]) - 1:
            first, end = block.codes_from(word)
            found.append((np.sort(block.at(first, scope, end)), i))
        elif (code := block.code(word)) is None:
            return NONE
        else:
            found.append((block.at(code, scope), i))
    if not found:
        return NONE
    (rarest, at), *others = sorted(found, key=lambda x: len(x[0]))
    starts = rarest - at
    for places, i in others:
        starts = starts[among(starts + i, places)]
    return starts[starts & ((1 << COLUMN) - 1) == 0] if phrase["initial"] else starts


def notes_with_near(starts: list[np.ndarray], sizes: list[int], distance: int) -> np.ndarray:
    """Notes in a column of which some phrase begins at most ``distance`` tokens after the ends of all others before it."""
    if not starts or not all(map(len, starts)):
        return NONE
    last = np.unique(np.concatenate(starts))
    for places, size in zip(starts, sizes, strict=True):
        before = np.searchsorted(places, last, side="right") - 1
        place = places[np.maximum(before, 0)]
        last = last[(before >= 0) & (place >> COLUMN == last >> COLUMN) & (place + size + distance >= last)]
    return np.unique(last >> NOTE)


def holding_parts(steps: list[int], held: list[np.ndarray]) -> np.ndarray:
    """The notes for which a query with these steps holds, from those that hold each part."""
    done = []
    for at in steps:
        if at >= 0:
            done.append(held[at])
            continue
        right, left = done.pop(), done.pop()
        done.append(np.union1d(left, right) if at == -1 else left[among(left, right) == (at == -2)])
    return done[-1] if done else NONE


def in_block(ranked: bool, counted: bool = False) -> Callable:
    """A function that answers the queries of a block, or with ``counted`` tells how many notes hold each phrase that counts for the rank."""

    def answer(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes, requests = met(rows)
        if not len(notes) or not len(requests):
            return
        block = Block(notes, None)

        def results() -> Iterator[tuple]:
            for i in range(len(requests)):
                query = requests.slice(i, 1).to_pylist()[0]
                held, weighed = [], []
                for part in query["parts"]:
                    columns = [c for c in part["columns"] if query["scope"] in (None, c)]
                    scope = columns[0] if len(columns) == 1 else None
                    starts = [starts_of(block, p, scope) if columns else NONE for p in part["phrases"]]
                    weighed += [NONE if part["negated"] else s >> NOTE for s in starts]
                    if part["near"] is None:
                        held.append(np.unique(starts[0] >> NOTE) if starts else NONE)
                    else:
                        held.append(notes_with_near(starts, [len(p["words"]) for p in part["phrases"]], part["near"]))
                if counted:
                    yield query["sig"], [len(np.unique(w)) for w in weighed]
                    continue
                at = holding_parts(query["steps"], held)
                if not ranked:
                    yield i, at
                    continue
                total = np.zeros(len(at))
                for some, idf in zip(weighed, query["idf"], strict=True) if len(at) else ():
                    tf = np.searchsorted(some, at, side="right") - np.searchsorted(some, at)
                    total += bm25_term(idf, tf.astype(float), block.lengths[at].astype(float), query["avgdl"])
                yield i, at, -total

        if counted:
            keys, counts = zip(*results(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts, pa.list_(pa.int64()))], ["sig", "holding"])
        else:
            yield from match_batches(block, requests, results())

    return answer


def cut_phrases(queries: DataFrame) -> DataFrame:
    """Readable queries as blocks take them: the phrases of ``parts`` have ``words``."""
    phrase = lambda f: F.struct(tokens(f["text"]).alias("words"), f["prefix"].alias("prefix"), f["initial"].alias("initial"))
    part = lambda p: F.struct(p["columns"].alias("columns"), p["near"].alias("near"), p["negated"].alias("negated"), F.transform(p["phrases"], phrase).alias("phrases"))
    return queries.select(F.col("key").alias("sig"), "shelf", "scope", "steps", F.transform("parts", part).alias("parts"))


def words_of(notes: DataFrame | SearchIndex, queries: DataFrame) -> DataFrame:
    """The notes' words, from a stored index only those in the phrases of cut queries."""
    if not isinstance(notes, SearchIndex):
        return S.note_words(notes, queries)
    phrases = queries.select("shelf", F.explode("parts").alias("p")).select("shelf", F.explode("p.phrases").alias("f"))
    terms = phrases.select("shelf", F.col("f.prefix").alias("prefix"), F.size("f.words").alias("size"), F.posexplode("f.words").alias("at", "term"))
    is_open = F.col("prefix") & (F.col("at") == F.col("size") - 1)
    return S.note_words(notes, terms.where(~is_open).select("shelf", "term").unionByName(S.completed(terms.where(is_open).select("shelf", "term").distinct(), notes)))


def matching(queries: DataFrame, notes: DataFrame | SearchIndex) -> DataFrame:
    """(key, path) of the notes for which each readable query holds."""
    cut = cut_phrases(queries)
    words = words_of(notes, cut).where("path IS NOT NULL")
    return in_blocks(cut, words).applyInArrow(in_block(ranked=False), "sig string, path string").withColumnRenamed("sig", "key")


def advanced_search(requests: DataFrame, notes: DataFrame | SearchIndex) -> DataFrame:
    """Ranked, paged answers: query_id, place, path, rank.

    ``requests``: query_id, shelf, query, scope, result_limit, result_offset.
    The rank sums BM25 over the query's phrases, but for those that must be
    absent: a phrase counts as a term that occurs wherever it stands in the
    columns allowed to it. Ranks that agree to 12 decimals are ties, ordered by path.
    """
    requests = with_key(requests)
    cut = cut_phrases(readable_queries(requests))
    words = words_of(notes, cut)
    lengths = notes.doc_stats if isinstance(notes, SearchIndex) else words
    shelves = lengths.groupBy("shelf").agg(F.count("*").alias("N"), F.avg("dl").alias("avgdl"))
    words = words.where("path IS NOT NULL")
    # How many notes hold a phrase is known once all blocks have been asked
    counts = in_blocks(cut, words).applyInArrow(in_block(ranked=True, counted=True), "sig string, holding array<long>")
    spread = counts.select("sig", F.posexplode("holding").alias("phrase", "n")).groupBy("sig", "phrase").agg(F.sum("n").alias("n"))
    spread = spread.groupBy("sig").agg(F.array_sort(F.collect_list(F.struct("phrase", "n")))["n"].alias("holding"))
    weighed = cut.join(spread, "sig").join(shelves, "shelf").withColumn("idf", F.transform("holding", lambda n: S.inverse_frequency(F.col("N"), n))).drop("holding", "N")
    ranked = in_blocks(weighed, words).applyInArrow(in_block(ranked=True), "sig string, path string, rank double")
    return S.paged(requests.withColumnRenamed("key", "sig"), ranked, F.round("rank", SAME_RANK_DECIMALS))
