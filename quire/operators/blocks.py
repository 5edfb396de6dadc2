"""Answering many searches where the notes are.

A shelf's notes are dealt into blocks of about a million tokens, and every block
gets the shelf's requests. Requests are short and blocks are few, so what moves
is the notes' words once and the requests once per block, never a row for each
request and note that may match. Shelves with very many requests get them in
several parts, so that no block has to hold all of them.

In a block, the places of a word are one sorted array of numbers, and a request
is answered by looking up places of one word among those of another.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.session import ship_package_code

ship_package_code()

K1 = 1.2
B = 0.75
TOKENS_PER_BLOCK = 1 << 20
REQUESTS_PER_PART = 1 << 16
MATCHES_AT_ONCE = 1 << 17
# A place is its note's number, whether it is in the content, and the token's number in its column
NOTE, COLUMN = 33, 32
LAST_CHARACTER = "\U0010ffff"  # in no token


def bm25_term(idf, tf, dl, avgdl):
    """Weight of a word in a note; the arguments are columns or arrays."""
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def among(some: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """Which of ``some`` are in the sorted array ``all_``."""
    if not len(all_):
        return np.zeros(len(some), bool)
    return all_[np.minimum(np.searchsorted(all_, some), len(all_) - 1)] == some


class Block:
    """The places of words in some notes, which are numbered in the order of their paths."""

    def __init__(self, notes: pa.Table, needed: pa.Array | None):
        """``needed``: the only words that are looked up, or null for any."""
        order = pc.sort_indices(notes["path"]).to_numpy()
        self.paths = notes["path"].combine_chunks().take(pa.array(order))
        self.lengths = notes["dl"].to_numpy()[order]
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))

        sizes = pc.list_value_length(notes["words"]).to_numpy()
        words = pc.list_flatten(notes["words"]).combine_chunks().dictionary_encode()
        by_word = pc.sort_indices(words.dictionary).to_numpy()
        self.vocabulary = words.dictionary.take(pa.array(by_word))
        code = np.empty(len(by_word), np.int32)
        code[by_word] = np.arange(len(by_word))
        codes = code[words.indices.to_numpy()]
        if notes["places"].null_count:  # all words of the notes, titles first
            titles = np.repeat(notes["titles"].to_numpy(), sizes)
            place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            in_content = place >= titles
            place = place - titles * in_content
        else:
            place = pc.list_flatten(notes["places"]).to_numpy()
            in_content = place < 0
            place = np.where(in_content, -1 - place, place)
        places = (np.repeat(number, sizes) << NOTE) | (in_content.astype(np.int64) << COLUMN) | place
        if needed is not None:
            kept = pc.is_in(self.vocabulary, value_set=needed).to_numpy(zero_copy_only=False)[codes]
            codes, places = codes[kept], places[kept]
        order = np.lexsort((places, codes))
        self.places = places[order]
        self.bounds = np.searchsorted(codes[order], np.arange(len(self.vocabulary) + 1))
        self.sorted_words: list[str] | None = None
        self.known: dict = {}

    def codes_from(self, prefix: str) -> tuple[int, int]:
        """The codes of the words that begin with ``prefix``: the first, and the one after the last."""
        if self.sorted_words is None:
            self.sorted_words = self.vocabulary.to_pylist()
        return bisect_left(self.sorted_words, prefix), bisect_left(self.sorted_words, prefix + LAST_CHARACTER)

    def code(self, word: str) -> int | None:
        """The word's code, null if no note has it."""
        first, end = self.codes_from(word)
        return first if first < end and self.sorted_words[first] == word else None

    def at(self, code: int, scope: str | None, end: int | None = None) -> np.ndarray:
        """Places of a word in the columns of a scope; with ``end``, of all words from ``code`` up to it."""
        found = self.places[self.bounds[code]:self.bounds[code + 1 if end is None else end]]
        return found if scope is None else found[(found >> COLUMN & 1) == (scope == "content")]

    def counts(self, code: int, scope: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The notes that hold a word, and how often they do."""
        if (code, scope) not in self.known:
            self.known[code, scope] = np.unique(self.at(code, scope) >> NOTE, return_counts=True)
        return self.known[code, scope]

    def beginning_with(self, prefix: str, scope: str | None) -> np.ndarray:
        first, end = self.codes_from(prefix)
        return np.unique(self.at(first, scope, end) >> NOTE)


NONE = np.zeros(0, np.int64)


# Each of these gives the numbers of the notes that match. ``codes`` are the query's words, null where no note has one.


def holding_all(block: Block, codes: list, scope: str | None) -> np.ndarray:
    if None in codes:
        return NONE
    first, *others = sorted((block.counts(c, scope)[0] for c in set(codes)), key=len)
    for notes in others:
        first = first[among(first, notes)]
    return first


def holding_any(block: Block, codes: list, scope: str | None) -> np.ndarray:
    return np.unique(np.concatenate([NONE, *(block.counts(c, scope)[0] for c in set(codes) - {None})]))


def holding_only_first(block: Block, codes: list, scope: str | None) -> np.ndarray:
    if codes[0] is None:
        return NONE
    found = block.counts(codes[0], scope)[0]
    for c in set(codes) - {None, codes[0]}:
        found = found[~among(found, block.counts(c, scope)[0])]
    return found


def holding_phrase(block: Block, codes: list, scope: str | None) -> np.ndarray:
    if None in codes:
        return NONE
    first, *others = sorted(((block.at(c, scope), i) for i, c in enumerate(codes)), key=lambda x: len(x[0]))
    starts = first[0] - first[1]
    for places, i in others:
        starts = starts[among(starts + i, places)]
    return np.unique(starts >> NOTE)


def holding_near(distance: int) -> Callable:
    def near(block: Block, codes: list, scope: str | None) -> np.ndarray:
        """Notes with all words in one stretch of as many tokens as there are words, and ``distance`` more."""
        if None in codes:
            return NONE
        rarest, *others = sorted((block.at(c, scope) for c in set(codes)), key=len)
        reach = len(others) + distance
        starts = (rarest[:, None] - np.arange(reach + 1)).ravel() if others else rarest
        last = rarest if not others else np.repeat(rarest, reach + 1)
        for places in others:
            if not len(places):
                return NONE
            following = np.searchsorted(places, starts)
            held = (following < len(places)) & (places[np.minimum(following, len(places) - 1)] <= starts + reach)
            starts, last = starts[held], last[held]
        return np.unique(last >> NOTE)

    return near


def met(rows: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """The notes and the requests of a group that ``in_blocks`` made."""
    table = pa.Table.from_batches(list(rows))
    is_note = pc.is_null(table["sig"])
    return table.filter(is_note), table.filter(pc.invert(is_note))


def match_batches(block: Block, requests: pa.Table, results: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of matches from (number of the request, numbers of its notes, and their ranks if any), many at once."""
    kept = requests.select([c for c in ("sig", "asked") if c in requests.column_names]).combine_chunks()
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        numbers, found, *ranks = zip(*waiting, strict=True)
        by = np.repeat(numbers, [len(f) for f in found])
        columns = [c.combine_chunks() for c in kept.take(pa.array(by)).columns] + [block.paths.take(pa.array(np.concatenate(found)))]
        names = [*kept.column_names, "path"]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(np.concatenate(r)) for r in ranks)], [*names, *("rank" for _ in ranks)])

    for result in results:
        if len(result[1]):
            waiting.append(result)
            size += len(result[1])
        if size >= MATCHES_AT_ONCE:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def answers(way: Callable | None, ranked: bool, depth: int | None) -> Callable:
    """A function that answers the requests of a block: ``way`` finds notes, null is for those with a word that begins with the query's first."""

    def answer(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes, requests = met(rows)
        if not len(notes) or not len(requests):
            return
        asked_words = pc.list_flatten(requests["qtokens"]).combine_chunks()
        block = Block(notes, None if way is None else asked_words.unique())
        codes = pc.index_in(asked_words, value_set=block.vocabulary).to_pylist()
        words = asked_words.to_pylist() if way is None else None
        ends = np.cumsum(pc.list_value_length(requests["qtokens"]).to_numpy()).tolist()
        scopes = requests["scope"].to_pylist()
        idfs = pc.list_flatten(requests["idf"]).to_numpy() if ranked else None
        means = requests["avgdl"].to_numpy() if ranked else None

        def results() -> Iterator[tuple]:
            start = 0
            for i, end in enumerate(ends):
                own, scope = codes[start:end], scopes[i]
                at = block.beginning_with(words[start], scope) if way is None else way(block, own, scope)
                if ranked:
                    total = np.zeros(len(at))
                    for c, idf in zip(own, idfs[start:end], strict=True) if len(at) else ():  # in the query's order, repeated words at each occurrence
                        holding, tf = block.counts(c, scope)
                        total += bm25_term(idf, tf[np.searchsorted(holding, at)].astype(float), block.lengths[at].astype(float), means[i])
                    rank = -total
                    if depth is not None and len(at) > depth:
                        best = np.argsort(rank, kind="stable")[:depth]
                        at, rank = at[best], rank[best]
                    yield i, at, rank
                else:
                    yield i, at
                start = end

        yield from match_batches(block, requests, results())

    return answer


def in_blocks(requests: DataFrame, notes: DataFrame) -> GroupedData:
    """The notes in groups of blocks, with their shelf's ``requests`` (shelf, sig and any other columns) beside them."""
    blocks = notes.groupBy("shelf").agg(F.ceil(F.sum(F.size("words")) / TOKENS_PER_BLOCK).cast("int").alias("n_blocks"))
    parts = requests.groupBy("shelf").agg(F.ceil(F.count("*") / REQUESTS_PER_PART).cast("int").alias("n_parts"))
    shelves = blocks.join(parts, "shelf").withColumn("n_blocks", F.greatest("n_blocks", F.lit(1)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    asking = requests.join(shelves, "shelf").select("shelf", numbers("n_blocks").alias("block"), dealt("sig", "n_parts").alias("part"), *[c for c in requests.columns if c != "shelf"])
    lying = notes.join(shelves, "shelf").select("shelf", dealt("path", "n_blocks").alias("block"), numbers("n_parts").alias("part"), "path", "dl", "words", "titles", "places")
    return asking.unionByName(lying, allowMissingColumns=True).groupBy("shelf", "block", "part")


def search_blocks(requests: DataFrame, notes: DataFrame, way: Callable | None, depth: int | None = None) -> DataFrame:
    """(sig, path) of all matches, with ``asked`` and ``rank`` if requests have ``asked`` and ``idf``.

    ``requests``: sig, shelf, scope, qtokens, and for ranks ``idf``, one per token, and ``avgdl``.
    ``notes``, a stored table: shelf, path, dl, words, titles, places. ``words`` are a note's tokens,
    the first ``titles`` of them the title's; or any tokens at ``places``, i in titles and -1-i in contents.
    With ``depth``, each block keeps that many best matches of a request.
    """
    asked = [c for c in ("asked", "idf", "avgdl") if c in requests.columns]
    given = [requests.schema[c] for c in ("sig", "asked") if c in requests.columns]
    given += [T.StructField("path", T.StringType()), *([T.StructField("rank", T.DoubleType())] if "idf" in asked else [])]
    groups = in_blocks(requests.select("sig", "shelf", "scope", "qtokens", *asked), notes)
    return groups.applyInArrow(answers(way, "idf" in asked, depth), T.StructType(given))
