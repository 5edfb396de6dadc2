"""Passages that occur in several documents, removed from all but the first.

A window is ``WINDOW`` consecutive words. Repeated windows are found with
full-text indexes (FM-indexes) over shards of the corpus:

1. Each window is keyed by the smallest hash among its short n-grams. Equal
   windows have equal keys, and neighbouring windows mostly share theirs, so a
   document has few keys for many windows. Keys that only one document has
   need no search.
2. The stretches of words under the remaining keys are dealt over shards by
   key, so all places where a window may repeat meet in one shard. Under a key
   with very many places, each window is dealt by its own hash instead, and of
   equal windows that a task has gathered only the smallest document's is sent:
   the others are known to be later copies. Stretches travel as text, and words
   are compared by their letters, so hashes only decide where they meet.
3. Each shard indexes its stretches: suffixes in order, their preceding words
   in a wavelet matrix with packed bits. The stretches are then streamed
   through backward search, from right to left. After each word the matching
   interval is cut back to the last ``WINDOW - 1`` words, so every window costs
   one search step. A window's interval holds all places where it starts; the
   smallest document among them decides whether this one is a later copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import bit_table, may_hold, nullable, stored, table
from quire.llm.words import BLANK_PARTED, Texts, runs, text_blocks, whole, word_numbers

WINDOW = 13
GRAM = 4
#: Bytes of text whose keys or stretches a task gathers before it hands them on.
GATHERED = 1 << 24
#: Keys with more places than this are dealt window by window.
CROWDED = 1 << 13
#: Bytes of text for each shard, on average.
SHARD_BYTES = 1 << 23


def window_keys(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash among its n-grams."""
    least, span, width = runs(words, GRAM), 1, window - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def key_runs(block: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: (key, text, first window, end), and the words' hashes."""
    words, owner = block.split(BLANK_PARTED).hashes(), block.text_of_word()
    keys, real = window_keys(words, window), whole(owner, window)
    at = np.flatnonzero(real)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none, words
    new = np.append(True, (keys[at[1:]] != keys[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]]))
    first = at[new]
    return keys[first], owner[first], first, at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] + 1, words


class Index:
    """An FM-index over stretches of words, given as numbers from 0; ``documents`` says whose each stretch is."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, documents: np.ndarray, window: int):
        self.window, ends = window, np.cumsum(lengths)
        self.largest = int(words.max()) + 1
        text = np.zeros(len(words) + len(lengths), np.int64)  # a zero ends each stretch
        place = np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)
        text[place] = words + 1
        self.text, self.ends, n = text, ends + np.arange(len(lengths)), len(text)
        ranks, size = {1: text}, 1
        while size < window:
            after = np.zeros(n, np.int64)
            after[: max(0, n - size)] = ranks[size][size:] + 1
            pair = ranks[size] * (n + 2) + after
            order = np.argsort(pair)  # beyond a window's length, any order will do
            size *= 2
            ranks[size] = np.zeros(n, np.int64)
            ranks[size][order[1:]] = np.cumsum(pair[order[1:]] != pair[order[:-1]])
        same = lambda length: self._bounds(ranks, order, length)
        self.short_first, self.short_end = same(window - 1)
        first, _ = same(window)
        heads = np.flatnonzero(first == np.arange(n))
        owner = np.repeat(documents, lengths + 1)[order]
        self.earliest = np.zeros(n, documents.dtype)
        self.earliest[heads] = np.minimum.reduceat(owner, heads)
        self._wavelet(text[order - 1])
        counts = np.bincount(text, minlength=self.largest + 1)
        self.begin = np.cumsum(counts) - counts - self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    @staticmethod
    def _bounds(ranks: dict[int, np.ndarray], order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix, where those that share its first ``length`` words begin and end."""
        n, new, at = len(order), np.zeros(len(order), bool), 0
        new[0] = True
        for size in sorted(ranks, reverse=True):
            if at + size <= length:
                part = np.append(ranks[size], np.full(at + 1, -1))[order + at]
                new[1:] |= part[1:] != part[:-1]
                at += size
        heads = np.flatnonzero(new)
        number = np.cumsum(new) - 1
        return heads[number], np.append(heads[1:], n)[number]

    def _wavelet(self, column: np.ndarray) -> None:
        """Level by level, the symbols' bits, packed, with running counts of the ones."""
        self.levels = []
        for bit in range(self.largest.bit_length() - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.append(0, np.bitwise_count(packed).astype(np.int32)))[:-1].astype(np.int32)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            column = np.concatenate((column[~ones], column[ones]))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow places in the column down the levels to where their symbol's places lie side by side."""
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: intervals of a word before what the given intervals match."""
        return self.begin[symbol] + self._descend(symbol, first), self.begin[symbol] + self._descend(symbol, end)

    def earliest_of_windows(self, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream the stretches through the index: (stretch, first word, smallest document with that window)."""
        left = np.argsort(-lengths, kind="stable")
        first, end = np.zeros(len(left), np.int64), np.full(len(left), len(self.text), np.int64)
        for step in range(int(lengths.max())):
            stay = int(np.searchsorted(-lengths[left], -step, side="left"))  # those longer than the words read so far
            left, first, end = left[:stay], first[:stay], end[:stay]
            first, end = self.extend(self.text[self.ends[left] - 1 - step], first, end)
            if step + 1 >= self.window:
                yield left, lengths[left] - 1 - step, self.earliest[first]
                first, end = self.short_first[first], self.short_end[first]


def repeated_keys(rows: DataFrame, window: int, parts: int, crowded: int) -> DataFrame:
    """(id, keys): for each document, its window keys that another document has too; without id, those of more than ``crowded`` places.

    A task tells each key that it has gathered once, with how many places it
    has (``n``) and whether several documents have them (``apart``). Documents that
    share a key within one task need no other task to know; they have n = 0.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches):
            keys, ids = [], []
            for block in held:
                key, owner, *_ = key_runs(block, window)
                keys.append(key)
                ids.append(block.rows.column(0).to_numpy()[owner])
            key, id = np.concatenate(keys), np.concatenate(ids)
            if not len(key):
                continue
            order = np.lexsort((id, key))
            key, id = key[order], id[order]
            heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            n = np.diff(np.append(heads, len(key)))
            apart = id[heads + n - 1] != id[heads]
            known = np.repeat(apart, n)
            known[1:] &= (key[1:] != key[:-1]) | (id[1:] != id[:-1])
            yield from _dealt(key[heads], {"keys": key[heads], "ids": id[heads], "apart": apart, "n": n.astype(np.int32)}, parts)
            m = int(known.sum())
            yield from _dealt(id[known].view(np.uint64), {"keys": key[known], "ids": id[known], "apart": np.ones(m, bool), "n": np.zeros(m, np.int32)}, parts)

    def shared(batch: pd.DataFrame) -> pd.DataFrame:
        keys, ids, apart, n = (np.concatenate([np.frombuffer(x, kind) for x in batch[name]]) for name, kind in (("keys", np.uint64), ("ids", np.int64), ("apart", bool), ("n", np.int32)))
        known = n == 0
        found = [(ids[known], keys[known])]
        order = np.flatnonzero(~known)[np.argsort(keys[~known])]
        keys, ids, apart, n = (x[order] for x in (keys, ids, apart, n))
        none = 0
        if len(keys):
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            several = (np.minimum.reduceat(ids, heads) != np.maximum.reduceat(ids, heads)) | np.logical_or.reduceat(apart, heads)
            held = np.repeat(several, np.diff(np.append(heads, len(keys)))) & ~apart
            many = keys[heads[several & (np.add.reduceat(n, heads, dtype=np.int64) > crowded)]]
            none = len(many)
            found += [(ids[held], keys[held]), (np.zeros(none, np.int64), many)]
        ids, keys = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"id": pd.arrays.IntegerArray(ids, np.arange(len(ids)) >= len(ids) - none), "key": keys.view(np.int64)})

    found = rows.mapInArrow(gather, "part int, keys binary, ids binary, apart binary, n binary").groupBy("part").applyInPandas(shared, "id long, key long")
    return found.groupBy("id").agg(F.collect_set("key").alias("keys"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Texts]]:
    held, size = [], 0
    for block in text_blocks(batches):
        held.append(block)
        size += len(block.data)
        if size > GATHERED:
            yield held
            held, size = [], 0
    if held:
        yield held


def _dealt(by: np.ndarray, columns: dict[str, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """One row per part: the columns' values, as binary arrays."""
    part = (by % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    own, cuts = np.unique(part[order], return_index=True)
    split = lambda x: pa.array([y.tobytes() for y in np.split(x[order], cuts[1:])] if len(own) else [], pa.binary())
    yield pa.record_batch({"part": own, **{name: split(x) for name, x in columns.items()}})


def later_copies(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, spans): word ranges (first, end) of windows that also start in a document with a smaller id.

    ``documents`` has columns id (long) and text.
    """
    spark = documents.sparkSession
    rows = documents.where("id is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    keys = stored(repeated_keys(rows, window, parts, CROWDED), "repeated_keys")
    # Some other keys may share a bit with a crowded one; they are then dealt window by window too, by all tasks alike
    sent = spark.sparkContext.broadcast(bit_table(keys.where("id is null").select(F.explode("keys").alias("key")), "key"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches):
            shares, texts = [], []
            for block in held:
                key, owner, first, end, words = key_runs(block, window)
                searched = np.isin(key, np.unique(block.rows.column(2).flatten().to_numpy().view(np.uint64)))
                key, owner, first, end = (x[searched] for x in (key, owner, first, end))
                alone = may_hold(sent.value, key)
                times = np.where(alone, end - first, 1)
                key, owner, first, end, alone = (np.repeat(x, times) for x in (key, owner, first, end, alone))
                first = first + np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times)
                end = np.where(alone, first + 1, end)
                key[alone] = runs(words, window)[first[alone]]
                lengths = end - first + window - 1
                data = block.data.tobytes()
                texts += [data[a:b] for a, b in zip(block.starts[first].tolist(), block.ends[first + lengths - 1].tolist(), strict=True)]
                shares.append((key, alone, block.rows.column(0).to_numpy()[owner], first - block.first[owner], lengths))
            key, alone, ids, first, lengths = (np.concatenate(x) for x in zip(*shares, strict=True))
            alone = np.flatnonzero(alone)
            if len(alone):
                seen: dict[bytes, int] = {}
                which = np.array([seen.setdefault(b" ".join(texts[i].split()), len(seen)) for i in alone.tolist()])
                least = np.full(which.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, which, ids[alone])
                copies = alone[ids[alone] > least[which]]
                lengths[copies] = 0  # known to be later copies, so their words are not needed
                key[copies] = ids[copies].view(np.uint64)
                for i in copies.tolist():
                    texts[i] = b""
            part = key % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            own, cuts = np.unique(part[order], return_index=True)
            if not len(own):
                continue
            split = lambda x: pa.array([y.tobytes() for y in np.split(x[order], cuts[1:])], pa.binary())
            yield pa.record_batch({
                "part": own.astype(np.int32), "ids": split(ids), "first": split(first.astype(np.int32)), "lengths": split(lengths.astype(np.int32)),
                "words": pa.array([b" ".join([texts[i] for i in x.tolist()]) for x in np.split(order, cuts[1:])], pa.binary()),
            })

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        ids, first, lengths = (np.concatenate([np.frombuffer(x, kind) for x in batch[name]]) for name, kind in (("ids", np.int64), ("first", np.int32), ("lengths", np.int32)))
        data = np.frombuffer(b" ".join(batch.pop("words")), np.uint8)
        known = lengths == 0
        found = [(ids[known], first[known].astype(np.int64))]
        ids, first, lengths = ids[~known], first[~known], lengths[~known].astype(np.int64)
        if len(ids):
            words = word_numbers(Texts(None, data, np.array([0, len(data)])).split(BLANK_PARTED))
            for stretch, word, earliest in Index(words, lengths, ids, window).earliest_of_windows(lengths):
                later = earliest < ids[stretch]
                found.append((ids[stretch[later]], first[stretch[later]] + word[later]))
        ids, at = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((at, ids))
        ids, at = ids[order], at[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + window))[: len(at)]
        last = np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else new.nonzero()[0]
        return pd.DataFrame({"id": ids[new], "first": at[new], "end": at[last] + window})

    sought = rows.join(keys, "id").select("id", "text", "keys")
    shares = sought.mapInArrow(stretches, "part int, ids binary, first binary, lengths binary, words binary")
    found = shares.groupBy("part").applyInPandas(search, "id long, first int, end int")
    return found.groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def remove_later_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``documents`` with new columns n_words, n_removed and kept_text (earlier ones of these names go).

    Every word covered by a window that also starts in a document with a
    smaller id goes; what is left is joined by single blanks. A null text has
    no words. Rows that share an id are one document with several parts, which
    must be equal. Rows without an id stay whole and are nobody's copy.
    """
    made = ["n_words", "n_removed", "kept_text"]
    kept = [c for c in documents.columns if c.lower() not in made]
    key, value = F.col(f"`{id}`").cast("long"), F.col(f"`{text}`").cast("string")
    spans = stored(later_copies(documents.select(key.alias("id"), value.alias("text")), window), "repeated_spans")
    rows = documents.select(value.alias("text"), key.alias("id"), F.struct(*[F.col(f"`{c}`") for c in kept if c != text]).alias("row")).join(spans, "id", "left").select("text", "spans", "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for value, spans in zip(batch.column(0), batch.column(1), strict=True):
                words = (value.as_py() or "").encode().split()
                counts.append(len(words))
                if spans.is_valid:
                    stay = np.ones(len(words), bool)
                    for span in spans.as_py():
                        stay[span["first"] : span["end"]] = False
                    words = [words[i] for i in np.flatnonzero(stay).tolist()]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], ["text", "row", *made])

    shape = nullable(rows.select("text", "row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema)
    return rows.mapInArrow(cut, shape).select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in kept], *made)


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are copied from earlier ones, with a digest of the rest."""
    left = remove_later_copies(table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
