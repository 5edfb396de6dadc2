"""Language-model scores of texts by prediction by partial matching (PPM).

The model is a trie of byte contexts. A byte is predicted by the longest
context known; where that context has never been followed by the byte, the
model escapes to the next shorter one, and the bytes that it has just ruled out
no longer count there (symbol exclusion). The escape's chance grows with the
number of different bytes seen after a context (method C). A text's score is
the sum of its bytes' log probabilities, its end included.

Counting runs over all training texts and is summed by Spark. The trie is never
in one place: contexts that end alike meet in one task, which finds the chance
of every byte that some text has after them. Neither the contexts nor the
vocabulary have a bound. Tasks look bytes and words up in tables of fixed size,
which hold the most frequent ones, and all others are joined with the chances
and counts. Beside the trie score, texts get the plain score of their words by
smoothed word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.language import part
from quire.llm.tables import fetched, nullable, stored, table
from quire.llm.words import ASCII_LOWER, BLANK_PARTED, Texts, text_blocks

#: Bytes of context.
ORDER = 5
#: Contexts that share so many last bytes meet in one task.
SHARED = 3
#: Bytes after their contexts for which one task finds the chances, on average.
FOUND_AT_ONCE = 1 << 18
#: Size of the table of the most frequent bytes after their contexts.
FRONT_GRAMS = 1 << 20
#: Slots of the table of frequent words.
FRONT_BITS = 20
#: Bytes of text that are counted before the counts are handed on.
COUNTED_AT_ONCE = 1 << 24

#: Kinds of keys that are counted and joined; a text's own line has the third.
WORD, GRAM, TEXT = range(3)

_PLACE = np.uint64(0x9E3779B97F4A7C15)


def grams(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte after its context, packed into 48 bits, and where each text begins. A text ends with a zero byte and begins after zeros."""
    sizes = np.diff(block.offsets)
    spread = np.zeros(len(block.data) + ORDER * (len(sizes) + 1), np.uint8)
    first = block.offsets[:-1] + ORDER * np.arange(1, len(sizes) + 1)
    for a, b, to in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), first.tolist(), strict=True):
        spread[to : to + b - a] = ASCII_LOWER[block.data[a:b]]
    out = np.zeros(len(spread) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        out <<= np.uint64(8)
        out |= spread[i : i + len(out)]
    real = np.ones(len(out), bool)  # all but the zeros after a text's end
    for i in range(1, ORDER):
        real[first - ORDER + sizes + i] = False
    return out[real], block.offsets[:-1] + np.arange(len(sizes))


def _counted(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([p[0] for p in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([p[1] for p in parts])[order]
    cut = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[cut], np.add.reduceat(counts, cut) if len(cut) else counts


def counts_of(texts: DataFrame) -> DataFrame:
    """(kind, key, n) over all texts: kind 0 are words (hashes; key 0 the texts' ends), kind 1 bytes after their context."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ends = ([], []), 0, 0

        def summed() -> Iterator[pa.RecordBatch]:
            for kind in (0, 1):
                if held[kind]:
                    keys, n = _counted(*held[kind])
                    yield pa.record_batch({"kind": np.full(len(keys), kind, np.int32), "key": keys.view(np.int64), "n": n})
                    held[kind].clear()

        for block in text_blocks(batches, size=1 << 19):
            keys, _ = grams(block)
            held[1].append(np.unique(keys, return_counts=True))
            block.data = ASCII_LOWER[block.data]
            held[0].append(np.unique(block.split(BLANK_PARTED).hashes(), return_counts=True))
            ends += len(block)
            size += len(block.data)
            if size > COUNTED_AT_ONCE:
                size = 0
                yield from summed()
        yield from summed()
        yield pa.record_batch({"kind": pa.array([0], pa.int32()), "key": pa.array([0], pa.int64()), "n": pa.array([ends], pa.int64())})

    return texts.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0")


class Trie:
    """Contexts and what followed them, for looking up many bytes at once.

    ``keys`` are packed contexts with their next byte, marked with their order;
    contexts themselves are marked with bit 63. They lie in an open hash table.
    """

    def __init__(self, orders: np.ndarray, packed: np.ndarray, counts: np.ndarray):
        mark = orders.astype(np.uint64) << np.uint64(56)
        entries = mark | packed
        context = mark | (packed >> np.uint64(8)) | np.uint64(1 << 63)
        contexts, owner = np.unique(context, return_inverse=True)
        below = dict(zip(("keys", "at"), self._table(entries), strict=True))
        total, kinds = np.bincount(owner, counts, len(contexts)), np.bincount(owner, minlength=len(contexts)).astype(float)
        # What the same bytes count in the next shorter context, which an escape rules out there
        shorter = np.where(orders > 0, (orders - 1).astype(np.uint64) << np.uint64(56) | packed & ((np.uint64(1) << (np.uint64(8) * orders.astype(np.uint64))) - np.uint64(1)), np.uint64(0))
        spot = self._find(below, shorter)
        ruled_out = np.bincount(owner, np.where((orders > 0) & (spot >= 0), counts[spot], 0), len(contexts))
        parts = self._table(contexts)
        self.parts = {
            "keys": below["keys"], "at": below["at"], "counts": counts.astype(np.float32), "plain": np.log10(counts / (total + kinds)[owner]).astype(np.float32),
            "context_keys": parts[0], "context_at": parts[1], "total": total, "kinds": kinds, "ruled_out": ruled_out,
        }

    @staticmethod
    def _table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = max(4, (2 * len(keys)).bit_length())
        held, at = np.full(1 << bits, np.uint64((1 << 64) - 1)), np.full(1 << bits, -1, np.int32)
        left = np.arange(len(keys))
        slot = (keys * _PLACE >> np.uint64(64 - bits)).astype(np.int64)
        while len(left):
            free = at[slot] < 0
            at[slot[free]] = left[free]  # of several keys for one slot, the last stays
            stay = at[slot] == left
            held[slot[stay]] = keys[left[stay]]
            left, slot = left[~stay], (slot[~stay] + 1) & ((1 << bits) - 1)
        return held, at

    @staticmethod
    def _find(table: dict, keys: np.ndarray, name: str = "") -> np.ndarray:
        """The number of each key, or -1."""
        held, at = table[name + "keys"], table[name + "at"]
        size = len(held)
        slot = (keys * _PLACE >> np.uint64(65 - size.bit_length())).astype(np.int64)
        out = np.where(held[slot] == keys, at[slot], -1)
        left = np.flatnonzero((out < 0) & (at[slot] >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) & (size - 1)
            found = held[slot[left]] == keys[left]
            out[left[found]] = at[slot[left[found]]]
            left = left[~found & (at[slot[left]] >= 0)]
        return out


def log_chances(trie: dict, packed: np.ndarray) -> np.ndarray:
    """log10 of each byte's probability after its context."""
    out = np.zeros(len(packed))
    left, last_total, last_kinds = np.arange(len(packed)), np.zeros(len(packed)), np.zeros(len(packed))
    fresh = np.ones(len(packed), bool)  # no context known yet, so nothing is ruled out
    for order in range(ORDER, -1, -1):
        mark = np.uint64(order << 56)
        keys = packed[left] & np.uint64((1 << 8 * (order + 1)) - 1) | mark
        entry = Trie._find(trie, keys)
        plain = (entry >= 0) & fresh
        out[left[plain]] += trie["plain"][entry[plain]]
        left, keys, entry, last_total, last_kinds, fresh = (x[~plain] for x in (left, keys, entry, last_total, last_kinds, fresh))
        if not len(left):
            return out
        context = Trie._find(trie, mark | (keys & ~np.uint64(255 << 56)) >> np.uint64(8) | np.uint64(1 << 63), "context_")
        there = context >= 0
        total = np.where(there, trie["total"][context] - last_total, 0)
        kinds = np.where(there, trie["kinds"][context] - last_kinds, 0)
        met = entry >= 0
        out[left[met]] += np.log10(trie["counts"][entry[met]] / (total + kinds)[met])
        escapes = ~met & (kinds > 0)
        out[left[escapes]] += np.log10(kinds[escapes] / (total + kinds)[escapes])
        last_total = np.where(there, trie["ruled_out"][context], 0)
        last_kinds = np.where(there, trie["kinds"][context], 0)
        fresh &= ~there
        left, last_total, last_kinds, fresh = (x[~met] for x in (left, last_total, last_kinds, fresh))
        if not len(left):
            return out
    out[left] -= np.log10(256 - last_kinds)  # any byte that never occurred is as likely as the others
    return out


def chances_of(grams: DataFrame) -> DataFrame:
    """(key, uses, chance): for each byte after its context, log10 of its probability.

    ``grams`` has columns key, n (how often training texts have it) and uses
    (how often all texts have it); rows of one key are summed.
    """
    # The counts of contexts shorter than those that meet in one task: a row for every SHARED bytes that occur
    short = fetched(grams.where("n > 0").groupBy(F.expr(f"key & {(1 << 8 * SHARED) - 1}L").alias("key")).agg(F.sum("n").alias("n")))
    sent = grams.sparkSession.sparkContext.broadcast((short["key"].view(np.uint64), short["n"]))
    parts = max(int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions")), grams.count() // FOUND_AT_ONCE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy() for c in batch.columns] for batch in batches if len(batch)]
        if not held:
            return
        key, n, uses = (np.concatenate(x) for x in zip(*held, strict=True))
        (keys, n), (_, uses) = _counted((key.view(np.uint64), n)), _counted((key.view(np.uint64), uses))
        seen = keys[n > 0], n[n > 0]
        orders = []
        for order in range(ORDER + 1):
            packed, counts = seen if order >= SHARED else sent.value
            packed, counts = _counted((packed & np.uint64((1 << 8 * (order + 1)) - 1), counts))
            orders.append((np.full(len(packed), order), packed, counts.astype(float)))
        trie = Trie(*(np.concatenate(x) for x in zip(*orders, strict=True))).parts
        for a in range(0, len(keys), FOUND_AT_ONCE):
            own = keys[a : a + FOUND_AT_ONCE]
            yield pa.record_batch({"key": own.view(np.int64), "uses": uses[a : a + FOUND_AT_ONCE], "chance": log_chances(trie, own) if len(trie["total"]) else np.full(len(own), -np.log10(256))})

    context = F.expr(f"shiftright(key, 8) & {(1 << 8 * SHARED) - 1}L")
    return grams.select("key", "n", "uses").repartition(parts, context).mapInArrow(find, "key long, uses long, chance double")


def least_uses(chances: DataFrame, most: int) -> int:
    """How often bytes after their contexts must occur so that at most ``most`` do."""
    sizes = chances.groupBy(F.floor(F.log2("uses") * 4).alias("size")).agg(F.count("*").alias("rows"), F.min("uses").alias("uses")).orderBy(F.desc("size")).collect()
    least, held = (1 << 63) - 1, 0
    for row in sizes:  # a few hundred classes of frequency
        held += row["rows"]
        if held > most:
            break
        least = row["uses"]
    return least


def score_texts(documents: DataFrame, learned_from: Column, id: str = "doc_id", text: str = "text", front_grams: int = FRONT_GRAMS) -> DataFrame:
    """One line per row: id, learned, n_tokens, n_known, train_tokens, base_score, score.

    The rows where ``learned_from`` holds are the training texts. Null texts are
    empty; an empty text has one token, its end. Repeated rows count and are
    scored as often as they stand. Without training texts every word is unknown
    and every byte equally likely. ``front_grams`` bounds what tasks hold in
    memory and does not change the scores.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id}`").alias("id"), F.coalesce(learned_from, F.lit(False)).alias("learned"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text")
    )
    counts = stored(counts_of(rows.where("learned")), "text_counts")
    words = counts.where("kind = 0").select("key", "n")
    tokens, kinds = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    slot = F.shiftrightunsigned("key", 64 - FRONT_BITS)
    frequent = fetched(words.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "key")).alias("top")).select("slot", "top.*"))  # a row for each slot at most
    front = {"keys": np.zeros(1 << FRONT_BITS, np.uint64), "counts": np.zeros(1 << FRONT_BITS)}
    front["keys"][frequent["slot"]] = frequent["key"].view(np.uint64)
    front["counts"][frequent["slot"]] = frequent["n"]
    ends = words.where("key = 0").agg(F.sum("n")).first()[0] or 0
    learned = counts.where("kind = 1").select("key", "n", F.col("n").alias("uses"))
    scored_only = counts_of(rows.where("not learned")).where("kind = 1").select("key", F.lit(0).cast("long").alias("n"), F.col("n").alias("uses"))
    chances = stored(chances_of(stored(learned.unionAll(scored_only), "grams")), "chances")
    least = least_uses(chances, front_grams)
    common = fetched(chances.where(F.col("uses") >= least).select("key", "chance"))
    known_grams = dict(zip(("keys", "at"), Trie._table(common["key"].view(np.uint64)), strict=True), chance=np.append(common["chance"], 0.0))  # the last is for those not found
    sent = documents.sparkSession.sparkContext.broadcast({"front": front, "grams": known_grams, "ends": ends})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        front, common, ends = (sent.value[x] for x in ("front", "grams", "ends"))
        for block in text_blocks(batches, size=1 << 19):
            packed, first = grams(block)
            spot = Trie._find(common, packed)
            own = np.add.reduceat(common["chance"][spot], first)
            rare = np.flatnonzero(spot < 0)
            rare_owner = np.searchsorted(first, rare, side="right") - 1
            block.data = ASCII_LOWER[block.data]
            words = block.split(BLANK_PARTED).hashes()
            place = (words >> np.uint64(64 - FRONT_BITS)).astype(np.int64)
            met = (front["keys"][place] == words) & (front["counts"][place] > 0)
            owner = block.text_of_word()
            logs = np.bincount(owner, np.where(met, np.log10(front["counts"][place] + 0.5), 0), len(block)) + np.log10(ends + 0.5)
            known = np.bincount(owner, met, len(block)).astype(np.int64) + (ends > 0)
            row, id, learned = block.rows.columns[:3]
            n = len(block)
            # A text's own line is joined with nothing; its key spreads such lines over all partitions
            yield pa.RecordBatch.from_arrays([row, id, learned, pa.array(np.full(n, TEXT, np.int32)), row, pa.array(block.counts + 1), pa.array(known), pa.array(logs), pa.array(own)], names)
            for kind, keys, rest in ((WORD, words[~met], owner[~met]), (GRAM, packed[rare], rare_owner)):
                m = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [row.take(pa.array(rest)), pa.nulls(m, id.type), pa.nulls(m, pa.bool_()), pa.array(np.full(m, kind, np.int32)), pa.array(keys.view(np.int64)), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()), pa.nulls(m, pa.float64())], names
                )

    shape = nullable(rows.select("row", "id", "learned", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("tokens"), F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("logs"), F.lit(0.0).alias("own")).schema)
    names = shape.names
    rare_grams = chances.where(F.col("uses") < least).select(F.lit(GRAM).alias("kind"), "key", F.lit(0).cast("long").alias("n"), "chance")
    looked_up = words.select(F.lit(WORD).alias("kind"), "key", "n", F.lit(0.0).alias("chance")).unionAll(rare_grams)
    joined = rows.mapInArrow(score, shape).join(looked_up, ["kind", "key"], "left")
    is_word, n = F.col("kind") == WORD, F.coalesce("n", F.lit(0))
    summed = joined.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.first("learned", ignorenulls=True).alias("learned"), F.max("tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", (is_word & (n > 0)).cast("long"))).alias("n_known"),
        F.sum(F.coalesce("logs", F.when(is_word, F.log10(n + 0.5)).otherwise(0.0))).alias("logs"), F.sum(F.coalesce("own", "chance", F.lit(0.0))).alias("score"),
    )
    return summed.select(
        F.col("id").alias(id), "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (kinds + 1)))).alias("base_score"), "score",
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document, learned from four fifths of them."""
    scored = score_texts(table(spark, data_dir, "documents"), part(F.col("doc_id"), 5) != 1)
    return scored.withColumn("held_out", ~F.col("learned")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
