"""Documents that hold benchmark items, also edited ones.

Word n-grams that are rare among the items are seeds. Training texts are read
once; where a text has seeds, the passage around them is set apart, joined with
the items of its seeds and aligned with each (Smith-Waterman over words). The
alignment tolerates changed, added and missing words, so paraphrased and edited
copies score high and chance matches of a few words low.

To keep the texts' other n-grams from being shuffled, tasks first look up a bit
table of fixed size, which never misses a seed; the join with the seeds is
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import bit_table, may_hold, nullable, stored, table
from quire.llm.words import ALPHANUMERIC, runs, text_blocks, whole

#: So many unchanged words in a row make a passage worth aligning; also short items with every fourth word changed have them.
GRAM = 3
#: An n-gram in more items than this is a seed only for items that have no rarer one.
RARE = 3
#: Share of the best possible alignment score from which an item counts as held.
LEAST_SCORE = 0.5
MATCH, OTHER, GAP = 2, -1, -1
PAIRS_AT_ONCE = 256


def item_words(items: DataFrame, id: str, text: str) -> DataFrame:
    """(item, words, grams): the distinct items with at least one n-gram; of equal ones the smallest id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = block.split(ALPHANUMERIC).hashes()
            each = [words[a:b] for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array([w.tobytes() for w in each], pa.binary()), pa.array([np.unique(runs(w, GRAM).view(np.int64)) for w in each], pa.list_(pa.int64()))],
                ["item", "words", "grams"],
            )

    rows = items.select(F.col(f"`{id}`").alias("item"), F.lower(F.col(f"`{text}`").cast("string")).alias("text"))
    shape = nullable(rows.select("item", F.lit(b"").alias("words"), F.array(F.lit(0).cast("long")).alias("grams")).schema)
    return rows.mapInArrow(cut, shape).where("size(grams) > 0").groupBy("words").agg(F.min("item").alias("item"), F.first("grams").alias("grams"))


def seeds_of(items: DataFrame) -> DataFrame:
    """(gram, item, words): each item's n-grams that few items have, or else its rarest."""
    grams = items.select("item", "words", F.explode("grams").alias("gram"))
    spread = grams.groupBy("gram").agg(F.count("*").alias("n"))
    counted = grams.join(spread, "gram").withColumn("least", F.min("n").over(Window.partitionBy("words")))
    return counted.where((F.col("n") <= RARE) | (F.col("n") == F.col("least"))).select("gram", "item", "words")


def passages(documents: DataFrame, table: np.ndarray, reach: int) -> DataFrame:
    """(row, id, start, words, grams): stretches of text around possible seeds, ``reach`` words to either side."""
    sent = documents.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent.value
        for block in text_blocks(batches):
            words = block.split(ALPHANUMERIC).hashes()
            grams = runs(words, GRAM)
            hit = np.flatnonzero(may_hold(bits, grams) & whole(block.text_of_word(), GRAM))
            if not len(hit):
                continue
            owner = np.searchsorted(block.first, hit, side="right") - 1
            cut = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (np.diff(hit) > reach)))
            last = np.append(cut[1:], len(hit)) - 1
            text = owner[cut]
            a = np.maximum(hit[cut] - reach, block.first[text])
            b = np.minimum(hit[last] + GRAM + reach, block.first[text + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column(0).take(pa.array(text)), block.rows.column(1).take(pa.array(text)), pa.array(a - block.first[text]),
                    pa.array([words[x:y].tobytes() for x, y in zip(a, b, strict=True)], pa.binary()),
                    pa.array([np.unique(grams[hit[x : y + 1]].view(np.int64)) for x, y in zip(cut, last, strict=True)], pa.list_(pa.int64())),
                ],
                ["row", "id", "start", "words", "grams"],
            )

    shape = documents.select("row", "id", F.lit(0).cast("long").alias("start"), F.lit(b"").alias("words"), F.array(F.lit(0).cast("long")).alias("grams")).schema
    return documents.select("row", "id", "text").mapInArrow(find, nullable(shape))


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each passage with its item: score, first word and end in the passage.

    All pairs advance together, one passage word at a time. A cell holds the
    score in its upper half and the alignment's first word in its lower half,
    so one maximum picks both.
    """
    n, width, length = len(items), max(map(len, items)), max(map(len, passages))
    target, source = np.zeros((n, width), np.uint64), np.zeros((n, length), np.uint64)
    inside, there = np.zeros((n, width), bool), np.zeros((n, length), bool)
    for i, (p, t) in enumerate(zip(passages, items, strict=True)):
        target[i, : len(t)], inside[i, : len(t)] = t, True
        source[i, : len(p)], there[i, : len(p)] = p, True
    unit = 1 << 32
    slope = -GAP * unit * np.arange(1, width + 1)
    row, best, end = np.zeros((n, width + 1), np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(length):
        row[:, 0] = i  # an alignment may begin here with score 0
        gain = np.where((target == source[:, i, None]) & inside & there[:, i, None], MATCH, OTHER) * unit
        cell = np.maximum(np.maximum(row[:, :-1] + gain, row[:, 1:] + GAP * unit), i + 1)
        row[:, 1:] = np.maximum.accumulate(cell + slope, axis=1) - slope
        top = row[:, 1:].max(axis=1)
        better = top >> 32 > best >> 32
        best, end = np.where(better, top, best), np.where(better, i + 1, end)
    return best >> 32, best & (unit - 1), end


def find_leaks(documents: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """(id, item_id, score, first_word, last_word) of every document and item that it holds.

    ``score`` is the alignment's share of the score that the unchanged item
    would have; the best passage of each document counts. Null and empty texts
    hold nothing, items of fewer than three words are not looked for, and equal
    items are one, under their smallest id. A document with a null id is
    reported under that null id.
    """
    known = stored(item_words(items, item_id, item_text), "benchmark_items")
    reach = (known.agg(F.max(F.octet_length("words"))).first()[0] or 0) // 8
    seeds = stored(seeds_of(known), "benchmark_seeds")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id}`").alias("id"), F.lower(F.col(f"`{text}`").cast("string")).alias("text"))
    found = stored(passages(rows, bit_table(seeds, "gram"), reach), "benchmark_passages")
    pairs = found.select("row", "start", F.explode("grams").alias("gram")).join(seeds.withColumnRenamed("words", "item_words"), "gram").groupBy("row", "start", "item_words").agg(F.first("item").alias("item"))
    sides = pairs.join(found.drop("grams"), ["row", "start"]).select("row", "id", "start", "words", "item", "item_words")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.iloc[np.argsort(batch["words"].str.len().to_numpy(), kind="stable")]  # like lengths together
            for a in range(0, len(batch), PAIRS_AT_ONCE):
                part = batch.iloc[a : a + PAIRS_AT_ONCE]
                item = [np.frombuffer(x, np.uint64) for x in part["item_words"]]
                points, first, end = align([np.frombuffer(x, np.uint64) for x in part["words"]], item)
                start = part["start"].to_numpy()
                done = part[["row", "id", "item"]].assign(score=points / (MATCH * np.array([len(x) for x in item])), first_word=start + first, last_word=start + end - 1)
                yield done[done["score"] >= least]

    shape = nullable(sides.select("row", "id", "item", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("first_word"), F.lit(0).cast("long").alias("last_word")).schema)
    best = sides.mapInPandas(score, shape).groupBy("row", "item").agg(F.max(F.struct("score", "id", "first_word", "last_word")).alias("best"))
    return best.select(F.col("best.id").alias(id), F.col("item").alias(item_id), "best.score", "best.first_word", "best.last_word")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
