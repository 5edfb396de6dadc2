"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

An anchor's positives are the nearest rows of its own label. Each asks for the
best rows of other labels whose score lies between two shares of its own, so
the windows of one anchor overlap. Their upper limits cut the scores into
slots. Tasks keep the best ``k`` of every slot; merging the slots from the
lowest up then gives the best ``k`` below each upper limit in turn, and so
answers all windows from one pass over the rows.

Anchors come in blocks of bounded size, which every task of a pass is sent.
Rows are never shuffled; only what tasks keep is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored

POSITIVES = 5
NEGATIVES = 10
#: Between these percentages of a positive's score lie its hard negatives.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Numbers in the vectors of one block of anchors.
BLOCK_NUMBERS = 1 << 22
#: Scores that a task computes at a time.
SCORES_AT_ONCE = 1 << 21
NONE = -(1 << 62)


def usable_vectors(vectors: DataFrame, is_anchor: Column, id: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector, anchor): complete rows, their components scaled to whole numbers."""
    numbers = F.col(f"`{vector}`").cast("array<double>")
    # Below this, every sum of products of two vectors is exact in doubles; nulls, NaN and infinities fail it too
    exact = F.aggregate(numbers, F.lit(0.0), lambda a, x: a + (SCALE * F.abs(x) + 1) * (SCALE * F.abs(x) + 1)) < float(1 << 53)
    complete = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), numbers.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), exact.alias("exact"))
    return complete.where("exact and id is not null and label is not null and size(vector) > 0").select(
        "id", "label", F.transform("vector", lambda x: F.floor(SCALE * x).cast("int")).alias("vector"), "anchor"
    )


def best(group: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's first ``k`` entries by falling score, then id; equal entries count once."""
    order = np.lexsort((id, -score, group))
    group, score, id = group[order], score[order], id[order]
    new = np.append(True, (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (id[1:] != id[:-1]))[: len(order)]
    order, group = order[new], group[new]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[: len(order)]
    return order[np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order)))) < k]


class Kept:
    """The best ``k`` entries so far of each of ``groups`` groups, and the score that a new one needs."""

    def __init__(self, groups: int, k: int):
        self.k, self.bar = k, np.full(groups, NONE)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.new, self.waiting = [], 0

    def add(self, group: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        self.new.append((group, score, id))
        self.waiting += len(group)
        if self.waiting > max(len(self.group), 1 << 16):
            self.merge()

    def merge(self) -> None:
        merged = [np.concatenate(x) for x in zip((self.group, self.score, self.id), *self.new, strict=True)]
        self.new, self.waiting = [], 0
        if not len(merged[0]):
            return
        stay = best(*merged, self.k)
        self.group, self.score, self.id = (x[stay] for x in merged)
        last = np.flatnonzero(np.append(self.group[1:] != self.group[:-1], True))
        whole = last[np.diff(np.append(-1, last)) == self.k]
        self.bar[self.group[whole]] = self.score[whole]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def kept_by_tasks(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, slots: int, k: int, offer: Callable) -> DataFrame:
    """(anchor, slot, score, id): the best ``k`` per slot of every task. ``offer`` picks from the scores of some rows with all anchors."""
    sent = rows.sparkSession.sparkContext.broadcast((ids, vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, other = sent.value
        kept, step = Kept(len(anchors) * slots, k), max(1, SCORES_AT_ONCE // len(anchors))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                id, labels = part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False)
                scores = (_matrix(part.column(2)) @ other.T).astype(np.int64)
                row, group = offer(scores, id, labels, kept.bar)
                kept.add(group, scores[row, group // slots], id[row])
        kept.merge()
        yield pa.record_batch({"anchor": anchors[kept.group // slots], "slot": (kept.group % slots).astype(np.int32), "score": kept.score, "id": kept.id})

    found = rows.select("id", "label", "vector").where(F.size("vector") == vectors.shape[1]).mapInArrow(search, "anchor long, slot int, score long, id long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k).distinct()


def _mined(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: int, k: int, least: int, most: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    names, labels = np.unique(labels, return_inverse=True)

    def number(label: np.ndarray) -> np.ndarray:
        """Each row's label as its place in ``names``, as a column; -1 if no anchor has it."""
        at = np.minimum(np.searchsorted(names, label), len(names) - 1)
        return np.where(names[at] == label, at, -1)[:, None]

    def same_label(scores: np.ndarray, id: np.ndarray, label: np.ndarray, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero((number(label) == labels) & (id[:, None] != ids) & (scores >= bar))

    nearest = stored(kept_by_tasks(rows, ids, vectors, 1, positives, same_label), "positives")
    found = nearest.toArrow()  # so many rows per anchor of the block
    place = np.searchsorted(ids, found["anchor"].to_numpy()), found["place"].to_numpy() - 1
    upper, lower = np.full((len(ids), positives), NONE), np.full((len(ids), positives), NONE)
    upper[place], lower[place] = found["score"].to_numpy() * most // 100, -(-found["score"].to_numpy() * least // 100)

    def other_label(scores: np.ndarray, id: np.ndarray, label: np.ndarray, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        needed = np.maximum(lower, bar.reshape(lower.shape))
        row, anchor = np.nonzero((number(label) != labels) & (scores <= upper[:, 0]) & (scores >= needed.min(axis=1, where=upper > NONE, initial=-NONE)))
        score = scores[row, anchor]
        slot = (upper[anchor] >= score[:, None]).sum(axis=1) - 1
        good = score >= needed[anchor, slot]
        return row[good], (anchor * positives + slot)[good]

    slots = kept_by_tasks(rows, ids, vectors, positives, k, other_label)

    def merge(own: pd.DataFrame) -> pd.DataFrame:
        slot, score, id = (own[c].to_numpy() for c in ("slot", "score", "id"))
        below, windows = np.zeros(0, np.int64), []
        for i in range(positives - 1, -1, -1):
            here = np.flatnonzero(slot == i)  # all of a slot score higher than what lies below it
            below = np.concatenate((here[np.lexsort((id[here], -score[here]))], below))[:k]
            windows.append(below)
        at, sizes = np.concatenate(windows), np.array([len(x) for x in windows])
        place, rank = np.repeat(np.arange(positives, 0, -1), sizes), np.arange(1, len(at) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return pd.DataFrame({"anchor": own["anchor"].to_numpy()[at], "place": place, "rank": rank, "negative_id": id[at], "negative_score": score[at]})

    windows = slots.groupBy("anchor").applyInPandas(merge, "anchor long, place int, rank int, negative_id long, negative_score long")
    asked = nearest.select("anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    inside = (least * F.col("positive_score") <= 100 * F.col("negative_score")) & (100 * F.col("negative_score") <= most * F.col("positive_score"))
    return windows.join(asked, ["anchor", "place"]).where(inside).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine(
    vectors: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, k: int = NEGATIVES, least: int = LEAST_PERCENT, most: int = MOST_PERCENT, block_numbers: int = BLOCK_NUMBERS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    Scores are inner products of the scaled components, ties go to the smaller
    id. Rows without id or label, with an empty vector, or with a null or
    non-finite component take no part, nor do vectors longer than about 370,000,
    whose products would not be exact. Vectors are compared with those of the
    same length only. Repeated rows count once. Anchors without positives, and
    positives without negatives in their window, give no rows.
    """
    rows = stored(usable_vectors(vectors, is_anchor, id, vector, label), "vectors")
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.label", "own.vector", F.size("own.vector").alias("length"))
    found = []
    for length, n in sorted(tuple(r) for r in anchors.groupBy("length").count().collect()):
        blocks = -(-n * length // block_numbers)
        for block in range(blocks):
            own = anchors.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).drop("length").toArrow().combine_chunks().sort_by("id")
            if len(own):
                labels, matrix = own["label"].to_numpy(), _matrix(own["vector"].combine_chunks())
                found.append(stored(_mined(rows, own["id"].to_numpy(), labels, matrix, positives, k, least, most), "hard_negatives"))
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], shape)
