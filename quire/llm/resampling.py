"""Drawing the documents that are most like a target collection.

Every text is a bag of hashed words and word pairs. What a bucket of the hash
gains is the logarithm of how much more common it is in the target than in the
documents; a document's weight is the mean gain of its features, looked up in
one array. Gumbel noise is added to the weights, so taking the highest scores
draws documents without replacement in proportion to their weights.

The scores are ranked by a distributed radix sort: one stable counting pass per
digit of (score, id), from the last digit to the first. Rows lie in blocks of
consecutive places. A pass counts each digit per block, adds the counts up over
smaller digits and earlier blocks, and so knows every row's next place without
comparing rows of different blocks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import fetched, stored, table
from quire.llm.words import ALPHANUMERIC, ASCII_LOWER, TOGETHER, Texts, text_blocks

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20

#: What each byte does to a CRC-32 register.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)
_ONES = np.uint32(0xFFFFFFFF)


def _crc(block: Texts, words: slice, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word's bytes, going on from the checksums ``before``."""
    starts, sizes = block.starts[words], block.ends[words] - block.starts[words]
    register, left = before ^ _ONES, np.arange(len(starts))
    for i in range(TOGETHER):
        left = left[sizes[left] > i]
        if not len(left):
            break
        old = register[left]
        register[left] = _CRC[(old ^ block.data[starts[left] + i]) & 255] ^ (old >> 8)
    out = register ^ _ONES
    for i in left[sizes[left] > TOGETHER].tolist():
        out[i] = zlib.crc32(block.data[starts[i] + TOGETHER : starts[i] + sizes[i]], int(out[i]))
    return out


def features(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word and every pair of neighbouring words of a block."""
    block.data = ASCII_LOWER[block.data]
    owner = block.split(ALPHANUMERIC).text_of_word()
    single = _crc(block, slice(None), np.zeros(len(owner), np.uint32))
    register = single[:-1] ^ _ONES
    blank = _CRC[(register ^ np.uint32(32)) & 255] ^ (register >> 8) ^ _ONES
    pairs = _crc(block, slice(1, None), blank)
    within = owner[1:] == owner[:-1]
    return np.concatenate((single, pairs[within])) % BUCKETS, np.concatenate((owner, owner[1:][within]))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for block in text_blocks(batches):
            total += np.bincount(features(block)[0], minlength=BUCKETS)
        own = np.flatnonzero(total)
        yield pa.record_batch({"bucket": own, "n": total[own]})

    found = fetched(texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the documents."""
    s_all, t_all = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(documents.tolist(), target.tolist(), strict=True)])


def noise(id: int | None, seed: int) -> int:
    """A thousand times a Gumbel value that only the id and the seed decide."""
    h = int(hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def scored(texts: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row."""
    sent = texts.sparkSession.sparkContext.broadcast(gain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bucket, owner = features(block)
            n = np.bincount(owner, minlength=len(block))
            weight = np.bincount(owner, sent.value[bucket], len(block)).astype(np.int64) // np.maximum(n, 1)
            ids = block.rows.column(0)
            yield pa.record_batch({"id": ids, "n_words": block.counts.astype(np.int64), "n_features": n, "weight": weight, "score": weight + np.array([noise(i, seed) for i in ids.to_pylist()])})

    return texts.select("id", "text").mapInArrow(score, "id long, n_words long, n_features long, weight long, score long")


def digits(rows: DataFrame, keys: list[Column]) -> list[Column]:
    """The digits of the keys (whole numbers, the first one leading), last digit first; what all rows share has none."""
    ends = rows.agg(*[f(key) for key in keys for f in (F.min, F.max)]).first()
    out = []
    for key, low, high in reversed(list(zip(keys, ends[::2], ends[1::2], strict=True))):
        bits = (high - low).bit_length() if low is not None else 0
        width = -(-bits // (-(-bits // DIGIT_BITS) or 1))
        out += [F.shiftrightunsigned(key - F.lit(low), at).bitwiseAND(F.lit((1 << width) - 1)) for at in range(0, bits, width or 1)]
    return out


def radix_ranked(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with a column ``rank`` (from 1) by the keys, each below 2**62 apart; equal rows are ranked in any order."""
    columns = rows.columns
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix_rows")
    total = rows.count()
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_ROWS)
    block = F.shiftright("place", 33)  # at first, the rows of one task
    for digit in digits(rows, keys) or [F.lit(0)]:
        placed = rows.withColumn("digit", digit).withColumn("block", block)
        counts = placed.groupBy("digit", "block").agg(F.count("*").alias("n"))
        smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller"))  # a row per digit
        earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
        offsets = counts.withColumn("earlier", earlier).join(smaller, "digit").select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("offset"))
        within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
        moved = placed.withColumn("within", within).join(offsets, ["digit", "block"])
        rows = stored(moved.select(*columns, (F.col("offset") + F.col("within") - 1).alias("place")), "radix_rows")
        block = F.floor(F.col("place") / F.lit(-(-total // blocks) or 1))
    return rows.select(*columns, (F.col("place") + 1).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", target_text: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row; ``rank`` (1, 2, ...) only of those drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Null and empty texts have no features and weight 0. Equal scores go by id; a
    null id comes after all others. Repeated rows count and are drawn each. An
    empty target leaves all buckets equally likely there.
    """
    texts = documents.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    wanted = target.select(F.col(f"`{target_text}`").cast("string").alias("text"))
    rows = stored(scored(texts, gains(bucket_counts(texts), bucket_counts(wanted)), seed), "scored_texts")
    enough = F.col("n_words") >= least_words
    high, low = F.shiftright("id", 32), F.col("id").bitwiseAND(F.lit((1 << 32) - 1))
    ranked = radix_ranked(rows.where(enough), [-F.col("score"), F.col("id").isNull().cast("long"), F.coalesce(high, F.lit(0)), F.coalesce(low, F.lit(0))])
    drawn = percent * rows.where(enough).count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(rows.where(~enough).withColumn("rank", F.lit(None).cast("long"))).select(F.col("id").alias(id), "n_features", "weight", "score", "rank")


def documents_like_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for being most like the benchmark texts."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
