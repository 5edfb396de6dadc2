"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a linear classifier over
hashed byte n-grams tells the languages that have the bit set from the others.
A text's language is the one whose codeword costs the least over all bits,
where each bit's loss is weighted by how well its classifier parts the
languages. A wrong bit or two is corrected by the rest; texts whose two nearest
codewords cost about the same are flagged as ambiguous.

Training counts n-grams over all labelled texts in one distributed pass. What
reaches the driver is one count for each language and n-gram slot, however
much text there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import fetched, nullable, table
from quire.llm.words import ASCII_LOWER, Texts, text_blocks

SLOT_BITS = 16
#: Bytes of text whose n-grams are looked up at once.
AT_ONCE = 1 << 18
#: Below this certainty a text is ambiguous.
AMBIGUOUS = 0.5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # slots x bits
    trust: np.ndarray  # bits


def slots(block: Texts) -> np.ndarray:
    """Slots of the n-grams of three bytes that start at each byte; zeros follow a text's end."""
    data = np.zeros(len(block.data) + 2, np.uint32)
    data[:-2] = ASCII_LOWER[block.data]
    second, third = data[1:-1].copy(), data[2:].copy()
    last = block.offsets[1:][block.offsets[1:] > 0] - 1
    second[last] = third[last] = 0
    third[last[last > 0] - 1] = 0
    gram = data[:-2] << np.uint32(16) | second << np.uint32(8) | third
    return gram * np.uint32(2654435761) >> np.uint32(32 - SLOT_BITS)


def codewords(n: int) -> np.ndarray:
    """Codewords of n languages: all ways to part them in two while these are few, else the best of many random draws."""
    if n <= 1:
        return np.ones((n, 0))
    if n <= 5:
        columns = [c for c in product((1, -1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns, float).T
    rng, best, apart = np.random.default_rng(n), None, -1
    for _ in range(200):
        drawn = rng.choice((-1.0, 1.0), (n, 10 * (n - 1).bit_length()))
        drawn = drawn[:, np.abs(drawn.sum(axis=0)) < n]
        least = ((drawn.shape[1] - drawn @ drawn.T) / 2 + np.eye(n) * 1e9).min()
        if least > apart:
            best, apart = drawn, least
    return best


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the classifiers on all rows that have a text and a language."""
    rows = labelled.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches, "text", AT_ONCE):
            found = slots(block)
            langs = np.array(block.rows.column(0).to_pylist(), object)
            lengths = np.diff(block.offsets)
            for name in set(langs):
                own = found[np.repeat(langs == name, lengths)]
                totals[name] = totals.get(name, 0) + np.bincount(own, minlength=1 << SLOT_BITS)
        for name, counts in totals.items():
            slot = np.flatnonzero(counts)
            yield pa.record_batch({"lang": [name] * len(slot), "slot": slot.astype(np.int32), "n": counts[slot].astype(np.int64)})

    counted = fetched(rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    languages = sorted(set(counted["lang"]))
    counts = np.zeros((len(languages), 1 << SLOT_BITS))
    counts[np.searchsorted(languages, counted["lang"].astype(str)) if languages else [], counted["slot"]] = counted["n"]
    code = codewords(len(languages))
    shares = counts / np.maximum(1, counts.sum(axis=1, keepdims=True)) + 1e-6
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in code.T], axis=1) if code.size else np.zeros((1 << SLOT_BITS, 0))
    parted = ((shares @ weights) * code).min(axis=0) if code.size else np.zeros(0)
    return LanguageModel(languages, code, weights.astype(np.float32), np.maximum(parted, 1e-3))


def decide(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For mean margins (texts x bits), the number of the nearest codeword and its certainty from 0 to 1."""
    scaled = margins / model.trust  # about 1 where a text is as plain as its language's texts are on average
    loss = np.logaddexp(0, -4 * scaled[:, None, :] * model.codewords[None]) @ (model.trust / max(model.trust.sum(), 1e-9))
    chance = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    chance /= chance.sum(axis=1, keepdims=True)
    return chance.argmax(axis=1), chance.max(axis=1)


def identify(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``texts`` with new columns lang_pred, score and ambiguous (earlier ones of these names go).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has no language.
    """
    made = ["lang_pred", "score", "ambiguous"]
    spoken = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    rows = texts.select(*[F.col(f"`{c}`") for c in texts.columns if c.lower() not in made], spoken.alias("score"))
    shape = nullable(rows.drop("score").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(True)}).schema)
    sent = rows.sparkSession.sparkContext.broadcast(vars(model))  # its size depends on the number of languages only

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**sent.value)
        names = np.array([*model.languages, UNKNOWN], object)
        for block in text_blocks(batches, text, AT_ONCE):
            found, sums = slots(block), np.zeros((len(block), model.weights.shape[1]))
            filled = np.flatnonzero(np.diff(block.offsets))
            if len(filled) and model.languages:
                for a in range(0, len(found), AT_ONCE):  # a long text takes several turns
                    part = filled[(block.offsets[filled] < a + AT_ONCE) & (block.offsets[filled + 1] > a)]
                    cuts = np.maximum(block.offsets[part] - a, 0)
                    sums[part] += np.add.reduceat(model.weights[found[a : a + AT_ONCE]], cuts, axis=0, dtype=np.float64)
            lengths = np.maximum(1, np.diff(block.offsets))[:, None]
            best, score = decide(model, sums / lengths) if model.languages else (np.zeros(len(block), int), np.zeros(len(block)))
            silent = ~block.rows.column(block.rows.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool) | (not model.languages)
            best, score = np.where(silent, len(names) - 1, best), np.where(silent, 0.0, score)
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), pa.array(silent | (score < AMBIGUOUS))], shape.names
            )

    return rows.mapInArrow(predict, shape)


def part(id: Column, parts: int) -> Column:
    """The part, from 0, that an id falls in."""
    return F.crc32(id.cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = table(spark, data_dir, "documents")
    held_out = part(F.col("doc_id"), 3) == 1
    model = train(documents.where(~held_out))
    found = identify(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
