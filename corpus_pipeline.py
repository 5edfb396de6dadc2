"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps,
with the columns of the ``documents`` table; the last returns their token ids.
``run`` applies them in order and keeps every stage's result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.bpe import encode_texts, word_tokenizer
from quire.llm.decontaminate import find_leaks
from quire.llm.language import identify, train
from quire.llm.simhash import RADIUS, SHINGLE, near_duplicates
from quire.llm.substrings import remove_later_copies
from quire.llm.tables import stored, table


def _carried(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a step works on, and the whole document beside them, so that it keeps columns that the step's results are named like."""
    return docs.select("doc_id", *used, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is clear; the labelled ones teach it. Texts without letters have none and go."""
    model = train(docs)
    # Without any label no language is known, and that is no fault of the documents
    return identify(_carried(docs, "text"), model).where("not ambiguous").select("document.*") if model.languages else docs


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; repeated rows of it stay."""
    groups = near_duplicates(docs.select("doc_id", "text"), shingle=SHINGLE, radius=RADIUS)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has; a document with nothing left goes."""
    left = remove_later_copies(_carried(docs, "text")).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    made = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return left.select(*[made.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also an edited one."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): each document's token ids, as little-endian 32-bit integers."""
    return encode_texts(docs.select("doc_id", "text"), word_tokenizer()).select("doc_id", "n_tokens", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("passages_once", passages_once),
    ("without_benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
