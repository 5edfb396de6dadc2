"""Cheap corpus statistics for planning and skew control.

Every term of a note is in that note's single row, so a note contributes
each distinct term once by ``array_distinct`` on its own tokens: document
frequencies need one aggregation keyed by (shelf, term) that combines
map-side, and no per-(note, term) shuffle at all. Vocabulary size per shelf
uses a HyperLogLog++ sketch, merged per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokens

VOCABULARY_RSD = 0.01


def distinct_note_terms(notes: DataFrame) -> DataFrame:
    """One row per (shelf, note, distinct term of title or content)."""
    terms = F.array_distinct(F.concat(tokens("title"), tokens("content")))
    return notes.select("shelf", F.explode(terms).alias("term"))


def document_frequencies(notes: DataFrame) -> DataFrame:
    """(shelf, term, df): notes of the shelf holding the term in title or content."""
    return distinct_note_terms(notes).groupBy("shelf", "term").agg(F.count("*").alias("df_est"))


def vocabulary_size(notes: DataFrame, rsd: float = VOCABULARY_RSD) -> DataFrame:
    """(shelf, terms_est): estimated number of distinct terms per shelf (HyperLogLog++)."""
    toks = notes.select("shelf", F.explode(F.concat(tokens("title"), tokens("content"))).alias("term"))
    return toks.groupBy("shelf").agg(F.approx_count_distinct("term", rsd).alias("terms_est"))


def frequent_terms(notes: DataFrame, share: float = 0.10) -> DataFrame:
    """(shelf, term, df_est) for terms held by at least ``share`` of the shelf's notes."""
    n = notes.groupBy("shelf").agg(F.count("*").alias("n"))
    df = document_frequencies(notes)
    return df.join(n, "shelf").where(F.col("df_est") >= F.lit(share) * F.col("n")).select("shelf", "term", "df_est")
