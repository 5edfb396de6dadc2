"""Corpus statistics used to plan searches and spot skew.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import sketches as K
from quire.sources.notes import latest_notes
from quire.sources.tables import read_table


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_notes(read_table(spark, data_dir, "indexed_notes"))


def term_df_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shelf and term: how many notes hold the term (single map-side-combined count)."""
    return K.document_frequencies(_notes(spark, data_dir))


def distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shelf: estimated vocabulary size, from a HyperLogLog++ sketch."""
    return K.vocabulary_size(_notes(spark, data_dir))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shelf: the stop-word-like terms held by at least a tenth of its notes."""
    return K.frequent_terms(_notes(spark, data_dir))
