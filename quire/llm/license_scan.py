"""License notices in texts, found by voting along diagonals.

Every pair of neighbouring words of every text is joined with the places that
it has in known license phrases. A hit at word p of the text and place q of a
phrase votes for the diagonal p - q: where a phrase stands, its hits share one
diagonal. Words added to or missing from a notice shift the rest by a few
words, so neighbouring diagonals are merged. A merged span whose hits come from
enough different places of the phrase is then verified: the hits must follow
each other in the phrase's order, within about the phrase's length.

Short base phrases count only where they stand word by word, that is, where
one diagonal has all of a phrase's votes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import nullable, table
from quire.llm.words import ALPHANUMERIC, ASCII_LOWER, Texts, runs, text_blocks, whole

#: Phrases that count where they stand exactly.
BASE_PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
#: Phrases of which a part may be missing or changed.
NOTICE_PHRASES = {
    "apache": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by": ["this work is licensed under a creative commons attribution license"],
    "cc-by-nc": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial license"],
    "cc-by-sa": ["licensed under cc by sa 4 0", "creative commons attribution sharealike license"],
    "gpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["released under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "public-domain": ["this work is dedicated to the public domain"],
}
GRAM = 2
#: A notice may have so many words more or fewer between two parts.
SHIFT = 3
#: Share of a notice phrase's word pairs that must stand in a span.
SHARE = 0.7


def _grams(text: Texts) -> np.ndarray:
    return runs(text.split(ALPHANUMERIC).hashes(), GRAM).view(np.int64)


def phrase_places(spark: SparkSession) -> DataFrame:
    """(gram, phrase, place, pairs, label, base): the word pairs of all known phrases."""
    rows, number = [], 0
    for base, phrases in ((True, BASE_PHRASES), (False, NOTICE_PHRASES)):
        for label, texts in phrases.items():
            for text in texts:
                (block,) = text_blocks([pa.record_batch({"text": [text]})])
                grams = _grams(block).tolist()
                rows += [(gram, number, place, len(grams), label, base) for place, gram in enumerate(grams)]
                number += 1
    return spark.createDataFrame(rows, "gram long, phrase int, place int, pairs int, label string, base boolean")


def word_pairs(texts: DataFrame) -> DataFrame:
    """(row, id, at, gram): every word pair of every row; a last line per row has no gram, but its id, and its word count as ``at``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            block.data = ASCII_LOWER[block.data]
            grams = _grams(block)
            owner = block.text_of_word()
            ok = whole(owner, GRAM)
            owner = owner[: len(ok)][ok]
            at = np.flatnonzero(ok) - block.first[owner]
            rows, ids = block.rows.column(0).to_numpy(zero_copy_only=False), block.rows.column(1)
            yield pa.record_batch({"row": rows[owner], "id": pa.nulls(len(owner), ids.type), "at": at.astype(np.int64), "gram": grams[ok]})
            yield pa.record_batch({"row": rows, "id": ids, "at": block.counts.astype(np.int64), "gram": pa.nulls(len(block), pa.int64())})

    shape = texts.select("row", "id", F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("gram")).schema
    return texts.mapInArrow(emit, nullable(shape))


def longest_in_order(hits: list[tuple[int, int]], reach: int) -> tuple[int, int, int]:
    """(number, first, last) of the most hits (word, place) within ``reach`` words whose places rise with the words."""
    hits, most = sorted((at, -place) for at, place in hits), (0, 0, 0)
    for i, (start, _) in enumerate(hits):
        ends: list[int] = []  # of the chains of each length, the smallest last place
        last = start
        for at, place in hits[i:]:
            if at >= start + reach:
                break
            k = bisect_left(ends, -place)
            if k == len(ends):
                last = at
            ends[k : k + 1] = [-place]
        if len(ends) > most[0]:
            most = len(ends), start, last
    return most


def verified(pairs: pd.Series, diagonals: pd.Series) -> pd.DataFrame:
    """Share of a phrase's word pairs that stand in a span in order, and the first and last word."""
    found = []
    for n, own in zip(pairs, diagonals, strict=True):
        number, first, last = longest_in_order([(x["diagonal"] + place, int(place)) for x in own for place in x["places"]], n + 2 * SHIFT)
        found.append((number / n, first, last + GRAM - 1))
    return pd.DataFrame(found, columns=["share", "first", "last"])


def scan_licenses(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One line per row of ``documents``: id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans.

    ``spans`` has (label, first, last, share) of each notice found; ``score`` is
    the largest share of a phrase that stands in the text, 1 for base phrases.
    A null or empty text has no words and no labels; repeated rows and null
    ids get a line each. An empty table gives no rows.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    places = phrase_places(documents.sparkSession)  # a few hundred rows, whatever the input
    hits = word_pairs(numbered).join(F.broadcast(places), "gram", "left").where("gram is null or phrase is not null")
    diagonals = hits.groupBy("row", "phrase", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.first("pairs").alias("pairs"), F.first("label").alias("label"), F.first("base").alias("base"),
        F.first("id", ignorenulls=True).alias("id"), F.max(F.when(F.col("gram").isNull(), F.col("at"))).alias("n_words"),
    )
    along = Window.partitionBy("row", "phrase").orderBy("diagonal")
    merged = (
        diagonals.withColumn("apart", F.coalesce(F.col("base") | (F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT), F.lit(True)))
        .withColumn("span", F.sum(F.col("apart").cast("int")).over(along))
        .groupBy("row", "phrase", "span")
        .agg(
            F.first("pairs").alias("pairs"), F.first("label").alias("label"), F.first("base").alias("base"), F.first("id").alias("id"), F.max("n_words").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("votes"), F.collect_list(F.struct("diagonal", "places")).alias("diagonals"),
        )
    )
    verify = F.pandas_udf(verified, "share double, first long, last long")
    least = F.when(F.col("base"), 1.0).otherwise(SHARE)
    voted = merged.where((F.col("phrase").isNull()) | (F.col("votes") >= least * F.col("pairs"))).drop("votes")
    checked = voted.where("phrase is not null").withColumn("found", verify("pairs", "diagonals")).where(F.col("found.share") >= least)
    spans = checked.select("row", "id", "n_words", "base", "label", "found.*").unionByName(voted.where("phrase is null").select("row", "id", "n_words"), allowMissingColumns=True)
    base, any = F.col("base"), F.col("label").isNotNull()
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id), F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"), F.max(F.when(base, F.col("first"))).alias("last_word"),
        names(base).alias("base_labels"), names(any).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(any, F.struct("label", "first", "last", "share"))).alias("spans"),
    ).drop("row")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(table(spark, data_dir, "documents")).drop("spans")
