"""Documents with equal texts, found by partitioning them until each part fits a table.

Texts are dealt by hash over parts that are sized to fit in memory, and each
part is read once into an open-addressing table that compares complete texts.
(A Python dict is such a table: it probes by hash and takes two keys for one
only if all their bytes are equal.) When a table is full, texts that it does
not hold yet are written out and dealt again by another hash, as often as
needed.

Before anything is shuffled, tasks put the equal texts of each batch together
and send one of them on. A text that a third of all documents share then
reaches its part once per batch, and every document finds its group through
the one that spoke for it, so no task gets a whole group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored, table
from quire.llm.words import text_blocks

#: Bytes of text of which equal ones are put together before the shuffle.
BATCH_BYTES = 1 << 24
#: Bytes of distinct texts that a table holds.
TABLE_BYTES = 1 << 26


def _largest(group: np.ndarray, id: pa.Array) -> np.ndarray:
    """For each group, the place of its largest id; nulls are smallest, and of equal ids the first wins."""
    known = pc.is_valid(id).to_numpy(zero_copy_only=False)
    value = pc.fill_null(id, 0).to_numpy()
    order = np.lexsort((-np.arange(len(group)), value, known, group))
    return order[np.append(group[order][1:] != group[order][:-1], True)] if len(order) else order


def speakers(documents: DataFrame) -> DataFrame:
    """(row, speaker, id, n, text): every row with the row that speaks for its text; only speakers have n and text."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for block in text_blocks(batches, "text", BATCH_BYTES):
            data, cuts, seen = block.data.tobytes(), block.offsets.tolist(), {}
            texts = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            group = np.array([seen.setdefault(text, len(seen)) for text in texts])
            best = _largest(group, block.rows.column(0))
            speaks = np.zeros(len(group), bool)
            speaks[best] = True
            yield pa.record_batch({
                "row": row + np.arange(len(group)), "speaker": row + best[group], "id": block.rows.column(0),
                "n": pa.array(np.bincount(group)[group], pa.int64(), mask=~speaks),
                "text": pa.array([text if own else None for text, own in zip(texts, speaks.tolist(), strict=True)], pa.binary()),
            })
            row += len(group)

    return documents.mapInArrow(gather, "row long, speaker long, id long, n long, text binary")


def settled(texts: DataFrame, table_bytes: int) -> DataFrame:
    """Each partition's texts through one table: (row, id, n, text, keep, keep_id, sha256).

    Rows whose text found no room keep ``text`` and ``n`` and have no ``keep``;
    the others have their group's size as ``n`` and no text.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        room, full, settled = table_bytes, False, []
        for batch in batches:
            texts = batch.column(3).to_pylist()
            group = np.full(len(texts), -1)
            for i, text in enumerate(texts):
                at = held.get(text)
                if at is None and not full:
                    full = len(text) > room and len(held) > 0
                    if not full:
                        at = held[text] = len(held)
                        room -= len(text)
                if at is not None:
                    group[i] = at
            fits = pa.array(group >= 0)
            settled.append((group[group >= 0], batch.select([0, 1, 2]).filter(fits)))
            late = batch.filter(pc.invert(fits))
            yield pa.record_batch([*late.columns, pa.nulls(len(late), pa.int64()), pa.nulls(len(late), pa.int64()), pa.nulls(len(late), pa.string())], names)
        if settled:
            group, rows = np.concatenate([x for x, _ in settled]), pa.Table.from_batches([x for _, x in settled]).combine_chunks()
            row, id, n = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in rows.columns)
            best = pa.array(_largest(group, id)[group])
            sizes = np.bincount(group, weights=n.to_numpy()).astype(np.int64)
            digests = pa.array([hashlib.sha256(text).hexdigest() for text in held])
            yield from pa.table([row, id, pa.array(sizes[group]), pa.nulls(len(row), pa.binary()), row.take(best), id.take(best), digests.take(pa.array(group))], names).to_batches(1 << 16)

    names = ["row", "id", "n", "text", "keep", "keep_id", "sha256"]
    return texts.mapInArrow(settle, "row long, id long, n long, text binary, keep long, keep_id long, sha256 string")


def equal_texts(documents: DataFrame, id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of ``documents``.

    Of the rows with one text, that with the largest id is kept; a null id is
    smaller than any other, and of repeated rows one is kept. A null text is an
    empty one. Ids are whole numbers. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = stored(speakers(documents.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))), "speakers")
    left, groups = rows.where("text is not null").select("row", "id", "n", "text"), []
    while True:
        waiting, size = left.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
        if groups and not waiting:
            break
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * (size or 0) // table_bytes)
        dealt = left.repartition(parts, F.xxhash64("text", F.lit(len(groups))))
        groups.append(stored(settled(dealt, table_bytes), "equal_texts"))
        left = groups[-1].where("text is not null").select("row", "id", "n", "text")
    found = reduce(DataFrame.unionByName, [x.where("text is null") for x in groups])
    return rows.select("row", "speaker", "id").join(found.select(F.col("row").alias("speaker"), "keep", "keep_id", "n", "sha256"), "speaker").select(
        F.col("id").alias(id), "keep_id", F.col("n").alias("group_size"), (F.col("row") == F.col("keep")).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def documents_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with its text stays."""
    return equal_texts(table(spark, data_dir, "documents"))
