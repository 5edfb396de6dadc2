"""Near-duplicate documents by SimHash, linked by meeting in the middle.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than
half of the hashes of the text's word shingles. Two fingerprints within
``radius`` bits of each other have a value in common that is within half the
radius of both. So every distinct fingerprint stands for all values in the
ball of half the radius around it, and fingerprints that meet at a value are
linked.

A ball of radius 2 has 2,081 values. They are not shuffled one by one: a
fingerprint travels once to each prefix (the leading bits of a value) that its
ball touches, and the task that owns a prefix makes the values that lie there,
sorts them and finds those made more than once. Each task reports a spanning
forest of its meetings, so a large group of copies costs as many links as it
has fingerprints, never all pairs. Components are then joined up over all
links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import nullable, stored, table
from quire.llm.words import ASCII_LOWER, BLANK_PARTED, text_blocks
from quire.operators.ordering import connected_labels

SEED = 42
BITS = 64
SHINGLE = 4
RADIUS = 4
#: Values that one task sorts at a time, and about as many as a prefix should get.
VALUES_AT_ONCE = 1 << 21


def fingerprints_of(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text."""
    (block,) = text_blocks([pa.record_batch({"text": pa.array([text], pa.string())})])
    return int(_fingerprints(block, shingle)[0])


def _fingerprints(block, shingle: int) -> np.ndarray:
    block.data = ASCII_LOWER[block.data]
    block.split(BLANK_PARTED)
    out = np.zeros(len(block), np.uint64)
    data, digest = block.data.tobytes(), xxhash.xxh64_intdigest
    for i, (a, b) in enumerate(zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True)):
        if a == b:
            continue
        text = b" ".join([data[s:e] for s, e in zip(block.starts[a:b].tolist(), block.ends[a:b].tolist(), strict=True)])
        ends = np.cumsum(block.ends[a:b] - block.starts[a:b] + 1) - 1
        k = min(shingle, b - a)
        starts = np.concatenate(([0], ends[: len(ends) - k] + 1)).tolist()
        hashes = np.array([digest(text[s:e], SEED) for s, e in zip(starts, ends[k - 1 :].tolist(), strict=True)], np.uint64)
        ones = np.zeros(BITS, np.int64)
        for c in range(0, len(hashes), 1 << 14):
            ones += np.unpackbits(hashes[c : c + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def fingerprint(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, fingerprint long) of every row; a text without words, or null, has fingerprint 0."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(_fingerprints(block, shingle).view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(emit, nullable(rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema))


def _flips(places: range, most: int) -> np.ndarray:
    """All 64-bit masks with at most so many bits set among the places."""
    return np.array([sum(1 << p for p in c) for n in range(most + 1) for c in combinations(places, n)], np.uint64)


def meetings(prints: np.ndarray, spare: np.ndarray, prefix_bits: int, odd: bool = False, values_at_once: int = VALUES_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """Links (two arrays) that join all fingerprints whose balls meet at a value with one prefix.

    ``spare`` is how many more bits each of ``prints`` may flip behind the prefix. With an odd radius, two that
    have both flipped all they may are one bit too far apart, so one of those that meet must have a flip left.
    """
    low = BITS - prefix_bits
    chunk_bits = 0  # the next bits of the values, dealt with one combination at a time
    amount = sum(int((spare == n).sum()) * len(_flips(range(low), n)) for n in np.unique(spare).tolist())
    while amount >> chunk_bits > values_at_once and chunk_bits < 12:
        chunk_bits += 1
    label = np.arange(len(prints))
    rest, top = low - chunk_bits, np.uint64((1 << chunk_bits) - 1)
    for chunk in range(1 << chunk_bits):
        values, owners, spent = [], [], []
        away = np.bitwise_count(((prints >> np.uint64(rest)) & top) ^ np.uint64(chunk)) if chunk_bits else np.zeros(len(prints), np.uint8)
        for left in range(int(spare.max()) + 1):
            who = np.flatnonzero(spare.astype(int) - away == left)
            if len(who):
                masks = _flips(range(rest), left)
                values.append(((prints[who] & np.uint64((1 << rest) - 1))[:, None] ^ masks).ravel())
                owners.append(np.repeat(who, len(masks)))
                spent.append(np.tile(np.bitwise_count(masks) == left, len(who)))
        if not values:
            continue
        values, owners = np.concatenate(values), np.concatenate(owners)
        ordered = np.sort(values)
        met = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(met):
            continue
        place = np.minimum(np.searchsorted(met, values), len(met) - 1)
        hit = met[place] == values
        if odd:
            near = np.zeros(len(met), bool)
            near[place[hit & ~np.concatenate(spent)]] = True
            hit &= near[place]
            if not hit.any():
                continue
        label = _joined(label, place[hit], owners[hit])
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def _joined(label: np.ndarray, group: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Smallest labels after all members of each group are joined."""
    while True:
        least = np.full(int(group.max()) + 1, len(label))
        np.minimum.at(least, group, label[member])
        new = label.copy()
        np.minimum.at(new, label[member], least[group])
        np.minimum.at(new, member, least[group])
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints (column ``fingerprint``) within ``radius`` bits."""
    half = (radius + 1) // 2
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    ball = len(_flips(range(BITS), half))
    bits = max(4, min(24, (distinct.count() * ball // VALUES_AT_ONCE).bit_length() + 2))
    routes = _flips(range(BITS - bits, BITS), half).view(np.int64).tolist()
    sent = distinct.select("fingerprint", F.explode(F.lit(routes)).alias("flip")).select(
        F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("flip")), BITS - bits).alias("prefix"), "fingerprint",
        (half - F.bit_count("flip")).cast("byte").alias("spare"),
    )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["fingerprint"].to_numpy()
        if len(own) < 2:
            return pd.DataFrame({"a": own[:0], "b": own[:0]})
        a, b = meetings(own.view(np.uint64), rows["spare"].to_numpy(), bits, radius % 2 == 1)
        return pd.DataFrame({"a": own[a], "b": own[b]})

    return sent.groupBy("prefix").applyInPandas(meet, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(id, fingerprint, component_id) per row: documents linked by near fingerprints share a component.

    ``component_id`` is the smallest id reachable over links. Texts without
    words (or null) have fingerprint 0 and are linked like any other. Repeated
    rows get a line each. A row with a null id gets the component of its
    fingerprint, which is null if the component has no other id.
    """
    prints = stored(fingerprint(documents, id, text, shingle), "fingerprints")
    links = near_links(prints, radius)
    labels = connected_labels(prints.select(F.col("fingerprint").alias("key")), links)
    groups = labels.join(prints.groupBy(F.col("fingerprint").alias("key")).agg(F.min("id").alias("first")), "key")
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    members = groups.select(F.col("key").alias("fingerprint"), "label").join(smallest, "label").drop("label")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
