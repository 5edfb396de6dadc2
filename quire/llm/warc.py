r"""Web archives (WARC 1.1): written from a table of pages, and read back.

Writing: pages with equal payloads of at least ``least`` bytes are stored once;
the others refer to that record. Spark's text writer puts the records into
files: a record ends in two line ends, which is the writer's line separator.

Reading: an archive has no index, and its payloads may hold anything, also text
that looks like the beginning of a record. So a task first lists every place
where a record may begin, with the place where its successor would, by the
length that it states. True records are those on the chain from the file's
start; pointer jumping finds them all in a number of steps that grows with the
logarithm of the number of places.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored, table
from quire.session import new_work_dir

MAGIC = b"WARC/1.1\r\n"
LINE = "\r\n"
LEAST = 1000
#: Payloads of up to so many bytes, and how many of them a file gets; a reading task holds one file at a time.
RECORDS_PER_FILE = {1 << 16: 2000, 1 << 20: 128, 1 << 24: 8, 1 << 31: 1}
#: A record's header: the version and lines that name a field or go on with one.
HEADER = re.compile(rb"WARC/1\.1\r\n((?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)*)\r\n")
LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE)
ID = "urn:page:"


def _one_line(value: Column) -> Column:
    """A header value: control characters would end or hide header lines."""
    return F.regexp_replace(value, r"[\x00-\x1F\x7F]", "%20")


def write_archives(pages: DataFrame, folder: str, least: int = LEAST, id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a record per row. Of equal payloads of ``least`` bytes or more the one with the largest id is kept whole.

    A null payload is empty, a null URL is ``about:blank``. Repeated rows get a
    record each, and so do rows with a null id (their record's name has no number).
    """
    rows = pages.select(
        F.col(f"`{id}`").cast("string").alias("id"), F.col(f"`{id}`").alias("order"), F.coalesce(_one_line(F.col(f"`{url}`").cast("string")), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(f"`{payload}`").cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1(F.col("payload").cast("binary"))})
    # Only payloads that occur again: mostly a small table, which the planner broadcasts if its files are small.
    shared = stored(
        rows.where(F.col("size") >= least).groupBy("digest", "size").agg(F.max("order").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "archive_copies",
    )
    held = rows.join(shared, ["digest", "size"], "left")
    again = F.coalesce(F.col("order") != F.col("keeper"), F.lit(False))
    header = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID}"), F.coalesce("id", F.lit("")), F.lit(">")), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit(f"WARC-Refers-To: <{ID}"), F.col("keeper").cast("string"), F.lit(">"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(again, F.lit("0")).otherwise(F.col("size").cast("string"))), F.lit(LINE),
    )
    records = held.select("size", F.concat(header, F.when(again, F.lit("")).otherwise(F.col("payload"))).alias("value"))
    largest, least = rows.agg(F.max("size")).first()[0] or 0, -1
    for most, number in RECORDS_PER_FILE.items():
        if least < largest or least < 0:
            own = records.where(F.col("size").between(least + 1, most)) if largest > min(RECORDS_PER_FILE) else records
            own.select("value").write.mode("append").option("lineSep", LINE * 2).option("maxRecordsPerFile", number).text(folder)
        least = most


def candidates(archive: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a record may begin, and the place where the next one would (-1: it states no length)."""
    at, to = [], []
    place = archive.find(MAGIC)
    while place >= 0:
        head = HEADER.match(archive, place)
        length = LENGTH.search(head[1]) if head else None
        at.append(place)
        to.append(head.end() + int(length[1]) + 4 if length else -1)
        place = archive.find(MAGIC, place + 1)
    return np.array(at, np.int64), np.array(to, np.int64)


def on_chain(at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Which candidates are reached from the first byte of the file, by pointer jumping."""
    n = len(at)
    spot = np.searchsorted(at, to)
    next_one = np.append(np.where((spot < n) & (at[np.minimum(spot, n - 1)] == to), spot, n), n)  # n: the end
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and at[0] == 0
    while True:
        further = reached.copy()
        further[next_one[reached]] = True
        if (further == reached).all():
            return reached[:n]
        reached, next_one = further, next_one[next_one]


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each true record."""
    at, to = candidates(archive)
    if not len(at):
        return
    chain = on_chain(at, to)
    for a, b in zip(at[chain].tolist(), to[chain].tolist(), strict=True):
        head = HEADER.match(archive, a)
        lines = head[1].decode("utf-8", "replace").split("\r\n") if head else []
        yield {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, archive[head.end() : b - 4] if b >= 0 else b""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of every record below a folder.

    Size and digest of a response are taken from what the archive holds; those
    of a revisit are the ones stated for the payload that it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for head, content in records_of(archive):
                    name = lambda field: (head.get(field, "").removeprefix(f"<{ID}").removesuffix(">")) or None
                    revisit = head.get("warc-type") == "revisit"
                    rows.append((
                        name("warc-record-id"), head.get("warc-target-uri"), int(head.get("x-payload-length", 0)) if revisit else len(content),
                        head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else hashlib.sha1(content).hexdigest(),
                        head.get("warc-type"), name("warc-refers-to"), None if revisit else content,
                    ))
                yield pd.DataFrame(rows, columns=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    shape = "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return files.mapInPandas(read, shape)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives, read these back, and tell how each page is stored."""
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(table(spark, data_dir, "pages"), folder)
    number = lambda c: F.col(c).cast("long")
    return read_archives(spark, folder).select(
        number("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
