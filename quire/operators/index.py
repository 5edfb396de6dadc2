"""Full-text index of notes: tokens, postings and ranking statistics.

Notes carry two text columns, ``title`` and ``content``. The index holds
one postings row per (path, col, term) with the term frequency and the
ascending token positions, plus the statistics ranked search needs:
per-note token lengths, per-shelf term document counts and per-shelf note
count and token total.

Plan shape: every posting of a note comes from that note's single row, where
a small helper sorts the note's tokens, so tokens are never shuffled to be
grouped. Shelf-level statistics aggregate map-side before their one shuffle by
(shelf, term), so a stop-word-like term is combined per task before it moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import shelf_of_path, shelf_root, tokens
from quire.session import ship_package_code, stored
from quire.sources.versions import next_version, numbered, publish, published

ship_package_code()

COLUMNS = ("title", "content")
NOTES_AT_ONCE = 1000
DEFAULT_TERM_BUCKETS = 64
MIN_TERM_BUCKETS, MAX_TERM_BUCKETS = 8, 8192  # more folders than that slow every listing; larger buckets have several files
BYTES_PER_BUCKET = 256 << 20
# The parts of a stored index: the column whose hash deals a part's rows over buckets, and its columns.
PARTS = {
    "postings": ("term", "shelf string, path string, col string, term string, tf int, positions array<int>"),
    "term_stats": ("term", "shelf string, term string, df_any long, df_title long, df_content long, cf long"),
    "doc_stats": ("path", "path string, shelf string, dl_title int, dl_content int, dl int"),
    "corpus_stats": ("shelf", "shelf string, n long, total_tokens long, avgdl double"),
    "notes": ("path", "path string, shelf string, title string, content string"),
}
POSTINGS_SCHEMA = f"{PARTS['postings'][1]}, term_bucket int"


def choose_buckets(notes: DataFrame, bytes_per_bucket: int = BYTES_PER_BUCKET) -> int:
    """Term buckets for an index of ``notes``: about one per 256 MB of note text.

    Uses the optimizer's size estimate of the notes plan (no job runs);
    rounded up to a power of two, between 8 and 8192.
    """
    size = int(str(notes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    want = max(MIN_TERM_BUCKETS, min(MAX_TERM_BUCKETS, -(-size // bytes_per_bucket)))
    return 1 << (want - 1).bit_length()


def term_bucket(term: str | Column, buckets: int = DEFAULT_TERM_BUCKETS) -> Column:
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int")


def tokenize_notes(notes: DataFrame) -> DataFrame:
    """One row per (path, col): the folded token list and its length."""
    per_col = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("col"), tokens(c).alias("tokens")) for c in COLUMNS]
        )
    ).alias("t")
    return notes.select("path", per_col).select(
        "path", "t.col", "t.tokens", F.size("t.tokens").cast("int").alias("n_tokens")
    )


def token_occurrences(notes: DataFrame) -> DataFrame:
    """One row per token occurrence: shelf, path, col, pos, term."""
    per_col = F.explode(
        F.array(*[F.struct(F.lit(c).alias("col"), tokens(c).alias("tokens")) for c in COLUMNS])
    ).alias("t")
    return notes.select("shelf", "path", per_col).select(
        "shelf", "path", F.col("t.col").alias("col"), F.posexplode("t.tokens").alias("pos", "term")
    )


def cut_notes(notes: DataFrame) -> DataFrame:
    """The tokens of each note: shelf, path, in_title, in_content."""
    return notes.select("shelf", "path", *[tokens(c).alias(f"in_{c}") for c in COLUMNS])


def _note_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of cut notes, a few notes at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, NOTES_AT_ONCE):
            notes = batch.slice(start, NOTES_AT_ONCE)
            for col in COLUMNS:
                lists = notes[f"in_{col}"]
                sizes = pc.list_value_length(lists).to_numpy()
                words = pc.list_flatten(lists).dictionary_encode()
                place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                note = np.repeat(np.arange(len(notes), dtype=np.int64), sizes)
                key = note * len(words.dictionary) + words.indices.to_numpy()
                order = np.argsort(key, kind="stable")  # places stay ascending
                first = np.flatnonzero(np.diff(key[order], prepend=-1))
                ends = np.append(first, len(words)).astype(np.int32)
                held = pa.array(note[order][first])
                yield pa.RecordBatch.from_arrays(
                    [
                        notes["shelf"].take(held), notes["path"].take(held), pa.array([col] * len(first), pa.string()),
                        words.dictionary.take(words.indices.take(pa.array(order[first]))), pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(place[order].astype(np.int32))),
                    ],
                    ["shelf", "path", "col", "term", "tf", "positions"],
                )


def postings_of(cut: DataFrame) -> DataFrame:
    """Postings of notes that :func:`cut_notes` cut; no row moves, as each note's come from its own row."""
    return cut.mapInArrow(_note_postings, PARTS["postings"][1])


def postings(notes: DataFrame) -> DataFrame:
    """Postings: shelf, path, col, term, tf, positions (ascending, 0-based)."""
    return postings_of(cut_notes(notes))


def doc_stats_of(cut: DataFrame) -> DataFrame:
    title, content = F.size("in_title"), F.size("in_content")
    return cut.select("path", "shelf", title.alias("dl_title"), content.alias("dl_content"), (title + content).alias("dl"))


def doc_stats(notes: DataFrame) -> DataFrame:
    """Per note: token count of title, of content and their sum."""
    return doc_stats_of(cut_notes(notes))


def term_stats_of(cut: DataFrame) -> DataFrame:
    cut = cut.select("shelf", "in_title", "in_content", F.concat("in_title", "in_content").alias("all"))
    lists = F.array(*[F.array_distinct(c) for c in ("all", "in_title", "in_content")], F.col("all"))
    each = cut.select("shelf", F.posexplode(lists).alias("list", "terms")).select("shelf", "list", F.explode("terms").alias("term"))
    return each.groupBy("shelf", "term").agg(*[F.count_if(F.col("list") == i).alias(n) for i, n in enumerate(("df_any", "df_title", "df_content", "cf"))])


def term_stats(notes: DataFrame) -> DataFrame:
    """Per (shelf, term): notes holding it anywhere, in titles, in contents; occurrences. No task holds a row per note and term."""
    return term_stats_of(cut_notes(notes))


def corpus_stats_from_doc_stats(ds: DataFrame) -> DataFrame:
    """Per shelf: note count, token total and mean note length."""
    return ds.groupBy("shelf").agg(
        F.count("*").alias("n"),
        F.sum("dl").cast("long").alias("total_tokens"),
    ).withColumn("avgdl", F.col("total_tokens") / F.col("n"))


def corpus_stats(notes: DataFrame) -> DataFrame:
    return corpus_stats_from_doc_stats(doc_stats(notes))


@dataclass
class SearchIndex:
    """The index parts of one notes snapshot."""

    postings: DataFrame
    doc_stats: DataFrame
    term_stats: DataFrame
    corpus_stats: DataFrame
    buckets: int = DEFAULT_TERM_BUCKETS
    notes: DataFrame | None = None  # the texts, which result pages show
    fresh: bool = False  # all parts derive from ``notes``

    def write(self, folder: str, buckets: int | None = None) -> None:
        """Store the index under ``folder``, as its newest version.

        Every part lies in folders per version and bucket, sorted inside each
        file, so a lookup by term or path prunes to one folder and skips row
        groups by min/max. A manifest names the version of every bucket; it is
        published last, so readers find the old index or the new one, and
        :func:`update_index` replaces single buckets.

        When the index was just built, its notes are written first and read
        back, and then their tokens are, so repeats of notes are resolved once
        and all parts tokenise them once.
        """
        buckets = buckets or self.buckets
        spark = self.doc_stats.sparkSession
        number = _new_number(spark, folder)
        written = []
        p, ts, ds = self.postings, self.term_stats, self.doc_stats
        if self.notes is not None:
            written += write_part(self.notes, folder, "notes", number, buckets)
            if self.fresh:
                cut = stored(cut_notes(read_part(spark, folder, "notes", written)), "note_tokens")
                p, ts, ds = postings_of(cut), term_stats_of(cut), doc_stats_of(cut)
        written += write_part(p, folder, "postings", number, buckets)
        written += write_part(ts, folder, "term_stats", number, buckets)
        written += write_part(ds, folder, "doc_stats", number, buckets)
        totals = corpus_stats_from_doc_stats(read_part(spark, folder, "doc_stats", written))
        written += write_part(totals, folder, "corpus_stats", number, 1)
        _publish_manifest(spark, folder, buckets, written)


def write_postings(postings_df: DataFrame, folder: str, buckets: int = DEFAULT_TERM_BUCKETS) -> None:
    """Postings in ``term_bucket`` folders, sorted by term.

    The shuffle is a rebalance on the bucket: adaptive execution splits a bucket
    holding a stop-word-like term into several tasks and merges small ones.
    """
    _write_buckets(postings_df, folder, "term", ["term", "path"], buckets)


def _write_buckets(rows: DataFrame, folder: str, key: str, order: list[str], buckets: int) -> None:
    bucket = f"{key}_bucket"
    rows = rows.withColumn(bucket, term_bucket(key, buckets)).hint("rebalance", bucket)
    rows.sortWithinPartitions(bucket, *order).write.mode("overwrite").partitionBy(bucket).parquet(folder)


def _new_number(spark: SparkSession, folder: str) -> int:
    """A version number that no part has used, not even in a broken write."""
    return max(int(next_version(spark, f"{folder}/{part}").rpartition("=")[2]) for part in PARTS)


def write_part(rows: DataFrame, folder: str, part: str, number: int, buckets: int) -> list[Row]:
    """Write rows of a part as version ``number``; the manifest entries of the buckets that have some."""
    key, columns = PARTS[part]
    names = [c.split()[0] for c in columns.split(", ")]
    path = f"{folder}/{part}/v={number}"
    _write_buckets(rows.select(*names), path, key, [c for c in (key, "path") if c in names], buckets)
    return [Row(part=part, bucket=b, version=number) for b in numbered(rows.sparkSession, path, name=f"{key}_bucket")]


def read_part(spark: SparkSession, folder: str, part: str, manifest: list[Row]) -> DataFrame:
    """A part's rows, with their bucket, from the versions that a manifest names."""
    key, columns = PARTS[part]
    paths = [f"{folder}/{part}/v={e.version}/{key}_bucket={e.bucket}" for e in manifest if e.part == part]
    schema = f"{columns}, {key}_bucket int"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/{part}").parquet(*paths).drop("v")


def _publish_manifest(spark: SparkSession, folder: str, buckets: int, entries: list[Row]) -> None:
    """A row per part and bucket (a few thousand each at most), and one that tells the number of buckets."""
    rows = [("", buckets, 0), *((e.part, e.bucket, e.version) for e in entries)]
    publish(spark.createDataFrame(rows, "part string, bucket int, version int").coalesce(1), f"{folder}/manifest")


def _manifest(spark: SparkSession, folder: str) -> tuple[int, list[Row]]:
    entries = published(spark, f"{folder}/manifest").collect()
    return next(e.bucket for e in entries if not e.part), [e for e in entries if e.part]


def stored_versions(spark: SparkSession, folder: str) -> dict[tuple[str, int], int]:
    """The version of every (part, bucket) of a stored index, as a new reader finds it."""
    return {(e.part, e.bucket): e.version for e in _manifest(spark, folder)[1]}


def build_index(notes: DataFrame) -> SearchIndex:
    """All index parts of a notes table (lazy; nothing runs until used)."""
    ds = doc_stats(notes)
    return SearchIndex(
        postings=postings(notes), doc_stats=ds, term_stats=term_stats(notes), corpus_stats=corpus_stats_from_doc_stats(ds),
        buckets=choose_buckets(notes), notes=notes.select("path", *TEXT_COLUMNS), fresh=True,
    )


def load_index(spark: SparkSession, folder: str) -> SearchIndex:
    """The newest version of an index written by :meth:`SearchIndex.write` or :func:`update_index`."""
    buckets, manifest = _manifest(spark, folder)
    part = lambda name: read_part(spark, folder, name, manifest)
    return SearchIndex(
        postings=part("postings"), doc_stats=part("doc_stats").drop("path_bucket"), term_stats=part("term_stats").drop("term_bucket"),
        corpus_stats=part("corpus_stats").drop("shelf_bucket"), notes=part("notes"), buckets=buckets,
    )


def update_index(spark: SparkSession, folder: str, delta: IndexDelta) -> SearchIndex:
    """Bring a stored index up to date with a written delta; returns it as a new reader finds it.

    Only buckets that hold a term or path of the touched notes are written
    anew, the others keep their files. One writer at a time may update an index.
    """
    buckets, manifest = _manifest(spark, folder)
    in_buckets = lambda rows, key: {r[0] for r in rows.select(term_bucket(key, buckets)).distinct().collect()}
    changed = {"term": in_buckets(delta.term_stats, "term"), "path": in_buckets(delta.touched, "path"), "shelf": {0}}
    if not changed["path"]:
        return load_index(spark, folder)
    is_changed = lambda e: e.bucket in changed[PARTS[e.part][0]]
    old = [e for e in manifest if is_changed(e)]
    part = lambda name: read_part(spark, folder, name, old)
    held = SearchIndex(
        postings=part("postings"), doc_stats=part("doc_stats").drop("path_bucket"), term_stats=part("term_stats").drop("term_bucket"),
        corpus_stats=part("corpus_stats").drop("shelf_bucket"), notes=part("notes").drop("path_bucket"), buckets=buckets,
    )
    after, number = apply_delta(held, delta), _new_number(spark, folder)
    written = [e for name in PARTS for e in write_part(getattr(after, name), folder, name, number, 1 if name == "corpus_stats" else buckets)]
    _publish_manifest(spark, folder, buckets, [e for e in manifest if not is_changed(e)] + written)
    return load_index(spark, folder)


def postings_for_terms(index: SearchIndex, terms: list[str]) -> DataFrame:
    """Postings of a few literal terms: the filter on ``term_bucket`` prunes folders."""
    b = sorted({int(v) for v in _bucket_values(index.postings.sparkSession, terms, index.buckets)})
    return index.postings.where(F.col("term_bucket").isin(b) & F.col("term").isin(terms))


def _bucket_values(spark, terms: list[str], buckets: int) -> list[int]:
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    return [r[0] for r in df.select(term_bucket("term", buckets)).collect()]


TEXT_COLUMNS = ("shelf", "title", "content")


def side_by_side(before: DataFrame, after: DataFrame, *more: str) -> DataFrame:
    """All notes of two snapshots, old (``b_``) and new (``a_``) values side by side, and whether they are ``touched``.

    A path is touched when it appears on one side only or its shelf, title
    or content differs. ``more`` columns are taken from ``before``.
    """
    cols = TEXT_COLUMNS
    b = before.select("path", *[F.col(c).alias(f"b_{c}") for c in (*cols, *more)], F.lit(True).alias("b_in"))
    a = after.select("path", *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("a_in"))
    j = b.join(a, "path", "full_outer")
    same = F.col("b_in").isNotNull() & F.col("a_in").isNotNull()
    for c in cols:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    return j.withColumn("touched", ~same)


def old_and_new(touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The old and the new rows of touched notes."""
    cols = TEXT_COLUMNS
    old = touched.where(F.col("b_in").isNotNull()).select("path", *[F.col(f"b_{c}").alias(c) for c in cols])
    new = touched.where(F.col("a_in").isNotNull()).select("path", *[F.col(f"a_{c}").alias(c) for c in cols])
    return old, new


def term_stats_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (shelf, term): change of df_any, df_title, df_content and cf, from old to new term statistics."""
    counts = {"d_any": "df_any", "d_title": "df_title", "d_content": "df_content", "d_cf": "cf"}
    signed = lambda stats, sign: stats.select("shelf", "term", *[(F.lit(sign) * F.col(c)).alias(d) for d, c in counts.items()])
    both = signed(old, -1).unionByName(signed(new, 1))
    return both.groupBy("shelf", "term").agg(*[F.sum(d).cast("long").alias(d) for d in counts])


def apply_term_stats_delta(stats: DataFrame, delta: DataFrame) -> DataFrame:
    """Term statistics after a delta; terms no note holds any more disappear."""
    j = stats.join(delta, ["shelf", "term"], "full_outer")
    z = F.lit(0)
    out = j.select(
        "shelf",
        "term",
        (F.coalesce("df_any", z) + F.coalesce("d_any", z)).cast("long").alias("df_any"),
        (F.coalesce("df_title", z) + F.coalesce("d_title", z)).cast("long").alias("df_title"),
        (F.coalesce("df_content", z) + F.coalesce("d_content", z)).cast("long").alias("df_content"),
        (F.coalesce("cf", z) + F.coalesce("d_cf", z)).cast("long").alias("cf"),
    )
    return out.where(F.col("df_any") > 0)


@dataclass
class IndexDelta:
    """What changes in an index when the touched notes ``old`` become ``new``.

    Written on its own (a few rows per touched note), it is applied by
    readers or folded in by :func:`apply_delta`; it never requires
    rewriting the untouched postings.
    """

    touched: DataFrame       # path of every note that changed, appeared or vanished
    postings: DataFrame      # postings of the new versions
    doc_stats: DataFrame     # lengths of the new versions
    term_stats: DataFrame    # per (shelf, term): d_any, d_title, d_content, d_cf
    corpus_stats: DataFrame  # per shelf: dn, dt (note count and token total changes)
    notes: DataFrame | None = None  # the new versions themselves

    def write(self, folder: str, buckets: int = DEFAULT_TERM_BUCKETS) -> None:
        self.touched.sparkSession.createDataFrame([(buckets,)], "term_buckets int").write.mode(
            "overwrite"
        ).parquet(f"{folder}/meta")
        self.touched.write.mode("overwrite").parquet(f"{folder}/touched")
        write_postings(self.postings, f"{folder}/postings", buckets)
        self.doc_stats.write.mode("overwrite").parquet(f"{folder}/doc_stats")
        self.term_stats.write.mode("overwrite").parquet(f"{folder}/term_stats_delta")
        self.corpus_stats.write.mode("overwrite").parquet(f"{folder}/corpus_stats_delta")
        self.notes.write.mode("overwrite").parquet(f"{folder}/notes")


def index_delta(old: DataFrame, new: DataFrame) -> IndexDelta:
    """The delta between the old and new versions of the touched notes."""
    return IndexDelta(
        touched=old.select("path").unionByName(new.select("path")).distinct(),
        postings=postings(new),
        doc_stats=doc_stats(new),
        term_stats=term_stats_delta(term_stats(old), term_stats(new)),
        corpus_stats=corpus_stats_delta(doc_stats(old), doc_stats(new)),
        notes=new.select("path", *TEXT_COLUMNS),
    )


def corpus_stats_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per shelf: change of the note count and token total, from old to new note lengths."""
    return (
        old.select("shelf", F.lit(-1).alias("dn"), (-F.col("dl")).alias("dt"))
        .unionByName(new.select("shelf", F.lit(1).alias("dn"), F.col("dl").alias("dt")))
        .groupBy("shelf")
        .agg(F.sum("dn").cast("long").alias("dn"), F.sum("dt").cast("long").alias("dt"))
    )


def shelf_moves_delta(index: SearchIndex, moves: DataFrame, base: str) -> IndexDelta:
    """The delta that renamed and deleted shelves cause, from the stored postings alone.

    ``moves``: a row per shelf that changed, with its old ``name`` and the name
    ``now`` (null: deleted). No text is tokenised: a moved note keeps its terms and
    positions under its new path.
    """
    below_shelf = F.expr(f"substring(path, length(name) + {len(base.rstrip('/')) + 2})")

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        old = rows.withColumn("name", shelf_of_path("path", base)).join(moves.select("name", "now"), "name")
        new = old.where(F.col("now").isNotNull()).withColumns({"path": F.concat(shelf_root(base, "now"), below_shelf), "shelf": F.col("now")})
        return old.select(*rows.columns), new.select(*rows.columns)

    in_column = lambda c: F.count_if(F.col("col") == c)
    moving = index.postings.withColumn("name", shelf_of_path("path", base)).join(moves.select("name", "now"), "name")
    held = moving.groupBy("shelf", "now", "term", "path").agg(in_column("title").alias("title"), in_column("content").alias("content"), F.sum("tf").alias("tf"))
    held = held.groupBy("shelf", "now", "term").agg(F.count("*").alias("df_any"), F.sum("title").alias("df_title"), F.sum("content").alias("df_content"), F.sum("tf").alias("cf"))
    new_terms = held.where(F.col("now").isNotNull()).withColumn("shelf", F.col("now"))
    new_postings = sides(index.postings)[1]
    old_lengths, new_lengths = sides(index.doc_stats)
    return IndexDelta(
        touched=old_lengths.select("path").unionByName(new_lengths.select("path")).distinct(),
        postings=new_postings,
        doc_stats=new_lengths,
        term_stats=term_stats_delta(held, new_terms),
        corpus_stats=corpus_stats_delta(old_lengths, new_lengths),
        notes=sides(index.notes)[1].select("path", *TEXT_COLUMNS),
    )


def write_index_delta(before: DataFrame, after: DataFrame, folder: str,
                      buckets: int | None = None) -> IndexDelta:
    """Compare two notes snapshots and persist the index delta under ``folder``.

    The touched notes (old and new versions) are written first; every delta
    part is derived from that small table, so the snapshots are compared
    once. Returns the delta as read back from ``folder``.
    """
    spark = before.sparkSession
    buckets = buckets or choose_buckets(before)
    side_by_side(before, after).where("touched").write.mode("overwrite").parquet(f"{folder}/touched_notes")
    return write_delta_of(spark.read.parquet(f"{folder}/touched_notes"), folder, buckets)


def write_delta_of(touched: DataFrame, folder: str, buckets: int) -> IndexDelta:
    """Persist the index delta of touched notes, a stored table as :func:`side_by_side` gives it."""
    index_delta(*old_and_new(touched)).write(folder, buckets)
    return load_index_delta(touched.sparkSession, folder)


def load_index_delta(spark, folder: str) -> IndexDelta:
    """Read a delta written by :meth:`IndexDelta.write`."""
    return IndexDelta(
        touched=spark.read.parquet(f"{folder}/touched"),
        postings=spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings"),
        doc_stats=spark.read.parquet(f"{folder}/doc_stats"),
        term_stats=spark.read.parquet(f"{folder}/term_stats_delta"),
        corpus_stats=spark.read.parquet(f"{folder}/corpus_stats_delta"),
        notes=spark.read.parquet(f"{folder}/notes"),
    )


def apply_delta(index: SearchIndex, delta: IndexDelta) -> SearchIndex:
    """The index after a delta; both may be fresh or read from disk.

    Postings and note lengths of touched paths are dropped and replaced by
    those of the new rows; term and shelf statistics move by the delta only.
    Equal to :func:`build_index` on the new snapshot. :func:`update_index` keeps
    the result.
    """
    new_postings = delta.postings
    if "term_bucket" in index.postings.columns:  # a stored index; the delta may have been cut otherwise
        new_postings = new_postings.withColumn("term_bucket", term_bucket("term", index.buckets))
    postings_out = index.postings.join(delta.touched, "path", "left_anti").unionByName(
        new_postings.select(*index.postings.columns)
    )
    ds_out = index.doc_stats.join(delta.touched, "path", "left_anti").unionByName(delta.doc_stats)
    ts_out = apply_term_stats_delta(index.term_stats, delta.term_stats)
    cs = index.corpus_stats.join(delta.corpus_stats, "shelf", "full_outer").select(
        "shelf",
        (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("long").alias("n"),
        (F.coalesce("total_tokens", F.lit(0)) + F.coalesce("dt", F.lit(0))).cast("long").alias("total_tokens"),
    )
    cs = cs.where(F.col("n") > 0).withColumn("avgdl", F.col("total_tokens") / F.col("n"))
    texts = None
    if index.notes is not None and delta.notes is not None:
        columns = ["path", *TEXT_COLUMNS]
        texts = index.notes.select(*columns).join(delta.touched, "path", "left_anti").unionByName(delta.notes.select(*columns))
    return SearchIndex(postings=postings_out, doc_stats=ds_out, term_stats=ts_out, corpus_stats=cs, buckets=index.buckets, notes=texts)
