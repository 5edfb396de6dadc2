"""Batches of note requests (create, update, delete) applied in ``seq`` order.

Requests are sequential by definition: each sees the files left by the
earlier ones (a create takes the first free name given earlier creates, an
update may move a note onto a name, a delete frees one). Independent units
are processed in parallel:

* creates only: a name can only collide with names of the same *family*
  (the title with all trailing `` <number>`` parts removed), so the unit is
  (shelf, family);
* mixed batches: an update may move a note between families, so the unit
  is the shelf.

Each unit runs a small state machine over its requests in a grouped
``applyInPandas`` task. The state holds file names, a readable flag and a
reference to where the current text lives (the original file or a
request); actual texts travel only for update targets whose text must be
compared. Contents of the resulting notes are joined back afterwards.
"""

from __future__ import annotations

import re
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import (
    UNTITLED,
    WHITE_SPACE_CHARS,
    decode_utf8,
    file_name,
    is_valid_utf8,
    normalize_title,
    note_path,
    shelf_of_path,
    shelf_root,
    title_from_path,
)

from quire.operators.ordering import connected_labels, number_in_order, running_count
from quire.session import checkpoint_root, ship_package_code

ship_package_code()

SUFFIX_PATTERN = r"( [0-9]+)+$"

OUT_SCHEMA = (
    "rtype string, seq long, status string, path string, old_path string, requested_title string, "
    "name string, ref_path string, ref_seq long, readable boolean, present boolean"
)


def family(name: Column) -> Column:
    """Title with all trailing ' <number>' parts removed: all names a title can collide with."""
    return F.regexp_replace(name, SUFFIX_PATTERN, "")


def _norm(t):
    if t is None:
        return None
    s = t.strip(WHITE_SPACE_CHARS)
    return s if s else UNTITLED


# A name with a collision suffix, as free_name gives it.
NUMBERED = re.compile(r"(.*) ([1-9][0-9]*)", re.DOTALL)


class _Unit:
    """State of one shelf (or one name family of a shelf) under a batch."""

    def __init__(self, root: str, files: pd.DataFrame, delete_checks_text: bool):
        self.root = root
        self.delete_checks_text = delete_checks_text
        # path -> [readable, ref_path, ref_seq, text-or-None]
        self.state: dict[str, list] = {}
        for f in files.itertuples(index=False):
            self.state[f.path] = [bool(f.readable), f.path, None, f.text]
        self.touched: dict[str, int] = {}  # path -> the last request that changed it
        self.next_k: dict[str, int] = {}

    def path_of(self, name: str) -> str:
        return f"{self.root}/{name}.md"

    def free_name(self, title: str) -> str:
        if self.path_of(title) not in self.state:
            return title
        k = self.next_k.get(title, 1)
        while self.path_of(f"{title} {k}") in self.state:
            k += 1
        self.next_k[title] = k
        return f"{title} {k}"

    def put(self, path: str, entry: list, seq: int) -> None:
        self.state[path] = entry
        self.touched[path] = seq

    def drop(self, path: str, seq: int) -> None:
        del self.state[path]
        self.touched[path] = seq
        freed = NUMBERED.fullmatch(path[len(self.root) + 1 : -len(".md")])
        if freed:
            title, k = freed[1], int(freed[2])
            self.next_k[title] = min(k, self.next_k.get(title, 1))

    def apply(self, r) -> dict:
        res = {"rtype": "result", "seq": r.seq, "status": None, "path": None, "old_path": None,
               "requested_title": None, "name": None}
        if r.op == "create":
            t = _norm(r.title)
            name = self.free_name(t)
            p = self.path_of(name)
            self.put(p, [True, None, r.seq, r.content if r.content is not None else ""], r.seq)
            res.update(status="ok", path=p, requested_title=t, name=name)
            return res
        target = self.path_of(r.title)
        res["old_path"] = target
        cur = self.state.get(target)
        if cur is None:
            res["status"] = "not_found"
            return res
        if r.op == "delete":
            if self.delete_checks_text and not cur[0]:
                res["status"] = "unreadable"
                return res
            self.drop(target, r.seq)
            res.update(status="ok", path=target)
            return res
        # update
        if not cur[0]:
            res["status"] = "unreadable"
            return res
        if r.content is not None:
            entry = [True, None, r.seq, r.content]
        else:
            entry = list(cur)
        new_t = _norm(r.new_title) if r.new_title is not None else None
        stem = r.title.strip(WHITE_SPACE_CHARS)
        if new_t is None or new_t == stem:
            if r.content is None or r.content == cur[3]:
                res.update(status="no_changes", path=target)
                return res
            self.put(target, entry, r.seq)
            res.update(status="ok", path=target)
            return res
        name = self.free_name(new_t)
        p = self.path_of(name)
        self.put(p, entry, r.seq)
        self.drop(target, r.seq)
        res.update(status="ok", path=p, name=name)
        return res

    def state_rows(self) -> list[dict]:
        rows = []
        for p in sorted(self.touched):
            e = self.state.get(p)
            rows.append({
                "rtype": "state", "seq": self.touched[p], "path": p, "present": e is not None,
                "readable": None if e is None else e[0],
                "ref_path": None if e is None else e[1],
                "ref_seq": None if e is None else e[2],
            })
        return rows


_OUT_COLUMNS = [c.split()[0] for c in OUT_SCHEMA.split(", ")]
_OUT_DTYPES = {"seq": "Int64", "ref_seq": "Int64", "readable": "boolean", "present": "boolean"}


def _frame(rows: list[dict]) -> pd.DataFrame:
    df = pd.DataFrame.from_records(rows, columns=_OUT_COLUMNS)
    for c in _OUT_COLUMNS:
        df[c] = df[c].astype(_OUT_DTYPES.get(c, "object"))
    return df


def _run(delete_checks_text: bool):
    """Replay every unit of one bucket, each unit on its own state."""

    def run(key, files: pd.DataFrame, reqs: pd.DataFrame) -> pd.DataFrame:
        out: list[dict] = []
        by_unit = dict(tuple(files.groupby("unit"))) if not files.empty else {}
        for unit, unit_reqs in reqs.groupby("unit"):
            state = by_unit.get(unit, files.iloc[0:0])
            u = _Unit(unit_reqs["root"].iloc[0], state, delete_checks_text)
            out.extend(u.apply(r) for r in unit_reqs.sort_values("seq").itertuples(index=False))
            out.extend(u.state_rows())
        return _frame(out)

    return run


def unit_buckets(spark) -> int:
    """Python calls per replay: one per shuffle partition, each replaying many units."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def apply_requests(
    files: DataFrame,
    requests: DataFrame,
    base: str,
    *,
    by_family: bool = False,
    delete_checks_text: bool = True,
) -> DataFrame:
    """Run a batch of note requests; one 'result' row per request, 'state' rows per touched path.

    ``files``: the listing (path, content bytes). ``requests``: seq, op,
    shelf, title, new_title, content. With ``by_family`` (creates only) the
    unit of sequential work is (shelf, family) instead of the shelf.
    """
    req = requests.withColumn("root", shelf_root(base, "shelf"))
    name = file_name("path")
    flat = (
        files.where(name.endswith(".md"))
        .withColumn("root", F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)"))
        .withColumn("name", F.expr("substring(substring_index(path, '/', -1), 1, length(substring_index(path, '/', -1)) - 3)"))
    )
    roots = req.select("root").distinct()
    flat = flat.join(roots, "root", "left_semi")
    # texts travel only for update targets (compared, or carried by a move)
    compare_targets = req.where(F.col("op") == "update").select(
        note_path(base, "shelf", "title").alias("path")
    ).distinct().withColumn("need_text", F.lit(True))
    readable = is_valid_utf8("content")
    state = flat.join(compare_targets, "path", "left").select(
        "root", "name", "path", readable.alias("readable"),
        F.when(F.col("need_text") & readable, decode_utf8("content")).alias("text"),
    )
    if not by_family:
        return _replay_linked_families(state, req, delete_checks_text)
    req = req.withColumn("tnorm", normalize_title("title")).withColumn("fam", family(F.col("tnorm")))
    state = state.withColumn("fam", family(F.col("name")))
    kinds = req.groupBy("root", "fam").agg(
        ((F.min("tnorm") == F.max("tnorm")) & (F.min("tnorm") == F.col("fam"))).alias("simple")
    )
    req = req.join(kinds, ["root", "fam"])
    simple = req.where(F.col("simple"))
    mixed = req.where(~F.col("simple")).select("root", "fam", "seq", "op", "shelf", "title", "new_title", "content")
    mixed_state = state.join(mixed.select("root", "fam").distinct(), ["root", "fam"], "left_semi")
    simple_state = state.join(simple.select("root", "fam").distinct(), ["root", "fam"], "left_semi")
    return _replay(mixed_state.select("root", "fam", "path", "readable", "text"), mixed, ["root", "fam"],
                   delete_checks_text).unionByName(_first_free(simple_state, simple))


def _replay_linked_families(state: DataFrame, req: DataFrame, delete_checks_text: bool) -> DataFrame:
    """Mixed batches: replay per set of name families linked by renames.

    A create touches the family of its normalised title, an update or
    delete the family of its target's name, a rename also the family of the
    normalised new title. Families of one shelf linked by renames form one
    unit; all others are independent, so a large shelf is split by family.
    """
    fam_own = F.when(F.col("op") == "create", family(normalize_title("title"))).otherwise(family(F.col("title")))
    fam_new = F.when((F.col("op") == "update") & F.col("new_title").isNotNull(), family(normalize_title("new_title")))
    def key(fam):
        return F.to_json(F.struct(F.col("root"), fam))

    checkpoint_root(req.sparkSession)
    req = req.withColumn("k1", key(fam_own)).withColumn("k2", F.when(fam_new.isNotNull(), key(fam_new)))
    nodes = req.select(F.col("k1").alias("key")).unionByName(req.where(F.col("k2").isNotNull()).select(F.col("k2").alias("key")))
    edges = req.where(F.col("k2").isNotNull() & (F.col("k1") != F.col("k2"))).select(F.col("k1").alias("a"), F.col("k2").alias("b"))
    labels = connected_labels(nodes, edges)
    req = req.join(labels.select(F.col("key").alias("k1"), F.col("label").alias("unit")), "k1")
    state = state.withColumn("k1", key(family(F.col("name")))).join(
        labels.select(F.col("key").alias("k1"), F.col("label").alias("unit")), "k1"
    )
    return _replay(
        state.select("unit", "path", "readable", "text"),
        req.select("unit", "root", "seq", "op", "shelf", "title", "new_title", "content"),
        ["unit"],
        delete_checks_text,
    )


def _replay(state: DataFrame, req: DataFrame, keys: list[str], delete_checks_text: bool) -> DataFrame:
    """Replay each unit (rows sharing ``keys``) in seq order, many units per Python call."""
    n = unit_buckets(req.sparkSession)
    unit = F.to_json(F.struct(*[F.col(k) for k in keys]))
    bucket = F.pmod(F.xxhash64(unit), F.lit(n))
    s = state.withColumn("unit", unit).withColumn("bucket", bucket)
    r = req.withColumn("unit", unit).withColumn("bucket", bucket)
    return (
        s.select("bucket", "unit", "path", "readable", "text")
        .groupBy("bucket")
        .cogroup(r.select("bucket", "unit", "root", "seq", "op", "shelf", "title", "new_title", "content").groupBy("bucket"))
        .applyInPandas(_run(delete_checks_text), OUT_SCHEMA)
    )


def _first_free(state: DataFrame, req: DataFrame) -> DataFrame:
    """Creates of families whose requests all ask for the family's own title T.

    The j-th request (in seq order, from 0) gets the j-th free index of the
    sequence T, 'T 1', 'T 2', …: with the occupied indices sorted as
    o_1 < o_2 < …, it is j + #{i : o_i − (i − 1) ≤ j}. Both the request
    order and the count are computed by range-partitioned numbering, so a
    family with millions of requests is spread over many tasks.
    """
    g = F.to_json(F.struct("root", "fam"))
    suffix = F.expr("substring(name, length(fam) + 2)")
    idx = (
        F.when(F.col("name") == F.col("fam"), F.lit(0).cast("long"))
        .when(
            F.col("name").startswith(F.concat(F.col("fam"), F.lit(" "))) & suffix.rlike("^[1-9][0-9]{0,17}$"),
            F.expr("try_cast(substring(name, length(fam) + 2) AS BIGINT)"),
        )
    )
    occupied = state.select(g.alias("g"), idx.alias("o")).where(F.col("o").isNotNull()).distinct()
    keys = number_in_order(occupied, "g", ["o"]).select("g", (F.col("o") - F.col("place") + 1).alias("v"))
    reqs = number_in_order(req.select(g.alias("g"), "root", "fam", "seq", "tnorm"), "g", ["seq"])
    reqs = reqs.withColumn("v", (F.col("place") - 1).cast("long"))
    both = keys.select("g", "v", F.lit(0).alias("side"), F.lit(True).alias("is_key"),
                       F.lit(None).cast("string").alias("root"), F.lit(None).cast("string").alias("fam"),
                       F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("tnorm")).unionByName(
        reqs.select("g", "v", F.lit(1).alias("side"), F.lit(False).alias("is_key"), "root", "fam", "seq", "tnorm")
    )
    counted = running_count(both, "g", ["v", "side", "seq"], "is_key").where(~F.col("is_key"))
    x = F.col("v") + F.col("running")
    name = F.when(x == 0, F.col("fam")).otherwise(F.concat(F.col("fam"), F.lit(" "), x.cast("string")))
    named = counted.select("seq", "root", "tnorm", name.alias("name")).withColumn(
        "path", F.concat(F.col("root"), F.lit("/"), F.col("name"), F.lit(".md"))
    )
    res = named.select(
        F.lit("result").alias("rtype"), "seq", F.lit("ok").alias("status"), "path",
        F.lit(None).cast("string").alias("old_path"), F.col("tnorm").alias("requested_title"), "name",
        F.lit(None).cast("string").alias("ref_path"), F.lit(None).cast("long").alias("ref_seq"),
        F.lit(None).cast("boolean").alias("readable"), F.lit(None).cast("boolean").alias("present"),
    )
    st = named.select(
        F.lit("state").alias("rtype"), "seq", F.lit(None).cast("string").alias("status"),
        "path", F.lit(None).cast("string").alias("old_path"), F.lit(None).cast("string").alias("requested_title"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("ref_path"),
        F.col("seq").alias("ref_seq"), F.lit(True).alias("readable"), F.lit(True).alias("present"),
    )
    return res.unionByName(st)


def results(out: DataFrame) -> DataFrame:
    return out.where(F.col("rtype") == "result").drop("rtype", "ref_path", "ref_seq", "readable", "present")


def resulting_notes(files: DataFrame, requests: DataFrame, out: DataFrame, base: str) -> DataFrame:
    """The note files after the batch: untouched files plus touched paths with their text."""
    state = out.where(F.col("rtype") == "state")
    md = files.where(F.col("path").endswith(".md"))
    kept = md.join(state.select("path"), "path", "left_anti").select("path", "content")
    live = state.where(F.col("present"))
    from_files = live.where(F.col("ref_path").isNotNull()).join(
        files.select(F.col("path").alias("ref_path"), "content"), "ref_path"
    ).select("path", "content")
    from_reqs = live.where(F.col("ref_seq").isNotNull()).join(
        requests.select(F.col("seq").alias("ref_seq"), F.coalesce("content", F.lit("")).alias("text")), "ref_seq"
    ).select("path", F.col("text").cast("binary").alias("content"))
    allf = kept.unionByName(from_files).unionByName(from_reqs)
    ok = is_valid_utf8("content")
    return allf.select(
        "path",
        shelf_of_path("path", base).alias("shelf"),
        title_from_path("path").alias("title"),
        F.when(ok, decode_utf8("content")).alias("content"),
    )
