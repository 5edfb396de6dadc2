"""Batches of shelf requests (create, open, ensure, rename, delete) in ``seq`` order.

A request only depends on earlier requests that touch the same shelf names.
Names are linked by renames (the old and the new name), so the independent
units are the connected components of the "renamed into" graph. Components
are found with min-label propagation in Spark (one join and aggregation per
round, lineage cut by a checkpoint each round); each component then replays
its requests in order in a grouped pandas task. Most names form a component
of their own, so the work spreads over as many tasks as there are names.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import WHITE_SPACE_CHARS, shelf_of_path, unicode_trim
from quire.operators.ordering import connected_labels
from quire.session import ship_package_code

ship_package_code()

_FORBIDDEN = re.compile(r'[/\\:"*?<>|]')

# rtype "result": one row per request; "state": where each shelf (origin) ended, null if it is gone,
# and shelves that the batch made (origin null).
OUT_SCHEMA = "rtype string, seq long, op string, status string, shelf string, moved_notes long, deleted_files long, origin string"
_OUT_COLUMNS = [c.split()[0] for c in OUT_SCHEMA.split(", ")]


def _valid(name):
    if name is None:
        return None
    t = name.strip(WHITE_SPACE_CHARS)
    return t if t and not _FORBIDDEN.search(t) else None


def _key_columns(req: DataFrame) -> DataFrame:
    """The stored-name keys a request reads or writes."""
    own = F.when(F.col("op") == "create", unicode_trim("name")).otherwise(F.col("name"))
    target = F.when((F.col("op") == "rename") & F.col("new_name").isNotNull(), unicode_trim("new_name"))
    return req.withColumn("k1", own).withColumn("k2", target)


def components(req: DataFrame) -> DataFrame:
    """(key, label): each name key with the smallest key connected to it by renames."""
    keyed = _key_columns(req)
    edges = keyed.where(F.col("k2").isNotNull()).select(F.col("k1").alias("a"), F.col("k2").alias("b"))
    nodes = keyed.select(F.col("k1").alias("key")).unionByName(keyed.select(F.col("k2").alias("key"))).where(
        F.col("key").isNotNull()
    )
    return connected_labels(nodes, edges)


def _apply_shelf_request(r, row: dict, names: dict, files: dict) -> None:
    """Apply one request to a component's shelves and file counts; fill ``row``.

    ``names``: per shelf, the folders that its files came from and whether the batch made the shelf. A folder
    that was no shelf may hold files too; they belong to the shelf that takes its name.
    """
    if r.op == "create":
        t = _valid(r.name)
        if t is None:
            row["status"] = "invalid_input"
        elif t in names:
            row["status"] = "already_exists"
        else:
            names[t] = (t,) * (t in files), True
            files.setdefault(t, 0)
            row.update(status="created", shelf=t)
    elif r.op == "open":
        if r.name in names:
            row.update(status="ok", shelf=r.name)
        else:
            row["status"] = "not_found"
    elif r.op == "ensure":
        if r.name in names:
            row.update(status="ok", shelf=r.name)
        else:
            names[r.name] = (r.name,) * (r.name in files), True
            files.setdefault(r.name, 0)
            row.update(status="created", shelf=r.name)
    elif r.op == "rename":
        t = _valid(r.new_name)
        if r.name not in names:
            row["status"] = "not_found"
        elif t is None:
            row["status"] = "invalid_input"
        elif t in names:
            row["status"] = "already_exists"
        else:
            origins, made = names.pop(r.name)
            names[t] = origins + (t,) * (t in files), made
            moved = files.pop(r.name, 0)
            files[t] = files.get(t, 0) + moved
            row.update(status="ok", shelf=t, moved_notes=moved)
    elif r.op == "delete":
        if r.name in names:
            del names[r.name]
            row.update(status="ok", shelf=r.name, deleted_files=files.pop(r.name, 0))
        else:
            row["status"] = "not_found"


def _replay_component(shelves: pd.DataFrame, reqs: pd.DataFrame) -> list[dict]:
    names: dict[str, tuple[tuple[str, ...], bool]] = {n: ((n,), False) for n in shelves["name"][shelves["listed"].astype(bool)]}
    before = list(names)
    files = dict(zip(shelves["name"], shelves["files"])) if not shelves.empty else {}
    out = []
    for r in reqs.sort_values("seq").itertuples(index=False):
        row = {"rtype": "result", "seq": r.seq, "op": r.op, "status": None, "shelf": None, "moved_notes": 0, "deleted_files": 0}
        _apply_shelf_request(r, row, names, files)
        out.append(row)
    now = {origin: name for name, (origins, _) in names.items() for origin in origins}
    gone = [name for name in shelves["name"] if name not in before and name not in files and name not in now]
    out.extend({"rtype": "state", "origin": origin, "shelf": now.get(origin)} for origin in dict.fromkeys([*before, *now, *gone]))
    out.extend({"rtype": "state", "shelf": name} for name, (_, made) in names.items() if made)
    return out


def _replay(key, shelves: pd.DataFrame, reqs: pd.DataFrame) -> pd.DataFrame:
    out = []
    by_grp = dict(tuple(shelves.groupby("grp"))) if not shelves.empty else {}
    for grp, grp_reqs in reqs.groupby("grp"):
        out.extend(_replay_component(by_grp.get(grp, shelves.iloc[0:0]), grp_reqs))
    df = pd.DataFrame.from_records(out, columns=_OUT_COLUMNS)
    for c in ("seq", "moved_notes", "deleted_files"):
        df[c] = df[c].astype("Int64")
    for c in ("rtype", "op", "status", "shelf", "origin"):
        df[c] = df[c].astype("object")
    return df


def apply_shelf_requests(shelf_dirs: DataFrame, requests: DataFrame, files: DataFrame, base: str) -> DataFrame:
    """Replay shelf requests in order; one row per request and per shelf touched (see ``OUT_SCHEMA``)."""
    labels = components(requests)
    keyed = _key_columns(requests).join(labels.select(F.col("key").alias("k1"), F.col("label").alias("grp")), "k1")
    counts = files.select(shelf_of_path("path", base).alias("name")).where(F.col("name").isNotNull()).groupBy(
        "name"
    ).agg(F.count("*").alias("files"))
    shelves = (
        shelf_dirs.select("name", F.lit(True).alias("listed"))
        .join(counts, "name", "full_outer")  # a folder with files may become a shelf
        .select("name", F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("files", F.lit(0)).alias("files"))
        .join(labels.select(F.col("key").alias("name"), F.col("label").alias("grp")), "name")
    )
    # many components per Python call: components hashed into buckets
    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("grp"), F.lit(n))
    return (
        shelves.withColumn("bucket", bucket).groupBy("bucket")
        .cogroup(keyed.withColumn("bucket", bucket).select("bucket", "grp", "seq", "op", "name", "new_name").groupBy("bucket"))
        .applyInPandas(_replay, OUT_SCHEMA)
    )
