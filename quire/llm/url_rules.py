"""Allow and block rules for URLs, applied by one sorted sweep.

A rule names a host and the beginning of a path. It fits the URLs of its host
and of all subdomains whose path begins so; the longest fitting rule decides.

With the labels of a host reversed (``www.example.com`` becomes
``com example www``), a rule's host and all its subdomains are one interval of
the sorted keys, and any two such intervals are nested or apart. URLs and
rules are therefore sorted together by key over many range partitions, and
each task walks its rows once with a stack of the rules whose interval is
open. Rules that are open where a partition begins are found by an equality
join with the prefixes of its first key. A host with most of the URLs spans
several partitions, since path and row number are part of the order.

Results for odd input: a null URL, or one without ``://``, has an empty host
and path and gets the default verdict. Repeated rows get a result each. Of
rules with equal host and path, a blocking one wins. Rules with a null or
empty host are ignored; a null path counts as ``/``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import nullable, stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: host, path, verdict
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\0"), F.lit("\0"))


def apply_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with new columns host, path, rule and verdict (earlier ones of these names go).

    ``rules`` has columns host, path and verdict (``allow`` or ``block``).
    URLs that no rule fits get the ``default`` verdict and a null rule.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    made = ["host", "path", "rule", "verdict"]
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in made]
    places = urls.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path")).select(
        _key(F.col("host")).alias("key"), F.lit(1).alias("kind"), "host", "path", F.lit(None).cast("string").alias("verdict"), "row"
    )
    starts = (
        rules.where("host is not null and host != '' and verdict is not null")
        .groupBy(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("/")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .select(_key(F.col("host")).alias("key"), F.lit(0).alias("kind"), "host", "path", "verdict", F.lit(None).cast(places.schema["row"].dataType).alias("row"))
    )
    ranged = stored(
        places.withColumn("salt", F.monotonically_increasing_id())
        .unionByName(starts.withColumn("salt", F.lit(0).cast("long")))
        .repartitionByRange("key", "kind", "path", "salt")
        .drop("salt")
        .withColumn("part", F.spark_partition_id()),
        "url_rules",
    )
    heads = ranged.groupBy("part").agg(F.min("key").alias("head"))
    labels = F.split("head", "\0")
    opened = heads.select(
        "part", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "\0"), F.lit("\0")))).alias("key")
    )
    carried = starts.join(opened, "key").select(*ranged.columns)
    rows = ranged.unionByName(carried).repartition("part").sortWithinPartitions("part", "key", "kind")

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []  # of the open rules' keys, and by path what each says
        for batch in batches:
            rules_hit, verdicts, places = [], [], []
            for i, (p, key, kind, host, path, verdict) in enumerate(
                zip(batch["part"], batch["key"], batch["kind"], batch["host"], batch["path"], batch["verdict"], strict=True)
            ):
                if p != part:
                    part, stack = p, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, host, []))
                    stack[-1][1][path] = verdict
                    stack[-1][3][:] = sorted({*stack[-1][3], len(path)}, reverse=True)
                    continue
                best = (0, 0, None, default)
                for _, paths, name, lengths in stack:
                    for n in lengths:
                        if (found := paths.get(path[:n])) is not None:
                            best = max(best, (len(name) + n, len(name), name + path[:n], found), key=lambda x: x[:2])
                            break
                places.append(i)
                rules_hit.append(best[2])
                verdicts.append(best[3])
            yield batch.iloc[places][["row", "host", "path"]].assign(rule=pd.Series(rules_hit, index=places, dtype=object), verdict=pd.Series(verdicts, index=places, dtype=object))

    shape = nullable(places.select("row", "host", "path", F.lit("").alias("rule"), "verdict").schema)
    return rows.mapInPandas(sweep, shape).select("row.*", "host", "path", "rule", "verdict")


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Every page's URL with the rule that decides on it and the verdict."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return apply_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
