"""Title completion: distinct titles of a shelf that begin with typed text.

The typed prefix is a LIKE pattern followed by anything: ASCII letters
compare case-insensitively (no other folding, 'É' ≠ 'é'), '%' in the prefix
stands for any run of characters and '_' for one character; every other
character is literal. Results are distinct titles in UTF-8 byte order, the
first k (10 when not given).

Plan shape: the literal lead of the prefix (text before its first wildcard)
is an equi-join key: titles are cut to every lead length requested in their
shelf, so a request only meets titles that share its lead. A prefix that
begins with a wildcard, or soon has one, is looked up by its letters instead:
of the runs of three literal characters in it, the one that fewest titles of
the shelf hold leads to the titles worth comparing. Only a prefix with neither
('%ab') meets all titles of its shelf.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.search import top_k

DEFAULT_SUGGESTIONS = 10
# Escape character for LIKE patterns built from typed text (unlikely in input).
LIKE_ESCAPE = "\u0001"
# Characters in a run that titles are found by, and the shortest lead that does as well
RUN = 3


def ascii_fold(c: Column) -> Column:
    """Lower-case A–Z only."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def runs_of(text: str) -> Column:
    """All distinct runs of ``RUN`` characters of a text column."""
    starts = F.when(F.length(text) >= RUN, F.sequence(F.lit(1), F.length(text) - (RUN - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(F.col(text), at, F.lit(RUN))))


def titles_by_letters(asked: DataFrame, titles: DataFrame) -> DataFrame:
    """Each prompt of ``asked`` (shelf, p, …) with the titles that hold its rarest run of literal characters."""
    wanted = asked.select("prompt", "shelf", F.explode(runs_of("p")).alias("run")).where(~F.col("run").rlike("[%_]"))
    holding = titles.select("shelf", "title", "ft", F.explode(runs_of("ft")).alias("run")).join(wanted.select("shelf", "run").distinct(), ["shelf", "run"], "left_semi")
    spread = wanted.join(holding.groupBy("shelf", "run").agg(F.count("*").alias("titles")), ["shelf", "run"], "left")
    rarest = spread.groupBy("prompt").agg(F.min_by("run", F.struct(F.coalesce("titles", F.lit(0)), "run")).alias("run"))
    return asked.join(rarest, "prompt").join(holding, ["shelf", "run"]).drop("run")


def suggest(notes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request (query_id, shelf, query = prefix, result_limit = k): query_id, title, place."""
    req = requests.select(
        "query_id",
        "shelf",
        ascii_fold(F.coalesce(F.col("query"), F.lit(""))).alias("p"),
        F.coalesce(F.col("result_limit"), F.lit(DEFAULT_SUGGESTIONS)).alias("k"),
    ).where(F.col("k") > 0)
    # Requests for the same prefix are answered once, with the most titles that any of them wants
    asked = req.groupBy("shelf", "p").agg(F.max("k").alias("most")).withColumn("prompt", F.to_json(F.struct("shelf", "p")))
    asked = asked.withColumn("lead", F.regexp_extract("p", r"^[^%_]*", 0)).withColumn("lead_len", F.length("lead"))
    titles = notes.where(F.col("title").isNotNull()).select("shelf", "title").distinct().withColumn(
        "ft", ascii_fold(F.col("title"))
    )
    lettered = (F.col("lead_len") < RUN) & F.col("p").rlike(f"[^%_]{{{RUN}}}")
    by_letters, by_lead = asked.where(lettered), asked.where(~lettered)
    lengths = by_lead.select("shelf", "lead_len").distinct()
    cut = (
        titles.join(lengths, "shelf")
        .where(F.length("ft") >= F.col("lead_len"))
        .withColumn("lead", F.expr("substring(ft, 1, lead_len)"))
    )
    cand = by_lead.join(cut, ["shelf", "lead_len", "lead"]).unionByName(titles_by_letters(by_letters, titles))
    pattern = F.concat(F.regexp_replace("p", LIKE_ESCAPE, LIKE_ESCAPE + LIKE_ESCAPE), F.lit("%"))
    hit = cand.withColumn("pattern", pattern).where(F.expr(f"ft LIKE pattern ESCAPE '{LIKE_ESCAPE}'"))
    best = top_k(hit, "prompt", F.col("most"), [F.col("title")], salt_by="title").select("shelf", "p", "title", "place")
    return req.join(best, ["shelf", "p"]).where(F.col("place") <= F.col("k")).select("query_id", "title", "place")
