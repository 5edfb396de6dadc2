"""Word searches over notes, answered for many requests in one job.

A request is (shelf, scope, query tokens); ``scope`` is 'title', 'content'
or null for both columns. Identical requests are answered once: requests
are reduced to distinct *signatures* first and the answers joined back to
every ``query_id`` carrying that signature.

Plan shape:

* notes are dealt into blocks, and requests go to the blocks of their shelf
  (:mod:`quire.operators.blocks`): no row per request and note is shuffled
  before it is known to be a match;
* matches are cut to the deepest page in each block, so one request matching
  a third of a shelf is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.query_text import query_tokens
from quire.functions.text import tokens
from quire.operators import blocks
from quire.operators.blocks import search_blocks
from quire.operators.index import SearchIndex, doc_stats, term_bucket, token_occurrences
from quire.operators.ordering import number_in_order
from quire.session import stored

MIN_IDF = 1e-6
DEFAULT_LIMIT = 50


# ---------------------------------------------------------------- requests


def parse_requests(search_log: DataFrame, kinds: tuple[str, ...] = ("search",)) -> DataFrame:
    """Requests of the given kinds with their query tokens and a signature."""
    req = search_log.where(F.col("kind").isin(*kinds)).withColumn("qtokens", query_tokens("query"))
    return with_signature(req)


def short_key(*columns: str) -> Column:
    """Equal for rows with equal values in these columns; short, as it travels with every match."""
    return F.base64(F.unhex(F.md5(F.to_json(F.struct(*columns)))))


def with_signature(req: DataFrame, scope: Column | None = None) -> DataFrame:
    """Add ``sig``: a key equal for requests that must get the same matches."""
    scope_c = F.col("scope") if scope is None else scope
    return req.withColumn("eff_scope", scope_c).withColumn("sig", short_key("shelf", "eff_scope", "qtokens"))


def signatures(req: DataFrame, asked: bool = False) -> DataFrame:
    """Distinct signatures of requests that have at least one token.

    With ``asked``, each has the list of its requests' query_id, which stays beside
    its matches: they then need no join to tell which requests they answer.
    """
    sigs = req.where(F.size("qtokens") > 0).select("sig", "shelf", F.col("eff_scope").alias("scope"), "qtokens", *(["query_id"] if asked else []))
    if asked:
        sigs = sigs.groupBy("sig", "shelf", "scope", "qtokens").agg(F.collect_list("query_id").alias("asked"))
    else:
        sigs = sigs.dropDuplicates(["sig"])
    return sigs.withColumn("m", F.size(F.array_distinct("qtokens")))


def signature_terms(sigs: DataFrame) -> DataFrame:
    """One row per signature and distinct token, ``term``."""
    return sigs.withColumn("term", F.explode(F.array_distinct("qtokens")))


# ---------------------------------------------------------------- postings


def note_terms_for(notes, needed: DataFrame, positions: bool = False) -> DataFrame:
    """Per (shelf, path, term) frequencies, only for ``needed`` (shelf, term).

    ``notes`` is a notes DataFrame (tokenised here) or a stored
    :class:`SearchIndex` (postings read back, pruned to the needed terms'
    ``term_bucket`` folders by the join). Token positions (ascending, per
    column) are collected only when asked: without them the aggregation is
    a plain hash aggregate.
    """
    if isinstance(notes, SearchIndex):
        return _index_terms_for(notes, needed, positions)
    occ = token_occurrences(notes).join(needed, ["shelf", "term"], "left_semi")
    is_title = F.col("col") == "title"
    aggs = [
        F.count_if(is_title).cast("int").alias("tf_title"),
        F.count_if(~is_title).cast("int").alias("tf_content"),
    ]
    if positions:
        aggs += [
            F.array_sort(F.collect_list(F.when(is_title, F.col("pos")))).alias("pos_title"),
            F.array_sort(F.collect_list(F.when(~is_title, F.col("pos")))).alias("pos_content"),
        ]
    return occ.groupBy("shelf", "path", "term").agg(*aggs)


def _index_terms_for(index: SearchIndex, needed: DataFrame, positions: bool) -> DataFrame:
    keys = needed.withColumn("term_bucket", term_bucket("term", index.buckets))
    p = index.postings.join(keys, ["term_bucket", "shelf", "term"], "left_semi")
    is_title = F.col("col") == "title"
    aggs = [
        F.sum(F.when(is_title, F.col("tf")).otherwise(0)).cast("int").alias("tf_title"),
        F.sum(F.when(~is_title, F.col("tf")).otherwise(0)).cast("int").alias("tf_content"),
    ]
    if positions:
        empty = F.array().cast("array<int>")
        aggs += [
            F.coalesce(F.first(F.when(is_title, F.col("positions")), ignorenulls=True), empty).alias("pos_title"),
            F.coalesce(F.first(F.when(~is_title, F.col("positions")), ignorenulls=True), empty).alias("pos_content"),
        ]
    return p.groupBy("shelf", "path", "term").agg(*aggs)


def note_lengths(notes) -> DataFrame:
    """(shelf, path, dl) of every note, from the notes or a stored index."""
    if isinstance(notes, SearchIndex):
        return notes.doc_stats.select("shelf", "path", "dl")
    return doc_stats(notes).select("shelf", "path", "dl")


def vocabulary(notes) -> DataFrame:
    """Distinct (shelf, term) pairs."""
    if isinstance(notes, SearchIndex):
        return notes.term_stats.select("shelf", "term")
    return token_occurrences(notes).select("shelf", "term").distinct()


def needed_postings(sig_terms: DataFrame, notes, positions: bool = False) -> DataFrame:
    """``note_terms_for`` the (shelf, term) of some rows, stored: matching reads them several times."""
    found = note_terms_for(notes, sig_terms.select("shelf", "term").distinct(), positions)
    return stored(found, "needed_postings")


def in_scope(scope: Column, title: Column, content: Column, both: Column) -> Column:
    return F.when(scope == "title", title).when(scope == "content", content).otherwise(both)


def scoped_tf(scope: Column) -> Column:
    return in_scope(scope, F.col("tf_title"), F.col("tf_content"), F.col("tf_title") + F.col("tf_content"))


def holding_rarest(sigs: DataFrame, nt: DataFrame) -> DataFrame:
    """Signatures all of whose tokens occur in their shelf, with the token that fewest notes hold as ``term``."""
    holding = nt.groupBy("shelf", "term").agg(F.count("*").alias("n"))
    known = signature_terms(sigs.select("sig", "shelf", "qtokens")).join(holding, ["shelf", "term"])
    rarest = known.groupBy("sig").agg(F.count("*").alias("known"), F.min(F.struct("n", "term"))["term"].alias("term"))
    return sigs.join(rarest, "sig").where(F.col("known") == F.col("m")).drop("known")


def meetings(sig_terms: DataFrame, nt: DataFrame, *kept: str) -> DataFrame:
    """Each row of ``sig_terms`` beside every note of its shelf that holds its ``term``, in any column.

    Adds ``path`` and ``held``: a map from the needed terms that the note holds to
    ``kept`` columns of ``nt``. Rows with the same term go to its notes as one list.
    """
    columns = [c for c in sig_terms.columns if c != "shelf"]
    lists = sig_terms.groupBy("shelf", "term").agg(F.collect_list(F.struct(*columns)).alias("asking"))
    met = nt.select("shelf", "term", "path").join(lists, ["shelf", "term"]).select("path", "asking")
    held = nt.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("term", F.struct(*kept)))).alias("held"))
    return met.join(held, "path").select("path", "held", F.inline("asking"))


def _matched(met: DataFrame) -> DataFrame:
    return met.select("sig", *(["asked"] if "asked" in met.columns else []), "path")


# ---------------------------------------------------------------- matching


def note_words(notes, needed: DataFrame) -> DataFrame:
    """The notes' words as ``search_blocks`` takes them, stored: all of a note's text, or from a stored index those ``needed``."""
    if isinstance(notes, SearchIndex):
        keys = needed.select("shelf", "term").distinct().withColumn("term_bucket", term_bucket("term", notes.buckets))
        place = lambda i: F.when(F.col("col") == "title", i).otherwise(-1 - i)
        held = notes.postings.join(keys, ["term_bucket", "shelf", "term"], "left_semi").select(
            "shelf", "path", F.transform("positions", lambda i: F.struct(F.col("term").alias("word"), place(i).alias("place"))).alias("held")
        )
        held = held.groupBy("shelf", "path").agg(F.flatten(F.collect_list("held")).alias("held")).join(notes.doc_stats.select("path", "dl"), "path")
        words = held.select("shelf", "path", "dl", F.col("held.word").alias("words"), F.lit(None).cast("int").alias("titles"), F.col("held.place").alias("places"))
    else:
        cut = notes.select("shelf", "path", tokens("title").alias("in_title"), tokens("content").alias("in_content"))
        words = cut.select(
            "shelf", "path", (F.size("in_title") + F.size("in_content")).alias("dl"), F.concat("in_title", "in_content").alias("words"),
            F.size("in_title").alias("titles"), F.lit(None).cast("array<int>").alias("places"),
        )
    return stored(words, "note_words")


def _matches(sigs: DataFrame, notes, way) -> DataFrame:
    return search_blocks(sigs, note_words(notes, signature_terms(sigs)).where("path IS NOT NULL"), way)


def match_all(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """(sig, path) where every distinct query token occurs in the scope."""
    return _matches(sigs, notes, blocks.holding_all)


def match_any(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """(sig, path) where at least one query token occurs in the scope."""
    return _matches(sigs, notes, blocks.holding_any)


def first_tokens(sigs: DataFrame) -> DataFrame:
    return sigs.withColumn("term", F.get("qtokens", F.lit(0)))


def match_first(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """(sig, path) where the first query token occurs in the scope."""
    first = first_tokens(sigs)
    nt = note_terms_for(notes, first.select("shelf", "term").distinct())
    return _matched(first.join(nt, ["shelf", "term"]).where(scoped_tf(F.col("scope")) > 0))


def match_first_not_others(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """First token present and none of the other (different) tokens."""
    return _matches(sigs, notes, blocks.holding_only_first)


def match_initial(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """First query token is the token at position 0 of a scoped column."""
    first = first_tokens(sigs)
    nt = note_terms_for(notes, first.select("shelf", "term").distinct(), positions=True)
    starts = nt.select("shelf", "term", "path", *[F.array_contains(f"pos_{c}", 0).alias(c) for c in ("title", "content")]).where("title OR content")
    return _matched(first.join(starts, ["shelf", "term"]).where(in_scope(F.col("scope"), F.col("title"), F.col("content"), F.lit(True))))


def match_phrase(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """Query tokens adjacent and in order inside one scoped column."""
    return _matches(sigs, notes, blocks.holding_phrase)


def match_near(sigs: DataFrame, notes: DataFrame, distance: int = 10) -> DataFrame:
    """All distinct query tokens in one scoped column, in a window with at most ``distance`` others between."""
    return _matches(sigs, notes, blocks.holding_near(distance))


def match_prefix(sigs: DataFrame, notes: DataFrame) -> DataFrame:
    """Some scoped token starts with the first query token."""
    needed = completed(first_tokens(sigs).select("shelf", "term").distinct(), notes) if isinstance(notes, SearchIndex) else sigs
    return search_blocks(sigs, note_words(notes, needed), None)


def completed(prefixes: DataFrame, notes) -> DataFrame:
    """Rows whose ``term`` is a prefix, once for each term of their ``shelf`` that begins with it.

    Distinct vocabulary terms of the shelf are cut to each prefix length
    that occurs among its requests, which turns the prefix test into an
    equi-join; the matched terms then select postings like plain terms.
    """
    first = prefixes.withColumnRenamed("term", "prefix").withColumn("plen", F.length("prefix"))
    lengths = first.select("shelf", "plen").distinct()
    vocab = vocabulary(notes).join(lengths.select("shelf").distinct(), "shelf", "left_semi")
    cut = (
        vocab.join(lengths, "shelf")
        .where(F.length("term") >= F.col("plen"))
        .withColumn("prefix", F.expr("substring(term, 1, plen)"))
    )
    return first.join(cut, ["shelf", "plen", "prefix"]).select(*prefixes.columns)


# ---------------------------------------------------------------- ranking


def inverse_frequency(notes: Column, holding: Column) -> Column:
    """ln((N−n+0.5)/(n+0.5)), floored at 1e-6."""
    raw = F.log((notes - holding + F.lit(0.5)) / (holding + F.lit(0.5)))
    return F.when(raw <= 0, F.lit(MIN_IDF)).otherwise(raw)


def word_frequencies(words: DataFrame) -> DataFrame:
    """Per (shelf, term): notes holding it anywhere, in titles and in contents, from ``note_words`` of texts."""
    of_title, of_content = F.slice("words", F.lit(1), F.col("titles")), F.slice("words", F.col("titles") + 1, F.size("words") - F.col("titles"))
    lists = F.posexplode(F.array(*[F.array_distinct(w) for w in ("words", of_title, of_content)])).alias("column", "terms")
    each = words.select("shelf", lists).select("shelf", "column", F.explode("terms").alias("term"))
    return each.groupBy("shelf", "term").agg(*[F.count_if(F.col("column") == i).alias(n) for i, n in enumerate(("df_any", "df_title", "df_content"))])


def relevance(sigs: DataFrame, notes: DataFrame, depth: int | None = None) -> DataFrame:
    """(sig, path, rank) for every note of the shelf matching all tokens.

    rank = −Σ over query tokens (repeats count) idf·tf·(k1+1)/(tf+k1·(1−b+b·dl/avgdl)),
    idf = ln((N−n+0.5)/(n+0.5)) floored at 1e-6; N and avgdl per shelf, n =
    shelf notes holding the token in scope. Summation runs in query order,
    so equal inputs always give bit-equal ranks. With ``depth``, matches beyond
    that many better ones may be left out.
    """
    terms = signature_terms(sigs)
    words = note_words(notes, terms)
    holding = notes.term_stats if isinstance(notes, SearchIndex) else word_frequencies(words)
    lengths = notes.doc_stats if isinstance(notes, SearchIndex) else words
    corpus = lengths.groupBy("shelf").agg(F.count("*").alias("N"), F.avg("dl").alias("avgdl"))
    n = in_scope(F.col("scope"), F.col("df_title"), F.col("df_content"), F.col("df_any"))
    known = terms.select("sig", "shelf", "scope", "term").join(holding, ["shelf", "term"]).join(corpus, "shelf").where(n > 0)
    known = known.groupBy("sig", "avgdl").agg(F.map_from_entries(F.collect_list(F.struct("term", inverse_frequency(F.col("N"), n)))).alias("idfs"))
    weighed = sigs.join(known, "sig").where(F.size("idfs") == F.col("m")).withColumn("idf", F.transform("qtokens", lambda t: F.col("idfs")[t])).drop("idfs")
    return search_blocks(weighed, words.where("path IS NOT NULL"), blocks.holding_all, depth)


def top_k(scored: DataFrame, group: str, k: Column, order: list[Column], salt_by: str = "path") -> DataFrame:
    """Rows with place 1..k per group, by ``order``; two-stage and salted.

    Stage one keeps the best k rows within (group, salt) slices, so a group
    with millions of rows is cut down by as many tasks as a shuffle has; stage
    two ranks the at most k survivors of each slice.
    """
    slices = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = scored.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(slices)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return stage1.withColumn("place", F.row_number().over(w2).cast("int")).where(F.col("place") <= k).drop(
        "_salt", "_r"
    )


def effective_limit(limit: Column) -> Column:
    return F.coalesce(limit, F.lit(DEFAULT_LIMIT))


def effective_offset(offset: Column) -> Column:
    return F.coalesce(offset, F.lit(0))


def deepest_place(req: DataFrame) -> int:
    """The last place that any request's page reaches."""
    return req.agg(F.max(effective_offset(F.col("result_offset")) + effective_limit(F.col("result_limit")))).first()[0] or 0


def ranked_pages(req: DataFrame, notes: DataFrame) -> DataFrame:
    """Ranked, paged matches per request: query_id, place, path, rank.

    Places are offset+1 … offset+limit of the order (rank, path); the best
    rows of each signature, as many as the deepest page needs, are computed
    once and shared by all requests with that signature.
    """
    req = req.where(F.size("qtokens") > 0)
    return paged(req, relevance(signatures(req), notes, deepest_place(req)))


def paged(req: DataFrame, scored: DataFrame, order: Column | None = None) -> DataFrame:
    """Page scored matches (sig, path, rank) for each request (query_id, sig, limit, offset), by ``order`` (the rank) and path."""
    lo = effective_offset(F.col("result_offset"))
    hi = lo + effective_limit(F.col("result_limit"))
    deepest = deepest_place(req)
    # With a fixed bound, Spark drops what no page reaches before it moves the matches
    in_order = Window.partitionBy("sig").orderBy(F.col("rank") if order is None else order, "path")
    best = scored.select("sig", "path", "rank", F.row_number().over(in_order).alias("sig_place")).where(F.col("sig_place") <= deepest)
    return (
        req.select("query_id", "sig", "result_offset", "result_limit")
        .join(best, "sig")
        .where((F.col("sig_place") > lo) & (F.col("sig_place") <= hi))
        .select("query_id", F.col("sig_place").alias("place"), "path", "rank")
    )


def all_places(req: DataFrame, notes: DataFrame) -> DataFrame:
    """Every match of each request in rank order: query_id, path, place, rank."""
    req = req.where(F.size("qtokens") > 0)
    placed = number_in_order(relevance(signatures(req, asked=True), notes), "sig", ["rank", "path"])
    return placed.select(F.explode("asked").alias("query_id"), "path", "place", "rank")
