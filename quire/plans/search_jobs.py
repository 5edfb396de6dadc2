"""Search jobs over the store's tables: one function per report, each taking
``(spark, data_dir)`` and returning a DataFrame.

The notes are the exported index rows resolved to one row per path; the
requests come from the search service's log. Every job answers all logged
requests of its kind in one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.query_text import query_tokens
from quire.operators import query_language
from quire.operators import search as S
from quire.operators.highlight import highlight_titles as mark_titles
from quire.operators.highlight import content_snippets
from quire.operators.sql_search import register_search
from quire.operators.suggest import suggest as suggest_titles_op
from quire.operators.index import build_index, load_index, term_bucket
from quire.plans.index_jobs import build_search_index
from quire.session import new_work_dir, stored
from quire.sources.notes import clean_notes, latest_notes
from quire.sources.tables import read_table
from quire.sources.versions import publish


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_notes(read_table(spark, data_dir, "indexed_notes"))


def _requests(spark: SparkSession, data_dir: str, kinds=("search",)) -> DataFrame:
    return S.parse_requests(read_table(spark, data_dir, "search_log"), kinds)


def _stored_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes, repeats resolved once for jobs that read them several times."""
    return stored(_notes(spark, data_dir).select("path", "shelf", "title", "content"), "notes")


def _word_search(spark: SparkSession, data_dir: str, matcher, scope=None) -> DataFrame:
    log = read_table(spark, data_dir, "search_log").where(F.col("kind") == "search")
    req = S.with_signature(log.withColumn("qtokens", query_tokens("query")), scope)
    return matcher(S.signatures(req, asked=True), _notes(spark, data_dir)).select(F.explode("asked").alias("query_id"), "path")


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes of the request's shelf holding its first word in scope."""
    return _word_search(spark, data_dir, S.match_first)


def search_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes holding every word of the request in scope."""
    return _word_search(spark, data_dir, S.match_all)


def search_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes holding any word of the request in scope."""
    return _word_search(spark, data_dir, S.match_any)


def search_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes holding the first word and none of the request's other words."""
    return _word_search(spark, data_dir, S.match_first_not_others)


def search_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes whose title holds every word (the request's scope is ignored)."""
    return _word_search(spark, data_dir, S.match_all, scope=F.lit("title"))


def search_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes whose content holds every word (the request's scope is ignored)."""
    return _word_search(spark, data_dir, S.match_all, scope=F.lit("content"))


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes holding the words adjacent and in order in one scoped column."""
    return _word_search(spark, data_dir, S.match_phrase)


def search_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes holding all words within a window of at most 10 other tokens."""
    return _word_search(spark, data_dir, S.match_near)


def search_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes with a token starting with the request's first word (type-ahead)."""
    return _word_search(spark, data_dir, S.match_prefix)


def search_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes whose title or content starts with the request's first word."""
    return _word_search(spark, data_dir, S.match_initial)


def relevance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (search request, matching note) pair with its BM25 rank."""
    req = _requests(spark, data_dir)
    scored = S.relevance(S.signatures(req, asked=True), _stored_notes(spark, data_dir))
    return scored.select(F.explode("asked").alias("query_id"), "path", "rank")


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged searches answered in one job: ranked, paged, with titles."""
    notes = _stored_notes(spark, data_dir)
    pages = S.ranked_pages(_requests(spark, data_dir), notes)
    return pages.join(notes.select("path", "title"), "path").select("query_id", "place", "path", "title", "rank")


def first_search_id(spark: SparkSession, data_dir: str) -> int:
    """The smallest query_id of a logged 'search' request."""
    log = read_table(spark, data_dir, "search_log").where(F.col("kind") == "search")
    return log.agg(F.min("query_id")).first()[0]


def search_one(spark: SparkSession, data_dir: str, query_id: int) -> DataFrame:
    """One search request answered as the service returns it, text included."""
    req = _requests(spark, data_dir).where(F.col("query_id") == F.lit(query_id))
    shelves = [r.shelf for r in req.select("shelf").take(1)]
    notes = _notes(spark, data_dir).where(F.col("shelf").isin(shelves))
    pages = S.ranked_pages(req, notes)
    return pages.join(notes.select("path", "title", "content"), "path").select(
        "place", "path", "title", "content", "rank"
    )


def search_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first logged search request, answered alone."""
    return search_one(spark, data_dir, first_search_id(spark, data_dir))


def search_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of each search in rank order, numbered into pages of ten."""
    placed = S.all_places(_requests(spark, data_dir), _stored_notes(spark, data_dir))
    return placed.select(
        "query_id", "path", "place", (F.floor((F.col("place") - 1) / 10) + 1).cast("int").alias("page"), "rank"
    )


def count_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of notes matching all words, for each logged count request."""
    req = _requests(spark, data_dir, ("count",))
    matches = S.match_all(S.signatures(req), _notes(spark, data_dir))
    per_sig = matches.groupBy("sig").agg(F.count("*").alias("matches"))
    return req.select("query_id", "sig").join(per_sig, "sig", "left").select(
        "query_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search and count requests that matched nothing, grouped by word list."""
    req = _requests(spark, data_dir, ("search", "count")).where(F.size("qtokens") > 0)
    matched = S.match_all(S.signatures(req), _notes(spark, data_dir)).select("sig").distinct()
    missing = req.join(matched, "sig", "left_anti")
    return missing.groupBy("shelf", F.array_join("qtokens", " ").alias("terms")).agg(
        F.count("*").alias("misses"), F.min("asked_at").alias("first_asked")
    )


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title completions for each logged suggest request."""
    log = read_table(spark, data_dir, "search_log").where(F.col("kind") == "suggest")
    return suggest_titles_op(_notes(spark, data_dir), log)


def highlight_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query words marked inside the titles of each search's returned notes."""
    notes = _stored_notes(spark, data_dir)
    req = _requests(spark, data_dir)
    pages = S.ranked_pages(req, notes)
    return mark_titles(pages, req, notes)


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content excerpts around the best cluster of query words, per returned match."""
    notes = _stored_notes(spark, data_dir)
    req = _requests(spark, data_dir)
    pages = S.ranked_pages(req, notes)
    return content_snippets(pages, req, notes)


def advanced_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged searches read in the full query language, ranked and paged, with titles."""
    notes = _stored_notes(spark, data_dir)
    log = read_table(spark, data_dir, "search_log").where(F.col("kind") == "search")
    pages = query_language.advanced_search(log, notes)
    return pages.join(notes.select("path", "title"), "path").select("query_id", "place", "path", "title", "rank")


def advanced_search_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved searches in the full query language, ranked and paged; malformed ones are written to ``errors``."""
    notes = _stored_notes(spark, data_dir)
    saved = read_table(spark, data_dir, "saved_searches").withColumnRenamed("search_id", "query_id")
    query_language.malformed_queries(saved).write.mode("overwrite").parquet(f"{out_dir or new_work_dir(spark, 'saved_searches')}/errors")
    pages = query_language.advanced_search(saved, notes)
    return pages.join(notes.select("path", "title"), "path").select(F.col("query_id").alias("search_id"), "place", "path", "title", "rank")


CHANGES_BY_MONTH = f"""
SELECT search_id, to_date(date_trunc('MONTH', updated_at)) AS month, count(*) AS notes,
       min_by(n.path, struct(round(rank, {query_language.SAME_RANK_DECIMALS}), n.path)) AS best_path,
       min_by(rank, struct(round(rank, {query_language.SAME_RANK_DECIMALS}), n.path)) AS best_rank
FROM saved_searches s, LATERAL search_notes(s.shelf, s.query, s.scope) found JOIN notes n ON n.path = found.path
GROUP BY search_id, month
"""


def search_in_sql(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When the notes that each saved search finds were last changed, by month, from one SQL statement.

    Malformed searches are written to ``errors``. Afterwards the session's other
    statements can call ``search_notes`` too.
    """
    folder = out_dir or new_work_dir(spark, "search_in_sql")
    notes = publish(clean_notes(read_table(spark, data_dir, "indexed_notes")), f"{folder}/notes")
    build_index(notes).write(f"{folder}/index")
    register_search(spark, load_index(spark, f"{folder}/index"))
    notes.select("path", "updated_at").createOrReplaceTempView("notes")
    read_table(spark, data_dir, "saved_searches").createOrReplaceTempView("saved_searches")
    spark.sql("SELECT search_id, query, search_error(query) AS error FROM saved_searches").where("error IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/errors")
    return spark.sql(CHANGES_BY_MONTH)


def search_batch_on_index(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """search_batch answered from a stored index instead of the notes' text.

    Only the postings of the requested terms are read (their term_bucket
    folders, pruned through the join); titles of the returned notes come
    from the notes table.
    """
    index = load_index(spark, index_dir)
    pages = S.ranked_pages(_requests(spark, data_dir), index)
    return pages.join(_notes(spark, data_dir).select("path", "title"), "path").select(
        "query_id", "place", "path", "title", "rank"
    )


def search_batch_indexed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the index of the notes once, then answer every logged search from it."""
    folder = out_dir or new_work_dir(spark, "search_index")
    build_index(_notes(spark, data_dir)).write(folder)
    return pages_on_index(spark, folder, _requests(spark, data_dir))


def pages_on_index(spark: SparkSession, index_dir: str, requests: DataFrame) -> DataFrame:
    """Parsed requests answered from a stored index alone: query_id, place, path, title, rank."""
    index = load_index(spark, index_dir)
    return S.ranked_pages(requests, index).join(index.notes.select("path", "title"), "path").select("query_id", "place", "path", "title", "rank")


def answer_on_index(spark: SparkSession, index_dir: str, shelf: str, query: str, scope: str | None = None,
                    limit: int = S.DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Answer one search from an index that ``build_search_index`` stored: place, path, title, content, rank.

    Only the postings of the query's words are read, and of the notes' texts the
    buckets that hold the page's paths.
    """
    log = spark.createDataFrame([(0, "search", shelf, query, scope, limit, offset)], "query_id long, kind string, shelf string, query string, scope string, result_limit int, result_offset int")
    index = load_index(spark, index_dir)
    found = f"{new_work_dir(spark, 'result_page')}/page"
    S.ranked_pages(S.parse_requests(log), index).withColumn("path_bucket", term_bucket("path", index.buckets)).write.parquet(found)
    page = spark.read.parquet(found)
    buckets = [r[0] for r in page.select("path_bucket").distinct().collect()]
    return index.notes.where(F.col("path_bucket").isin(buckets)).join(page.drop("path_bucket"), "path").select("place", "path", "title", "content", "rank")


def search_basic_on_index(spark: SparkSession, data_dir: str, out_dir: str | None = None, shelf: str = "inbox", query: str = "See md") -> DataFrame:
    """Store the notes' index, then answer one search from what is stored."""
    folder = out_dir or new_work_dir(spark, "search_index")
    build_search_index(spark, data_dir, folder)
    return answer_on_index(spark, folder, shelf, query)


def search_one_on_index(spark: SparkSession, data_dir: str, index_dir: str, query_id: int) -> DataFrame:
    """One search request answered from a stored index, text included."""
    index = load_index(spark, index_dir)
    req = _requests(spark, data_dir).where(F.col("query_id") == F.lit(query_id))
    pages = S.ranked_pages(req, index)
    return pages.join(_notes(spark, data_dir).select("path", "title", "content"), "path").select(
        "place", "path", "title", "content", "rank"
    )
