"""Crawl bookkeeping over the archived list responses: rejects, flattened results,
page plans, coverage, drift and the detail-fetch backlog.

A crawl is one feed on one UTC day. Crawls are small and bounded by the API's page
count, so per-crawl windows are cheap. The hot feed is spread over many crawl days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlake.operators.latest import latest_by
from nestlake.plans import sql as _sql
from nestlake.session import fresh_folder, lake_root, stored
from nestlake.sinks.files import write_table
from nestlake.sources import responses
from nestlake.sources.tables import list_pages, movie_docs

MOVIE_FEED_PREFIXES = ("discover/movie", "movie/")
TV_FEED_PREFIX = "discover/tv"
TOP_RATED_FEED = "movie/top_rated?language=pt-BR"

CRAWL = ["feed", "crawl_date"]


def movie_feed(col="feed"):
    c = F.col(col)
    return c.startswith(MOVIE_FEED_PREFIXES[0]) | c.startswith(MOVIE_FEED_PREFIXES[1])


def response_rejects(pages: DataFrame) -> DataFrame:
    """Every response that cannot be used, with the first reason that applies."""
    d = responses.decode_list_pages(pages)
    reason = responses.reject_reason(F.col("http_status"), F.col("body"), F.col("is_object"), F.col("results"))
    return (d.where(~F.col("accepted"))
            .select("response_id", "feed", "page", "http_status", "fetched_at", reason.alias("reason")))


def page_results_flat(pages: DataFrame) -> DataFrame:
    """One typed row per listed title of every accepted response, retries included."""
    el = responses.result_elements(responses.status_ok_pages(pages), ["response_id", "feed", "crawl_date", "page"])
    r = F.col("r")
    return el.select("response_id", "pos", "feed", "crawl_date", "page", r["id"].alias("title_id"),
                     F.coalesce(r["title"], r["name"]).alias("title"),
                     F.coalesce(r["release_date"], r["first_air_date"]).alias("release_date"),
                     r["genre_ids"].alias("genre_ids"), r["popularity"].alias("popularity"),
                     r["vote_average"].alias("vote_average"), r["vote_count"].alias("vote_count"),
                     r["original_language"].alias("original_language"))


def latest_accepted_per_page(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Per (feed, crawl_date, page) the latest accepted attempt, by fetch time then response id."""
    return responses.latest_accepted(pages, [*CRAWL, "page"], columns)


def crawl_plans(pages: DataFrame) -> DataFrame:
    """Per crawl with an accepted page 1: total_pages of its latest accepted page 1."""
    latest = responses.latest_accepted(pages.where(F.col("page") == 1), CRAWL, ["total_pages"])
    return latest.select(*CRAWL, F.col("total_pages").try_cast("int").alias("planned_pages"))


def list_page_plan(pages: DataFrame) -> DataFrame:
    """Every page 1..total_pages each crawl must fetch, and whether it was fetched.

    One aggregate per page (acceptance first in its order) and one per crawl give the
    plan, from page 1, and the accepted pages. The list is bounded by the crawl's page
    count. The archive is read and parsed once, and no join is needed."""
    ok = responses.status_ok_pages(pages)
    per_page = latest_by(ok, [*CRAWL, "page"], ["accepted", "fetched_at", "response_id"],
                         ["total_pages", "accepted"])
    per_crawl = per_page.groupBy(*CRAWL).agg(
        F.max(F.when((F.col("page") == 1) & F.col("accepted"), F.col("total_pages"))).try_cast("int").alias("planned_pages"),
        F.collect_list(F.when(F.col("accepted"), F.col("page"))).alias("ok_pages"))
    planned = per_crawl.where(F.col("planned_pages") > 0).select(
        *CRAWL, F.explode(F.sequence(F.lit(1), F.col("planned_pages"))).alias("page"), "planned_pages", "ok_pages")
    return planned.select(*CRAWL, "page", "planned_pages",
                          F.coalesce(F.array_contains("ok_pages", F.col("page")), F.lit(False)).alias("fetched"))


def feed_crawl_coverage(pages: DataFrame) -> DataFrame:
    """Per crawl: pages planned, attempts, pages fetched, retried and failed, and the
    first planned page without an accepted attempt, where a stop-at-failure crawl ends.

    One pass: per page, the attempt count, whether any attempt was accepted, and the
    total_pages of the latest accepted attempt; then per crawl."""
    d = responses.decode_list_pages(pages)
    best = F.max(F.struct(F.col("accepted"), F.col("fetched_at"), F.col("response_id"),
                          F.col("total_pages"))).alias("best")
    per_page = d.groupBy(*CRAWL, "page").agg(F.count(F.lit(1)).alias("n"),
                                             F.max(F.col("accepted").cast("int")).alias("ok"), best)
    per_crawl = per_page.groupBy(*CRAWL).agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.count_if(F.col("ok") == 1).alias("fetched"),
        F.count_if(F.col("n") > 1).alias("retried"),
        F.count_if(F.col("ok") == 0).alias("failed_pages"),
        F.max(F.when((F.col("page") == 1) & (F.col("ok") == 1), F.col("best.total_pages"))).try_cast("int")
        .alias("planned"),
        F.collect_list(F.when(F.col("ok") == 1, F.col("page"))).alias("ok_pages"))
    gap = F.when(F.col("planned") >= 1,
                 F.array_min(F.array_except(F.sequence(F.lit(1), F.col("planned")), F.col("ok_pages"))))
    return per_crawl.select(*CRAWL, "planned", "attempts", "fetched", "retried", "failed_pages",
                            gap.cast("int").alias("first_gap"))


def feed_ids_skip_failures(pages: DataFrame) -> DataFrame:
    """Title ids of every accepted page of TV feeds. Failed pages are skipped, not fatal."""
    ok = responses.status_ok_pages(pages.where(F.col("feed").startswith(TV_FEED_PREFIX)))
    ids = responses.result_ids(ok, ["response_id", "feed", "crawl_date", "page"])
    return ids.select("response_id", "pos", "feed", "crawl_date", "page", "title_id")


def top_rated_summary(pages: DataFrame, feed: str = TOP_RATED_FEED) -> DataFrame:
    """The top-rated list of its latest crawl day as five labelled columns per title."""
    latest = responses.latest_accepted(pages.where(F.col("feed") == feed), [*CRAWL, "page"], ["results"])
    last_day = latest.groupBy("feed").agg(F.max("crawl_date").alias("crawl_date"))
    latest = latest.join(last_day, CRAWL, "left_semi")
    el = responses.result_elements(latest, ["page"])
    r = F.col("r")
    return el.select(F.col("page").cast("int").alias("page"), "pos", r["title"].alias("title"),
                     r["release_date"].alias("release_date"), r["overview"].alias("overview"),
                     r["vote_count"].alias("vote_count"), r["vote_average"].alias("vote_average"))


def duplicate_titles_in_crawl(pages: DataFrame) -> DataFrame:
    """Titles listed on two or more pages of one crawl, a sign that ranking drifted
    while the crawl ran."""
    latest = latest_accepted_per_page(pages, ["response_id", "results"])
    ids = responses.result_ids(latest, [*CRAWL, "page"]).where(F.col("title_id").isNotNull())
    grouped = ids.groupBy(*CRAWL, "title_id").agg(
        F.array_sort(F.collect_set("page")).alias("pages"), F.count(F.lit(1)).alias("occurrences"))
    return grouped.where(F.size("pages") >= 2).select(*CRAWL, "title_id", "pages", "occurrences")


def list_rank_moves(pages: DataFrame) -> DataFrame:
    """Where each title of a feed stood in one crawl and in the crawl before, and how it moved.

    Every place is sent to its own crawl and to the next one, and meets the title's other
    place there, so no crawl is joined with another. ``change`` is ``up``, ``down`` or ``same``
    for titles in both crawls. A title in one only has ``entered`` or ``left``, or is
    ``unknown`` when pages of the other crawl are missing.
    """
    latest = stored(latest_accepted_per_page(pages, ["results", "total_pages"]).select(
        *CRAWL, "page", F.when(F.col("page") == 1, F.col("total_pages")).try_cast("int").alias("total"),
        F.transform("results", lambda r: F.from_json(r, "id bigint")["id"]).alias("ids")), "crawled-pages")
    of_feed = Window.partitionBy("feed").orderBy("crawl_date")
    planned = F.sequence(F.lit(1), F.greatest(F.max("total"), F.lit(1)))
    whole = F.coalesce(F.max("total").isNotNull() & (F.size(F.array_except(planned, F.collect_set("page"))) == 0), F.lit(False))
    crawls = latest.groupBy(*CRAWL).agg(whole.alias("whole"), F.max((F.col("page") == 1).cast("int")).alias("begun"))
    crawls = crawls.where("begun = 1").withColumns({
        "prev_date": F.lag("crawl_date").over(of_feed), "prev_whole": F.lag("whole").over(of_feed),
        "next_date": F.lead("crawl_date").over(of_feed)})
    places = latest.select(*CRAWL, "page", F.posexplode("ids").alias("pos", "title_id")).where("title_id is not null")
    places = places.groupBy(*CRAWL, "title_id").agg(F.min(F.struct("page", (F.col("pos") + 1).alias("pos"))).alias("place"))
    places = places.join(crawls.select(*CRAWL, "next_date"), CRAWL)
    seen = F.explode(F.array(F.struct(F.col("crawl_date").alias("at"), F.col("place").alias("now"), F.lit(None).alias("before")),
                             F.struct(F.col("next_date").alias("at"), F.lit(None).alias("now"), F.col("place").alias("before"))))
    moves = places.select("feed", "title_id", seen.alias("s")).where("s.at is not null").groupBy(
        "feed", F.col("s.at").alias("crawl_date"), "title_id").agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    now, before = F.col("now"), F.col("before")
    change = (F.when(before.isNull(), F.when(F.col("prev_whole"), "entered").otherwise("unknown"))
              .when(now.isNull(), F.when(F.col("whole"), "left").otherwise("unknown"))
              .when(now < before, "up").when(now > before, "down").otherwise("same"))
    return moves.join(crawls.where("prev_date is not null"), CRAWL).select(
        *CRAWL, "prev_date", "title_id", now["page"].alias("page"), now["pos"].alias("pos"), before["page"].alias("prev_page"),
        before["pos"].alias("prev_pos"), change.alias("change"))


def missing_movie_details(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Movie ids listed on accepted movie pages that have no landed detail document."""
    ok = responses.status_ok_pages(pages.where(movie_feed()))
    ids = responses.result_ids(ok, ["feed", "fetched_at"]).where(F.col("title_id").isNotNull())
    listed = ids.groupBy(F.col("title_id").alias("movie_id")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("feed").alias("feeds"),
        F.min("fetched_at").alias("first_seen"))
    # Distinct first: a movie landed many times is combined on the map side instead of
    # loading one reduce task with all of its copies.
    landed = docs.select(F.col("id").alias("movie_id")).distinct()
    return listed.join(landed, "movie_id", "left_anti").select("movie_id", "listings", "feeds", "first_seen")


# ---------------------------------------------------------------- entry points

def quarantine_rejects(spark, pages: DataFrame, path: str) -> DataFrame:
    """Write every unusable response to the quarantine table at ``path`` and return it."""
    write_table(response_rejects(pages), path)
    return spark.read.parquet(path)


def run_response_rejects(spark, folder: str) -> DataFrame:
    return quarantine_rejects(spark, list_pages(spark, folder), fresh_folder(lake_root(spark), "quarantine-list-pages"))


def run_page_results_flat(spark, folder: str) -> DataFrame:
    return page_results_flat(list_pages(spark, folder))


def run_list_page_plan(spark, folder: str) -> DataFrame:
    return list_page_plan(list_pages(spark, folder))


def run_feed_crawl_coverage(spark, folder: str) -> DataFrame:
    return feed_crawl_coverage(list_pages(spark, folder))


def run_feed_ids_skip_failures(spark, folder: str) -> DataFrame:
    return feed_ids_skip_failures(list_pages(spark, folder))


def run_top_rated_summary(spark, folder: str) -> DataFrame:
    return top_rated_summary(list_pages(spark, folder))


def run_duplicate_titles_in_crawl(spark, folder: str) -> DataFrame:
    return duplicate_titles_in_crawl(list_pages(spark, folder))


def run_list_rank_moves(spark, folder: str) -> DataFrame:
    return list_rank_moves(list_pages(spark, folder))


def run_missing_movie_details(spark, folder: str) -> DataFrame:
    return missing_movie_details(list_pages(spark, folder), movie_docs(spark, folder))


# ---------------------------------------------------------------- SQL restatements

_LATEST_PER_PAGE = _sql.LATEST_PER_PAGE

RESPONSE_REJECTS_SQL = f"""
SELECT response_id, feed, page, http_status, fetched_at,
  CASE WHEN http_status <> 200 THEN CAST(http_status AS VARCHAR)
       WHEN body IS NULL OR body = '' THEN 'null_body'
       WHEN NOT {_sql.IS_OBJECT} THEN 'bad_json'
       WHEN NOT {_sql.HAS_RESULTS} THEN 'no_results' END AS reason
FROM list_pages
WHERE NOT (http_status = 200 AND {_sql.IS_OBJECT} AND {_sql.HAS_RESULTS})"""

PAGE_RESULTS_FLAT_SQL = f"""
WITH {_sql.ACCEPTED_ELEMENTS}
SELECT response_id, pos, feed, crawl_date, page, TRY_CAST(el->>'id' AS BIGINT) AS title_id,
       coalesce(el->>'title', el->>'name') AS title,
       coalesce(el->>'release_date', el->>'first_air_date') AS release_date,
       CAST(el->'genre_ids' AS BIGINT[]) AS genre_ids, TRY_CAST(el->>'popularity' AS DOUBLE) AS popularity,
       TRY_CAST(el->>'vote_average' AS DOUBLE) AS vote_average, TRY_CAST(el->>'vote_count' AS BIGINT) AS vote_count,
       el->>'original_language' AS original_language
FROM elements"""

_PLANS = f"""
{_sql.ACCEPTED_PAGES},
plans AS (
  SELECT feed, crawl_date, CAST(json_extract(body, '$.total_pages') AS INTEGER) AS planned_pages FROM accepted
  WHERE page = 1
  QUALIFY row_number() OVER (PARTITION BY feed, crawl_date ORDER BY fetched_at DESC, response_id DESC) = 1)"""

LIST_PAGE_PLAN_SQL = f"""
WITH {_PLANS},
fetched AS (SELECT DISTINCT feed, crawl_date, page FROM accepted)
SELECT p.feed, p.crawl_date, CAST(x.page AS INTEGER) AS page, p.planned_pages, f.page IS NOT NULL AS fetched
FROM plans p, range(1, coalesce(p.planned_pages, 0) + 1) AS x(page)
LEFT JOIN fetched f ON f.feed = p.feed AND f.crawl_date = p.crawl_date AND f.page = x.page"""

FEED_CRAWL_COVERAGE_SQL = f"""
WITH {_PLANS},
pages AS (
  SELECT feed, {_sql.utc_date('fetched_at')} AS crawl_date, page, count(*) AS n,
         bool_or(http_status = 200 AND {_sql.IS_OBJECT} AND {_sql.HAS_RESULTS}) AS ok
  FROM list_pages GROUP BY 1, 2, 3),
crawls AS (
  SELECT feed, crawl_date, sum(n) AS attempts, count(*) FILTER (WHERE ok) AS fetched,
         count(*) FILTER (WHERE n > 1) AS retried, count(*) FILTER (WHERE NOT ok) AS failed_pages
  FROM pages GROUP BY 1, 2),
gaps AS (
  SELECT p.feed, p.crawl_date, CAST(min(x.page) AS INTEGER) AS first_gap
  FROM plans p, range(1, coalesce(p.planned_pages, 0) + 1) AS x(page)
  WHERE NOT EXISTS (SELECT 1 FROM pages q WHERE q.feed = p.feed AND q.crawl_date = p.crawl_date
                    AND q.page = x.page AND q.ok)
  GROUP BY 1, 2)
SELECT c.feed, c.crawl_date, p.planned_pages AS planned, CAST(c.attempts AS BIGINT) AS attempts, c.fetched,
       c.retried, c.failed_pages, g.first_gap
FROM crawls c LEFT JOIN plans p USING (feed, crawl_date) LEFT JOIN gaps g USING (feed, crawl_date)"""

FEED_IDS_SKIP_FAILURES_SQL = f"""
WITH {_sql.ACCEPTED_ELEMENTS}
SELECT response_id, pos, feed, crawl_date, page, TRY_CAST(el->>'id' AS BIGINT) AS title_id
FROM elements WHERE starts_with(feed, 'discover/tv')"""

TOP_RATED_SUMMARY_SQL = f"""
WITH {_sql.ACCEPTED_PAGES},
top AS (SELECT * FROM accepted WHERE feed = '{TOP_RATED_FEED}'),
day AS (SELECT max(crawl_date) AS d FROM top),
latest AS (
  SELECT * FROM top WHERE crawl_date = (SELECT d FROM day)
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, response_id DESC) = 1),
elements AS (
  SELECT l.page, CAST(x.i AS INTEGER) AS pos, json_extract(l.body, '$.results[' || (x.i - 1) || ']') AS el
  FROM latest l, range(1, CAST(json_array_length(l.body, '$.results') AS BIGINT) + 1) AS x(i))
SELECT page, pos, el->>'title' AS title, el->>'release_date' AS release_date, el->>'overview' AS overview,
       TRY_CAST(el->>'vote_count' AS BIGINT) AS vote_count, TRY_CAST(el->>'vote_average' AS DOUBLE) AS vote_average
FROM elements"""

DUPLICATE_TITLES_IN_CRAWL_SQL = f"""
WITH {_sql.ACCEPTED_PAGES}, {_LATEST_PER_PAGE},
ids AS (
  SELECT p.feed, p.crawl_date, p.page, TRY_CAST(json_extract(p.body, '$.results[' || (x.i - 1) || ']')->>'id' AS BIGINT) AS title_id
  FROM page_latest p, range(1, CAST(json_array_length(p.body, '$.results') AS BIGINT) + 1) AS x(i))
SELECT feed, crawl_date, title_id, list_sort(list(DISTINCT page)) AS pages, count(*) AS occurrences
FROM ids WHERE title_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT page) >= 2"""

LIST_RANK_MOVES_SQL = f"""
WITH {_sql.ACCEPTED_PAGES}, {_LATEST_PER_PAGE},
begun AS (SELECT feed, crawl_date, TRY_CAST(body->>'total_pages' AS INTEGER) AS total FROM page_latest WHERE page = 1),
crawls AS (
  SELECT b.feed, b.crawl_date, lag(b.crawl_date) OVER (PARTITION BY b.feed ORDER BY b.crawl_date) AS prev_date,
         b.total IS NOT NULL AND (SELECT count(*) FROM page_latest p WHERE p.feed = b.feed AND p.crawl_date = b.crawl_date
                                  AND p.page BETWEEN 1 AND b.total) >= b.total AS whole
  FROM begun b),
places AS (
  SELECT p.feed, p.crawl_date, TRY_CAST(json_extract(p.body, '$.results[' || (x.i - 1) || ']')->>'id' AS BIGINT) AS title_id,
         p.page, CAST(x.i AS INTEGER) AS pos
  FROM page_latest p, range(1, CAST(json_array_length(p.body, '$.results') AS BIGINT) + 1) AS x(i)),
firsts AS (
  SELECT * FROM places WHERE title_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, crawl_date, title_id ORDER BY page, pos) = 1),
pairs AS (SELECT c.*, p.whole AS prev_whole FROM crawls c JOIN crawls p ON p.feed = c.feed AND p.crawl_date = c.prev_date),
titles AS (
  SELECT DISTINCT c.*, f.title_id FROM pairs c
  JOIN firsts f ON f.feed = c.feed AND f.crawl_date IN (c.crawl_date, c.prev_date))
SELECT t.feed, t.crawl_date, t.prev_date, t.title_id, n.page, n.pos, b.page AS prev_page, b.pos AS prev_pos,
       CASE WHEN b.page IS NULL THEN CASE WHEN t.prev_whole THEN 'entered' ELSE 'unknown' END
            WHEN n.page IS NULL THEN CASE WHEN t.whole THEN 'left' ELSE 'unknown' END
            WHEN (n.page, n.pos) < (b.page, b.pos) THEN 'up' WHEN (n.page, n.pos) > (b.page, b.pos) THEN 'down'
            ELSE 'same' END AS change
FROM titles t LEFT JOIN firsts n ON n.feed = t.feed AND n.crawl_date = t.crawl_date AND n.title_id = t.title_id
LEFT JOIN firsts b ON b.feed = t.feed AND b.crawl_date = t.prev_date AND b.title_id = t.title_id"""

MISSING_MOVIE_DETAILS_SQL = f"""
WITH {_sql.ACCEPTED_ELEMENTS},
listed AS (
  SELECT TRY_CAST(el->>'id' AS BIGINT) AS movie_id, feed, fetched_at FROM elements
  WHERE starts_with(feed, 'discover/movie') OR starts_with(feed, 'movie/'))
SELECT movie_id, count(*) AS listings, count(DISTINCT feed) AS feeds, min(fetched_at) AS first_seen
FROM listed WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movie_docs)
GROUP BY movie_id"""
