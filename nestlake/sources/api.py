"""Fetching from the catalogue API as a Spark stage.

Requests are rows. Each partition sends its requests in turn through a fetch
function, so the partition count bounds how many requests run at once. Responses
come back as rows shaped like the archive tables (``list_pages``, ``id_lookups``)
and are written to the archive at once. Later stages read the archive, so a
repeated action or a retried task never sends the requests a second time.
Credentials are added inside the fetch function, so they never reach a column, a
plan or the archive.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.sources import responses

RESPONSE_SCHEMA = "request string, http_status int, fetched_at timestamp, body string"

Fetcher = Callable[[str], tuple[int, str | None]]


class HttpFetcher:
    """GET ``base_url + request``, with a bearer token read from ``token_env`` on the worker.

    Network errors become status 0 with the error text as the body, so a failed
    request is archived like any other.
    """

    def __init__(self, base_url: str, token_env: str | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/") + "/"
        self.token_env = token_env
        self.timeout = timeout

    def __call__(self, request: str) -> tuple[int, str | None]:
        req = urllib.request.Request(self.base_url + request.lstrip("/"))
        token = os.environ.get(self.token_env) if self.token_env else None
        if token:
            req.add_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 0, str(err)


def fetch(requests: DataFrame, fetcher: Fetcher, request_col: str = "request",
          concurrency: int | None = None) -> DataFrame:
    """One response row per request row: ``request, http_status, fetched_at, body``
    plus the request table's other columns.

    ``concurrency`` is the number of partitions sending requests at once. It should
    match what the API allows.
    """
    others = [c for c in requests.columns if c != request_col]
    keyed = requests.select(F.col(request_col).alias("request"), *others)
    if concurrency:
        keyed = keyed.repartition(concurrency)
    schema = StructType([*StructType.fromDDL(RESPONSE_SCHEMA).fields,
                         *[f for f in keyed.schema.fields if f.name != "request"]])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, stamps, bodies = [], [], []
            for request in batch["request"]:
                status, body = fetcher(request)
                statuses.append(status)
                stamps.append(pd.Timestamp.now(tz="UTC"))
                bodies.append(body)
            out = pd.DataFrame({"request": batch["request"], "http_status": statuses,
                                "fetched_at": pd.to_datetime(stamps, utc=True), "body": bodies})
            for c in others:
                out[c] = batch[c].values
            yield out

    return keyed.mapInPandas(send, schema)


def archive(responses_df: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once, as a run of their own in the archive, and return that
    run. Every later stage reads this, never the fetch plan or another run's responses."""
    run = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    responses_df.write.option("compression", "zstd").parquet(run)
    return responses_df.sparkSession.read.parquet(run)


def page_request(feed: F.Column, page: F.Column) -> F.Column:
    """Request text of one page of a list feed: ``<feed>&page=<n>`` or ``<feed>?page=<n>``."""
    sep = F.when(feed.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.concat(feed, sep, F.lit("page="), page.cast("string"))


def crawl_in_waves(crawls: DataFrame, send: Callable[[DataFrame], DataFrame], archive_path: str, width: int = 16,
                   tries: int = 3) -> tuple[DataFrame, DataFrame]:
    """Crawl list feeds from page 1 to the last, ``width`` pages of every crawl at a time.

    ``crawls`` has one row per crawl. ``send`` turns requests (the crawl's columns, ``page`` and
    ``attempt``) into answers with ``http_status``, ``fetched_at`` and ``body``. A refused page
    is asked for again, ``tries`` times at most. Once a page stays refused, its crawl sends
    nothing beyond the wave under way.

    Returns every answer, read from the archive, and one row per page up to the one that ended
    the crawl: ``requests`` sent, ``http_status`` of the last answer, ``accepted``, ``records``
    and ``total_pages``.
    """
    keys = crawls.columns
    answers, outcomes = [], []

    def ask(pages: DataFrame) -> DataFrame:
        """Ask for pages until they are accepted. Returns those that stay refused."""
        for attempt in range(1, tries + 1):
            answers.append(archive(send(pages.withColumn("attempt", F.lit(attempt))), archive_path))
            decoded = responses.decode_list_pages(answers[-1].select(
                F.struct(*keys).alias("crawl"), "page", "http_status", "fetched_at", "body"))
            found = archive(decoded.select(
                "crawl.*", "page", F.lit(attempt).alias("requests"), "http_status", "accepted",
                F.when(F.col("accepted"), F.size("results")).otherwise(0).alias("records"),
                F.col("total_pages").try_cast("int").alias("total_pages")), f"{archive_path.rstrip('/')}-outcomes")
            outcomes.append(found if attempt == tries else found.where("accepted"))
            pages = found.where(~F.col("accepted")).select(*keys, "page")
            if pages.isEmpty():
                break
        return pages

    def so_far() -> DataFrame:
        return reduce(DataFrame.unionByName, outcomes)

    ask(crawls.withColumn("page", F.lit(1)))
    live = so_far().where("accepted").select(*keys, F.coalesce("total_pages", F.lit(1)).alias("last"))
    fetched = 1
    while True:
        # The crawls still under way are stored after each wave, so that a wave costs no more than its own pages.
        live = archive(live.where(F.col("last") > fetched), f"{archive_path.rstrip('/')}-live")
        if live.isEmpty():
            break
        until = F.least(F.lit(fetched + width), F.col("last"))
        refused = ask(live.select(*keys, F.explode(F.sequence(F.lit(fetched + 1), until)).alias("page")))
        live = live.join(refused, keys, "left_anti")
        fetched += width
    ends = so_far().where(~F.col("accepted")).groupBy(*keys).agg(F.min("page").alias("end"))
    pages = so_far().join(ends, keys, "left").where(F.col("end").isNull() | (F.col("page") <= F.col("end"))).drop("end")
    return reduce(DataFrame.unionByName, answers), pages


def crawl_feeds(feeds: DataFrame, fetcher: Fetcher, archive_path: str, concurrency: int = 8, width: int = 16,
                tries: int = 3) -> DataFrame:
    """Crawl every feed in ``feeds`` (column ``feed``) in waves. Returns this run's responses in
    the ``list_pages`` shape, which the crawl and ingest plans read."""
    def send(requests: DataFrame) -> DataFrame:
        return fetch(requests.withColumn("request", page_request(F.col("feed"), F.col("page"))), fetcher,
                     concurrency=concurrency)

    answers, _ = crawl_in_waves(feeds.select("feed").distinct(), send, archive_path, width, tries)
    return answers.select(F.xxhash64("request", "fetched_at").alias("response_id"), "feed",
                          F.col("page").cast("int").alias("page"), "http_status", "fetched_at", "body")


def lookup_external_ids(ids: DataFrame, fetcher: Fetcher, archive_path: str, source: str = "imdb_id",
                        concurrency: int = 8) -> DataFrame:
    """Find each distinct ``external_id`` once. Returns the archive in the
    ``id_lookups`` shape."""
    requests = ids.select("external_id").distinct().withColumn(
        "request", F.concat(F.lit("find/"), F.col("external_id"), F.lit(f"?external_source={source}")))
    got = archive(fetch(requests, fetcher, concurrency=concurrency), archive_path)
    return got.select(F.xxhash64("request", "fetched_at").alias("lookup_id"), "external_id", "http_status",
                      "fetched_at", "body")


def fetch_details(ids: DataFrame, fetcher: Fetcher, archive_path: str, entity: str, doc_schema: str,
                  concurrency: int = 8) -> DataFrame:
    """Fetch the detail document of each distinct id once, then join the documents
    back to every id occurrence. Ids whose fetch failed are dropped. Returns the
    id rows with the decoded ``doc``."""
    distinct = ids.select("id").distinct().withColumn("request", F.concat(F.lit(f"{entity}/"), F.col("id").cast("string")))
    got = archive(fetch(distinct, fetcher, concurrency=concurrency), archive_path)
    docs = got.where(F.col("http_status") == 200).select("id", F.from_json("body", doc_schema).alias("doc"))
    return ids.join(docs.where(F.col("doc").isNotNull()), "id", "inner")
