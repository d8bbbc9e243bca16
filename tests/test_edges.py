"""Inputs at the edges of what the jobs accept, with expected rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nestlake.functions.dates import iso_date, path_date
from nestlake.plans import catalog, crawl, quality
from nestlake.sinks.files import path_label
from nestlake.sources import api, responses
from nestlake.streaming import jobs


def test_text_behind_a_json_object_is_rejected(spark):
    bodies = ['{"results":[{"id":1}],"total_pages":1}', '{"results":[]}garbage', '{"results":', "[1]", "{}", None]
    pages = spark.createDataFrame([(i, "movie/x", 1, 200, dt.datetime(2026, 5, 1), b) for i, b in enumerate(bodies)],
                                  "response_id long, feed string, page int, http_status int, fetched_at timestamp, body string")
    assert [r["response_id"] for r in responses.decode_list_pages(pages).where("accepted").collect()] == [0]
    reasons = {r["response_id"]: r["reason"] for r in crawl.response_rejects(pages).collect()}
    assert reasons == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "no_results", 5: "null_body"}


def test_an_oversized_page_count_leaves_other_crawls_alone(spark):
    rows = [(1, "big", 3_000_000_000), (2, "small", 2)]
    pages = spark.createDataFrame([(i, f, 1, 200, dt.datetime(2026, 5, 1), f'{{"results":[],"total_pages":{n}}}')
                                   for i, f, n in rows],
                                  "response_id long, feed string, page int, http_status int, fetched_at timestamp, body string")
    assert [(r["feed"], r["page"]) for r in crawl.list_page_plan(pages).orderBy("page").collect()] == [("small", 1), ("small", 2)]
    assert {r["feed"]: r["planned"] for r in crawl.feed_crawl_coverage(pages).collect()} == {"big": None, "small": 2}


def test_dates(spark):
    rows = spark.createDataFrame([("2026-05-01", "Raw/x/2026/5/1/l/d.json"), ("2026-05-01\n", "/Raw/x/run_date=2026-05-01/p.txt")],
                                 "day string, path string")
    day = dt.date(2026, 5, 1)
    assert [tuple(r) for r in rows.select(iso_date("day"), path_date("path")).collect()] == [(day, day), (None, day)]


def test_feeds_that_differ_in_punctuation_have_their_own_labels(spark):
    feeds = spark.createDataFrame([("movie/x?l=a-b",), ("movie/x?l=a_b",)], "feed string")
    assert len({r[0] for r in feeds.select(path_label(F.col("feed"))).collect()}) == 2


def test_merge_inserts_updates_and_keeps(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    updates = spark.createDataFrame([("a", 10), ("b", None), (None, 30), ("c", None)], "k string, v int")
    merged = catalog.merge_by_key(current, updates, "k", replaces=F.col("v").isNotNull())
    assert {r["k"]: r["v"] for r in merged.collect()} == {"a": 10, "b": 2, None: 30, "c": None}
    assert merged.count() == 4


def test_an_older_version_does_not_replace_a_newer_one(spark):
    schema = "id long, title string, landed_at int, first_landed int, versions long"
    current = spark.createDataFrame([(1, "new", 9, 4, 2), (2, "old", 1, 1, 1)], schema)
    update = spark.createDataFrame([(1, "late", 3, 3, 1), (2, "newer", 5, 5, 3), (3, "first", 2, 2, 1)], schema)
    got = sorted(map(tuple, quality.merge_versions(current, update, ["landed_at"]).collect()))
    assert got == [(1, "new", 9, 3, 3), (2, "newer", 5, 1, 4), (3, "first", 2, 2, 1)]


def test_each_fetch_returns_its_own_run(spark, tmp_path):
    def fetcher(request):
        return 200, '{"id": 7, "name": "made up"}'

    ids = spark.createDataFrame([(7,)], "id long")
    for _ in range(2):
        assert api.fetch_details(ids, fetcher, str(tmp_path), "tv", "id long, name string", concurrency=1).count() == 1
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_a_batch_that_fails_half_way_loses_nothing(spark, tmp_path):
    table = f"{tmp_path}/current"

    def batch(*rows):
        return spark.createDataFrame([(i, t, 1.0, 1, "p", dt.datetime(2026, 1, d)) for i, t, d in rows],
                                     "id long, title string, popularity double, vote_count long, raw_path string, landed_at timestamp")

    jobs.merge_latest_batch(spark, batch((1, "a", 1), (2, "b", 1)), table, 1)
    broken = batch((1, "a2", 2), (3, "c", 2)).withColumn("title", F.when(F.col("id") == 3, F.raise_error(F.lit("stop")))
                                                         .otherwise(F.col("title")))
    with pytest.raises(Exception, match="stop"):
        jobs.merge_latest_batch(spark, broken, table, 1)
    for _ in range(2):
        jobs.merge_latest_batch(spark, batch((1, "a2", 2), (3, "c", 2)), table, 1)
    got = {r["id"]: r["title"] for r in jobs.read_current(spark, table).collect()}
    assert got == {1: "a2", 2: "b", 3: "c"}
