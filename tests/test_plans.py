"""Plan shapes the design depends on at scale: partial aggregation for latest rows,
pruned scans, pushed filters, one decode per list body, and no single-task ordering
over the data."""

import re

from nestlake.operators.latest import latest_by
from nestlake.plans import analytics, crawl
from nestlake.sources.tables import list_pages
from tests.conftest import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_row_combines_on_the_map_side(spark):
    # One key holds a third of the rows, made up for the test.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(6)
    out = latest_by(df, ["k"], ["v"], ["v"])
    plan = executed(out)
    assert "partial_max" in plan
    assert {r.k: r.v for r in out.collect()}[0] == 297


def test_flagship_scan_reads_only_needed_columns(spark):
    df = analytics.run_compare_movie_genres(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line][0]
    for unused in ("overview", "tagline", "homepage", "spoken_languages", "belongs_to_collection", "imdb_id"):
        assert unused not in schema, unused


def test_status_filter_reaches_the_parquet_reader(spark):
    df = crawl.page_results_flat(list_pages(spark, data_dir("sf0.01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(http_status,200)" in plan


def test_list_bodies_are_decoded_once(spark):
    pages = list_pages(spark, data_dir("sf0.01"))
    for df in (crawl.page_results_flat(pages), crawl.feed_ids_skip_failures(pages), crawl.list_page_plan(pages),
               crawl.feed_crawl_coverage(pages)):
        plan = executed(df)
        scans = len(re.findall(r"FileScan parquet \[[^\]]*body", plan))
        parses = len(re.findall(r"from_json\(StructField\((b|page|results),", plan))
        assert scans == 1 and parses == 1, (scans, parses)


def test_title_grain_does_not_ship_cast_lists_for_genre_counts(spark):
    df = analytics.run_compare_movie_genres(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    aggregate = [line for line in plan.splitlines() if "Aggregate [id" in line][0]
    assert "credits" not in aggregate and "genres" in aggregate

