"""Crawl bookkeeping over list responses against SQL restatements."""

import pytest

from nestlake.plans import crawl
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "response_rejects": (crawl.run_response_rejects, crawl.RESPONSE_REJECTS_SQL),
    "page_results_flat": (crawl.run_page_results_flat, crawl.PAGE_RESULTS_FLAT_SQL),
    "list_page_plan": (crawl.run_list_page_plan, crawl.LIST_PAGE_PLAN_SQL),
    "feed_crawl_coverage": (crawl.run_feed_crawl_coverage, crawl.FEED_CRAWL_COVERAGE_SQL),
    "feed_ids_skip_failures": (crawl.run_feed_ids_skip_failures, crawl.FEED_IDS_SKIP_FAILURES_SQL),
    "top_rated_summary": (crawl.run_top_rated_summary, crawl.TOP_RATED_SUMMARY_SQL),
    "duplicate_titles_in_crawl": (crawl.run_duplicate_titles_in_crawl, crawl.DUPLICATE_TITLES_IN_CRAWL_SQL),
    "list_rank_moves": (crawl.run_list_rank_moves, crawl.LIST_RANK_MOVES_SQL),
    "missing_movie_details": (crawl.run_missing_movie_details, crawl.MISSING_MOVIE_DETAILS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)
