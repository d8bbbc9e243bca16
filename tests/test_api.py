"""The fetch stage against a stub API: a pure function of the request, so no server
is involved. The catalogue it serves is made up for the test."""

import json
import tempfile
from nestlake.sources import api


def stub_api(request: str):
    """Made-up catalogue: feed 'discover/movie?x=1' has 5 pages of 20 titles, and page 3
    fails with 500; 'discover/movie?x=2' reports 0 pages. Lookups hit when the id ends in 1."""
    if request.startswith("find/"):
        ext = request.split("/")[1].split("?")[0]
        hits = [{"id": int(ext[2:]) * 10}] if ext.endswith("1") else []
        return 200, json.dumps({"movie_results": [], "tv_results": hits})
    if request.startswith("tv/"):
        tv_id = int(request.split("/")[1])
        return (404, "{}") if tv_id % 20 == 0 else (200, json.dumps({"id": tv_id, "name": f"S{tv_id}"}))
    feed, page = request.rsplit("page=", 1)
    page = int(page)
    if "x=2" in feed:
        return 200, json.dumps({"page": 1, "results": [], "total_pages": 0})
    if page == 3:
        return 500, "<html>error</html>"
    results = [{"id": (page - 1) * 20 + i, "title": f"M{(page - 1) * 20 + i}"} for i in range(20)]
    return 200, json.dumps({"page": page, "results": results, "total_pages": 5})


def test_a_refused_page_ends_the_requests_of_its_crawl(spark):
    """Page 3 stays refused, so nothing is asked for beyond the wave that held it."""
    feeds = spark.createDataFrame([("discover/movie?x=1",)], "feed string")
    pages = api.crawl_feeds(feeds, stub_api, tempfile.mkdtemp(prefix="nestlake-archive-"), width=2, tries=2)
    assert sorted(r.page for r in pages.collect()) == [1, 2, 3, 3]


def test_lookups_and_details_fetch_each_key_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counting(request):
        calls.add(1)
        return stub_api(request)

    ids = spark.createDataFrame([("tt1",), ("tt1",), ("tt2",), ("tt11",)], "external_id string")
    lookups = api.lookup_external_ids(ids, counting, tempfile.mkdtemp(prefix="nestlake-lookups-"))
    assert lookups.count() == 3 and calls.value == 3
    tv_ids = spark.createDataFrame([(10,), (10,), (20,), (30,)], "id bigint")
    docs = api.fetch_details(tv_ids, stub_api, tempfile.mkdtemp(prefix="nestlake-details-"), "tv",
                             "id bigint, name string")
    assert sorted((r.id, r.doc["name"]) for r in docs.collect()) == [(10, "S10"), (10, "S10"), (30, "S30")]
