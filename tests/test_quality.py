"""Document checks, fan-out, latest versions and inventories against SQL restatements."""

import pytest

from nestlake.plans import quality
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "movie_docs_validate": (quality.run_movie_docs_validate, quality.MOVIE_DOCS_VALIDATE_SQL),
    "series_docs_validate": (quality.run_series_docs_validate, quality.SERIES_DOCS_VALIDATE_SQL),
    "genre_filter_docs": (quality.run_genre_filter_docs, quality.GENRE_FILTER_DOCS_SQL),
    "doc_fanout": (quality.run_doc_fanout, quality.DOC_FANOUT_SQL),
    "movie_latest_docs": (quality.run_movie_latest_docs, quality.MOVIE_LATEST_DOCS_SQL),
    "series_latest_docs": (quality.run_series_latest_docs, quality.SERIES_LATEST_DOCS_SQL),
    "movie_metric_changes": (quality.run_movie_metric_changes, quality.MOVIE_METRIC_CHANGES_SQL),
    "raw_file_inventory": (quality.run_raw_file_inventory, quality.RAW_FILE_INVENTORY_SQL),
    "raw_snapshot_day": (quality.run_raw_snapshot_day, quality.RAW_SNAPSHOT_DAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_genre_filter_all_mode(spark):
    """'all' keeps only documents holding every requested genre id."""
    from nestlake.plans.quality import genre_filter_docs
    # Documents made up for the test.
    docs = spark.createDataFrame(
        [(1, "a", [(27, "x"), (9648, "y")]), (2, "b", [(27, "x")]), (3, "c", None), (4, "d", [])],
        "id bigint, raw_path string, genres array<struct<id: bigint, name: string>>")
    assert {r.id for r in genre_filter_docs(docs, mode="all").collect()} == {1}
    assert {r.id for r in genre_filter_docs(docs, mode="any").collect()} == {1, 2}
