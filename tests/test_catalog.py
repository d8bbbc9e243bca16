"""Refine jobs, catalog registration, views, reruns and enrichment."""

from functools import partial

import pytest

from nestlake.plans import catalog, movies, series
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "catalog_register": (partial(catalog.register_trusted_movies, run_dates=("2026-12-30", "2026-12-31")),
                         catalog.CATALOG_REGISTER_SQL),
    "trusted_rerun_idempotent": (partial(catalog.trusted_rerun, run_dates=("2026-12-30", "2026-12-31", "2026-12-30")),
                                 catalog.TRUSTED_RERUN_IDEMPOTENT_SQL),
    "movie_genre_view": (catalog.movie_genre_view, catalog.MOVIE_GENRE_VIEW_SQL),
    "catalog_enrich": (catalog.run_catalog_enrich, catalog.CATALOG_ENRICH_SQL),
    "movie_refine": (partial(catalog.run_movie_refine, run_date="2026-12-31"), movies.MOVIE_WIDE_SQL),
    "series_refine": (partial(catalog.run_series_refine, run_date="2026-12-31"), series.SERIES_WIDE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_refine_publishes_every_table(spark):
    """The movie refine job registers the wide table, six dimensions and the fact."""
    catalog.run_movie_refine(spark, data_dir("sf0.01"), "2026-12-31").count()
    names = {t.name for t in spark.catalog.listTables()}
    for t in ("movie_wide", "movie_dim_title", "movie_dim_genre", "movie_dim_actor", "movie_dim_company",
              "movie_dim_country", "movie_dim_year", "movie_fact"):
        assert t in names
    assert spark.table("movie_fact").count() == spark.table("movie_wide").count()


def test_merge_by_key_inserts_and_updates(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upd = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    got = {r.k: r.v for r in catalog.merge_by_key(cur, upd, "k").collect()}
    assert got == {"a": 1, "b": 20, "c": 30}
