"""Movie wide table, dimensions, fact and star schema against their SQL restatements."""

from functools import partial

import pytest

from nestlake.plans import movies
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "movie_wide": (partial(movies.run_movie_wide, run_date="2026-12-31"), movies.MOVIE_WIDE_SQL),
    "movie_wide_outer": (movies.run_movie_wide_outer, movies.MOVIE_WIDE_OUTER_SQL),
    "movie_dim_title": (movies.run_movie_dim_title, movies.MOVIE_DIM_TITLE_SQL),
    "movie_dim_genre": (movies.run_movie_dim_genre, movies.MOVIE_DIM_GENRE_SQL),
    "movie_dim_actor": (movies.run_movie_dim_actor, movies.MOVIE_DIM_ACTOR_SQL),
    "movie_dim_company": (movies.run_movie_dim_company, movies.MOVIE_DIM_COMPANY_SQL),
    "movie_dim_country": (movies.run_movie_dim_country, movies.MOVIE_DIM_COUNTRY_SQL),
    "movie_dim_year": (movies.run_movie_dim_year, movies.MOVIE_DIM_YEAR_SQL),
    "movie_fact": (movies.run_movie_fact, movies.MOVIE_FACT_SQL),
    "movie_title_fact": (movies.run_movie_title_fact, movies.MOVIE_TITLE_FACT_SQL),
    "movie_genre_bridge": (movies.run_movie_genre_bridge, movies.MOVIE_GENRE_BRIDGE_SQL),
    "movie_company_bridge": (movies.run_movie_company_bridge, movies.MOVIE_COMPANY_BRIDGE_SQL),
    "movie_country_bridge": (movies.run_movie_country_bridge, movies.MOVIE_COUNTRY_BRIDGE_SQL),
    "movie_cast_bridge": (movies.run_movie_cast_bridge, movies.MOVIE_CAST_BRIDGE_SQL),
    "actor_dim": (movies.run_actor_dim, movies.ACTOR_DIM_SQL),
    "company_dim": (movies.run_company_dim, movies.COMPANY_DIM_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)
