"""Genre comparisons against SQL, and the approximate queries against exact answers."""

import math

import pytest

from nestlake.plans import analytics
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "compare_movie_genres": (analytics.run_compare_movie_genres, analytics.COMPARE_MOVIE_GENRES_SQL),
    "compare_series_genres": (analytics.run_compare_series_genres, analytics.COMPARE_SERIES_GENRES_SQL),
    "genre_overlap_by_year": (analytics.run_genre_overlap_by_year, analytics.GENRE_OVERLAP_BY_YEAR_SQL),
    "top_cast_by_genre": (analytics.run_top_cast_by_genre, analytics.TOP_CAST_BY_GENRE_SQL),
    "company_genre_share": (analytics.run_company_genre_share, analytics.COMPANY_GENRE_SHARE_SQL),
    "country_genre_counts": (analytics.run_country_genre_counts, analytics.COUNTRY_GENRE_COUNTS_SQL),
    "genre_language_share": (analytics.run_genre_language_share, analytics.GENRE_LANGUAGE_SHARE_SQL),
    "series_season_profile": (analytics.run_series_season_profile, analytics.SERIES_SEASON_PROFILE_SQL),
    "genre_trend_by_landing_month": (analytics.run_genre_trend_by_landing_month, analytics.GENRE_TREND_BY_LANDING_MONTH_SQL),
    "cast_genre_overlap": (analytics.run_cast_genre_overlap, analytics.CAST_GENRE_OVERLAP_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_cast_estimate_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck_for(folder).execute(analytics.CAST_PER_GENRE_EXACT_SQL).fetchall())
    got = {r.genre_id: r.actors for r in analytics.run_approx_cast_per_genre(spark, folder).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_revenue_quantiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    truth = {(g, d): v for g, d, v in duck_for(folder).execute(analytics.REVENUE_BY_GENRE_DECADE_SQL).fetchall()}
    got = analytics.run_approx_revenue_quantiles(spark, folder).collect()
    assert {(r.genre_id, r.decade) for r in got} == set(truth)
    for r in got:
        values = truth[(r.genre_id, r.decade)]
        n = len(values)
        assert r.titles == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r, q, target, ranks)
