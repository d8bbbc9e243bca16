"""Series wide table, dimensions and star schema against their SQL restatements."""

from functools import partial

import pytest

from nestlake.plans import series
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "series_wide": (partial(series.run_series_wide, run_date="2026-12-31"), series.SERIES_WIDE_SQL),
    "series_dim_title": (series.run_series_dim_title, series.SERIES_DIM_TITLE_SQL),
    "series_dim_creator": (series.run_series_dim_creator, series.SERIES_DIM_CREATOR_SQL),
    "series_dim_network": (series.run_series_dim_network, series.SERIES_DIM_NETWORK_SQL),
    "series_dim_company": (series.run_series_dim_company, series.SERIES_DIM_COMPANY_SQL),
    "series_dim_country": (series.run_series_dim_country, series.SERIES_DIM_COUNTRY_SQL),
    "series_dim_season": (series.run_series_dim_season, series.SERIES_DIM_SEASON_SQL),
    "series_title_fact": (series.run_series_title_fact, series.SERIES_TITLE_FACT_SQL),
    "series_genre_bridge": (series.run_series_genre_bridge, series.SERIES_GENRE_BRIDGE_SQL),
    "series_creator_bridge": (series.run_series_creator_bridge, series.SERIES_CREATOR_BRIDGE_SQL),
    "series_network_bridge": (series.run_series_network_bridge, series.SERIES_NETWORK_BRIDGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), duck_for(folder), sql)


def test_wide_rows_equal_product_of_sizes(spark):
    """The wide table has exactly the product of the ten array sizes per document."""
    from pyspark.sql import functions as F
    from nestlake.functions.arrays import fanout
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/series_docs.parquet")
    expected = docs.select(F.sum(fanout(series.SERIES_ARRAYS))).first()[0]
    assert series.series_wide(docs).count() == expected
