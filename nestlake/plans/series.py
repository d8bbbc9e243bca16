"""Series tables: the Trusted wide table over ten arrays, its Refined dimensions, and
the title-grain star schema.

Ten arrays of two elements make 1,024 rows from one document, so the dimensions never
build the product. Each opens only the arrays it needs, over documents that would
reach the wide table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.functions.arrays import all_non_empty, distinct_ids
from nestlake.functions.dates import iso_year, run_date_columns
from nestlake.operators.flatten import Unnest, unnest
from nestlake.operators.latest import latest_by
from nestlake.plans import sql as _sql
from nestlake.session import stored

# The ten arrays the series wide table opens, in unnesting order.
SERIES_ARRAYS = ("created_by", "episode_run_time", "genres", "languages", "networks", "origin_country",
                 "production_companies", "production_countries", "seasons", "spoken_languages")

SERIES_UNNEST = (
    Unnest("created_by", {"id": "creator_id", "name": "creator_name", "gender": "creator_gender"}),
    Unnest("episode_run_time", {"": "episode_runtime"}),
    Unnest("genres", {"id": "genre_id", "name": "genre_name"}),
    Unnest("languages", {}),
    Unnest("networks", {"id": "network_id", "origin_country": "network_country"}),
    Unnest("origin_country", {"": "origin_country"}),
    Unnest("production_companies", {"id": "company_id", "name": "company_name",
                                    "origin_country": "company_country"}),
    Unnest("production_countries", {"name": "country_name"}),
    Unnest("seasons", {"air_date": "season_air_date", "episode_count": "season_episodes",
                       "season_number": "season_number"}),
    Unnest("spoken_languages", {}),
)

WIDE_COLUMNS = ["series_id", "title", "status", "popularity", "vote_average", "vote_count", "episode_count",
                "season_count", "origin_country", "first_air_date", "last_air_date", "creator_id",
                "creator_name", "creator_gender", "genre_id", "genre_name", "network_id", "network_country",
                "company_id", "company_name", "company_country", "country_name", "season_air_date",
                "season_episodes", "season_number", "episode_runtime"]

LATEST_ORDER = ("landed_at", "raw_path", "vote_count", "popularity")


def series_scalars():
    return [F.col("id").alias("series_id"), F.col("name").alias("title"), "status", "popularity",
            "vote_average", "vote_count", F.col("number_of_episodes").alias("episode_count"),
            F.col("number_of_seasons").alias("season_count"), "first_air_date", "last_air_date"]


def reaches_wide(docs: DataFrame) -> DataFrame:
    return docs.where(all_non_empty(SERIES_ARRAYS))


def _kept(docs: DataFrame, complete: bool) -> DataFrame:
    """Documents that reach the wide table; ``complete`` says they all do already."""
    return docs if complete else reaches_wide(docs)


def series_wide(docs: DataFrame, run_date=None, complete: bool = False) -> DataFrame:
    """One row per document x every element of the ten arrays.

    The language arrays multiply rows but keep no column, so identical rows occur by
    design. Dates stay text.
    """
    wide = unnest(docs, SERIES_UNNEST, keep=series_scalars(), prefilter=not complete)
    wide = wide.select(*WIDE_COLUMNS)
    if run_date is not None:
        wide = wide.withColumns(run_date_columns(run_date))
    return wide


def _spec(path: str) -> Unnest:
    return next(s for s in SERIES_UNNEST if s.path == path)


def dim_title(docs: DataFrame, complete: bool = False) -> DataFrame:
    keep = [F.col("id").alias("series_id"), F.col("name").alias("title"), "status", "popularity",
            "first_air_date", "last_air_date", F.col("number_of_episodes").alias("episode_count"),
            F.col("number_of_seasons").alias("season_count")]
    rows = unnest(_kept(docs, complete), [_spec("genres"), _spec("origin_country"), _spec("episode_run_time")],
                  keep=keep, prefilter=False)
    return rows.select("series_id", "title", "status", "popularity", "first_air_date", "last_air_date",
                       "episode_count", "season_count", "genre_id", "genre_name", "origin_country",
                       "episode_runtime").distinct()


def dim_creator(docs: DataFrame, complete: bool = False) -> DataFrame:
    return unnest(_kept(docs, complete), [_spec("created_by")], keep=[], prefilter=False).distinct()


def dim_network(docs: DataFrame, complete: bool = False) -> DataFrame:
    return unnest(_kept(docs, complete), [_spec("networks")], keep=[], prefilter=False).distinct()


def dim_company(docs: DataFrame, complete: bool = False) -> DataFrame:
    return unnest(_kept(docs, complete), [_spec("production_companies")], keep=[], prefilter=False).distinct()


def dim_country(docs: DataFrame, complete: bool = False) -> DataFrame:
    """Origin country codes paired with production country names of the same document.
    The two arrays are unrelated, so a pair need not describe one country."""
    return unnest(_kept(docs, complete), [_spec("origin_country"), _spec("production_countries")], keep=[],
                  prefilter=False).distinct()


def dim_season(docs: DataFrame, complete: bool = False) -> DataFrame:
    rows = unnest(_kept(docs, complete), [_spec("seasons")], keep=[F.col("id").alias("series_id")], prefilter=False)
    return rows.select("series_id", "season_number", "season_air_date", "season_episodes").distinct()


# Document columns the refine job's tables read.
REFINE_COLUMNS = ["id", "name", "status", "popularity", "vote_average", "vote_count", "number_of_episodes",
                  "number_of_seasons", "first_air_date", "last_air_date", *SERIES_ARRAYS]


def refined_tables(docs: DataFrame, run_date, complete: bool = False) -> dict[str, DataFrame]:
    """Every table the series refine job publishes. ``complete`` says the documents
    were already filtered to those with all ten arrays."""
    return {
        "series_wide": series_wide(docs, run_date, complete=complete),
        "series_dim_title": dim_title(docs, complete),
        "series_dim_creator": dim_creator(docs, complete),
        "series_dim_network": dim_network(docs, complete),
        "series_dim_company": dim_company(docs, complete),
        "series_dim_country": dim_country(docs, complete),
        "series_dim_season": dim_season(docs, complete),
    }


# ---------------------------------------------------------------- title grain

def latest_series(docs: DataFrame, columns: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(["id", "name", *columns]))
    return latest_by(docs, ["id"], list(LATEST_ORDER), cols)


def title_grain(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Per series id its latest document, kept only when all ten arrays are present.
    The completeness test is computed before the shuffle, and only ``columns`` travel."""
    needed = list(dict.fromkeys(["name", *columns, *LATEST_ORDER, "__complete"]))
    flagged = docs.withColumn("__complete", all_non_empty(SERIES_ARRAYS))
    latest = latest_by(flagged, ["id"], list(LATEST_ORDER), ["id", *needed])
    return latest.where(F.col("__complete")).drop("__complete")


FACT_COLUMNS = ["name", "status", "popularity", "vote_average", "vote_count", "number_of_episodes",
                "number_of_seasons", "first_air_date"]


def title_fact(docs: DataFrame) -> DataFrame:
    return title_fact_from(title_grain(docs, FACT_COLUMNS))


def title_fact_from(grain: DataFrame) -> DataFrame:
    return grain.select(F.col("id").alias("series_id"), F.col("name").alias("title"), "status", "popularity",
                        "vote_average", "vote_count", F.col("number_of_episodes").alias("episode_count"),
                        F.col("number_of_seasons").alias("season_count"), "first_air_date",
                        iso_year("first_air_date").alias("first_air_year"))


def _bridge(docs: DataFrame, array: str, name: str) -> DataFrame:
    return _bridge_from(title_grain(docs, [array]), array, name)


def _bridge_from(grain: DataFrame, array: str, name: str) -> DataFrame:
    return grain.select(F.col("id").alias("series_id"), F.explode(distinct_ids(array)).alias(name))


def genre_bridge(docs: DataFrame) -> DataFrame:
    return _bridge(docs, "genres", "genre_id")


def creator_bridge(docs: DataFrame) -> DataFrame:
    return _bridge(docs, "created_by", "creator_id")


def network_bridge(docs: DataFrame) -> DataFrame:
    return _bridge(docs, "networks", "network_id")


def star_tables(docs: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """Series fact and bridges from one grain, stored first with ``materialize``."""
    grain = title_grain(docs, [*FACT_COLUMNS, "genres", "created_by", "networks"])
    if materialize:
        grain = stored(grain, "title-grain")
    return {
        "series_title_fact": title_fact_from(grain),
        "series_genre_bridge": _bridge_from(grain, "genres", "genre_id"),
        "series_creator_bridge": _bridge_from(grain, "created_by", "creator_id"),
        "series_network_bridge": _bridge_from(grain, "networks", "network_id"),
    }


# ---------------------------------------------------------------- entry points

def _docs(spark, folder):
    from nestlake.sources.tables import series_docs
    return series_docs(spark, folder)


def run_series_wide(spark, folder: str, run_date) -> DataFrame:
    return series_wide(_docs(spark, folder), run_date)


def run_series_dim_title(spark, folder: str) -> DataFrame:
    return dim_title(_docs(spark, folder))


def run_series_dim_creator(spark, folder: str) -> DataFrame:
    return dim_creator(_docs(spark, folder))


def run_series_dim_network(spark, folder: str) -> DataFrame:
    return dim_network(_docs(spark, folder))


def run_series_dim_company(spark, folder: str) -> DataFrame:
    return dim_company(_docs(spark, folder))


def run_series_dim_country(spark, folder: str) -> DataFrame:
    return dim_country(_docs(spark, folder))


def run_series_dim_season(spark, folder: str) -> DataFrame:
    return dim_season(_docs(spark, folder))


def run_series_title_fact(spark, folder: str) -> DataFrame:
    return title_fact(_docs(spark, folder))


def run_series_genre_bridge(spark, folder: str) -> DataFrame:
    return genre_bridge(_docs(spark, folder))


def run_series_creator_bridge(spark, folder: str) -> DataFrame:
    return creator_bridge(_docs(spark, folder))


def run_series_network_bridge(spark, folder: str) -> DataFrame:
    return network_bridge(_docs(spark, folder))


# ---------------------------------------------------------------- SQL restatements

_SERIES_FROM = """
FROM series_docs d, unnest(d.created_by) AS cb(e), unnest(d.episode_run_time) AS ert(e),
     unnest(d.genres) AS g(e), unnest(d.languages) AS l(e), unnest(d.networks) AS n(e),
     unnest(d.origin_country) AS oc(e), unnest(d.production_companies) AS pc(e),
     unnest(d.production_countries) AS pk(e), unnest(d.seasons) AS s(e), unnest(d.spoken_languages) AS sl(e)"""

SERIES_WIDE_SQL = f"""
SELECT d.id AS series_id, d.name AS title, d.status, d.popularity, d.vote_average, d.vote_count,
       d.number_of_episodes AS episode_count, d.number_of_seasons AS season_count, oc.e AS origin_country,
       d.first_air_date, d.last_air_date, cb.e.id AS creator_id, cb.e.name AS creator_name,
       cb.e.gender AS creator_gender, g.e.id AS genre_id, g.e.name AS genre_name, n.e.id AS network_id,
       n.e.origin_country AS network_country, pc.e.id AS company_id, pc.e.name AS company_name,
       pc.e.origin_country AS company_country, pk.e.name AS country_name, s.e.air_date AS season_air_date,
       s.e.episode_count AS season_episodes, s.e.season_number AS season_number, ert.e AS episode_runtime,
       2026 AS run_year, 12 AS run_month, 31 AS run_day
{_SERIES_FROM}"""

_KEPT_DOCS = f"(SELECT * FROM series_docs WHERE {_sql.SERIES_ARRAYS_PRESENT})"

SERIES_DIM_TITLE_SQL = f"""
SELECT DISTINCT d.id AS series_id, d.name AS title, d.status, d.popularity, d.first_air_date, d.last_air_date,
       d.number_of_episodes AS episode_count, d.number_of_seasons AS season_count, g.e.id AS genre_id,
       g.e.name AS genre_name, oc.e AS origin_country, ert.e AS episode_runtime
FROM {_KEPT_DOCS} d, unnest(d.genres) AS g(e), unnest(d.origin_country) AS oc(e),
     unnest(d.episode_run_time) AS ert(e)"""

SERIES_DIM_CREATOR_SQL = f"""
SELECT DISTINCT c.e.id AS creator_id, c.e.name AS creator_name, c.e.gender AS creator_gender
FROM {_KEPT_DOCS} d, unnest(d.created_by) AS c(e)"""

SERIES_DIM_NETWORK_SQL = f"""
SELECT DISTINCT n.e.id AS network_id, n.e.origin_country AS network_country
FROM {_KEPT_DOCS} d, unnest(d.networks) AS n(e)"""

SERIES_DIM_COMPANY_SQL = f"""
SELECT DISTINCT p.e.id AS company_id, p.e.name AS company_name, p.e.origin_country AS company_country
FROM {_KEPT_DOCS} d, unnest(d.production_companies) AS p(e)"""

SERIES_DIM_COUNTRY_SQL = f"""
SELECT DISTINCT oc.e AS origin_country, pk.e.name AS country_name
FROM {_KEPT_DOCS} d, unnest(d.origin_country) AS oc(e), unnest(d.production_countries) AS pk(e)"""

SERIES_DIM_SEASON_SQL = f"""
SELECT DISTINCT d.id AS series_id, s.e.season_number AS season_number, s.e.air_date AS season_air_date,
       s.e.episode_count AS season_episodes
FROM {_KEPT_DOCS} d, unnest(d.seasons) AS s(e)"""

SERIES_TITLE_FACT_SQL = f"""
WITH {_sql.SERIES_TITLE_GRAIN}
SELECT id AS series_id, name AS title, status, popularity, vote_average, vote_count,
       number_of_episodes AS episode_count, number_of_seasons AS season_count, first_air_date,
       {_sql.iso_year('first_air_date')} AS first_air_year
FROM kept"""


def _bridge_sql(array: str, name: str) -> str:
    return f"""
WITH {_sql.SERIES_TITLE_GRAIN}
SELECT DISTINCT k.id AS series_id, x.e.id AS {name} FROM kept k, unnest(k.{array}) AS x(e)
WHERE x.e.id IS NOT NULL"""


SERIES_GENRE_BRIDGE_SQL = _bridge_sql("genres", "genre_id")
SERIES_CREATOR_BRIDGE_SQL = _bridge_sql("created_by", "creator_id")
SERIES_NETWORK_BRIDGE_SQL = _bridge_sql("networks", "network_id")
