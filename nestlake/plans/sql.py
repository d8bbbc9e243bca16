"""Building blocks for the DuckDB SQL that independently restates what each query
returns. The tests run it over the same Parquet tables and compare results."""

from __future__ import annotations


def iso_year(c: str) -> str:
    """Year of a valid yyyy-MM-dd text date, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(year(try_strptime({c}, '%Y-%m-%d')) AS INTEGER) END")


def path_date(c: str) -> str:
    """Collection date from the y/m/d folders of a raw path."""
    pat = "'/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/'"
    return (f"make_date(CAST(regexp_extract({c}, {pat}, 1) AS INTEGER), "
            f"CAST(regexp_extract({c}, {pat}, 2) AS INTEGER), CAST(regexp_extract({c}, {pat}, 3) AS INTEGER))")


def utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


MOVIE_ARRAYS_PRESENT = ("len(genres) > 0 AND len(credits.\"cast\") > 0 AND len(production_companies) > 0 "
                        "AND len(production_countries) > 0")

# Latest document per movie id, then kept only when all four arrays are present.
MOVIE_TITLE_GRAIN = f"""
latest AS (
  SELECT * FROM movie_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC,
                                                 vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
                                                 title DESC NULLS LAST) = 1),
kept AS (SELECT * FROM latest WHERE {MOVIE_ARRAYS_PRESENT})"""

SERIES_ARRAYS = ("created_by", "episode_run_time", "genres", "languages", "networks", "origin_country",
                 "production_companies", "production_countries", "seasons", "spoken_languages")

SERIES_ARRAYS_PRESENT = " AND ".join(f"len({a}) > 0" for a in SERIES_ARRAYS)

SERIES_TITLE_GRAIN = f"""
latest AS (
  SELECT * FROM series_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC,
                                                 vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
                                                 name DESC NULLS LAST) = 1),
kept AS (SELECT * FROM latest WHERE {SERIES_ARRAYS_PRESENT})"""

# A body that is a JSON object, and one whose results member is an array. DuckDB does
# not short-circuit AND, so the checks are guarded by CASE.
IS_OBJECT = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
HAS_RESULTS = ("coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
               "THEN json_type(body, '$.results') = 'ARRAY' END, false)")

# Accepted list responses: status 200 and a JSON object body holding a results array.
ACCEPTED_PAGES = f"""
accepted AS (
  SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS crawl_date
  FROM list_pages
  WHERE http_status = 200 AND {IS_OBJECT} AND {HAS_RESULTS})"""

# One row per result element of every accepted response, with 1-based pos and its JSON.
ACCEPTED_ELEMENTS = f"""
{ACCEPTED_PAGES},
elements AS (
  SELECT a.*, CAST(x.i AS INTEGER) AS pos, json_extract(a.body, '$.results[' || (x.i - 1) || ']') AS el
  FROM accepted a, range(1, CAST(json_array_length(a.body, '$.results') AS BIGINT) + 1) AS x(i))"""

# The latest accepted attempt of each (feed, crawl_date, page).
LATEST_PER_PAGE = """
page_latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY feed, crawl_date, page ORDER BY fetched_at DESC, response_id DESC) = 1)"""

# Latest series document per id.
LATEST_SERIES = """
latest_series AS (
  SELECT * FROM series_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC, vote_count DESC NULLS LAST,
                                                 popularity DESC NULLS LAST, name DESC NULLS LAST) = 1)"""
