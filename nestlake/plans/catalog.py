"""Publishing: the refine jobs that write Trusted and Refined tables, catalog
registration, SQL views, idempotent reruns, and keyed merges into the enriched seed
catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.latest import latest_by
from nestlake.plans import movies, seeds, series
from nestlake.plans import sql as _sql
from nestlake.session import fresh_folder, lake_root, stored
from nestlake.sinks.files import publish, write_partitioned, write_table
from nestlake.sources.tables import id_lookups, movie_docs, seed_lines, series_docs

RUN_PARTITIONS = ["run_year", "run_month", "run_day"]


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Register Parquet files as an external catalog table, replacing an older entry.

    A partitioned table reads as empty until its partitions are discovered, so they
    are recovered right after registration.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)


# ---------------------------------------------------------------- refine jobs

def stage_complete_docs(spark: SparkSession, docs: DataFrame, path: str, columns: list[str],
                        complete_filter) -> DataFrame:
    """Write the documents that reach the wide table, with only ``columns``, to a
    staging Parquet table at ``path`` and read it back.

    Every published table then reads this once-filtered copy with column pruning,
    instead of each re-reading all nested arrays of the raw documents to test them.
    It also cuts the lineage, so a lost executor recomputes from the staged files.
    """
    complete_filter(docs).select(*columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refine_movies(spark: SparkSession, docs: DataFrame, root: str, run_date, register: bool = True) -> dict[str, str]:
    """Raw movie documents to the Trusted wide table (partitioned by run date, only
    that date replaced) and the Refined dimensions and fact. Returns the written paths."""
    kept = stage_complete_docs(spark, docs, f"{root}/_staging/movie_docs", movies.REFINE_COLUMNS, movies.reaches_wide)
    tables = movies.refined_tables(kept, run_date, complete=True)
    paths = publish({"movie_wide": tables.pop("movie_wide")}, f"{root}/Trusted", {"movie_wide": RUN_PARTITIONS})
    paths.update(publish(tables, f"{root}/Refined"))
    if register:
        for name, path in paths.items():
            register_table(spark, name, path, partitioned=(name == "movie_wide"))
    return paths


def refine_series(spark: SparkSession, docs: DataFrame, root: str, run_date, register: bool = True) -> dict[str, str]:
    """Raw series documents to the Trusted wide table (replaced whole) and the
    Refined dimensions. Returns the written paths."""
    kept = stage_complete_docs(spark, docs, f"{root}/_staging/series_docs", series.REFINE_COLUMNS, series.reaches_wide)
    tables = series.refined_tables(kept, run_date, complete=True)
    paths = publish({"series_wide": tables.pop("series_wide")}, f"{root}/Trusted")
    paths.update(publish(tables, f"{root}/Refined"))
    if register:
        for name, path in paths.items():
            register_table(spark, name, path)
    return paths


def run_movie_refine(spark, folder: str, run_date) -> DataFrame:
    root = fresh_folder(lake_root(spark), "movie-refine")
    paths = refine_movies(spark, movie_docs(spark, folder), root, run_date)
    return spark.read.parquet(paths["movie_wide"]).select(*movies.WIDE_COLUMNS, *RUN_PARTITIONS)


def run_series_refine(spark, folder: str, run_date) -> DataFrame:
    root = fresh_folder(lake_root(spark), "series-refine")
    paths = refine_series(spark, series_docs(spark, folder), root, run_date)
    return spark.read.parquet(paths["series_wide"])


# ---------------------------------------------------------------- catalog

TRUSTED_SUBSET = ["movie_id", "genre_id", "actor_id", "credit_id", "company_id", "country_code"]


def write_trusted_movies(docs: DataFrame, path: str, run_date, columns: list[str] | None = None) -> None:
    wide = movies.movie_wide(docs, run_date)
    if columns is not None:
        wide = wide.select(*columns, *RUN_PARTITIONS)
    write_partitioned(wide, path, RUN_PARTITIONS)


def register_trusted_movies(spark, folder: str, run_dates, table: str = "trusted_movie_wide") -> DataFrame:
    """Write the wide table for each run date, register the folder as a table, and
    count rows per partition through the catalog."""
    path = fresh_folder(lake_root(spark), "trusted-movie-wide")
    docs = movie_docs(spark, folder)
    for run_date in run_dates:
        write_trusted_movies(docs, path, run_date)
    register_table(spark, table, path, partitioned=True)
    return spark.table(table).groupBy(*RUN_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


def trusted_rerun(spark, folder: str, run_dates) -> DataFrame:
    """Write the wide table once per entry of ``run_dates``, in order, and read it back.
    A repeated date replaces only its own partition."""
    path = fresh_folder(lake_root(spark), "trusted-rerun")
    docs = movie_docs(spark, folder)
    for run_date in run_dates:
        write_trusted_movies(docs, path, run_date, TRUSTED_SUBSET)
    return spark.read.parquet(path).select(*TRUSTED_SUBSET, *RUN_PARTITIONS)


def movie_genre_view(spark, folder: str, view: str = "movie_genre_view") -> DataFrame:
    """Publish the title fact and the named genre bridge as catalog tables, define a
    view joining them, and query it."""
    root = fresh_folder(lake_root(spark), "movie-star")
    docs = movie_docs(spark, folder)
    grain = stored(movies.title_grain(docs, [*movies.FACT_COLUMNS, "genres"]), "title-grain")
    paths = publish({"movie_title_fact": movies.title_fact_from(grain),
                     "movie_genre_names": movies.genre_names_bridge_from(grain)}, root)
    for name, path in paths.items():
        register_table(spark, name, path)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT f.movie_id, b.genre_id, b.genre_name, f.title, f.release_year, f.revenue, f.vote_average,
               f.vote_count
        FROM movie_title_fact f JOIN movie_genre_names b ON b.movie_id = f.movie_id""")
    return spark.table(view)


def publish_star(spark, tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write star-schema tables under ``root`` and register each in the catalog."""
    paths = publish(tables, root)
    for name, path in paths.items():
        register_table(spark, name, path)
    return paths


def run_movie_title_fact(spark, folder: str) -> DataFrame:
    """Publish the movie star schema (fact, bridges, keyed dimensions) and read the fact back."""
    publish_star(spark, movies.star_tables(movie_docs(spark, folder), materialize=True),
                 fresh_folder(lake_root(spark), "movie-star"))
    return spark.table("movie_title_fact")


def run_series_title_fact(spark, folder: str) -> DataFrame:
    """Publish the series star schema and read the fact back."""
    publish_star(spark, series.star_tables(series_docs(spark, folder), materialize=True),
                 fresh_folder(lake_root(spark), "series-star"))
    return spark.table("series_title_fact")


# ---------------------------------------------------------------- enrichment

def seed_base(lines: DataFrame) -> DataFrame:
    """Distinct seed ids with the title and start year of their first good line."""
    good = seeds.good_lines(lines)
    return latest_by(good.withColumn("neg_line", -F.col("line_no")), ["id"], ["neg_line"],
                     ["title", "start_year"]).select(F.col("id").alias("external_id"),
                                                     F.col("title").alias("seed_title"), "start_year")


def api_matches(movie: DataFrame, tv: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per external id, the current API record it matches: a movie whose documents
    carry that imdb id, else the series its latest successful lookup points to."""
    latest_movie = latest_by(movie, ["id"], ["landed_at", "raw_path", "vote_count", "popularity", "title"], ["title", "popularity", "vote_count"])
    imdb = movie.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")).select(
        F.col("imdb_id").alias("external_id"), "id").distinct()
    movie_hits = imdb.join(latest_movie, "id", "inner").select(
        "external_id", F.lit("movie").alias("matched_kind"), F.lit(0).alias("kind_rank"),
        F.col("id").alias("api_id"), F.col("title").alias("api_title"), F.col("popularity").alias("api_popularity"),
        F.col("vote_count").alias("api_vote_count"))
    latest_tv = latest_by(tv, ["id"], ["landed_at", "raw_path", "vote_count", "popularity", "name"], ["name", "popularity", "vote_count"])
    resolved = seeds.resolve_external_ids(lookups).where(F.col("series_id").isNotNull())
    tv_hits = resolved.join(latest_tv, resolved["series_id"] == latest_tv["id"], "inner").select(
        "external_id", F.lit("series").alias("matched_kind"), F.lit(1).alias("kind_rank"),
        F.col("id").alias("api_id"), F.col("name").alias("api_title"), F.col("popularity").alias("api_popularity"),
        F.col("vote_count").alias("api_vote_count"))
    both = movie_hits.unionByName(tv_hits).withColumn("neg_rank", -F.col("kind_rank")).withColumn(
        "neg_id", -F.col("api_id"))
    return latest_by(both, ["external_id"], ["neg_rank", "neg_id"],
                     ["matched_kind", "api_id", "api_title", "api_popularity", "api_vote_count"])


ENRICHED_COLUMNS = ["external_id", "matched_kind", "api_id", "title", "seed_title", "api_popularity",
                    "api_vote_count"]


def enrich_catalog(lines: DataFrame, movie: DataFrame, tv: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per seed id, with its title updated from the API where it is known."""
    base = seed_base(lines)
    matched = base.join(api_matches(movie, tv, lookups), "external_id", "left")
    title = F.when(F.col("matched_kind").isNotNull() & F.col("api_title").isNotNull(), F.col("api_title")).otherwise(
        F.col("seed_title"))
    return matched.select("external_id", "matched_kind", "api_id", title.alias("title"), "seed_title",
                          "api_popularity", "api_vote_count")


def merge_by_key(current: DataFrame | None, updates: DataFrame, key: str,
                 replaces: Column | None = None) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``. New keys are inserted, and keys
    present in both take the update's row where ``replaces``, a condition on the update,
    holds (everywhere by default). Null keys match each other. This is one full outer
    join, co-partitioned on the key."""
    if current is None:
        return updates
    cols = updates.columns
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in cols], F.lit(True).alias("__u"),
                       (F.lit(True) if replaces is None else replaces).alias("__replaces"))
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in cols], F.lit(True).alias("__c"))
    joined = c.join(u, c[f"c_{key}"].eqNullSafe(u[f"u_{key}"]), "full_outer")
    taken = F.col("__u") & (F.col("__replaces") | F.col("__c").isNull())
    return joined.select(*[F.when(taken, F.col(f"u_{x}")).otherwise(F.col(f"c_{x}")).alias(x) for x in cols])


def enrich_into(spark, lines: DataFrame, movie: DataFrame, tv: DataFrame, lookups: DataFrame,
                current_path: str | None, target_path: str) -> DataFrame:
    """Merge this run's enrichment into the current catalogue and write the result
    as a new table version at ``target_path``."""
    current = spark.read.parquet(current_path) if current_path else None
    merged = merge_by_key(current, enrich_catalog(lines, movie, tv, lookups), "external_id",
                          replaces=F.col("matched_kind").isNotNull())
    write_table(merged, target_path)
    return spark.read.parquet(target_path)


def seed_catalogue(lines: DataFrame) -> DataFrame:
    """The catalogue before any API data: every seed id with its own title."""
    base = seed_base(lines)
    return base.select("external_id", F.lit(None).cast("string").alias("matched_kind"),
                       F.lit(None).cast("bigint").alias("api_id"), F.col("seed_title").alias("title"), "seed_title",
                       F.lit(None).cast("double").alias("api_popularity"),
                       F.lit(None).cast("bigint").alias("api_vote_count"))


def run_catalog_enrich(spark, folder: str) -> DataFrame:
    """Start the enriched catalogue from the seed file (version 1), then merge this
    run's API matches into it by external id (version 2): matched ids are updated and
    new ids inserted."""
    root = fresh_folder(lake_root(spark), "enriched-catalog")
    lines = seed_lines(spark, folder)
    write_table(seed_catalogue(lines), f"{root}/v1")
    return enrich_into(spark, lines, movie_docs(spark, folder), series_docs(spark, folder),
                       id_lookups(spark, folder), f"{root}/v1", f"{root}/v2").select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- relational copies

def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a relational table with ``df``. Each partition writes over its own
    connection, so size the partitions to what the database accepts."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_jdbc_ranges(spark, url: str, table: str, column: str, lower: int, upper: int, partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Read a relational table in ``partitions`` parallel range queries over ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def movie_title_fact_roundtrip(spark, docs: DataFrame, url: str, table: str, partitions: int = 8,
                               properties: dict | None = None) -> DataFrame:
    """Copy the movie title fact to a database table and read it back in id ranges."""
    fact = movies.title_fact(docs).select("movie_id", "title", "release_year", "revenue", "vote_count")
    write_jdbc(fact, url, table, properties)
    bounds = fact.agg(F.min("movie_id").alias("lo"), F.max("movie_id").alias("hi")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    return read_jdbc_ranges(spark, url, table, "movie_id", lo, hi + 1, partitions, properties)


# ---------------------------------------------------------------- SQL restatements

CATALOG_REGISTER_SQL = """
WITH w AS (
  SELECT count(*) AS n FROM movie_docs d, unnest(d.genres), unnest(d.credits."cast"), unnest(d.production_companies),
         unnest(d.production_countries))
SELECT 2026 AS run_year, 12 AS run_month, x.run_day, n AS rows FROM w, (VALUES (30), (31)) AS x(run_day)
WHERE n > 0"""

TRUSTED_RERUN_IDEMPOTENT_SQL = """
SELECT d.id AS movie_id, g.e.id AS genre_id, c.e.id AS actor_id, c.e.credit_id, p.e.id AS company_id,
       k.e.iso_3166_1 AS country_code, 2026 AS run_year, 12 AS run_month, x.run_day
FROM movie_docs d, unnest(d.genres) AS g(e), unnest(d.credits."cast") AS c(e), unnest(d.production_companies) AS p(e),
     unnest(d.production_countries) AS k(e), (VALUES (30), (31)) AS x(run_day)"""

MOVIE_GENRE_VIEW_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
pairs AS (
  SELECT k.id AS movie_id, g.e.id AS genre_id, g.e.name AS name, g.i AS pos
  FROM kept k, (SELECT unnest(k.genres) AS e, generate_subscripts(k.genres, 1) AS i) AS g
  WHERE g.e.id IS NOT NULL),
named AS (SELECT movie_id, genre_id, arg_min(name, pos) AS genre_name FROM pairs GROUP BY 1, 2)
SELECT k.id AS movie_id, n.genre_id, n.genre_name, k.title, {_sql.iso_year('k.release_date')} AS release_year,
       k.revenue, k.vote_average, k.vote_count
FROM kept k JOIN named n ON n.movie_id = k.id"""

CATALOG_ENRICH_SQL = f"""
WITH {seeds.SEED_FIELDS},
base AS (SELECT id AS external_id, arg_min(title, line_no) AS seed_title FROM seed_good GROUP BY id),
latest_movie AS (
  SELECT * FROM movie_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC, title DESC NULLS LAST,
                                                 popularity DESC NULLS LAST, vote_count DESC NULLS LAST) = 1),
movie_hit AS (
  SELECT i.external_id, 'movie' AS matched_kind, 0 AS r, m.id AS api_id, m.title AS api_title,
         m.popularity AS api_popularity, m.vote_count AS api_vote_count
  FROM (SELECT DISTINCT imdb_id AS external_id, id FROM movie_docs WHERE imdb_id IS NOT NULL AND imdb_id <> '') i
  JOIN latest_movie m ON m.id = i.id),
{seeds._RESOLVED},
latest_tv AS (
  SELECT * FROM series_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC, name DESC NULLS LAST,
                                                 popularity DESC NULLS LAST, vote_count DESC NULLS LAST) = 1),
tv_hit AS (
  SELECT h.external_id, 'series' AS matched_kind, 1 AS r, s.id AS api_id, s.name AS api_title,
         s.popularity AS api_popularity, s.vote_count AS api_vote_count
  FROM hits h JOIN latest_tv s ON s.id = h.series_id),
best AS (
  SELECT * FROM (SELECT * FROM movie_hit UNION ALL SELECT * FROM tv_hit)
  QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY r ASC, api_id ASC) = 1)
SELECT b.external_id, m.matched_kind, m.api_id,
       CASE WHEN m.matched_kind IS NOT NULL AND m.api_title IS NOT NULL THEN m.api_title ELSE b.seed_title END AS title,
       b.seed_title, m.api_popularity, m.api_vote_count
FROM base b LEFT JOIN best m USING (external_id)"""
