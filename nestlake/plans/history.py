"""The history of catalogue entries: what the catalogue said about a movie, and on which days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlake.functions.dates import utc_date
from nestlake.operators.latest import latest_by
from nestlake.plans.movies import LATEST_ORDER
from nestlake.sources.tables import movie_docs

# What a catalogue entry says. A change in any of these starts a new period.
ENTRY = ("title", "status", "release_date", "runtime")


def movie_history(docs: DataFrame) -> DataFrame:
    """One row per movie and period in which its entry stayed the same.

    A day's entry is that of the latest document landed on it. Days that follow each other with
    equal entries, nulls included, are one period, from ``valid_from`` up to but without
    ``valid_to``. The current period has no end. The days of a movie are few, as all documents
    of a day are reduced to one before they are put in order.
    """
    dated = docs.withColumn("day", utc_date("landed_at"))
    daily = latest_by(dated, ["id", "day"], list(LATEST_ORDER), list(ENTRY))
    by_day = Window.partitionBy("id").orderBy("day")
    entry = F.struct(*ENTRY)
    changed = daily.withColumn("before", F.lag(entry).over(by_day)).where(~entry.eqNullSafe(F.col("before")))
    return changed.select(F.col("id").alias("movie_id"), F.col("day").alias("valid_from"),
                          F.lead("day").over(by_day).alias("valid_to"), *ENTRY)


def catalogue_on(history: DataFrame, day) -> DataFrame:
    """The catalogue as it stood on one day: each movie known by then, with its entry of that day."""
    day = F.lit(str(day)).cast("date")
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def run_movie_history(spark, folder: str) -> DataFrame:
    return movie_history(movie_docs(spark, folder))


MOVIE_HISTORY_SQL = """
WITH daily AS (
  SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM movie_docs
  QUALIFY row_number() OVER (
    PARTITION BY id, day ORDER BY landed_at DESC, raw_path DESC, vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
      title DESC NULLS LAST, status DESC NULLS LAST, release_date DESC NULLS LAST, runtime DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(day) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w OR status IS DISTINCT FROM lag(status) OVER w
         OR release_date IS DISTINCT FROM lag(release_date) OVER w OR runtime IS DISTINCT FROM lag(runtime) OVER w AS changed
  FROM daily WINDOW w AS (PARTITION BY id ORDER BY day))
SELECT id AS movie_id, day AS valid_from, lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to, title, status,
       release_date, runtime
FROM marked WHERE changed"""
