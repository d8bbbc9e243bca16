"""Jobs over landed files, the history of entries, title matching and releases of several tables."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from nestlake.plans import history, landed, matching, movies, refresh
from nestlake.sinks.landing import document_json, land_files
from nestlake.sinks.releases import current_release, read_released, switch_to, write_tables
from nestlake.sources.raw import day_folders, doc_schema_of, read_landed_days
from nestlake.sources.responses import is_json_object
from nestlake.sources.tables import movie_docs, seed_lines, series_docs
from tests.conftest import assert_same_rows, data_dir, duck_for

backfill = partial(landed.run_movie_detail_backfill, run_date="2026-12-31")
CASES = {
    "history": (history.run_movie_history, history.MOVIE_HISTORY_SQL),
    "backfill": (lambda spark, folder: backfill(spark, folder).drop("batch_no"), landed.MOVIE_DETAIL_BACKFILL_SQL),
    "refresh": (refresh.run_movie_star_refresh, refresh.MOVIE_STAR_REFRESH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir(scale)), duck_for(data_dir(scale)), sql)


def test_text_behind_a_json_object_is_not_accepted(spark):
    bodies = {'{"results":[]}': True, ' {"results":[]} ': True, "{}": True, '{"results":[]}}garbage': False, "[{}]": False,
              '{"results":[]},"x":{"y":1}': False, "{},{}": False, '{"a":1': False, "": False, None: False, "<html>": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("ok", is_json_object(F.col("body")))
    assert {r.body: r.ok for r in rows.collect()} == bodies


def test_each_movie_has_one_entry_on_every_day(spark):
    """Entries made up for the test: one returns after another, and a null is a value like others."""
    rows = [(1, "A", None, 1), (1, "A", None, 2), (1, "B", None, 3), (1, "A", None, 5), (1, "A", 90, 6), (1, "A", 90, 6), (2, None, 1, 4)]
    docs = spark.createDataFrame(rows, "id bigint, title string, runtime bigint, day int").selectExpr(
        "*", "timestamp'2026-03-01 12:00:00' + make_dt_interval(day) AS landed_at", "'p' AS raw_path", "1 AS vote_count",
        "1.0 AS popularity", "'Released' AS status", "'' AS release_date")
    found = history.movie_history(docs)
    periods = sorted((r.movie_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.title, r.runtime) for r in found.collect())
    assert periods == [(1, 2, 4, "A", None), (1, 4, 6, "B", None), (1, 6, 7, "A", None), (1, 7, None, "A", 90), (2, 5, None, None, 1)]
    assert [(r.movie_id, r.title) for r in history.catalogue_on(found, "2026-03-04").collect()] == [(1, "B")]


def test_names_lose_accents_case_and_extra_space():
    assert matching.plain_name("  É́L  Año\tde\nla Niña! ") == "el ano de la nina!" == matching.plain_name("el año de la nina!")


def test_backfill_numbers_full_batches_and_refines_what_it_landed(spark, tmp_path):
    folder = data_dir("sf0.1")
    from nestlake.sources.tables import list_pages, read_table
    rows = landed.backfill_movie_details(spark, list_pages(spark, folder), movie_docs(spark, folder),
                                         read_table(spark, folder, "movie_details"), str(tmp_path), "2026-12-31")
    sizes = [r["count"] for r in rows.groupBy("batch_no").count().orderBy("batch_no").collect()]
    assert len(sizes) > 1 and set(sizes[:-1]) == {100} and 0 < sizes[-1] <= 100
    assert spark.read.parquet(str(tmp_path / "Trusted/movie_wide")).count() == rows.agg(F.sum("wide_rows")).first()[0]
    missed = spark.read.parquet(str(tmp_path / "Quarantine/MovieDetailMisses"))
    assert missed.count() and missed.join(rows, "movie_id").count() == 0


def test_files_are_picked_by_day_and_keep_every_value(spark, tmp_path):
    docs = series_docs(spark, data_dir("odd"))
    schema = doc_schema_of(docs, drop=("raw_path",))
    listing = land_files(docs, str(tmp_path), F.col("raw_path"), document_json(*schema.names), F.col("id"))
    assert listing.agg(F.sum("documents")).first()[0] == docs.count()
    files = f"{tmp_path}/Raw/Catalog/JSON/Series"
    everything = read_landed_days(spark, files, schema, date(2000, 1, 1), date(2100, 1, 1))
    assert everything.select(*schema.names).exceptAll(docs.select(*schema.names)).count() == 0
    assert everything.count() == docs.count()
    days = sorted({r[0] for r in everything.select("collection_date").distinct().collect()})
    some = read_landed_days(spark, files, schema, days[1], days[2])
    assert {r[0] for r in some.select("collection_date").distinct().collect()} == set(days[1:3])
    assert len(day_folders(spark, files, days[1], days[1])) >= 1
    assert read_landed_days(spark, files, schema, date(1999, 1, 1), date(1999, 1, 2)).count() == 0


def test_a_refreshed_star_equals_one_built_afresh(spark, tmp_path):
    docs = movie_docs(spark, data_dir("odd"))
    months = refresh.landing_months(docs)[:3]
    for month in months:
        assert refresh.refresh_movie_star(spark, refresh.landed_in(docs, month), str(tmp_path), month)
    until = docs.where(F.col("landed_at") < F.lit(months[-1]) + F.expr("interval 1 month"))
    star = read_released(spark, str(tmp_path))
    for name, fresh in movies.star_tables(until).items():
        if name in star:
            assert star[name].exceptAll(fresh).count() == 0 and fresh.exceptAll(star[name]).count() == 0, name
    # A repeated run changes nothing, whichever month it repeats.
    assert not any(refresh.refresh_movie_star(spark, refresh.landed_in(docs, m), str(tmp_path), m) for m in months)
    assert current_release(spark, str(tmp_path)).number == 3


def test_readers_see_whole_releases_only_and_join_them_without_a_shuffle(spark, tmp_path):
    root = str(tmp_path)
    facts, links = (spark.range(100).selectExpr("id AS movie_id", f"id % 7 AS {c}") for c in ("votes", "genre_id"))
    assert read_released(spark, root) == {}
    switch_to(spark, root, "first", write_tables({"fact": facts, "bridge": links}, root, "movie_id"))
    broken = facts.withColumn("votes", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(Exception, match="made to fail"):
        switch_to(spark, root, "second", write_tables({"fact": facts.limit(5), "bridge": broken}, root, "movie_id"))
    tables = read_released(spark, root)
    assert current_release(spark, root).label == "first" and tables["fact"].count() == 100
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables["fact"].join(tables["bridge"], "movie_id")
        assert joined.count() == 100
        joined.write.format("noop").mode("overwrite").save()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
