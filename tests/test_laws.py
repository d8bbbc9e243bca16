"""Laws the flattening, modelling, ordering and writing operators must keep, checked on
small documents built here, including null and empty arrays, repeated cast members
and repeated rows."""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from nestlake.functions.arrays import fanout
from nestlake.operators.topk import top_k
from nestlake.plans import analytics, movies
from nestlake.sinks.files import write_partitioned

MOVIE_SCHEMA = (
    "id bigint, title string, release_date string, popularity double, revenue bigint, runtime bigint, "
    "vote_average double, vote_count bigint, "
    "genres array<struct<id: bigint, name: string>>, "
    "credits struct<cast: array<struct<id: bigint, credit_id: string, name: string, gender: bigint, "
    "known_for_department: string, popularity: double, character: string, order: bigint>>>, "
    "production_companies array<struct<id: bigint, name: string, origin_country: string>>, "
    "production_countries array<struct<iso_3166_1: string, name: string>>, "
    "raw_path string, landed_at timestamp"
)

# Documents below are made up for the test: small, with null and empty arrays,
# repeated cast members and repeated rows.
genre = st.tuples(st.sampled_from([27, 9648, 18, None]), st.sampled_from(["Terror", "Mistério", None]))
person = st.tuples(st.integers(1, 6), st.just("c"), st.sampled_from(["Ana", "Aná", None]), st.integers(0, 2),
                   st.just("Acting"), st.sampled_from([1.5, 2.5]), st.just("x"), st.integers(0, 3))
company = st.tuples(st.integers(1, 4), st.sampled_from(["A", "B"]), st.sampled_from(["US", ""]))
country = st.tuples(st.sampled_from(["BR", "US", None]), st.sampled_from(["Brasil", "EUA"]))


def maybe(elements):
    return st.one_of(st.none(), st.lists(elements, max_size=3))


doc = st.tuples(
    st.integers(1, 5), st.sampled_from(["T", None]), st.sampled_from(["2020-01-02", "", "TBA", "2021", None]),
    st.sampled_from([1.0, 2.0]), st.sampled_from([0, 10, 5_000_000_000, None]), maybe(genre),
    st.one_of(st.none(), st.tuples(maybe(person))), maybe(company), maybe(country), st.integers(1, 3),
)


def build(spark, rows):
    data = []
    for i, (mid, title, rd, pop, rev, g, cr, pc, pk, day) in enumerate(rows):
        data.append((mid, title, rd, pop, rev, 90, 5.0, 7, g, cr, pc, pk,
                     f"Raw/Catalog/JSON/Movies/2026/1/{day}/H/data_1.json", dt.datetime(2026, 1, day, 9, 0, i)))
    return spark.createDataFrame(data, MOVIE_SCHEMA)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(doc, max_size=6))
def test_wide_rows_equal_summed_fanout(spark, rows):
    docs = build(spark, rows)
    expected = docs.select(F.sum(fanout(movies.MOVIE_ARRAYS))).first()[0] or 0
    assert movies.movie_wide(docs).count() == expected


@SETTINGS
@given(st.lists(doc, max_size=6))
def test_dimensions_equal_distinct_wide_projection(spark, rows):
    docs = build(spark, rows)
    wide = movies.movie_wide(docs)
    pairs = [
        (movies.dim_genre(docs), ["genre_id", "genre_name"]),
        (movies.dim_actor(docs), ["actor_id", "actor_department", "actor_name", "actor_popularity"]),
        (movies.dim_company(docs), ["company_id", "company_name"]),
        (movies.dim_country(docs), ["country_code", "country_name"]),
        (movies.dim_year(docs), ["release_year"]),
        (movies.dim_title(docs), ["movie_id", "title", "popularity", "release_year", "revenue", "runtime",
                                  "vote_average", "vote_count"]),
    ]
    for dim, cols in pairs:
        got = sorted(map(tuple, dim.select(*cols).collect()), key=repr)
        want = sorted(map(tuple, wide.select(*cols).distinct().collect()), key=repr)
        assert got == want, cols


@SETTINGS
@given(st.lists(doc, min_size=1, max_size=6), person)
def test_extra_cast_member_keeps_genre_totals(spark, rows, extra):
    docs = build(spark, rows)
    more = docs.withColumn("credits", F.struct(F.array_union(
        F.coalesce(F.col("credits.cast"), F.array().cast(docs.schema["credits"].dataType["cast"].dataType)),
        F.array(F.struct(*[F.lit(v) for v in extra]).cast(
            docs.schema["credits"].dataType["cast"].dataType.elementType))).alias("cast")))
    # Only movies already kept (all arrays present) may be compared: the new member
    # can make an empty cast non-empty and so admit a new title.
    kept = movies.title_grain(docs, []).select("id")
    before = analytics.compare_movie_genres(docs)
    after = analytics.compare_movie_genres(more.join(kept, "id", "left_semi"))
    key = ["genre_id", "release_year"]
    cols = ["titles", "revenue", "votes"]
    assert sorted(map(tuple, before.select(*key, *cols).collect()), key=repr) == \
        sorted(map(tuple, after.select(*key, *cols).collect()), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.integers(0, 5)), max_size=60),
       st.integers(1, 4), st.integers(1, 8))
def test_bucketed_top_k_equals_plain_ranking(spark, rows, k, buckets):
    df = spark.createDataFrame(rows, "g int, a int, n int").dropDuplicates(["g", "a"])
    got = sorted(map(tuple, top_k(df, ["g"], [F.col("n").desc(), F.col("a").asc()], k, "a", buckets)
                     .select("g", "rank", "a", "n").collect()))
    w = Window.partitionBy("g").orderBy(F.col("n").desc(), F.col("a").asc())
    want = sorted(map(tuple, df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                      .select("g", "rank", "a", "n").collect()))
    assert got == want


def test_hand_made_movie_fans_out_to_twelve_rows(spark):
    cast = [(i, f"c{i}", "P", 1, "Acting", 1.0, "x", i) for i in range(3)]
    rows = [(1, "T", "2020-05-01", 1.0, 100, 90, 5.0, 7, [(27, "Terror"), (9648, "Mistério")], (cast,),
             [(1, "A", "US"), (2, "B", "US")], [("BR", "Brasil")], "Raw/x/2026/1/2/H/d.json",
             dt.datetime(2026, 1, 2))]
    docs = spark.createDataFrame(rows, MOVIE_SCHEMA)
    assert movies.movie_wide(docs).count() == 12
    no_companies = docs.withColumn("production_companies", F.array().cast(docs.schema["production_companies"].dataType))
    assert movies.movie_wide(no_companies).count() == 0
    assert movies.movie_wide(no_companies, outer=True).count() == 6
    assert movies.movie_wide(docs.withColumn("credits", F.lit(None).cast(docs.schema["credits"].dataType))).count() == 0
    # Revenue is counted once per genre, not once per wide row.
    totals = {r.genre_id: r.revenue for r in analytics.compare_movie_genres(docs).collect()}
    assert totals == {27: 100, 9648: 100}


def test_bad_release_dates_give_null_year(spark):
    from nestlake.functions.dates import iso_year
    df = spark.createDataFrame([("",), ("x",), (None,), ("2021",), ("2021-02-30",), ("2021-02-03",)], "d string")
    assert [r.y for r in df.select(iso_year("d").alias("y")).collect()] == [None, None, None, None, None, 2021]


def test_dynamic_overwrite_keeps_other_dates(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="nestlake-overwrite-"), "t")
    one = spark.createDataFrame([(1, 30), (2, 30)], "v int, run_day int")
    two = spark.createDataFrame([(3, 31)], "v int, run_day int")
    write_partitioned(one, path, ["run_day"])
    write_partitioned(two, path, ["run_day"])
    write_partitioned(one, path, ["run_day"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, 30), (2, 30), (3, 31)]
    write_partitioned(two, path, ["run_day"], mode="static")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(3, 31)]
