"""Command line for the lake jobs.

    python -m nestlake refine-movies  --raw <folder> --lake <root> --run-date 2026-12-31
    python -m nestlake refine-series  --raw <folder> --lake <root> --run-date 2026-12-31
    python -m nestlake ingest-lists   --raw <folder> --lake <root>
    python -m nestlake ingest-series  --raw <folder> --lake <root> --run-date 2026-12-31
    python -m nestlake publish-star   --raw <folder> --lake <root>
    python -m nestlake enrich         --raw <folder> --lake <root> [--current <path>]
    python -m nestlake compare-genres --raw <folder>

``--raw`` is the folder holding the Raw tables as ``<name>.parquet``. Under
spark-submit, the master and resources come from the submit command.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from nestlake.plans import analytics, catalog, ingest, movies, series
from nestlake.session import build_session, checkpoint_dir
from nestlake.sources import tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nestlake", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["refine-movies", "refine-series", "ingest-lists", "ingest-series",
                                   "publish-star", "enrich", "compare-genres"])
    p.add_argument("--raw", required=True, help="folder holding the Raw tables")
    p.add_argument("--lake", help="lake root to write to")
    p.add_argument("--run-date", default=dt.date.today().isoformat(), help="run date stamped on Trusted rows")
    p.add_argument("--current", help="current enriched catalogue to merge into")
    p.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    p.add_argument("--shuffle-partitions", type=int, default=None, help="override spark.sql.shuffle.partitions")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions)
    checkpoint_dir(spark)
    if args.job != "compare-genres" and not args.lake:
        raise SystemExit("--lake is required for this job")
    raw, lake = args.raw, (args.lake or "").rstrip("/")
    if args.job == "refine-movies":
        catalog.refine_movies(spark, tables.movie_docs(spark, raw), lake, args.run_date)
    elif args.job == "refine-series":
        catalog.refine_series(spark, tables.series_docs(spark, raw), lake, args.run_date)
    elif args.job == "ingest-lists":
        ingest.ingest_movie_lists(tables.list_pages(spark, raw), lake).count()
    elif args.job == "ingest-series":
        ingest.ingest_series_details(tables.list_pages(spark, raw), tables.seed_lines(spark, raw),
                                     tables.id_lookups(spark, raw), tables.series_docs(spark, raw), lake,
                                     args.run_date).count()
    elif args.job == "publish-star":
        star = {**movies.star_tables(tables.movie_docs(spark, raw), materialize=True),
                **series.star_tables(tables.series_docs(spark, raw), materialize=True)}
        catalog.publish_star(spark, star, f"{lake}/Refined/star")
    elif args.job == "enrich":
        catalog.enrich_into(spark, tables.seed_lines(spark, raw), tables.movie_docs(spark, raw),
                            tables.series_docs(spark, raw), tables.id_lookups(spark, raw), args.current,
                            f"{lake}/Refined/enriched_catalog/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}")
    elif args.job == "compare-genres":
        analytics.run_compare_movie_genres(spark, raw).orderBy("genre_id", "release_year").show(100, False)
        analytics.run_compare_series_genres(spark, raw).orderBy("genre_id", "first_air_year").show(100, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
