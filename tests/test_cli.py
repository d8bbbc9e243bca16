"""The command line runs the refine and publish jobs end to end."""

import os

from nestlake.__main__ import main
from tests.conftest import data_dir


def test_refine_and_publish_from_the_command_line(spark, tmp_path):
    raw = data_dir("sf0.001")
    lake = str(tmp_path / "lake")
    assert main(["refine-movies", "--raw", raw, "--lake", lake, "--run-date", "2026-12-31"]) == 0
    assert main(["publish-star", "--raw", raw, "--lake", lake]) == 0
    wide = spark.read.parquet(os.path.join(lake, "Trusted", "movie_wide"))
    assert wide.select("run_year", "run_month", "run_day").distinct().collect()[0] == (2026, 12, 31)
    assert spark.table("movie_title_fact").count() == spark.read.parquet(
        os.path.join(lake, "Refined", "star", "movie_title_fact")).count()
