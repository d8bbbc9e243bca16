"""Schema drift against a plain walk through every record."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from nestlake.plans import drift
from nestlake.sources.raw import doc_schema_of
from nestlake.sources.tables import list_pages, movie_docs, read_table
from tests.conftest import data_dir


def fits(value, kind):
    if isinstance(kind, StructType):
        return isinstance(value, dict)
    if isinstance(kind, ArrayType):
        return isinstance(value, list) and all(x is None or fits(x, kind.elementType) for x in value)
    if isinstance(kind, StringType):
        return isinstance(value, str)
    if isinstance(kind, BooleanType):
        return isinstance(value, bool)
    whole = isinstance(value, int) and not isinstance(value, bool)
    return whole and -2 ** 63 <= value < 2 ** 63 if isinstance(kind, LongType) else whole or isinstance(value, float)


def walk(record, schema, key, path, counts):
    declared = {f.name: f.dataType for f in schema.fields}
    counts[(*key, path, "parents")] += 1
    for name in {*declared, *record}:
        counts[(*key, path + name, name in declared, path)] += 0
        if name not in record:
            continue
        value, kind = record[name], declared.get(name)
        counts[(*key, path + name, "present")] += 1
        if value is None:
            counts[(*key, path + name, "nulls")] += 1
        elif kind is not None and not fits(value, kind):
            counts[(*key, path + name, "retyped")] += 1
        elif isinstance(kind, StructType):
            walk(value, kind, key, f"{path}{name}.", counts)
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            for x in value:
                if x is not None:
                    walk(x, kind.elementType, key, f"{path}{name}.", counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_a_walk_through_all_records(spark, scale):
    folder = data_dir(scale)
    schema = doc_schema_of(movie_docs(spark, folder))
    counts = Counter()
    for source, table in (("list", list_pages(spark, folder)), ("detail", read_table(spark, folder, "movie_details"))):
        for r in table.where("http_status = 200").collect():
            if source == "list" and not r["feed"].startswith(("discover/movie", "movie/")):
                continue
            try:
                body = json.loads(r["body"] or "")
            except ValueError:
                continue
            if isinstance(body, dict):
                records = body.get("results") if source == "list" else [body]
                day = r["fetched_at"].astimezone(dt.timezone.utc).date() if r["fetched_at"].tzinfo else r["fetched_at"].date()
                for record in records if isinstance(records, list) else []:
                    if isinstance(record, dict):
                        walk(record, schema, (source, day), "", counts)
    wanted = set()
    for key in counts:
        if len(key) == 5:
            source, day, field, declared, path = key
            parents, present, nulls, retyped = (counts[(source, day, path, "parents")], *(
                counts[(source, day, field, what)] for what in ("present", "nulls", "retyped")))
            wanted.add((source, day, field, declared, parents, parents - present, nulls, retyped))
    found = [tuple(r) for r in drift.run_landed_schema_drift(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def made_up_records(spark):
    """Records invented for the tests: repeated, empty, unreadable, with odd names and without a day."""
    texts = ['{"id": 1, "crew": {"cast": [{"name": "a"}, null, {"name": 5}, {}]}}'] * 2 + [
        '{}', None, '{"id": null, "crew": {}, "crew.cast": 3}', '{"id": "x", "crew": [1], "new": {"id": "y"}}',
        '{"id": 2, "crew": {"cast": [{"name": "b"}, 7]}}', '{"id": 3, "crew": {"cast": []}}']
    rows = [("detail", dt.date(2026, 1, 2), t) for t in texts] + [("detail", None, texts[0]), ("list", dt.date(2026, 1, 3), "{}")]
    return spark.createDataFrame(rows, "source string, day date, text string").select(
        "source", "day", F.parse_json("text").alias("record"))


CREW = StructType().add("id", LongType()).add("crew", StructType().add(
    "cast", ArrayType(StructType().add("name", StringType()))))


def test_odd_records_are_counted_by_the_object_that_should_hold_a_field(spark):
    found = {(r.source, r.field, r.declared): (r.parents, r.missing, r.nulls, r.retyped)
             for r in drift.field_drift(made_up_records(spark), CREW).collect()}
    assert found == {
        ("detail", "id", True): (8, 2, 1, 1), ("detail", "crew", True): (8, 2, 0, 1), ("detail", "new", False): (8, 7, 0, 0),
        ("detail", "crew.cast", False): (8, 7, 0, 0), ("detail", "crew.cast", True): (5, 1, 0, 1),
        ("detail", "crew.cast.name", True): (6, 2, 0, 2),
        ("list", "id", True): (1, 1, 0, 0), ("list", "crew", True): (1, 1, 0, 0)}


def test_records_are_read_once(spark, tmp_path, monkeypatch):
    """Everything read before the counts are stored comes from one scan, however many levels are declared."""
    made_up_records(spark).write.parquet(str(tmp_path / "records"))
    plans, store = [], drift.stored

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(drift, "stored", noted)
    drift.field_drift(spark.read.parquet(str(tmp_path / "records")), CREW)
    assert sum(plan.count("FileScan") for plan in plans) == 1, plans
