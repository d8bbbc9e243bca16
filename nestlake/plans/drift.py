"""How the fields of fetched records differ from what the refine jobs declare.

A declared schema reads a field that is gone or has another type as null, without a word. So
the records are also read without a schema, as variants, and compared with the declared one
field by field.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructType

from nestlake.functions.dates import utc_date
from nestlake.plans import crawl
from nestlake.session import stored
from nestlake.sources.raw import doc_schema_of
from nestlake.sources.responses import is_json_object
from nestlake.sources.tables import list_pages, movie_docs, read_table


def json_records(answers: DataFrame) -> DataFrame:
    """``day`` and the whole ``body`` of every answer with status 200 and one JSON object."""
    ok = answers.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    return ok.select(utc_date("fetched_at").alias("day"), F.try_parse_json("body").alias("record"))


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT<")


def elements(value: Column) -> Column:
    """The elements of a variant that is a list."""
    return F.try_variant_get(value, "$", "array<variant>")


def fits(value: Column, kind: DataType) -> Column:
    """Whether a value that is not null has the declared type."""
    found = F.schema_of_variant(value)
    if isinstance(kind, StructType):
        return found.startswith("OBJECT<")
    if isinstance(kind, ArrayType):
        return found.startswith("ARRAY<") & F.forall(
            elements(value), lambda x: F.is_variant_null(x) | fits(x, kind.elementType))
    if isinstance(kind, StringType):
        return found == "STRING"
    if isinstance(kind, BooleanType):
        return found == "BOOLEAN"
    if isinstance(kind, LongType):
        return found == "BIGINT"
    return found.isin("BIGINT", "DOUBLE", "FLOAT") | found.startswith("DECIMAL")


def levels(schema: StructType, path: str = "") -> Iterator[tuple[str, StructType]]:
    """Every declared object: the path before its fields' names, and its fields."""
    yield path, schema
    for field in schema.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, ArrayType) else field.dataType
        if isinstance(inner, StructType):
            yield from levels(inner, f"{path}{field.name}.")


def objects_at(objects: Column, schema: StructType, path: str = "") -> Iterator[Column]:
    """For every declared level, its path and the list of a record's objects there. Values that do
    not fit are not looked into."""
    yield F.struct(F.lit(path).alias("path"), objects.alias("objects"))
    for field in schema.fields:
        kind, below = field.dataType, f"{path}{field.name}."
        values = F.transform(objects, lambda x: F.try_variant_get(x, f"$['{field.name}']", "variant"))
        if isinstance(kind, StructType):
            yield from objects_at(F.filter(values, is_object), kind, below)
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            lists = F.transform(F.filter(values, lambda x: fits(x, kind)), elements)
            yield from objects_at(F.filter(F.flatten(lists), lambda x: ~F.is_variant_null(x)), kind.elementType, below)


def misfits(path: Column, key: Column, value: Column, schema: StructType) -> Column:
    """Whether the value of a declared field has another type than declared."""
    checks = []
    for at, declared in levels(schema):
        for kind in dict.fromkeys(f.dataType for f in declared.fields):
            names = [f.name for f in declared.fields if f.dataType == kind]
            checks.append(F.when((path == at) & key.isin(names), ~fits(value, kind)))
    return F.coalesce(*checks, F.lit(False))


def field_drift(records: DataFrame, schema: StructType) -> DataFrame:
    """Per ``source``, ``day`` and field, declared or found: how many objects should hold it, and
    in how many it is ``missing``, null or of another type.

    The records are read once: each is taken apart into its objects and these into fields, which
    are counted per task before they are shuffled.
    """
    # The outer form keeps Catalyst from testing the list first, which would build it twice.
    parts = records.select("source", "day", F.explode_outer(F.array(*objects_at(F.array("record"), schema))).alias("level"))
    objects = parts.select("source", "day", "level.path", F.explode("level.objects").alias("record"))
    fields = objects.lateralJoin(records.sparkSession.tvf.variant_explode_outer(F.col("record").outer()))
    empty = F.is_variant_null("value")
    wrong = misfits(F.col("path"), F.col("key"), F.col("value"), schema)
    # An object has one row at position 0, or one without a position if it has no fields.
    counts = stored(fields.groupBy("source", "day", "path", "key").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("objects"), F.count(F.lit(1)).alias("present"),
        F.count_if(empty).alias("nulls"), F.count_if(~empty & wrong).alias("retyped")), "field-counts")

    names = [(path, f"{path}{field.name}") for path, declared in levels(schema) for field in declared.fields]
    known = records.sparkSession.createDataFrame(names, "path string, field string").withColumn("declared", F.lit(True))
    parents = counts.groupBy("source", "day", "path").agg(F.sum("objects").alias("parents"))
    seen = counts.where(F.col("key").isNotNull()).withColumn("field", F.concat("path", "key")).drop("key", "objects")
    expected = parents.join(known, "path").select("source", "day", "path", "field", "declared")
    both = expected.join(seen, ["source", "day", "path", "field"], "full").join(parents, ["source", "day", "path"])
    count = {c: F.coalesce(c, F.lit(0)) for c in ("present", "nulls", "retyped")}
    return both.select("source", "day", "field", F.coalesce("declared", F.lit(False)).alias("declared"), "parents",
                       (F.col("parents") - count["present"]).alias("missing"), count["nulls"].alias("nulls"),
                       count["retyped"].alias("retyped"))


def landed_schema_drift(pages: DataFrame, details: DataFrame, schema: StructType) -> DataFrame:
    """Drift of the records in movie list pages and of the movie detail documents."""
    lists = json_records(pages.where(crawl.movie_feed())).select(
        F.lit("list").alias("source"), "day", F.explode(F.try_variant_get("record", "$.results", "array<variant>")).alias("record"))
    single = json_records(details).select(F.lit("detail").alias("source"), "day", "record")
    return field_drift(lists.where(is_object(F.col("record"))).unionByName(single), schema)


def run_landed_schema_drift(spark, folder: str) -> DataFrame:
    return landed_schema_drift(list_pages(spark, folder), read_table(spark, folder, "movie_details"),
                               doc_schema_of(movie_docs(spark, folder)))
