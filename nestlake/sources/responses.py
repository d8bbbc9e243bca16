"""Decoding archived API responses.

A list response is accepted when its status is 200 and its body is a JSON object
holding a ``results`` array. Anything else goes to quarantine with a reason. The
envelope keeps each result as raw JSON text, so fields this code does not know
survive. Elements are decoded only by the plans that need their fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.dates import utc_date

# Envelope of a paged list response. Results stay raw JSON text until needed.
LIST_ENVELOPE = "page: bigint, total_pages: bigint, total_results: bigint, results: array<string>"

# Fields of one list result. Movie and TV results share one schema, and a field the
# other kind lacks reads as null.
LIST_RESULT = ("adult boolean, genre_ids array<bigint>, id bigint, original_language string, "
               "original_title string, overview string, popularity double, release_date string, "
               "title string, video boolean, vote_average double, vote_count bigint, "
               "first_air_date string, name string, origin_country array<string>, original_name string")

# Envelope of a find-by-external-id response. Only the TV hits are decoded.
LOOKUP_ENVELOPE = ("tv_results: array<struct<id: bigint, name: string, first_air_date: string, "
                   "popularity: double>>")


def decode_object(body: Column, fields: str) -> Column:
    """Decode a text that is one JSON object. The parser stops behind the first object it
    finds, so the text must also be the only element of an array. Text behind the object,
    more objects or more fields then make the result null."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(alone, F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), f"b {fields}")["b"])


def is_json_object(body: Column) -> Column:
    """True when the text is one valid JSON object. Null, empty, truncated or
    non-object text, or text with anything behind the object, gives false."""
    return decode_object(body, "map<string, string>").isNotNull()


def decode_list_pages(pages: DataFrame) -> DataFrame:
    """Add ``crawl_date`` (UTC day of fetch), the decoded envelope fields ``total_pages``
    and ``results`` (raw element texts), ``accepted`` and ``is_object``.

    ``from_json`` yields a non-null ``results`` only for a JSON object holding a
    ``results`` array, so acceptance needs one parse. ``is_object`` takes a second
    parse, and Catalyst prunes it away unless a plan asks why a response was rejected.
    """
    env = decode_object(F.col("body"), f"struct<{LIST_ENVELOPE}>")
    decoded = pages.select("*", env.alias("__env"))
    return decoded.select(
        *[c for c in pages.columns],
        utc_date("fetched_at").alias("crawl_date"),
        F.col("__env.total_pages").alias("total_pages"),
        F.col("__env.results").alias("results"),
        is_json_object(F.col("body")).alias("is_object"),
    ).withColumn("accepted", (F.col("http_status") == 200) & F.col("results").isNotNull())


def reject_reason(http_status: Column, body: Column, is_object: Column, results: Column) -> Column:
    """Why a response cannot be used, first match wins. Null when it is accepted."""
    return (F.when(http_status != 200, http_status.cast("string"))
            .when(body.isNull() | (body == ""), F.lit("null_body"))
            .when(~is_object, F.lit("bad_json"))
            .when(results.isNull(), F.lit("no_results")))


def status_ok_pages(pages: DataFrame) -> DataFrame:
    """Status-200 responses, decoded once. ``results`` is null for a body that is not
    accepted, so exploding it yields that response's elements, or nothing, without a
    separate acceptance filter that would parse the body a second time."""
    return decode_list_pages(pages.where(F.col("http_status") == 200))


def latest_accepted(pages: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per ``keys``, the latest accepted attempt (by fetch time, then response id).

    Acceptance is the first ordering component, and it is tested after the aggregate,
    so each body is parsed once. Keys with no accepted attempt give no row."""
    from nestlake.operators.latest import latest_by
    ok = status_ok_pages(pages)
    latest = latest_by(ok, keys, ["accepted", "fetched_at", "response_id"], [*columns, "accepted"])
    return latest.where(F.col("accepted")).drop("accepted")


def explode_results(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``results`` with its 0-based ``__pos`` and raw ``__raw``.

    A plain ``posexplode`` makes Catalyst infer ``results IS NOT NULL`` and push that
    filter below the decode, which would parse every body a second time. The outer
    form infers nothing. Its null-position rows, from responses without results, are
    dropped above the generator, where the filter cannot move down.
    """
    rows = df.select(*keep, F.posexplode_outer("results").alias("__pos", "__raw"))
    return rows.where(F.col("__pos").isNotNull())


def result_elements(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per result element, with 1-based ``pos`` and the decoded element ``r``."""
    rows = explode_results(decoded, keep)
    return rows.select(*keep, (F.col("__pos") + 1).cast("int").alias("pos"),
                       F.from_json("__raw", LIST_RESULT).alias("r"))


def result_ids(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per result element with just its ``id``. Only the id is decoded."""
    rows = explode_results(decoded, keep)
    return rows.select(*keep, (F.col("__pos") + 1).cast("int").alias("pos"),
                       F.from_json("__raw", "id bigint").getField("id").alias("title_id"))
