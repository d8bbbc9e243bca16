"""Decoding archived find-by-external-id responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.sources.responses import LOOKUP_ENVELOPE, decode_object, is_json_object


def decode_lookups(lookups: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``tv_results`` (null when the body is not a JSON object
    or has no such array)."""
    env = decode_object(F.col("body"), f"struct<{LOOKUP_ENVELOPE}>")
    obj = is_json_object(F.col("body"))
    return lookups.select("*", obj.alias("is_object"), F.when(obj, env["tv_results"]).alias("tv_results"))
