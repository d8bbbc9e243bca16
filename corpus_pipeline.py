"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder) and returns a table that is written as Parquet and
read again as the next stage's documents. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm import lines, mixing, pieces, quality, simhash
from nestlake.llm.common import col, staged
from nestlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has, and correct the length column."""
    cut = lines.drop_repeated_units(docs)
    return cut.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else col(c)
                        for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that the sources meet their target weights."""
    return mixing.mix(docs).select(*[col(c) for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids, with the text that they decode to."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated lines", drop_repeated_lines),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
