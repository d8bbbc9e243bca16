"""What the corpus operators share: row identity, staging and checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.session import checkpoint_dir, fresh_folder

BROADCAST_ROWS = 100_000


def col(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` whose names a result does not claim for itself."""
    taken = {n.lower() for n in names}
    return [col(c) for c in df.columns if c.lower() not in taken]


def carrying(docs: DataFrame, uses: list[str], results: tuple[str, ...], work: Callable[[DataFrame], DataFrame],
             **given: Column) -> DataFrame:
    """``work`` done on the columns that it ``uses``, with all others put aside in one struct.

    No name of another column can then clash with one inside ``work``. The others come back
    in their places, except those with the name of a result. ``given`` adds columns for ``work``
    alone.
    """
    claimed = {n.lower() for n in (*uses, *results)}
    others = [c for c in docs.columns if c.lower() not in claimed]
    packed = F.struct(*map(col, others)) if others else F.lit(True)
    done = work(docs.select(packed.alias("others"), *map(col, uses), *(c.alias(n) for n, c in given.items())))
    made = [c for c in done.columns if c not in ("others", *given)]
    return done.select(*[F.col("others").getField(c).alias(c) if c in others else col(c) for c in docs.columns
                         if c in others or c in made], *[col(c) for c in made if c not in docs.columns])


def row_key(id_col: str, text_col: str) -> Column:
    """Identity of a document: its id and a hash of its text, nulls included.

    Rows that repeat both are one document, and joins on the key treat them alike.
    """
    return F.struct(col(id_col).alias("id"), F.xxhash64(col(text_col)).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and a plan that uses
    the rows twice does not compute them twice. A staged aggregate also joins through an
    exchange of its own, and only then can adaptive execution split a hot key.
    """
    path = fresh_folder(checkpoint_dir(df.sparkSession), label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, label: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Stage a join side and mark it for broadcast only when its counted rows allow it.

    A larger side joins by shuffle, where adaptive execution splits skewed keys.
    """
    kept = staged(df, label)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
