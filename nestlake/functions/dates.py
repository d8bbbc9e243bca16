"""Date handling that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A release or air date is valid only in this exact shape, checked before parsing.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Collection day folders inside a raw path: .../<year>/<month>/<day>/<label>/<file>.
PATH_DATE_PATTERN = r"/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/"

# Day partitions that the landing jobs write: .../<column>=<yyyy-MM-dd>/...
PARTITION_DATE_PATTERN = r"/[a-z_]+=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def iso_date(col: Column | str) -> Column:
    """The date of a ``yyyy-MM-dd`` string, or null for empty, partial or impossible dates.

    A plain cast would accept ``2020`` as 2020-01-01. ANSI ``year('')`` would raise.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def iso_year(col: Column | str) -> Column:
    """Year of a valid ``yyyy-MM-dd`` string as int, else null."""
    return F.year(iso_date(col))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp. It counts whole days since the epoch, so the
    session time zone plays no part."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def path_date(path: Column | str) -> Column:
    """Collection date from the ``y/m/d`` folders of a raw path, zero-padded or not, or
    from its day partition."""
    c = F.col(path) if isinstance(path, str) else path
    y = F.regexp_extract(c, PATH_DATE_PATTERN, 1)
    m = F.regexp_extract(c, PATH_DATE_PATTERN, 2)
    d = F.regexp_extract(c, PATH_DATE_PATTERN, 3)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    partition = F.regexp_extract(c, PARTITION_DATE_PATTERN, 1)
    return F.when(y != "", text.try_cast("date")).when(partition != "", partition.try_cast("date"))


def run_date_columns(run_date) -> dict[str, Column]:
    """Partition columns stamping rows with the run's year, month and day.

    ``run_date`` is a ``datetime.date`` or a ``yyyy-MM-dd`` string. Catalyst folds the
    literals into constants.
    """
    d = F.lit(str(run_date)).cast("date")
    return {
        "run_year": F.year(d),
        "run_month": F.month(d),
        "run_day": F.dayofmonth(d),
    }
