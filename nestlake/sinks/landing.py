"""Landing documents in the Raw zone as JSON array files with names of their own.

Spark names the files it writes itself, but the Raw zone's layout says where a batch lies:
``<entity>/<year>/<month>/<day>/<label>/data_<n>.json``. So tasks write these files
through the storage's own client. A file appears under its name once it is complete, and a
retried task writes the same file again.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def document_json(*fields: str | Column) -> Column:
    """A document as JSON text: null fields are kept, and times keep their microseconds."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "timestampFormat": MICROSECONDS})


def batch_path(entity: str, run_date, label: str, batch_no: Column) -> Column:
    """Path of a numbered batch below the lake's root, under the folders of its day."""
    year, month, day = str(run_date).split("-")
    return F.concat(F.lit(f"Raw/Catalog/JSON/{entity}/{year}/{month}/{day}/{label}/data_"), batch_no.cast("string"),
                    F.lit(".json"))


def land_files(documents: DataFrame, root: str, path: Column, document: Column, order: Column) -> DataFrame:
    """Write each ``path``'s documents, in ``order``, as one JSON array file below ``root``.

    A file holds one batch, so what is gathered for it is small. Returns ``path`` and the
    number of ``documents`` of every file, from a table beside the files. Files of other paths
    stay as they are.
    """
    items = F.array_sort(F.collect_list(F.struct(order.alias("at"), document.alias("text"))))
    files = documents.groupBy(path.alias("path")).agg(items.alias("items")).select(
        "path", F.size("items").alias("documents"),
        F.concat(F.lit("["), F.array_join(F.col("items.text"), ",\n"), F.lit("]")).alias("text"))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))
        for batch in batches:
            for name, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist()):
                folder, file = os.path.split(f"{base}/{name}")
                store.create_dir(folder, recursive=True)
                unfinished = f"{folder}/.{file}.{uuid.uuid4().hex}"  # readers skip names with a leading dot
                with store.open_output_stream(unfinished) as out:
                    out.write(text.encode())
                store.move(unfinished, f"{folder}/{file}")
            yield batch.select(["path", "documents"])

    listing = f"{root.rstrip('/')}/_landed/{uuid.uuid4().hex}"
    files.mapInArrow(put, "path string, documents int").write.parquet(listing)
    return documents.sparkSession.read.parquet(listing)
