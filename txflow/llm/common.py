"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.session import job_folder

SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, fixes generated ids, and lets later steps read
    single columns; a lost executor costs a re-read, not a recomputation.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that column ``column`` (text or binary) holds about
    ``max_bytes`` a slice; a longer value gets a slice of its own."""
    start = used = 0
    for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size = size or 0
        if used and used + size > max_bytes:
            yield batch.slice(start, i - start)
            start, used = i, 0
        used += size
    if start < batch.num_rows:
        yield batch.slice(start)


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls in ``fold`` of ``folds``; a null key counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold
