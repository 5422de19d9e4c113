"""Tables of vectors cut into packs, so that many queries meet many vectors in one matrix product.

A pack is one row that holds a bounded number of vectors.  Packs of queries and
packs of vectors meet in an equality join on the pack number: neither side is
gathered in one task or broadcast, and memory depends on the pack size alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACK_ROWS = 8192
QUERY_ROWS = 512


def finite(vector: Column) -> Column:
    """Whether a vector has components and each is a finite number."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def same_length(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is as long as most; no distance or product joins vectors of other lengths."""
    usual = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(vector) == (usual["length"] if usual else 0))


def pack_of(key: Column, rows: int, pack_rows: int, seed: int = 0) -> Column:
    """One of so many packs that each gets about ``pack_rows`` of ``rows`` rows, evenly by hash."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(-(-max(rows, 1) // pack_rows))).cast("int")


def packed(rows: DataFrame, name: str, *by: str) -> DataFrame:
    """One row per pack: the columns ``by`` and the other columns as an array of structs ``name``."""
    return rows.groupBy(*by).agg(F.collect_list(F.struct(*[c for c in rows.columns if c not in by])).alias(name))


def column(pack: pa.ListScalar, name: str) -> np.ndarray:
    return pack.values.field(name).to_numpy(zero_copy_only=False)


def matrix(pack: pa.ListScalar, name: str) -> np.ndarray:
    """A vector column of a pack as a matrix of doubles."""
    flat = pack.values.field(name).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(pack.values), -1)
