"""Packing tokenized documents into training sequences of a fixed length.

Documents become token ids once, cut only where one exceeds a sequence.  The
pieces are then placed by the sum-of-squares rule: of the open sequences a
piece fits into, it goes where the squared counts of open sequences per
remaining gap become smallest, which keeps a varied set of gaps for the pieces
still to come.  Longer pieces go first and a new sequence is opened only when
no open one has room.

Placement needs nothing but piece lengths.  It runs in groups of pieces dealt
by hash; the number of groups follows the number of tokens, so a group has a
bounded size and the sequences left unfilled at its end stay a tiny share.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txflow.llm.common import slices, stored, utf8_bytes

SEQUENCE_TOKENS = 2048
END_ID = 0
CACHED_WORDS = 400_000
GROUP_SEQUENCES = 32_768


WORD_END = re.compile(rb"(?<=[a-z0-9])(?=[.,](?:[\t-\r ]|\Z))")


def words_of(text: bytes) -> list[bytes]:
    """Words that have the text's ids, in turn, with as few different ones as is cheap to get.

    The vocabulary knows small letters only and takes a full stop or comma after a
    word by itself, so capitals and such marks would only make new words of known
    ones.  Texts with combining marks, which may join with a small letter alone,
    or with what may become a special token are split as they are.
    """
    if b"\xcc" in text or b"\xcd" in text or b"<|" in text:
        return text.split()
    return WORD_END.sub(b" ", text.lower()).split()


class WordEncoder:
    """Token ids of many texts, each distinct word being encoded once.

    The vocabulary's rules never join characters across ASCII white space, so
    the ids of a text are those of its words in turn.  Words seen so far are
    kept, up to ``CACHED_WORDS``; then the store starts afresh.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes | None, int] = {None: 0}  # None ends a document
        self.ids = np.array([END_ID], "<u4")
        self.size = np.array([1], np.int64)
        self.first = np.array([0], np.int64)

    def learn(self, words: list[bytes]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words],
                                                                 add_special_tokens=False)]
        self.place.update(zip(words, range(len(self.size), len(self.size) + len(words))))
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", int(size.sum()))])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text with its end id."""
        if len(self.place) > CACHED_WORDS:
            self.forget()
        docs = [[*words_of(t), None] for t in texts]
        if new := list(set(chain.from_iterable(docs)) - self.place.keys()):
            self.learn(new)
        counts = np.fromiter(map(len, docs), np.int64, len(docs))
        word = np.fromiter(map(self.place.__getitem__, chain.from_iterable(docs)), np.int64, int(counts.sum()))
        size = self.size[word]
        ends = np.cumsum(size)
        at = np.arange(int(size.sum())) + np.repeat(self.first[word] - (ends - size), size)
        return self.ids[at], np.add.reduceat(size, np.cumsum(counts) - counts)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, which serves many tasks."""
    return WordEncoder(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id",
                 limit: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: its key, ``piece`` number, ``start``
    among the document's ids, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A null text counts as empty and gives the end id alone.
    """
    vocabulary = Path(tokenizer_file).read_text()
    fields = [T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, 1):
                ids, totals = encoder.encode(part.column(1).to_pylist())
                pieces = -(-totals // limit)
                doc = np.repeat(np.arange(len(totals)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * limit
                length = np.minimum(totals[doc] - start, limit)
                begin = (np.cumsum(totals) - totals)[doc] + start
                columns = [part.column(0).take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start),
                           pa.array(length),
                           pa.array([zlib.crc32(ids[a:a + n]) for a, n in zip(begin, length)], pa.int64())]
                if keep_ids:
                    offsets = pa.array(np.append(begin, len(ids)), pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(key, utf8_bytes(F.col(text)).alias("text")).mapInArrow(cut, T.StructType(fields))


def sum_of_squares(lengths: np.ndarray, limit: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, none above ``limit``."""
    count = np.zeros(limit + 1, np.int64)  # open sequences by remaining gap
    waiting: list[list[int]] = [[] for _ in range(limit + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, never = 0, np.int64(1) << 60
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving one sequence from gap g to g - size changes the sum of squares by twice this, plus a constant
        # that is smaller when the sequence is filled.
        change = 2 * (count[:limit - size + 1] - count[size:])
        change[0] -= 1
        change[count[size:] == 0] = never
        left = int(change.argmin())
        if change[left] == never:
            left, into = limit - size, opened
            opened += 1
        else:
            into = waiting[left + size].pop()
            count[left + size] -= 1
        sequence[i], offset[i] = into, limit - left - size
        if left:
            waiting[left].append(into)
            count[left] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id",
                   limit: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Token pieces of all documents with ``sequence_id`` and ``offset``, their place in a sequence.

    Offsets within a sequence are gapless from 0.  Repeated rows and keys are
    packed like any other row.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, text, key, limit, keep_ids)
                    .withColumn("piece_row", F.monotonically_increasing_id()), "token-pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (limit * GROUP_SEQUENCES)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), limit)
        return pd.DataFrame({"piece_row": rows["piece_row"], "sequence_id": sequence + (int(rows["grp"].iloc[0]) << 40),
                             "offset": offset})

    placed = (pieces.select("piece_row", "length", F.pmod(F.xxhash64("piece_row"), F.lit(groups)).alias("grp"))
              .groupBy("grp").applyInPandas(place, "piece_row long, sequence_id long, offset long"))
    return pieces.join(placed, "piece_row").drop("piece_row")
