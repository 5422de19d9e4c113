"""Language identification by compression.

A text compresses best next to text of its own language.  For each language a
small sample of labelled documents becomes a zstandard raw-content dictionary;
a text is encoded with every dictionary and takes the language of the smallest
result.  When the two smallest results lie close together the text is rejected.

Only the dictionaries are learned from a sample, bounded by ``Sample``; every
text is judged as a whole, in blocks, so that the dictionary stays the main
source of matches in long texts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLOCK_BYTES = 4096
LEVEL = 7
PIECES = 4


@dataclass(frozen=True)
class Sample:
    """Bounds of the labelled sample: texts per language, and bytes of text kept in a dictionary."""

    documents: int = 96
    dictionary_bytes: int = 110_000


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       sample: Sample = Sample()) -> dict[str, bytes]:
    """Dictionary text per language from a hash sample of the different texts of ``labelled``.

    Rows without text or language teach nothing, repeated texts count once, and a
    language with few texts gives all of them, so every language gets a dictionary.
    A text longer than its share of the dictionary gives ``PIECES`` pieces from
    across it.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("text") != ""))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / (1 << 53)
    sizes = {r["lang"]: r["count"] for r in usable.select("lang", place).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return {}
    # A half more than wanted is drawn, so that chance leaves enough; the first ones are kept.
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 1.5 * sample.documents / n))])
    room = F.create_map(*[F.lit(x) for k, n in sizes.items()
                          for x in (k, sample.dictionary_bytes // min(n, sample.documents))])[F.col("lang")]
    step, length = F.length("text") / PIECES, (room / PIECES).cast("int")
    pieces = F.concat_ws("\n", *[F.substring("text", (step * i).cast("int") + 1, length) for i in range(PIECES)])
    drawn = usable.withColumn("place", place).where(F.col("place") < share[F.col("lang")]).select(
        "lang", "place", F.when(F.length("text") <= room, F.col("text")).otherwise(pieces).alias("text")).distinct()
    texts: dict[str, list[tuple[float, str]]] = {k: [] for k in sizes}
    for r in drawn.collect():
        texts[r["lang"]].append((r["place"], r["text"]))
    return {k: "\n".join(t.lower() for _, t in sorted(v)[:sample.documents]).encode()[-sample.dictionary_bytes:]
            for k, v in sorted(texts.items()) if v}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, content in dictionaries.items():
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), write_content_size=0)
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=params)
        out[lang] = zstandard.ZstdCompressor(dict_data=d, compression_params=params)
    return out


def encoded_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    """Total size of ``data`` encoded in blocks, each with the dictionary afresh."""
    return sum(len(compressor.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES))


def classify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct ``(lang, score)`` of a text column.

    ``score`` is the share of bytes saved against the runner-up, from 0 (no
    difference) to 1.  A text that is null or has no letter is ``und`` with
    score 0.  With a single language there is no runner-up and the score is 1.
    """
    if not dictionaries:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def smallest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = compressors(dictionaries)
        for batch in batches:
            rows = []
            for value in batch:
                if value is None:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                data = value.lower().encode()
                sizes = sorted((encoded_size(c, data), lang) for lang, c in known.items())
                score = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], score))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return smallest(F.when(text.rlike(r"\p{L}"), text))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
             min_margin: float = 0.005) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected``.

    A text is rejected when it has no letter or when its score is below
    ``min_margin``.  Other columns pass through; a column already named like
    one of the three is replaced.
    """
    got = F.col("_lang_found")
    return (docs.withColumn("_lang_found", classify(F.col(text), dictionaries))
            .withColumn("lang_pred", got["lang"]).withColumn("lang_score", got["score"])
            .withColumn("lang_rejected", (got["lang"] == UNDETERMINED) | (got["score"] < F.lit(min_margin)))
            .drop("_lang_found"))
