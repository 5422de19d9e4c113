"""Removing runs of lines that repeat an earlier run.

A run repeats when its consecutive lines occur earlier in the corpus: in a
document with a smaller key, or higher up in the same document.  It is removed
when it has ``RUN_LINES`` lines or more, or ``RUN_WORDS`` words or more in all.
Windows of ``RUN_LINES`` lines, and shorter ones with enough words, join to the
longest repeated run, so a match extends both ways as far as it holds.

Winnowing finds the candidates.  Every window is known by the smallest line
hash in it, which equal windows share, so only windows whose smallest hash was
selected at two places or more can repeat; only those are compared in full.

A near copy of an earlier text would lose nearly all its lines and leave a
fragment.  Where near copies are dropped as a whole later on, ``leave_copies``
keeps what they share, so that they can still be recognised.

Lines are compared trimmed and in lower case.  Blank lines are never removed
and do not interrupt a run.  Rows with equal key and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import stored

RUN_LINES = 3
RUN_WORDS = 20
COPY_WORDS, COPY_PERCENT = 5, 80
SKETCH_SHINGLES = 128  # the smallest hashes kept of a text; a text of no more is compared exactly


def line_hashes(text: Column) -> Column:
    """``(line, hash, words)`` of every line that is not blank."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("line"), F.lower(F.trim(x)).alias("t")))
    return F.transform(F.filter(lines, lambda x: x["t"] != ""),
                       lambda x: F.struct(x["line"].alias("line"), F.xxhash64(x["t"]).alias("hash"),
                                          F.size(F.split(x["t"], " +")).alias("words")))


def line_windows(run_lines: int, run_words: int) -> Column:
    """Windows over column ``lines``: first place, number of lines, smallest hash, its place, hash of all."""
    lines, n = F.col("lines"), F.size("lines")

    def windows(span: int) -> Column:
        def fits(i: Column) -> Column:
            inside = i + span <= n
            return inside if span == run_lines else inside & (
                sum(F.get(lines, i + j)["words"] for j in range(span)) >= run_words)

        def window(i: Column) -> Column:
            hashes = [F.get(lines, i + j)["hash"] for j in range(span)]
            places = [F.struct(h.alias("hash"), (i + j).alias("at")) for j, h in enumerate(hashes)]
            lowest = F.least(*places) if span > 1 else places[0]
            return F.struct(i.alias("at"), F.lit(span).alias("span"), lowest["hash"].alias("lowest"),
                            lowest["at"].alias("lowest_at"), F.xxhash64(*hashes).alias("window"))

        return F.transform(F.filter(F.sequence(F.lit(0), n - 1), fits), window)

    return F.concat(*[windows(span) for span in range(1, run_lines + 1)])


def shingle_sketch(text: Column) -> Column:
    """The smallest hashes of the different runs of ``COPY_WORDS`` words."""
    def smallest(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - COPY_WORDS, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.hash(*[F.get(words, i + j) for j in range(COPY_WORDS)]))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SHINGLES)

    # Splitting happens once a text because the words are bound to a lambda's argument.
    return F.transform(F.array(F.split(F.lower(F.trim(text)), r"\s+")), smallest)[0]


def without_shared_by_copies(repeats: DataFrame, sketches: DataFrame) -> DataFrame:
    """``repeats`` without those whose first place lies in a near copy of the same text.

    Of the earlier texts that a text repeats, the one it repeats most is compared with it.
    """
    source = F.col("first.text_hash")
    shared = repeats.where(F.col("text_hash") != source).groupBy("text_hash", source.alias("source")).count()
    most = shared.groupBy("text_hash").agg(F.max(F.struct("count", "source"))["source"].alias("source"))
    ours, theirs = sketches.toDF("text_hash", "ours"), sketches.toDF("source", "theirs")
    both = F.slice(F.sort_array(F.array_union("ours", "theirs")), 1, SKETCH_SHINGLES)
    common = F.array_intersect(both, F.array_intersect("ours", "theirs"))
    copies = most.join(ours, "text_hash").join(theirs, "source").where(
        100 * F.size(common) >= COPY_PERCENT * F.size(both)).select("text_hash", "source")
    of, origin = copies.toDF("text_hash", "of"), copies.toDF("source", "origin")
    left = (shared.select("text_hash", "source").join(of, "text_hash", "left").join(origin, "source", "left")
            .where(F.coalesce("of", "text_hash") == F.coalesce("origin", "source")).select("text_hash", "source"))
    inside = F.col("doc_key").eqNullSafe(F.col("first.doc_key")) | (F.col("text_hash") != source)
    return repeats.where(inside).withColumn("source", source).join(left, ["text_hash", "source"], "left_anti")


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", run_lines: int = RUN_LINES,
                   run_words: int = RUN_WORDS, leave_copies: bool = False) -> DataFrame:
    """``doc_key, text_hash, removed``: the numbers of the lines to remove, for documents that have any."""
    sketch = [shingle_sketch(F.col(text)).alias("sketch")] if leave_copies else []
    hashed = stored(docs.select(F.col(key).alias("doc_key"), F.xxhash64(F.col(text)).alias("text_hash"),
                                line_hashes(F.col(text)).alias("lines"), *sketch).where(F.size("lines") > 0), "line-hashes")
    doc = ["doc_key", "text_hash"]
    windows = hashed.select(*doc, F.explode(line_windows(run_lines, run_words)).alias("w")).select(*doc, "w.*")

    place = F.struct(*doc, "lowest_at")
    selected = (windows.groupBy("lowest").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                .where(~F.col("low").eqNullSafe(F.col("high"))).select("lowest"))
    at = F.struct(*doc, "at")
    compared = windows.join(selected, "lowest", "left_semi")
    firsts = (compared.groupBy("window", "span").agg(F.min(at).alias("first"), F.max(at).alias("last"))
              .where(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    repeats = compared.join(firsts, ["window", "span"]).where(~at.eqNullSafe(F.col("first")))
    if leave_copies:
        repeats = without_shared_by_copies(stored(repeats.select(*doc, "at", "span", "first"), "line-repeats"),
                                           hashed.select("text_hash", "sketch").dropDuplicates(["text_hash"]))
    later = repeats.groupBy(*doc).agg(F.collect_set(F.struct("at", "span")).alias("runs"))
    ours, theirs = hashed.select(*doc, "lines").dropDuplicates(doc).alias("h"), later.alias("r")
    same = F.col("h.doc_key").eqNullSafe(F.col("r.doc_key")) & (F.col("h.text_hash") == F.col("r.text_hash"))
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["span"] - 1))))
    return ours.join(theirs, same).select(
        "h.doc_key", "h.text_hash", F.transform(covered, lambda i: F.col("lines")[i]["line"]).alias("removed"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", run_lines: int = RUN_LINES,
                        run_words: int = RUN_WORDS, count: str | None = None, leave_copies: bool = False) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of ``text``; no row is dropped.

    With ``leave_copies`` exact and near copies keep the lines they share with each other.
    ``count`` names a column for the number of removed lines.  A null text stays
    null; a text made of repeated lines alone becomes empty.
    """
    found = repeated_lines(docs, text, key, run_lines, run_words, leave_copies).select(
        F.col("doc_key").alias("_doc_key"), F.col("text_hash").alias("_text_hash"), F.col("removed").alias("_removed"))
    joined = docs.join(found, docs[key].eqNullSafe(F.col("_doc_key")) & (F.xxhash64(docs[text]) == F.col("_text_hash")),
                       "left")
    kept = F.array_join(F.filter(F.split(docs[text], "\n"), lambda x, i: ~F.array_contains("_removed", i)), "\n")
    columns = [F.when(F.col("_removed").isNull(), docs[c]).otherwise(kept).alias(c) if c == text else docs[c]
               for c in docs.columns]
    if count:
        columns.append(F.coalesce(F.size("_removed"), F.lit(0)).alias(count))
    return joined.select(*columns)
