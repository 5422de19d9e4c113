"""Quality rules: how far a text's make-up diverges from its language's.

Two histograms describe a text: its characters by class, and its words by the
most common words of each language.  References for both come from all
documents of a language.  A text is kept when, for the language nearest to it,
the Jensen-Shannon distance of each histogram stays under a limit.  Short texts
say little about a distribution, so the limit rises as a text gets shorter and
words are judged only from ``MIN_WORDS`` words on.

Plain counting rules (words, symbols, repeated lines and word windows) come first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.llm.common import stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
COMMON_WORDS = 24
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.45
SHORT_TEXT_SLACK = 1.0  # added to a limit, divided by the root of the number of characters or words


@dataclass(frozen=True)
class Reference:
    classes: list[float]
    words: dict[str, float]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))


def without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def class_counts(text: Column) -> Column:
    """Characters that are small letters, capitals, white space, digits, symbols, other ASCII, and the rest."""
    groups = (ascii_lowercase, ascii_uppercase, SPACE, digits, SYMBOLS)

    def count(rest: Column, i: int) -> Column:
        if i == len(groups):
            other = F.length(F.regexp_replace(rest, r"[\x00-\x7F]+", ""))
            return F.array(F.length(rest) - other, other)
        return bind(without(rest, groups[i]), lambda left: F.concat(F.array(F.length(rest) - F.length(left)),
                                                                    count(left, i + 1)))

    return count(text, 0)


def words_in_repeated_windows(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words that lie in a window of ``size`` words found at two places or more."""
    windows = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[words[i + j] for j in range(size)]))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ranked, lambda s: bind(
            F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                                              | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))),
                                     lambda x: x["i"])),
            lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(
                F.get(at, i + 1) - x, F.lit(size)))), F.lit(0), lambda total, x: total + x)))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def repeated_line_count(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, Reference]:
    """Reference histograms per language, from every document with text and language.

    What reaches the driver is one row per language and ``COMMON_WORDS`` words of each.
    """
    usable = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    counts = usable.select("lang", class_counts(F.col("text")).alias("c"))
    size = 7
    classes = {r["lang"]: [r[f"c{i}"] for i in range(size)] for r in counts.groupBy("lang").agg(
        *[F.sum(F.col("c")[i]).alias(f"c{i}") for i in range(size)]).collect()}
    words = stored(usable.select("lang", F.explode(word_array(F.lower("text"))).alias("word")).groupBy("lang", "word").count(),
                   "word-counts")
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common: dict[str, dict[str, float]] = {k: {} for k in totals}
    for r in words.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).collect():
        common[r["lang"]][r["word"]] = r["count"] / totals[r["lang"]]
    return {k: Reference([x / max(1, sum(c)) for x in c], common[k]) for k, c in classes.items() if k in common}


def distance(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, between counts and a reference distribution."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    shares = F.transform(counts, lambda c: c / total)
    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def judge(docs: DataFrame, references: dict[str, Reference], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Counts, distances to the nearest language and ``kept`` for every row.

    A null text counts as empty; an empty text fails the base rules.  Without
    any reference the base rules alone decide.
    """
    vocabulary = sorted({w for r in references.values() for w in r.words})

    def word_facts(words: Column) -> Column:
        known = F.filter(F.transform(words, F.lower), lambda w: w.isin(vocabulary)) if vocabulary else words
        counts = bind(known, lambda f: F.transform(F.array(*map(F.lit, vocabulary)),
                                                   lambda w: F.size(f) - F.size(F.array_remove(f, w))))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        words_in_repeated_windows(words).cast("long").alias("n_repeat_words"),
                        (counts if vocabulary else F.array().cast("array<int>")).alias("counts"))

    value = F.coalesce(F.col(text), F.lit(""))
    facts = docs.select(F.col(key), F.struct(
        bind(word_array(value), word_facts).alias("w"), class_counts(value).alias("classes"),
        F.length(value).alias("chars"), repeated_line_count(value).cast("long").alias("lines")).alias("f"))
    w, classes, chars = F.col("f.w"), F.col("f.classes"), F.greatest(F.col("f.chars"), F.lit(1))
    n_words = F.greatest(w["n_words"], F.lit(1))
    nearest = []
    for r in references.values():
        shares = [r.words.get(v, 0.0) for v in vocabulary]
        others = F.array_append(w["counts"], (w["n_words"] - F.aggregate(w["counts"], F.lit(0), lambda s, x: s + x))
                                .cast("int"))
        by_class = distance(classes, chars, r.classes) - SHORT_TEXT_SLACK / F.sqrt(chars)
        by_word = distance(others, n_words, [*shares, 1 - sum(shares)]) - SHORT_TEXT_SLACK / F.sqrt(n_words)
        nearest.append(F.struct(
            F.greatest(by_class / MAX_CLASS_DISTANCE,
                       F.when(n_words >= MIN_WORDS, by_word / MAX_WORD_DISTANCE).otherwise(0.0)).alias("excess"),
            by_class.alias("class_distance"), by_word.alias("word_distance")))
    best = F.array_min(F.array(*nearest)) if nearest else F.struct(
        *[F.lit(0.0).alias(n) for n in ("excess", "class_distance", "word_distance")])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return facts.select(
        key, w["n_words"].alias("n_words"), (F.col("f.chars") - classes[2]).cast("long").alias("word_chars"),
        classes[4].cast("long").alias("n_symbols"), F.col("f.lines").alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words"), best.alias("best")).select(
        "*", failed.alias("base_failed"), (~failed & (F.col("best.excess") <= 1)).alias("kept"))
