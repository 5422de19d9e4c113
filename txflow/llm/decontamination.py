"""Finding benchmark items inside documents, small edits included.

An item may appear in a document with up to ``k`` edited characters.  Cut into
``k + 1`` pieces, at least one piece then appears unchanged (the pigeonhole
principle), so an automaton over all pieces finds every candidate place in one
pass over the text.  Each candidate is verified with Myers' bit-parallel edit
distance.

Texts are compared as lower-case words separated by single spaces, so case,
punctuation and line breaks do not count as edits.  An item too short to allow
an edit has to appear as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = re.compile(r"[\W_]+")
WORD = re.compile(r"[^\W_]+")
ERROR_RATE = 0.05
PROOF_WORDS, PROOF_LETTERS = 5, 50
BLOCK_BYTES = 16 << 20


def normal(text: str) -> str:
    return GAP.sub(" ", text).strip().lower()


class Pattern:
    """An item ready for Myers' algorithm, read forwards and backwards."""

    def __init__(self, text: str):
        self.size = len(text)
        self.masks = [defaultdict(int), defaultdict(int)]
        for masks, letters in zip(self.masks, (text, text[::-1])):
            for i, c in enumerate(letters):
                masks[c] |= 1 << i

    def best(self, text: str, backwards: bool = False) -> tuple[int, int]:
        """Smallest distance to any substring of ``text``, and where the first such one ends.

        Backwards, the substring has to begin where ``text`` begins.
        """
        masks, full, top = self.masks[backwards], (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, score = full, 0, self.size
        best, end = score, 0
        for i, c in enumerate(text, 1):
            eq = masks[c] if c in masks else 0
            xv = eq | minus
            xh = (((eq & plus) + plus) ^ plus) | eq
            up, down = minus | ~(xh | plus) & full, plus & xh
            if up & top:
                score += 1
            elif down & top:
                score -= 1
            up, down = (up << 1 | backwards) & full, (down << 1) & full
            plus, minus = down | ~(xv | up) & full, up & xv
            if score < best:
                best, end = score, i
        return best, end


class Matcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self.items, self.automaton = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for key, text in items:
            letters = normal(text)
            if not letters:
                continue
            errors = int(len(letters) * error_rate)
            for i in range(errors + 1):
                start, end = (len(letters) * j // (errors + 1) for j in (i, i + 1))
                pieces[letters[start:end]].append((len(self.items), end))
            self.items.append((key, errors, Pattern(letters)))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[object, int, int, int]]:
        """``(item, start, end, distance)`` of every place, in characters of ``text``."""
        if not self.items:
            return []
        letters = normal(text)
        starts: dict[int, list[int]] = defaultdict(list)
        for end, places in self.automaton.iter(letters):
            for item, offset in places:
                starts[item].append(end + 1 - offset)
        found = []
        for item, guesses in starts.items():
            key, errors, pattern = self.items[item]
            done = -1
            for guess in sorted(guesses):
                if not errors and (letters[max(0, guess - 1):guess] + letters[guess + pattern.size:guess + pattern.size + 1]).strip(" "):
                    continue  # begins or ends inside a word
                low = max(0, guess - errors)
                if guess + pattern.size - errors <= done:
                    continue  # inside a place already verified
                distance, end = pattern.best(letters[low:guess + pattern.size + errors])
                if distance <= errors:
                    end += low
                    _, back = pattern.best(letters[max(0, end - pattern.size - errors):end][::-1], backwards=True)
                    found.append((key, end - back, end, distance))
                    done = end
        return self.located(text, letters, found) if found else []

    @staticmethod
    def located(text: str, letters: str, found: list[tuple]) -> list[tuple[object, int, int, int]]:
        """Carry positions among the normal letters over to the words of the text."""
        words = [m.span() for m in WORD.finditer(text)]
        return [(key, words[letters.count(" ", 0, start + 1)][0], words[letters.count(" ", 0, end - 1)][1], distance)
                for key, start, end, distance in found]


def leaks_in(text: Column, items: list[tuple[object, str]], item_type: str, error_rate: float) -> Column:
    """Array of ``(item, start, end, distance)`` for a text column; null text gives an empty array."""
    kind = f"array<struct<item:{item_type},start:int,end:int,distance:int>>"

    @F.pandas_udf(kind)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items, error_rate)
        names = ("item", "start", "end", "distance")
        for batch in batches:
            yield pd.Series([[dict(zip(names, m)) for m in matcher.find(t)] if t else [] for t in batch],
                            dtype=object)

    return find(text)


def item_blocks(benchmark: DataFrame, text: str, key: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, each small enough to send to every task."""
    usable = benchmark.select(F.col(key).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for i in range(blocks):
        yield [(r["item"], r["text"])
               for r in usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).distinct().collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               item_text: str = "text", item_key: str = "item_id", error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per place where a benchmark item appears in a document.

    Columns: ``key``, ``item_key``, ``start`` and ``end`` in characters of the
    text, and the edit ``distance``.  Items or texts without a letter or digit
    match nothing.
    """
    item_type = benchmark.schema[item_key].dataType.simpleString()
    out = None
    for items in item_blocks(benchmark, item_text, item_key):
        got = docs.select(F.col(key), F.explode(leaks_in(F.col(text), items, item_type, error_rate)).alias("m")).select(
            key, F.col("m.item").alias(item_key), "m.start", "m.end", "m.distance")
        out = got if out is None else out.unionAll(got)
    if out is None:
        out = docs.limit(0).select(key, F.lit(None).cast(item_type).alias(item_key),
                                   *[F.lit(0).alias(c) for c in ("start", "end", "distance")])
    return out


def proves_leak(text: Column) -> Column:
    """Whether an item is long enough for its appearance to be no coincidence, also where no spaces part words."""
    return (F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+")) >= PROOF_WORDS) | (
        F.regexp_count(text, F.lit(r"[\p{L}\p{N}]")) >= PROOF_LETTERS)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                 item_key: str = "item_id", error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents in which no benchmark item appears, with all their columns.

    Items of fewer than ``PROOF_WORDS`` words and ``PROOF_LETTERS`` letters, which occur in any text, drop nothing;
    ``find_leaks`` reports them like all others."""
    item_type = benchmark.schema[item_key].dataType.simpleString()
    for items in item_blocks(benchmark.where(proves_leak(F.col(item_text))), item_text, item_key):
        docs = docs.where(F.size(leaks_in(F.col(text), items, item_type, error_rate)) == 0)
    return docs
