"""A hidden Markov language model of words.

Frequent words are symbols of their own; every other word is a symbol by its
ending, and then itself with its share among the words of that ending.  Word
counts cover all training text.  Baum-Welch passes gather expected counts in
every partition and add them up; the scaled forward recursion then gives the
exact likelihood of whole texts.

The driver holds the model (states x symbols) and the ``LISTED_WORDS`` most
frequent words.  Words beyond the list get their counts by a join.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.llm.common import slices, stored

STATES = 8
FREQUENT_WORDS = 1023
ENDINGS = 512
SYMBOLS = 1 + FREQUENT_WORDS + ENDINGS  # symbol 0 ends a text
LISTED_WORDS = 200_000
PASSES = 6
TRAINING_WORDS = 128  # Baum-Welch works on stretches of so many words


def ending(word: Column) -> Column:
    """The symbol of a word that is not frequent: a hash of its last three letters."""
    return (F.pmod(F.crc32(F.right(word, F.lit(3)).cast("binary")), F.lit(ENDINGS)) + 1 + FREQUENT_WORDS).cast("int")


def ending_of(word: str) -> int:
    return zlib.crc32(word[-3:].encode()) % ENDINGS + 1 + FREQUENT_WORDS


def lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # symbols x states

    @staticmethod
    def first(shares: np.ndarray) -> Model:
        random = np.random.default_rng(3)
        emit = shares[:, None] * random.uniform(0.5, 1.5, (SYMBOLS, STATES))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(move, 0.9)
        return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    def expected(self, symbols: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions over rows of symbols padded with -1."""
        rows, steps = symbols.shape
        seen = symbols >= 0
        emit = np.where(seen[:, :, None], self.emit[symbols], 1.0)
        ahead, scale = np.empty((steps, rows, STATES)), np.ones((steps, rows, 1))
        state = np.tile(self.start, (rows, 1))
        for t in range(steps):
            state = (state @ self.move if t else state) * emit[:, t]
            scale[t] = state.sum(1, keepdims=True)
            state = state / scale[t]
            ahead[t] = state
        back, moves, emitted = np.ones((rows, STATES)), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))
        for t in range(steps - 1, -1, -1):
            live = seen[:, t]
            weight = (ahead[t] * back)[live]
            for s in range(STATES):
                emitted[:, s] += np.bincount(symbols[live, t], weight[:, s], SYMBOLS)
            if t:
                later = back * emit[:, t] / scale[t]
                moves += self.move * (ahead[t - 1][live].T @ later[live])
                back = np.where(live[:, None], later @ self.move.T, 1.0)
        return np.concatenate([(ahead[0] * back).sum(0), moves.ravel(), emitted.ravel()])

    @staticmethod
    def fitted(counts: np.ndarray, shares: np.ndarray) -> Model:
        start, move = counts[:STATES] + 0.1, counts[STATES:STATES * (STATES + 1)].reshape(STATES, STATES) + 0.1
        emit = counts[STATES * (STATES + 1):].reshape(SYMBOLS, STATES) + 10 * shares[:, None]
        return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scaled forward recursion over whole texts, all texts a step at a time."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        size = np.array([len(texts[i]) for i in order])
        flat, first = np.concatenate([texts[i] for i in order]), np.cumsum(size) - size
        total, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        live = np.searchsorted(-size, -np.arange(size[0]), side="left")
        for t, n in enumerate(live):
            state = (state[:n] @ self.move if t else state) * self.emit[flat[first[:n] + t]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def stretches(symbols: np.ndarray) -> np.ndarray:
    padded = np.full(-(-len(symbols) // TRAINING_WORDS) * TRAINING_WORDS, -1, np.int64)
    padded[:len(symbols)] = symbols
    return padded.reshape(-1, TRAINING_WORDS)


def baum_welch(encoded: DataFrame, shares: np.ndarray, passes: int = PASSES) -> Model:
    """Train on the column ``symbols`` of ``encoded``."""
    model = Model.first(shares)
    for _ in range(passes):
        def gather(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES * (STATES + 1 + SYMBOLS))
            for batch in batches:
                for part in slices(batch, 0, 1 << 19):
                    total += model.expected(np.concatenate([stretches(np.frombuffer(s, "<u2"))
                                                            for s in part.column(0).to_pylist()]))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["i", "x"])

        counts = np.zeros(STATES * (STATES + 1 + SYMBOLS))
        for i, x in encoded.select("symbols").mapInArrow(gather, "i long, x double").groupBy("i").agg(F.sum("x")).collect():
            counts[i] = x
        model = Model.fitted(counts, shares)
    return model


def score(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``held_out`` is false.  ``score`` is
    the log10 probability of the whole text, its end included, and
    ``base_score`` that of independent words.  A null text is empty.
    """
    rows = docs.select(F.col(key).alias("doc_key"), held_out.alias("held_out"), lowered(F.col(text)).alias("text"))
    words = rows.where("not held_out").select(F.explode(F.split("text", r"[ \t-\r]+")).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")).withColumn("ending", ending(F.col("word"))),
                    "word-counts")
    ends = rows.where("not held_out").count()
    listed = [(r["word"], r["n"]) for r in counts.orderBy(F.desc("n"), "word").limit(LISTED_WORDS).collect()]
    symbol = {w: i for i, (w, _) in enumerate(listed[:FREQUENT_WORDS], 1)}
    group = np.zeros((SYMBOLS, 2))  # tokens and distinct words behind each symbol
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        group[r["ending"]] = r["n"], r["v"]
    tokens, distinct = int(group[:, 0].sum()) + ends, int(group[:, 1].sum()) + (ends > 0)
    for w, n in listed[:FREQUENT_WORDS]:
        group[ending_of(w)] -= n, 1
        group[symbol[w]] = n, 1
    group[0] = ends, 1
    shares = (group[:, 0] + 0.5) / (group[:, 0] + 0.5).sum()
    base = math.log10(tokens + 0.5 * (distinct + 1))
    within = np.log10(group[:, 0] + 0.5 * (group[:, 1] + 1))  # of words known by their ending
    facts = {w: (symbol.get(w) or ending_of(w), math.log10(n + 0.5)) for w, n in listed}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                out = []
                for value in part.column(2).to_pylist():
                    found = value.split()
                    codes, known, own, rare = np.zeros(len(found) + 1, "<u2"), 0.0, 0.0, []
                    for i, w in enumerate(found):
                        w = w.decode()
                        fact = facts.get(w)
                        if fact is None:
                            codes[i] = ending_of(w)
                            rare.append(w)
                        else:
                            codes[i] = fact[0]
                            known += fact[1]
                            if fact[0] > FREQUENT_WORDS:
                                own += fact[1]
                    if len(found):
                        own -= float(within[codes[codes > FREQUENT_WORDS]].sum())
                    out.append((codes.tobytes(), len(codes), known + math.log10(ends + 0.5) - base * len(codes), own, rare))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2]), pa.array(columns[3]), pa.array(columns[4], pa.list_(pa.string()))],
                    ["doc_key", "held_out", "symbols", "n_tokens", "base", "own", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    encoded = stored(rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        encode, f"doc_key {kind}, held_out boolean, symbols binary, n_tokens long, base double, own double, "
                "rare array<string>").withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = baum_welch(encoded.where("not held_out"), shares)

    @F.pandas_udf("double")
    def likelihood(symbols):
        return type(symbols)(model.log10_likelihood([np.frombuffer(s, "<u2") for s in symbols]))

    rare = (encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                F.sum(F.when(F.col("n").isNull(), F.col("times"))).alias("unknown")))
    more = F.coalesce("more", F.lit(0.0))
    return encoded.drop("rare").withColumn("path", likelihood("symbols")).join(rare, "row", "left").select(
        F.col("doc_key").alias(key), "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - int(ends == 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
        (F.col("path") + F.col("own") + more).alias("score"))
