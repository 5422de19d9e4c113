"""Text operators against brute-force versions, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from txflow.llm import (byte_repeats, chat, decontamination, hidden_markov, language, line_repeats, near_copies, packing,
                        quality, sharding)
from txflow.llm.common import held_out

SCHEMA = "doc_id long, text string, lang string, ref string, class string"  # the last two clash with working names


def sentence(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, null, empty and blank ones, repeated rows."""
    r = random.Random(5)
    shared = "\n".join(sentence(r, 15) for _ in range(4))
    texts = ["\n".join(sentence(r, r.randint(3, 30)) for _ in range(r.randint(1, 12))) for _ in range(40)]
    texts += [f"{texts[i]}\n{shared}\n{texts[i + 1]}" for i in range(6)]
    texts += [texts[3], texts[3], texts[4] + " more", texts[5].upper(), None, "", " \n\t ", "one", "two words", "ONE",
              "é" * 300, "ab " * 400]
    out = [(i, t, "xx" if i % 2 else None, "r", "c") for i, t in enumerate(texts)]
    return [*out, out[2], (None, "a row without a key", "xx", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_match_all_pairs(docs, none, rows):
    sets = {}
    for key, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {k: k for k in sets}
    for a, b in product(sets, sets):
        if a is not None and b is not None and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = near_copies.near_copies(docs, words=3, percent=85).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in got} == {
        k: (group[k], len(sets[k])) for k in sets}
    assert near_copies.near_copies(none).count() == 0
    kept = near_copies.drop_near_copies(docs, words=3, percent=85)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group.values()))


def test_near_copies_are_found_when_one_side_fills_all_buckets(spark):
    r, shingler, pairs = random.Random(7), near_copies.Shingler(3), []

    def buckets(text: str) -> int:
        return len(set((shingler.shingles(text.encode()) >> 56).tolist()))

    while len(pairs) < 12:  # invented texts
        words = sentence(r, r.randint(320, 600)).split()
        whole, part = " ".join(words), " ".join(words[len(words) // 10:])
        if buckets(part) < buckets(whole) == near_copies.REGISTERS:
            pairs.append((whole, part))
    df = spark.createDataFrame([(2 * i + j, t) for i, p in enumerate(pairs) for j, t in enumerate(p)],
                               "doc_id long, text string")
    got = near_copies.near_copies(df, words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k - k % 2 for k in range(2 * len(pairs))}


def test_different_texts_with_null_or_reused_keys_stay(spark):
    r = random.Random(8)
    a, b, c, d, e = (sentence(r, 60) for _ in range(5))  # invented texts
    rows = [(None, a), (None, b), (None, b + " more"), (7, c), (7, d), (9, d + " more"), (None, e), (8, e)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3).collect()
    assert len(kept) == 5
    assert {(None, a), (7, c), (7, d), (8, e)} < {tuple(r) for r in kept}


def test_repeated_lines_match_a_scan_in_key_order(docs, none, rows):
    seen, expected = set(), {}
    for key, text in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        at = [i for i, x in enumerate(lines) if x.strip(" ")]
        norm, gone = [lines[i].strip(" ").lower() for i in at], set()
        for i in range(len(norm)):
            runs = [tuple(norm[i:i + n]) for n in (1, 2, 3) if i + n <= len(norm)]
            for run in [x for x in runs if len(x) == 3 or len(" ".join(x).split()) >= 20]:
                if run in seen:
                    gone |= set(at[i:i + len(run)])
                seen.add(run)
        expected[key] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    got = line_repeats.drop_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert line_repeats.drop_repeated_lines(none).count() == 0


def test_repeated_lines_are_judged_by_the_words_of_the_whole_run(spark):
    r = random.Random(6)
    a, b, long, short, c = (sentence(r, n) for n in (12, 12, 25, 3, 9))  # invented lines
    texts = ["\n".join([a, b, "x", long, short, "y", c, short]), f"new\n{a}\n{b}", f"{long}\n{short}\nnew", f"{c}\n{short}"]
    got = line_repeats.drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [texts[0], "new", "new", texts[3]]


def test_copies_keep_shared_lines_until_they_are_dropped_whole(spark):
    r = random.Random(8)
    lines, passage = [sentence(r, 12) for _ in range(20)], [sentence(r, 15) for _ in range(4)]
    other = [sentence(r, 12) for _ in range(20)]
    texts = {1: passage + other, 2: lines[:10] + passage + lines[10:], 3: lines[:10] + passage + lines[10:],
             4: lines[:10] + passage + lines[10:15] + [sentence(r, 12)] + lines[16:], 5: other[:4] + [sentence(r, 30)]}
    table = spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "doc_id long, text string")
    cut = line_repeats.drop_repeated_lines(table, leave_copies=True)
    got = {x["doc_id"]: x["text"].split("\n") for x in cut.collect()}
    assert got[1] == texts[1] and got[2] == lines and got[5] == texts[5][4:]
    assert got[3][:10] == lines[:10] and got[4][:10] == lines[:10]
    assert sorted(x["doc_id"] for x in near_copies.drop_near_copies(cut).collect()) == [1, 2, 5]


def test_byte_repeats_match_every_string(docs, none, rows):
    data = [(k, (t or "").encode()) for k, t, *_ in rows]
    count = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    got = {r["doc_id"]: r for r in byte_repeats.cut_repeats(docs).collect()}
    for key, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if count[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(1 for x in bytes(gone).split(b"\0") if x)
        kept = bytes(x for x, y in zip(b, gone) if not y)
        assert tuple(got[key])[1:] == (len(b), sum(gone), spans, kept), key
    assert byte_repeats.cut_repeats(none).count() == 0


def test_cover_reaches_every_pair_of_offsets():
    cover, period = set(byte_repeats.COVER.tolist()), byte_repeats.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_quality_counts(docs, none, rows):
    got = {r["doc_id"]: r for r in quality.judge(docs, quality.learn_references(docs)).collect()}
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert tuple(got[key])[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                        len(lines) - len(set(lines)), len(again)), key
    assert quality.judge(none, {}).count() == 0


def test_scores_beat_independent_words_on_held_out_text(spark, none):
    r = random.Random(1)  # two invented languages that never mix
    texts = [" ".join(r.choice("abcdefgh" if i % 2 else "stuvwxyz") * 2 for _ in range(60)) for i in range(300)]
    df = spark.createDataFrame([*enumerate(texts), (300, None)], "doc_id long, text string")
    got = hidden_markov.score(df, held_out(F.col("doc_id"), 5, 1)).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1] * 0.9
    assert hidden_markov.score(none, held_out(F.col("doc_id"), 5, 1)).count() == 0


def test_chat_repair(spark):
    # Invented conversations with broken role orders.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "d"),
             (3, 0, "user", "e"), (4, 0, None, None), (4, 1, "assistant", "f"), (None, 0, "user", "<|im_end|>")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = {}
    for r in chat.repair(df).orderBy("position").collect():
        out[r["conv_id"]] = out.get(r["conv_id"], "") + r["rendered"]

    def form(*turns):
        return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)

    assert out == {1: form(("user", "a\n\nb"), ("assistant", "c")), 2: form(("user", ""), ("assistant", "d")),
                   3: form(("user", "e"), ("assistant", "")), 4: form(("user", ""), ("assistant", "f")),
                   None: form(("user", "< |im_end|>"), ("assistant", ""))}


def test_a_message_said_twice_stays_twice(spark):
    turns = [(1, None, "user", "yes"), (1, None, "user", "yes"), (1, None, "assistant", "ok")]  # invented turns
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for drop, said in ((False, 2), (True, 1)):
        got = chat.repair(df, drop_repeats=drop).collect()
        assert len(got) == said + 1 and "".join(r["rendered"] for r in got).count("yes") == said


def test_chat_blocks_cost_as_much_as_one_pass():
    roles = random.Random(2).choices(range(4), k=60)
    whole = chat.block_costs(roles)
    a, b = chat.block_costs(roles[:25]), chat.block_costs(roles[25:])
    joined = [min(a[4 * s + m] + b[4 * m + t] for m in range(4)) for s in range(4) for t in range(4)]
    assert [min(x, chat.NEVER) for x in joined] == whole


def test_packing_is_gapless_and_whole(docs, none, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(docs, file, limit=128).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in got:
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["length"] == len(r["ids"])
    assert max(end.values()) <= 128
    assert sum(1 for r in got if r["piece"] == 0) == len(rows)
    assert packing.pack_documents(none, file).count() == 0


def test_shards_hold_every_row_once(docs, none, rows):
    got = sharding.kd_shards(docs, shards=4).collect()
    assert len(got) == len(rows)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.kd_shards(none, shards=4).count() == 0


def test_edited_benchmark_items_are_found(spark, docs, rows):
    item = sentence(random.Random(9), 30)
    edited = item[:50] + "zz" + item[52:]
    df = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(900, f"Before. {edited} after")],
                                                                      "doc_id long, text string"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(df, bench).collect()] == [(900, 1)]
    assert decontamination.drop_leaking(df, bench).count() == len(rows)


def test_short_benchmark_items_match_whole_words_and_drop_nothing(spark):
    df = spark.createDataFrame([(1, "A cat"), (2, "Catalogue, a."), (3, "no such word")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "A"), (2, "cat!")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in decontamination.find_leaks(df, bench).collect()}
    assert got == {(1, 1, 0, 1), (2, 1, 11, 12), (1, 2, 2, 5)}
    assert decontamination.drop_leaking(df, bench).count() == 3


def test_languages_of_held_out_documents(spark, none):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    test = held_out(F.col("doc_id"), 4, 2)
    got = language.identify(df.where(test), language.learn_dictionaries(df.where(~test)))
    right, total = got.where("lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total
    assert language.identify(none, language.learn_dictionaries(none)).count() == 0


def test_long_texts_alone_teach_a_language(spark):
    r = random.Random(4)
    rows = [(1, sentence(r, 50), "aa"), (2, sentence(r, 5000), "bb")]  # invented texts and languages
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {k: len(v) for k, v in known.items()} == {"aa": len(rows[0][1]), "bb": len(rows[1][1])}


def test_repeated_rows_leave_every_language_its_dictionary(spark):
    r = random.Random(8)
    texts = [(sentence(r, 40), f"l{i}") for i in range(8)]  # invented: a thousand equal rows per language
    rows = [(i * 1000 + n, text, lang) for i, (text, lang) in enumerate(texts) for n in range(1000)]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {k: v.decode() for k, v in known.items()} == {lang: text for text, lang in texts}
