"""Near duplicates, licences, quality, toxicity, mixing and packing on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import licenses, mixing, near_duplicates, packing, quality, queries, tokens, toxicity
from starloom.llm.words import find_words, text_slices

DOCS = "doc_id long, text string, component string, n_words int"  # two names that clash with results
ODD = [(900, None, "x", 1), (901, "", "x", 1), (902, " \n\t", "x", 1), (None, "no id at all", "x", 1)]


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edited"
    return " ".join(words)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), []
    for _ in range(25):
        text = _prose(rng, rng.choice([3, 12, 60, 400]))
        rows += [text, text.upper(), *(_edited(rng, text, rng.choice([1, 2, 5])) for _ in range(3))]
    rows += ["same line"] * 40
    sets = [_shingles(t) for t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)] + ODD, DOCS)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [got[i].component_id for i in range(len(rows))] == group
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert all(got[i].component_id == i and got[i].n_shingles == 0 for i in (900, 901, 902))
    kept = near_duplicates.keep_distinct(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group)) + len(ODD)


def test_near_duplicates_within_a_family_of_form_letters(spark):
    rng, n = random.Random(6), 400
    form, shared = _prose(rng, 400), [_prose(rng, 20) for _ in range(n // 2)]
    letters = [f"{form} {shared[i % (n // 2)]} {_prose(rng, 62)}" for i in range(n)]  # i and i + n / 2 are a pair
    sets = [_shingles(t) for t in letters]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert all(alike(i, i + n // 2) >= .75 for i in range(n // 2))
    assert all(alike(a, b) < .75 for a in range(n) for b in range(a) if a - b != n // 2)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(letters)], DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i % (n // 2) for i in range(n)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=8), st.integers(0, 60))
def test_fullest_multiset_is_the_best_one(counts, room):
    sums = {0}
    for length, copies in counts.items():
        sums = {s + k * length for s in sums for k in range(copies + 1)}
    chosen = packing.fullest(counts, room)
    assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
    assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_places_every_piece_once(spark):
    rng = random.Random(1)
    lengths = [2048] * 5 + [680] * 90 + [rng.randint(1, 2047) for _ in range(500)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long").withColumn("first", F.lit("kept"))
    got = packing.pack(pieces, ["id"]).collect()
    assert sorted((r.id, r.length) for r in got) == list(enumerate(lengths))
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(lengths) / 2048 * 1.05 + 1
    assert packing.pack(pieces.limit(0), ["id"]).count() == 0


def test_copies_are_cut_to_fill_windows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1099).alias("text"))
    got = packing.pack(tokens.token_pieces(docs.coalesce(2), path).drop("ids"), ["doc_id", "start"]).collect()
    assert sum(r.length for r in got) == 400 * 1100
    assert len({r.sequence_id for r in got}) <= 400 * 1100 / 2048 * 1.05 + 1


def test_packed_sequences_hold_the_tokens(spark):
    from tokenizers import Tokenizer
    rng = random.Random(8)
    texts = [_prose(rng, rng.choice([3, 50, 900, 3000])) for _ in range(40)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = {}
    for r in sorted(queries.pack_documents(docs).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(packed.setdefault(r.doc_id, []))
        packed[r.doc_id] += ids
    assert packed == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_token_pieces_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a test, isn't it? 2024", "a b c ́d", "x<|endoftext|>y <|ENDOFTEXT|>", None, "", "Straße ÉCOLE 你好 " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.start): r for r in tokens.token_pieces(docs, path).collect()}
    count = 0
    for i, text in enumerate(texts):
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
        for a in range(0, len(ids), 2048):
            part, count = ids[a:a + 2048], count + 1
            assert np.frombuffer(got[i, a].ids, "<u4").tolist() == part and got[i, a].doc_tokens == len(ids)
    assert len(got) == count


def test_shortage_goes_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10, 1), ("a", "y", 1000, 1), ("b", "z", 1000, 1)],
                                   "top string, leaf string, tokens long, docs long")
    got = {r.leaf: round(r.budget) for r in mixing.share_out(supply, ["top", "leaf"], {}, 400 / 2010, 1).collect()}
    assert got == {"x": 10, "y": 190, "z": 200}


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else None) for i in range(2000)] + [(5000, None, "en"), (5001, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("budget", F.lit(1))
    mix = lambda frame: mixing.mix(frame, {"lang": F.col("lang")}, {"lang": {"en": 1}}, fraction=.6, epochs=3)
    got = mix(docs).collect()
    tokens_of = Counter()
    for r in got:
        assert 1 <= r.mix_copies <= 3
        tokens_of[r.lang] += r.mix_copies * r.mix_tokens
    assert tokens_of["en"] == pytest.approx(tokens_of[None], rel=.02)
    assert sorted(got, key=str) == sorted(mix(docs.repartition(5)).collect(), key=str)
    assert mix(docs.limit(0)).count() == 0


def test_licenses(spark):
    rows = [(1, "x " * 100 + "This file is under the MIT-License. mit license", "", 0), (2, "Licensed under CC BY-NC 4.0.", "", 0),
            (3, "redistribution and use in source or binary forms, with no modification, are permitted", "", 0),
            (4, "a general public license; an Apache license", "", 0), (5, "cc by the way, license", "", 0), *ODD]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 105, 107, "mit")
    assert (got[2].labels, got[2].base_labels, got[2].n_base, got[2].first_word) == ("cc-by-nc", "", 0, None)
    assert got[3].labels == "bsd" and 0 < got[3].score <= 1
    assert (got[4].base_labels, got[4].first_word, got[4].last_word) == ("apache,gpl", 1, 5)
    assert got[5].labels == "" and got[900].n_words == got[901].n_words == 0


def test_quality_statistics_and_verdicts(spark):
    rng = random.Random(2)
    good = [_prose(rng, 120) for _ in range(60)]
    bad = ["!! ".join(_prose(rng, 120).upper().split()) for _ in range(30)]
    texts = good + bad + ["one two three\n\none two three\n é #|\n " * 20]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 90, 2)] + [(7, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in range(60, 90))
    last = got[90]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines) == (160, 20 * 25, 40, 57)
    assert last.base_failed and last.n_repeat_words == 160
    assert got[900].n_words == got[902].n_words == 0 and not got[901].kept


def _words(texts):
    (_, data, text_at), = text_slices(pa.array(texts))
    return find_words(data, text_at, fold_case=True)


def test_gradient_equals_finite_differences():
    words = _words(["you are here today my friend", "what a day"])
    network = toxicity.Network(np.unique(words.hash)[:4], seed=1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    known, (at, _) = toxicity.vocabulary(words, network.known), toxicity.windows(words)
    at, labels = np.where(at >= 0, known.inverse[at], -1), np.array([1.0, 0.0])

    def loss():
        z = network.forward(network.inputs(known), at)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, grad in network.gradient(known, network.inputs(known), at, labels).items():
        weights, (rows, grad) = network.weights[name], grad if isinstance(grad, tuple) else (None, grad)
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        there = place if rows is None else (rows[place[0]], place[1])
        value, step = weights[there], 1e-4
        weights[there] = value + step
        up = loss()
        weights[there] = value - step
        down, weights[there] = loss(), value
        assert (up - down) / (2 * step) == pytest.approx(float(grad[place]), rel=1e-3, abs=1e-6)


def test_toxicity_finds_insults_anywhere_in_unseen_texts(spark):
    rng = random.Random(4)
    insult = lambda: rng.choice(["zwokking", "zwokker", "grumptious"])  # made-up insults
    rows, labels = [], []
    for i in range(400):
        words = _prose(rng, rng.choice([20, 90, 400])).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), insult())
        rows.append((i, " ".join(words), "x", 1))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    network = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 300)
    scores = dict(docs.select("doc_id", toxicity.toxicity(network, F.col("text"))).collect())
    right = [(scores[i] >= toxicity.THRESHOLD) == bool(label) for i, label in labels[300:]]
    assert np.mean(right) >= .95
    assert scores[900] == scores[901] == scores[902] == 0


def test_threshold_heeds_long_clean_texts(spark):
    rng, rows = random.Random(9), []
    for i in range(300):
        words, toxic = _prose(rng, 60 if i % 8 else 3000).split(), i % 8 in (1, 2)
        for _ in range(3):  # a made-up insult, and a harmless word that looks like it
            if toxic or i % 8 == 0:
                words.insert(rng.randrange(len(words)), "zwokking" if toxic else "zwokkilm")
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    scores = dict(docs.select("doc_id", toxicity.toxicity(network, F.col("text"))).collect())
    assert [scores[i] >= toxicity.THRESHOLD for i, _, _ in rows] == [bool(t) for _, _, t in rows]
