"""Ranked search and byte-pair encoding against plain versions, on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import byte_pairs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_search(docs, items, top):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n_docs, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    df, rows = Counter(t for c in counts.values() for t in c), []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 25 + (25 * sizes[i] * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("block_terms", [1_000_000, 25])
def test_ranked_search_equals_a_plain_one(spark, block_terms):
    rng = random.Random(4)
    words = [*("".join(rng.choices("abcÀß中7", k=rng.randint(1, 3))) for _ in range(60)), "The", "the"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .\n")]
    items = [(i, text(rng.choice([1, 8, 30]))) for i in range(12)] + [(50, None), (51, "absent"), (3, "the the the"), (None, "the")]
    got = ranked_search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int"), top=7, block_terms=block_terms)
    assert sorted(map(tuple, got.collect()), key=repr) == _plain_search(docs, items, 7)


def test_ranked_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codecs(vocabulary):
    from tokenizers import Tokenizer
    return byte_pairs.BytePairs(vocabulary), Tokenizer.from_file(vocabulary)


PARTS = st.sampled_from([" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "the", " The", "'s", "'ll", "don't", "é", "ß", "12", "!?",
                         "<|endoftext|>", "<|endo", "中", "😀", "՘", "\U00010940", "\r\n"]) | st.text(max_size=6)


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=14))
def test_encoding_equals_the_library(codecs, parts):
    own, library = codecs
    text = "".join(parts)
    ids = own.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


def test_slices_and_endless_words(codecs, monkeypatch):
    own, library = codecs
    monkeypatch.setattr(byte_pairs, "SLICE", 50)
    for text in ("a  b\n\n c " * 300, "ab" * 50_000, " " * 3000, "naïve café, " * 90):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoded_tables_round_trip(spark, codecs, vocabulary):
    texts = [None, "", " ", "same", "same", "A few words, <|endoftext|> and more.", "long " * 200_000]
    docs = spark.createDataFrame([(i, t, "kept", [7]) for i, t in enumerate(texts)], "id long, text string, note string, ids array<int>")
    encoded = byte_pairs.encode_texts(docs, vocabulary)
    assert encoded.columns == ["id", "note", "ids"]
    assert {r.id: r.ids for r in encoded.collect()} == {
        i: codecs[1].encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    back = byte_pairs.decode_ids(encoded.withColumn("text", F.lit("old")), vocabulary)
    assert {r.id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
