"""Ranked lexical search, reversed: the documents are streamed through an index of the items.

Searches with many items over far more documents need no index of the documents.  The
items' terms form an inverted index that is broadcast.  Each task counts its documents' terms,
looks them up, and keeps the best documents of each item in bounded heaps; the tasks'
heaps are then merged.  Items that would make too large an index are searched in several blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.stored import bound_batches, stored
from starloom.llm.words import find_words, free_memory, text_slices

#: Terms are runs of letters, digits and characters outside ASCII.
BETWEEN_TERMS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Distinct terms of items, each item counted apart, that one index holds on average.
BLOCK_TERMS = 1_000_000
#: Scores that a task works out at once.
STEP = 1 << 20


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index: the items that hold each term, and how often."""

    terms: np.ndarray   # hashes of the terms, sorted
    first: np.ndarray   # where each term's entries begin, and the end
    item: np.ndarray    # entries: an item's number
    repeats: np.ndarray
    n_items: int


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, text_at in text_slices(batch.column(1)):
            words = find_words(data, text_at, BETWEEN_TERMS, fold_case=True)
            for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                terms, repeats = _counted(words.hash[a:b])
                yield pa.record_batch({
                    "number": pa.repeat(batch.column(0)[row + k], len(terms)),
                    "term": pa.array(terms.view(np.int64)), "repeats": pa.array(repeats, pa.int64())})


def _index(terms: pa.Table, n_items: int) -> ItemIndex:
    hashes = terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    distinct, first = np.unique(hashes[order], return_index=True)
    return ItemIndex(distinct, np.append(first, len(order)), terms["place"].to_numpy()[order],
                     terms["repeats"].to_numpy()[order], n_items)


def _count_terms(wanted):
    """For each document its number of terms, and the wanted ones among them with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        terms = wanted.value.terms
        for batch in batches:
            for row, data, text_at in text_slices(batch.column(1)):
                words = find_words(data, text_at, BETWEEN_TERMS, fold_case=True)
                sizes = np.diff(words.first)
                place = np.searchsorted(terms, words.hash)
                place[place == len(terms)] = 0
                hit = np.flatnonzero(terms[place] == words.hash) if len(terms) else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(len(sizes)), sizes)[hit]
                keys, counts = _counted(doc * max(len(terms), 1) + place[hit])
                borders = np.searchsorted(keys, np.arange(len(sizes) + 1) * max(len(terms), 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc": batch.column(0).slice(row, len(sizes)), "size": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(borders, (keys % max(len(terms), 1)).astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(borders, counts)})
    return count


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Documents' ids and sizes; then, for each of their terms, the row, the term and its count."""
    doc, size = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    rows = np.repeat(np.arange(len(doc)), np.diff(batch.column(2).offsets.to_numpy()))
    return doc, size, rows, *(batch.column(k).flatten().to_numpy() for k in (2, 3))


def _holders(n_terms: int):
    """In how many documents each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch)[3], minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(term, pa.int64()), "df": pa.array(total[term])})
    return count


@dataclass
class Heaps:
    """The best documents of each item so far."""

    room: int
    item: np.ndarray
    doc: np.ndarray
    score: np.ndarray
    least: np.ndarray  # per item the score that a document must reach

    def push(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[item]
        item, doc, score = (np.concatenate(pair) for pair in (
            (self.item, item[good]), (self.doc, doc[good]), (self.score, score[good])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order, last = order[rank < self.room], order[rank == self.room - 1]
        self.least[item[rank == self.room - 1]] = score[last]
        self.item, self.doc, self.score = item[rank < self.room], doc[order], score[order]


def _search(index, weights, n_docs: int, n_terms: int, top: int):
    """Stream the documents' term counts through the index and give back this task's heaps."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        items, weight = index.value, weights.value
        none = np.zeros(0, dtype=np.int64)
        heaps = Heaps(top, none, none, none, np.ones(items.n_items, dtype=np.int64))
        for batch in batches:
            doc, size, row, term, count = _flat(batch)
            m = 100 - 25 + (25 * size * n_docs) // max(n_terms, 1)
            value = weight[term] * ((1_000_000_000 * count) // (1000 * count + 12 * m[row]))
            entries = items.first[term + 1] - items.first[term]
            upto, at = np.concatenate(([0], np.cumsum(entries))), 0
            borders = np.searchsorted(row, np.arange(len(doc) + 1))  # a document is never cut
            while at < len(doc):
                end = int(np.searchsorted(upto[borders], upto[borders[at]] + STEP, side="right")) - 1
                end = min(max(end, at + 1), len(doc))
                part = slice(borders[at], borders[end])
                n, start = entries[part], items.first[term[part]]
                entry = np.repeat(start - (upto[part] - upto[borders[at]]), n) + np.arange(n.sum())
                pairs = np.repeat(row[part] - at, n) * items.n_items + items.item[entry]
                gain = np.repeat(value[part], n) * items.repeats[entry]
                order = np.argsort(pairs, kind="stable")
                pairs, first = np.unique(pairs[order], return_index=True)
                if len(pairs):
                    heaps.push(pairs % items.n_items, doc[at + pairs // items.n_items], np.add.reduceat(gain[order], first))
                at = end
        yield pa.record_batch({"place": heaps.item, "doc": heaps.doc, "score": heaps.score})
    return search


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each item by the summed weights of the terms that they share.

    Terms are lower-cased (A-Z only).  A rare term weighs more than a frequent one, more
    occurrences add less and less, and long documents count for less.  All sums are
    exact integers.  Returns the item's id, ``rank`` from 1, the document's id (long) and
    ``score``, above 0; equal scores are ranked by the document's id.

    Null and empty texts match nothing.  Each row of ``items`` is searched by itself, so
    a repeated row gives repeated results.  Other columns are ignored.  One item's distinct
    terms must fit in a task; beyond ``block_terms``, items are dealt into blocks, each
    with its own pass over the documents.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    numbered = stored(items.select(F.monotonically_increasing_id().alias("number"), F.col(item_col).alias("item"),
                                   F.col(item_text_col).alias("text")), "items")
    terms = stored(numbered.select("number", "text").mapInArrow(_item_terms, "number long, term long, repeats long"), "terms")
    blocks = max(1, math.ceil(terms.count() / block_terms))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        part = _search_block(texts, terms.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block), top)
        found = part if found is None else found.union(part)
    return found.join(numbered.select("number", "item"), "number") \
        .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def _search_block(texts: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """Search with the items of one block, whose terms are bounded."""
    spark = texts.sparkSession
    entries = terms.toArrow()
    numbers, place = np.unique(entries["number"].to_numpy(), return_inverse=True)
    index = _index(entries.append_column("place", pa.array(place, pa.int64())), len(numbers))
    shared = spark.sparkContext.broadcast(index)
    counts = stored(texts.mapInArrow(_count_terms(shared), "doc long, size long, terms array<int>, counts array<long>"), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = counts.mapInArrow(_holders(len(index.terms)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(index.terms), dtype=np.int64)
    df[holders["term"].to_numpy()] = holders["df"].to_numpy()
    weights = spark.sparkContext.broadcast(np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64))
    best = counts.mapInArrow(_search(shared, weights, n_docs, n_terms, top), "place long, doc long, score long")
    names = spark.createDataFrame(pa.table({"place": np.arange(len(numbers)), "number": numbers}))
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(F.broadcast(names), "place").select("number", "rank", "doc", "score")
