"""Near-duplicate documents by one-permutation MinHash.

Each text becomes the set of its distinct five-word shingles.  One hash function
deals the shingles into bins and keeps the smallest hash of each; an empty bin
borrows the value of a bin that a random order of its own picks among the filled
ones (optimal densification), so that short texts get full signatures too.  Bands
of bins give bucket keys.  In each bucket all documents are first paired with one or
two centres alone, and the pairs are confirmed on the full shingle sets.  That joins
most groups of copies.  Where a bucket still holds documents of several groups, these
are then compared with each other too, so that two that match each other but no centre
are found; such comparisons leave one row per document and never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.stored import bound_batches, join_counted, stored
from starloom.llm.url_filter import join_marked
from starloom.llm.words import find_words, free_memory, mix, shingle_hashes, text_slices

SHINGLE_WORDS = 5
BINS = 128
BAND_BINS = 4
#: Two sets are linked when 100 * common >= 75 * union.
PERCENT = 75
#: Buckets with more texts or shingles are compared block by block, each pair of blocks apart.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1_000_000

#: For each bin its own random order of all bins.
_ORDER = np.argsort(np.argsort(
    mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1)).reshape(BINS, BINS), axis=1), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set of hashes."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values = np.empty(BINS, dtype=np.uint64)
    values[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        values[empty] = shingles[first][_ORDER[np.ix_(empty, filled)].argmin(axis=1)]
    return values


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.reshape(len(signatures), BINS // BAND_BINS, BAND_BINS)
    keys = np.broadcast_to(np.arange(BINS // BAND_BINS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_BINS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, k])
    return keys.view(np.int64)


def _bands(sets: list[np.ndarray]) -> pa.Array:
    """The bucket keys of each set; null for an empty one."""
    signatures = np.array([signature(s) for s in sets if len(s)], dtype=np.uint64)
    keys = iter(_band_keys(signatures.reshape(-1, BINS)))
    return pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_memory()
    for batch in batches:
        for row, data, text_at in text_slices(batch.column(1)):
            sets = list(shingle_hashes(find_words(data, text_at, fold_case=True), SHINGLE_WORDS))
            sums = [(int(mix(s).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(s))) if len(s) else (0, 0)
                    for s in sets]
            yield pa.record_batch({
                "id": batch.column(0).slice(row, len(sets)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "sum_key": pa.array(np.array([a for a, _ in sums], np.uint64).view(np.int64)),
                "xor_key": pa.array(np.array([b for _, b in sums], np.uint64).view(np.int64)),
                "bands": _bands(sets),
            })


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_memory()
    for batch in batches:
        for row, data, text_at in text_slices(batch.column(1)):
            sets = list(shingle_hashes(find_words(data, text_at, fold_case=True), SHINGLE_WORDS))
            yield pa.record_batch({"id": batch.column(0).slice(row, len(sets)), "bands": _bands(sets),
                                   "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def _join_parts(group: pa.Table) -> np.ndarray:
    """The components of a group's texts after comparing those of different components.

    A pair that shares an earlier bucket too is left to that one.
    """
    root, block = group.column("component").to_numpy().copy(), group.column("block").to_numpy()
    band, cross = group.column("band")[0].as_py(), group.column("low")[0] != group.column("high")[0]
    bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(root), -1)[:, :band]
    shingles = group.column("shingles").combine_chunks()
    size = shingles.value_lengths().to_numpy().astype(np.int64)
    at = np.cumsum(size) - size
    distinct, code = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    mark = np.zeros(len(distinct), dtype=bool)
    # Texts of the largest component come last, where they meet no others.
    _, part, members = np.unique(root, return_inverse=True, return_counts=True)
    order = np.lexsort((part, members[part]))
    for k, i in enumerate(order[:-1]):
        others = order[k + 1:]
        others = others[(root[others] != root[i]) & (not cross or block[others] != block[i])
                        & (100 * np.minimum(size[others], size[i]) >= PERCENT * np.maximum(size[others], size[i]))]
        others = others[~(bands[others] == bands[i]).any(axis=1)]
        if not len(others):
            continue
        own, upto = code[at[i]:at[i] + size[i]], np.cumsum(size[others])
        first = upto - size[others]
        mark[own] = True
        common = np.add.reduceat(mark[code[np.repeat(at[others] - first, size[others]) + np.arange(upto[-1])]],
                                 first, dtype=np.int64)
        mark[own] = False
        near = others[100 * common >= PERCENT * (size[i] + size[others] - common)]
        if len(near):
            joined = np.append(root[near], root[i])
            root[np.isin(root, joined)] = joined.min()
    return root


def _compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components; rows of a group are consecutive."""
    free_memory()

    def links(table: pa.Table) -> pa.RecordBatch:
        key, before = table.column("group").to_numpy(), table.column("component").to_numpy()
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        after = np.concatenate([_join_parts(table.slice(a, b - a)) for a, b in zip(starts, [*starts[1:], len(key)])])
        moved = before != after
        return pa.record_batch({"a": before[moved], "b": after[moved]})

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("group").to_numpy()
        last = int(np.flatnonzero(key != key[-1])[-1]) + 1 if (key != key[-1]).any() else 0
        if last or waiting and waiting[-1].column("group")[-1].as_py() != key[-1]:
            yield links(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))  # the last group may go on in the next batch
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def _deal(rest: DataFrame) -> DataFrame:
    """Deal the texts of buckets with several components into groups to compare.

    The members of a bucket's largest component needn't meet each other: they are cut into
    blocks of their own (with numbers below 0), and only the other texts travel to all
    blocks.  So one stray text among a million copies is sent to each block of
    copies, and each copy is sent once.
    """
    parts = rest.groupBy("bucket", "component").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    blocks = lambda texts, shingles: F.ceil(F.greatest(texts / BLOCK_ROWS, shingles / BLOCK_SHINGLES))
    main = F.max(F.struct("texts", "component", "shingles")).alias("main")
    buckets = parts.groupBy("bucket").agg(main, F.count("*").alias("parts"), F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles")) \
        .where("parts > 1").select(
            "bucket", F.col("main.component").alias("main"), blocks(F.col("main.texts"), F.col("main.shingles")).alias("main_blocks"),
            blocks(F.col("texts") - F.col("main.texts"), F.col("shingles") - F.col("main.shingles")).alias("blocks"))
    is_main, zero, one = F.col("component") == F.col("main"), F.lit(0).cast("long"), F.lit(1).cast("long")
    others = F.sequence(zero, F.col("blocks") - one)
    return join_counted(rest, stored(buckets, "blocks"), "bucket", "inner") \
        .withColumn("block", F.when(is_main, -one - F.pmod(F.xxhash64("id"), "main_blocks"))
                    .otherwise(F.pmod(F.xxhash64("id"), "blocks"))) \
        .withColumn("with", F.explode(F.when(is_main, others).otherwise(
            F.concat(others, F.sequence(-F.col("main_blocks"), -one))))) \
        .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")) \
        .withColumn("group", F.xxhash64("bucket", "low", "high"))


def _part_links(rest: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that still share a bucket, found by comparing their texts."""
    rest = stored(rest.join(groups, rest.id == groups.node, "left")
                  .select("id", "n_shingles", "band", "bucket", F.coalesce("component", "id").alias("component")), "rest")
    dealt = _deal(rest)
    return dealt.join(sets.where("size(shingles) > 0"), "id") \
        .select("group", "component", "band", "block", "low", "high", "bands", "shingles") \
        .repartition("group").sortWithinPartitions("group").mapInArrow(_compare_parts, "a long, b long").distinct()


def _star_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of distinct texts that share a bucket, one of them a centre of it; and the
    bucket entries of all texts that share one with others but aren't its centre.

    The member that meets most others over all its buckets is a centre: the text
    from which the others were copied is the closest to all of them.  The one with
    the smallest id is another.
    """
    entries = classes.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    entries = stored(entries.join(shared, "bucket"), "buckets")
    weight = entries.groupBy("id").agg(F.sum("members").alias("weight"))
    centres = entries.join(weight, "id").groupBy("bucket").agg(
        F.max_by(F.struct("id", "n_shingles"), F.struct("weight", -F.col("id"))).alias("busiest"),
        F.min(F.struct("id", "n_shingles")).alias("lowest"))
    met = stored(entries.join(centres, "bucket"), "met")
    pairs = met.select("id", "n_shingles", F.explode(F.array("busiest", "lowest")).alias("centre")) \
        .where("id != centre.id") \
        .where(100 * F.least("n_shingles", "centre.n_shingles")
               >= PERCENT * F.greatest("n_shingles", "centre.n_shingles")) \
        .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()
    rest = met.where("id NOT IN (busiest.id, lowest.id) AND members > IF(busiest.id = lowest.id, 2, 3)") \
        .select("id", "n_shingles", "band", "bucket")
    return pairs, rest


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a similarity of 0.75 or more.

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id``
    (the smallest id reachable over links) and ``kept`` (the row whose id that is).
    Texts with equal sets form a class before any pair is made, so large groups of
    exact copies cost no pairs.  Null, empty and wordless texts have an empty set and
    stay alone.  Ids must be whole numbers; rows that repeat an id belong together,
    and rows with a null id keep a null component.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    sketches = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _sketches, "id long, n_shingles long, sum_key long, xor_key long, bands array<long>"), "sketches")
    set_key = ["sum_key", "xor_key", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*set_key)
                     .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")
    pairs, rest = _star_pairs(classes)
    pairs = stored(pairs, "pairs")
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(rest.select("id")).distinct(),
                    "wanted")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(join_marked(texts, wanted, "id", "left_semi")
                  .mapInArrow(_full_sets, "id long, bands array<long>, shingles array<long>").dropDuplicates(["id"]), "sets")
    common = F.size(F.array_intersect("a_set", "b_set"))
    links = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b") \
        .where(100 * common >= PERCENT * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")
    groups = connected_components(links)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                  .union(_part_links(rest, groups, sets)))
    labelled = classes.join(groups, classes.id == groups.node, "left") \
        .select(*set_key, F.coalesce("component", "id").alias("component"))
    return sketches.drop("bands").join(labelled, set_key, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"))


def keep_distinct(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest id stays.

    Rows that repeat an id are one document and stay together, as do rows with a null id."""
    copies = near_duplicate_groups(docs, id_col, text_col).where("NOT kept").select(id_col).distinct()
    return join_marked(docs, stored(copies, "copies"), id_col, "left_anti")
