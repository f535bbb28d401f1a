"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random planes form one bucket code per
table; vectors at a small angle agree in most signs and meet in some table.  What
travels to the buckets is a short sketch of each vector, more such signs.  Only
vectors whose sketch nearly agrees with another one in the bucket are fetched, and
compared by their exact cosine.  A pair counts in the first table where it meets, so
nothing has to be deduplicated, and buckets send out one row per vector, never one
per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.components import connected_components
from starloom.llm.stored import join_counted, stored

#: Chance that a pair exactly at the threshold meets in no table.
MISS = 0.002
#: Signs in a sketch, and the chance that the sketches of a pair at the threshold differ too much.
SKETCH_SIGNS, SKETCH_MISS = 128, 0.0005
#: Buckets with more vectors are compared block by block, each pair of blocks apart.
BLOCK_ROWS = 2048
#: Vectors of one label that a random bucket holds on average.
BUCKET_ROWS = 256


def table_plan(rows: int, min_cosine: float) -> tuple[int, int]:
    """Signs per code and number of tables for ``rows`` vectors under one label.

    Codes get one sign more whenever the rows double, so buckets keep their size;
    the tables then follow from the chance that a pair may be missed.
    """
    bits = min(30, max(6, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS + 1))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - agree))


def sketch_limit(min_cosine: float) -> int:
    """In how many signs the sketches of a pair at ``min_cosine`` may differ."""
    differ, seen = math.acos(min_cosine) / math.pi, 0.0
    for signs in range(SKETCH_SIGNS + 1):
        seen += math.comb(SKETCH_SIGNS, signs) * differ ** signs * (1 - differ) ** (SKETCH_SIGNS - signs)
        if seen >= 1 - SKETCH_MISS:
            return signs
    return SKETCH_SIGNS


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _coder(bits: int, tables: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each vector its bucket code in every table, and its sketch in two halves."""
    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * bits + SKETCH_SIGNS))
                signs = _matrix(part.column("vector")).astype(np.float64) @ planes > 0
                codes = (signs[:, SKETCH_SIGNS:].reshape(-1, tables, bits) @ weights).astype(np.int32)
                halves = np.packbits(signs[:, :SKETCH_SIGNS], axis=1).view(np.int64)
                yield pa.record_batch(
                    [*part.columns, pa.array(list(codes), pa.list_(pa.int32())), *map(pa.array, halves.T.copy())],
                    names=[*part.schema.names, "codes", "signs_a", "signs_b"])
    return add_codes


def _meetings(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that a group has to compare, as row numbers; rows of a group are
    consecutive.  A group of two blocks only compares rows of different blocks."""
    group, block = table.column("group").to_numpy(), table.column("block").to_numpy()
    cross = table.column("low").to_numpy() != table.column("high").to_numpy()
    ends = np.searchsorted(group, group, side="right")
    left, step = np.arange(len(group)), 1
    while len(left := left[left + step < ends[left]]):
        a = left[~cross[left] | (block[left] != block[left + step])]
        yield a, a + step
        step += 1


def _with_company(limit: int) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """Keep the rows whose sketch differs in at most ``limit`` signs from another one of their group."""
    def keep(table: pa.Table) -> Iterator[pa.RecordBatch]:
        signs = [table.column(name).to_numpy().view(np.uint64) for name in ("signs_a", "signs_b")]
        near = np.zeros(len(table), dtype=bool)
        for a, b in _meetings(table):
            close = sum(np.bitwise_count(half[a] ^ half[b]) for half in signs) <= limit
            near[a[close]] = near[b[close]] = True
        yield from table.drop_columns(["signs_a", "signs_b"]).filter(pa.array(near)).to_batches()
    return keep


def _linked(min_cosine: float) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """Compare the vectors of each group: how many each one is linked with, and the first of those it can reach."""
    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        sizes = table.column("size").to_numpy()
        for size in np.unique(sizes):
            yield _links(table.filter(pa.array(sizes == size)).combine_chunks(), min_cosine)
    return link


def _links(table: pa.Table, min_cosine: float) -> pa.RecordBatch:
    ids, copies, which = (table.column(name).to_numpy() for name in ("id", "copies", "table"))
    codes = _matrix(table.column("codes").combine_chunks())
    vectors = _matrix(table.column("vector").combine_chunks()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = [np.empty((2, 0), dtype=np.int64)]
    for a, b in _meetings(table):
        near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine
        a, b = a[near], b[near]
        earlier = np.arange(codes.shape[1]) < which[a][:, None]
        new = ~((codes[a] == codes[b]) & earlier).any(axis=1)
        found.append(np.stack([a[new], b[new]]))
    a, b = np.concatenate(found, axis=1)
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    out = np.flatnonzero(links)
    return pa.record_batch({"id": ids[out], "links": links[out], "other": ids[root[out]]})


def _by_group(handle: Callable[[pa.Table], Iterator[pa.RecordBatch]]) \
        -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hand over whole groups, as many at a time as a batch completes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            group = table.column("group").to_numpy()
            if not len(group):
                continue
            whole = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if whole:
                yield from handle(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None:
            yield from handle(rest)
    return run


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label", seed: int = 7) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``min_cosine``.

    Returns per row the id, ``n_links`` (other vectors it is linked with),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether that is
    its own).  Links that hashing misses (at most 1 in 400 at the threshold, fewer
    above it) are the only ones left out; every returned link has been verified.
    Null, empty and zero vectors, those with null or non-finite components, and rows
    with a null label or id link with nothing.  Vectors of different length are never
    compared.  Equal vectors form a class first, so they cost no pairs.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label"))
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)) \
        .withColumn("size", F.size("vector").cast("long")) \
        .withColumn("key", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(seed), "vector")))
    class_of = ["label", "size", "key"]
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(largest, min_cosine)
    distinct = usable.groupBy(*class_of).agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                             F.first("vector").alias("vector"))
    classes = stored(distinct.mapInArrow(_coder(bits, tables, seed), T.StructType(
        [*distinct.schema.fields, T.StructField("codes", T.ArrayType(T.IntegerType())),
         T.StructField("signs_a", T.LongType()), T.StructField("signs_b", T.LongType())])), "vectors")
    entries = classes.select("id", "label", "size", "signs_a", "signs_b", F.posexplode("codes").alias("table", "code")) \
        .select("id", "signs_a", "signs_b", "table", F.xxhash64("label", "size", "table", "code").alias("bucket"))
    large = entries.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS) \
        .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = join_counted(entries, stored(large, "large-buckets"), "bucket", "left") \
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks)) \
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")) \
        .select("id", "table", "block", "low", "high", F.xxhash64("bucket", "low", "high").alias("group"),
                "signs_a", "signs_b") \
        .repartition("group").sortWithinPartitions("group", "block", "id")
    company = dealt.mapInArrow(_by_group(_with_company(sketch_limit(min_cosine))),
                               "id long, table int, block long, low long, high long, group long")
    pairs = company.join(classes.select("id", "copies", "size", "vector", "codes"), "id") \
        .repartition("group").sortWithinPartitions("group", "block", "id")
    found = stored(pairs.mapInArrow(_by_group(_linked(min_cosine)), "id long, links long, other long"), "found")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.join(links, "id", "left").join(groups, classes.id == groups.node, "left").select(
        *class_of, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = usable.select("id", *class_of).join(result, class_of).groupBy("id") \
        .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
