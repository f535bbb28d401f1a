"""The prefixes that conversations share, as a trie built in bursts.

A conversation is a path of turn ids.  Equal paths are merged first.  The others lie in
containers, each under the head of the trie that all its paths start with; at first one
container under the root holds everything, spread over all tasks.  An oversized container
bursts: its head grows by what all its paths have in common, and they move into new
containers by their next turn.  When no container is too large any more, each is sorted
in one task and swept into nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.stored import join_counted, stored
from starloom.llm.words import free_memory

#: A turn in a path: 16 bytes that identify its role and text, and 4 with its number of words.
STEP = 20
#: Turns of different conversations that a container may hold.
CONTAINER_TURNS = 10_000
#: Ids of equal conversations that are joined to one text before they meet in one task.
ID_BLOCK = 4096

#: Digest of no ids.
NO_ENDS = hashlib.sha256().hexdigest()
BATCH_ROWS = 2000

#: What tells containers apart: the node above the head, the head's depth and its last turn.
BOX = ["parent", "head", "turn"]
_PATH = pa.schema({"path": pa.binary(), "n": pa.int64(), "conv": pa.int64(), "ends": pa.string()})
_HEADS = pa.list_(pa.struct({"conv": pa.int64(), "depth": pa.int32()}))
_NODE = pa.schema({"conv": pa.int64(), "depth": pa.int32(), "parent": pa.int64(), "n_convs": pa.int64(),
                   "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(), "ends": pa.string(),
                   "heads": _HEADS})


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(part), schema)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation with its path."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    step = F.concat(F.substring(F.sha2(said, 256), 1, 32), F.lpad(F.hex(words), 8, "0"))
    steps = turns.select("conv", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                                          step.alias("step")).alias("t"))
    if conversations is not None:
        steps = steps.unionByName(conversations.distinct().withColumn("t", F.lit(None).cast(steps.schema["t"].dataType)))
    return steps.groupBy("conv").agg(F.array_sort(F.collect_list("t")).alias("t")) \
        .select("conv", F.unhex(F.array_join("t.step", "")).alias("path"))


def _merged(blocks: Iterator[dict]) -> dict:
    """Join the sorted id blocks of equal conversations: their number, smallest id and digest of all ids."""
    whole = next(blocks)
    digest = hashlib.sha256(whole["ids"].encode())
    for block in blocks:
        whole["n"] += block["n"]
        digest.update(b"," + block["ids"].encode())
    return whole | {"ends": digest.hexdigest()}


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return _in_batches((_merged(blocks) for _, blocks in groupby(rows, key=itemgetter("same"))), _PATH)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Distinct paths with the number, smallest id and digest of the conversations that take them."""
    block = F.floor(F.col("conv") / ID_BLOCK)
    blocks = paths.groupBy(F.substring(F.sha2("path", 256), 1, 40).alias("same"), block.alias("block")).agg(
        F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv").alias("conv"),
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("same").sortWithinPartitions("same", "block") \
        .mapInArrow(_merge_equal, "path binary, n long, conv long, ends string")


def _common(low: bytes, high: bytes) -> int:
    """The number of turns that two paths share at their start."""
    n = 0
    while low[n:n + STEP] == high[n:n + STEP] and n < len(low):
        n += STEP
    return n // STEP


def _words(path: bytes, depth: int) -> int:
    return int.from_bytes(path[depth * STEP - 4:depth * STEP], "big") if depth else 0


def _nodes(container: Iterator[dict]) -> list[dict]:
    """The nodes of one container, whose distinct paths come sorted, each node after its parent."""
    nodes, trail, before = [], [], b""  # trail: the current path's nodes, from the container's head on
    for row in container:
        path, head = row["path"], row["head"]
        if trail:
            del trail[_common(before, path) - head + 1:]
        for depth in range(head + len(trail), len(path) // STEP + 1):
            node = {"depth": depth, "above": trail[-1] if trail else None, "conv": row["conv"], "n_convs": 0,
                    "words": _words(path, depth), "ends": NO_ENDS, "n_children": 0, "n_leaves": 0, "saved": 0,
                    "heads": None if trail else row["heads"], "parent": row["parent"] if head else None}
            trail.append(node)
            nodes.append(node)
        for node in trail:
            node["n_convs"] += row["n"]
            node["conv"] = min(node["conv"], row["conv"])
        trail[-1]["ends"], before = row["ends"], path
    for node in reversed(nodes):
        node["saved"] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] = node["n_leaves"] or 1
        if above := node["above"]:
            node["parent"] = above["conv"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved"] += node["saved"]
    return nodes


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted containers into nodes, one container at a time."""
    free_memory()
    rows = (row for batch in batches for row in batch.to_pylist())
    return _in_batches((node for _, container in groupby(rows, key=itemgetter(*BOX)) for node in _nodes(container)), _NODE)


def _agreement(low: bytes, high: bytes, head: int) -> tuple[int, list[int]]:
    """How many turns all paths between two have in common, and the words of those from the head on."""
    depth = _common(low, high)
    return depth, [_words(low, d) for d in range(head, depth + 1)]


def _oversized(live: DataFrame, limit: int) -> DataFrame:
    """The containers to burst, each with the node where its paths part."""
    boxes = live.groupBy(*BOX).agg(
        F.sum(F.length("path") / STEP - F.col("head") + 1).alias("turns"), F.count("*").alias("paths"),
        F.min(F.struct("path", "ends")).alias("low"), F.max("path").alias("high"),
        F.sum("n").alias("n"), F.min("conv").alias("conv"), F.any_value("heads").alias("heads"))
    agreement = F.udf(_agreement, "struct<depth:int,words:array<long>>", useArrow=False)
    parting = boxes.where((F.col("turns") > limit) & (F.col("paths") > 1)) \
        .withColumn("at", agreement("low.path", "high", "head"))
    return parting.select(
        *BOX, "heads", "conv", "n", F.col("at.depth").alias("depth"),
        F.transform("at.words", lambda w: (F.col("n") - 1) * w).alias("saves"),
        # A path that ends where the others go on is the smallest one.
        F.when(F.length("low.path") == F.col("at.depth") * STEP, F.col("low.ends")).otherwise(NO_ENDS).alias("ends"))


def _into_boxes(live: DataFrame, burst: DataFrame) -> DataFrame:
    """Move the paths of burst containers into new ones by their next turn."""
    new = burst.select(*BOX, F.col("conv").alias("above"), "depth")
    return join_counted(live, new, BOX, "inner").where(F.length("path") > F.col("depth") * STEP).select(
        F.col("above").alias("parent"), (F.col("depth") + 1).alias("head"),
        F.substring("path", F.col("depth") * STEP + 1, F.lit(STEP)).alias("turn"),
        "path", "n", "conv", "ends", F.array_append("heads", F.struct(F.col("above").alias("conv"), "depth")).alias("heads"))


def _head_nodes(bursts: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes above the containers, with what lies below them summed up."""
    below = swept.where(F.col("heads").isNotNull()).select("heads", "n_leaves", "saved").unionByName(bursts.select(
        "heads", F.lit(0).cast("long").alias("n_leaves"), F.aggregate("saves", F.lit(0).cast("long"), lambda a, b: a + b).alias("saved")))
    sums = below.select(F.size("heads").alias("last"), "n_leaves", "saved", F.posexplode("heads").alias("k", "h")) \
        .groupBy("h.conv", "h.depth").agg(
            F.count_if(F.col("k") == F.col("last") - 1).alias("children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below"))
    last = F.size("saves") - 1
    return bursts.join(sums, ["conv", "depth"]).select(
        "*", F.posexplode("saves").alias("k", "save")).select(
        "conv", (F.col("head") + F.col("k")).alias("depth"),
        F.when(F.col("k") > 0, F.col("conv")).when(F.col("head") > 0, F.col("parent")).alias("parent"),
        F.col("n").alias("n_convs"), F.when(F.col("k") == last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("below") + F.aggregate(F.slice("saves", F.col("k") + 1, F.size("saves")), F.lit(0).cast("long"), lambda a, b: a + b)).alias("saved"),
        F.when(F.col("k") == last, F.col("ends")).otherwise(NO_ENDS).alias("ends"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The trie of all conversations' first turns: one row for each distinct start.

    A node of depth d stands for a sequence of d turns (role and text); its members are the
    conversations that start with it.  The root has depth 0 and all members.  Returns

    * ``conv_id``: the smallest member; together with ``depth`` it names the node;
    * ``parent_conv_id``: that of the node above, null for the root;
    * ``n_convs`` and ``n_children``, and ``n_leaves``: the childless nodes from here down;
    * ``saved_tokens``: the words that need no second pass if each node's last turn is
      processed once for all its members, summed from here down;
    * ``ends_sha256``: digest of the ids, ascending and joined by commas, of the members
      that have no further turn.

    Null roles and texts count as empty.  Turns are ordered by number, nulls first, and equal
    numbers by role and a digest of the text; repeated rows are turns of their own.  Rows
    without a conversation id belong to no conversation.  ``conversations`` may name
    further ones (in ``conv_col``) that have no turns.  No conversations give no rows.
    The turn ids of one conversation, 20 bytes each, must fit in a task.
    """
    id_ = F.col(conv_col).cast("long").alias("conv")
    rows = turns.select(id_, F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    more = None if conversations is None else conversations.select(id_).where("conv is not null")
    start = _distinct_paths(_paths(rows.where("conv is not null"), more)).select(
        F.lit(0).cast("long").alias("parent"), F.lit(0).alias("head"), F.lit(b"").alias("turn"), "path", "n", "conv", "ends",
        F.array().cast("array<struct<conv:long,depth:int>>").alias("heads"))
    live, settled, bursts = stored(start, "paths"), [], []
    while True:
        burst = stored(_oversized(live, container_turns), "bursts")
        if burst.isEmpty():
            break
        settled.append(join_counted(live, burst.select(*BOX), BOX, "left_anti"))
        bursts.append(burst)
        live = stored(_into_boxes(live, burst), "paths")
    containers = reduce(DataFrame.unionByName, settled, live)
    swept = stored(containers.repartition(*BOX).sortWithinPartitions(*BOX, "path").mapInArrow(_sweep, from_arrow_schema(_NODE)), "nodes")
    nodes = swept.drop("heads")
    if bursts:
        nodes = nodes.unionByName(_head_nodes(reduce(DataFrame.unionByName, bursts), swept))
    return nodes.select(F.col("conv").alias(conv_col), F.col("depth").cast("long").alias("depth"),
                        F.col("parent").alias(f"parent_{conv_col}"), "n_convs", "n_children", "n_leaves",
                        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
