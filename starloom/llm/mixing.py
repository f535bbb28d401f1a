"""Mixing of sources to target weights.

Weights go down a tree of columns, such as domain, language and source.  Each node
shares out its tokens among its children by weight; a child that has too little
gives what it can, and its siblings take over the rest.  Only when all of them are
used up does the shortage reach their parent's siblings.  Each leaf then delivers
whole epochs of its documents and a token-prefix of one more, in a seeded order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.stored import join_counted, stored

#: Documents of a leaf are added up in slices of about this many.
SLICE_ROWS = 10_000


def text_tokens(text: Column) -> Column:
    """Estimated tokens of a text: one for every four bytes, and one at least."""
    return F.ceil((F.coalesce(F.octet_length(text), F.lit(0)) + 1) / 4)


def share_out(supply: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
              fraction: float, epochs: int) -> DataFrame:
    """Give each leaf its ``budget`` of tokens.

    ``supply`` has a row per leaf: ``levels``, ``tokens`` and ``docs``.  ``weights`` maps a level to the
    weights of its values; a value that it doesn't name weighs 1, and one that weighs 0 is left
    out.  ``fraction`` of all tokens is shared out, each leaf giving at most ``epochs``
    times what it has.
    """
    def weight_at(level: str) -> Column:
        return F.coalesce(*[F.when(F.col(level) == value, F.lit(float(w))) for value, w in weights.get(level, {}).items()],
                          F.lit(1.0))

    # What hangs below a weight of 0 has nothing to give, so that its siblings get its share.
    wanted = reduce(and_, [weight_at(level) > 0 for level in levels])
    nodes = supply.withColumn("most", F.when(wanted, F.col("tokens") * epochs).otherwise(0))
    total = nodes.agg(F.sum("tokens")).first()[0] or 0
    nodes = nodes.withColumn("budget", F.lit(fraction * total))
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[:depth + 1]
        children = nodes.groupBy(*here).agg(F.sum("most").alias("most"), F.first("budget").alias("parent")) \
            .withColumn("weight", weight_at(level)) \
            .withColumn("full_at", F.coalesce(F.try_divide("most", "weight"), F.lit(0.0)))
        # Children fill up in the order of tokens per weight; the level at which the rest
        # shares evenly is the highest of all these.
        order = Window.partitionBy(*above).orderBy("full_at", *[F.col(c) for c in here])
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(0, Window.unboundedFollowing)
        level_here = F.coalesce(F.try_divide(
            F.col("parent") - F.coalesce(F.sum("most").over(before), F.lit(0)), F.sum("weight").over(after)), F.lit(0.0))
        shared = children.withColumn("fill", level_here) \
            .withColumn("fill", F.max("fill").over(Window.partitionBy(*above))) \
            .select(*[F.col(c).alias(f"k_{c}") for c in here],
                    F.least("most", F.col("fill") * F.col("weight")).alias("share"))
        same = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in here]
        nodes = nodes.join(shared, same).drop(*[f"k_{c}" for c in here], "budget").withColumnRenamed("share", "budget")
    return nodes


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], fraction: float = 0.8,
        epochs: int = 4, seed: int = 11, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose how often each document enters the mixture.

    ``levels`` names the tree's levels from the top and gives their columns; null is a
    value like any other.  Returns the rows of ``docs`` that are chosen, with ``mix_copies`` (1 up
    to ``epochs``) and ``mix_tokens``.  In its last, partial epoch a leaf gives the documents
    that come first in a seeded order, up to its budget and never past it; rows with
    equal ids come or go together.  An empty table gives an empty result.  The two result
    columns replace those of an earlier mixture.
    """
    docs = docs.drop("mix_copies", "mix_tokens")
    names = [f"_mix_{name}" for name in levels]
    leaves = [column.cast("string").alias(name) for name, column in zip(names, levels.values())]
    rows = docs.select("*", *leaves, text_tokens(F.col(text_col)).alias("mix_tokens"))
    supply = stored(rows.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens"), F.count("*").alias("docs")), "supply")
    targets = share_out(supply, names, {f"_mix_{k}": v for k, v in weights.items()}, fraction, epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    targets = stored(targets.select(
        F.xxhash64(*names).alias("leaf"), whole.alias("whole"),
        (F.col("budget") - whole * F.col("tokens")).alias("part"),
        F.ceil(F.col("docs") / SLICE_ROWS).alias("slices")), "targets")

    # The seeded order is that of a hash; find the last hash that still fits, slice by slice.
    place = lambda whole: F.xxhash64(F.lit(seed), whole, F.col(id_col))
    slim = join_counted(rows.select(F.col(id_col), F.xxhash64(*names).alias("leaf"), "mix_tokens"), targets, "leaf", "inner") \
        .withColumn("place", place("whole")) \
        .withColumn("slice", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * F.col("slices")))
    slim = stored(slim.select("leaf", "part", "slice", "place", "mix_tokens"), "places")
    upto = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slim.groupBy("leaf", "slice").agg(F.sum("mix_tokens").alias("sum")) \
        .select("leaf", "slice", F.coalesce(F.sum("sum").over(upto), F.lit(0)).alias("base"))
    inside = Window.partitionBy("leaf", "slice").orderBy("place")  # equal places are summed together
    last = slim.withColumn("sum", F.sum("mix_tokens").over(inside)).join(slices, ["leaf", "slice"]) \
        .where(F.col("base") + F.col("sum") <= F.col("part")).groupBy("leaf").agg(F.max("place").alias("last"))
    cuts = stored(targets.join(last, "leaf", "left")
                  .select(F.col("leaf").alias("_mix_leaf"), F.col("whole").alias("_mix_whole"), F.col("last").alias("_mix_last")), "cuts")
    more = F.coalesce((place("_mix_whole") <= F.col("_mix_last")).cast("int"), F.lit(0))
    return join_counted(rows.withColumn("_mix_leaf", F.xxhash64(*names)), cuts, "_mix_leaf", "inner") \
        .withColumn("mix_copies", (F.col("_mix_whole") + more).cast("int")).where("mix_copies > 0") \
        .select(*docs.columns, "mix_copies", "mix_tokens")
