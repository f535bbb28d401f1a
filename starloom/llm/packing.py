"""Packing of pieces into sequences of fixed capacity with minimum bin slack.

Only the number of pieces of each length matters for a plan, and there are at most
``capacity`` lengths.  So the plan is made from those counts: again and again the
longest piece left opens a sequence, and a subset-sum search over a bitset finds
the lengths that fill it closest to capacity.  The same filling is repeated as often
as the counts allow.  Pieces are then numbered per length and take their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.stored import stored

CAPACITY = 2048
#: Pieces of one length are numbered in chunks of about this many rows, each with up to 8 KB of ids.
CHUNK_ROWS = 5_000


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within their counts, whose sum is closest to ``room``
    without passing it; longer lengths are tried first."""
    reached, steps, goal = 1, [], 1 << room
    within = (goal << 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        copies, part = min(counts[length], room // length), 1
        steps.append((length, reached))
        while copies > 0:
            take = min(part, copies)
            reached |= (reached << take * length) & within
            copies -= take
            part *= 2
        if reached & goal:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: rows of length, number of its first piece, pieces,
    pieces in each sequence, first sequence, offset in the sequence."""
    left, used, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        filling = fullest(rest, capacity - longest)
        filling[longest] = filling.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in filling.items()), 0
        for length, each in sorted(filling.items(), reverse=True):
            places.append((length, used[length], each * times, each, sequence, offset))
            used[length] += each * times
            left[length] -= each * times
            offset += each * length
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(pieces: DataFrame, order: list[str | Column], capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and any others, which are
    kept; ``order`` names the columns that tell pieces apart.  Sequences are gapless
    from offset 0.  An empty table gives an empty result.  The counts per length (at
    most ``capacity`` rows) are all that reaches the driver.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        plan(counts, capacity),
        "length long, first long, pieces long, each long, first_sequence long, first_offset long")
    chunks = spark.createDataFrame([(n, -(-c // CHUNK_ROWS)) for n, c in counts.items()],
                                   "length long, chunks long")
    # All columns travel in one, so that none clashes with those used here.
    dealt = pieces.select("length", F.struct(*order).alias("key"), F.struct("*").alias("piece")) \
        .join(F.broadcast(chunks), "length").withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks")).drop("chunks")
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "chunk").count() \
        .select("length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    number = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("key")) - 1
    numbered = dealt.withColumn("number", number).join(bases, ["length", "chunk"]) \
        .select("length", "piece", (F.col("number") + F.col("base")).alias("number"))
    inside = (numbered.length == places.length) & (numbered.number >= places["first"]) \
        & (numbered.number < places["first"] + places.pieces)
    nth = F.col("number") - F.col("first")
    return numbered.join(F.broadcast(places), inside).select(
        "piece.*", (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * numbered.length).alias("offset"))
