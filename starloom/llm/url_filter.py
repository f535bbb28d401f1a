"""URL filtering: a blocked Bloom filter lets possible hits through to an exact join.

The few rules are tested in place.  The filter of the listed addresses has a bounded
size whatever the list's length, so it can always be broadcast; a fuller filter only
sends more false hits on to the exact join, which removes them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import BROADCAST_ROWS, join_counted, stored

#: A block is four 64-bit words; each key sets two bits in every word.
BLOCK_BITS = 256
BITS_PER_KEY = 12
#: 32 MB of filter words at most.
MAX_BLOCKS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query fields that name a visit or referrer and not a page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.substring_index(_after_scheme(url), "/", 1), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url)))


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, ``www.``, default port, closing
    slash, fragment or tracking fields, and the other query fields sorted.  Null without
    a ``://``."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    fields = F.array_sort(F.filter(F.split(query, "&"), lambda f: (f != "") & ~f.rlike(TRACKING)))
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    return F.when(F.instr(url, "://") > 0, F.concat_ws(
        "?", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")),
        F.when(F.size(fields) > 0, F.array_join(fields, "&"))))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _masks(key: Column) -> list[Column]:
    bits = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    bit = lambda k: F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int"))
    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(4)]


def build_filter(keys: DataFrame, count: int) -> tuple[DataFrame, int]:
    """The filter of the column ``key``: a row of four words per block, and the number of blocks."""
    blocks = min(MAX_BLOCKS, max(1, math.ceil(count * BITS_PER_KEY / BLOCK_BITS)))
    masks = keys.select(_block(F.col("key"), blocks).alias("block"),
                        *[m.alias(f"w{i}") for i, m in enumerate(_masks(F.col("key")))])
    return masks.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)]), blocks


def flag_possible(rows: DataFrame, words: DataFrame, blocks: int) -> DataFrame:
    """Each row under the column ``row``, its ``key``, and whether that may be in the filter: true for all
    keys that are, and for a few that aren't.  A null ``key`` never is."""
    probe = [F.col(f"w{i}").bitwiseAND(m) == m for i, m in enumerate(_masks(F.col("key")))]
    found = F.col("key").isNotNull() & probe[0] & probe[1] & probe[2] & probe[3]
    return rows.select("row", "key", _block(F.col("key"), blocks).alias("block")) \
        .join(F.broadcast(words), "block", "left") \
        .select("row", "key", F.coalesce(found, F.lit(False)).alias("possible"))


def possible_hits(candidates: DataFrame, words: DataFrame, blocks: int) -> DataFrame:
    """Rows whose ``key`` may be in the filter: all that are, and a few that aren't."""
    return flag_possible(candidates.select(F.struct("*").alias("row"), "key"), words, blocks) \
        .where("possible").select("row.*")


def join_marked(rows: DataFrame, marked: DataFrame, on: str, how: str, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join wide rows with a stored table of distinct, narrow ones; ``how`` is left, left_semi or left_anti.

    Up to ``limit`` marked rows are broadcast.  Beyond that their filter lets the other
    rows straight through, and only possible hits are shuffled for the exact join.
    """
    count = marked.count()
    if count <= limit:
        return rows.join(F.broadcast(marked), on, how)
    key = F.col(on).cast("string").alias("key")
    flagged = flag_possible(rows.select(F.struct("*").alias("row"), key), *build_filter(marked.select(key), count))
    hits = flagged.where("possible").select("row.*").join(marked, on, how)
    if how == "left_semi":
        return hits
    return flagged.where("NOT possible").select("row.*").unionByName(hits, allowMissingColumns=True)


def _fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, with its verdict; else null."""
    longest_first = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    host, path = F.col("host"), F.col("path")
    fitting = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(
        F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Allow or block every page by its address.

    The longest rule that fits decides; without one, an address whose canonical form is
    that of an address in ``listed`` (column ``url``) is blocked, and any other is allowed.
    Returns per row the id, ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``is_listed``.  Null
    addresses and those without ``://`` have an empty host and path and are allowed.  Only
    pages that pass the filter are joined with the list, and each of their addresses
    once, so frequent ones cost no more than rare ones.
    """
    entries = stored(listed.select(canonical_url(F.col("url")).alias("key")).where("key IS NOT NULL").distinct(), "listed")
    url = F.col(url_col)
    flagged = flag_possible(pages.select(F.struct(
        F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")).alias("row"),
        canonical_url(url).alias("key")), *build_filter(entries, entries.count()))
    possible = flagged.where("possible")
    confirmed = stored(possible.select("key").distinct().join(entries.hint("shuffle_hash"), "key")
                       .withColumn("is_listed", F.lit(True)), "confirmed")
    judged = flagged.where("NOT possible").unionByName(
        join_counted(possible, confirmed, "key", "left"), allowMissingColumns=True)
    is_listed = F.coalesce("is_listed", F.lit(False))
    return judged.select("row.*", is_listed.alias("is_listed")).withColumn("best", _fitting_rule(rules)).select(
        F.col("id").alias(id_col), "host", "path", "best.rule",
        F.coalesce("best.verdict", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"), "is_listed")
