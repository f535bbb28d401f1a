"""Bounded comparisons of hot buckets, and mixtures against a plain version.  All rows are made up."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import mixing, near_duplicates


def test_a_stray_text_meets_all_copies_once(spark):
    n = 20_000
    rest = spark.range(n + 3).select("id", F.lit(60).cast("long").alias("n_shingles"), F.lit(0).alias("band"), F.lit(9).cast("long").alias("bucket"),
                                     F.when(F.col("id") < n, 0).otherwise(F.col("id")).cast("long").alias("component"))
    dealt = near_duplicates._deal(rest).select("id", "group").cache()
    assert dealt.where(F.col("id") < n).count() == n
    assert dealt.count() < n + 3 * (n / near_duplicates.BLOCK_ROWS + 3)
    assert dealt.groupBy("group").count().agg(F.max("count")).first()[0] < 2 * near_duplicates.BLOCK_ROWS
    strays = dealt.where(F.col("id") >= n).withColumnRenamed("id", "stray")
    met = dealt.join(strays, "group").where("id != stray").select("id", "stray").distinct()
    assert met.count() == 3 * n + 3 * 2


def _shared(leaves, weights, budget, depth=0):
    """Plain version: give each child its weight's share, and what the full ones leave to the others."""
    if depth == 2:
        return {leaf: min(budget, most) for leaf, most in leaves.items()}
    children = defaultdict(dict)
    for leaf, most in leaves.items():
        children[leaf[depth]][leaf] = most
    weight = {c: weights[depth].get(c, 1.0) for c in children}
    room = {c: sum(x.values()) for c, x in children.items()}
    open_, got = {c for c in children if weight[c]}, dict.fromkeys(children, 0.0)
    while open_:
        level = (budget - sum(got[c] for c in children if c not in open_)) / sum(weight[c] for c in open_)
        full = {c for c in open_ if room[c] <= level * weight[c]}
        for c in full or open_:
            got[c] = min(room[c], level * weight[c])
        open_ = open_ - full if full else set()
    return {leaf: share for c, x in children.items() for leaf, share in _shared(x, weights, got[c], depth + 1).items()}


@settings(max_examples=12, deadline=None)
@given(st.dictionaries(st.tuples(st.sampled_from("ab"), st.sampled_from("xyz")), st.integers(1, 1000), min_size=1),
       st.sampled_from([0, 1, 5]), st.sampled_from([0, 2]))
def test_budgets_equal_a_plain_version(spark, supply, a, x):
    weights = [{"a": float(a)}, {"x": float(x)}]
    usable = {leaf: 2 * n if all(w.get(v, 1) for w, v in zip(weights, leaf)) else 0 for leaf, n in supply.items()}
    want = _shared(usable, weights, 0.7 * sum(supply.values()))
    rows = spark.createDataFrame([(*leaf, n, 1) for leaf, n in supply.items()], "p string, q string, tokens long, docs long")
    got = {(r.p, r.q): r.budget for r in mixing.share_out(rows, ["p", "q"], dict(zip("pq", weights)), 0.7, 2).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * (1 + want[k]) for k in want)


def test_weight_zero_and_mixing_again(spark):
    docs = spark.createDataFrame([(i, "word " * 20, "en" if i % 2 else "de") for i in range(100)], "doc_id long, text string, lang string")
    once = mixing.mix(docs, {"lang": F.col("lang")}, {"lang": {"de": 0}}, fraction=0.4, epochs=1)
    assert {r.lang for r in once.collect()} == {"en"} and once.count() == 40
    assert mixing.mix(once, {"lang": F.col("lang")}, {}, fraction=1, epochs=1).columns == once.columns
