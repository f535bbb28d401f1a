"""Archives, conversations, addresses and vectors on small made-up rows."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import warc
from starloom.llm.archive_run import archive_round_trip
from starloom.llm.chat import escape, format_windows, read_windows, unescape
from starloom.llm.similar_vectors import similar_vectors
from starloom.llm.url_filter import Rule, build_filter, join_marked, judge_urls, possible_hits


def test_archives_return_every_payload(spark):
    inner = b"a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    payloads = [inner, b"", None, b"\xff\x00\r\n\r\n", b"same", b"same", b"same"]
    rows = [(i, None if i == 3 else f"http://a.org/{i}\nx", p, "GET / HTTP/1.1\r\n\r\n", f"pageId: {i}") for i, p in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "page_id long, target_uri string, payload binary, request string, metadata string")
    got = {r.page_id: r for r in archive_round_trip(captures, "page_id").collect()}
    for i, payload in enumerate(payloads):
        payload = payload or b""
        last = max(k for k, p in enumerate(payloads) if (p or b"") == payload)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert got[i].n_requests == got[i].n_metadata == 1
    assert archive_round_trip(captures.limit(0), "page_id").count() == 0


def test_captures_follow_ties_in_either_direction(spark):
    rows = [("r1", "response", ["q1"]), ("q1", "request", None), ("m1", "metadata", ["q1"]), ("m2", "metadata", ["r1"]),
            ("alone", "metadata", ["gone"])]
    got = {r.capture_id: r for r in warc.assemble_captures(
        spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")).collect()}
    assert set(got) == {"r1", "alone"} and got["alone"].response is None
    assert [x.record_id for x in got["r1"].requests] == ["q1"]
    assert [x.record_id for x in got["r1"].metadata] == ["m1", "m2"]


def test_escaping_is_reversible(spark):
    # Made-up texts full of template marks.
    texts = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<\\\\|", "<s>", "plain < | text", "[\\INST]", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("back")).collect()
    assert all(r.t == r.back and "<|" not in r.e and "[INST]" not in r.e and "</s>" not in r.e for r in rows)


def test_chat_windows_train_each_answer_once_within_the_budget(spark):
    turns = [(1, 0, "system", "be kind")] + [(1, k, "assistant" if k % 2 == 0 else "user", f"{k} " + "word " * (k % 7 * 10)) for k in range(1, 60)]
    turns += [(2, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (3, None, "assistant", "only"), (4, 0, "system", "alone")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("n", F.lit("kept out"))
    windows = format_windows(frame, budget=400, history=100)
    first = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(first) > 3 and all(len(r.text.encode()) <= 4 * 400 and r.text.startswith("<|turn|>system") for r in first)
    assert all(r.n_repeated >= 1 for r in first[1:])
    read = {r.conv_id: r for r in read_windows(windows).collect()}
    for conv in (1, 2, 3, 4):
        rows = sorted((t or 0, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [tuple(t) for t in read[conv].turns] == [(r, x) for _, r, x in rows]
        assert read[conv].trained == [x for _, r, x in rows if r == "assistant"]


def test_url_rules_and_lists(spark):
    rules = [Rule("allow", "org"), Rule("block", "bad.org", "/x")]
    urls = ["https://www.Bad.org/x1?q", "http://notbad.org/x", "http://bad.org", "http://list.net/a/?utm_source=1", "//nothing",
            None, "ftp://u@b.org:80/#f", "http://list.net/ab", "http://list.net/a", "http://list.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    listed = spark.createDataFrame([("https://www.list.net/a#top",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, rules).collect()}
    assert got == {
        0: ("www.bad.org", "/x1", "bad.org/x", "block"), 1: ("notbad.org", "/x", "org/", "allow"), 2: ("bad.org", "", None, "allow"),
        3: ("list.net", "/a/", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("u@b.org:80", "/", None, "allow"), 7: ("list.net", "/ab", None, "allow"), 8: ("list.net", "/a", None, "block"), 9: ("list.net", "/a", None, "block")}


def test_filter_passes_all_keys_and_few_others(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    words, blocks = build_filter(keys, 5000)
    assert possible_hits(keys, words, blocks).count() == 5000
    assert possible_hits(spark.range(5000, 25000).select(F.concat(F.lit("k"), "id").alias("key")), words, blocks).count() < 800


def test_marked_rows_join_alike_with_and_without_a_filter(spark):
    rows = spark.createDataFrame([(i if i % 50 else None, f"text {i}", i) for i in range(2000)], "doc_id long, text string, w0 long")
    marked = spark.createDataFrame([(i, "m") for i in range(0, 6000, 3)], "doc_id int, mark string")
    for how in ("left", "left_semi", "left_anti"):
        filtered, plain = (join_marked(rows, marked, "doc_id", how, limit) for limit in (10, 10_000))
        assert filtered.columns == plain.columns
        assert sorted(filtered.collect(), key=repr) == sorted(plain.collect(), key=repr)
        assert filtered.count() == (2000 if how == "left" else 653 if how == "left_semi" else 1347)


def test_url_verdicts_equal_a_plain_version(spark):
    """Made-up addresses from parts that meet every rule, with repeats."""
    rules = [Rule("allow", "org"), Rule("block", "a.org", "/es/"), Rule("block", "a.org", "/en/1"), Rule("allow", "com", "/fr/")]
    hosts, paths = ["a.org", "x.a.org", "ba.org", "A.ORG", "org", "b.com", "com", "c.net", ""], ["", "/", "/es/1", "/en/12", "/fr/", "/e"]
    urls = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?x=/es/", "#/fr/")] * 2
    banned = {"c.net/e", "b.com/es/1", "a.org/es/1"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([(f"https://{b}",) for b in banned], "url string")
    for row in judge_urls(pages, listed, rules).collect():
        page = urls[row.page_id].split("://")[1]
        bare = page.split("?")[0].split("#")[0]
        host, slash, rest = bare.partition("/")
        host, path = host.lower(), slash + rest
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        verdict = best.verdict if best else "block" if host + path in banned and "?" not in page else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.host + best.path, verdict), page


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:20] + .1 * rng.standard_normal((20, 16)), np.repeat(base[:1], 30, axis=0)]).astype(np.float32)
    labels = [i % 2 for i in range(60)] + [i % 2 for i in range(20)] + [0] * 30
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [None] * 16, 0), (905, [1.0], 0)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= .93) & (np.array(labels)[:, None] == np.array(labels))
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id == np.flatnonzero(near[i]).min() for i in range(60))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))


def test_few_links_at_the_threshold_are_missed(spark):
    """Pairs just above the threshold among many vectors of one label, with buckets of several blocks."""
    rng = np.random.default_rng(1)
    first = rng.standard_normal((3000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away = rng.standard_normal(first.shape)
    away -= (away * first).sum(axis=1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    second = .932 * first + (1 - .932 ** 2) ** .5 * away
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(np.concatenate([first, second]))],
                                 "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r for r in similar_vectors(rows).collect()}
    found = sum(got[i + 3000].component_id == i and got[i].n_links == got[i + 3000].n_links == 1 for i in range(3000))
    assert found >= 2970


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.similar_vectors.BLOCK_ROWS", 20)
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.standard_normal((3, 16)), 60, axis=0)
    vectors = centres + .25 * rng.standard_normal(centres.shape)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in similar_vectors(rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= .93).sum(axis=1) - 1
    assert sum(want) > 1000
    assert all(got[i] <= want[i] for i in range(len(want)))
    assert sum(got.values()) >= .99 * sum(want)
