"""Quality rules: simple text statistics and a likelihood ratio of hashed n-grams.

Byte n-grams are hashed into a fixed number of buckets and counted over trusted
texts and over the whole corpus.  A text's score is the mean log ratio of the two
distributions over its n-grams: how much likelier a trusted text is to look so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import bound_batches, stored
from starloom.llm.url_filter import join_marked
from starloom.llm.words import Words, find_words, free_memory, mix, text_slices

GRAM_BYTES = 3
BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Share of trusted texts that the score may reject, at most.
LOST = 0.001
#: Scores are compared in steps of this size.
STEP = 0.01


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte."""
    n = max(0, len(data) - GRAM_BYTES + 1)
    code = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM_BYTES):
        code = (code << np.uint32(8)) | data[k:k + n]
    code *= np.uint32(2654435761)
    return code >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[end] - total[start]


def _gram_ends(text_at: np.ndarray) -> np.ndarray:
    """Where the n-grams that lie whole inside each text end."""
    return np.maximum(text_at[:-1], text_at[1:] - GRAM_BYTES + 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams over a whole partition: in all texts and in the trusted ones."""
    free_memory()
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        trusted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for row, data, text_at in text_slices(batch.column(0)):
            grams, ends = _gram_buckets(data), _gram_ends(text_at)
            edge = np.zeros(len(data) + 1, dtype=np.int8)
            np.add.at(edge, text_at[:-1], 1)
            np.add.at(edge, ends, -1)
            inside = np.cumsum(edge[:len(grams)]) > 0
            counts[0] += np.bincount(grams[inside], minlength=BUCKETS)
            for k in np.flatnonzero(trusted[row:row + len(ends)]):
                counts[1] += np.bincount(grams[text_at[k]:ends[k]], minlength=BUCKETS) if ends[k] - text_at[k] > 20_000 \
                    else _sparse_count(grams[text_at[k]:ends[k]], counts[1])
    seen = np.flatnonzero(counts[0])
    yield pa.record_batch({"bucket": pa.array(seen, pa.int64()), "corpus": counts[0][seen], "trusted": counts[1][seen]})


def _sparse_count(grams: np.ndarray, into: np.ndarray) -> int:
    np.add.at(into, grams, 1)
    return 0


def _repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier one, and words in three-word runs that occur again."""
    texts = len(words.text_at) - 1
    lines = find_words(words.data, words.text_at, b"\n")
    text_of = np.repeat(np.arange(texts), np.diff(lines.first))
    filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    text_of, keys = text_of[filled], lines.hash[filled]
    _, first = np.unique(mix(keys + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    same_lines = np.bincount(text_of, minlength=texts) - np.bincount(text_of[first], minlength=texts)

    h, n = words.hash, len(words.hash)
    text_of = np.repeat(np.arange(texts), np.diff(words.first))
    covered = np.zeros(n, dtype=bool)
    if n >= 3:
        runs = (h[:-2] * np.uint64(3) + mix(h[1:-1])) * np.uint64(5) + mix(h[2:] + text_of[2:].astype(np.uint64))
        at = np.flatnonzero(text_of[:-2] == text_of[2:])
        _, inverse, count = np.unique(mix(runs[at]), return_inverse=True, return_counts=True)
        again = at[count[inverse] > 1]
        for k in range(3):
            covered[again + k] = True
    return same_lines, _sums(covered, words.first[:-1], words.first[1:])


STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"


def _statistics(ratios: np.ndarray):
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_memory()
        for column in batches:
            parts = []
            for _, data, text_at in text_slices(column):
                words = find_words(data, text_at)
                start, end = text_at[:-1], text_at[1:]
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                symbols = _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), start, end)
                grams, ends = _gram_buckets(data), _gram_ends(text_at)
                score = _sums(ratios[grams], start.clip(max=len(grams)), ends.clip(max=len(grams))) / np.maximum(ends - start, 1)
                parts.append([np.diff(words.first), _sums(chars[words.end] - chars[words.start], words.first[:-1], words.first[1:]),
                              symbols, *_repeats(words), score])
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.float64()]
            names = [field.split()[0] for field in STATISTICS.split(", ")]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    measure.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(measure, STATISTICS)


def gram_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of trusted texts to the corpus for each bucket, with one added to each count.

    Every text of ``docs`` is counted; ``trusted_ids`` has the ids of trusted ones.  Only
    the sums, one row per bucket, reach the driver.
    """
    bound_batches(docs.sparkSession)
    flags = trusted_ids.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct().withColumn("trusted", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = join_marked(texts, stored(flags, "trusted"), "id", "left").select("text", "trusted")
    counts = marked.mapInArrow(_count_grams, "bucket long, corpus long, trusted long") \
        .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect()
    both = np.ones((2, BUCKETS))
    for bucket, corpus, trusted in counts:
        both[:, bucket] += corpus, trusted
    share = both / both.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def with_statistics(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", name: str = "quality") -> DataFrame:
    """Add a struct of each whole text's statistics and mean log ratio, and ``base_failed``: fewer than
    50 words, or more than half of the words in repeated three-word runs."""
    few = F.col(f"{name}.n_words") < MIN_WORDS
    repeated = 100 * F.col(f"{name}.n_repeat_words") > 50 * F.col(f"{name}.n_words")
    return docs.withColumn(name, _statistics(ratios)(F.col(text_col))) \
        .withColumn(name, F.col(name).withField("base_failed", few | repeated))


def score_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score below which a text is rejected.

    ``scored`` has ``id`` and ``ratio``, ``labels`` has ``id`` and ``quality`` (1 good, 0 bad).  Scores are counted
    in steps; the threshold rejects most bad texts for the good ones that it loses,
    and never more than one good text in a thousand.  Without labels nothing is rejected.
    """
    step = F.floor(F.col("ratio") / STEP).alias("step")
    rows = scored.join(labels.where("quality IS NOT NULL"), "id").groupBy(step) \
        .agg(F.sum((F.col("quality") == 1).cast("long")), F.sum((F.col("quality") != 1).cast("long"))).collect()
    rows, good = sorted(rows), sum(r[1] for r in rows)
    threshold, gain, lost, most = -float("inf"), 0, 0, 0
    for (at, kept, rejected), after in zip(rows, [*rows[1:], None]):
        lost, gain = lost + kept, gain + rejected
        if lost > LOST * good:
            break
        if gain - lost > most:  # halfway to the next score that occurs
            most, threshold = gain - lost, (at + 1 + (after[0] if after else at + 1)) / 2 * STEP
    return threshold


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every text: its statistics, ``ratio``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail.  ``labels`` has the id and ``quality``; texts of
    quality 1 are the trusted ones.
    """
    ratios = gram_ratios(docs, labels.where("quality = 1"), id_col, text_col)
    scored = stored(with_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ratios)
                    .select("id", "quality.*"), "quality")
    threshold = score_threshold(scored, labels.select(F.col(id_col).alias("id"), "quality"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold)).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns.

    An id is rejected if any of its texts is; rows with a null id are kept."""
    rejected = quality_verdicts(docs, labels, id_col, text_col).where("NOT kept").select(id_col).distinct()
    return join_marked(docs, stored(rejected, "rejected"), id_col, "left_anti")
