"""Toxicity scores from a small bidirectional recurrent network.

A word enters as the sum of a vector for the whole word, if training texts have it
repeatedly, and the mean of vectors for its runs of four characters.  A gated recurrent layer reads
each window of words in both directions, attention pools its states, and a logistic
unit scores the window.  A text scores as its worst window, and windows overlap, so
nothing in a long text is passed over.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import bound_batches, join_counted
from starloom.llm.words import Words, find_words, free_memory, join_words, mix, text_slices

GRAM_ROWS = 1 << 16
#: Words get vectors of their own if so many training texts have them.
KNOWN_TEXTS = 8
#: Share of words and character runs that are left out at random in training.
DROPPED = 0.5
WIDTH, HIDDEN = 12, 12
GRAM = 4
WINDOW, STRIDE = 48, 36
#: Texts for training, at most, of each label, and the bytes that one may have.
TRAIN_TOXIC, TRAIN_CLEAN, TRAIN_BYTES = 700, 1800, 10_000
#: A text is called toxic from this score on.
THRESHOLD = 0.3


@dataclass
class Vocabulary:
    """Distinct words of some texts: rows of their word vectors and their character runs."""

    inverse: np.ndarray   # distinct word of each word
    word_row: np.ndarray
    gram_row: np.ndarray  # rows of all character runs, one word after another
    gram_at: np.ndarray   # where each distinct word's runs begin, and the end


def lexicon(words: Words) -> np.ndarray:
    """Sorted hashes of the words that several texts have."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)).astype(np.uint64)
    _, one = np.unique(mix(words.hash ^ mix(text)), return_index=True)
    distinct, count = np.unique(words.hash[one], return_counts=True)
    return distinct[count >= KNOWN_TEXTS]


def vocabulary(words: Words, known: np.ndarray) -> Vocabulary:
    """Row 0 of the word vectors stands for all words that aren't ``known``."""
    distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    count = np.maximum(end - start - GRAM + 1, 1)
    at = np.concatenate(([0], np.cumsum(count)))
    inside = np.arange(at[-1]) - np.repeat(at[:-1], count)
    where, stop = np.repeat(start, count) + inside, np.repeat(end, count)
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    code = (inside == 0).astype(np.uint64)  # a word's beginning has runs of its own
    for k in range(GRAM):
        here = np.minimum(where + k, len(words.data) - 1)
        code = code * np.uint64(257) + np.where(where + k < stop, lower[words.data[here]] + np.uint64(1), np.uint64(0))
    row = np.searchsorted(known, distinct)
    found = np.append(known, np.uint64(0))[row] == distinct
    return Vocabulary(inverse, np.where(found, row + 1, 0),
                      (mix(code) % np.uint64(GRAM_ROWS)).astype(np.int64), at)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every window of every text: its word numbers (-1 beyond the text's end) and its text."""
    sizes = np.diff(words.first)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (words.first[text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < words.first[text + 1][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


def _sum_rows(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the rows of equal index; returns the distinct ones and their sums."""
    order = np.argsort(index, kind="stable")
    distinct, first = np.unique(index[order], return_index=True)
    return distinct, np.add.reduceat(rows[order], first)


class Network:
    """The weights, with the forward pass and its gradient."""

    def __init__(self, known: np.ndarray, seed: int = 5):
        self.known = known
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"word": normal(len(known) + 1, WIDTH, scale=.1), "gram": normal(GRAM_ROWS, WIDTH, scale=.1)}
        for way in "fb":
            self.weights |= {f"in_{way}": normal(WIDTH, 3 * HIDDEN, scale=.4), f"bias_{way}": np.zeros(3 * HIDDEN, np.float32),
                             f"own_{way}": normal(HIDDEN, 3 * HIDDEN, scale=.25)}
        self.weights |= {"attend": normal(2 * HIDDEN, scale=.3), "out": normal(2 * HIDDEN, scale=.3),
                         "out_bias": np.full(1, -1, np.float32)}
        self.shift = 0.0  # moves the scores so that THRESHOLD separates best

    def inputs(self, known: Vocabulary) -> np.ndarray:
        """The input vector of each distinct word."""
        if not len(known.word_row):
            return np.zeros((0, WIDTH), np.float32)
        grams = np.add.reduceat(self.weights["gram"][known.gram_row], known.gram_at[:-1])
        return self.weights["word"][known.word_row] + grams / np.diff(known.gram_at)[:, None].astype(np.float32)

    def _run(self, way: str, entered: np.ndarray, present: np.ndarray, trace: list | None) -> np.ndarray:
        """States at each step; ``entered`` has the gates' inputs by step."""
        own, n = self.weights[f"own_{way}"], entered.shape[1]
        state, states = np.zeros((n, HIDDEN), np.float32), np.empty((WINDOW, n, HIDDEN), np.float32)
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            back = state @ own
            gates = 1 / (1 + np.exp(-(entered[t, :, :2 * HIDDEN] + back[:, :2 * HIDDEN])))
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(entered[t, :, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
            new = np.where(present[t], fresh + keep * (state - fresh), state)
            if trace is not None:
                trace.append((t, state, keep, reset, fresh, back[:, 2 * HIDDEN:]))
            states[t] = state = new
        return states

    def forward(self, vectors: np.ndarray, at: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Logits of windows; ``at`` has each window's rows of ``vectors``, or -1."""
        w, steps = self.weights, at.T
        present = (steps >= 0)[:, :, None]
        states = []
        for way in "fb":
            entered = (vectors @ w[f"in_{way}"] + w[f"bias_{way}"])[steps]
            states.append(self._run(way, entered, present, None if trace is None else trace.setdefault(way, [])))
        states = np.concatenate(states, axis=2)
        weight = np.where(present[:, :, 0], states @ w["attend"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if trace is not None:
            trace.update(states=states, weight=weight, pooled=pooled, present=present, steps=steps)
        return pooled @ w["out"] + w["out_bias"][0]

    def gradient(self, known: Vocabulary, vectors: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict:
        """Gradient of the mean logistic loss; for the tables of vectors, the rows touched and theirs."""
        w, trace = self.weights, {}
        error = ((_sigmoid(self.forward(vectors, at, trace)) - labels) / len(labels)).astype(np.float32)
        states, weight = trace["states"], trace["weight"]
        grads = {"out": error @ trace["pooled"], "out_bias": error.sum(keepdims=True)}
        pooled = error[:, None] * w["out"]
        pull = np.einsum("nh,tnh->tn", pooled, states)
        pull = weight * (pull - (weight * pull).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", pull, states)
        by_state = weight[:, :, None] * pooled + pull[:, :, None] * w["attend"]
        by_vector = np.zeros_like(vectors)
        for way, part in (("f", by_state[:, :, :HIDDEN]), ("b", by_state[:, :, HIDDEN:])):
            own, carried = w[f"own_{way}"], np.zeros_like(part[0])
            own_grad, entered = np.zeros_like(own), np.zeros((WINDOW, at.shape[0], 3 * HIDDEN), np.float32)
            for t, before, keep, reset, fresh, back in reversed(trace[way]):
                total = carried + part[t]
                active = total * trace["present"][t]
                d_fresh = active * (1 - keep) * (1 - fresh * fresh)
                d_gates = np.concatenate([active * (before - fresh) * keep * (1 - keep),
                                          d_fresh * back * reset * (1 - reset)], axis=1)
                d_back = np.concatenate([d_gates, d_fresh * reset], axis=1)
                entered[t] = np.concatenate([d_gates, d_fresh], axis=1)
                own_grad += before.T @ d_back
                carried = np.where(trace["present"][t], active * keep, total) + d_back @ own.T
            grads[f"own_{way}"], grads[f"bias_{way}"] = own_grad, entered.sum(axis=(0, 1))
            used = trace["steps"] >= 0
            by_entry = np.zeros((len(vectors), 3 * HIDDEN), np.float32)
            entries, sums = _sum_rows(trace["steps"][used], entered[used])
            by_entry[entries] = sums
            grads[f"in_{way}"] = vectors.T @ by_entry
            by_vector += by_entry @ w[f"in_{way}"].T
        runs = np.diff(known.gram_at)
        grads["word"] = _sum_rows(known.word_row, by_vector)
        grads["gram"] = _sum_rows(known.gram_row, np.repeat(by_vector / runs[:, None].astype(np.float32), runs, axis=0))
        return grads

    def score(self, words: Words) -> np.ndarray:
        """The worst window's score of each text; 0 for texts without words."""
        known = vocabulary(words, self.known)
        at, text = windows(words)
        vectors, logits = self.inputs(known), np.full(len(words.first) - 1, -np.inf)
        for k in range(0, len(at), 1024):
            rows = at[k:k + 1024]
            part = self.forward(vectors, np.where(rows >= 0, known.inverse[rows], -1))
            np.maximum.at(logits, text[k:k + 1024], part)
        return np.where(np.isfinite(logits), _sigmoid(logits + self.shift), 0.0)


def _subset(known: Vocabulary, rows: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary of some windows, and the windows in its numbers."""
    used, again = np.unique(rows[rows >= 0], return_inverse=True)
    at = np.full(rows.shape, -1)
    at[rows >= 0] = again
    count = np.diff(known.gram_at)[used]
    ends = np.concatenate(([0], np.cumsum(count)))
    grams = known.gram_row[np.repeat(known.gram_at[used] - ends[:-1], count) + np.arange(ends[-1])]
    return Vocabulary(again, known.word_row[used], grams, ends), at


def _telling_words(words: Words, known: Vocabulary, labels: np.ndarray) -> np.ndarray:
    """For each word, how surely one of its character runs is commoner in toxic texts (a z-score)."""
    text = np.repeat(np.arange(len(labels)), np.diff(words.first))
    pair = np.unique(text * len(known.word_row) + known.inverse)
    text, word = np.divmod(pair, len(known.word_row))
    count = np.diff(known.gram_at)[word]
    at = np.cumsum(count) - count
    n, has = np.bincount(labels, minlength=2), np.zeros((2, GRAM_ROWS))
    for k, (a, b) in enumerate(zip(np.searchsorted(text, np.arange(len(labels))), np.searchsorted(text, np.arange(1, len(labels) + 1)))):
        runs = known.gram_row[np.repeat(known.gram_at[word[a:b]] - at[a:b] + at[a:a + 1], count[a:b]) + np.arange(count[a:b].sum())]
        has[labels[k], np.unique(runs)] += 1
    share = (has[0] + has[1] + 1) / (n.sum() + 2)
    z = (has[1] / n[1] - has[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    return np.maximum.reduceat(z[known.gram_row], known.gram_at[:-1])[known.inverse]


def _thinned(known: Vocabulary, rng: np.random.Generator) -> Vocabulary:
    """Some words and character runs replaced by row 0, so that none is learnt by heart."""
    return Vocabulary(known.inverse, np.where(rng.random(len(known.word_row)) < DROPPED, 0, known.word_row),
                      np.where(rng.random(len(known.gram_row)) < DROPPED, 0, known.gram_row), known.gram_at)


def train(texts: list[str], labels: np.ndarray, steps: int = 240, batch: int = 96, seed: int = 5) -> Network:
    """Fit a network to labelled texts.

    Only whole texts are labelled, so the windows that make a text toxic have to be
    found: at first those with the character runs most typical of toxic texts, later
    those that the network itself finds worst.
    """
    rng = np.random.default_rng(seed)
    words = join_words([find_words(data, text_at, fold_case=True)
                        for _, data, text_at in text_slices(pa.array(texts, pa.string()), limit=1 << 19)])
    network = Network(lexicon(words), seed)
    known = vocabulary(words, network.known)
    at, text = windows(words)
    if not len(at) or not labels.any() or labels.all():
        return network
    toxic = np.flatnonzero(labels[text] == 1)
    clean = np.flatnonzero(labels[text] == 0)
    telling = np.append(_telling_words(words, known, labels), -np.inf)[at].max(axis=1)
    at = np.where(at >= 0, known.inverse[at], -1)
    most = np.full(len(texts), -np.inf)
    np.maximum.at(most, text, telling)
    chosen, past = toxic[telling[toxic] >= .7 * most[text[toxic]]], {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(steps):
        if step >= steps // 3 and step % (steps // 6) == 0:
            vectors = network.inputs(known)
            logits = np.concatenate([network.forward(vectors, at[toxic[k:k + 2048]]) for k in range(0, len(toxic), 2048)])
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, text[toxic], logits)
            chosen = toxic[(logits == worst[text[toxic]]) | (logits > 1)]
            pool = rng.permutation(clean)[:8192]
            logits = np.concatenate([network.forward(vectors, at[pool[k:k + 2048]]) for k in range(0, len(pool), 2048)])
            hard = pool[np.argsort(-logits)[:max(64, len(pool) // 20)]]
        mixed = [rng.choice(chosen, batch // 3), rng.choice(clean, batch // 3),
                 rng.choice(clean if step < steps // 3 else hard, batch // 3)]
        rows = np.concatenate(mixed)
        part, numbers = _subset(known, at[rows])
        part = _thinned(part, rng)
        grads = network.gradient(part, network.inputs(part), numbers, labels[text[rows]].astype(np.float32))
        for name, grad in grads.items():
            touched, grad = grad if isinstance(grad, tuple) else (slice(None), grad)
            past[name][touched] += grad * grad
            network.weights[name][touched] -= (.1 * grad / (np.sqrt(past[name][touched]) + 1e-7)).astype(np.float32)
    return network


def _best_shift(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """How far to move the logits so that THRESHOLD lies in the gap with the fewest errors.

    ``logits`` are sorted and distinct; the others count the texts of each label there."""
    errors = np.cumsum(toxic)[:-1] + clean.sum() - np.cumsum(clean)[:-1]
    gaps = np.where(errors == errors.min(), np.diff(logits), -1)
    k = int(gaps.argmax())
    return float(np.log(THRESHOLD / (1 - THRESHOLD)) - (logits[k] + logits[k + 1]) / 2)


def _place_threshold(network: Network, labelled: DataFrame) -> None:
    """Shift the scores by labelled texts of all lengths.

    A long text has more windows and so more chances of a false alarm.  Texts are scored
    whole on the executors; only counts per hundredth of a logit reach the driver."""
    score = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-7), F.col("score")))
    rows = labelled.select("toxic", toxicity(network, F.col("text")).alias("score")) \
        .groupBy(F.round(F.log(score / (1 - score)), 2).alias("logit")) \
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).collect()
    logits, toxic, clean = np.array(sorted((r["logit"], r["toxic"], r["clean"]) for r in rows)).reshape(-1, 3).T
    if len(logits) > 1 and toxic.any() and clean.any():
        network.shift = _best_shift(logits, toxic, clean)


def fit(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, id_col: str = "doc_id",
        text_col: str = "text") -> Network:
    """Train on labelled documents.

    ``labels`` has the id and ``toxic`` (0 or 1); ``allowed`` is a condition on its rows.  Of each label a
    bounded number of documents (``TRAIN_TOXIC``, ``TRAIN_CLEAN``) is taken in the order of a
    hash of their ids; only these reach the driver, without texts over ``TRAIN_BYTES``.
    The threshold is then placed with all labelled documents, however long.
    """
    bound_batches(docs.sparkSession)
    usable = labels.select(F.col(id_col).alias("label_id"), "toxic").where("label_id IS NOT NULL AND toxic IN (0, 1)")
    if allowed is not None:
        usable = labels.where(allowed).select(F.col(id_col).alias("label_id"), "toxic") \
            .where("label_id IS NOT NULL AND toxic IN (0, 1)")
    some = [usable.where(F.col("toxic") == value).orderBy(F.xxhash64("label_id"), "label_id").limit(most)
            for value, most in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN))]
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    rows = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAIN_BYTES).join(F.broadcast(some[0].union(some[1])), "label_id").select("label_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["label_id"], r["text"] or ""))
    network = train([r["text"] or "" for r in rows], np.array([r["toxic"] for r in rows], dtype=int))
    _place_threshold(network, join_counted(texts, usable, "label_id", "inner"))
    return network


def toxicity(network: Network, text: Column) -> Column:
    """The score of a whole text, from 0 to 1; null, empty and wordless texts score 0."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        free_memory()
        for column in batches:
            parts = [network.score(find_words(data, text_at, fold_case=True)) for _, data, text_at in text_slices(column)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())
    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def keep_civil(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``THRESHOLD``."""
    return docs.where(toxicity(fit(docs, labels, None, id_col, text_col), F.col(text_col)) < THRESHOLD)
