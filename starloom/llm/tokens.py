"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import bound_batches
from starloom.llm.words import Words, find_words, free_memory, text_slices

CACHED_WORDS = 1_000_000
#: So many equal rests in one slice of texts count as many.
SAME_RESTS = 8

LETTERS, DIGITS, MARKS = range(1, 4)


def _kinds() -> np.ndarray:
    """The kind of each byte.  Words with bytes of kind 0 stay whole: those outside ASCII, the
    apostrophe of short forms, and the bracket that opens special tokens."""
    kinds = np.zeros(256, dtype=np.int8)
    for byte in range(0x21, 0x7F):
        char = chr(byte)
        kinds[byte] = LETTERS if char.isalpha() else DIGITS if char.isdigit() else 0 if char in "'<" else MARKS
    return kinds


_KINDS = _kinds()


class _WordIds:
    """Token ids per distinct word, each word encoded once.

    Right for vocabularies with word ends whose tokenizer lowers letters, drops white space and
    parts letters, single digits and marks; others are refused.  Plain words then need
    no normalising and are encoded many at a time.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        if not suffix or self.tokenizer.encode("Ab12,\nc", add_special_tokens=False).ids \
                != self.plain.encode("ab 1 2 , c", add_special_tokens=False).ids:
            raise ValueError(f"{path} splits words in a way that is not supported")
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)           # of known words, sorted
        self.numbers = np.zeros(0, dtype=np.int64)           # of the same words
        self.ids = np.array([self.end_id], dtype=np.uint32)  # those of word 0, then of word 1, ...
        self.at = np.array([0, 1])                           # where each word's ids begin, and the end

    def _learn(self, texts: list[bytes], hashes: np.ndarray, whole: np.ndarray) -> None:
        """Encode new words: first those that must stay whole, then the plain ones."""
        ids = [code.ids for code in self.tokenizer.encode_batch_fast(
            [texts[i].decode("utf-8", "replace") for i in np.flatnonzero(whole)], add_special_tokens=False)]
        plain = np.flatnonzero(~whole)
        joined = [b" ".join([texts[i] for i in plain[k:k + 500]]).decode().lower() for k in range(0, len(plain), 500)]
        more = np.fromiter(chain.from_iterable(
            code.ids for code in self.plain.encode_batch_fast(joined, add_special_tokens=False)), np.uint32)
        ends = np.flatnonzero(self.ends_word[more]) + 1
        upto = np.cumsum([len(x) for x in ids], dtype=np.int64)
        rest = upto[-1] if len(upto) else 0
        known = len(self.at) - 1
        self.at = np.concatenate([self.at, self.at[-1] + upto, self.at[-1] + rest + ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32), more])
        numbers = np.empty(len(texts), dtype=np.int64)
        numbers[np.concatenate([np.flatnonzero(whole), plain])] = known + np.arange(len(texts))
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.numbers = np.insert(self.numbers, place, numbers)

    def look_up(self, words: Words) -> np.ndarray:
        """The number of each word."""
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        distinct, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            start, end, raw = words.start[first[new]], words.end[first[new]], words.data.tobytes()
            odd = np.concatenate(([0], np.cumsum(_KINDS[words.data] == 0)))
            self._learn([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], distinct[new], odd[end] > odd[start])
        return self.numbers[np.searchsorted(self.hashes, distinct)][inverse]


def _cuts(borders: np.ndarray, longest: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """Each text's number, borders, and where its pieces begin.

    Texts are cut after every ``longest`` ids.  Where many texts leave a rest of the same
    length, as copies do, windows could not be filled with such rests alone: two
    of three are cut once more, each at another place.
    """
    rests, seen = np.diff(borders) % longest, {}
    common = np.bincount(rests) >= SAME_RESTS
    for k, (lo, hi) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
        cuts, rest = list(range(lo, hi, longest)), int(rests[k])
        if rest > 1 and common[rest]:
            nth = seen[rest] = seen.get(rest, 0) + 1
            if nth % 3:
                cuts.append(hi - 1 - int(nth * 0.6180339887 % 1 * (rest - 1)))
        yield k, lo, hi, cuts


def _pieces(path: str, end_id: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        vocabulary = _WordIds(path, end_id)
        for batch in batches:
            for row, data, text_at in text_slices(batch.column(1)):
                words = find_words(data, text_at, fold_case=True, kinds=_KINDS, single=DIGITS)
                numbers = vocabulary.look_up(words)
                # each text's words, then the end id, which is word number 0
                order = np.insert(numbers, words.first[1:], 0)
                start = vocabulary.at[order]
                sizes = vocabulary.at[order + 1] - start
                upto = np.concatenate(([0], np.cumsum(sizes)))
                ids = vocabulary.ids[np.repeat(start - upto[:-1], sizes) + np.arange(upto[-1])]
                borders = upto[words.first + np.arange(len(words.first))]
                out = [(row + k, a - lo, b - a, ids[a:b].astype("<u4").tobytes(), hi - lo)
                       for k, lo, hi, cuts in _cuts(borders, longest) for a, b in zip(cuts, [*cuts[1:], hi])]
                rows, starts, lengths, parts, totals = zip(*out)
                yield pa.record_batch({
                    "id": batch.column(0).take(pa.array(rows)), "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()), "ids": pa.array(parts, pa.binary()),
                    "doc_tokens": pa.array(totals, pa.int64())})
    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and cut them into pieces of at most ``longest`` ids.

    Returns the id, ``start`` (ids of the text before the piece), ``length``, ``ids``
    (unsigned 32-bit little-endian) and ``doc_tokens``.  Each text ends with
    ``end_id``, so a null or empty one gives one piece of one id.  Of texts with equal
    lengths, such as copies, some are cut once more, so that they can fill windows.

    The tokenizer must lower letters, drop white space and part letters, single digits and
    marks; the job fails with a ValueError for any other.
    """
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_pieces(tokenizer_path, end_id, longest),
                    "id long, start long, length long, ids binary, doc_tokens long") \
        .withColumnRenamed("id", id_col)
