"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

A piece of text is a doubly linked list of symbols, at first its bytes.  A priority queue
holds the merges that its neighbours allow, lowest rank first and leftmost first among
equals.  An entry whose symbols have changed since is stale and skipped, so a piece of n bytes
costs n log n even when it is one endless word.  Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.stored import bound_batches
from starloom.llm.words import free_memory

#: Words that a worker remembers with their ids.  Longer ones are encoded anew each time.
CACHED_WORDS, CACHED_LENGTH = 600_000, 64
#: Characters of a text that are taken apart at once.
SLICE = 1 << 20

#: How byte-level vocabularies split texts before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of Latin letters, else of anything but white space, with the white space before them.
#: No piece reaches from one such word into the next.
WORDS = re.compile(rf"[{_SPACE}]*(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]++(?=[\x00-\x7f]|\Z)|[^{_SPACE}]+)|[{_SPACE}]+")
_WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")


def _byte_chars() -> list[str]:
    """The character by which vocabulary files write each byte: itself if it is printable,
    else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Words(dict):
    """Words with their ids; missing ones are encoded, and remembered while there is room."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


class BytePairs:
    """The vocabulary and merges of a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, splitter = config["model"], config["pre_tokenizer"] or {}
        if (model.get("type"), splitter.get("type"), splitter.get("use_regex", True)) != ("BPE", "ByteLevel", True) \
                or config["normalizer"] or splitter.get("add_prefix_space") or model.get("ignore_merges") \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]):
            raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
        chars = _byte_chars()
        byte_of = {c: b for b, c in enumerate(chars)}
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.strings = np.full(max(*vocabulary.values(), *self.special.values(), 0) + 1, b"", dtype=object)
        for token, number in vocabulary.items():
            self.strings[number] = bytes(map(byte_of.__getitem__, token))
        for token, number in self.special.items():
            self.strings[number] = token.encode()
        self.of_byte = [vocabulary[c] for c in chars]
        self.bits = len(self.strings).bit_length()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {vocabulary[a] << self.bits | vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.unknown = self._unknown_characters(path)
        self.words = _Words(self._word)

    @staticmethod
    def _unknown_characters(path: str) -> frozenset[str]:
        """Letters and digits that are too new for the vocabulary's library, which takes
        them for marks."""
        from tokenizers import Tokenizer
        kinds = regex.compile(r"[\p{L}\p{N}]")
        new = kinds.findall("".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])))
        splitter = Tokenizer.from_file(path).pre_tokenizer
        # In "!x " a mark stays with the exclamation mark, a letter or digit doesn't.
        joined = {end for _, (start, end) in splitter.pre_tokenize_str("".join(f"!{c} " for c in new)) if end - start > 1}
        return frozenset(c for k, c in enumerate(new) if 3 * k + 2 in joined)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        # -1 stands for a symbol that was merged into its neighbour, and ends the list on both
        # sides; it is part of no merge.
        symbols, n, bits, rank_of = [*map(self.of_byte.__getitem__, piece), -1], len(piece), self.bits, self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        queue = [rank << 40 | i for i, rank in enumerate(
            [rank_of(a << bits | b) for a, b in zip(symbols, symbols[1:])]) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 40, entry & 0xFFFFFFFFFF
            j = after[i]
            if rank_of(symbols[i] << bits | symbols[j]) != rank:
                continue  # stale: one of the two has been merged meanwhile
            symbols[i], symbols[j] = merged, _ = self.merged[rank], -1
            after[i] = right = after[j]
            before[right], left = i, before[i]
            rank = rank_of(merged << bits | symbols[right])
            if rank is not None:
                heappush(queue, rank << 40 | i)
            rank = rank_of(symbols[left] << bits | merged)
            if rank is not None:
                heappush(queue, rank << 40 | left)
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> bytes:
        """The ids of a word, as 32-bit integers."""
        return array("i", chain.from_iterable(self.merge(piece.encode()) for piece in self._split(word))).tobytes()

    def _split(self, word: str) -> list[str]:
        if word.isascii() or self.unknown.isdisjoint(word):
            return PIECES.findall(word)
        plain = "".join("!" if c in self.unknown else c for c in word)
        return [word[slice(*m.span())] for m in PIECES.finditer(plain)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens in it get their own ids."""
        parts = self.specials.split(text) if self.specials else [text]
        out = [np.zeros(0, np.int32)]
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.array([self.special[part]], np.int32))
                continue
            at = 0
            while at < len(part):
                end = _WORD_END.search(part, at + SLICE)
                end = end.end() if end else len(part)
                words = WORDS.findall(part, at, end)
                out.append(np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32))
                at = end
        return np.concatenate(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.strings[ids]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _loaded(path: str) -> BytePairs:
    return BytePairs(path)


def _replaced(docs: DataFrame, old: str, value: Column, new: str, kind: T.DataType,
              convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Put ``convert(value)`` into the column ``new`` in the place of ``old``."""
    others = [c for c in docs.columns if c not in (old, new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], convert(batch.columns[-1])], [*others, new])

    bound_batches(docs.sparkSession)
    rows = docs.select(*[F.col(f"`{c}`") for c in others], value.alias(new))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(new, kind)])
    return rows.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the texts of a table by their token ids, in an array column.

    Gives what the ``tokenizers`` library gives for the same file without adding special
    tokens, truncation or padding.  A null or empty text has no ids.  All other
    columns stay; one that is already called ``ids_col`` is replaced.  Other kinds of
    vocabulary fail with a ValueError.
    """
    def encode(texts: pa.Array) -> pa.Array:
        codec = _loaded(tokenizer_path)
        ids = [codec.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in texts]
        borders = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(borders, np.concatenate([np.zeros(0, np.int32), *ids]))

    return _replaced(docs, text_col, F.col(text_col).cast("binary"), ids_col, T.ArrayType(T.IntegerType()), encode)


def decode_ids(docs: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Replace the token ids of a table by the text that they stand for, special tokens included.

    Null ids and an empty array give an empty text.  All other columns stay.
    """
    def decode(lists: pa.Array) -> pa.Array:
        codec = _loaded(tokenizer_path)
        return pa.array([codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists], pa.string())

    return _replaced(docs, ids_col, F.col(ids_col), text_col, T.StringType(), decode)
