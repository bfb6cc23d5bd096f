"""Token ids of whole texts, putting every distinct word through the tokenizer once per worker.

Tokenizers of the supported kind drop white space and never merge across it,
so a text's ids are the ids of its white-space-separated chunks in order.
Each Python worker keeps the ids of the chunks it has met, found by the hash
of their bytes; only new ones go through the tokenizers library.
"""

from __future__ import annotations

import json
import threading
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.shingles import text_slices, word_spans

SLICE_BYTES = 1 << 20
KEEP_SECONDS = 15
CHUNK_MEMORY = 3_000_000
WORD_MEMORY = 200_000


def byte_letters() -> dict[int, str]:
    """The letters that byte-level tokenizers write for bytes: printable ones as they are, others from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, many texts at once.

    ``definition`` is the text of a tokenizer's JSON file; the tokenizer must
    split words by one pattern and drop what lies between them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        splits = [p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if len(splits) != 1 or splits[0]["behavior"] != "Removed" or not splits[0]["invert"]:
            raise ValueError("the tokenizer must split words by one pattern and drop what lies between")
        # Python's \s takes some control characters for white space, the tokenizer's does not.
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.control = [t["content"] for t in parts["added_tokens"]]
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, list[int]] = {}
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.pooled = 0

    def _word(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
            ids = self.words[word] = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return ids

    def _chunk(self, chunk: str) -> list[int]:
        """Ids of a piece of text without ASCII white space."""
        plain = "Σ" not in chunk and unicodedata.is_normalized("NFC", chunk)
        low = chunk.lower() if plain else self.tokenizer.normalizer.normalize_str(chunk)
        if low.isalpha():
            return self._word(low)
        if low[:-1].isalpha() and low[-1] in ".,!?;:":
            return self._word(low[:-1]) + self._word(low[-1])
        return [i for word in self.pattern.findall(low) for i in self._word(word)]

    def word_ids(self, chunk: str) -> list[int]:
        """Ids of one chunk, control strings included."""
        if len(self.words) > WORD_MEMORY:
            self.words = {}
        if any(c in chunk for c in self.control):
            return self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return self._chunk(chunk)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        if len(self.hashes) + len(hashes) > CHUNK_MEMORY:
            self.forget()
        if len(self.words) > WORD_MEMORY:
            self.words = {}
        found = [self._chunk(c) for c in chunks]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for f in found for i in f), np.uint32, int(sizes.sum()))
        if self.pooled + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(ids)), np.uint32)])
        self.pool[self.pooled:self.pooled + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, self.pooled + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.pooled += len(ids)

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, starts, ends, first = word_spans(data, offsets, exact=True)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        if not known.all():
            text = data.tobytes()
            some = example[~known]
            before = len(self.hashes)
            self._learn(distinct[~known], [text[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())])
            if len(self.hashes) != before + len(some):  # the memory was full and began anew
                return self._slice(data, offsets)
            at = np.searchsorted(self.hashes, distinct)
        sizes = self.sizes[at][which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.arange(total[-1]) + np.repeat(self.starts[at][which] - total[:-1], sizes)]
        return ids, np.diff(total[first])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of the column: first row, the ids of its texts in a row, ids per text.  NULL counts as empty."""
        special = np.zeros(len(texts), bool)
        for control in self.control:
            special |= pc.fill_null(pc.match_substring(texts, control, ignore_case=True), False).to_numpy(zero_copy_only=False)
        for i, j, data, offsets in text_slices(texts, SLICE_BYTES):
            if not special[i:j].any():
                yield i, *self._slice(data, offsets)
                continue
            for k in range(i, j):  # control strings of the tokenizer keep their case: encode such texts as they are
                own = data[offsets[k - i]:offsets[k - i + 1]]
                if special[k]:
                    ids = np.array(self.tokenizer.encode(own.tobytes().decode(), add_special_tokens=False).ids, np.uint32)
                    yield k, ids, np.array([len(ids)])
                else:
                    yield k, *self._slice(own, np.array([0, len(own)]))


_encoders: dict[int, WordEncoder] = {}
_release: threading.Timer | None = None


def worker_encoder(definition: Broadcast) -> WordEncoder:
    """This worker's encoder for a broadcast tokenizer definition; it keeps its memory between tasks.

    Spark goes on using the worker for other jobs, so the encoder is given up
    once no task has asked for it for ``KEEP_SECONDS``.
    """
    global _release
    if _release is not None:
        _release.cancel()
    key = hash(definition.value)
    encoder = _encoders.get(key)
    if encoder is None:
        _encoders.clear()
        encoder = _encoders[key] = WordEncoder(definition.value)
    _release = threading.Timer(KEEP_SECONDS, _encoders.clear)
    _release.daemon = True
    _release.start()
    return encoder


def broadcast_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Read a tokenizer's JSON file once and hand its text to all workers (a few MB)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
