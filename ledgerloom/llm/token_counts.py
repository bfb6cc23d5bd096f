"""Token counts of texts by greedy longest match, without building any token.

The vocabulary is a trie.  Where a word leaves the trie, a failure link names
the node of what remains after the longest pieces are popped, and a count
stored with it says how many pieces that were.  A word is read once from left
to right, however often its pieces overlap.

Some vocabularies mark pieces that only end a word.  The last byte of a word
and of such a piece is then a symbol of its own, so that these pieces match at
a word's end and the others only before it.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import WordEncoder, broadcast_definition, byte_letters


class LongestMatch:
    """Number of pieces in a word when the longest piece is taken from the left again and again."""

    def __init__(self, pieces: Iterable[Sequence[int]]):
        self.steps: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.steps[node]:
                    self.steps[node][byte] = len(self.steps)
                    self.steps.append({})
                    whole.append(False)
                node = self.steps[node][byte]
            whole[node] = node > 0
        self.fail = [-1] * len(self.steps)
        self.popped = [0] * len(self.steps)
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for byte, node in self.steps[above].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                rest, count = self.fail[above], self.popped[above]
                while rest >= 0 and byte not in self.steps[rest]:
                    count += self.popped[rest]
                    rest = self.fail[rest]
                if rest >= 0:
                    self.fail[node], self.popped[node] = self.steps[rest][byte], count

    def count(self, word: Sequence[int]) -> int:
        """Pieces of the word; a word that the vocabulary cannot spell is one unknown piece."""
        steps, fail, popped = self.steps, self.fail, self.popped
        node = pieces = 0
        for byte in word:
            while byte not in steps[node]:
                pieces += popped[node]
                node = fail[node]
                if node < 0 or not node and byte not in steps[0]:
                    return 1
            node = steps[node][byte]
        while node > 0:
            pieces += popped[node]
            node = fail[node]
        return pieces if node == 0 else 1


def _ending(symbols: bytes) -> list[int]:
    """The bytes with the last one as the end of a word."""
    return [*symbols[:-1], *(b + 256 for b in symbols[-1:])]


class WordCounter(WordEncoder):
    """Keeps one number per chunk of text, its pieces, where the encoder keeps ids."""

    def __init__(self, definition: str):
        super().__init__(definition)
        byte_of = {letter: b for b, letter in byte_letters().items()}
        model = json.loads(definition)["model"]
        mark = model.get("end_of_word_suffix")
        self.spell = _ending if mark else bytes

        def symbols(token: str) -> Sequence[int]:
            inner = token.removesuffix(mark) if mark else token
            spelled = bytes(byte_of[c] for c in inner)
            return spelled if inner == token else _ending(spelled)

        self.automaton = LongestMatch(map(symbols, model["vocab"]))
        self.control = []

    def _word(self, word: str) -> list[int]:
        if word not in self.words:
            self.words[word] = [self.automaton.count(self.spell(word.encode()))]
        return self.words[word]

    def _chunk(self, chunk: str) -> list[int]:
        return [sum(super()._chunk(chunk))]


_counters: dict[int, WordCounter] = {}


def _counts(definition: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = WordCounter(definition.value)
        for batch in batches:
            for i, pieces, words in _counters[key].encode(batch.column(1)):
                total = np.concatenate([[0], np.cumsum(pieces, dtype=np.int64)])
                at = np.concatenate([[0], np.cumsum(words)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(words)), pa.array(total[at[1:]] - total[at[:-1]]), pa.array(words)],
                                                 names=["doc_id", "n_tokens", "n_words"])
    return run


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the word pieces of whole texts: ``doc_id, n_tokens, n_words``, one row per input row.

    Texts are normalized and split into words as the tokenizer does; a word
    is then cut greedily into the longest strings of its vocabulary, of which
    those marked as a word's end match only there.
    ``n_words`` counts what white space separates.  NULL counts as empty and
    has no tokens.  Control strings of the tokenizer are ordinary text.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_file)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_counts(definition), "doc_id long, n_tokens long, n_words long"))
