"""Phrase collocations mined from stripes.

A stripe belongs to a prefix of one to three words and counts the words that
follow it.  Tasks build stripes for what they read; equal stripes are merged
word by word after one shuffle.  From the merged stripes come the longer
phrases (prefix and next word), the totals of all their parts, and for each
phrase the most frequent phrase that extends it.

Stripes grow one word per pass over the texts.  A phrase can only be frequent
if both phrases that are one word shorter are, so each pass counts only those.
Which phrases were frequent is passed on as a bit table of fixed size, whatever
the size of the corpus: a bit set by another phrase costs some counting but
changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import lower_case, mix, run_hashes, text_slices
from ledgerloom.llm.storage import stored

#: A prefix with one in so many words of the corpus has its stripe cut into as many parts.
HEAVY = 256
HELD_WORDS = 1 << 21
_U = np.uint64
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[0x20, 0x09]] = 0
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_WORDS = "lang string, id long, word string, n long"
_STRIPES = "lang string, prefix array<long>, part int, next array<struct<word:long,n:long>>"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Language, bytes, word hashes, starts, ends and text of each run of words or break signs."""
    for batch in batches:
        langs = batch.column(0)
        for i, j, data, offsets in text_slices(batch.column(1)):
            hashes, starts, ends, first = run_hashes(data, offsets, _KINDS)
            hashes[_KINDS[data[starts]] == 1] = 0
            yield langs.slice(i, j - i), data, hashes, starts, ends, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice and language with their hash and count."""
    for langs, data, hashes, starts, ends, first in _slices(batches):
        codes = langs.dictionary_encode()
        lang = np.repeat(codes.indices.to_numpy().astype(_U), np.diff(first))
        _, example, count = np.unique(mix(hashes + lang), return_index=True, return_counts=True)
        real = hashes[example] != 0
        example, count = example[real], count[real]
        sizes = (ends - starts)[example]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(starts[example] - bounds[:-1], sizes)
        words = pa.LargeStringArray.from_buffers(len(example), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(lower_case(data[at])))
        yield pa.RecordBatch.from_arrays([
            codes.dictionary.take(pa.array(lang[example].astype(np.int64))), pa.array(hashes[example].view(np.int64)),
            words.cast(pa.string()), pa.array(count)], names=["lang", "id", "word", "n"])


def _bit(words: list[np.ndarray], bits: int) -> np.ndarray:
    """Place of a phrase in the bit table: its words' hashes, each through a window of its own."""
    place = np.zeros(len(words[0]), _U)
    for k, word in enumerate(words):
        place ^= word >> _U(64 - bits - k)
    return place & _U((1 << bits) - 1)


def _bit_column(words: Column, length: int, bits: int) -> Column:
    """:func:`_bit` for a column with arrays of word hashes."""
    windows = [F.shiftrightunsigned(F.element_at(words, k + 1), 64 - bits - k) for k in range(length)]
    return reduce(lambda a, b: a.bitwiseXOR(b), windows).bitwiseAND(F.lit((1 << bits) - 1))


def _frequent_bits(phrases: DataFrame, length: int, bits: int) -> Broadcast:
    """The bit table of some phrases, of the same size however many there are."""
    place = _bit_column(F.col("words"), length, bits) + 1
    rows = (phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        begin = (row["bucket"] - 1) * len(part)
        table[begin:begin + len(part)] = part
    return phrases.sparkSession.sparkContext.broadcast(table)


def _stripes(length: int, frequent: Broadcast, heavy: list[tuple[int, ...]]):
    """Stripes of the prefixes of ``length`` words whose phrases can be frequent."""
    def known(words: list[np.ndarray]) -> np.ndarray:
        place = _bit(words, len(frequent.value).bit_length() + 2)
        return (frequent.value[place >> _U(3)] >> (place & _U(7)).astype(np.uint8)) & 1 == 1

    def phrase_hash(words: list[np.ndarray], start: np.ndarray) -> np.ndarray:
        return reduce(lambda total, word: mix(total * _U(0x9E3779B97F4A7C15) + word), words, start)

    crowded = np.sort(phrase_hash([np.array(w, np.int64).view(_U) for w in zip(*heavy)], np.zeros(len(heavy), _U))) if heavy else np.zeros(0, _U)

    def built(names: pa.Array, lang: np.ndarray, words: list[np.ndarray]) -> pa.RecordBatch:
        plain = phrase_hash(words[:-1], np.zeros(len(lang), _U))
        part = np.where(np.isin(plain, crowded), words[-1] % _U(HEAVY), _U(0))
        stripe = mix(plain + lang * _U(HEAVY) + part)
        _, example, count = np.unique(mix(stripe + words[-1]), return_index=True, return_counts=True)
        order = np.argsort(stripe[example], kind="stable")
        example, count = example[order], count[order]
        begins = np.flatnonzero(np.concatenate([[True], stripe[example][1:] != stripe[example][:-1]]))
        at = example[begins]
        entries = pa.StructArray.from_arrays([pa.array(words[-1][example].view(np.int64)), pa.array(count)], names=["word", "n"])
        prefix = np.stack([w[at] for w in words[:-1]], axis=1).reshape(-1).view(np.int64)
        return pa.RecordBatch.from_arrays([
            names.take(pa.array(lang[at].astype(np.int64))),
            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * length), pa.array(prefix)),
            pa.array(part[at].astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(np.append(begins, len(example)).astype(np.int32)), entries)], names=["lang", "prefix", "part", "next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        held: list[list[np.ndarray]] = []
        for langs, _, hashes, _, _, first in _slices(batches):
            codes = langs.dictionary_encode()
            own = np.array([names.setdefault(x, len(names)) for x in codes.dictionary.to_pylist()], _U)
            text = np.repeat(np.arange(len(langs)), np.diff(first))
            n = max(len(hashes) - length, 0)
            words = [hashes[k:k + n] for k in range(length + 1)]
            good = text[:n] == text[length:]
            for word in words:
                good &= word != 0
            at = np.flatnonzero(good)
            words = [w[at] for w in words]
            good = known(words[:-1]) & known(words[1:])
            held.append([own[codes.indices.to_numpy()[text[at[good]]]], *(w[good] for w in words)])
            if sum(len(h[0]) for h in held) >= HELD_WORDS:
                lang, *words = map(np.concatenate, zip(*held))
                yield built(pa.array(names), lang, words)
                held = []
        if sum(len(h[0]) for h in held):
            lang, *words = map(np.concatenate, zip(*held))
            yield built(pa.array(names), lang, words)
    return run


def frequent_phrases(texts: DataFrame, least: int, longest: int, filter_bits: int = 27) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, phrases and language totals of ``lang, text``.

    Returns ``lang, id, word, n`` for the words with at least ``least``
    occurrences, ``lang, words, n`` for phrases of one to ``longest`` words
    (as lists of word ids) with as many, and ``lang, n`` for all words.  The
    bit table takes 2^``filter_bits`` bits (16 MB by default, 4 KB at least);
    a larger one saves work on a very large corpus.
    """
    spark = texts.sparkSession
    every = stored(texts.mapInArrow(_count_words, _WORDS).groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.filter(F.col("n") >= least)
    found = [words.select("lang", F.array("id").alias("words"), "n")]
    in_all = every.agg(F.sum("n")).first()[0] or 0
    for length in range(1, longest):
        # At most HEAVY phrases can each make up one in HEAVY words.
        heavy = [tuple(row["words"]) for row in found[-1].groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") * HEAVY >= in_all).collect()]
        frequent = _frequent_bits(found[-1], length, filter_bits)
        stripes = texts.mapInArrow(_stripes(length, frequent, heavy), _STRIPES).repartition("lang", "prefix", "part")
        merged = stripes.select("lang", "prefix", "part", F.inline("next")).groupBy("lang", "prefix", "part", "word").agg(F.sum("n").alias("n"))
        found.append(stored(merged.filter(F.col("n") >= least).select("lang", F.concat("prefix", F.array("word")).alias("words"), "n"), f"phrases-{length + 1}"))
        frequent.unpersist()
    return words, reduce(DataFrame.unionAll, found), totals


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(38,0)")


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80,
                      filter_bits: int = 27, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are taken in lower case (A-Z) and cut into pieces at ``.,;:!?`` and
    line breaks, pieces into words at spaces and tabs.  A phrase has two to ``longest`` words
    of one piece and at least ``least`` occurrences, overlapping ones
    included.  Its score is ``2000000 * a / (l + r)``, rounded down, for
    its own count ``a`` and the counts of the parts ``l`` and ``r`` where a cut makes it
    weakest.  A phrase is dropped if a longer one around it has at least ``covered``
    percent of its occurrences.

    Returns the ``top`` phrases of each language: ``lang, rank, phrase, a, l,
    r, n, score``, where ``n`` counts all words of the language.  Equal scores
    rank by count, then by phrase.  Documents without a language are
    ``und``; NULL and empty texts have no phrases; repeated rows count again.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words, phrases, totals = frequent_phrases(texts, least, longest, filter_bits)
    size = F.size("words")
    cuts = (phrases.filter(size > 1).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest")))
    parts = cuts.filter(size > 2).select("lang", "a", F.explode(F.array(F.when(F.col("k") == size - 1, F.col("first")), F.when(F.col("k") == 1, F.col("rest")))).alias("words"))
    around = parts.filter("words is not null").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    left = phrases.select("lang", F.col("words").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("words").alias("rest"), F.col("n").alias("r"))
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 as decimal(38,0)) * a div (cast(l as decimal(38,0)) + r)"))
              .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .join(around, ["lang", "words"], "left")
              .filter(F.col("longer").isNull() | (100 * _whole("longer") < covered * _whole("a")))
              .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.col("score").desc(), F.col("a").desc()]
    leading = stored(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top).drop("rank"), "leading-phrases")
    spelled = (leading.select("lang", "words", F.posexplode("words").alias("place", "id")).join(words.drop("n"), ["lang", "id"])
               .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
               .select("lang", "words", F.array_join("spelled.word", " ").alias("phrase")))
    ranked = (leading.join(spelled, ["lang", "words"])
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))).filter(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
