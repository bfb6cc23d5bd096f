"""Packing documents into training sequences of fixed length with little padding.

Method: shortest-pack-first over the histogram of lengths.  A document longer
than a sequence fills whole sequences; what is left of each document is
placed by length, longest first, into the shortest open packs (those with
the most room), for all documents of that length at once.  The packs with equal
contents are one *pattern* with a count, so the plan depends on the number of
different lengths only.  Documents then find their place by rank among those
of their length.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import broadcast_definition, worker_encoder

SHARES = 1024
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as ``(count, lengths)`` for the given number of pieces of each length.

    Longest pieces go first, each into the shortest open pack; if even that
    has no room for it, a new pack opens.
    """
    rooms: list[int] = []  # distinct room of the open patterns, sorted
    patterns: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(room: int, count: int, lengths: tuple[int, ...]) -> None:
        if room not in patterns:
            insort(rooms, room)
            patterns[room] = []
        patterns[room].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not rooms or rooms[-1] < length:
                fits = capacity // length
                if left >= fits:
                    put(capacity - fits * length, left // fits, (length,) * fits)
                    left %= fits
                else:
                    put(capacity - left * length, 1, (length,) * left)
                    left = 0
                continue
            room = rooms[-1]
            count, lengths = patterns[room].pop()
            if not patterns[room]:
                del patterns[room], rooms[-1]
            used = min(count, left)
            if count > used:
                put(room, count - used, lengths)
            put(room - length, used, (*lengths, length))
            left -= used
    return [p for room in sorted(patterns) for p in patterns[room]]


def _pieces(definition: Broadcast, capacity: int, end_id: int | None):
    """Cut every document's ids into whole sequences and a rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        tail = np.array([] if end_id is None else [end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column(0)
            for i, ids, counts in encoder.encode(batch.column(1)):
                raw = ids.astype("<u4").tobytes()
                ends = (np.cumsum(counts) * 4).tolist()
                row, start, length, crc, total = [], [], [], [], []
                for k, (a, b) in enumerate(zip([0, *ends], ends)):
                    own = memoryview(raw[a:b] + tail)
                    n = len(own) // 4
                    for at in range(0, n, capacity):
                        row.append(i + k)
                        start.append(at)
                        length.append(min(capacity, n - at))
                        crc.append(zlib.crc32(own[4 * at:4 * (at + capacity)]))
                        total.append(n)
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _slots(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, offset)``: the pieces of a length from that rank on take
    one sequence after the other."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _place(slots: Broadcast):
    """Give each piece its sequence: its rank among all of its length decides."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        key = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            sequence = table[at, 2] + rank - table[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(table[at, 3])],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, start`` (its document's ids before
    it), ``length, ids_crc32`` (of the piece's ids as little-endian unsigned
    32-bit integers), ``doc_tokens, sequence_id, offset``.  Every id lies in
    exactly one piece, and the pieces of a sequence follow one another from
    offset 0 without gaps.  NULL texts count as empty; ``end_id`` is
    appended to every document.  A document without ids has no piece.
    """
    spark = docs.sparkSession
    definition = broadcast_definition(spark, tokenizer_file)
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                    .mapInArrow(_pieces(definition, capacity, end_id), _PIECES), "pieces")
    # The driver sees one count per length: at most ``capacity`` rows.
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(_slots(plan_packs(histogram, capacity)))

    # Ranks within a length add up over shares of its pieces, so that a very common length is no single task.
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARES)))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = (shared.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    ranked = shared.withColumn("own", F.row_number().over(order) - 1).join(before, ["length", "share"])
    return (ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("own") + F.col("before")).alias("rank"))
            .mapInArrow(_place(slots), _PIECES + ", sequence_id long, offset long"))
