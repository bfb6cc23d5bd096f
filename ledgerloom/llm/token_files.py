"""Compact token files: canonical, length-limited Huffman codes in independent blocks.

Code lengths come from the counts of all ids of the corpus, so a file needs
only the lengths to rebuild its code.  Documents are written in ascending id
order.  Each block holds some documents' codes as one bit string together
with the bit offset of every ``LANE``-th id; decoding looks up all lanes of
a block side by side in a table, and can begin at any block.

A token file is a folder with two Parquet tables: ``code`` (one row: the
length of every id's code) and ``blocks``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import broadcast_definition, worker_encoder

LONGEST_CODE = 16
LANE = 256
BLOCK_IDS = 1 << 18

_BLOCKS = "doc_ids array<long>, sizes array<int>, lanes array<long>, codes binary"
_DOCUMENTS = "doc_id long, ids array<int>"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code without codes over ``longest`` bits (package-merge); 0: id does not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit into codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weight = counts[order].astype(np.float64)
    # Each level merges the single ids with pairs of the level below; an id's
    # length is the number of levels at which it is among the chosen items.
    levels = []
    merged, single = weight, np.ones(len(weight), bool)
    for _ in range(longest - 1):
        levels.append(single)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weight, pairs])
        rank = np.argsort(both, kind="stable")
        merged, single = both[rank], rank < len(weight)
    levels.append(single)
    take = 2 * len(weight) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id: each is one more than the one before, widened to its length."""
    codes = np.zeros(len(lengths), np.int64)
    order = np.flatnonzero(lengths)[np.argsort(lengths[lengths > 0], kind="stable")]
    longest = int(lengths.max(initial=0))
    widths = np.int64(1) << (longest - lengths[order])
    codes[order] = (np.cumsum(widths) - widths) >> (longest - lengths[order])
    return codes


def window_bytes(longest: int) -> int:
    """Bytes that a code of ``longest`` bits can touch, wherever in a byte it begins."""
    return (longest + 14) // 8


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one bit string, and the bit offset of every ``LANE``-th id."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    width = window_bytes(int(lengths.max(initial=1)))
    spread = codes[ids] << (8 * width - sizes - (starts & 7))
    at = starts >> 3
    n = int(ends[-1] + 7 >> 3) if len(ids) else 0
    out = np.zeros(n + width)
    for k in range(width):  # bits never overlap, so adding bytes joins them
        out += np.bincount(at + k, weights=(spread >> (8 * (width - 1 - k))) & 255, minlength=n + width)
    return out[:n].astype(np.uint8).tobytes(), starts[::LANE]


class Decoder:
    """Table-driven decoding: the next ``longest`` bits name the id and its length."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1)) or 1
        order = np.flatnonzero(lengths)[np.argsort(lengths[lengths > 0], kind="stable")]
        self.ids = np.zeros(1 << self.longest, np.uint32)
        self.steps = np.ones(1 << self.longest, np.int64)
        repeats = 1 << (self.longest - lengths[order])
        self.ids[:repeats.sum()] = np.repeat(order, repeats)
        self.steps[:repeats.sum()] = np.repeat(lengths[order], repeats)

    def block(self, codes: bytes, lanes: np.ndarray, n: int) -> np.ndarray:
        """All ``n`` ids of a block, every lane one id at a time."""
        width = window_bytes(self.longest)
        data = np.frombuffer(codes + bytes(width), np.uint8)
        window = np.zeros(len(codes) + 1, np.int64)
        for k in range(width):
            window = (window << 8) | data[k:k + len(window)]
        out = np.zeros((LANE, len(lanes)), np.uint32)
        at = lanes.copy()
        last = n - (len(lanes) - 1) * LANE
        for k in range(min(LANE, n)):
            if k == last:
                at = at[:-1]
            bits = (window[at >> 3] >> (8 * width - self.longest - (at & 7))) & ((1 << self.longest) - 1)
            out[k, :len(at)] = self.ids[bits]
            at = at + self.steps[bits]
        return out.T.reshape(-1)[:n]


def _token_rows(definition: Broadcast, end_id: int | None):
    """One row per document: its ids as 16-bit or 32-bit integers, whichever the vocabulary needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        kind = id_type(encoder.tokenizer.get_vocab_size(), end_id)
        tail = b"" if end_id is None else np.array([end_id], kind).tobytes()
        for batch in batches:
            for i, ids, counts in encoder.encode(batch.column(1)):
                raw = ids.astype(kind).tobytes()
                ends = (np.cumsum(counts) * kind.itemsize).tolist()
                rows = [raw[a:b] + tail for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(counts)), pa.array(rows, pa.binary())],
                                                 names=["doc_id", "ids"])
    return run


def id_type(vocabulary: int, *more: int | None) -> np.dtype:
    return np.dtype("<u2" if max(vocabulary, *(m or 0 for m in more)) < 1 << 16 else "<u4")


def _counts(kind: np.dtype):
    """Id counts of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            total = np.bincount(ids, minlength=len(total)) + np.pad(total, (0, max(0, int(ids.max(initial=0)) + 1 - len(total))))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])
    return run


def _encode(lengths: Broadcast, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths.value)

        def block(doc_ids: list, rows: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(rows), kind)
            bits, lanes = encode_block(ids, lengths.value, codes)
            return pa.RecordBatch.from_arrays([
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(r) // kind.itemsize for r in rows]], pa.list_(pa.int32())),
                pa.array([lanes], pa.list_(pa.int64())), pa.array([bits], pa.binary())], names=["doc_ids", "sizes", "lanes", "codes"])

        doc_ids, rows, held = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                rows.append(ids)
                held += len(ids) // kind.itemsize
                if held >= BLOCK_IDS:
                    yield block(doc_ids, rows)
                    doc_ids, rows, held = [], [], 0
        if doc_ids:
            yield block(doc_ids, rows)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenize all texts and write their ids to a new token file in ascending document id order.

    NULL texts count as empty; ``end_id`` is appended to every document.
    Rows without an id come first; rows with equal ids stay side by side.
    """
    spark = docs.sparkSession
    definition = broadcast_definition(spark, tokenizer_file)
    kind = id_type(worker_encoder(definition).tokenizer.get_vocab_size(), end_id)
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                  .mapInArrow(_token_rows(definition, end_id), "doc_id long, ids binary"), "token-ids")
    counts = np.zeros(1 << (8 * kind.itemsize) if kind.itemsize == 2 else 0, np.int64)
    # At most one row per id of the vocabulary reaches the driver.
    for id_, n in rows.select("ids").mapInArrow(_counts(kind), "id long, n long").groupBy("id").agg(F.sum("n")).toLocalIterator():
        if id_ >= len(counts):
            counts = np.pad(counts, (0, id_ + 1 - len(counts)))
        counts[id_] = n
    lengths = code_lengths(counts, max(LONGEST_CODE, int(np.count_nonzero(counts)).bit_length()) if kind.itemsize == 4 else LONGEST_CODE)
    spark.createDataFrame([(lengths.tolist(),)], "lengths array<int>").coalesce(1).write.parquet(f"{path}/code")
    (rows.repartitionByRange(rows.rdd.getNumPartitions(), "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(_encode(spark.sparkContext.broadcast(lengths), kind), _BLOCKS).write.parquet(f"{path}/blocks"))


def _decode(lengths: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths.value)
        for batch in batches:
            for doc_ids, sizes, lanes, codes in zip(*batch.columns):
                sizes = sizes.values.to_numpy()
                ids = decoder.block(codes.as_py(), lanes.values.to_numpy().astype(np.int64), int(sizes.sum()))
                at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.ListArray.from_arrays(pa.array(at), pa.array(ids.view(np.int32)))],
                                                 names=["doc_id", "ids"])
    return run


def _lengths(spark: SparkSession, path: str) -> Broadcast:
    row = spark.read.parquet(f"{path}/code").first()
    return spark.sparkContext.broadcast(np.array(row.lengths, np.int64))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id, ids``."""
    return spark.read.parquet(f"{path}/blocks").mapInArrow(_decode(_lengths(spark, path)), _DOCUMENTS)


def _checksums(lengths: Broadcast):
    """Decode blocks and keep size and checksum of every document."""
    decode = _decode(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode(batches):
            lists = batch.column(1)
            at = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().view(np.uint8))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(at).astype(np.int64)),
                pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())],
                names=["doc_id", "n_tokens", "ids_crc32"])
    return run


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in a token file, read back from its blocks.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens,
    ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    found = (spark.read.parquet(f"{path}/blocks").mapInArrow(_checksums(_lengths(spark, path)), "doc_id long, n_tokens long, ids_crc32 long"))
    found = stored(found, "token-index")
    # Starts add up inside stretches of ids first, so no task sees all documents.
    found = found.withColumn("stretch", F.floor(F.col("doc_id") / 10_000))
    before = (found.groupBy("stretch").agg(F.sum("n_tokens").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(Window.orderBy(F.asc_nulls_first("stretch")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    own = Window.partitionBy("stretch").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("inside", F.coalesce(F.sum("n_tokens").over(own), F.lit(0)))
            .join(before.select("stretch", "before"), found["stretch"].eqNullSafe(before["stretch"]))
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
