"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Texts are cut into blocks.  A block is its distinct words plus, for every word
of its texts, the word's position in that list.  The distinct words of all
blocks meet in shares, dealt by the words' hashes, so that each word is
encoded once.  Their ids return to the blocks by position.  Ids are those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.shingles import mix, text_slices, word_spans
from ledgerloom.llm.tokens import broadcast_definition, worker_encoder

BLOCK_BYTES = 6 << 20
SHARES = 512
_U = np.uint64
_WORDS = "block long, share int, words binary, n_bytes long"
_TEXTS = "block long, doc_ids binary, unnamed binary, counts binary, positions binary, n_words long, n_texts long"
_ENCODED = "block long, share int, sizes binary, ids binary, n_words long, n_ids long"


def _packed(values: np.ndarray) -> bytes:
    """Byte planes of integers, compressed: the high bytes are nearly always zero."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: str, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).reshape(-1).view(kind)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Identity, first text, text end, words per text, word positions and example slices of each block."""
    hashes, counts, spans, held, begin = [], [], [], 0, 0

    def block(end: int) -> tuple:
        every = np.concatenate(hashes)
        per_text = np.concatenate(counts)
        doc_ids = batch.column(0).slice(begin, end - begin)
        ids = doc_ids.fill_null(-1).to_numpy()
        in_order = np.sum(every * (mix(np.arange(len(every), dtype=_U)) | _U(1)), keepdims=True)
        texts = np.sum(mix(ids.astype(np.int64).view(_U)) * (mix(per_text.astype(_U)) | _U(1)), keepdims=True)
        identity = mix(in_order + texts + _U(len(ids)))[0]
        distinct, example, which = np.unique(every, return_index=True, return_inverse=True)
        return int(identity.view(np.int64)), doc_ids, per_text, which.astype(np.uint32), distinct, example, spans

    for i, j, data, offsets in text_slices(batch.column(1)):
        words, starts, ends, first = word_spans(data, offsets, exact=True)
        hashes.append(words)
        counts.append(np.diff(first).astype(np.uint32))
        spans.append((data, starts, ends))
        held += len(data)
        if held >= BLOCK_BYTES:
            yield block(j)
            hashes, counts, spans, held, begin = [], [], [], 0, j
    if hashes:
        yield block(len(batch))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block in the order of their hashes, one row per share."""
    for batch in batches:
        for identity, _, _, _, distinct, example, spans in _blocks(batch):
            words = np.empty(len(distinct), object)
            base = 0
            for data, starts, ends in spans:
                position = np.flatnonzero((example >= base) & (example < base + len(starts)))
                at = example[position] - base
                base += len(starts)
                text = data.tobytes()
                words[position] = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            share = (distinct >> _U(32)) * _U(SHARES) >> _U(32)
            cuts = np.searchsorted(share, np.arange(SHARES + 1))
            rows = [(k, b"\n".join(words[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([identity] * len(rows), pa.int64()), pa.array([k for k, _ in rows], pa.int32()),
                pa.array([pa.compress(w, codec="zstd", asbytes=True) for _, w in rows], pa.binary()), pa.array([len(w) for _, w in rows], pa.int64())],
                names=["block", "share", "words", "n_bytes"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for identity, doc_ids, counts, which, _, _, _ in _blocks(batch):
            unnamed = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
            yield pa.RecordBatch.from_pylist([{
                "block": identity, "doc_ids": _packed(doc_ids.fill_null(0).to_numpy()), "unnamed": _packed(unnamed), "counts": _packed(counts), "positions": _packed(which),
                "n_words": len(which), "n_texts": len(doc_ids)}],
                schema=pa.schema([("block", pa.int64()), ("doc_ids", pa.binary()), ("unnamed", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary()),
                                  ("n_words", pa.int64()), ("n_texts", pa.int64())]))


def _encode_words(definition: Broadcast):
    """Encode the words of rows sorted by share; what a share has encoded serves all its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        current, known = None, {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["share"] != current:
                    current, known = row["share"], {}
                words = pa.decompress(row["words"], row["n_bytes"], codec="zstd", asbytes=True).split(b"\n")
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoder.word_ids(word.decode()), "<u4").tobytes()
                ids = [known[w] for w in words]
                flat = np.frombuffer(b"".join(ids), "<u4")
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                out.append({"block": row["block"], "share": row["share"], "sizes": _packed(sizes), "ids": _packed(flat), "n_words": len(ids), "n_ids": len(flat)})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("block", pa.int64()), ("share", pa.int32()), ("sizes", pa.binary()), ("ids", pa.binary()),
                                                                    ("n_words", pa.int64()), ("n_ids", pa.int64())]))
    return run


def _join_by_position(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of a block's words back in the order of its texts."""
    # Blocks with the same contents share one identity, and each brings its words.
    shares = sorted({row["share"]: row for row in words.to_pylist()}.items())
    size = np.concatenate([np.zeros(0, np.int64), *(_unpacked(r["sizes"], "<u4", r["n_words"]) for _, r in shares)]).astype(np.int64)
    pool = np.concatenate([np.zeros(0, np.uint32), *(_unpacked(r["ids"], "<u4", r["n_ids"]) for _, r in shares)]).view(np.int32)
    start = np.cumsum(size) - size
    out = []
    for row in texts.to_pylist():
        which = _unpacked(row["positions"], "<u4", row["n_words"])
        counts = _unpacked(row["counts"], "<u4", row["n_texts"]).astype(np.int64)
        if len(size) != int(which.max(initial=0)) + bool(len(which)):
            raise RuntimeError("a block lacks some of its words: its table was read in another order the second time")
        sizes = size[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        own = pool[np.arange(total[-1]) + np.repeat(start[which] - total[:-1], sizes)]
        at = total[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        doc_ids = _unpacked(row["doc_ids"], "<i8", row["n_texts"])
        unnamed = _unpacked(row["unnamed"], "u1", row["n_texts"]).astype(bool)
        out.append(pa.table({"doc_id": pa.array(doc_ids, mask=unnamed), "ids": pa.ListArray.from_arrays(pa.array(at), pa.array(own))}))
    return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})


def bpe_encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: ``doc_id, ids``, one row per input row.

    NULL counts as empty; an empty text has no ids.  Rows without an id keep
    a NULL id.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_file)
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    words = named.mapInArrow(_distinct_words, _WORDS).repartition("share").sortWithinPartitions("share")
    encoded = words.mapInArrow(_encode_words(definition), _ENCODED)
    texts = named.mapInArrow(_texts, _TEXTS)
    return (texts.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_join_by_position, "doc_id long, ids array<int>"))


def _decode(definition: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition.value)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for batch in batches:
            ids = batch.column(1)
            for k in range(0, len(ids), 256):
                part = ids.slice(k, 256)
                at = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(at)]).astype(np.int32), pieces.take(pc.list_flatten(part)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 256), part, pc.binary_join(lists, " ")], names=["doc_id", "ids", "text"])
    return run


def bpe_decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the decoded ``text`` to rows of ``doc_id, ids``: every id is joined to its piece, special ones included.

    For tokenizers without a decoder of their own, whose pieces are joined by
    spaces.  The table of pieces has one row per id of the vocabulary and
    lies in every worker.  NULL ids count as none.
    """
    definition = broadcast_definition(encoded.sparkSession, tokenizer_file)
    return encoded.select("doc_id", "ids").mapInArrow(_decode(definition), "doc_id long, ids array<int>, text string")
