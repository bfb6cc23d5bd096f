"""Near-duplicate vectors found by counting collisions on many one-dimensional projections.

Every vector is projected onto many random directions.  On each sorted
projection only the two ends are searched: unrelated vectors seldom lie far
out on the same direction, similar ones usually do.  Two vectors collide on a
direction when both lie at the same end and one is within the window centred
on the other.  Pairs with enough collisions are verified by their cosine in
double precision.  The number of collisions asked for is calibrated so that a
pair just at the threshold is found with the wanted probability.

A pair is counted only on the first direction on which it collides, so the
tasks return sums and spanning links and never the pairs themselves.  An end
that holds very many vectors is split into blocks, compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import spanning_roots
from ledgerloom.llm.storage import stored
from ledgerloom.operators.graph import linked_components

DIRECTIONS = 1024
END = 2.5
BLOCK = 1024
PAIRS_AT_ONCE = 1 << 15
_ENDS = "label string, direction int, vec_id long, vector array<float>, ends array<int>, places array<float>"


def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, DIRECTIONS))


def _window(threshold: float) -> float:
    """Three standard deviations of the projected distance of a pair at the threshold."""
    return 3 * float(np.sqrt(2 - 2 * threshold))


def needed_collisions(threshold: float, recall: float) -> int:
    """The largest count that a pair at the threshold reaches with the given probability."""
    x, y = np.random.default_rng(1).standard_normal((2, 1 << 20))
    y = threshold * x + np.sqrt(1 - threshold * threshold) * y
    rate = 2 * np.mean((x > END) & (y > END) & (np.abs(x - y) <= _window(threshold)))
    missed, term, count = 0.0, (1 - rate) ** DIRECTIONS, 0
    while missed + term <= 1 - recall:
        missed += term
        term *= (DIRECTIONS - count) / (count + 1) * rate / (1 - rate)
        count += 1
    return max(1, count)


def _usable(vectors: pa.Array) -> np.ndarray:
    """Rows with a vector of finite components, none of them NULL, that is not all zero."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    owner = pc.list_parent_indices(vectors).to_numpy()
    values = pc.list_flatten(vectors)
    flat = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).astype(np.float64)
    bad = np.bincount(owner, weights=~np.isfinite(flat), minlength=len(vectors)) > 0
    some = np.bincount(owner, weights=np.nan_to_num(flat, posinf=0, neginf=0) != 0, minlength=len(vectors)) > 0
    return np.where(~bad & some, sizes, 0)


def _ends(counts_only: bool):
    """A row for each end of a projection that a vector lies at, or only how many there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = _usable(batch.column(2))
            for n in np.unique(sizes[sizes > 0]):
                own = batch.take(pa.array(np.flatnonzero(sizes == n)))
                vectors = pc.list_flatten(own.column(2)).to_numpy(zero_copy_only=False).reshape(-1, n)
                exact = vectors.astype(np.float64)
                exact /= np.abs(exact).max(1, keepdims=True)
                places = exact / np.linalg.norm(exact, axis=1, keepdims=True) @ _directions(int(n))
                row, direction = np.nonzero(np.abs(places) > END)
                place = places[row, direction]
                end = (2 * direction + (place < 0)).astype(np.int32)
                label = pc.binary_join_element_wise(own.column(1).cast(pa.string()), pa.scalar(str(n)), "/")
                if counts_only:
                    yield pa.RecordBatch.from_arrays([label.take(pa.array(row)), pa.array(end)], names=["label", "direction"])
                    continue
                bounds = np.searchsorted(row, np.arange(len(own) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x)) for x in (end, np.abs(place).astype(np.float32))]
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays([label.take(at), pa.array(end), own.column(0).take(at), own.column(2).take(at), *(x.take(at) for x in lists)],
                                                 names=["label", "direction", "vec_id", "vector", "ends", "places"])
    return run


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal leading columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        new = np.zeros(len(batch), bool)
        for k in range(keys):
            codes = pc.dictionary_encode(batch.column(k)).indices.to_numpy()
            new[1:] |= codes[1:] != codes[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            key = [part.column(k)[0].as_py() for k in range(keys)]
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(part)
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _links(threshold: float, collisions: int):
    """Verified links within an end of a projection, summed per vector."""
    window = _window(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, 4):
            n = len(rows)
            if n < 2:
                continue
            direction, low, high = (rows.column(k)[0].as_py() for k in (1, 2, 3))
            block, ids = rows.column("block").to_numpy(), rows.column("vec_id").to_numpy()
            ends, places = (rows.column(c).combine_chunks() for c in ("ends", "places"))
            owner = pc.list_parent_indices(ends).to_numpy()
            used, column = np.unique(pc.list_flatten(ends).to_numpy(), return_inverse=True)
            place = np.full((n, len(used)), np.nan, np.float32)
            place[owner, column] = pc.list_flatten(places).to_numpy()
            present = (~np.isnan(place)).astype(np.float32)
            a, b = np.nonzero(np.triu(present @ present.T >= collisions, 1))
            if low != high:
                across = block[a] != block[b]
                a, b = a[across], b[across]
            vectors = pc.list_flatten(rows.column("vector").combine_chunks()).to_numpy().reshape(n, -1).astype(np.float64)
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            here = int(np.searchsorted(used, direction))
            found = []
            for k in range(0, len(a), PAIRS_AT_ONCE):
                x, y = a[k:k + PAIRS_AT_ONCE], b[k:k + PAIRS_AT_ONCE]
                hit = np.abs(place[x] - place[y]) <= window
                linked = (hit.sum(1) >= collisions) & (hit.argmax(1) == here) & hit[:, here]
                x, y = x[linked], y[linked]
                found.append(np.einsum("ij,ij->i", vectors[x], vectors[y]) >= threshold)
                found[-1] = np.stack([x[found[-1]], y[found[-1]]])
            if not found or not sum(f.shape[1] for f in found):
                continue
            a, b = np.concatenate(found, axis=1)
            count = np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
            linked = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(count[linked]), pa.array(ids[spanning_roots(n, a, b)[linked]])],
                                             names=["vec_id", "n_links", "root"])
    return run


def embedding_links(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per vector id: ``vec_id, n_links`` (others linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether it is that smallest id).  ``recall`` is the
    probability with which a pair just at the threshold is found; closer
    pairs are found more surely.  Vectors that are NULL, zero or hold NULL or
    non-finite components, vectors without a label and vectors of different
    length link with nothing.  Repeated rows of an id count once (the least
    of them); rows without an id are left out.
    """
    rows = (vectors.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<float>").alias("vector"))).alias("row"))
            .select("vec_id", "row.label", "row.vector"))
    rows = stored(rows, "vectors")
    labelled = rows.filter("label is not null and vector is not null")
    crowds = (labelled.mapInArrow(_ends(True), "label string, direction int").groupBy("label", "direction").count()
              .filter("count > 1").select("label", "direction", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    ends = (labelled.mapInArrow(_ends(False), _ENDS).join(crowds, ["label", "direction"])
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cells = ends.select("label", "direction", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "block", "vec_id", "vector", "ends", "places")
    key = ["label", "direction", "low", "high"]
    links = stored(cells.repartition(*key).sortWithinPartitions(*key)
                   .mapInArrow(_links(threshold, needed_collisions(threshold, recall)), "vec_id long, n_links long, root long"), "vector-links")
    components = linked_components(links.filter("vec_id != root").select("vec_id", "root"), "vec_id", "root")
    return (rows.select("vec_id").join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
