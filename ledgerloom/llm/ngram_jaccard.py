"""Near-duplicate groups of documents by Jaccard similarity of their word n-grams.

Method: the shingles of a document are hashed into groups, and the group
counts are the document's point in a small R-tree.  Two sets can share no
more than the sum of the coordinate minima of their points, or, for a leaf
page of points, of the page's upper corner.

The points of unrelated long texts lie close together, so a tree over all
documents could hardly prune.  It is therefore entered through the contents
of fine groups.  If two sets are similar enough to link, they differ in at
most ``r`` shingles, which spoil at most ``r`` groups; all others agree.  A
document that shares fewer groups with other documents than this cannot have
a partner and leaves early, however common some of its passages are.  No
link is lost.

Copies of one set are a single node throughout.  The remaining points are
packed into leaf pages of the tree.  Pages that share a group are compared by
their upper corners, and the sets of the surviving page pairs exactly, page
against page.  Only links that join two components leave a task, so a large
group of near copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import HASH_BITS, mix, shingle_sets, spanning_roots, text_slices
from ledgerloom.llm.storage import stored
from ledgerloom.operators.graph import linked_components

AXES = 16
PAGE = 128
PAGE_SHINGLES = 1 << 16
SHARE = 100_000
COLUMNS = 1 << 14
SINGLE_BELOW = 32
_U = np.uint64

_SIGNATURE = "doc_id long, n long, node long, level int, shared_least int, keys array<long>"
_SETS = "node long, n long, counts array<int>, shingles binary"


def _node_ids(sets, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit identity per distinct set (signed, as Spark stores it)."""
    total = np.concatenate([np.zeros(1, _U), np.cumsum(mix(sets.hashes + _U(1)))])
    return mix((total[bounds[1:]] - total[bounds[:-1]]) + sets.sizes.astype(_U)).view(np.int64)


def _spoiled(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which a set of this size can differ from a linked one."""
    return sizes * (100 - percent) // percent


def _group_keys(sets, sizes: np.ndarray, level: int, percent: int, chosen: np.ndarray):
    """Content hashes of the chosen texts' non-empty groups, and their number per text.

    Small sets use every shingle as a group of its own.
    """
    member = chosen[sets.owner]
    owner, hashes = sets.owner[member], sets.hashes[member]
    if (1 << level) < SINGLE_BELOW:
        keys = mix(hashes ^ _U(level << 56))
        return keys.view(np.int64), np.bincount(owner, minlength=len(sizes))
    groups = int(1.4 * (int(_spoiled(np.int64(2 << level), percent)) + 1)) + 3
    group = ((hashes >> _U(HASH_BITS - 32)) * _U(groups)) >> _U(32)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (group[1:] != group[:-1])
    at = np.flatnonzero(new)
    content = np.add.reduceat(mix(hashes + _U(7)), at) if len(at) else np.zeros(0, _U)
    keys = mix(content ^ (group[at] << _U(8)) ^ _U(level))
    return keys.view(np.int64), np.bincount(owner[at], minlength=len(sizes))


def _signatures(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for i, j, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                sizes, bounds = sets.sizes, sets.bounds
                nodes = _node_ids(sets, bounds)
                levels = np.where(sizes > 0, np.floor(np.log2(np.maximum(sizes, 1))), -1).astype(int)
                # A partner can be larger by 100 / percent, and then lie one level higher.
                above = (sizes > 0) & (sizes * 100 // percent >= (2 << np.maximum(levels, 0)))
                for level in range(-1, levels.max() + 2):
                    own = levels == level
                    chosen = own | (above & (levels == level - 1))
                    if not chosen.any():
                        continue
                    rows = np.flatnonzero(chosen)
                    if level < 0:
                        keys, counts = np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
                    else:
                        keys, counts = _group_keys(sets, sizes, level, percent, chosen)
                    at = np.concatenate([[0], np.cumsum(counts[rows])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(rows + i)), pa.array(sizes[rows].astype(np.int64)), pa.array(nodes[rows]),
                        pa.array(np.where(own[rows], level, -level - 2).astype(np.int32)),
                        pa.array((counts - _spoiled(sizes, percent))[rows].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(keys))],
                        names=["doc_id", "n", "node", "level", "shared_least", "keys"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                sets = shingle_sets(data, offsets, width)
                bounds = sets.bounds
                axis = (sets.hashes >> _U(HASH_BITS - 4)).astype(np.int64)
                n = len(offsets) - 1
                counts = np.bincount(sets.owner * AXES + axis, minlength=n * AXES).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(_node_ids(sets, bounds)), pa.array(sets.sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * AXES), pa.array(counts)),
                    pa.array([sets.hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    names=["node", "n", "counts", "shingles"])
    return run


def _common(x: list[bytes], y: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of all intersections between the sets of two pages, and the sets' own sizes."""
    sides = []
    for page in (x, y):
        sizes = np.array([len(s) // 8 for s in page], np.int64)
        sides.append((sizes, np.frombuffer(b"".join(page), _U), np.repeat(np.arange(len(sizes)), sizes)))
    (n_x, x, of_x), (n_y, y, of_y) = sides
    both = np.intersect1d(x, y)
    common = np.zeros((len(n_x), len(n_y)))
    for k in range(0, len(both), COLUMNS):
        part = both[k:k + COLUMNS]
        marks = []
        for values, owner, n in ((x, of_x, len(n_x)), (y, of_y, len(n_y))):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            marks.append(np.zeros((n, len(part)), np.float32))
            marks[-1][owner[hit], at[hit]] = 1
        common += marks[0] @ marks[1].T
    return common, n_x, n_y


def _linked(percent: int):
    """Links between two pages of sets whose exact intersections reach the threshold; one per further member of a group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                left_nodes, left, right_nodes, right = (c[row].as_py() for c in batch.columns)
                common, n_x, n_y = _common(left, right)
                i, j = np.nonzero(common * (100 + percent) >= percent * (n_x[:, None] + n_y[None, :]))
                nodes, at = np.unique(np.array(left_nodes + right_nodes, np.int64), return_inverse=True)
                i, j = at[:len(left)][i], at[len(left):][j]
                root = spanning_roots(len(nodes), i, j)
                tied = np.flatnonzero(root != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[root[tied]]), pa.array(nodes[tied])], names=["a", "b"])
    return run


def _verify(pairs: DataFrame, pages: DataFrame, percent: int) -> DataFrame:
    left = pages.select(F.col("page").alias("a"), F.col("nodes").alias("left_nodes"), F.col("sets").alias("left"))
    right = pages.select(F.col("page").alias("b"), F.col("nodes").alias("right_nodes"), F.col("sets").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("left_nodes", "left", "right_nodes", "right")
            .mapInArrow(_linked(percent), "a long, b long"))


def _may_link(counts_a: Column, counts_b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether the summed coordinate minima leave room for a link."""
    bound = F.aggregate(F.zip_with(counts_a, counts_b, lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return bound * (100 + percent) >= (size_a + size_b) * percent


def _leaf_pages(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pack the points into leaf pages of bounded size: ``page, n, corner, nodes, sets``.

    Documents that share most groups with the same one lie side by side.  Pages
    are numbered from ids and sizes alone, a very large group in several shares; the sets
    follow when the pages are known.
    """
    leaders = members.groupBy("key").agg(F.min("node").alias("leader"))
    near = (members.join(leaders, "key").groupBy("node", "leader").count()
            .groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")))
    above = near.select(F.col("node").alias("leader"), F.col("leader").alias("first"))
    placed = sets.select("node", "n").join(near.join(above, "leader", "left").select("node", F.coalesce("first", "leader").alias("first")), "node")
    shares = placed.groupBy("first").agg(F.ceil(F.count("node") / SHARE).alias("shares"))
    placed = placed.join(shares, "first").withColumn("share", F.pmod(F.xxhash64("node"), F.col("shares")))
    filled = F.sum(F.col("n") + PAGE_SHINGLES // PAGE).over(Window.partitionBy("first", "share").orderBy("n", "node"))
    numbered = placed.select("node", F.xxhash64("first", "share", F.floor(filled / PAGE_SHINGLES)).alias("page"))
    return (sets.join(numbered, "node").groupBy("page").agg(F.min("n").alias("n"), F.array(*[F.max(F.col("counts")[k]) for k in range(AXES)]).alias("corner"),
                                 F.collect_list(F.struct("node", "shingles")).alias("points"))
            .select("page", "n", "corner", F.col("points.node").alias("nodes"), F.col("points.shingles").alias("sets")))


def _near_pages(members: DataFrame, pages: DataFrame, percent: int) -> DataFrame:
    """Pairs of pages that share a group and whose upper corners leave room for a link."""
    of = pages.select("page", F.explode("nodes").alias("node"))
    held = members.join(of, "node").select("key", "page").distinct()
    pairs = (held.select("key", F.col("page").alias("a")).join(held.select("key", F.col("page").alias("b")), "key")
             .filter("a < b").select("a", "b").distinct())
    left = pages.select(F.col("page").alias("a"), F.col("n").alias("n_a"), F.col("corner").alias("corner_a"))
    right = pages.select(F.col("page").alias("b"), F.col("n").alias("n_b"), F.col("corner").alias("corner_b"))
    near = (pairs.join(left, "a").join(right, "b")
            .filter(_may_link(F.col("corner_a"), F.col("corner_b"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))
    return near.unionByName(pages.filter(F.size("nodes") > 1).select(F.col("page").alias("a"), F.col("page").alias("b")))


def ngram_jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Group documents linked by n-gram Jaccard similarity, directly or through others.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A document's set holds its distinct ``width``-word
    shingles; with fewer words the whole sequence is its one shingle.  Two
    documents link when ``100 * |A and B| >= percent * |A or B|``.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest id reachable by links, itself included).  NULL or empty texts
    and texts without words have no shingles and link with nothing.  A row
    without an id takes part in no group and gets a NULL component.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = named.mapInArrow(_signatures(width, percent), _SIGNATURE)
    documents = stored(found.filter("level >= -1").select("doc_id", "n", "node"), "ngram-documents")
    single = (found.filter("n > 0 and doc_id is not null")
              .withColumn("level", F.when(F.col("level") < -1, -2 - F.col("level")).otherwise(F.col("level")))
              .dropDuplicates(["node", "level"]))
    keys = single.select("doc_id", "node", "level", "shared_least", F.explode("keys").alias("key"))
    shared = stored(keys.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("holders > 1"), "ngram-shared")

    # A linked pair agrees in at least ``shared_least`` groups of either document.  So both have a common one
    # even among their rarest, if only ``shared_least - 1`` of the groups they share with others are left out.
    own = Window.partitionBy("node", "level")
    able = (shared.withColumn("spare", F.count(F.lit(1)).over(own) - F.greatest("shared_least", F.lit(1)))
            .withColumn("rank", F.row_number().over(own.orderBy("holders", "key"))).filter("rank <= spare + 1"))
    members = stored(able.select("doc_id", "node", "key"), "ngram-members")
    sets = stored(named.join(members.select("doc_id").distinct(), "doc_id").select("text")
                  .mapInArrow(_sets(width), _SETS).dropDuplicates(["node"]), "ngram-sets")
    pages = stored(_leaf_pages(members, sets), "ngram-pages")
    grouped = linked_components(stored(_verify(_near_pages(members, pages, percent), pages, percent), "ngram-links"))

    placed = (documents.join(grouped, "node", "left")
              .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "node"))))
    least = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return (placed.join(least, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id")).alias("component_id")))
