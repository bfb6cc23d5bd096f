"""Mixing sources to target sizes by Pareto order sampling, in Spark expressions only.

Every source gets a target number of words from its weight.  All its documents
are taken as many whole times as fit into the target; the rest is a sample.  A
document's expected share of that sample is its inclusion probability, which
differs between sources.  Documents are ranked by their random odds divided by
their inclusion odds, and the first ones in that order are taken until the
source has its words.

The place at which a source is full is found without sorting it in one task:
documents are counted in slices of the order, and only the slice in which the
words run out is sorted.  A source of n documents has about sqrt(n) slices of
about sqrt(n) documents, so neither step grows as fast as the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: words that the mix should take from each source.

    Sources take the weights in turn, in the order of their names by code
    point, NULL last.  Together they get ``share`` times the words of all
    sources.  No target passes ``most`` times its source; what a source can't
    take goes to the others by weight.  That is a common level: a source gets
    weight times level, or its limit where that is less.  One row per source
    passes through one task.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sources.select("*", weight.alias("weight"), (most * F.col("source_size")).alias("limit"),
                             (share * F.sum("source_size").over(everything)).alias("all"))
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    # The level, if all sources that are full before this one are the only full ones, is highest where that is so.
    levels = limited.withColumn("level", (F.col("all") - before) / open_weight)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).drop("weight", "limit", "all", "level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document goes into a mix of sources.

    Returns one row per row of ``docs``: ``doc_id, source, size`` (words),
    ``source_size`` (words of its source), ``target`` (words wanted from its
    source), ``copies`` and ``taken`` (words the mix takes, repeats counted).
    No document is taken more than ``most`` times.  The last document of a
    source is the one whose size fits best into what is still missing.

    The same rows and ``seed`` give the same mix, however they are
    partitioned.  NULL and empty texts have size 0 and are never sampled; documents
    without a source form a source of their own.  Rows equal in id, source
    and text are taken equally often.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col)), 11) + 0.5) / 2.0 ** 53).alias("draw")),
        "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = stored(source_targets(sources, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", F.floor(times).alias("whole"), (times - F.floor(times)).alias("chance"),
        (F.col("target") - F.floor(times) * F.col("source_size")).alias("room"), F.ceil(F.sqrt("documents")).alias("slices")), "mix-sources")

    odds = (F.col("draw") / (1 - F.col("draw"))) / (F.col("chance") / (1 - F.col("chance")))
    ranked = (sized.filter("size > 0").join(sources.filter("chance > 0"), F.col("source").eqNullSafe(F.col("of")))
              .select("of", "size", "room", "slices", odds.alias("place"))
              .withColumn("slice", F.floor(F.col("place") / (1 + F.col("place")) * F.col("slices"))))
    in_order = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    full = stored(ranked.groupBy("of", "slice").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
                  .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
                  .filter("before <= room and before + words > room")
                  .select(F.col("of").alias("full_of"), F.col("slice").alias("full_slice"), "before"), "mix-slices")
    last = ranked.join(full, F.col("of").eqNullSafe(F.col("full_of")) & (F.col("slice") == F.col("full_slice")))
    last = (last.withColumn("so_far", F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place")))
            .groupBy("of").agg(F.max(F.when(F.col("so_far") <= F.col("room"), F.col("place"))).alias("last"),
                               F.max(F.when(F.col("so_far") <= F.col("room"), F.col("so_far"))).alias("so_far")))
    edges = stored(full.join(last, F.col("full_of").eqNullSafe(F.col("of")), "left")
                   .select("full_of", "full_slice", F.coalesce("last", F.lit(-1.0)).alias("last"), F.coalesce("so_far", "before").alias("so_far")), "mix-edges")

    chosen = (F.col("slice") < F.col("full_slice")) | ((F.col("slice") == F.col("full_slice")) & (F.col("place") <= F.col("last")))
    missing = F.col("room") - F.col("so_far")
    off = F.abs(F.col("size") - missing)
    closing = stored(ranked.join(edges, F.col("of").eqNullSafe(F.col("full_of"))).filter(~chosen & (off < missing))
                     .groupBy("of").agg(F.min(F.struct(off.alias("off"), "place")).alias("best"))
                     .select(F.col("of").alias("closed_of"), F.col("best.place").alias("closing")), "mix-closings")

    extra = F.when((F.col("size") > 0) & (F.col("chance") > 0) & (chosen | (F.col("place") == F.col("closing"))), 1).otherwise(0)
    return (sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
            .join(edges, F.col("source").eqNullSafe(F.col("full_of")), "left")
            .join(closing, F.col("source").eqNullSafe(F.col("closed_of")), "left")
            .withColumn("place", F.when(F.col("chance") > 0, odds))
            .withColumn("slice", F.floor(F.col("place") / (1 + F.col("place")) * F.col("slices")))
            .withColumn("copies", (F.col("whole") + extra).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
