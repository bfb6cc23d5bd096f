"""Removing passages that repeat across documents, line by line.

Method: winnowing over line hashes, extended both ways.  The shortest run of
lines that reaches the minimum number of words is a window; one is taken from
each line on, and one from each line back.  In a passage of at least that
length that two texts share, every line lies in such a window of both: the
windows from a line on cover its beginning, those from a line back its end.
Equal windows are joined by position, and together they give the whole
repeated run.  The first occurrence stays, later runs are deleted.  Everything
is written in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def _windows(lines: Column, min_words: int, back: bool = False) -> Column:
    """The window from each line on, or ``back`` from it: ``begin`` and ``end`` line, words, hash of the lines.

    A window back that is also a window on is left out.  That depends on its
    lines only, so it holds wherever they occur.
    """
    ordered = F.reverse(lines) if back else lines

    def grow(w: Column, line: Column) -> Column:
        return F.when(w["words"] >= min_words, w).otherwise(F.struct(
            line["at"].alias("end"), (w["words"] + line["words"]).alias("words"), F.xxhash64(w["key"], line["hash"]).alias("key")))

    def window(line: Column, i: Column) -> Column:
        start = F.struct(F.lit(-1).alias("end"), F.lit(0).alias("words"), F.lit(int(back)).cast("long").alias("key"))
        # Every line has a word, so a window has no more lines than words.
        return F.struct(line["at"].alias("begin"), line["words"].alias("own"), F.aggregate(F.slice(ordered, i + 1, min_words), start, grow).alias("w"))

    return F.filter(F.transform(ordered, window), lambda x: x["w"]["words"] - (x["own"] if back else 0) >= min_words)


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows of lines that occurred before: ``doc_id, first_line, last_line`` (from 0, blank lines counted).

    Documents are read in the order of their ids.  The windows of one
    repeated run overlap.
    """
    line = F.transform(F.split(F.col(text_col), "\n", -1), lambda t, i: F.struct(
        i.alias("at"), F.xxhash64(F.trim(t)).alias("hash"), F.size(F.filter(F.split(t, r"\s+"), lambda w: w != "")).alias("words")))
    lines = (docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), F.filter(line, lambda t: t["words"] > 0).alias("lines")))
    both = F.concat(_windows(F.col("lines"), min_words), _windows(F.col("lines"), min_words, back=True))
    windows = (lines.select("doc_id", F.explode(both).alias("x"))
               .select("doc_id", F.least("x.begin", "x.w.end").alias("first_line"), F.greatest("x.begin", "x.w.end").alias("last_line"), "x.w.key"))
    windows = stored(windows, "line-windows")
    firsts = (windows.groupBy("key").agg(F.min(F.struct("doc_id", "first_line")).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("key", "first"))
    return windows.join(firsts, "key").filter(F.struct("doc_id", "first_line") > F.col("first")).select("doc_id", "first_line", "last_line")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete passages of at least ``min_words`` words, in whole lines, that occurred before.

    "Before" means in a document with a smaller id, or further up in the same
    one.  Lines are compared without leading and trailing spaces.  Returns
    all rows and columns, with ``removed_lines`` added; NULL and empty texts
    and rows without an id stay as they are.  Rows that repeat an id are one
    document and keep the same lines.
    """
    runs = (repeated_runs(docs, min_words, id_col, text_col).distinct()
            .groupBy("doc_id").agg(F.collect_set(F.struct("first_line", "last_line")).alias("_runs"))
            .select(F.col("doc_id").alias("_of"), F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r["first_line"], r["last_line"])))).alias("_gone")))
    gone = F.map_from_arrays("_gone", "_gone")
    lines = F.split(F.col(text_col), "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.map_contains_key(gone, i))
    return (docs.drop("removed_lines").join(runs, F.col(id_col) == F.col("_of"), "left")
            .withColumn("removed_lines", F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn(text_col, F.when(F.col("removed_lines") > 0, F.array_join(left, "\n")).otherwise(F.col(text_col)))
            .drop("_of", "_gone"))
