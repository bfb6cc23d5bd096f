"""Document fingerprints from spot signatures, and near duplicates by comparing them.

Common words such as articles and auxiliaries are spread evenly over running
text but are rare in menus and other boilerplate.  At each of them starts a
signature: the chain of the next content words.  A fingerprint is the set of a
text's signatures.  Everything is written in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Common words that start a signature: articles, auxiliaries and prepositions of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be been by for from had has have in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine im in ist mit nicht sich und von zu "
    "au aux dans de des du elle en est et la le les par pour que qui sur un une "
    "al con como de del el en es esta la las los no para por que se su un una").split()
CHAIN = 2
_MARK = "\u0001"


def _short(words: Column) -> Column:
    """A 32-bit hash in hexadecimal digits."""
    return F.hex(F.xxhash64(words).bitwiseAND(0xFFFFFFFF))


def spot_signatures(text: Column, anchors: tuple[str, ...] | list[str] = tuple(ANCHORS), chain: int = CHAIN) -> Column:
    """Sorted distinct signatures of a text, as hexadecimal hashes.

    Words are separated by white space and lower-cased.  A text's beginning
    counts as an anchor, and a chain may end with the text.  A text of common
    words alone is one signature as a whole; an empty one has none.
    """
    common = "|".join(sorted(set(anchors)))
    words = F.trim(F.regexp_replace(F.translate(F.lower(F.coalesce(text, F.lit(""))), _MARK, " "), r"\s+", " "))
    marked = F.regexp_replace(F.concat(F.lit(_MARK + " "), words, F.lit(" ")), f" (?:{common})(?= )", _MARK)
    word = f" [^ {_MARK}]+"
    chains = F.regexp_extract_all(marked, F.lit(f"{_MARK}(?=({word}(?:{_MARK}*{word}){{0,{chain - 1}}}))"), F.lit(1))
    hashed = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hex(F.xxhash64(F.replace(c, F.lit(_MARK), F.lit("")))))))
    return F.when((F.size(hashed) == 0) & (words != ""), F.array(_short(words))).otherwise(hashed)


def fingerprint(text: Column, anchors: tuple[str, ...] | list[str] = tuple(ANCHORS), chain: int = CHAIN) -> Column:
    """A text's signatures in one string; equal texts have equal fingerprints."""
    return F.array_join(spot_signatures(text, anchors, chain), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, 0 where their set lengths alone rule out ``least``.

    Two empty fingerprints are alike in full.
    """
    x, y = (F.filter(F.split(f, " "), lambda s: s != "") for f in (a, b))
    small, large = F.least(F.size(x), F.size(y)), F.greatest(F.size(x), F.size(y))
    both = F.size(F.array_intersect(x, y))
    return (F.when(a == b, 1.0).when((small == 0) | (small < large * least), 0.0)
            .otherwise(both / (small + large - both)))


def near_duplicates(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints with a likeness of at least ``least``: ``a, b, likeness``.

    ``prints`` has a ``fingerprint`` column; repeated and empty fingerprints
    are compared once or not at all.  Fingerprints are partitioned by set
    length so that a partner lies in the same or the next partition.  Two of
    them can only be alike if they share one of their rarest signatures, as
    many as may differ and one more, so only these are joined.
    """
    sets = (prints.select("fingerprint").distinct().filter("fingerprint != ''")
            .withColumn("n", F.size(F.split("fingerprint", " "))))
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(1 / least)) + 1e-9).cast("int")
    rows = sets.select("fingerprint", "n", F.explode(F.split("fingerprint", " ")).alias("signature"))
    counted = rows.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("signature")))
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("holders", "signature"))
    rare = (counted.withColumn("rank", rank).filter((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1) & (F.col("holders") > 1))
            .select("fingerprint", "n", "signature", band.alias("band")))
    left = rare.select(F.col("fingerprint").alias("a"), F.col("n").alias("n_a"), "signature", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    right = rare.select(F.col("fingerprint").alias("b"), F.col("n").alias("n_b"), "signature", "band")
    pairs = (left.join(right, ["signature", "band"]).filter((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
             .select("a", "b").distinct())
    return pairs.withColumn("likeness", likeness(F.col("a"), F.col("b"), least)).filter(F.col("likeness") >= least)
