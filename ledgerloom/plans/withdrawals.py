"""Taking a faulty load of postings back out of the published fact and aggregate.

A release names a folder for each table.  A withdrawal leaves those folders as
they are and adds the months it changes, written anew, with the list of these
months; one new release makes both tables change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.accounts import fact_with_regions
from ledgerloom.plans.oracle import FACT, TURNOVER_AGG
from ledgerloom.plans.postings import latest_in_months
from ledgerloom.plans.warehouse import AGG_GRAIN, touched_months, turnover_aggregate
from ledgerloom.sources.publish import new_stamp, publish, release, released
from ledgerloom.sources.readers import Tables

DELIVERY = ["posting_id", "loaded_at"]


class TurnoverTables:
    """The posting fact with regions and its aggregate, published together below one root."""

    def __init__(self, tables: Tables, root: str):
        self.tables = tables
        self.spark = tables.spark
        self.root = root.rstrip("/")

    def _store(self, postings: DataFrame, stamp: str) -> dict[str, str]:
        t = self.tables
        folders = {name: f"{self.root}/{name}/{stamp}" for name in ("fact", "aggregate")}
        publish(fact_with_regions(postings, t.account_feed, t.code_map, t.branches, t.fx_rates), folders["fact"], ["month"])
        publish(turnover_aggregate(self.spark.read.parquet(folders["fact"])), folders["aggregate"], ["month"])
        return folders

    def accepted(self, postings: DataFrame) -> DataFrame:
        """Postings without the deliveries that were withdrawn; every load reads them through this."""
        folder = released(self.spark, self.root).get("withdrawn")
        return postings.join(self.spark.read.parquet(folder).select(*DELIVERY), DELIVERY, "left_anti") if folder else postings

    def build(self) -> None:
        """Publish both tables from all accepted postings."""
        stamp, current = new_stamp(), released(self.spark, self.root)
        kept = {"withdrawn": current["withdrawn"]} if "withdrawn" in current else {}
        release(self.spark, self.root, stamp, self._store(self.accepted(self.tables.postings), stamp) | kept)

    def read(self, name: str, folders: dict[str, str] | None = None) -> DataFrame:
        """``fact`` or ``aggregate`` of the current release, or of an earlier one by its folders."""
        folders = folders or released(self.spark, self.root)
        table = self.spark.read.parquet(folders[name])
        if "changed_months" not in folders:
            return table
        months = self.spark.read.parquet(folders["changed_months"])
        changed = self.spark.read.schema(table.schema).parquet(folders[f"{name}_changed"])
        return table.join(months, "month", "left_anti").unionByName(changed)

    def withdraw(self, low: str, high: str) -> None:
        """Withdraw the postings rows loaded from ``low`` up to but not including ``high``.

        They are set aside whole.  A posting delivered at other times too takes
        the latest of those deliveries.  Only the months of the withdrawn
        postings are built again; withdrawing the same load twice changes nothing.
        """
        stamp, current = new_stamp(), released(self.spark, self.root)
        postings = self.tables.postings
        loaded = [F.lit(at).cast("timestamp_ntz") for at in (low, high)]
        faulty = postings.filter((F.col("loaded_at") >= loaded[0]) & (F.col("loaded_at") < loaded[1]))
        if "withdrawn" in current:
            earlier = self.spark.read.parquet(current["withdrawn"])
            faulty = faulty.join(earlier.select(*DELIVERY), DELIVERY, "left_anti")
            if faulty.isEmpty():
                return
            faulty = earlier.unionByName(faulty)
        folders = {name: f"{self.root}/{name}/{stamp}" for name in ("withdrawn", "changed_months")}
        publish(faulty, folders["withdrawn"])
        withdrawn = self.spark.read.parquet(folders["withdrawn"])
        publish(touched_months(postings, withdrawn), folders["changed_months"])
        months = self.spark.read.parquet(folders["changed_months"])
        left = postings.join(withdrawn.select(*DELIVERY), DELIVERY, "left_anti")
        changed = self._store(latest_in_months(left, months), f"{stamp}-changed")
        release(self.spark, self.root, stamp, {"fact": current["fact"], "aggregate": current["aggregate"], **folders,
                                               **{f"{name}_changed": folder for name, folder in changed.items()}})


def changed_turnover(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of two turnover aggregates whose number of postings or rouble sum differ, with both figures."""
    sides = [side.select(*AGG_GRAIN, *[F.when(F.lit(name == kept), F.col(c)).otherwise(0).alias(f"{c}_{name}")
                                       for c in ("postings", "rub_sum") for name in ("before", "after")])
             for kept, side in (("before", before), ("after", after))]
    # Grouping treats NULLs as equal, which a join of the two sides would not.
    figures = [F.sum(f"{c}_{name}").cast(kind).alias(f"{c}_{name}") for c, kind in (("postings", "bigint"), ("rub_sum", "decimal(38,2)"))
               for name in ("before", "after")]
    both = sides[0].unionByName(sides[1]).groupBy(*AGG_GRAIN).agg(*figures)
    return both.filter("postings_before != postings_after OR rub_sum_before != rub_sum_after")


_TURNOVER = "WITH " + FACT + TURNOVER_AGG
_REMAINING = "FROM postings WHERE loaded_at < TIMESTAMP '2024-06-03' OR loaded_at >= TIMESTAMP '2024-06-10')"
#: Figures changed by withdrawing the load of 3 to 9 June 2024, as plain SQL over the landed tables.
WITHDRAWN_LOAD_SQL = f"""WITH b AS ({_TURNOVER}), a AS ({_TURNOVER.replace("FROM postings)", _REMAINING)})
SELECT coalesce(b.region_name, a.region_name) AS region_name, coalesce(b.product_family, a.product_family) AS product_family,
       coalesce(b.channel, a.channel) AS channel, coalesce(b.month, a.month) AS month,
       coalesce(b.postings, 0) AS postings_before, coalesce(a.postings, 0) AS postings_after,
       CAST(coalesce(b.rub_sum, 0) AS DECIMAL(38,2)) AS rub_sum_before, CAST(coalesce(a.rub_sum, 0) AS DECIMAL(38,2)) AS rub_sum_after
FROM b FULL JOIN a ON b.region_name IS NOT DISTINCT FROM a.region_name AND b.product_family IS NOT DISTINCT FROM a.product_family
                  AND b.channel IS NOT DISTINCT FROM a.channel AND b.month = a.month
WHERE coalesce(b.postings, 0) <> coalesce(a.postings, 0) OR coalesce(b.rub_sum, 0) <> coalesce(a.rub_sum, 0)"""
