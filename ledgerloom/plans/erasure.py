"""A stored party history that keeps no personal data of parties deleted at the source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import parties
from ledgerloom.plans.maintained import remove_folder
from ledgerloom.plans.oracle import PARTY_CORE
from ledgerloom.sources.publish import new_stamp, publish

log = logging.getLogger(__name__)

PERSONAL = ["tax_id", "full_name", "birth_date", "city", "email", "phone", "monthly_income"]


def deleted_records(changes: DataFrame) -> DataFrame:
    """Records whose latest change by (changed_at, change_id) is a deletion; one inserted again is none."""
    last = changes.groupBy(*parties.RECORD).agg(F.max_by("op", F.struct("changed_at", "change_id")).alias("op"))
    return last.filter(F.col("op") == "D").select(*parties.RECORD)


def erase(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Blank the personal columns in every row of deleted records and mark it ``erased``; rows once erased stay so."""
    before = F.col("erased") if "erased" in rows.columns else F.lit(False)
    marked = rows.withColumn("erased", before).join(deleted.withColumn("_deleted", F.lit(True)), parties.RECORD, "left")
    kept = {c: F.when(F.col("_deleted").isNull(), F.col(c)) for c in PERSONAL}
    return marked.withColumns({**kept, "erased": F.col("erased") | F.col("_deleted").isNotNull()}).drop("_deleted")


class PartyArchive:
    """The party history and the quarantined party changes, rewritten by every load.

    Values of deleted records are blanked before anything is written.  A
    deletion that arrives later rewrites what is stored, and the folder with
    the earlier values, written by this same archive, is removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders: dict[str, str] = {}

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.folders[table])

    def _rewrite(self, table: str, rows: DataFrame, deleted: DataFrame) -> None:
        """Store the rows together with those already there; changes known by their id are not taken again."""
        if table in self.folders:
            stored = self.read(table)
            new = rows.withColumn("erased", F.lit(False)).join(stored.select("change_id"), "change_id", "left_anti")
            rows = stored.unionByName(new)
        folder = f"{self.root}/{table}-{new_stamp()}"
        publish(erase(rows, deleted), folder)
        earlier, self.folders[table] = self.folders.get(table), folder
        if earlier:
            remove_folder(self.spark, earlier)

    def load(self, feed: DataFrame, code_map: DataFrame, branches: DataFrame) -> dict[str, int]:
        """Load party changes; returns how many records and changes of the history are erased."""
        core = parties.party_core(feed, code_map).select(*parties.PARTY_CORE_COLUMNS)
        states = ["change_id", *parties.RECORD, "op", "changed_at"]
        known = core.select(*states)
        if "history" in self.folders:
            known = known.unionByName(self.read("history").select(*states))
        # Written once: both tables need it, and the folder it would be read from again is about to go.
        folder = f"{self.root}/deleted-{new_stamp()}"
        publish(deleted_records(known), folder)
        deleted = self.spark.read.parquet(folder)
        self._rewrite("history", core, deleted)
        self._rewrite("quarantined", parties.quarantine_party_rows(feed, code_map, branches)[1], deleted)
        erased = self.read("history").filter("erased")
        report = {"records": erased.select(*parties.RECORD).distinct().count(), "changes": erased.count()}
        log.info("erased party data: %s", report)
        return report


#: The erased history as plain SQL over the landed tables.
ERASED_HISTORY_SQL = "WITH " + PARTY_CORE + """,
gone AS (SELECT source_system, party_ref, op FROM pcore
         QUALIFY row_number() OVER (PARTITION BY source_system, party_ref ORDER BY changed_at DESC, change_id DESC) = 1),
marked AS (SELECT p.*, g.op = 'D' AS erased FROM pcore p JOIN gone g USING (source_system, party_ref))
SELECT change_id, source_system, party_ref, op, changed_at, extracted_at,
       CASE WHEN NOT erased THEN tax_id END AS tax_id, CASE WHEN NOT erased THEN full_name END AS full_name,
       CASE WHEN NOT erased THEN birth_date END AS birth_date, segment, CASE WHEN NOT erased THEN city END AS city, branch_code,
       CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN phone END AS phone,
       CASE WHEN NOT erased THEN monthly_income END AS monthly_income, erased
FROM marked"""
